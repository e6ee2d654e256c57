"""Catalog of the named jobs: job name -> function ``(spark, data_dir) -> DataFrame``.

Used by the command line (``python -m logloom``) and by the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import access_jobs, applog_jobs, record_jobs, text_jobs
from logloom.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # access-log topic
    "access_normalize": access_jobs.access_normalize,
    "access_normalize_lines": access_jobs.access_normalize_lines,
    "access_rejects": access_jobs.access_rejects,
    "access_rejects_daily": access_jobs.access_rejects_daily,
    "user_agent_family": access_jobs.user_agent_family,
    "access_field_split": access_jobs.access_field_split,
    "access_field_counts": access_jobs.access_field_counts,
    "topic_record_decode": access_jobs.topic_record_decode,
    "access_duplicate_lines": access_jobs.access_duplicate_lines,
    "hourly_pv_uv": access_jobs.hourly_pv_uv,
    "daily_path_pv_uv": access_jobs.daily_path_pv_uv,
    "status_by_path_daily": access_jobs.status_by_path_daily,
    "top_paths_daily": access_jobs.top_paths_daily,
    "top_client_ips_daily": access_jobs.top_client_ips_daily,
    "status_class_windows": access_jobs.status_class_windows,
    "error_rate_spikes": access_jobs.error_rate_spikes,
    "bytes_latency_by_path": access_jobs.bytes_latency_by_path,
    "latency_quantiles_exact": access_jobs.latency_quantiles_exact,
    "latency_quantiles_approx": access_jobs.latency_quantiles_approx,
    "approx_daily_uv": access_jobs.approx_daily_uv,
    "referrer_host_counts": access_jobs.referrer_host_counts,
    "request_rate_bursts": access_jobs.request_rate_bursts,
    "agent_family_daily": access_jobs.agent_family_daily,
    "visitor_sessions": access_jobs.visitor_sessions,
    "path_transitions": access_jobs.path_transitions,
    "approx_top_paths": access_jobs.approx_top_paths,
    "watermarked_minute_counts": access_jobs.watermarked_minute_counts,
    "watermarked_minute_drops": access_jobs.watermarked_minute_drops,
    "watermarked_minute_counts_stream": stream_jobs.watermarked_minute_counts,
    "referrer_link_rank": access_jobs.referrer_link_rank,
    "hourly_pv_forecast": access_jobs.hourly_pv_forecast,
    "access_line_running": stream_jobs.access_line_running,
    "pv_running_publish": stream_jobs.pv_running_publish,
    "running_uv_stream": stream_jobs.running_uv_stream,
    "ip_first_last_seen": stream_jobs.ip_first_last_seen,
    "access_hourly_rollup_upsert": stream_jobs.access_hourly_rollup_upsert,
    "access_partitioned_store": stream_jobs.access_partitioned_store,
    "access_security_alerts": stream_jobs.access_security_alerts,
    "server_incident_report": access_jobs.server_incident_report,
    "site_daily_report": access_jobs.site_daily_report,
    "referral_conversions": access_jobs.referral_conversions,
    # application logs
    "app_log_parse": applog_jobs.app_log_parse,
    "app_log_rejects": applog_jobs.app_log_rejects,
    "app_log_level_filter": applog_jobs.app_log_level_filter,
    "log_preview": applog_jobs.log_preview,
    "log_level_sliding": applog_jobs.log_level_sliding,
    "log_level_method_hourly": applog_jobs.log_level_method_hourly,
    "log_arrival_lag": applog_jobs.log_arrival_lag,
    "log_error_bursts": applog_jobs.log_error_bursts,
    "log_monitor": stream_jobs.log_monitor,
    "log_monitor_archive_ids": stream_jobs.log_monitor_archive_ids,
    "log_level_running": stream_jobs.log_level_running,
    # feed lines and messages
    "batch_word_count": stream_jobs.batch_word_count,
    "running_word_count": stream_jobs.running_word_count,
    "sliding_word_count": stream_jobs.sliding_word_count,
    "saved_batch_word_count": stream_jobs.saved_batch_word_count,
    "top_words_sliding": text_jobs.top_words_sliding,
    "word_file_frequency": text_jobs.word_file_frequency,
    "approx_heavy_hitter_words": text_jobs.approx_heavy_hitter_words,
    "topic_word_count": stream_jobs.topic_word_count,
    "comment_segment": text_jobs.comment_segment,
    "comment_segment_service": text_jobs.comment_segment_service,
    "term_message_counts": text_jobs.term_message_counts,
    "dictionary_words": text_jobs.dictionary_words,
    "term_dictionary_refresh": text_jobs.term_dictionary_refresh,
    "watch_term_daily": stream_jobs.watch_term_daily,
    "term_daily_upsert": stream_jobs.term_daily_upsert,
    "term_monthly_tables": stream_jobs.term_monthly_tables,
    "term_trending": text_jobs.term_trending,
    "term_cooccurrence": text_jobs.term_cooccurrence,
    "term_user_reach": text_jobs.term_user_reach,
    "comment_duplicates": text_jobs.comment_duplicates,
    "comment_user_daily": text_jobs.comment_user_daily,
    "comment_sender_groups": text_jobs.comment_sender_groups,
    "comment_word_discovery": text_jobs.comment_word_discovery,
    "comment_topics": text_jobs.comment_topics,
    "comment_emerging_terms": text_jobs.comment_emerging_terms,
    "term_dictionary_refresh_processing_time": stream_jobs.term_dictionary_refresh_processing_time,
    # visit documents
    "visit_pv_uv": record_jobs.visit_pv_uv,
    "visit_uv_with_anonymous": record_jobs.visit_uv_with_anonymous,
    "visit_collection_copy": record_jobs.visit_collection_copy,
    "visit_extra_fields": record_jobs.visit_extra_fields,
    "visit_daily_active": record_jobs.visit_daily_active,
    "visit_grid_counts": record_jobs.visit_grid_counts,
    "visit_page_paths": record_jobs.visit_page_paths,
    "visit_docs_typed": record_jobs.visit_docs_typed,
    "visitor_behaviour_prediction": record_jobs.visitor_behaviour_prediction,
    "visit_ride_funnel": record_jobs.visit_ride_funnel,
    "visitor_retention": record_jobs.visitor_retention,
    "visitor_profile_publish": stream_jobs.visitor_profile_publish,
    # tagged records and member profiles
    "tagged_publish": record_jobs.tagged_publish,
    "tagged_split": record_jobs.tagged_split,
    "tagged_rejects": record_jobs.tagged_rejects,
    "tagged_stitch": record_jobs.tagged_stitch,
    "tagged_stitch_stream": stream_jobs.tagged_stitch_stream,
    "tagged_latest_profile": stream_jobs.tagged_latest_profile,
    "delimited_to_json": record_jobs.delimited_to_json,
    "delimited_rejects": record_jobs.delimited_rejects,
    "profile_rejects": record_jobs.profile_rejects,
    "profile_merge_by_id": stream_jobs.profile_merge_by_id,
}
