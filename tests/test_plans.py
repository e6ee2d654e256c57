"""Plan shapes that the jobs rely on for scale: pruning, pushdown, limits before shuffles,
broadcasts only of lookup tables, one parse per row."""

import os

import pytest

from logloom.plans.catalog import JOBS


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_access_jobs_read_only_the_value_column_and_parse_once(spark, data):
    plan = _plan(JOBS["hourly_pv_uv"](spark, data))
    assert "ReadSchema: struct<value:string>" in plan
    # The regex replace appears once: later filters are not pushed below the parse.
    assert plan.count("regexp_replace") == 1


def test_visit_filters_reach_the_scan(spark, data):
    plan = _plan(JOBS["visit_grid_counts"](spark, data))
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lng)" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, data):
    assert "WindowGroupLimit" in _plan(JOBS["top_paths_daily"](spark, data))


def test_watch_list_is_broadcast_and_messages_are_not_shuffled_for_the_match(spark, data):
    plan = _plan(JOBS["term_message_counts"](spark, data))
    assert "BroadcastExchange" in plan and "LeftSemi" in plan
