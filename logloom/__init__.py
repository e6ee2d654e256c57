"""logloom: log, web-traffic and text analytics as Spark DataFrame jobs.

The same column expressions and DataFrame operators run on batch tables and on
Structured Streaming sources.  Sub-packages:

- ``functions``: column expressions (word splitting, access-log parsing, agent rules, time keys).
- ``operators``: DataFrame -> DataFrame building blocks (normalise, count, rank, sessionise, sketch).
- ``sources``: table and stream readers, including a resumable log-file tail source.
- ``sinks``: replay-safe stores keyed by batch id, per-batch folders, key-value publishing.
- ``streaming``: stream runners, refreshing dictionaries and the stateful stream jobs.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
