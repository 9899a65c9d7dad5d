"""hourlake: Spark jobs for hourly archives of JSON activity events.

The library turns hourly gzip archives of JSON lines into a partitioned
Parquet fact table and keeps daily summaries by event type, repository and
account up to date through repeatable upserts, in batch or with Structured
Streaming.

Layout:

* ``functions`` - column expressions (paths of the lake layers, event days).
* ``sources``   - readers and writers (archive lines, JSON parsing, clean layer,
  fetch and land, JDBC delivery).
* ``operators`` - DataFrame -> DataFrame building blocks (flattening, type
  conforming, summaries, upserts, deduplication, rankings, graph components).
* ``plans``     - runnable jobs and reports, each a function of
  ``(spark, data_dir)`` over the stored tables of one data folder.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
