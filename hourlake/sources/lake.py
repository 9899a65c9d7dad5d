"""The lake: folders of Parquet tables under one root, written by path.

Layout::

    <root>/raw/yyyy-MM-dd/HH/events.json.gz       archive bytes as fetched
    <root>/clean/source_hour=<h>/                 ten flat columns
    <root>/rejects/source_hour=<h>/               quarantined lines, unchanged
    <root>/events/event_date=<d>/source_hour=<h>/ the fact table
    <root>/<summary table>/aggregation_date=<d>/  one folder per summary
    <root>/load_log/                              one row per load of an hour

Writes replace whole partitions with dynamic partition overwrite, so a rerun
of an hour or a date replaces it and leaves every other partition alone.
When a replaced hour no longer has rows for a partition it used to fill (an
hour that became empty, or whose events moved to other dates), that
partition is overwritten with an empty frame through Spark's own overwrite,
so no stale rows survive and the library never deletes folders itself.

Plain Parquet has no transactions: the lake assumes one writer per table,
and the load log is written last so that a crash is repaired by a rerun.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.schemas import (
    CLEAN_LAYER_COLUMNS,
    CLEAN_SCHEMA,
    FACT_COLUMNS,
    FACT_PARTITIONS,
    FACT_SCHEMA,
    SUMMARIES,
    summary_schema,
)
from hourlake.session import checkpointed, use_utc

HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"

# One row per load attempt of an archive hour. ``event_dates`` lists the
# ``event_date`` partition folders the attempt writes (the NULL date as Hive's
# default partition name), so replacing an hour later touches exactly those
# folders and never lists the table. Rows imported from an older log have none.
LOAD_LOG_COLUMNS = ["load_id", "source_hour", "mode", "status", "started_at", "finished_at"]
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("source_hour", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("event_dates", T.ArrayType(T.StringType())),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("source_hour", T.StringType()),
    ]
)

CLEAN_LAYER_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("source_hour", T.StringType())])

# Stored summary tables, by summary name.
SUMMARY_TABLES = {"event_type": "event_type_days", "repo": "repo_days", "user": "user_days"}


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partition(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Overwrite one partition folder with no rows (Spark's static overwrite of that folder)."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


@dataclass(frozen=True)
class Lake:
    """Paths and table access of one lake root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def load_log(self) -> str:
        return f"{self.root}/load_log"

    def summary(self, name: str) -> str:
        return f"{self.root}/{SUMMARY_TABLES[name]}"

    # Creation -----------------------------------------------------------------

    def create_tables(self, spark: SparkSession) -> None:
        """Create the fact table, the load log and the three summaries if absent; keep existing data."""
        if not path_exists(spark, self.events):
            spark.createDataFrame([], FACT_SCHEMA).write.partitionBy(*FACT_PARTITIONS).parquet(self.events)
        if not path_exists(spark, self.load_log):
            spark.createDataFrame([], LOAD_LOG_SCHEMA).write.parquet(self.load_log)
        for name, summary in SUMMARIES.items():
            if not path_exists(spark, self.summary(name)):
                spark.createDataFrame([], summary_schema(summary)).write.partitionBy("aggregation_date").parquet(
                    self.summary(name)
                )

    def name_tables(self, spark: SparkSession, names: dict[str, str]) -> None:
        """Make tables of the lake known to SQL, and list partitions that loads have added since.

        ``names`` maps ``events`` and the summaries' names to table names. A name that exists keeps its table.
        """
        for table, name in names.items():
            if table == "events":
                path, schema, parts = self.events, FACT_SCHEMA, FACT_PARTITIONS
            else:
                path, schema, parts = self.summary(table), summary_schema(SUMMARIES[table]), ["aggregation_date"]
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'",
                args={"name": name},
            )
            spark.catalog.recoverPartitions(name)

    # Readers ------------------------------------------------------------------

    def read_facts(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        """The fact table (or a rewritten copy of it at ``path``), partition columns typed."""
        use_utc(spark)
        path = path or self.events
        return spark.read.schema(FACT_SCHEMA).option("basePath", path).parquet(path).select(*FACT_COLUMNS)

    def read_clean(self, spark: SparkSession, first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
        """The clean layer for source hours ``first_hour..last_hour`` (both included, as text).

        The bounds are on the partition column, so only those hours' folders are read.
        """
        use_utc(spark)
        df = spark.read.schema(CLEAN_LAYER_SCHEMA).parquet(self.clean)
        if first_hour is not None:
            df = df.where(F.col("source_hour") >= first_hour)
        if last_hour is not None:
            df = df.where(F.col("source_hour") <= last_hour)
        return df.select(*CLEAN_LAYER_COLUMNS)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(REJECT_SCHEMA).parquet(self.rejects).select("file_path", "line_no", "source_hour", "line")

    def read_load_log(self, spark: SparkSession) -> DataFrame:
        use_utc(spark)
        return spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.load_log)

    def read_summary(self, spark: SparkSession, name: str) -> DataFrame:
        s = SUMMARIES[name]
        return spark.read.schema(summary_schema(s)).parquet(self.summary(name)).select(*s.columns)

    # Writers ------------------------------------------------------------------

    def write_layer_by_hour(self, spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, hours: list[str]) -> None:
        """Replace the ``source_hour`` partitions of ``hours`` with the rows of ``df``.

        Hours of the batch without rows are emptied, so a rerun never leaves an
        earlier copy behind.
        """
        # The written hours are noted on the way, so the input is computed once and not kept.
        noted = Observation()
        rows = df.select(*schema.fieldNames()).observe(noted, F.collect_set("source_hour").alias("hours"))
        overwrite_partitions(rows, path, ["source_hour"])
        written = set(noted.get.get("hours") or ())
        data_schema = T.StructType([f for f in schema.fields if f.name != "source_hour"])
        # Only hours of this batch that got no rows can hold an earlier copy to clear.
        for h in sorted(set(hours) - written):
            folder = f"{path}/source_hour={h}"
            if path_exists(spark, folder):
                empty_partition(spark, folder, data_schema)

    def logged_partitions(self, spark: SparkSession, hours: list[str]) -> set[tuple[str, str]]:
        """``(event_date folder value, source_hour)`` pairs that earlier writes of ``hours`` logged."""
        log = self.read_load_log(spark).where(F.col("source_hour").isin(hours) & F.col("event_dates").isNotNull())
        pairs = log.select(F.explode("event_dates").alias("d"), "source_hour").distinct().collect()
        return {(r["d"], r["source_hour"]) for r in pairs}

    def replace_fact_hours(
        self, spark: SparkSession, rows: DataFrame, hours: list[str], mode: str = "replace"
    ) -> tuple[list[str | None], dict[str, list[str]]]:
        """Replace the fact rows of ``hours`` with ``rows``.

        Returns the event dates rewritten or emptied, and per hour the
        ``event_date`` folders now written.

        The partitions the new rows fill are logged before the write (status
        ``loading``). Partitions of those hours that earlier writes logged and
        the new rows do not fill are emptied, so no stale rows survive; the
        table itself is never listed.
        """
        started = dt.datetime.now(dt.timezone.utc)
        rows = rows.select(*FACT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new_rows = rows.select(F.coalesce(F.col("event_date").cast("string"), F.lit(HIVE_NULL)), "source_hour").distinct().collect()
            new = {(r[0], r[1]) for r in new_rows}
            by_hour: dict[str, list[str]] = {h: [] for h in hours}
            for d, h in new:
                by_hour.setdefault(h, []).append(d)
            previous = self.logged_partitions(spark, hours)
            self.append_load_log(spark, hours, mode, "loading", started, by_hour)
            overwrite_partitions(rows, self.events, FACT_PARTITIONS)
        finally:
            rows.unpersist()
        data_schema = T.StructType([f for f in FACT_SCHEMA.fields if f.name not in FACT_PARTITIONS])
        stale = sorted(p for p in previous - new if p[1] in set(hours))
        for d, h in stale:
            path = f"{self.events}/event_date={d}/source_hour={h}"
            if path_exists(spark, path):
                empty_partition(spark, path, data_schema)
        dates = {None if d == HIVE_NULL else d for d, _ in new | set(stale)}
        return sorted(dates, key=lambda x: (x is None, x or "")), by_hour

    def append_facts(self, rows: DataFrame) -> None:
        rows.select(*FACT_COLUMNS).write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(self.events)

    def append_load_log(
        self,
        spark: SparkSession,
        hours: list[str],
        mode: str,
        status: str,
        started_at: dt.datetime,
        event_dates: dict[str, list[str]] | None = None,
    ) -> None:
        """One load-log row per hour.

        Ids come from the clock (milliseconds of this append, times 100,000,
        plus the hour's position), so they increase and stay unique without
        reading the log: appends by the one writer are Spark jobs, far apart
        in time, and a batch holds fewer than 100,000 hours.
        """
        if not hours:
            return
        now = dt.datetime.now(dt.timezone.utc)
        base_id = int(now.timestamp() * 1000) * 100_000
        finished = now if status == "loaded" else None
        dates = event_dates or {}
        rows = [
            (base_id + i, h, mode, status, started_at, finished, sorted(dates[h]) if h in dates else None)
            for i, h in enumerate(sorted(hours))
        ]
        spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.load_log)

    def compact_load_log(self, spark: SparkSession) -> None:
        """Rewrite the load log (one small file per append) as a single file.

        The rows are materialised in the checkpoint folder first, so the
        overwrite never reads the files it replaces.
        """
        rows = checkpointed(self.read_load_log(spark))
        rows.coalesce(1).write.mode("overwrite").parquet(self.load_log)

    def write_summary_dates(self, spark: SparkSession, name: str, rows: DataFrame, dates: list) -> None:
        """Replace whole ``aggregation_date`` partitions of a summary; dates of ``dates`` without rows are emptied."""
        s = SUMMARIES[name]
        rows = rows.select(*s.columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_partitions(rows, self.summary(name), ["aggregation_date"])
            written = {r[0] for r in rows.select(F.col("aggregation_date").cast("string")).distinct().collect()}
        finally:
            rows.unpersist()
        schema = T.StructType([f for f in summary_schema(s).fields if f.name != "aggregation_date"])
        # Only dates of this write that got no rows can hold stale keys to clear.
        for d in sorted({str(x) for x in dates if x is not None} - written):
            folder = f"{self.summary(name)}/aggregation_date={d}"
            if path_exists(spark, folder):
                empty_partition(spark, folder, schema)

    # Bootstrapping ------------------------------------------------------------

    def import_history(
        self,
        spark: SparkSession,
        facts: DataFrame | None = None,
        load_log: DataFrame | None = None,
        summaries: dict[str, DataFrame] | None = None,
    ) -> None:
        """Bring an existing history into an empty lake, values unchanged.

        The fact table is laid out by ``event_date`` and ``source_hour``. Rows
        are rebalanced by those columns first: a small partition becomes one
        file, and a large one is split over several tasks.
        """
        self.create_tables(spark)
        if facts is not None:
            f = facts.select(*FACT_COLUMNS)
            f.hint("rebalance", *map(F.col, FACT_PARTITIONS)).write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(self.events)
        if load_log is not None:
            (
                load_log.select(*LOAD_LOG_COLUMNS, F.lit(None).cast("array<string>").alias("event_dates"))
                .coalesce(1)
                .write.mode("append")
                .parquet(self.load_log)
            )
        if facts is not None:
            # The imported partitions, one log row per hour, so later replacements find them.
            parts = (
                facts.groupBy("source_hour")
                .agg(F.array_sort(F.collect_set(F.coalesce(F.col("event_date").cast("string"), F.lit(HIVE_NULL)))).alias("event_dates"))
                .select(
                    F.lit(None).cast("bigint").alias("load_id"),
                    "source_hour",
                    F.lit("import").alias("mode"),
                    F.lit("imported").alias("status"),
                    F.current_timestamp().alias("started_at"),
                    F.current_timestamp().alias("finished_at"),
                    "event_dates",
                )
            )
            parts.coalesce(1).write.mode("append").parquet(self.load_log)
        for name, df in (summaries or {}).items():
            s = SUMMARIES[name]
            df.select(*s.columns).repartition("aggregation_date").write.mode("append").partitionBy("aggregation_date").parquet(
                self.summary(name)
            )
