"""Jobs that set up and repair a whole lake: from stored responses to summaries, doubled loads, and tables with names.

Every function of ``(spark, data_dir)`` works in a fresh lake under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlake.operators.keys import KeyViolation
from hourlake.operators.summaries import daily_counts
from hourlake.operators.upsert import upsert_summary
from hourlake.plans import ingest
from hourlake.plans.lake_jobs import new_lake
from hourlake.plans.summary_jobs import all_summaries
from hourlake.schemas import FACT_COLUMNS, SUMMARIES
from hourlake.session import checkpointed
from hourlake.sources.lake import SUMMARY_TABLES, Lake, path_exists
from hourlake.sources.raw import land_responses, latest_valid_responses, read_raw_lines
from hourlake.sources.tables import event_facts, read_table

log = logging.getLogger(__name__)


def summarise_dates(spark: SparkSession, lake: Lake, dates: list, whole_dates_only: bool) -> None:
    """Count the lake's facts of ``dates`` and upsert each summary on its own; one that fails leaves the others be.

    Counts whose key has a NULL part are never stored. With ``whole_dates_only`` a date
    that has any is left out of that summary altogether.
    """
    facts = lake.read_facts(spark).where(F.col("event_date").isin([d for d in dates if d is not None]))
    for name, summary in SUMMARIES.items():
        counts = checkpointed(daily_counts(facts, summary))
        if whole_dates_only:
            incomplete = counts.where(reduce(lambda a, b: a | b, (F.col(k).isNull() for k in summary.key)))
            bad = [r[0] for r in incomplete.select("aggregation_date").distinct().collect()]
            if bad:
                log.warning("%s summary: no rows for %s, whose keys are incomplete", name, ", ".join(map(str, sorted(bad))))
            counts = counts.where(~F.col("aggregation_date").isin(bad))
        try:
            upsert_summary(spark, lake, name, counts, on_null_key="drop")
        except KeyViolation as e:
            log.error("%s summary not written, stored rows kept: %s", name, e)


def load_responses(spark: SparkSession, lake: Lake, responses: DataFrame) -> ingest.LoadResult:
    """Land, parse, clean and load the latest valid archive of each hour, then bring the three summaries up to date."""
    lake.create_tables(spark)
    landed = land_responses(latest_valid_responses(responses), lake.root).collect()
    hours = sorted(r["source_hour"] for r in landed if r["status"] == "landed")
    if not hours:
        return ingest.LoadResult()
    result = ingest.load_hours(spark, lake, read_raw_lines(spark, lake.root, hours), hours, land=False)
    summarise_dates(spark, lake, result.dates, whole_dates_only=True)
    return result


def archives_to_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three daily summaries of all fetched archives, starting from an empty lake."""
    lake = new_lake(spark, "responses")
    load_responses(spark, lake, read_table(spark, data_dir, "archive_responses"))
    return all_summaries(spark, lake)


def load_copies(load_log: DataFrame) -> DataFrame:
    """``source_hour, copies``: how often each hour's rows were loaded since its last replacement, that one included."""
    order = F.struct("started_at", "load_id")
    replaced = F.max(F.when(F.col("mode") == ingest.REPLACE, order)).over(Window.partitionBy("source_hour"))
    loads = load_log.where("status = 'loaded'").select("source_hour", order.alias("at"), replaced.alias("replaced"))
    return loads.where("replaced is null or at >= replaced").groupBy("source_hour").agg(F.count(F.lit(1)).alias("copies"))


def repair_doubled_loads(spark: SparkSession, lake: Lake) -> list[str]:
    """Remove the extra copies of hours that were appended again; returns the hours rewritten.

    Of a row that occurs m times in an hour loaded k times, m / k copies stay, rounded up, so events that the
    archive itself repeats are kept. Only those hours are read and rewritten. Each is logged as a replacement, so a
    second repair finds nothing to do. The summaries of every date that lost rows are counted again.

    The rows to keep are stored in the lake before anything is replaced. A repair that was cut off goes on from them, as the rows that it had
    rewritten already must not be divided again.
    """
    started, planned = dt.datetime.now(dt.timezone.utc), f"{lake.root}/planned_repair"
    if not path_exists(spark, f"{planned}/_SUCCESS") or spark.read.parquet(planned).isEmpty():
        copies = load_copies(lake.read_load_log(spark)).where("copies > 1")
        hours = [r["source_hour"] for r in copies.select("source_hour").collect()]
        doubled = lake.read_facts(spark).where(F.col("source_hour").isin(hours))
        counted = doubled.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("found")).join(F.broadcast(copies), "source_hour")
        counted.withColumn("kept", F.expr("(found + copies - 1) div copies")).write.mode("overwrite").parquet(planned)
    kept = spark.read.parquet(planned)
    hours = sorted(r[0] for r in kept.select("source_hour").distinct().collect())
    if not hours:
        return []
    rows = kept.select(*FACT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("kept").cast("int")))).select(*FACT_COLUMNS)
    _, written = lake.replace_fact_hours(spark, rows, hours)
    lake.append_load_log(spark, hours, ingest.REPLACE, "loaded", started, written)
    lost = [r[0] for r in kept.where("kept < found and event_date is not null").select("event_date").distinct().collect()]
    summarise_dates(spark, lake, lost, whole_dates_only=False)
    spark.createDataFrame([], kept.schema).write.mode("overwrite").parquet(planned)
    return hours


def doubled_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table without the extra copies that repeated loads of an archive hour left."""
    lake = new_lake(spark, "repair")
    lake.import_history(
        spark,
        facts=event_facts(spark, data_dir),
        load_log=read_table(spark, data_dir, "load_log"),
        summaries={n: read_table(spark, data_dir, t) for n, t in SUMMARY_TABLES.items()},
    )
    repair_doubled_loads(spark, lake)
    return lake.read_facts(spark)


DOUBLED_LOAD_REPAIR_SQL = f"""
WITH loads AS (
  SELECT *, max(CASE WHEN mode = 'replace' THEN (started_at, load_id) END) OVER (PARTITION BY source_hour) AS replaced
  FROM load_log WHERE status = 'loaded'
), copies AS (
  SELECT source_hour, count(*) AS k FROM loads WHERE replaced IS NULL OR (started_at, load_id) >= replaced GROUP BY 1
), numbered AS (
  SELECT *, row_number() OVER same AS r, count(*) OVER same AS m FROM event_facts WINDOW same AS (PARTITION BY {", ".join(FACT_COLUMNS)})
)
SELECT {", ".join(f"n.{c}" for c in FACT_COLUMNS)} FROM numbered n LEFT JOIN copies c ON c.source_hour = n.source_hour
WHERE r <= (m + greatest(coalesce(k, 1), 1) - 1) // greatest(coalesce(k, 1), 1)
"""

#: Names of the summaries for SQL users, and the default name of the fact table.
SUMMARY_NAMES = {"event_type": "daily_event_summary", "repo": "repo_activity_summary", "user": "user_activity_summary"}
FACT_TABLE = "clean_events"


def publish_history(
    spark: SparkSession, lake: Lake, facts: DataFrame, summaries: dict[str, DataFrame], database: str, fact_table: str = FACT_TABLE
) -> list[str]:
    """Create the lake's tables by name in ``database``, filling those that are absent; others keep their rows.

    Returns all the names, that of the fact table first.
    """
    names = {"events": f"{database}.{fact_table}"} | {s: f"{database}.{SUMMARY_NAMES[s]}" for s in summaries}
    absent = {t for t, name in names.items() if not spark.catalog.tableExists(name)}
    lake.import_history(spark, facts if "events" in absent else None, summaries={s: df for s, df in summaries.items() if s in absent})
    lake.name_tables(spark, names)
    return list(names.values())


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its rows, filled values and distinct values."""
    counts = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n_filled"), F.countDistinct(c).alias("n_distinct")) for c in table.columns]
    whole = table.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*counts).alias("columns"))
    return whole.select(F.lit(name).alias("table_name"), "n_rows", F.inline("columns")).select(
        "table_name", "column_name", "n_rows", "n_filled", "n_distinct"
    )


def named_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and the summaries under their names, twice, and profile what SQL then finds there."""
    lake = new_lake(spark, "named")
    database = f"lake_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{lake.root}/{database}'")
    summaries = {n: read_table(spark, data_dir, t) for n, t in SUMMARY_TABLES.items()}
    for _ in range(2):
        names = publish_history(spark, lake, event_facts(spark, data_dir), summaries, database)
    found = (spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": n}) for n in names)
    return reduce(DataFrame.unionByName, (column_profile(t, n.split(".")[1]) for t, n in zip(found, names, strict=True)))


def _profile_sql(source: str, name: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_filled, count(DISTINCT {c}) AS n_distinct FROM {source}"
        for c in columns
    )


NAMED_LAKE_TABLES_SQL = " UNION ALL ".join(
    [_profile_sql("event_facts", FACT_TABLE, FACT_COLUMNS)]
    + [_profile_sql(t, SUMMARY_NAMES[n], SUMMARIES[n].columns) for n, t in SUMMARY_TABLES.items()]
)
