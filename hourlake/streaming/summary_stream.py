"""Daily summaries kept current by signed changes while responses of the archives' origin stream in.

A corrected archive takes back what the one before it had added. For that, the lake remembers what each
archive hour contributed to each summary, as a ledger of changes: when an hour is replaced, the ledger gets
its new counts less the sum of its earlier entries, and only these differences are added to the totals of the
dates they touch. The facts of other hours are never read again, however many dates an archive's late events reach.

Every step of a batch can be repeated. Ledger entries are filed under their batch and computed from those of earlier
batches only, and the totals of each date say which batch changed them last, so a batch that was cut off by a crash
adds nothing twice. An hour follows its latest sound archive in the order in which the origin answered,
not in the order of arrival.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourlake.operators.flatten import PARSED_COLUMNS, any_too_long, flatten, with_event_date
from hourlake.operators.keys import require_valid_keys
from hourlake.operators.summaries import daily_counts
from hourlake.plans import ingest
from hourlake.plans.lake_jobs import new_lake
from hourlake.plans.summary_jobs import SUMMARY_COLUMNS, all_summaries
from hourlake.schemas import FACT_COLUMNS, SUMMARIES, Summary
from hourlake.session import checkpointed, scratch_dir, use_utc
from hourlake.sources.json_lines import parse_lines
from hourlake.sources.lake import Lake, overwrite_partitions, path_exists
from hourlake.sources.raw import response_lines
from hourlake.sources.tables import event_facts, table_path
from hourlake.streaming.stream_jobs import ANY_AGE, DEFAULT_FILES_PER_TRIGGER, run_available

COUNTS = [c for c in SUMMARY_COLUMNS if c.startswith("total_")]
KEYS = [c for c in SUMMARY_COLUMNS if c not in COUNTS]
_TYPES = {"aggregation_date": "date"} | dict.fromkeys(COUNTS, "bigint")
_COUNTED = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in SUMMARY_COLUMNS)
LEDGER_SCHEMA = f"{_COUNTED}, source_hour string, batch_id bigint"
TOTALS_SCHEMA = f"{_COUNTED}, batch_id bigint"
CURRENT_SCHEMA = "source_hour string, received_at timestamp, response_id bigint, batch_id bigint"
#: The batch of what was there before the stream.
HISTORY = -1


def contributions(facts: DataFrame) -> DataFrame:
    """What every archive hour adds to each summary: counts by hour, date and key, columns that a summary lacks being NULL."""
    parts = []
    for name, summary in SUMMARIES.items():
        by_hour = Summary(name, (*summary.key, "source_hour"), tuple(COUNTS))
        counts = daily_counts(facts, by_hour).withColumn("summary", F.lit(name))
        missing = [F.lit(None).cast("string").alias(c) for c in KEYS if c not in (*summary.key, "summary")]
        parts.append(counts.select("*", *missing))
    return reduce(DataFrame.unionByName, parts).select(*SUMMARY_COLUMNS, "source_hour")


def _summed(changes: DataFrame, *more: str) -> DataFrame:
    return changes.groupBy(*KEYS, *more).agg(*(F.sum(c).alias(c) for c in COUNTS))


class SummaryLedger:
    """The ledger, the totals and the current archives beside a lake's tables."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake = spark, lake
        self.ledger, self.totals, self.current = (f"{lake.root}/{x}" for x in ("summary_ledger", "summary_totals", "current_archives"))

    def _read(self, path: str, schema: str) -> DataFrame:
        found = path_exists(self.spark, path)
        return self.spark.read.schema(schema).parquet(path) if found else self.spark.createDataFrame([], schema)

    def start(self) -> None:
        """Count the facts that the lake holds already, once."""
        counted = f"{self.lake.root}/history_counted"
        if not path_exists(self.spark, f"{counted}/_SUCCESS"):
            self.record(contributions(self.lake.read_facts(self.spark)), HISTORY)
            self.apply(HISTORY)
            self.spark.createDataFrame([], CURRENT_SCHEMA).write.mode("overwrite").parquet(counted)

    def newer(self, archives: DataFrame, batch_id: int) -> DataFrame:
        """The latest of ``archives`` for each hour, where it was received after the hour's current one."""
        at = F.struct("received_at", "response_id")
        known = self._read(self.current, CURRENT_SCHEMA).where(F.col("batch_id") < batch_id)
        before = known.groupBy("source_hour").agg(F.max(at).alias("before"))
        latest = archives.groupBy("source_hour").agg(F.max(at).alias("at")).join(before, "source_hour", "left")
        return latest.where("before is null or at > before").select("source_hour", "at.*")

    def record(self, added: DataFrame, batch_id: int, hours: list[str] | None = None) -> None:
        """File what the replaced ``hours`` add now, less what they had added before."""
        if hours:
            earlier = self._read(self.ledger, LEDGER_SCHEMA).where(F.col("source_hour").isin(hours) & (F.col("batch_id") < batch_id))
            taken = earlier.select(*KEYS, *((-F.col(c)).alias(c) for c in COUNTS), "source_hour")
            added = _summed(added.unionByName(taken), "source_hour").where(" or ".join(f"{c} != 0" for c in COUNTS))
        # Sorted by hour, so that a later look-up of an hour skips most of the file.
        ordered = added.withColumn("batch_id", F.lit(batch_id)).repartitionByRange("source_hour").sortWithinPartitions("source_hour")
        overwrite_partitions(ordered, self.ledger, ["batch_id"])

    def apply(self, batch_id: int) -> list[dt.date]:
        """Add the changes of a batch to the totals of their dates, and write the summaries of these dates anew."""
        changes = self._read(self.ledger, LEDGER_SCHEMA).where(F.col("batch_id") == batch_id)
        dates = sorted(r[0] for r in changes.select("aggregation_date").distinct().collect())
        stored = self._read(self.totals, TOTALS_SCHEMA).where(F.col("aggregation_date").isin(dates))
        # A date that this batch has changed already stays as it is.
        done = {r[0] for r in stored.where(F.col("batch_id") >= batch_id).select("aggregation_date").distinct().collect()}
        open_dates = [d for d in dates if d not in done]
        both = stored.drop("batch_id").unionByName(changes.drop("batch_id", "source_hour")).where(F.col("aggregation_date").isin(open_dates))
        # Keys without events stay at zero: they tell which batch emptied them. Materialised first, as the rows come from what is replaced.
        totals = checkpointed(_summed(both).withColumn("batch_id", F.lit(batch_id)))
        overwrite_partitions(totals.hint("rebalance", F.col("aggregation_date")), self.totals, ["aggregation_date"])
        self.publish(dates)
        return dates

    def publish(self, dates: list[dt.date]) -> None:
        """Write the three summaries of whole dates; a summary gets no rows for a date on which a key of its has a NULL part."""
        totals = self._read(self.totals, TOTALS_SCHEMA).where(F.col("aggregation_date").isin(dates) & (F.col("total_events") > 0))
        for name, summary in SUMMARIES.items():
            own = totals.where(F.col("summary") == name)
            unknown = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in summary.key))
            bad = [r[0] for r in own.where(unknown).select("aggregation_date").distinct().collect()]
            rows = own.where(~F.col("aggregation_date").isin(bad)).select(*summary.columns)
            require_valid_keys(rows, list(summary.key), f"{name} summary")
            self.lake.write_summary_dates(self.spark, name, rows, dates)


def take_responses(spark: SparkSession, lake: Lake, responses: DataFrame, batch_id: int) -> list[str]:
    """Load the sound archives among ``responses`` that are newer than their hour's current one; returns the hours replaced."""
    ledger = SummaryLedger(spark, lake)
    started = dt.datetime.now(dt.timezone.utc)
    extra = ("source_hour", "line_no", "response_id", "received_at")
    parsed = parse_lines(response_lines(responses), columns=(*PARSED_COLUMNS, *extra))
    first = F.col("line_no") == 0  # stands for its archive, which may hold no event
    rows = flatten(parsed.withColumn("is_event", F.col("is_event") | first), extra=extra)
    staged = f"{lake.root}/arrived/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    too_long = rows.where(any_too_long()).select("response_id").distinct()
    archives = rows.where(first).join(too_long, "response_id", "left_anti")
    chosen = checkpointed(ledger.newer(archives, batch_id))
    hours = sorted(r["source_hour"] for r in chosen.select("source_hour").collect())
    if not hours:
        return []
    # One row for each hour, so it is small.
    facts = rows.where(~first).join(F.broadcast(chosen.select("response_id")), "response_id", "left_semi")
    facts = with_event_date(facts).select(*FACT_COLUMNS)
    _, written = lake.replace_fact_hours(spark, facts, hours)
    lake.append_load_log(spark, hours, ingest.REPLACE, "loaded", started, written)
    ledger.record(contributions(facts), batch_id, hours)
    ledger.apply(batch_id)
    overwrite_partitions(chosen.withColumn("batch_id", F.lit(batch_id)), ledger.current, ["batch_id"])
    return hours


def summary_stream(
    spark: SparkSession, lake: Lake, responses: str, checkpoint: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> StreamingQuery:
    """Take every response stored under the path or pattern ``responses`` since the last run, batch by batch."""
    use_utc(spark)
    lake.create_tables(spark)
    SummaryLedger(spark, lake).start()
    schema = spark.read.parquet(responses).schema
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger)).option("maxFileAge", ANY_AGE).parquet(responses)
    return run_available(arriving.writeStream.foreachBatch(lambda df, batch_id: take_responses(spark, lake, df, batch_id)), checkpoint)


def stream_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three summaries after all stored responses streamed into a lake that held the fact table; the stream runs twice."""
    lake = new_lake(spark, "summary-stream")
    lake.import_history(spark, facts=event_facts(spark, data_dir))
    checkpoint = scratch_dir(spark, "summary-stream-checkpoint")
    for _ in range(2):
        summary_stream(spark, lake, f"{table_path(data_dir, 'archive_responses')}*", checkpoint)
    return all_summaries(spark, lake)
