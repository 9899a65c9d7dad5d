"""Schemas of the lake's layers and of the three daily summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The ten flat columns of an event, in fact-table order.
CLEAN_COLUMNS = [
    "event_id",
    "event_type",
    "event_created_at",
    "is_public",
    "user_id",
    "user_login",
    "user_display_login",
    "repo_id",
    "repo_name",
    "repo_url",
]

# Fact-bound text columns, each limited to 255 characters.
TEXT_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("event_created_at", "is_public")]
MAX_TEXT_LENGTH = 255

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_created_at", T.TimestampNTZType()),
        T.StructField("is_public", T.BooleanType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_login", T.StringType()),
        T.StructField("user_display_login", T.StringType()),
        T.StructField("repo_id", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("repo_url", T.StringType()),
    ]
)

# Clean layer rows carry the archive hour they came from.
CLEAN_LAYER_COLUMNS = CLEAN_COLUMNS + ["source_hour"]

# The fact table adds its two partition columns.
FACT_COLUMNS = CLEAN_COLUMNS + ["event_date", "source_hour"]
FACT_PARTITIONS = ["event_date", "source_hour"]
FACT_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields
    + [T.StructField("event_date", T.DateType()), T.StructField("source_hour", T.StringType())]
)

# Archive lines: one row per line of an hourly file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Declared nested shape of a raw event, as a json_scan returns it.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("public", T.BooleanType()),
        T.StructField(
            "actor",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("login", T.StringType()),
                    T.StructField("display_login", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "repo",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
    ]
)


@dataclass(frozen=True)
class Summary:
    """A stored daily summary: its name, key and count columns."""

    name: str
    key: tuple[str, ...]
    counts: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.key) + list(self.counts)

    @property
    def group_columns(self) -> list[str]:
        """Key columns after the date."""
        return [c for c in self.key if c != "aggregation_date"]


EVENT_TYPE_SUMMARY = Summary(
    "event_type",
    ("aggregation_date", "event_type"),
    ("total_events", "total_public_events", "total_private_events"),
)
REPO_SUMMARY = Summary(
    "repo",
    ("aggregation_date", "repo_id", "repo_name"),
    ("total_events",),
)
USER_SUMMARY = Summary(
    "user",
    ("aggregation_date", "user_id"),
    ("total_events", "total_public_events", "total_private_events"),
)
SUMMARIES = {s.name: s for s in (EVENT_TYPE_SUMMARY, REPO_SUMMARY, USER_SUMMARY)}


def summary_schema(summary: Summary) -> T.StructType:
    fields = [T.StructField("aggregation_date", T.DateType())]
    fields += [T.StructField(c, T.StringType()) for c in summary.group_columns]
    fields += [T.StructField(c, T.LongType()) for c in summary.counts]
    return T.StructType(fields)
