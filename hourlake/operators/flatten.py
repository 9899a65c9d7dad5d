"""Flattening parsed events to the ten fact columns and conforming them to the fact schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.schemas import CLEAN_COLUMNS, CLEAN_LAYER_COLUMNS, FACT_COLUMNS, MAX_TEXT_LENGTH, TEXT_COLUMNS
from hourlake.sources.json_lines import events_only, parse_lines

# Where each flat column comes from in a parsed record, in fact-table order.
FLAT_MAPPING = {
    "event_id": "id",
    "event_type": "type",
    "event_created_at": "created_at",
    "is_public": "public",
    "user_id": "actor_id_text",
    "user_login": "actor.login",
    "user_display_login": "actor.display_login",
    "repo_id": "repo_id_text",
    "repo_name": "repo.name",
    "repo_url": "repo.url",
}
# The columns of a parsed record that flattening reads.
PARSED_COLUMNS = ("is_event", *dict.fromkeys(source.split(".")[0] for source in FLAT_MAPPING.values()))


def flatten(parsed: DataFrame, extra: tuple[str, ...] = ("source_hour",)) -> DataFrame:
    """One flat row per object line of ``parse_lines`` output; other lines give no row.

    ``created_at`` becomes UTC wall time without zone (the session is UTC),
    integer ids become their exact decimal text.
    """
    cols = [
        (F.col(src).cast("timestamp_ntz") if name == "event_created_at" else F.col(src)).alias(name)
        for name, src in FLAT_MAPPING.items()
    ]
    return events_only(parsed).select(*cols, *extra)


def flat_events(lines: DataFrame, extra: tuple[str, ...] = ("source_hour",)) -> DataFrame:
    """Parse and flatten archive lines in one narrow pass."""
    return flatten(parse_lines(lines, columns=(*PARSED_COLUMNS, *extra)), extra)


def with_event_date(flat: DataFrame) -> DataFrame:
    return flat.withColumn("event_date", F.to_date("event_created_at"))


def any_too_long():
    """True when any fact-bound text column of a flat row is longer than 255 characters."""
    out = F.lit(False)
    for c in TEXT_COLUMNS:
        out = out | F.coalesce(F.length(c) > MAX_TEXT_LENGTH, F.lit(False))
    return out


def length_violations(flat: DataFrame, keys: tuple[str, ...] = ("source_hour",)) -> DataFrame:
    """One row per (keys, column) whose text value is longer than 255 characters.

    Length counts Unicode code points. The columns are unpivoted with
    ``stack`` only after a cheap pre-filter, so well-formed rows never fan out.
    """
    too_long = [F.length(c) > MAX_TEXT_LENGTH for c in TEXT_COLUMNS]
    any_long = too_long[0]
    for c in too_long[1:]:
        any_long = any_long | c
    stack_args = ", ".join(f"'{c}', {c}" for c in TEXT_COLUMNS)
    return (
        flat.where(any_long)
        .select(*keys, F.expr(f"stack({len(TEXT_COLUMNS)}, {stack_args}) AS (column_name, value)"))
        .where(F.length("value") > MAX_TEXT_LENGTH)
        .select(*keys, "column_name", F.length("value").alias("n_chars"))
    )


def may_be_too_long(line):
    """Whether an archive line can hold a string over 255 characters, judged without parsing it.

    Such a string has that many characters in a row without a quote, unless it escapes one. They follow a quote,
    so the pattern begins with it: each character is then looked at once and not again from every start before it.
    """
    return line.contains('\\"') | line.rlike(f'"[^"]{{{MAX_TEXT_LENGTH + 1}}}')


def refused_hours(flat: DataFrame) -> DataFrame:
    """Source hours holding a fact-bound string over 255 characters, with the offending columns."""
    return (
        length_violations(flat)
        .groupBy("source_hour")
        .agg(F.array_sort(F.collect_set("column_name")).alias("columns"), F.count("*").alias("n_values"))
    )


def conform(flat: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Coerce flat rows to the fact schema by column name, dropping refused hours.

    ``refused`` is one row per refused source hour (bounded by the number of
    hours in the batch, so it is broadcast); when omitted it is computed.
    """
    if refused is None:
        refused = refused_hours(flat)
    kept = flat.join(F.broadcast(refused.select("source_hour")), "source_hour", "left_anti")
    return with_event_date(kept).select(*FACT_COLUMNS)


def clean_columns(df: DataFrame) -> DataFrame:
    return df.select(*CLEAN_LAYER_COLUMNS)


__all__ = [
    "CLEAN_COLUMNS",
    "FLAT_MAPPING",
    "flatten",
    "flat_events",
    "with_event_date",
    "length_violations",
    "refused_hours",
    "conform",
    "clean_columns",
]
