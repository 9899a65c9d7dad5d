"""Schema inference over archive lines: every member path, its JSON kinds and its merged type.

Object lines are parsed into VARIANT values. Each line's members are listed within
its own row, one nesting level after the other, so nothing is shuffled or stored but one
entry for each path and task. Member paths join names with ``.``; stepping into array elements adds
``[]`` (``payload.commits[].message``), and elements are not paths of their
own.

Per path, one aggregation gives the number of lines holding it, the sorted
set of kinds and the engine's merged type (``schema_of_variant_agg``), all
partially aggregated before the shuffle. Lines that nest deeper than the levels listed show in the
result, and then all are listed anew with twice as many levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.session import scratch_dir
from hourlake.sources.json_lines import events_only, kind_of_type, parse_lines


def _node(path: Column, is_member: bool, value: Column) -> Column:
    return F.struct(path.alias("path"), F.lit(is_member).alias("is_member"), F.schema_of_variant(value).alias("type"), value.alias("value"))


def _inner(node: Column) -> Column:
    """The members of an object or the elements of an array; none for other values."""
    prefix = node["path"]

    def named(entry: Column) -> Column:
        return _node(F.when(prefix == "", entry["key"]).otherwise(F.concat(prefix, F.lit("."), entry["key"])), True, entry["value"])

    members = F.transform(F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>")), named)
    elements = F.transform(F.try_variant_get(node["value"], "$", "array<variant>"), lambda x: _node(F.concat(prefix, F.lit("[]")), False, x))
    return F.when(node["type"].startswith("OBJECT"), members).otherwise(elements)


def _holds_others(node: Column) -> Column:
    return node["type"].startswith("OBJECT") | node["type"].startswith("ARRAY")


def _paths(objects: DataFrame, levels: int) -> DataFrame:
    """The result over the first ``levels`` levels of ``v``; a row without a path if there are more."""
    rows = objects.select(F.array(_node(F.lit(""), False, F.col("v"))).alias("level_0"))
    for k in range(levels + 1):
        rows = rows.select("*", F.flatten(F.transform(F.filter(f"level_{k}", _holds_others), _inner)).alias(f"level_{k + 1}"))
    found = F.filter(F.concat(*(F.col(f"level_{k}") for k in range(1, levels + 1))), lambda x: x["is_member"])
    rows = rows.select(found.alias("members"), (F.size(f"level_{levels + 1}") > 0).alias("deeper"))
    # A line counts once for each of its paths, however many elements hold it.
    once = F.transform(F.array_distinct(F.col("members.path")), lambda p: F.struct(p.alias("path"), F.lit(1).alias("n"), F.lit(None).cast("string").alias("type"), F.lit(None).cast("variant").alias("value")))
    each = F.transform("members", lambda x: F.struct(x["path"].alias("path"), F.lit(0).alias("n"), x["type"].alias("type"), x["value"].alias("value")))
    more = F.when(F.col("deeper"), F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit(1).alias("n"), F.lit(None).cast("string").alias("type"), F.lit(None).cast("variant").alias("value"))))
    entries = rows.select(F.inline(F.concat(once, each, F.coalesce(more, F.slice(each, 1, 0)))))
    return entries.groupBy("path").agg(
        F.sum("n").alias("n_objects"),
        F.array_sort(F.collect_set(kind_of_type(F.col("type")))).alias("json_kinds"),
        F.schema_of_variant_agg("value").alias("inferred_type"),
    )


def infer_paths(lines: DataFrame, levels: int = 8) -> DataFrame:
    """``path, n_objects, json_kinds, inferred_type`` over the object lines of ``lines``, repeated lines counted each.

    ``levels`` is how deep lines are expected to nest; deeper ones take further passes and give the same result.
    """
    spark = lines.sparkSession
    root = scratch_dir(spark, "paths")
    objects = events_only(parse_lines(lines)).select(F.try_parse_json("line").alias("v"))
    while True:
        _paths(objects, levels).write.parquet(f"{root}/{levels}")
        found = spark.read.parquet(f"{root}/{levels}")
        if found.where("path is null").isEmpty():
            return found
        levels *= 2
