"""Secret scanning with corpus-wide ownership, in SQL functions only.

Assignments, access keys and long hexadecimal strings always count as findings. Other long mixed
tokens are candidates: whether one looks live depends on who else holds it. All candidates are
hashed, and each hash's distinct repositories and owners are counted over the whole corpus. A value
that many owners share is an example copied from documentation; one that fewer hold may
be live, and is added to the findings.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.session import scratch_dir


class Kind(NamedTuple):
    """A kind of secret: its pattern, the group that holds the secret itself, and that group's least length."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which findings at one place are listed; the last only counts if it isn't copied.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
    Kind("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{24,}+"),
)
BASE = KINDS[:3]
#: Text that every assignment holds, in lower case.
ASSIGNED = ("passw", "secret", "token", "api_key", "apikey")


def may_hold(text: Column) -> Column:
    """Whether a text has what any finding needs. Few texts do, so only they are searched in full and joined with their findings.

    Plain substrings are looked up first, as they take far less time than patterns.
    """
    lower = F.lower(text)
    plain = [lower.contains(x) for x in ASSIGNED] + [text.contains("AKIA")]
    return F.coalesce(reduce(Column.__or__, plain) | text.rlike(r"[\w-]{24}"), F.lit(False))


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches in order, each with the length of the text since the one before."""
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
    )
    rows = F.transform(
        found,
        lambda x, i: F.struct(
            F.lit(number).alias("rank"), i.alias("at"), F.char_length(x["gap"]).alias("gap"), F.char_length(x["all"]).alias("size"),
            F.char_length(x["value"]).alias("value_size"), F.sha2(x["value"], 256).alias("value"),
        ),
    )
    whole = F.filter(rows, lambda x: x["size"].isNotNull())  # the text after the last match has none
    return F.when(text.rlike(kind.pattern), whole)


def scan(
    docs: DataFrame, repository: str = "source", owner: str = "source", common: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with its findings in ``secrets``, ordered by start.

    A finding has its ``start`` and ``end`` (code points, end exclusive), ``rank`` (its place in :data:`KINDS`),
    ``kind``, the numbers of ``owners`` and ``repositories`` that hold the value, and ``copied``, true from
    ``common`` owners on. Unknown owners and repositories aren't counted. A text without findings,
    null or empty, has an empty list; repeated rows get theirs each. An input column named ``secrets`` is replaced.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    # Together they tell rows apart where an id is repeated or null.
    keys = [F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")]
    each = F.array(*(_matches(text, i, k) for i, k in enumerate(KINDS)))
    holds = may_hold(text)
    docs = docs.drop("secrets")
    some = docs.where(holds)
    rows = some.select(*keys, F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.inline(F.flatten(F.filter(each, lambda x: x.isNotNull()))))
    path = scratch_dir(spark, "secrets") + "/matches"
    rows.write.parquet(path)
    matches = spark.read.parquet(path)

    holders = matches.groupBy("value", "owner", "repository").agg(F.lit(1).alias("seen"))
    shared = holders.groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))

    # A match starts after all the text between and in the matches before it.
    before = Window.partitionBy("id", "text_hash", "rank").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    alone = matches.drop("repository", "owner").distinct().withColumn("end", end)
    least = F.element_at(F.array(*(F.lit(k.least) for k in KINDS)), F.col("rank") + 1)
    judged = alone.where(F.col("value_size") >= least).join(shared, "value").withColumn("copied", F.col("owners") >= common)
    kept = judged.where((F.col("rank") < len(BASE)) | ~F.col("copied"))
    kind = F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), F.col("rank") + 1)
    finding = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end", kind.alias("kind"), "owners", "repositories", "copied")
    findings = kept.groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(finding)).alias("secrets"))

    marked = some.select(F.struct(*docs.columns).alias("row"), *keys)
    same = marked["id"].eqNullSafe(findings["id"]) & marked["text_hash"].eqNullSafe(findings["text_hash"])
    none = F.array().cast(findings.schema["secrets"].dataType)
    searched = marked.join(findings, same, "left").select("row.*", F.coalesce("secrets", none).alias("secrets"))
    return searched.unionByName(docs.where(~holds).withColumn("secrets", none))


def spans(secrets: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that findings cover replaced by ``mark``; findings are ordered by start."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, x: Column) -> Column:
        fresh = x["start"] >= done["at"]
        between = F.substring(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        return F.struct(
            F.when(fresh, F.concat(done["text"], between, F.lit(mark))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], x["end"]).cast("long").alias("at"),
        )

    cut = F.aggregate(secrets, start, step, lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
