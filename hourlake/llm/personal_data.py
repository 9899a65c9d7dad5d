"""Personal data, and the words that give it away, in SQL functions only.

Mail addresses, network addresses, card and phone numbers are protected values. Hiding them is not enough where
other words reveal them: if a street name stands next to one phone number and hardly anywhere else, it tells as much as the
number. How much a term reveals is estimated from the whole corpus. With lines as observations, the information that a
term gives about a value is ``log(p(term and value) / (p(term) p(value)))``, and the value itself holds ``log(1 / p(value))``.
Terms that give away a large share of it are marked wherever they occur; those above a higher share are to be removed, the others
to be replaced by what kind of word they are.

Copied lines say the same thing once. The lines that a term shares with a value are grouped by a fingerprint of their other words, and must
outnumber the largest such group several times. Every term is paired with the values next to it in its line, so
the number of pairs grows with the text alone.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.session import scratch_dir


class Kind(NamedTuple):
    """A kind of protected value: its pattern, and what its matches must fulfil besides."""

    name: str
    pattern: str


# A match begins where its first run of letters does, or where the match before it ended. Saying so, and
# never giving back what was matched, keeps the time linear in long runs.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
#: The kind of the words that reveal protected values, listed after the others.
TERM = "term"
_TERM_PATTERN = r"\p{L}{3,}"


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its pattern looks for."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.char_length(digits)
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))
    )
    check_sum = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return (
        F.when(kind == "ip", value.rlike(rf"^{small}(?:\.{small}){{3}}$"))
        .when(kind == "card", F.when(size.between(16, 19), check_sum % 10 == 0).otherwise(False))
        .when(kind == "phone", size.between(8, 15))
        .otherwise(True)
    )


def may_hold(text: Column) -> Column:
    """Whether a text has what any protected value needs. Few texts do, so only they are searched in full."""
    return F.coalesce(text.contains("@") | text.contains("+") | text.rlike(r"[0-9][\x20.0-9-]{5,}[0-9]"), F.lit(False))


def _matches(text: Column, rank: int, pattern: Column) -> Column:
    """All matches in order, each with the length of the text since the one before and the rest of its line on both sides."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    rows = F.transform(
        F.arrays_zip(between.alias("gap"), found.alias("value"), F.slice(between, 2, F.size(between)).alias("next")),
        lambda x, i: F.struct(
            F.lit(rank).alias("rank"), i.alias("at"), F.char_length(x["gap"]).alias("gap"), x["value"].alias("value"),
            F.concat_ws(" ", F.substring_index(x["gap"], "\n", -1), F.substring_index(x["next"], "\n", 1)).alias("around"),
        ),
    )
    return F.filter(rows, lambda x: x["value"].isNotNull())  # the text after the last match has none


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), F.lit(0)))


def _placed(matches: DataFrame) -> DataFrame:
    """``matches`` with their ``start`` and ``end``. Rows with the same id and text have the same matches, which are taken once."""
    end = F.sum(F.col("gap") + F.char_length("value")).over(Window.partitionBy("key", "rank").orderBy("at"))
    return matches.distinct().withColumn("end", end).withColumn("start", F.col("end") - F.char_length("value"))


def revealing_terms(values: DataFrame, docs: DataFrame, least: float = 0.8, remove: float = 0.95, evidence: float = 4.0, text_col: str = "text") -> DataFrame:
    """``term, disclosed, form``: terms that give away at least the share ``least`` of what some protected value holds.

    ``values`` has a ``value`` and the text ``around`` it for each occurrence. ``form`` says what to put in the term's place: nothing from the
    share ``remove`` on. A term counts only if it stands next to the value in ``evidence`` times as many lines as its most copied line has copies.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "terms")
    near = values.withColumn("terms", _terms(F.col("around")))
    # The two smallest hashes of a line's words: copies of a line share them, even if some words were changed.
    marks = F.slice(F.array_sort(F.transform("terms", lambda t: F.xxhash64(t))), 1, 2)
    pairs = near.select("value", marks.alias("marks"), F.explode("terms").alias("term"))
    own = F.when(F.xxhash64("term") == F.get("marks", F.lit(0)), F.get("marks", F.lit(1))).otherwise(F.get("marks", F.lit(0)))
    lines = pairs.groupBy("value", "term", own.alias("line")).agg(F.count(F.lit(1)).alias("n"))
    shared = lines.groupBy("value", "term").agg(F.sum("n").alias("both"), F.max("n").alias("copies"))
    shared.where(F.col("both") >= evidence * F.col("copies")).select("value", "term", "both").write.parquet(f"{root}/shared")
    shared = spark.read.parquet(f"{root}/shared")

    every = docs.select(F.explode(F.split(text_col, "\n")).alias("line"))
    n_lines = every.count()
    uses = every.select(F.explode(_terms(F.col("line"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_lines"))
    held = values.groupBy("value").agg(F.count(F.lit(1)).alias("value_lines"))
    known = shared.join(uses, "term").join(held, "value")
    information = F.log(F.col("both") * n_lines / (F.greatest("term_lines", "both") * F.greatest("value_lines", "both")))
    share = F.try_divide(information, F.log(n_lines / F.greatest("value_lines", "both")))
    found = known.withColumn("disclosed", share).groupBy("term").agg(F.max("disclosed").alias("disclosed")).where(F.col("disclosed") >= least)
    found.withColumn("form", F.when(F.col("disclosed") >= remove, "").otherwise("[word]")).write.parquet(f"{root}/revealing")
    return spark.read.parquet(f"{root}/revealing")


def scan(docs: DataFrame, least: float = 0.8, remove: float = 0.95, evidence: float = 4.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its personal data in ``personal``, by kind as in :data:`KINDS`, terms last, then by start.

    An entry has its ``rank`` and ``kind``, its ``start`` and ``end`` (code points, end exclusive) and the ``form`` to replace it with. The
    thresholds are those of :func:`revealing_terms`. A text without findings, null or empty, has an empty list, and
    repeated rows get theirs each. An input column named ``personal`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("personal")
    text = F.col(text_col)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))  # the hash tells rows apart where an id is repeated or null
    root = scratch_dir(spark, "personal")

    each = F.flatten(F.array(*(_matches(text, i, F.lit(k.pattern)) for i, k in enumerate(KINDS))))
    kind = F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), F.col("rank") + 1)
    found = _placed(docs.where(may_hold(text)).select(key.alias("key"), F.inline(each))).withColumn("kind", kind)
    form = F.concat(F.lit("["), "kind", F.lit("]"))
    values = found.where(_valid(F.col("kind"), F.col("value"))).select("key", "rank", "kind", "start", "end", form.alias("form"), F.xxhash64("value").alias("value"), "around")
    values.write.parquet(f"{root}/values")
    values = spark.read.parquet(f"{root}/values")

    terms = revealing_terms(values, docs, least, remove, evidence, text_col)
    told = docs.select(key.alias("key"), F.explode(_terms(text)).alias("term")).join(terms, "term")
    forms = told.groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("term", "form"))).alias("forms"))
    forms.write.parquet(f"{root}/forms")
    forms = spark.read.parquet(f"{root}/forms")
    words = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("forms"), "|"), F.lit(r")(?!\p{L})"))
    holders = docs.select(key.alias("key"), text.alias("text")).join(forms, "key")
    telling = _placed(holders.select("key", F.inline(_matches(F.col("text"), len(KINDS), words)))).join(forms, "key")
    telling = telling.select("key", "rank", F.lit(TERM).alias("kind"), "start", "end", F.element_at("forms", F.lower("value")).alias("form"))

    entry = F.struct("rank", "start", "end", "kind", "form")
    both = values.select("key", entry.alias("entry")).union(telling.select("key", entry))
    both.groupBy("key").agg(F.array_sort(F.collect_list("entry")).alias("entries")).write.parquet(f"{root}/entries")
    entries = spark.read.parquet(f"{root}/entries")
    none = F.array().cast(entries.schema["entries"].dataType)
    keyed = docs.withColumn("personal", key)
    same = keyed["personal"] == entries["key"]
    return keyed.join(entries, same, "left").select(*(keyed[c] for c in docs.columns), F.coalesce(entries["entries"], none).alias("personal"))


def hide(text: Column, personal: Column) -> Column:
    """``text`` with each finding replaced by its form. Where findings overlap, the first one's form stands for all."""
    ordered = F.array_sort(F.transform(personal, lambda x: F.struct(x["start"], x["end"], x["form"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, x: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        fresh = F.concat(done["text"], between, x["form"])
        return F.struct(F.when(x["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"), F.greatest(done["at"], x["end"]).alias("at"))

    cut = F.aggregate(ordered, start, step, lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(personal) > 0, cut).otherwise(text)


def spans(personal: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(personal, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
