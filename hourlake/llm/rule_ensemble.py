"""A text quality classifier made of weighted rules that run as plain column expressions.

Shallow trees are fitted to statistics of labelled texts. Every path from a root to a node
is a rule: a few comparisons that must all hold. A lasso logistic regression then
weighs the rules and drops most of them. What is left is a sum of weighted conditions,
compiled into one Spark column, so scoring a corpus needs no model library on the executors.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.texts import SPACES
from hourlake.session import scratch_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_of(text: Column, letters: str) -> Column:
    """How many characters of ``text`` are among ``letters``."""
    return F.char_length(text) - F.char_length(F.translate(text, letters, ""))


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text in any language; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    found = F.filter(F.split(text, SPACES), lambda w: w != "")
    count = F.greatest(F.size(found), F.lit(1))
    lines = F.split(text, "\n")
    return {
        "words": F.size(found).cast("double"),
        "chars_per_word": chars / count,
        # Distinct words fall with a text's length; the ratio of logarithms hardly does.
        "variety": F.log1p(F.size(F.array_distinct(found)).cast("double")) / F.log1p(count.cast("double")),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": _count_of(text, "#*$%&<>") / chars,
        "bars": _count_of(text, "|") / chars,
        "exclamations": _count_of(text, "!") / chars,
        "capitals": _count_of(text, UPPER) / chars,
    }


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.threshold if self.above else F.col(self.statistic) <= self.threshold


class RuleModel(NamedTuple):
    """Weighted rules; a rule is the set of its conditions."""

    intercept: float
    rules: dict[frozenset[Condition], float]

    def score(self) -> Column:
        """The probability of label 1, from 0 to 1, over the columns of :func:`statistics`."""
        terms = (F.when(_all(rule), weight).otherwise(0.0) for rule, weight in self.rules.items())
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def _all(rule: frozenset[Condition]) -> Column:
    return reduce(Column.__and__, (c.column() for c in sorted(rule)))


def tree_rules(description: str, names: list[str]) -> list[frozenset[Condition]]:
    """The paths to every node but the roots, from a forest's debug text."""
    rules: dict[frozenset[Condition], None] = {}
    path: list[Condition] = []
    for indent, feature, sign, value in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", description, re.M):
        depth = len(indent) - 4  # a forest indents the first conditions of its trees by four
        path = [*path[:depth], Condition(names[int(feature)], sign == ">", float(value))]
        rules[frozenset(path)] = None
    return list(rules)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> RuleModel:
    """Learn from the ``label`` (0 or 1) that ``labels`` holds for some ids.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their ids, so
    fitting takes the same time on any corpus. Null labels and ids are left out. With one kind
    of label only, or none, the model is that label's constant (0.5 without labels).
    """
    spark = docs.sparkSession
    known = labels.where(F.col("label").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col("label").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("id", F.lit(seed)), "id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    path = scratch_dir(spark, "statistics") + "/labelled"
    stats = statistics(F.col("text"))
    texts.select("label", *(c.alias(n) for n, c in stats.items())).repartition(4).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0: -20.0, 1: 20.0}.get(next(iter(counts), None), 0.0), {})

    names = list(stats)
    trees = RandomForestClassifier(labelCol="label", numTrees=12, maxDepth=3, minInstancesPerNode=5, featureSubsetStrategy="0.6", seed=seed)
    forest = trees.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleModel(0.0, {})
    held = rows.select("label", *(_all(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)))
    matrix = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(held)
    matrix = matrix.select("label", "features").cache()
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=0.002, maxIter=60).fit(matrix)
    matrix.unpersist()
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleModel(float(lasso.intercept), weights)


def score(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """``docs`` with its ``score`` from 0 to 1; an input column of that name is replaced."""
    kept = [c for c in docs.columns if c != "score"]
    measured = docs.select(F.struct(*kept).alias("row"), *(c.alias(n) for n, c in statistics(F.col(text_col)).items()))
    return measured.select("row.*", model.score().alias("score"))
