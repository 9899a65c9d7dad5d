"""The most similar other sets of each set, by the share of members they have in common.

Sets are told apart by who is in them, and only sets that share a member can be
similar. Joining all sets of every member is fine for a member of few sets but not
for one that is in a third of them, so members are taken in two steps, rare ones
first:

1. Sets that share a *rare* member (one of at most ``often`` sets) are paired by a
   join. Their frequent members in common are added from short lists, so these
   similarities are exact, and each set's best ``k`` among them are known.
2. What is still unseen shares frequent members only. For a set of n members of
   which f are frequent, such a similarity is at most f / n. Sets whose k-th best
   is above that are done. For the others, the frequent members decide alone, so sets
   with the same ones and the same size have the same candidates, and of all
   sets with the same frequent members only the ``k + 1`` smallest can be among the
   best. The search joins these few classes, never all sets of a member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.ranking import top_k
from hourlake.session import scratch_dir


def _similarity(shared: str, n: str, other_n: str) -> Column:
    return F.col(shared) / (F.col(n) + F.col(other_n) - F.col(shared))


def _best(pairs: DataFrame, group: list[str], k: int) -> DataFrame:
    return top_k(pairs, group, [F.col("similarity").desc(), F.col("other")], k)


def most_similar(members: DataFrame, k: int = 10, often: int = 300, set_col: str = "set", member_col: str = "member") -> DataFrame:
    """``set_col, rank, other, shared, similarity``: the ``k`` sets of highest similarity above 0 for each set.

    The similarity is the number of shared members divided by that of the members of either set; ties go to the smaller
    ``other``. Repeated rows and rows with a null change nothing. ``often`` only shifts work between the two steps: there are at most
    1 / ``often`` as many frequent members as there are rows.
    """
    spark = members.sparkSession
    root = scratch_dir(spark, "similar-sets")
    pairs = members.select(F.col(set_col).alias("set"), F.col(member_col).alias("member")).where("set is not null and member is not null")
    pairs.distinct().write.parquet(f"{root}/members")
    pairs = spark.read.parquet(f"{root}/members")
    pairs.groupBy("member").count().where(F.col("count") > often).select("member").write.parquet(f"{root}/frequent")
    frequent = spark.read.parquet(f"{root}/frequent").withColumn("frequent", F.lit(True))
    marked = pairs.join(frequent, "member", "left")
    sets = marked.groupBy("set").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.when(F.col("frequent"), F.col("member")))).alias("often"))
    sets.write.parquet(f"{root}/sets")
    sets = spark.read.parquet(f"{root}/sets")

    _rare_pairs(marked.where("frequent is null"), sets, k).write.parquet(f"{root}/near")
    near = spark.read.parquet(f"{root}/near")
    found = near.unionByName(_frequent_pairs(sets, near, k, f"{root}/classes"))
    # A pair can come from both steps; the first one's counts are complete, and so never smaller.
    whole = found.groupBy("set", "other").agg(F.max(F.struct("similarity", "shared")).alias("best")).select("set", "other", "best.*")
    return _best(whole, ["set"], k).select(F.col("set").alias(set_col), "rank", "other", "shared", "similarity")


def _rare_pairs(rare: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """The best of all pairs that share a member of few sets."""
    left, right = rare.select("member", F.col("set").alias("a")), rare.select("member", F.col("set").alias("b"))
    counted = left.join(right, "member").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("rare"))
    a = sets.select(F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("often").alias("often_a"))
    b = sets.select(F.col("set").alias("b"), F.col("n").alias("n_b"), F.col("often").alias("often_b"))
    shared = F.col("rare") + F.size(F.array_intersect("often_a", "often_b"))
    both = counted.join(a, "a").join(b, "b").withColumn("shared", shared).withColumn("similarity", _similarity("shared", "n_a", "n_b"))
    ways = F.inline(F.array(*(F.struct(F.col(x).alias("set"), F.col(y).alias("other")) for x, y in (("a", "b"), ("b", "a")))))
    return _best(both.select(ways, "shared", "similarity"), ["set"], k).drop("rank")


def _frequent_pairs(sets: DataFrame, near: DataFrame, k: int, path: str) -> DataFrame:
    """Candidates that share frequent members, for the sets that could still gain from them.

    A class of sets is named by its smallest one, so that the many rows of its candidates don't carry its list of members.
    The classes are stored at ``path``.
    """
    known = near.groupBy("set").agg(F.count(F.lit(1)).alias("found"), F.min("similarity").alias("least"))
    some = sets.where(F.size("often") > 0)
    unseen = F.size("often") / F.col("n")
    unsure = some.join(known, "set", "left").where(F.col("found").isNull() | (F.col("found") < k) | (F.col("least") <= unseen))
    unsure.groupBy("often", "n").agg(F.min("set").alias("class")).write.parquet(path)
    classes = sets.sparkSession.read.parquet(path)
    # Lists of members compress so well that their size in a shuffle would put all of them in one task.
    apart = some.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "often")
    smallest = top_k(apart, ["often"], [F.col("n"), F.col("set")], k + 1).select(F.col("set").alias("other"), F.col("n").alias("other_n"), F.explode("often").alias("member"))
    met = classes.select("class", "n", F.explode("often").alias("member")).join(smallest, "member")
    counted = met.groupBy("class", "n", "other", "other_n").agg(F.count(F.lit(1)).alias("shared"))
    # One more than k, as a set can be among its own candidates.
    best = _best(counted.withColumn("similarity", _similarity("shared", "n", "other_n")), ["class"], k + 1).drop("n")
    named = unsure.join(classes, ["often", "n"]).select("set", "class")
    return named.join(best, "class").where("set != other").select("set", "other", "shared", "similarity")
