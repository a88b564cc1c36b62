"""Counting which items occur together in groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items of a group that one row holds; larger groups are cut into several such parts.
PART_ITEMS = 256


def _pairs(left: Column, right: Column, same: Column) -> Column:
    """Pairs of an item of ``left`` and one of ``right``, the smaller first; within the same part each pair once."""

    def with_item(a: Column) -> Column:
        partners = F.filter(right, lambda b: ~same | (b > a))
        return F.transform(partners, lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))

    return F.flatten(F.transform(left, with_item))


def count_pairs(rows: DataFrame, group: str, item: str, part_items: int = PART_ITEMS) -> DataFrame:
    """Groups that hold both of two different items: ``a`` (the smaller), ``b`` and ``together``, for all pairs that occur.

    A repeated item counts once per group; rows with a NULL group or item count
    nowhere.  A group's items are dealt to parts of about ``part_items`` by their
    hash, and every two parts meet in a row of their own.  So the pairs of one
    very large group are formed by many tasks, and none ever holds the group.
    """
    items = rows.select(F.col(group).alias("g"), F.col(item).alias("i")).where("g is not null and i is not null").distinct()
    # Only groups of several parts are looked up; all others have part 0 alone.
    large = items.groupBy("g").agg(F.ceil(F.count("*") / part_items).alias("parts")).where("parts > 1")
    dealt = items.join(large, "g", "left").select("g", "i", F.coalesce("parts", F.lit(1)).alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("i"), F.col("parts")))
    parts = dealt.groupBy("g", "parts", "part").agg(F.collect_list("i").alias("items"))
    alone = parts.where("parts = 1").select(_pairs(F.col("items"), F.col("items"), F.lit(True)).alias("pairs"))
    # A part goes once to each part of its group, itself included; the two are told apart by their numbers.
    sent = parts.where("parts > 1").select("g", "part", "items", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    met = sent.groupBy("g", low, high).agg(F.first(F.when(F.col("part") == F.least("part", "other"), F.col("items")), ignorenulls=True).alias("left"), F.first(F.when(F.col("part") == F.greatest("part", "other"), F.col("items")), ignorenulls=True).alias("right"))
    across = met.select(_pairs(F.col("left"), F.col("right"), F.col("low") == F.col("high")).alias("pairs"))
    return alone.union(across).select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("together"))
