"""Numbered orderings: top-k reports, a globally numbered sort, running totals, ranking quality.

A window over a whole table or a large group would pull all its rows into one
task, so no operator here uses one over the full data:

* ``top_k`` keeps only ``k`` rows per task (``TakeOrderedAndProject``) and
  numbers those ``k``;
* ``numbered_sort`` range-partitions and sorts, materialises the sorted rows
  under ``spark.checkpoint.dir``, counts the rows of each partition and adds
  each partition's offset to the row's index within its partition.  Only one
  small row per partition is broadcast;
* ``running_total`` sorts in the same way and adds to each row's total within
  its partition the sums of the group's earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.session import ensure_checkpoint_dir

INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "posicion") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``out`` (an int)."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(out, *[c for c in df.columns]).orderBy(out)


def numbered_sort(df: DataFrame, order: Sequence[Column], out: str = "posicion") -> DataFrame:
    """All rows in one global ``order`` with ``out`` = 1, 2, ... as a bigint."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ordered.select(
        F.shiftright(mid, INDEX_BITS).alias("_part"),
        (mid.bitwiseAND((1 << INDEX_BITS) - 1)).alias("_idx"),
        *df.columns,
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_idx") + F.lit(1)).alias(out), *df.columns
    )
    return numbered


def running_total(df: DataFrame, group: str, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows that come before in ``order`` (0 for the first).

    Groups may be of any size: no task takes more than its share of the sorted
    table.  A NULL group is a group; ``value`` must not be NULL.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(F.col(group), *order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_id", INDEX_BITS))
    inside = Window.partitionBy(group, "_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum(value).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select("_group", "_of", F.coalesce(earlier, F.lit(0)).alias("_start"))
    summed = placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = summed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.select(*df.columns, (F.col("_start") + F.col("_inside")).alias(out))


def roc_area(rows: DataFrame, group: str, score: str, positive: Column, out: str = "auc") -> DataFrame:
    """Exact area under the ROC curve per ``group``: among all pairs of a positive and a negative row, the
    share in which the positive one scores higher, equal scores counting half.

    NULL for groups without such a pair; rows with a NULL score don't count.
    Rows are first reduced to one per group and score, and counts are whole
    numbers of up to 38 digits, so the area is exact for groups of any size.
    """
    hits = F.sum(F.when(positive, 1).otherwise(0))
    levels = rows.where(F.col(score).isNotNull()).groupBy(group, score).agg(hits.alias("_hits"), (F.count("*") - hits).alias("_misses"))
    ranked = running_total(levels, group, [F.col(score)], "_misses", "_below")
    won = F.expr("cast(_hits as decimal(18, 0)) * cast(2 * _below + _misses as decimal(19, 0))")
    totals = ranked.groupBy(group).agg(F.sum(won).cast("double").alias("_won"), F.sum("_hits").alias("_hits"), F.sum("_misses").alias("_misses"))
    pairs = F.col("_hits").cast("double") * F.col("_misses")
    return totals.select(group, F.when(pairs > 0, F.col("_won") / (2 * pairs)).alias(out))


def exact_median(rows: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """The median of ``value`` per ``group``; the mean of the two middle ones for an even number of rows.

    Rows are first reduced to one per group and value, whose places follow from
    a running total, so no task holds a whole group.  Rows with a NULL group or
    value don't count.
    """
    levels = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    placed = running_total(levels, group, [F.col(value)], "_n", "_before")
    totals = placed.groupBy(group).agg(F.sum("_n").alias("_total"))
    # A level holds the places _before + 1 to _before + _n; the middle ones are (total + 1) div 2 and total div 2 + 1.
    middle = [F.expr(f"max(if({place} > _before and {place} <= _before + _n, `{value}`, null))") for place in ("(_total + 1) div 2", "(_total div 2 + 1)")]
    return placed.join(totals, group).groupBy(group).agg(((middle[0] + middle[1]) / 2).alias(out))


def with_previous(rows: DataFrame, group: str, order: str, value: str, out: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out``: the ``value`` of the row before in the group by ``order``, a whole number; NULL for the first.

    Groups are cut into blocks of ``order``.  The first row of a block follows the
    last row of the nearest earlier block, of which only that row is looked up,
    so no task sorts a whole group.
    """
    blocks = rows.withColumn("_block", F.floor(F.col(order) / block))
    last = blocks.groupBy(group, "_block").agg(F.max_by(value, order).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(group).orderBy("_block"))
    starts = last.select(F.col(group).alias("_group"), F.col("_block").alias("_of"), earlier.alias("_earlier"))
    inside = Window.partitionBy(group, "_block").orderBy(order)
    placed = blocks.withColumn("_row", F.row_number().over(inside)).withColumn("_inside", F.lag(value).over(inside))
    joined = placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")), "left")
    return joined.select(*rows.columns, F.when(F.col("_row") == 1, F.col("_earlier")).otherwise(F.col("_inside")).alias(out))
