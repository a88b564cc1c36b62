"""Numbering the rows of groups of any size in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.llm.staging import Staging

#: ``monotonically_increasing_id`` keeps the row's number within its partition in the low 33 bits.
_ROW_BITS = 33


def ranked(rows: DataFrame, group: str, order: list[Column], stage: Staging) -> DataFrame:
    """``rows`` with ``rank``, from 0 within the group, and ``members``, the group's number of rows. NULL is a group.

    Rows are sorted across tasks by group and order, so a large group spreads
    over many tasks.  Each task's stretch of a group is counted, and the counts
    before it are added to the places inside it.  The rows are written first, as
    sorting reads them twice and they should be worked out once.
    """
    placed = stage.write(rows, "rows").orderBy(F.col(group), *order).withColumn("_place", F.monotonically_increasing_id())
    placed = stage.write(placed.withColumn("_part", F.shiftright("_place", _ROW_BITS)), "placed")
    runs = placed.groupBy(F.col(group).alias("_group"), "_part").agg(F.min("_place").alias("_start"), F.count("*").alias("_run"))
    whole = Window.partitionBy("_group")
    before = F.sum("_run").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # Written, so that Spark knows its size and broadcasts it only if it is small.
    runs = stage.write(runs.select("_group", F.col("_part").alias("_run_part"), (F.coalesce(before, F.lit(0)) - F.col("_start")).alias("_shift"), F.sum("_run").over(whole).alias("members")), "runs")
    joined = placed.join(runs, placed[group].eqNullSafe(runs["_group"]) & (placed["_part"] == runs["_run_part"]))
    return joined.select(*[placed[c] for c in rows.columns], (F.col("_place") + F.col("_shift")).alias("rank"), "members")
