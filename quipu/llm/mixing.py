"""Mixing the sources of a corpus to target weights.

Every source gets a target number of words, so all its documents are expected
equally often in the mix: target / source size times.  Systematic sampling turns
expected into whole copies: the expected copies of a source's documents are
summed up one document after the other, one random offset is added, and a
document is taken once for every whole number that its part of the sum crosses.

Documents are summed up from small ones to large ones and back to small ones.
Neighbours then have about the same size, so what one document gets too much the
next one gets too little, and the words taken stay near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm.ranks import ranked
from quipu.llm.staging import Staging
from quipu.session import read_input

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_COPIES = 3

_OFFSETS = 1 << 20


def words_in(text: str) -> Column:
    """Number of words, runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``: the words that the mix should take from it.

    Sources take turns with the weights in the order of their names, NULL last,
    and share as many words as there are.  No target exceeds ``most`` times the
    source's size; what is cut off goes to the other sources by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights)))))
    weighted = weighted.withColumn("full", F.lit(float(most)) * F.col("source_size"))
    # Each unit of weight gets the same number of words from all sources that are not full.
    # If the sources that fill up first are full, the others share the rest: the largest such share is the right one.
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    full_before = F.coalesce(F.sum("full").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - full_before) / still_open
    shared = weighted.withColumn("share", share).withColumn("share", F.max("share").over(everything))
    return shared.select("source", "source_size", F.least(F.col("weight") * F.col("share"), "full").alias("target"))


def with_copies(docs: DataFrame, source: Column, size: Column, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc`` (all columns of ``docs``), ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    The same documents, weights and ``seed`` give the same copies, however the
    rows are distributed.  Documents of size 0 may be taken, but add nothing.  A
    NULL source is a source of its own; equal rows count one by one.
    """
    stage = Staging(docs.sparkSession, "mixing")
    sized = docs.select(F.struct("*").alias("doc"), source.alias("source"), size.alias("size"))
    placed = ranked(sized, "source", [F.col("size"), F.xxhash64("doc")], stage)
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage.write(source_targets(totals, weights, most), "targets").withColumnRenamed("source", "target_source")
    # Every other document on the way up to the largest, the rest on the way down.
    place = F.when(F.col("rank") % 2 == 0, F.col("rank") / 2).otherwise(F.col("members") - 1 - (F.col("rank") - 1) / 2)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSETS)) + 0.5) / _OFFSETS
    crossed = F.floor(rate * (place + 1) + offset) - F.floor(rate * place + offset)
    mixed = placed.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    return mixed.select("doc", "source", "size", "source_size", "target", crossed.alias("copies"))


def mixture(docs: DataFrame, source_col: str, text_col: str, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = with_copies(docs, F.col(source_col), words_in(text_col), weights, most, seed).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", words_in("text").alias("size"))
    taken = with_copies(docs, F.col("source"), F.col("size"))
    return taken.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
