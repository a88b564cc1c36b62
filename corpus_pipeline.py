"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's documents.  All but
the last return the columns of ``documents``; further columns are left out.
Documents may repeat, have no id or no text; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import bpe, decontamination, near_dedup, quality, substring_dedup
from quipu.session import read_input, run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A NULL text scores as an empty one."""
    score = quality.quality_score(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"), "doc_id", "text")
    return docs.where(score >= quality.ACCEPTED).select(*COLUMNS)


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add ``key``, which tells documents apart: their id or, if any id repeats, a hash of id and text. NULL ids have none."""
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn("key", F.col("doc_id"))
    return docs.withColumn("key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.coalesce("text", F.lit("")))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group. Documents without words or id all stay.

    Rows with equal id and text are one document and become one row; a NULL text
    equals an empty one.  Different texts under one id are documents of their own.
    """
    keyed = _with_keys(docs)
    classes = near_dedup.near_duplicate_classes(keyed, "key", "text")
    if keyed.where("key <> doc_id").isEmpty():
        dropped = classes.where("class_id < key").select("key")
        return keyed.join(dropped, "key", "left_anti").select(*COLUMNS)
    members = classes.where("key is not null").distinct().join(keyed.select("key", "doc_id").distinct(), "key")
    first = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "key"))["key"].alias("key"))
    rest = [c for c in COLUMNS if c != "doc_id"]
    kept = keyed.join(first, "key", "left_semi").groupBy("doc_id", "key").agg(F.min(F.struct(*rest)).alias("rest"))
    return kept.select("doc_id", "rest.*").unionByName(docs.where("doc_id is null").select(*COLUMNS))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; a document may end up empty but stays."""
    kept = substring_dedup.remove_repeats(docs, "doc_id", "text", keep_layout=True, carry=("lang", "source"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark passages. Those without an id are judged by their text alike."""
    keyed = _with_keys(docs).withColumn("key", F.coalesce("key", F.xxhash64(F.lit("no id"), "text")))
    found = decontamination.contamination(keyed, "key", "text", read_input(spark, data_dir, "benchmark"), "item_id", "text")
    leaked = decontamination.with_verdict(found).where("contaminated").select("key")
    return keyed.join(leaked, "key", "left_anti").select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, their number and the text decoded from them; an empty text has none."""
    encoded = bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"), "text").drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", accept_quality),
    ("near_dedup", one_of_each_group),
    ("substring_dedup", without_repeats),
    ("decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result stays in this run's folder under ``spark.checkpoint.dir``."""
    folder = run_folder(spark, "corpus")
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
