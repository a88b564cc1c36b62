"""Streams that feed the loan table: sources, enrichment, conforming and writers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quipu.functions.draws import LOAN_STATES, category_value, draw
from quipu.streaming.loan_table import (
    LOAN_SCHEMA,
    BatchPublisher,
    conform,
    published_batches_exist,
    query_name,
    writer_checkpoint,
)
from quipu.session import hadoop_fs, path_exists


def stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``: one file, or a folder that part files arrive in."""
    fs, location = hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(location).isFile():
        # A stream reads folders only: take the one that holds the file, and no other file in it.
        reader, path = reader.option("pathGlobFilter", location.getName()), location.getParent().toString()
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_sequence(spark: SparkSession, rows: int = 100, per: str = "second") -> DataFrame:
    """Ticks ``(timestamp, value)`` with ``value`` counting from 0.

    ``per="second"`` emits ``rows`` per second of wall time; ``per="batch"``
    emits exactly ``rows`` per micro-batch, which makes runs repeatable.
    ``timestamp`` is the emission time as wall-clock time in the session's
    time zone (``timestamp_ntz``), like the loan table's.
    """
    if per == "second":
        ticks = spark.readStream.format("rate").option("rowsPerSecond", rows).load()
    elif per == "batch":
        ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows).load()
    else:
        raise ValueError("per must be 'second' or 'batch'")
    return ticks.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


def stream_enrich(stream: DataFrame, key: str, origin: str | None = None, seed: int = 0) -> DataFrame:
    """Turn numbered ticks into stand-in loans with repeatable amounts and states.

    loan_id = 1000 + key; funded_amnt = int(draw(seed, key) * 3000 + 2000);
    paid_amnt = funded_amnt - draw(seed + 1, key) * 200; addr_state picked
    evenly from CA, TX, NY, WA with draw(seed + 2, key).  ``type`` is
    ``origin`` when given, else kept from the stream.
    """
    funded = F.floor(draw(seed, key) * F.lit(3000.0) + F.lit(2000.0)).cast("int")
    out = (
        stream.withColumn("loan_id", F.lit(1000).cast("long") + F.col(key).cast("long"))
        .withColumn("funded_amnt", funded)
        .withColumn("paid_amnt", F.col("funded_amnt") - draw(seed + 1, key) * F.lit(200.0))
        .withColumn("addr_state", category_value(F.col(key), LOAN_STATES, seed + 2))
    )
    if origin is not None:
        out = out.withColumn("type", F.lit(origin))
    return out


def drop_redeliveries(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows whose ``keys`` were already delivered, in this or any earlier batch.

    The delivered keys live in the query's state store (partitioned by key
    hash across tasks and checkpointed with each batch), so a replayed batch
    drops exactly what it dropped the first time.  Every key is kept for the
    life of the query, since a record may come again at any time; with the
    RocksDB state store that state may outgrow memory.
    """
    return stream.dropDuplicates(keys)


def start_writer(
    stream: DataFrame,
    table: str,
    writer: str,
    once: bool = True,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Append ``stream`` to the loan table, checkpointed, one partition per batch.

    The stream is conformed to the table first; one that lacks a column or
    has one of another type is refused before anything is written.  ``once``
    processes what is available and stops; otherwise a batch runs every
    ``interval``.
    """
    spark = stream.sparkSession
    rows = conform(stream, LOAN_SCHEMA)
    checkpoint = writer_checkpoint(spark, table, writer)
    if published_batches_exist(spark, table, writer) and not path_exists(spark, checkpoint):
        raise RuntimeError(
            f"writer {writer} has published batches but no checkpoint; "
            "restarting it would publish them again"
        )
    query = (
        rows.writeStream.queryName(query_name(table, f"writer {writer}"))
        .foreachBatch(BatchPublisher(spark, table, writer))
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if once else query.trigger(processingTime=interval)
    return query.start()


def fan_in(streams: Mapping[str, DataFrame], table: str, once: bool = True) -> list[StreamingQuery]:
    """Start one writer per stream, all appending to ``table`` at the same time.

    Writer names must be distinct; each keeps its own checkpoint.
    """
    names = list(streams)
    if len(set(names)) != len(names):
        raise ValueError(f"writer names repeat: {names}")
    return [start_writer(stream, table, name, once=once) for name, stream in streams.items()]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
