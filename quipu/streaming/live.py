"""Live aggregates over the loan table read as a stream.

The loan table is read as a file stream: its existing partitions first, then
every partition a writer publishes.  Running aggregates keep their state in a
checkpoint inside the table, and after every micro-batch the complete result
is written to a folder of its own and the result table is pointed to it, so
readers always see a whole, current answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quipu.session import ensure_database, hadoop_fs, quote_name
from quipu.sources.catalog import default_location, save_table, table_exists
from quipu.streaming.loan_table import LOAN_COLUMNS, query_name, table_location
from quipu.streaming.writers import drop_redeliveries


def stream_table(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A catalog table as a stream: the files it holds, then every file added
    to it, at most ``files_per_batch`` files per micro-batch when given."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.table(table)


def stream_loan_table(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The loan table as a stream of its rows: the rows it holds, then every
    partition a writer publishes."""
    return stream_table(spark, table, files_per_batch).select(*LOAN_COLUMNS)


def stream_group_count(stream: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    """Running row count per group of a stream (partial counts per task, the
    running totals in the query's state)."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def counts_by_origin(stream: DataFrame) -> DataFrame:
    """Running row count per origin (``type``)."""
    return stream_group_count(stream, ["type"])


def totals_by_state(stream: DataFrame) -> DataFrame:
    """Running loans, funded total and paid total per state."""
    return stream.groupBy("addr_state").agg(
        F.count(F.lit(1)).alias("prestamos"),
        F.sum(F.col("funded_amnt").cast("long")).alias("funded_total"),
        F.sum("paid_amnt").alias("paid_total"),
    )


def loans_by_hour(stream: DataFrame) -> DataFrame:
    """Running loans and amounts per writer and clock hour of the record's own timestamp.

    A record counts once, however often it is delivered, and in its own hour,
    however late.  Amounts are added as decimals, so the totals are the same for
    any order of arrival.
    """
    hour = F.expr("make_timestamp_ntz(year(timestamp), month(timestamp), day(timestamp), hour(timestamp), 0, 0)")
    return drop_redeliveries(stream, ["type", "value"]).groupBy("type", hour.alias("hora")).agg(
        F.count(F.lit(1)).alias("prestamos"),
        F.sum(F.col("funded_amnt").cast("long")).alias("funded_total"),
        F.sum(F.col("paid_amnt").cast("decimal(28, 14)")).cast("double").alias("paid_total"),
    )


def results_folder(spark: SparkSession, table: str) -> str:
    """The folder beside a result table that holds its results and the state they are made from."""
    return f"{default_location(spark, table)}_resultados"


def publish_result(rows: DataFrame, table: str) -> str:
    """Let ``table`` hold exactly ``rows``, from one moment to the next; returns the folder they lie in."""
    spark = rows.sparkSession
    ensure_database(spark, table.split(".")[0])
    folder = f"{results_folder(spark, table)}/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE TABLE {quote_name(table)} USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return folder


class CompleteResult:
    """``foreachBatch`` sink: publish the complete result of each batch, and optionally
    keep it, tagged with the batch id, in a progress table.

    A batch that is run again after a stop replaces what it left before.  Readers
    that began with the previous result can finish; older ones of this run are removed.
    """

    def __init__(self, result_table: str, progress_table: str | None = None):
        self.result_table = result_table
        self.progress_table = progress_table
        self.folders: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.folders.append(publish_result(batch, self.result_table))
        if self.progress_table:
            # The published files hold the aggregate, so it is not worked out again.
            part = f"{table_location(spark, self.progress_table)}/batch_id={int(batch_id)}"
            spark.read.schema(batch.schema).parquet(self.folders[-1]).write.mode("overwrite").parquet(part)
            spark.sql(f"ALTER TABLE {quote_name(self.progress_table)} ADD IF NOT EXISTS PARTITION (batch_id = {int(batch_id)})")
        if len(self.folders) > 2:
            fs, old = hadoop_fs(spark, self.folders.pop(0))
            fs.delete(old, True)


def create_progress_table(spark: SparkSession, result: DataFrame, table: str) -> None:
    """An empty table for the results of all micro-batches, one part per batch."""
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in result.schema)
    save_table(spark.createDataFrame([], f"{columns}, batch_id bigint"), table, partition_by=["batch_id"])


def keep_result(
    aggregate: DataFrame,
    checkpoint: str,
    name: str,
    result_table: str,
    progress_table: str | None = None,
    once: bool = True,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and keep its result in a table."""
    writer = (
        aggregate.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(CompleteResult(result_table, progress_table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def start_live(
    aggregate: DataFrame,
    table: str,
    name: str,
    result_table: str,
    progress_table: str | None = None,
    once: bool = True,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Run a streaming aggregate over the loan table; its state belongs to that table."""
    checkpoint = f"{table_location(aggregate.sparkSession, table)}/_checkpoints/{name}"
    return keep_result(aggregate, checkpoint, query_name(table, f"live {name}"), result_table, progress_table, once, interval)
