"""The loan table: one Parquet table that a batch seed and several streams append to.

Layout: a catalog table partitioned by ``writer`` and ``batch_id``.  Each
writer (the batch seed is one more writer) publishes each micro-batch as its
own partition folder ``writer=<w>/batch_id=<n>``:

1. the batch is written to a staging folder ``_staging/...`` inside the table
   location (names starting with ``_`` are invisible to readers);
2. the staging folder is renamed to its partition folder in one step, so
   readers see a whole batch or none of it;
3. if the partition folder already exists the batch is a replay after a
   restart and nothing is written (rewriting would give the files new names
   and a file-stream reader would count them twice); the batch is still run
   into the no-op sink so stateful steps upstream commit their state;
4. the partition is registered in the catalog on every attempt, replays
   included, so batch readers see it.

Writer checkpoints live under ``_checkpoints/<writer>`` inside the table, so
replacing the table (a new seed) also starts every writer afresh; replace it
only while its writers and stream readers are stopped.  The
rename must be atomic, as on HDFS or a local disk; on object stores use a
transactional table format instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quipu.functions.pricing import stamp_origin
from quipu.session import hadoop_fs, path_exists, quote_name
from quipu.sources.catalog import save_table, table_location

LOAN_TABLE = "quipu_loans.prestamos"
SEED_WRITER = "batch"

# The loan table's columns, in order, with their types.
LOAN_SCHEMA = StructType(
    [
        StructField("loan_id", LongType(), True),
        StructField("funded_amnt", IntegerType(), True),
        StructField("paid_amnt", DoubleType(), True),
        StructField("addr_state", StringType(), True),
        StructField("type", StringType(), True),
        StructField("timestamp", TimestampNTZType(), True),
    ]
)
LOAN_COLUMNS = LOAN_SCHEMA.names
PARTITION_COLUMNS = ["writer", "batch_id"]
STORED_SCHEMA = (
    StructType(list(LOAN_SCHEMA.fields))
    .add("writer", StringType(), True)
    .add("batch_id", LongType(), True)
)


def loan_rows(spark: SparkSession, table: str = LOAN_TABLE) -> DataFrame:
    """The loan table's rows, without the writer and batch columns."""
    spark.catalog.refreshTable(table)
    return spark.read.table(table).select(*LOAN_COLUMNS)


def query_name(table: str, role: str) -> str:
    """Name of a streaming query that writes or reads ``table``."""
    return f"{table} {role}"


def active_streams(spark: SparkSession, table: str) -> list[str]:
    """Names of this session's running streaming queries on ``table``."""
    prefix = query_name(table, "")
    return [q.name for q in spark.streams.active if q.name and q.name.startswith(prefix)]


def create_loan_table(spark: SparkSession, table: str, seed: DataFrame | None = None) -> DataFrame:
    """Replace ``table`` with an empty loan table, or with ``seed`` (already
    stamped, six loan columns) as the seed writer's batch 0.

    Refused while a streaming query of this session writes or reads the
    table: replacing it would remove the files and checkpoints under it.
    """
    running = active_streams(spark, table)
    if running:
        raise RuntimeError(f"stop the streams on {table} before replacing it: {', '.join(running)}")
    if seed is None:
        rows = spark.createDataFrame([], STORED_SCHEMA)
    else:
        rows = conform(seed, LOAN_SCHEMA).select(
            *LOAN_COLUMNS, F.lit(SEED_WRITER).alias("writer"), F.lit(0).cast("long").alias("batch_id")
        )
    save_table(rows, table, partition_by=PARTITION_COLUMNS)
    return loan_rows(spark, table)


def seed_loan_table(spark: SparkSession, snapshot: DataFrame, table: str = LOAN_TABLE) -> DataFrame:
    """Replace the loan table with the snapshot rows, stamped 'batch' and the load time."""
    stamped = stamp_origin(
        snapshot.select("loan_id", "funded_amnt", "paid_amnt", "addr_state"), SEED_WRITER
    )
    return create_loan_table(spark, table, stamped)


def check_schema(df: DataFrame, schema: StructType) -> None:
    """Refuse a frame lacking a column of ``schema`` or holding it with another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError("stream does not fit the table: " + "; ".join(problems))


def conform(df: DataFrame, schema: StructType = LOAN_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``'s columns in order, after checking their types.

    Extra columns are dropped, never written.
    """
    check_schema(df, schema)
    return df.select(*schema.names)


class BatchPublisher:
    """``foreachBatch`` function that publishes each micro-batch exactly once."""

    def __init__(self, spark: SparkSession, table: str, writer: str):
        self.table = table
        self.writer = writer
        self.location = table_location(spark, table)

    def partition_path(self, batch_id: int) -> str:
        return f"{self.location}/writer={self.writer}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dest = self.partition_path(batch_id)
        if path_exists(spark, dest):
            # A replay: the rows are already published.  The batch is still
            # run (into the no-op sink) so that stateful steps upstream, such
            # as dropping redeliveries, commit their state for this batch.
            batch.write.format("noop").mode("overwrite").save()
        else:
            stage = f"{self.location}/_staging/{self.writer}-{batch_id}-{uuid.uuid4().hex}"
            batch.select(*LOAN_COLUMNS).write.parquet(stage)
            fs, dest_path = hadoop_fs(spark, dest)
            fs.mkdirs(dest_path.getParent())
            _, stage_path = hadoop_fs(spark, stage)
            if not fs.rename(stage_path, dest_path) and not fs.exists(dest_path):
                raise OSError(f"could not publish batch {batch_id} of writer {self.writer}")
        spark.sql(
            f"ALTER TABLE {quote_name(self.table)} ADD IF NOT EXISTS "
            f"PARTITION (writer = '{self.writer}', batch_id = {int(batch_id)})"
        )


def writer_checkpoint(spark: SparkSession, table: str, writer: str) -> str:
    return f"{table_location(spark, table)}/_checkpoints/{writer}"


def published_batches_exist(spark: SparkSession, table: str, writer: str) -> bool:
    return path_exists(spark, f"{table_location(spark, table)}/writer={writer}")
