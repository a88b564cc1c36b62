"""Streaming loan jobs: conform, enrich, fan two writers into the loan table, live counts.

The two writers' records arrive in ``loan_stream`` (``type`` names the writer,
``value`` numbers its records; a redelivered record repeats both).  Each job
here runs its streams until the available input is consumed and returns the
resulting table, so it can be scheduled like a batch job; the same functions
with ``once=False`` keep running on a processing-time trigger.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quipu.plans.loans import loan_seed
from quipu.session import read_input, run_table
from quipu.sources.catalog import table_exists
from quipu.streaming.live import (
    counts_by_origin,
    create_progress_table,
    keep_result,
    loans_by_hour,
    publish_result,
    results_folder,
    start_live,
    stream_loan_table,
    totals_by_state,
)
from quipu.streaming.loan_table import (
    LOAN_TABLE,
    create_loan_table,
    loan_rows,
    seed_loan_table,
)
from quipu.streaming.writers import (
    await_all,
    drop_redeliveries,
    fan_in,
    start_writer,
    stream_enrich,
    stream_files,
)

CONFORMED_TABLE = "quipu_loans.prestamos_conformados"
SIMULATED_TABLE = "quipu_loans.prestamos_simulados"
COUNTS_TABLE = "quipu_loans.conteo_por_origen"
PROGRESS_TABLE = "quipu_loans.conteo_por_origen_avance"
STATE_TOTALS_TABLE = "quipu_loans.totales_por_estado"
HOURLY_TABLE = "quipu_loans.prestamos_por_hora"


def loan_stream_schema(spark: SparkSession, data_dir: str) -> StructType:
    """The schema of the arriving loan records."""
    return read_input(spark, data_dir, "loan_stream").schema


def arriving_loans(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``loan_stream``, one file or a folder of part files, read as a stream."""
    schema = loan_stream_schema(spark, data_dir)
    return stream_files(spark, f"{data_dir.rstrip('/')}/loan_stream.parquet", schema, files_per_batch)


def conform_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the arriving stream to the loan table's six columns and append it
    (redeliveries included) to a fresh table; return that table's rows."""
    table = run_table(CONFORMED_TABLE)
    create_loan_table(spark, table)
    query = start_writer(arriving_loans(spark, data_dir), table, "llegadas")
    await_all([query])
    return loan_rows(spark, table)


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in loans from each writer's numbered ticks, one per (type, value)."""
    table = run_table(SIMULATED_TABLE)
    create_loan_table(spark, table)
    ticks = arriving_loans(spark, data_dir).select("type", "value", "timestamp")
    loans = stream_enrich(drop_redeliveries(ticks, ["type", "value"]), "value")
    await_all([start_writer(loans, table, "simulados")])
    return loan_rows(spark, table)


def writer_streams(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """One stream per writer that has delivered records, each without its redelivered ones.

    Writers are named after the ``type`` they deliver; there are as many as
    source systems, not as records.
    """
    arriving = arriving_loans(spark, data_dir)
    origins = [r["type"] for r in read_input(spark, data_dir, "loan_stream").select("type").distinct().orderBy("type").collect()]
    streams = {}
    for origin in origins:
        name = re.sub(r"[^a-z0-9]+", "_", origin.lower())
        name = name if name not in streams else f"{name}_{len(streams)}"
        streams[name] = drop_redeliveries(arriving.where(F.col("type") == origin), ["type", "value"])
    return streams


def seed_and_fan_in(spark: SparkSession, data_dir: str, table: str) -> None:
    """Seed a loan table from the snapshot, then run all writers to the end of their input."""
    seed_loan_table(spark, loan_seed(spark, data_dir), table)
    await_all(fan_in(writer_streams(spark, data_dir), table))


def fan_in_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed this run's loan table, then append all writers concurrently, exactly once."""
    table = run_table(LOAN_TABLE)
    seed_and_fan_in(spark, data_dir, table)
    return loan_rows(spark, table)


def _live_while_writing(
    spark: SparkSession,
    data_dir: str,
    aggregate_of,
    name: str,
    result_table: str,
    progress_table: str | None = None,
) -> DataFrame:
    """Seed this run's loan table, start a live aggregate over it, run all writers while
    it runs, then let it catch up and return its final result."""
    table = run_table(LOAN_TABLE)
    seed_loan_table(spark, loan_seed(spark, data_dir), table)
    # No cap on files per micro-batch: each micro-batch takes every batch
    # published so far, whole, never part of one.
    live_stream = stream_loan_table(spark, table)
    aggregate = aggregate_of(live_stream)
    # The result starts empty: a table with no rows yet gives no micro-batch.
    publish_result(spark.createDataFrame([], aggregate.schema), result_table)
    if progress_table:
        create_progress_table(spark, aggregate, progress_table)
    live = start_live(aggregate, table, name, result_table, progress_table, once=False, interval="0 seconds")
    try:
        await_all(fan_in(writer_streams(spark, data_dir), table))
        live.processAllAvailable()
    finally:
        live.stop()
    spark.catalog.refreshTable(result_table)
    return spark.read.table(result_table)


def counts_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-origin counts of the loan table while the writers append; final counts."""
    return _live_while_writing(spark, data_dir, counts_by_origin, "counts_by_origin", run_table(COUNTS_TABLE))


def counts_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intermediate set of per-origin counts, tagged with its micro-batch."""
    progress = run_table(PROGRESS_TABLE)
    _live_while_writing(spark, data_dir, counts_by_origin, "counts_progress", run_table(COUNTS_TABLE), progress)
    spark.catalog.refreshTable(progress)
    return spark.read.table(progress).select("batch_id", "type", "count")


def state_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running loans and totals per state over the loan table; final result."""
    return _live_while_writing(spark, data_dir, totals_by_state, "state_totals", run_table(STATE_TOTALS_TABLE))


def follow_hours(arriving: DataFrame, table: str = HOURLY_TABLE, once: bool = True) -> DataFrame:
    """Bring the hourly totals in ``table`` up to date with the records that have arrived.

    Called again with the same table, it goes on where it stopped.
    """
    spark = arriving.sparkSession
    hours = loans_by_hour(arriving)
    if not table_exists(spark, table):
        publish_result(spark.createDataFrame([], hours.schema), table)
    query = keep_result(hours, f"{results_folder(spark, table)}/_checkpoint", table, table, once=once)
    if once:
        await_all([query])
        spark.catalog.refreshTable(table)
    return spark.read.table(table)


def hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and amounts per writer and hour of issue once all records have been read."""
    return follow_hours(arriving_loans(spark, data_dir), run_table(HOURLY_TABLE))


# ----------------------------------------------------------- equivalent SQL
# Final results of the streaming jobs in DuckDB SQL over the input tables.

CONFORMED_ROWS_SQL = """
SELECT loan_id, funded_amnt, paid_amnt, addr_state, type, "timestamp" FROM loan_stream"""

_TABLE_ROWS = """WITH delivered AS (
  SELECT DISTINCT ON (type, value) * FROM loan_stream
),
table_rows AS (
  SELECT 'batch' AS type, addr_state, funded_amnt, paid_amnt FROM loan_seed
  UNION ALL
  SELECT type, addr_state, funded_amnt, paid_amnt FROM delivered
)
"""

STREAMED_ROWS_SQL = """
SELECT DISTINCT ON (type, value) loan_id, funded_amnt, paid_amnt, addr_state, type, "timestamp"
FROM loan_stream"""

COUNTS_BY_ORIGIN_SQL = _TABLE_ROWS + "SELECT type, count(*) AS count FROM table_rows GROUP BY type"

STATE_TOTALS_SQL = _TABLE_ROWS + """
SELECT addr_state, count(*) AS prestamos, sum(funded_amnt)::BIGINT AS funded_total,
       sum(paid_amnt) AS paid_total
FROM table_rows GROUP BY addr_state"""

ENRICHED_LOANS_SQL = """
WITH ticks AS (SELECT DISTINCT ON (type, value) type, value, "timestamp" FROM loan_stream),
draws AS (
  SELECT *,
    ('0x' || substr(md5('0:' || value::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS d0,
    ('0x' || substr(md5('1:' || value::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS d1,
    ('0x' || substr(md5('2:' || value::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS d2
  FROM ticks)
SELECT 1000 + value AS loan_id,
       floor(d0 * 3000.0 + 2000.0)::INTEGER AS funded_amnt,
       floor(d0 * 3000.0 + 2000.0)::INTEGER - d1 * 200.0 AS paid_amnt,
       ['CA', 'TX', 'NY', 'WA'][floor(d2 * 4)::INTEGER + 1] AS addr_state,
       type, "timestamp"
FROM draws"""


HOURLY_SQL = """
SELECT type, date_trunc('hour', "timestamp")::TIMESTAMP AS hora, count(*) AS prestamos,
       sum(funded_amnt)::BIGINT AS funded_total, sum(paid_amnt) AS paid_total
FROM (SELECT DISTINCT ON (type, value) * FROM loan_stream) GROUP BY type, hora"""
