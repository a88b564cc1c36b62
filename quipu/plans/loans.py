"""Loan jobs in batch: seeding the loan table and reporting on the loan snapshot.

The loan table holds ``loan_id, funded_amnt, paid_amnt, addr_state, type,
timestamp``; ``type`` says where a row came from ('batch' for the snapshot
seed, the writer's name for streamed rows).  It is partitioned by writer and
batch so streams can append to it exactly once (see ``quipu.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.functions.draws import LOAN_STATES
from quipu.operators.relational import count_rows, filter_in, reduce_all
from quipu.operators.sketches import approx_quantiles
from quipu.session import read_input, run_table
from quipu.sources.catalog import create_table_as, scan_path_sql
from quipu.sources.local import from_values
from quipu.streaming.loan_table import LOAN_TABLE, seed_loan_table

LOAN_COPY_TABLE = "quipu_loans.prestamos_copia"


def loan_seed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/loan_seed.parquet"


def loan_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan snapshot as delivered."""
    return read_input(spark, data_dir, "loan_seed")


def seed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed this run's loan table with the snapshot rows stamped 'batch' and the load time."""
    return seed_loan_table(spark, loan_seed(spark, data_dir), run_table(LOAN_TABLE))


def seed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed this run's loan table, then count its rows."""
    return count_rows(seed_ingest(spark, data_dir), "total")


def seed_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second loan table created from a query over the snapshot file's path."""
    path = loan_seed_path(data_dir).replace("`", "``")
    return create_table_as(spark, run_table(LOAN_COPY_TABLE), f"SELECT * FROM parquet.`{path}`")


def query_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the snapshot file, queried in SQL by its path."""
    return scan_path_sql(spark, loan_seed_path(data_dir))


def repayment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: loans, funded and paid totals, and the share repaid."""
    paid_known = F.col("paid_amnt").isNotNull()
    return (
        loan_seed(spark, data_dir)
        .groupBy("addr_state")
        .agg(
            F.count(F.lit(1)).alias("prestamos"),
            F.sum(F.col("funded_amnt").cast("long")).alias("funded_total"),
            F.sum("paid_amnt").alias("paid_total"),
            F.sum(F.when(paid_known, F.col("funded_amnt").cast("long"))).alias("_funded_paid"),
        )
        .withColumn("ratio_pagado", F.try_divide(F.col("paid_total"), F.col("_funded_paid")))
        .drop("_funded_paid")
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the funded amount per state."""
    return approx_quantiles(
        loan_seed(spark, data_dir), ["addr_state"], "funded_amnt", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    )


def in_listed_states(spark: SparkSession, data_dir: str, states: list[str] = LOAN_STATES) -> DataFrame:
    """Snapshot loans whose state is one of ``states`` exactly."""
    return filter_in(loan_seed(spark, data_dir), "addr_state", states)


def loans_per_listed_state(spark: SparkSession, data_dir: str, states: list[str] = LOAN_STATES) -> DataFrame:
    """A one-column table of states, each with its number of snapshot loans (0 when none).

    Loans are filtered to the listed states and counted before the join, so
    only one row per state meets the small list.
    """
    listed = from_values(spark, states, "addr_state")
    counts = (
        filter_in(loan_seed(spark, data_dir), "addr_state", states)
        .groupBy("addr_state")
        .agg(F.count(F.lit(1)).alias("prestamos"))
    )
    return listed.join(counts, "addr_state", "left").select(
        "addr_state", F.coalesce("prestamos", F.lit(0)).cast("long").alias("prestamos")
    )


def total_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole funded-amount column folded to one 64-bit sum."""
    funded = loan_seed(spark, data_dir).select(F.col("funded_amnt").cast("long").alias("funded_amnt"))
    return reduce_all(funded, "funded_amnt", "total", "sum")


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records a writer delivered more than once, with their delivery count."""
    stream = read_input(spark, data_dir, "loan_stream")
    return (
        stream.groupBy("type", "value")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


def state_code(raw: str | Column) -> Column:
    """A state written in any case or with stray spaces and dots, as its code:
    letters only, upper case ('N Y' and 'ny.' become 'NY'); NULL when no
    letter is left."""
    letters = F.upper(F.regexp_replace(F.col(raw) if isinstance(raw, str) else raw, "[^A-Za-z]", ""))
    return F.when(letters != "", letters)


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot loans per state code after folding spelling variants, with how
    many loans came in a variant spelling and the sorted list of variants.

    Variants are collected per code after a first aggregation per raw
    spelling, so each code's list holds one entry per spelling, never one per
    loan.
    """
    per_spelling = (
        loan_seed(spark, data_dir)
        .groupBy("addr_state")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("codigo", state_code("addr_state"))
    )
    variant = F.col("addr_state") != F.col("codigo")
    return per_spelling.groupBy("codigo").agg(
        F.sum("_n").alias("prestamos"),
        F.coalesce(F.sum(F.when(variant, F.col("_n"))), F.lit(0)).cast("long").alias("en_variante"),
        F.array_sort(F.collect_list(F.when(variant, F.col("addr_state")))).alias("variantes"),
    )


# Smallest bucket of sequence numbers in the lateness scan.
MIN_LATENESS_BUCKET = 1024


def lateness_bucket(records: int) -> int:
    """About the square root of ``records`` (a power of two, at least 1024), so
    that a bucket and the table of bucket maxima are both about that size."""
    size = MIN_LATENESS_BUCKET
    while size * size < records:
        size *= 2
    return size


def stream_lateness(spark: SparkSession, data_dir: str, bucket: int | None = None) -> DataFrame:
    """Per writer: records, records stamped earlier than a record with a smaller
    sequence number (late), their share, and the largest such gap in seconds.

    Needs, for every record, the latest stamp among the writer's earlier
    records: a running maximum over the whole sequence.  It is computed in two
    levels so no task holds more than one bucket of records: a running
    maximum within buckets of ``bucket`` consecutive sequence numbers (by
    default about the square root of the record count), and a running maximum
    over the per-bucket maxima (one row per bucket).
    Redelivered copies are dropped first, with a map-side combine.
    """
    stream = read_input(spark, data_dir, "loan_stream")
    if bucket is None:
        bucket = lateness_bucket(stream.count())
    records = (
        stream.select("type", "value", "timestamp")
        .dropDuplicates(["type", "value"])
        .withColumn("_bucket", F.floor(F.col("value") / F.lit(bucket)))
    )
    within = Window.partitionBy("type", "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    scanned = records.withColumn("_before_in_bucket", F.max("timestamp").over(within))
    per_bucket = records.groupBy("type", "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    earlier = Window.partitionBy("type").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("type", "_bucket", F.max("_bucket_max").over(earlier).alias("_before_buckets"))
    before = F.greatest("_before_in_bucket", "_before_buckets")
    gap = F.expr("timestampdiff(MICROSECOND, timestamp, _before)").cast("double") / F.lit(1_000_000.0)
    flagged = (
        scanned.join(prefix, ["type", "_bucket"])
        .withColumn("_before", before)
        .withColumn("_late", F.col("timestamp") < F.col("_before"))
    )
    return (
        flagged.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.sum(F.coalesce(F.col("_late"), F.lit(False)).cast("long")).alias("tardios"),
            F.max(F.when(F.col("_late"), gap)).alias("max_retraso_seg"),
        )
        .withColumn("proporcion_tardios", F.col("tardios").cast("double") / F.col("registros"))
    )


# ----------------------------------------------------------- equivalent SQL
# The same reports in DuckDB SQL over ``loan_seed`` and ``loan_stream``.

LOAN_SEED_ROWS_SQL = "SELECT * FROM loan_seed"

SEED_COUNT_SQL = "SELECT count(*) AS total FROM loan_seed"

REPAYMENT_BY_STATE_SQL = """
SELECT addr_state, count(*) AS prestamos, sum(funded_amnt)::BIGINT AS funded_total,
       sum(paid_amnt) AS paid_total,
       sum(paid_amnt) / sum(funded_amnt) FILTER (WHERE paid_amnt IS NOT NULL) AS ratio_pagado
FROM loan_seed GROUP BY addr_state"""

IN_LISTED_STATES_SQL = "SELECT * FROM loan_seed WHERE addr_state IN ('CA', 'TX', 'NY', 'WA')"

LOANS_PER_LISTED_STATE_SQL = """
SELECT v.addr_state, count(l.addr_state) AS prestamos
FROM (VALUES ('CA'), ('TX'), ('NY'), ('WA')) v(addr_state)
LEFT JOIN loan_seed l ON l.addr_state = v.addr_state
GROUP BY v.addr_state"""

TOTAL_FUNDED_SQL = "SELECT sum(funded_amnt)::BIGINT AS total FROM loan_seed"

REPLAYED_ROWS_SQL = """
SELECT type, value, count(*) AS deliveries FROM loan_stream
GROUP BY type, value HAVING count(*) >= 2"""

STREAM_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT ON (type, value) type, value, "timestamp" FROM loan_stream),
b AS (SELECT *, max("timestamp") OVER (PARTITION BY type ORDER BY value
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r)
SELECT type, count(*) AS registros,
       count(*) FILTER (WHERE "timestamp" < before) AS tardios,
       max((epoch_us(before) - epoch_us("timestamp")) / 1000000.0) FILTER (WHERE "timestamp" < before)
         AS max_retraso_seg,
       (count(*) FILTER (WHERE "timestamp" < before))::DOUBLE / count(*) AS proporcion_tardios
FROM b GROUP BY type"""

STATE_CODES_SQL = """
WITH s AS (SELECT addr_state, count(*) AS n,
                  nullif(upper(regexp_replace(addr_state, '[^A-Za-z]', '', 'g')), '') AS codigo
           FROM loan_seed GROUP BY addr_state)
SELECT codigo, sum(n)::BIGINT AS prestamos,
       coalesce(sum(n) FILTER (WHERE addr_state <> codigo), 0)::BIGINT AS en_variante,
       list_sort(coalesce(list(addr_state) FILTER (WHERE addr_state <> codigo), [])) AS variantes
FROM s GROUP BY codigo"""
