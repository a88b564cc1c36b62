"""Copying and reading the order database (a relational source).

The source's tables are src_region, src_territories, src_employees,
src_customers, src_suppliers, src_orders and src_order_details.  Every job takes a ``TableSource``: a
live JDBC database in production, or a folder of Parquet snapshots.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.references import Reference, check_references
from quipu.sources.catalog import save_table
from quipu.sources.jdbc import JdbcConnection, SecretStore
from quipu.sources.snapshot import JdbcTables, ParquetTables, TableSource, require_tables

# The order database's tables, by the names the source gives them.
SOURCE_TABLES = (
    "src_region",
    "src_territories",
    "src_employees",
    "src_customers",
    "src_suppliers",
    "src_orders",
    "src_order_details",
)
TARGET_DATABASE = "quipu_pedidos"

# References that the order database keeps between its tables.
REFERENCES = (
    Reference("src_territories", "region_id", "src_region", "region_id"),
    Reference("src_employees", "reports_to", "src_employees", "employee_id"),
    Reference("src_orders", "customer_id", "src_customers", "customer_id"),
    Reference("src_orders", "employee_id", "src_employees", "employee_id"),
    Reference("src_order_details", "order_id", "src_orders", "order_id"),
)


def snapshot_source(data_dir: str) -> ParquetTables:
    """The order database as Parquet snapshots ``<table>.parquet`` in ``data_dir``."""
    return ParquetTables(data_dir, SOURCE_TABLES)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def snapshot_copy(
    spark: SparkSession, source: TableSource, database: str = TARGET_DATABASE
) -> DataFrame:
    """Replace ``<database>.<table>`` with a full copy of every source table.

    Tables are copied one at a time, each read once; a failure leaves earlier
    tables replaced and later ones untouched.  Returns one row per table with
    its row count as written.
    """
    summaries = []
    for table in source.names():
        copied = save_table(source.read(spark, table), f"{database}.{table}")
        summaries.append(copied.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(table).alias("tabla"), "filas"
        ))
    return _union(summaries)


def read_tables(spark: SparkSession, source: TableSource, tables: Sequence[str]) -> dict[str, DataFrame]:
    """One table per requested name; an unknown name is an error naming it."""
    require_tables(source, tables)
    return {t: source.read(spark, t) for t in tables}


def tables_summary(frames: dict[str, DataFrame]) -> DataFrame:
    """Columns and rows of each opened table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("tabla"), F.lit(len(df.columns)).cast("int").alias("columnas"), "filas"
            )
            for name, df in frames.items()
        ]
    )


def read_partitioned(
    spark: SparkSession,
    source: TableSource,
    table: str,
    column: str,
    lower: int,
    upper: int,
    parts: int,
) -> DataFrame:
    """``table`` read in ``parts`` parallel ranges of ``column``; rows outside
    ``[lower, upper)`` are still read exactly once."""
    return source.read_ranges(spark, table, column, lower, upper, parts)


def read_with_secret(
    spark: SparkSession,
    source_for_password,
    conn: JdbcConnection,
    table: str,
    store: SecretStore,
) -> DataFrame:
    """Read ``table`` with the password looked up now in ``store``.

    ``source_for_password`` builds the source from the resolved password; a
    missing secret stops the job with an error naming the scope and key.
    """
    password = store.get(conn.secret_scope, conn.secret_key)
    return source_for_password(password).read(spark, table)


def ingest_jdbc_tables(
    spark: SparkSession,
    conn: JdbcConnection,
    tables: Sequence[str],
    database: str = TARGET_DATABASE,
    store: SecretStore | None = None,
    split_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Snapshot each table of a JDBC database into ``<database>.<table>``.

    ``split_by`` names a numeric column for each large table, which is then read
    in parallel ranges.
    """
    return snapshot_copy(spark, JdbcTables(conn, tuple(tables), store, split_by or {}), database)


# ------------------------------------------------------------ snapshot jobs


def snapshot_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every table of the order-database snapshots into the target database."""
    return snapshot_copy(spark, snapshot_source(data_dir))


def read_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open every order-database table and report its columns and rows."""
    return tables_summary(read_tables(spark, snapshot_source(data_dir), list(SOURCE_TABLES)))


def read_partitioned_job(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Orders read in ``parts`` id ranges; the bounds come from the id range of
    the table's own statistics (two numbers)."""
    source = snapshot_source(data_dir)
    bounds = source.read(spark, "src_orders").agg(F.min("order_id"), F.max("order_id")).first()
    lower, upper = (bounds[0] or 0), (bounds[1] or 0) + 1
    return read_partitioned(spark, source, "src_orders", "order_id", lower, upper, parts)


def snapshot_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and orphans of every reference between the copied tables.

    Tables copied one after the other while the source changes may no longer fit together.
    """
    tables = {name for r in REFERENCES for name in (r.table, r.target)}
    checked = check_references(spark, read_tables(spark, snapshot_source(data_dir), sorted(tables)), REFERENCES)
    return checked.toDF("tabla", "columna", "referida", "filas", "nulas", "huerfanas")


# ----------------------------------------------------------- equivalent SQL
# What the snapshot jobs return, in DuckDB SQL over the ``src_`` tables.

SNAPSHOT_COPY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabla, count(*) AS filas FROM {t}" for t in SOURCE_TABLES
)

TABLES_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabla, (SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS columnas, "
    f"count(*) AS filas FROM {t}"
    for t in SOURCE_TABLES
)

ORDERS_SQL = "SELECT * FROM src_orders"

CUSTOMERS_SQL = "SELECT * FROM src_customers"

REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.table}' AS tabla, '{r.column}' AS columna, '{r.target}' AS referida, count(*) AS filas, "
    f"count(*) - count({r.column}) AS nulas, count(*) FILTER (WHERE {r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.target} t WHERE t.{r.target_column} = s.{r.column})) AS huerfanas FROM {r.table} s"
    for r in REFERENCES
)
