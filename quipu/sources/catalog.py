"""Catalog tables and Parquet paths: read by name, save, create-as-select."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quipu.functions.pricing import stamp_origin
from quipu.session import ensure_database, path_exists, quote_name


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; names are matched without regard to case."""
    return spark.read.table(name)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; filters and projections reach the scan."""
    return spark.read.parquet(path)


def scan_path_sql(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query files straight from SQL by their path, without registering a table."""
    quoted = path.replace("`", "``")
    return spark.sql(f"SELECT * FROM {fmt}.`{quoted}`")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _database_of(name: str) -> str | None:
    parts = name.split(".")
    return parts[-2] if len(parts) >= 2 else None


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of a catalog table."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"].rstrip("/")
    raise ValueError(f"table {name} has no location")


def is_managed(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "MANAGED"


def save_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Create or fully replace the table ``name`` with the rows of ``df``.

    The database is created when missing.  A table registered over a given
    folder keeps that folder.  When the catalog no longer knows a table whose
    files are still at its default location (a catalog that does not outlive
    the session), the table is registered at that location and replaced
    there.  ``df`` must not read ``name`` itself.  Returns the saved table.
    """
    spark = df.sparkSession
    database = _database_of(name)
    if database:
        ensure_database(spark, database)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table_exists(spark, name):
        if not is_managed(spark, name):
            writer = writer.option("path", table_location(spark, name))
    else:
        location = default_location(spark, name)
        if location and path_exists(spark, location):
            writer = writer.option("path", location)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.read.table(name)


def default_location(spark: SparkSession, name: str) -> str | None:
    """Where the catalog would place the managed table ``name``."""
    database = _database_of(name)
    table = name.split(".")[-1]
    if database is None:
        database = spark.catalog.currentDatabase()
    if spark.catalog.databaseExists(database):
        db_uri = spark.catalog.getDatabase(database).locationUri
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            return None
        db_uri = f"{warehouse.rstrip('/')}/{database.lower()}.db"
    return f"{db_uri.rstrip('/')}/{table.lower()}"


def adopt_table(spark: SparkSession, name: str, fmt: str = "parquet") -> bool:
    """Register files found at the default location of a table the catalog does
    not know (left by an earlier session), with their partitions.  Returns
    whether there was anything to register."""
    location = default_location(spark, name)
    if table_exists(spark, name) or not location or not path_exists(spark, location):
        return False
    database = _database_of(name)
    if database:
        ensure_database(spark, database)
    spark.sql(f"CREATE TABLE {quote_name(name)} USING {fmt} LOCATION '{location}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
    return True


def create_table_as(
    spark: SparkSession, name: str, query: str, fmt: str = "parquet", replace: bool = True
) -> DataFrame:
    """Materialise ``query`` as the table ``name`` with CREATE TABLE AS SELECT.

    With ``replace`` the table is dropped first, so rerunning gives the same
    rows rather than an error or a doubled table.
    """
    database = _database_of(name)
    if database:
        ensure_database(spark, database)
    target = quote_name(name)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
    location = default_location(spark, name)
    if location and path_exists(spark, location):
        # The catalog forgot the table but its files remain: create it as a
        # table at that place, whose contents the query then replaces.
        spark.sql(f"INSERT OVERWRITE DIRECTORY '{location}' USING {fmt} {query}")
        spark.sql(f"CREATE TABLE {target} USING {fmt} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {target} USING {fmt} AS {query}")
    return spark.read.table(name)


def ingest_parquet(spark: SparkSession, path: str, name: str, origin: str = "batch") -> DataFrame:
    """Load Parquet files, stamp every row with ``type`` = ``origin`` and one
    load ``timestamp``, and replace the table ``name`` with them."""
    return save_table(stamp_origin(scan_parquet(spark, path), origin), name)
