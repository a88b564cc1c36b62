"""Keeping the latest version of each keyed row, and merging new loads into a table.

The latest row per key is found with one aggregate: ``max`` over a struct
whose leading fields are the ordering (load time, then tie-breakers) and whose
remaining fields are the other columns.  Struct ordering puts NULL fields
lowest, so a NULL tie-breaker never wins.  The aggregate runs partially on
every task before the shuffle, so a key repeated many times costs one row per
task, and the result does not depend on input order or batching: merging a
table with any subset of its own rows leaves it unchanged.

Two ways to merge a load into a stored table:

* ``merge_latest`` rewrites the whole table (written beside the stored one,
  then swapped in by name), for keys with no useful order;
* ``merge_latest_by_range`` keeps the table partitioned by ranges of a
  growing key (such as sale ids) and rewrites only the ranges a load
  touches, so the cost of a load follows the load, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.session import path_exists, quote_name
from quipu.sources.catalog import (
    adopt_table,
    default_location,
    is_managed,
    save_table,
    table_exists,
    table_location,
)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``, a column or several: the greatest by ``order`` (then by the other columns)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns
    )


def merge_latest(
    df: DataFrame, table: str, key: str, order: Sequence[str], reset: bool = False
) -> DataFrame:
    """Upsert ``df`` into ``table`` keeping the latest row per ``key``.

    A newer row replaces the stored one; older or equal rows change nothing,
    so rerunning a load is harmless.  ``reset`` starts the table from ``df``
    alone.

    The stored table is the only copy of earlier loads, so it is never
    overwritten in place: the merged rows are written in full to
    ``<table>__next`` while the stored table stays intact, then the new table
    takes the old one's name.  A run interrupted between those two steps is
    finished by the next run before it merges.
    """
    spark = df.sparkSession
    staged = f"{table}__next"
    if not table_exists(spark, table) and table_exists(spark, staged):
        spark.sql(f"ALTER TABLE {quote_name(staged)} RENAME TO {quote_name(table)}")
    location = default_location(spark, table)
    # Files of the table left by an earlier session whose catalog is gone.
    orphaned = not table_exists(spark, table) and location is not None and path_exists(spark, location)
    incoming = df
    if not reset and table_exists(spark, table):
        incoming = spark.read.table(table).select(*df.columns).unionByName(df)
    elif not reset and orphaned:
        incoming = spark.read.parquet(location).select(*df.columns).unionByName(df)
    save_table(latest_per_key(incoming, key, order), staged)
    if not (table_exists(spark, table) and is_managed(spark, table)) and (
        orphaned or table_exists(spark, table)
    ):
        # The stored files occupy a folder the catalog does not own: copy the
        # merged rows over them (they stay safe in the staged table meanwhile).
        return save_table(spark.read.table(staged), table)
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")
    spark.sql(f"ALTER TABLE {quote_name(staged)} RENAME TO {quote_name(table)}")
    spark.catalog.refreshTable(table)
    return spark.read.table(table)


RANGE_COLUMN = "rango_clave"
APPLIED_PROPERTY = "quipu.ranges_applied"
WIDTH_PROPERTY = "quipu.range_width"


def key_range(key: str, width: int) -> Column:
    """The range number of ``key``: keys ``[n * width, (n + 1) * width)`` share ``n``."""
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def merge_latest_by_range(
    df: DataFrame,
    table: str,
    key: str,
    order: Sequence[str],
    width: int,
    reset: bool = False,
) -> DataFrame:
    """Upsert ``df`` into ``table``, rewriting only the key ranges it touches.

    The table is partitioned by ``rango_clave`` = ``floor(key / width)``.  A
    load's ranges are found with a semi-join on that column, so the scan of
    the stored table is pruned to those partitions at run time (dynamic
    partition pruning).  Their merged rows are written in full to
    ``<table>__rangos`` and then replace exactly those partitions (dynamic
    partition overwrite); the staging table is then marked as applied.  A run
    stopped before that mark is finished by the next run, which applies the
    same staged ranges again (the replacement is idempotent).  Returns the
    table without the range column.
    """
    spark = df.sparkSession
    staged = f"{table}__rangos"
    if table_exists(spark, staged) and not _applied(spark, staged) and table_exists(spark, table):
        _apply_ranges(spark, staged, table)
    ranged = df.withColumn(RANGE_COLUMN, key_range(key, width))
    if not reset and not table_exists(spark, table):
        adopt_table(spark, table)
    if reset or not table_exists(spark, table):
        save_table(by_range(latest_per_key(ranged, key, order)), table, partition_by=[RANGE_COLUMN])
        spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ('{WIDTH_PROPERTY}' = '{int(width)}')")
    else:
        partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        if partitions != [RANGE_COLUMN]:
            raise ValueError(f"table {table} is not partitioned by {RANGE_COLUMN}; load it with reset=True")
        stored_width = _properties(spark, table).get(WIDTH_PROPERTY)
        if stored_width is None:
            # A table taken over from its files alone: its rows tell whether the width fits.
            if not spark.read.table(table).where(F.col(RANGE_COLUMN) != key_range(key, width)).isEmpty():
                raise ValueError(f"table {table} holds ranges of another width than {width}; a different width would store a key twice")
            spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ('{WIDTH_PROPERTY}' = '{int(width)}')")
        elif int(stored_width) != int(width):
            raise ValueError(
                f"table {table} holds ranges of {stored_width} keys, not {width}; "
                "a different width would store a key twice"
            )
        touched = ranged.select(RANGE_COLUMN).distinct()
        stored = spark.read.table(table).select(*ranged.columns).join(touched, RANGE_COLUMN, "left_semi")
        merged = latest_per_key(stored.unionByName(ranged), key, order)
        save_table(by_range(merged), staged, partition_by=[RANGE_COLUMN])
        _apply_ranges(spark, staged, table)
    spark.catalog.refreshTable(table)
    return spark.read.table(table).drop(RANGE_COLUMN)


def by_range(df: DataFrame) -> DataFrame:
    """Gather each key range's rows into few tasks before a partitioned write,
    so each range folder gets a few large files rather than one small file
    per task; adaptive execution splits oversized partitions."""
    return df.hint("rebalance", RANGE_COLUMN)


def _properties(spark, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").collect()}


def _applied(spark, staged: str) -> bool:
    return _properties(spark, staged).get(APPLIED_PROPERTY) == "true"


def _apply_ranges(spark, staged: str, table: str) -> None:
    """Replace the table's partitions present in ``staged``, and only those.

    Written by path into the table's folder, where the dynamic overwrite mode
    given as a write option applies (catalog inserts would ignore it), then
    new partitions are registered.
    """
    (
        spark.read.table(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RANGE_COLUMN)
        .parquet(table_location(spark, table))
    )
    spark.sql(f"ALTER TABLE {quote_name(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    spark.sql(f"ALTER TABLE {quote_name(staged)} SET TBLPROPERTIES ('{APPLIED_PROPERTY}' = 'true')")
