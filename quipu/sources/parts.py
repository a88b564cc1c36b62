"""Tables kept in parts that are replaced one by one, such as one part per load date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.session import quote_name, run_folder
from quipu.sources.catalog import adopt_table, save_table, table_exists, table_location


def part_name(moment: str) -> Column:
    """The part that a timestamp column's rows belong to, as text that can name a folder."""
    return F.date_format(moment, "yyyy-MM-dd'T'HHmmss")


def replace_parts(rows: DataFrame, table: str, part: str, parts: Sequence[str]) -> DataFrame:
    """Let ``rows`` be all that ``table`` holds in the named ``parts``; its other parts stay as they are.

    ``part`` is the text column that the table is partitioned by; ``rows`` hold
    none but the named parts.  A named part without rows is emptied.  The rows
    are written in full beside the table before any part is replaced, and
    replacing a part again with the same rows changes nothing, so a run that was
    stopped is simply repeated.
    """
    spark = rows.sparkSession
    if not table_exists(spark, table) and not adopt_table(spark, table):
        return save_table(rows, table, partition_by=[part])
    columns = [c for c in spark.read.table(table).columns if c != part]
    stored = rows.select(*columns, part)
    folder = run_folder(spark, "parts")
    stored.write.parquet(folder)
    staged = spark.read.schema(stored.schema).parquet(folder)
    filled = {r[0] for r in staged.select(part).distinct().collect()}
    # Written by path: only there the dynamic overwrite mode given as an option applies.
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table_location(spark, table))
    for name in sorted(set(parts) - filled):
        nothing = staged.where(F.lit(False)).drop(part)
        nothing.write.mode("overwrite").parquet(f"{table_location(spark, table)}/{part}={name}")
    spark.sql(f"ALTER TABLE {quote_name(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.read.table(table)
