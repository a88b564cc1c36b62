"""Checking that references between tables find their rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.sources.local import from_rows


class Reference(NamedTuple):
    """``table.column`` refers to ``target.target_column``."""

    table: str
    column: str
    target: str
    target_column: str


def check_references(spark: SparkSession, tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """Per reference: ``rows`` of the referring table, those with NULL (``nulls``), and those whose
    value is in no row of the target column (``orphans``).

    Values are compared exactly, as text.  Every table is scanned once, for all
    references that it takes part in; values that repeat are counted before
    anything is shuffled, so a value in a third of all rows is no burden.
    """
    roles: dict[str, list] = {}
    for number, r in enumerate(references):
        roles.setdefault(r.table, []).append((number, r.column, True))
        roles.setdefault(r.target, []).append((number, r.target_column, False))
    seen = []
    for name, parts in roles.items():
        sides = [F.struct(F.lit(n).alias("n"), F.col(c).cast("string").alias("value"), F.lit(refers).alias("refers")) for n, c, refers in parts]
        seen.append(tables[name].select(F.explode(F.array(*sides)).alias("s")).select("s.*"))
    values = reduce(DataFrame.union, seen).groupBy("n", "value").agg(F.count(F.when(F.col("refers"), 1)).alias("rows"), F.bool_or(~F.col("refers")).alias("found"))
    missing = F.col("value").isNotNull() & ~F.col("found")
    totals = values.groupBy("n").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("nulls"), F.sum(F.when(missing, F.col("rows"))).alias("orphans")
    )
    listed = from_rows(spark, [(n, *r) for n, r in enumerate(references)], ["n", *Reference._fields])
    checked = listed.join(totals, "n", "left")
    return checked.select("table", "column", "target", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "orphans")])
