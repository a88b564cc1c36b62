"""Tables from Python values and distributed rows.

``from_rows`` and ``from_values`` are for small lookup tables written in code
(a handful of rows); anything derived from data stays distributed and goes
through ``from_rdd`` / ``from_rows_typed`` with an RDD.
"""

from __future__ import annotations

import sys

from collections.abc import Iterable, Sequence

from pyspark import cloudpickle
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DataType, StringType, StructType

# Functions of this module run in Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def from_rows(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small table from tuples with inferred types (a Python int becomes bigint)."""
    return spark.createDataFrame(list(rows), list(names))


def from_rows_typed(spark: SparkSession, rows: Iterable[tuple] | RDD, schema: StructType) -> DataFrame:
    """A table with declared types and nullability.

    Every row is checked against the schema: a NULL in a non-nullable field
    fails the job instead of producing a NULL.  Integers given for a text
    field are stored as their decimal digits.
    """
    if isinstance(rows, RDD):
        return spark.createDataFrame(rows.map(lambda r: _coerce(r, schema)), schema, verifySchema=True)
    return spark.createDataFrame([_coerce(r, schema) for r in rows], schema, verifySchema=True)


def _coerce(row: tuple, schema: StructType) -> tuple:
    out = []
    for value, field in zip(row, schema.fields):
        if value is None and not field.nullable:
            raise ValueError(f"field {field.name}: this field is not nullable, but got None")
        if isinstance(field.dataType, StringType) and isinstance(value, int) and not isinstance(value, bool):
            value = str(value)
        out.append(value)
    return tuple(out)


def from_values(spark: SparkSession, values: Sequence, name: str, dtype: DataType = StringType()) -> DataFrame:
    """A one-column table from a list of plain values."""
    return spark.createDataFrame([(v,) for v in values], StructType().add(name, dtype))


def to_rdd(df: DataFrame) -> RDD[Row]:
    """The table as distributed ``Row`` objects."""
    return df.rdd


def from_rdd(
    spark: SparkSession,
    rdd: RDD,
    schema: StructType | Sequence[str] | None = None,
    verify: bool = True,
) -> DataFrame:
    """A table from distributed tuples or rows, with default, given or declared names/types.

    ``verify=False`` skips the per-row type check, for rows known to fit the
    schema (such as rows taken from a table with that very schema).
    """
    if schema is None:
        return rdd.toDF()
    return spark.createDataFrame(rdd, schema, verifySchema=verify)
