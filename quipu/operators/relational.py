"""General DataFrame operators: projection, filters, joins, grouping, sorting.

Each takes and returns DataFrames and is built on Spark's own operators, so
Catalyst pushes filters and projections into the scans, aggregates partially
before every shuffle and picks the join strategy at run time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quipu.session import quote_name


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- projection


def select_columns(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep the given columns (names, ``df.attr`` or ``col()`` forms)."""
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; a different number of names is an error."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"{len(names)} names given for {len(df.columns)} columns: {list(df.columns)}"
        )
    return df.toDF(*names)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def cast_column(df: DataFrame, column: str, dtype: str | DataType, strict: bool = False) -> DataFrame:
    """Change a column's type in place; invalid values become NULL unless ``strict``."""
    c = F.col(column)
    return df.withColumn(column, c.cast(dtype) if strict else c.try_cast(dtype))


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run one SQL query in which each keyword names the frame given for it.

    The names hold for this query only: stored tables and temporary views of the
    same names are neither read nor changed.  Names that the text defines itself
    in a WITH clause take precedence.
    """
    held = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    for name, view in held.items():
        tables[name].createTempView(view)
    bound = ", ".join(f"{quote_name(name)} AS (SELECT * FROM {quote_name(view)})" for name, view in held.items())
    body = text.strip().rstrip(";")
    try:
        return spark.sql(f"WITH {bound} (\n{body}\n)" if bound else body)
    finally:
        for view in held.values():
            spark.catalog.dropTempView(view)


# ------------------------------------------------------------------- filters


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows passing every predicate; a NULL comparison fails."""
    for p in predicates:
        df = df.where(p)
    return df


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose value equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(list(values)))


# --------------------------------------------------------------------- joins


def join_inner_on(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, suffix: str = "_right"
) -> DataFrame:
    """Inner equi-join keeping both key columns.

    Right-side names that clash with left-side names get ``suffix``, so the
    result can be saved.  NULL keys never match; repeated keys multiply.
    """
    taken = set(c.lower() for c in left.columns)
    renamed = right
    right_key_out = right_key
    for c in right.columns:
        if c.lower() in taken:
            renamed = renamed.withColumnRenamed(c, c + suffix)
            if c == right_key:
                right_key_out = c + suffix
    return left.join(renamed, left[left_key] == renamed[right_key_out], "inner")


def join_inner(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join on shared column names; the key appears once, first."""
    return left.join(right, on, "inner")


def join_full_outer(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Full outer join on a shared name, keeping unmatched rows of both sides.

    The key column is the left value where present, else the right one.
    Written as ``right LEFT JOIN left`` plus the left rows without a partner,
    whose keys are first reduced to distinct values: a key that holds a large
    share of the right side then never concentrates in one join task, and
    adaptive execution may split it like any skewed outer-join side.
    """
    right_cols = [c for c in right.columns if c != on]
    left_cols = [c for c in left.columns if c != on]
    matched_or_right_only = right.join(left, on, "left")
    right_keys = right.select(on).where(F.col(on).isNotNull()).distinct()
    left_only = left.join(right_keys, on, "left_anti")
    for c in right_cols:
        left_only = left_only.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    order = [on, *left_cols, *right_cols]
    return matched_or_right_only.select(*order).unionByName(left_only.select(*order))


# ---------------------------------------------------------------- aggregates


def count_rows(df: DataFrame, out: str = "total") -> DataFrame:
    """One row holding the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(out))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct values of ``keys``; NULL is a value."""
    return df.select(*keys).distinct()


def group_count(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per group; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Mean of the non-NULL ``value`` per group, as a double."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def group_profile(
    df: DataFrame, keys: Sequence[str], value: str, mean_out: str, count_out: str
) -> DataFrame:
    """Mean of ``value`` and row count per group, smallest group first."""
    return (
        df.groupBy(*keys)
        .agg(F.avg(value).alias(mean_out), F.count(F.lit(1)).alias(count_out))
        .orderBy(count_out)
    )


def group_mean_filtered(
    df: DataFrame, key: str, value: str, keep: Iterable, out: str
) -> DataFrame:
    """Mean per group, then only the listed groups (Catalyst filters before grouping)."""
    return filter_in(group_mean(df, [key], value, out), key, keep)


def outer_join_count(
    left: DataFrame, right: DataFrame, on: str, by: str, out: str = "count"
) -> DataFrame:
    """Rows per ``by`` after a full outer join; rows lacking it form a NULL group."""
    return group_count(join_full_outer(left, right, on), [by], out)


# -------------------------------------------------------------- sort / limit


def sort_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Global ascending sort, NULLs first."""
    return df.orderBy(*[_col(k).asc_nulls_first() for k in keys])


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def first_row(df: DataFrame, *order: Column) -> DataFrame:
    """The first row in ``order`` (a top-1, never a full sort)."""
    return df.orderBy(*order).limit(1)


def max_value(df: DataFrame, column: str, out: str) -> DataFrame:
    return df.agg(F.max(column).alias(out))


REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg, "count": F.count}


def reduce_all(df: DataFrame, column: str, out: str, op: str = "sum") -> DataFrame:
    """Fold a whole column to one value with a built-in aggregate."""
    return df.agg(REDUCERS[op](column).alias(out))


def concat_by_key(
    df: DataFrame, key: str, value: str, out: str, sep: str = ","
) -> DataFrame:
    """Per key, its values sorted ascending (by their own type) and joined by ``sep``.

    Each key's string is built in one task, so use it for keys with a bounded
    number of values (the products of one order), not for a key that may hold
    a large share of the table.
    """
    sorted_values = F.array_sort(F.collect_list(value))
    as_text = F.transform(sorted_values, lambda v: v.cast("string"))
    return df.groupBy(key).agg(F.array_join(as_text, sep).alias(out))
