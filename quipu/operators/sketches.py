"""Approximate distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog sketches and quantile summaries)
that Spark builds partially on every task and merges after the shuffle, so a
group holding a large share of the rows costs one sketch per task, not one
task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A quantile summary with this accuracy keeps the rank error below n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(
    df: DataFrame, keys: Sequence[str], column: str, out: str, lg_k: int = 16
) -> DataFrame:
    """Estimated number of distinct non-NULL ``column`` values per group.

    A DataSketches HLL sketch with ``2**lg_k`` buckets: relative standard
    error about ``1.04 / sqrt(2**lg_k)`` (0.4% at 16, 0.8% at 14), usually
    exact for a few values.  Sketches are built per task, merged after the
    shuffle, and stay a few kilobytes whatever the data size.
    """
    # The sketch skips empty strings, so text values get a constant character in front.
    is_text = isinstance(df.schema[column].dataType, StringType)
    value = F.concat(F.lit("="), F.col(column)) if is_text else F.col(column)
    agg = F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(out)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    qs: Sequence[float],
    outs: Sequence[str] | None = None,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of ``column``: one column per ``q`` (``outs``), or
    one row per ``q`` with columns ``q`` and ``value`` when ``outs`` is None.

    Every returned value is one of the input values.
    """
    pct = F.percentile_approx(column, list(qs), accuracy)
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    if outs is not None:
        summary = grouped.agg(pct.alias("_qs"))
        return summary.select(*keys, *[F.col("_qs")[i].alias(o) for i, o in enumerate(outs)])
    summary = grouped.agg(pct.alias("_qs")).where(F.col("_qs").isNotNull())
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_qs").alias("value"))
    return summary.select(*keys, F.inline(pairs))
