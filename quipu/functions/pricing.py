"""Price, total and tax columns for sales in Peruvian soles.

Every function appends or replaces one column and returns the DataFrame, so
they chain with ``DataFrame.transform``.  Arithmetic is done in double from
the stored values and never rounded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Business constants: soles per US dollar, Peru's sales tax (IGV) as a share,
# the 20% markup the repricing applies, the tax-inclusive factor (1.18) and
# the factor legacy price lists multiply by instead (1.8).
SOLES_PER_DOLLAR = 3.71
IGV_RATE = 0.18
MARKUP_FACTOR = 1.2
IGV_FACTOR = 1.18
LEGACY_IGV_FACTOR = 1.8


def _double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def convert_currency(df: DataFrame, amount: str, out: str, rate: float = SOLES_PER_DOLLAR) -> DataFrame:
    """Append ``out`` = ``amount / rate`` (soles to dollars by default); NULL stays NULL."""
    return df.withColumn(out, F.try_divide(_double(amount), F.lit(float(rate))))


def line_total(df: DataFrame, quantity: str, price: str, out: str) -> DataFrame:
    """Append ``out`` = ``quantity * price`` in double."""
    return df.withColumn(out, _double(quantity) * _double(price))


def tax_amount(
    df: DataFrame, total: str, out: str, rate: float = IGV_RATE, divide: bool = False
) -> DataFrame:
    """Append the tax on ``total``: ``total * rate``.

    ``divide=True`` gives ``total / rate`` instead, as legacy reports show it
    (100 gives 555.56 rather than 18).
    """
    base = _double(total)
    value = F.try_divide(base, F.lit(float(rate))) if divide else base * F.lit(float(rate))
    return df.withColumn(out, value)


def scale_column(df: DataFrame, column: str, factor: float = MARKUP_FACTOR) -> DataFrame:
    """Replace ``column`` by ``column * factor`` in double, keeping its position and name."""
    return df.withColumn(column, _double(column) * F.lit(float(factor)))


def gross_price(df: DataFrame, price: str, out: str, factor: float = IGV_FACTOR) -> DataFrame:
    """Append the tax-inclusive price ``price * factor``."""
    return df.withColumn(out, _double(price) * F.lit(float(factor)))


def stamp_origin(df: DataFrame, origin: str, at: datetime | None = None) -> DataFrame:
    """Append ``type`` = ``origin`` and ``timestamp`` = the load time.

    Without ``at`` the load time is the query's start, one instant shared by
    every row (Spark folds it to a constant when planning).
    """
    when = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return df.withColumn("type", F.lit(origin)).withColumn("timestamp", when)
