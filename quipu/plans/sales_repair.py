"""Sales data that totals can be trusted to: repaired file lines, and prices that were probably mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from quipu.operators.latest import latest_per_key
from quipu.operators.ranking import exact_median, with_previous
from quipu.plans.sales import SEP, sales_lines
from quipu.plans.store import LATEST_SALES_SQL, SALE_VERSION_ORDER, store_sales
from quipu.session import ensure_checkpoint_dir, run_table
from quipu.sources.catalog import save_table
from quipu.sources.delimited import INTEGER_TEXT, SALES_SCHEMA, typed_value, unquote, with_fields
from quipu.sources.delimited_sql import parsed_lines_ctes

REPAIRED_TABLE = "quipu_sales.lineas_reparadas"
UNUSABLE_TABLE = "quipu_sales.lineas_inservibles"
PRICE_ERRORS_TABLE = "quipu_retail.precios_dudosos"

#: A price so many times above or below its product's median was probably mistyped.
PRICE_FACTOR = 100


def judged_lines(lines: DataFrame) -> DataFrame:
    """Data lines that don't repeat the data line before them, typed, with ``reparada``, ``line`` and ``usable``.

    A price with a decimal comma splits into two fields, ``12`` and ``90``; where
    the fifth field is a whole number and the sixth is digits only, both are put
    together.  A line is usable with a quantity and a price.
    """
    fields = with_previous(with_fields(lines, SALES_SCHEMA, SEP), "file_name", "line_no", "_body", "_before")
    fields = fields.where(~F.col("_body").eqNullSafe(F.col("_before")))
    whole, cents = F.trim("_raw_precio"), F.trim(unquote(F.get("_f", F.lit(5))))
    split = F.coalesce(whole.rlike(INTEGER_TEXT) & cents.rlike(r"^[0-9]+\z"), F.lit(False))
    price = F.when(split, F.concat(whole, F.lit("."), cents)).otherwise(F.col("_raw_precio"))
    typed = [typed_value(F.col(f"_raw_{f.name}"), f.dataType).alias(f.name) for f in SALES_SCHEMA if f.name != "precio"]
    rows = fields.select("file_name", "line_no", *typed, typed_value(price, FloatType()).alias("precio"), split.alias("reparada"), "line")
    return rows.withColumn("usable", F.col("cantidad").isNotNull() & F.col("precio").isNotNull())


def repair_lines(lines: DataFrame, table: str = REPAIRED_TABLE, unusable: str = UNUSABLE_TABLE) -> DataFrame:
    """Replace the table of repaired sales lines, and the one of lines without a quantity or price."""
    judged = judged_lines(lines).persist()
    try:
        save_table(judged.where(~F.col("usable")).select("file_name", "line_no", "line"), unusable)
        return save_table(judged.where("usable").drop("line", "usable"), table)
    finally:
        judged.unpersist()


def lines_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's table of repaired sales lines: split prices joined, repeats and unusable lines left out."""
    return repair_lines(sales_lines(spark, data_dir), run_table(REPAIRED_TABLE), run_table(UNUSABLE_TABLE))


def price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales priced at least 100 times above or below their product's median price, kept in a table for correction.

    Returns are negative, so absolute prices are compared.
    """
    ensure_checkpoint_dir(spark)
    current = latest_per_key(store_sales(spark, data_dir), "venta_id", SALE_VERSION_ORDER)
    current = current.where("producto is not null and precio_de_venta <> 0").select("venta_id", "producto", "precio_de_venta")
    priced = current.withColumn("_price", F.abs("precio_de_venta")).checkpoint()
    medians = exact_median(priced, "producto", "_price", "precio_mediano")
    price, median = F.col("_price"), F.col("precio_mediano")
    wrong = priced.join(medians, "producto").where((price >= median * PRICE_FACTOR) | (price * PRICE_FACTOR <= median))
    return save_table(wrong.select("venta_id", "producto", "precio_de_venta", "precio_mediano"), run_table(PRICE_ERRORS_TABLE))


# ----------------------------------------------------------- equivalent SQL

LINES_REPAIRED_SQL = f"""WITH {parsed_lines_ctes("sales_txt_lines", SEP, SALES_SCHEMA, "typed")},
b AS (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN line[:-2] ELSE line END AS body FROM lines_fields),
p AS (SELECT *, lag(body) OVER (PARTITION BY file_name ORDER BY line_no) AS before,
             coalesce(regexp_full_match(trim(u[5]), '[+-]?[0-9]+') AND regexp_full_match(trim(u[6]), '[0-9]+'), false) AS reparada
      FROM b)
SELECT file_name, line_no, t.codigo, t.producto, t.cliente, t.cantidad,
       CASE WHEN reparada THEN (trim(u[5]) || '.' || trim(u[6]))::FLOAT ELSE t.precio END AS precio, reparada
FROM p JOIN typed t USING (file_name, line_no)
WHERE body IS DISTINCT FROM before AND t.cantidad IS NOT NULL AND t.precio IS NOT NULL"""

PRICE_ERRORS_SQL = f"""WITH s AS (
  SELECT * FROM ({LATEST_SALES_SQL}) WHERE producto IS NOT NULL AND precio_de_venta <> 0),
m AS (SELECT producto, median(abs(precio_de_venta)) AS precio_mediano FROM s GROUP BY producto)
SELECT venta_id, producto, precio_de_venta, precio_mediano FROM s JOIN m USING (producto)
WHERE abs(precio_de_venta) >= 100 * precio_mediano OR abs(precio_de_venta) * 100 <= precio_mediano"""
