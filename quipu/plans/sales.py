"""Sales jobs: the comma-delimited sales files and the store sales catalog table.

Sales files arrive as lines (``sales_txt_lines``); they are parsed by position
into ``codigo, producto, cliente, cantidad, precio``.  Lines that do not parse
cleanly still load (with NULLs) and are also listed in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.pricing import (
    IGV_FACTOR,
    LEGACY_IGV_FACTOR,
    IGV_RATE,
    MARKUP_FACTOR,
    gross_price,
    line_total,
    scale_column,
    tax_amount,
)
from quipu.session import read_input
from quipu.sources.catalog import save_table
from quipu.sources.delimited import (
    SALES_SCHEMA,
    classify_lines,
    parse_lines,
    quarantine_lines,
)
from quipu.sources.delimited_sql import bad_number_sql, parsed_lines_ctes

SALES_TABLE = "quipu_sales.lineas_venta"
QUARANTINE_TABLE = "quipu_sales.lineas_cuarentena"
SEP = ","


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The physical lines of the sales files."""
    return read_input(spark, data_dir, "sales_txt_lines")


def sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sales rows (lazy)."""
    return parse_lines(sales_lines(spark, data_dir), SALES_SCHEMA, SEP)


def load_sales_txt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sales files and replace the sales line table with the rows."""
    return save_table(sales_rows(spark, data_dir), SALES_TABLE)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse cleanly, with the reason, kept in their own table."""
    bad = quarantine_lines(sales_lines(spark, data_dir), SALES_SCHEMA, SEP)
    return save_table(bad, QUARANTINE_TABLE)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty lines, loaded rows and quarantined rows, in one pass.

    Each line is classified on its own and the flags are summed per file, so
    the aggregate combines on every task before the shuffle however large a
    file is.
    """
    kinds = classify_lines(sales_lines(spark, data_dir), SALES_SCHEMA, SEP)

    def flag(cond):
        return F.sum(cond.cast("long"))

    return kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lineas"),
        flag(F.col("kind") == "empty").alias("vacias"),
        flag(F.col("kind") == "data").alias("cargadas"),
        flag(F.col("reason").isNotNull()).alias("rechazadas"),
    )


def line_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's total, its 18% tax, and the total divided by 0.18 as legacy reports show it."""
    return (
        sales_rows(spark, data_dir)
        .transform(line_total, "cantidad", "precio", "precio_total")
        .transform(tax_amount, "precio_total", "impuesto", IGV_RATE)
        .transform(tax_amount, "precio_total", "impuesto_dividido", IGV_RATE, True)
    )


def line_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise every price by 20% in place; the tax-inclusive column added on the
    way is dropped again, as the legacy repricing does."""
    return (
        sales_rows(spark, data_dir)
        .transform(scale_column, "precio", MARKUP_FACTOR)
        .transform(gross_price, "precio", "precio_igv", LEGACY_IGV_FACTOR)
        .drop("precio_igv")
    )


def line_gross_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repriced price, with the 18% tax and with the legacy 1.8 factor."""
    return (
        sales_rows(spark, data_dir)
        .withColumn("precio_ajustado", F.col("precio").cast("double") * F.lit(MARKUP_FACTOR))
        .transform(gross_price, "precio_ajustado", "precio_igv", IGV_FACTOR)
        .transform(gross_price, "precio_ajustado", "precio_igv_codigo", LEGACY_IGV_FACTOR)
    )


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lines, quantity, line totals and their 18% tax."""
    rows = sales_rows(spark, data_dir)
    both = F.col("cantidad").isNotNull() & F.col("precio").isNotNull()
    total = F.col("cantidad").cast("double") * F.col("precio").cast("double")
    return (
        rows.groupBy("cliente")
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            F.sum(F.col("cantidad").cast("double")).alias("cantidad_total"),
            F.sum(F.when(both, total)).alias("precio_total"),
        )
        .withColumn("impuesto", F.col("precio_total") * F.lit(IGV_RATE))
    )


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines counted per file and reason: the daily quality summary
    of the sales loads."""
    bad = quarantine_lines(sales_lines(spark, data_dir), SALES_SCHEMA, SEP)
    return bad.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lineas"))


# ----------------------------------------------------------- equivalent SQL
# The same jobs in DuckDB SQL over the raw ``sales_txt_lines`` table.

_SALES_ROWS = "WITH " + parsed_lines_ctes("sales_txt_lines", SEP, SALES_SCHEMA, "sl") + "\n"

LOADED_SALES_ROWS_SQL = _SALES_ROWS + "SELECT * FROM sl"

QUARANTINED_LINES_SQL = _SALES_ROWS + f"""
SELECT file_name, line_no, line,
       CASE WHEN n <> 5 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM lines_fields
WHERE n <> 5 OR {bad_number_sql(SALES_SCHEMA)}"""

LOAD_AUDIT_SQL = _SALES_ROWS + f""",
q AS (SELECT file_name, count(*) AS rechazadas FROM lines_fields
      WHERE n <> 5 OR {bad_number_sql(SALES_SCHEMA)} GROUP BY file_name),
l AS (SELECT file_name, count(*) AS cargadas FROM lines_fields GROUP BY file_name),
a AS (SELECT file_name, count(*) AS lineas,
             count(*) FILTER (WHERE line_no <> 1 AND b = '') AS vacias
      FROM lines_body GROUP BY file_name)
SELECT a.file_name, lineas, vacias, coalesce(cargadas, 0) AS cargadas,
       coalesce(rechazadas, 0) AS rechazadas
FROM a LEFT JOIN l USING (file_name) LEFT JOIN q USING (file_name)"""

LINE_TAX_SQL = _SALES_ROWS + """
SELECT *, cantidad::DOUBLE * precio::DOUBLE AS precio_total,
       cantidad::DOUBLE * precio::DOUBLE * 0.18 AS impuesto,
       cantidad::DOUBLE * precio::DOUBLE / 0.18 AS impuesto_dividido
FROM sl"""

LINE_REPRICE_SQL = _SALES_ROWS + """
SELECT file_name, line_no, codigo, producto, cliente, cantidad, precio::DOUBLE * 1.2 AS precio
FROM sl"""

LINE_GROSS_PRICE_SQL = _SALES_ROWS + """
SELECT *, precio::DOUBLE * 1.2 AS precio_ajustado,
       precio::DOUBLE * 1.2 * 1.18 AS precio_igv,
       precio::DOUBLE * 1.2 * 1.8 AS precio_igv_codigo
FROM sl"""

CLIENT_TOTALS_SQL = _SALES_ROWS + """
SELECT cliente, count(*) AS lineas, sum(cantidad::DOUBLE) AS cantidad_total,
       sum(cantidad::DOUBLE * precio::DOUBLE) AS precio_total,
       sum(cantidad::DOUBLE * precio::DOUBLE) * 0.18 AS impuesto
FROM sl GROUP BY cliente"""

QUARANTINE_BY_REASON_SQL = f"""SELECT file_name, reason, count(*) AS lineas FROM ({QUARANTINED_LINES_SQL})
GROUP BY file_name, reason"""
