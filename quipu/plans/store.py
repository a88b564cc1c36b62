"""Store sales jobs over the ``store_sales`` table (one row per sale as loaded).

Stores, gender codes and products are grouped exactly as stored: case and
surrounding spaces make different groups and NULL is one group.  Prices are in
soles; dollar amounts divide by the exchange rate, unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.functions.pricing import SOLES_PER_DOLLAR, convert_currency
from quipu.functions.udf import map_rows, unicode_upper
from quipu.operators.latest import merge_latest_by_range
from quipu.operators.ranking import top_k
from quipu.operators.relational import first_row, group_count, limit_rows, max_value
from quipu.operators.sketches import approx_distinct
from quipu.session import read_input, run_table
from quipu.sources.catalog import save_table, scan_table
from quipu.sources.local import from_rdd, to_rdd

SALES_CATALOG_NAME = "quipu_retail.Ventas_Tienda"
LATEST_TABLE = "quipu_retail.ventas_vigentes"


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store sales as loaded (one row per sale and load)."""
    return read_input(spark, data_dir, "store_sales")


def register_sales_view(spark: SparkSession, data_dir: str, name: str = "Ventas_Tienda") -> None:
    """Make the store sales reachable by name for this session."""
    store_sales(spark, data_dir).createOrReplaceTempView(name)


def sales_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales by name (any letter case) and add the price in dollars."""
    register_sales_view(spark, data_dir, "Ventas_Tienda")
    sales = scan_table(spark, "ventas_tienda")
    return sales.select("venta_id", "tienda", "genero", "precio_de_venta").transform(
        convert_currency, "precio_de_venta", "venta_usd"
    )


def save_and_read_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sales as a catalog table, then read it under a lower-case name."""
    name = run_table(SALES_CATALOG_NAME)
    save_table(store_sales(spark, data_dir), name)
    return scan_table(spark, name.lower())


SALE_VERSION_ORDER = ["cargado_en", "precio_de_venta"]

# Sale ids per partition of the current-sales table: sale ids grow over time,
# so a day's load touches few ranges (plus those of late resends).
SALE_ID_RANGE = 1 << 20


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's table of current sales keyed by ``venta_id``: the latest load time wins,
    then the greater price (NULL lowest); exact copies collapse.

    The table begins with the first day's load; what was loaded later is
    upserted, as each day's load is by :func:`upsert_sales`.
    """
    sales, table = store_sales(spark, data_dir), run_table(LATEST_TABLE)
    day = F.to_date("cargado_en")
    first_day = sales.agg(F.min(day)).first()[0]
    upsert_sales(sales.where(day == F.lit(first_day)), table)
    return upsert_sales(sales.where(day > F.lit(first_day)), table)


def upsert_sales(sales: DataFrame, table: str = LATEST_TABLE, width: int = SALE_ID_RANGE) -> DataFrame:
    """Merge a later load of sales into the current sales table, rewriting only
    the sale-id ranges the load touches."""
    return merge_latest_by_range(sales, table, "venta_id", SALE_VERSION_ORDER, width)


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count and totals in soles and dollars per store and calendar month."""
    rows = store_sales(spark, data_dir).where(F.col("fecha_venta").isNotNull())
    month = F.date_trunc("month", F.col("fecha_venta")).cast("timestamp_ntz")
    return (
        rows.groupBy("tienda", month.alias("mes"))
        .agg(F.count(F.lit(1)).alias("ventas"), F.sum("precio_de_venta").alias("total_soles"))
        .withColumn("total_usd", F.col("total_soles") / F.lit(SOLES_PER_DOLLAR))
    )


def by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: sales, sales with a price, total, dollars and mean price."""
    return (
        store_sales(spark, data_dir)
        .groupBy("tienda")
        .agg(
            F.count(F.lit(1)).alias("ventas"),
            F.count("precio_de_venta").alias("ventas_con_precio"),
            F.sum("precio_de_venta").alias("total_soles"),
        )
        .withColumn("total_usd", F.col("total_soles") / F.lit(SOLES_PER_DOLLAR))
        .withColumn("precio_medio", F.try_divide(F.col("total_soles"), F.col("ventas_con_precio")))
    )


def by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per gender code exactly as recorded (empty and NULL are groups)."""
    return group_count(store_sales(spark, data_dir), ["genero"], "total")


def approx_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per store (0.8% standard error)."""
    return approx_distinct(store_sales(spark, data_dir), ["tienda"], "producto", "productos", 14)


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest total sales value."""
    per_product = (
        store_sales(spark, data_dir)
        .where(F.col("producto").isNotNull())
        .groupBy("producto")
        .agg(
            F.coalesce(F.sum("precio_de_venta"), F.lit(0.0)).alias("total_soles"),
            F.count(F.lit(1)).alias("ventas"),
        )
    )
    return top_k(per_product, [F.col("total_soles").desc(), F.col("producto").asc()], k)


def first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest sale by sale time (ties: sale id, load time, price NULL last)."""
    rows = store_sales(spark, data_dir).where(F.col("fecha_venta").isNotNull())
    return first_row(
        rows,
        F.col("fecha_venta").asc(),
        F.col("venta_id").asc(),
        F.col("cargado_en").asc(),
        F.col("precio_de_venta").asc_nulls_last(),
    )


def highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest sale price (NULL when no price is known)."""
    return max_value(store_sales(spark, data_dir), "precio_de_venta", "maximo")


def any_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five sales, for a quick look at the table."""
    return limit_rows(store_sales(spark, data_dir), 5)


def upper_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function (Unicode upper-casing) applied to every product name."""
    rows = store_sales(spark, data_dir).select("venta_id", "producto")
    return map_rows(rows, unicode_upper, ["producto"], "producto_mapeado").select(
        "venta_id", "producto_mapeado"
    )


def rows_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales as distributed row objects and back, with their own schema."""
    sales = store_sales(spark, data_dir)
    return from_rdd(spark, to_rdd(sales), sales.schema, verify=False)


# A sale loaded more than this long after it happened counts as late.
LATE_LOAD_AFTER = "1 day"


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month of sale: sales, sales loaded more than a day after
    the sale, their share and the longest delay in days."""
    rows = store_sales(spark, data_dir).where(F.col("fecha_venta").isNotNull())
    delay_days = F.expr("timestampdiff(MICROSECOND, fecha_venta, cargado_en)").cast("double") / F.lit(
        86_400_000_000.0
    )
    late = F.col("cargado_en") > F.col("fecha_venta") + F.expr(f"INTERVAL {LATE_LOAD_AFTER}")
    month = F.date_trunc("month", F.col("fecha_venta")).cast("timestamp_ntz")
    return (
        rows.groupBy("tienda", month.alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("ventas"),
            F.sum(late.cast("long")).alias("tardias"),
            F.max(delay_days).alias("max_dias_retraso"),
        )
        .withColumn("proporcion_tardias", F.col("tardias").cast("double") / F.col("ventas"))
    )


def resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids received more than once: how many rows, how many distinct
    prices, and the first and the current price (latest load wins)."""
    rows = store_sales(spark, data_dir)
    first = F.min_by("precio_de_venta", F.struct("cargado_en", "precio_de_venta"))
    current = F.max_by("precio_de_venta", F.struct("cargado_en", "precio_de_venta"))
    return (
        rows.groupBy("venta_id")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_distinct("precio_de_venta").alias("precios_distintos"),
            first.alias("precio_primero"),
            current.alias("precio_vigente"),
        )
        .where(F.col("filas") >= 2)
    )


def load_days(spark: SparkSession, data_dir: str, width: int = SALE_ID_RANGE) -> DataFrame:
    """What loading the sales one load day at a time does to the current-sales
    table: per day of ``cargado_en``, rows loaded, sales seen for the first
    time, sales already stored whose current version the day replaces, and
    sale-id ranges rewritten.

    Computed without replaying the loads: the rows are reduced to one per
    sale and load day (copies collapse on every task), each sale's first load
    day comes from a window over its few load days, and the day totals are
    one more aggregation.  A later day always carries later load times, so
    every re-loaded sale replaces its stored version.
    """
    rows = store_sales(spark, data_dir).withColumn("dia", F.to_date("cargado_en"))
    per_sale_day = rows.groupBy("venta_id", "dia").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min("dia").over(Window.partitionBy("venta_id"))
    marked = per_sale_day.withColumn("_first", first).withColumn("_range", F.floor(F.col("venta_id") / width))
    return marked.groupBy("dia").agg(
        F.sum("_rows").alias("filas"),
        F.sum((F.col("dia") == F.col("_first")).cast("long")).alias("ventas_nuevas"),
        F.sum((F.col("dia") > F.col("_first")).cast("long")).alias("ventas_reemplazadas"),
        F.count_distinct("_range").alias("rangos"),
    )


# ----------------------------------------------------------- equivalent SQL
# The same reports in DuckDB SQL over the ``store_sales`` table.

STORE_SALES_SQL = "SELECT * FROM store_sales"

SALES_USD_SQL = """
SELECT venta_id, tienda, genero, precio_de_venta, precio_de_venta / 3.71 AS venta_usd
FROM store_sales"""

LATEST_SALES_SQL = """
SELECT venta_id, fecha_venta, cargado_en, tienda, genero, producto, precio_de_venta
FROM (SELECT *, row_number() OVER (
        PARTITION BY venta_id
        ORDER BY cargado_en DESC NULLS LAST, precio_de_venta DESC NULLS LAST,
                 fecha_venta DESC NULLS LAST, tienda DESC NULLS LAST,
                 genero DESC NULLS LAST, producto DESC NULLS LAST) AS rn
      FROM store_sales)
WHERE rn = 1"""

MONTHLY_SQL = """
SELECT tienda, date_trunc('month', fecha_venta)::TIMESTAMP AS mes, count(*) AS ventas,
       sum(precio_de_venta) AS total_soles, sum(precio_de_venta) / 3.71 AS total_usd
FROM store_sales WHERE fecha_venta IS NOT NULL GROUP BY ALL"""

BY_STORE_SQL = """
SELECT tienda, count(*) AS ventas, count(precio_de_venta) AS ventas_con_precio,
       sum(precio_de_venta) AS total_soles, sum(precio_de_venta) / 3.71 AS total_usd,
       sum(precio_de_venta) / nullif(count(precio_de_venta), 0) AS precio_medio
FROM store_sales GROUP BY tienda"""

BY_GENDER_SQL = "SELECT genero, count(*) AS total FROM store_sales GROUP BY genero"

TOP_PRODUCTS_SQL = """
WITH p AS (SELECT producto, coalesce(sum(precio_de_venta), 0.0) AS total_soles, count(*) AS ventas
           FROM store_sales WHERE producto IS NOT NULL GROUP BY producto)
SELECT (row_number() OVER (ORDER BY total_soles DESC, producto))::INTEGER AS posicion,
       producto, total_soles, ventas
FROM p ORDER BY total_soles DESC, producto LIMIT 10"""

FIRST_SALE_SQL = """
SELECT * FROM store_sales WHERE fecha_venta IS NOT NULL
ORDER BY fecha_venta, venta_id, cargado_en, precio_de_venta NULLS LAST LIMIT 1"""

HIGHEST_PRICE_SQL = "SELECT max(precio_de_venta) AS maximo FROM store_sales"

UPPER_PRODUCT_NAMES_SQL = "SELECT venta_id, upper(producto) AS producto_mapeado FROM store_sales"

LATE_LOADS_SQL = """
SELECT tienda, date_trunc('month', fecha_venta)::TIMESTAMP AS mes, count(*) AS ventas,
       count(*) FILTER (WHERE cargado_en > fecha_venta + INTERVAL 1 DAY) AS tardias,
       max((epoch_us(cargado_en) - epoch_us(fecha_venta)) / 86400000000.0) AS max_dias_retraso,
       (count(*) FILTER (WHERE cargado_en > fecha_venta + INTERVAL 1 DAY))::DOUBLE / count(*) AS proporcion_tardias
FROM store_sales WHERE fecha_venta IS NOT NULL GROUP BY ALL"""

RESENT_SALES_SQL = """
SELECT venta_id, count(*) AS filas, count(DISTINCT precio_de_venta) AS precios_distintos,
       arg_min_null(precio_de_venta, (cargado_en, precio_de_venta IS NOT NULL, precio_de_venta)) AS precio_primero,
       arg_max_null(precio_de_venta, (cargado_en, precio_de_venta IS NOT NULL, precio_de_venta)) AS precio_vigente
FROM store_sales GROUP BY venta_id HAVING count(*) >= 2"""

LOAD_DAYS_SQL = """
WITH d AS (SELECT venta_id, CAST(cargado_en AS DATE) AS dia, count(*) AS n FROM store_sales GROUP BY ALL),
m AS (SELECT *, min(dia) OVER (PARTITION BY venta_id) AS first_day FROM d)
SELECT dia, sum(n)::BIGINT AS filas,
       count(*) FILTER (WHERE dia = first_day) AS ventas_nuevas,
       count(*) FILTER (WHERE dia > first_day) AS ventas_reemplazadas,
       count(DISTINCT floor(venta_id / 1048576)) AS rangos
FROM m GROUP BY dia"""
