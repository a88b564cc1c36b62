"""Reports that analysts hand over as SQL text over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quipu.operators.relational import sql_query
from quipu.session import read_input

#: The order database's tables under the names that reports use.
REPORT_TABLES = {"clientes": "src_customers", "pedidos": "src_orders", "detalle": "src_order_details"}

#: Orders with detail lines and their revenue per customer country and calendar quarter, and the country's share of the quarter.
COUNTRY_QUARTERS_REPORT = """
WITH importes AS (
    SELECT order_id, SUM(CAST(unit_price AS DOUBLE) * quantity * (1 - CAST(discount AS DOUBLE))) AS revenue
    FROM detalle
    GROUP BY order_id
),
ventas AS (
    SELECT c.country,
           make_timestamp_ntz(year(p.order_date), 3 * quarter(p.order_date) - 2, 1, 0, 0, 0) AS trimestre,
           COUNT(*) AS pedidos,
           SUM(i.revenue) AS revenue
    FROM pedidos p
    JOIN importes i ON i.order_id = p.order_id
    LEFT JOIN clientes c ON c.customer_id = p.customer_id
    GROUP BY 1, 2
)
SELECT country, trimestre, pedidos, revenue,
       revenue / NULLIF(SUM(revenue) OVER (PARTITION BY trimestre), 0) AS cuota
FROM ventas
"""


def run_report(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """The result of a report's SQL text over ``clientes``, ``pedidos`` and ``detalle``."""
    return sql_query(spark, text, **{name: read_input(spark, data_dir, table) for name, table in REPORT_TABLES.items()})


def country_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer country and quarter, with its share."""
    return run_report(spark, data_dir, COUNTRY_QUARTERS_REPORT)


# ----------------------------------------------------------- equivalent SQL

COUNTRY_QUARTERS_SQL = """WITH t AS (
  SELECT (SELECT any_value(country) FROM src_customers c WHERE c.customer_id = o.customer_id) AS country,
         date_trunc('quarter', o.order_date)::TIMESTAMP AS trimestre,
         o.order_id, d.unit_price * d.quantity * (1 - d.discount::DOUBLE) AS importe
  FROM src_orders o JOIN src_order_details d ON d.order_id = o.order_id),
q AS (SELECT trimestre, sum(importe) AS total FROM t GROUP BY trimestre)
SELECT t.country, t.trimestre, count(DISTINCT t.order_id) AS pedidos, sum(t.importe) AS revenue,
       CASE WHEN q.total <> 0 THEN sum(t.importe) / q.total END AS cuota
FROM t JOIN q ON q.trimestre IS NOT DISTINCT FROM t.trimestre
GROUP BY t.country, t.trimestre, q.total"""
