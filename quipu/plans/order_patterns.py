"""Patterns in the orders: teams and their sales, returning customers, products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.operators.hierarchy import lines_up
from quipu.operators.pairs import count_pairs
from quipu.plans.orders import PER_ORDER_CTE, orders_with_revenue
from quipu.session import read_input


def team_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, orders and revenue of every employee's whole team, themselves included, and their own revenue.

    Sales are added up per employee first, so the lines of the hierarchy are
    joined with one row per employee.
    """
    employees = read_input(spark, data_dir, "src_employees")
    own = orders_with_revenue(spark, data_dir).where("employee_id is not null").groupBy("employee_id")
    own = own.agg(F.count("*").alias("own_orders"), F.sum("revenue").alias("own_revenue"))
    sales = lines_up(employees, "employee_id", "reports_to").join(own.withColumnRenamed("employee_id", "member"), "member", "left")
    mine = F.col("member") == F.col("above")
    return sales.groupBy(F.col("above").alias("employee_id")).agg(
        F.count("*").alias("equipo"),
        F.coalesce(F.sum("own_orders"), F.lit(0)).alias("pedidos"),
        F.coalesce(F.sum("own_revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.max(F.when(mine, F.col("own_revenue"))), F.lit(0.0)).alias("revenue_propio"),
    )


def _month_number(month: str) -> Column:
    return F.year(month) * 12 + F.month(month)


def order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the first order and number of months since: customers who order, the cohort's size, and their share.

    Orders are reduced to one row per customer and month first, so a customer
    with many orders has no more rows than there are months.
    """
    orders = read_input(spark, data_dir, "src_orders").where("customer_id is not null and order_date is not null")
    month = F.expr("make_timestamp_ntz(year(order_date), month(order_date), 1, 0, 0, 0)")
    active = orders.select("customer_id", month.alias("month")).distinct()
    active = active.withColumn("cohorte", F.min("month").over(Window.partitionBy("customer_id")))
    months = (_month_number("month") - _month_number("cohorte")).cast("int").alias("meses")
    counted = active.groupBy("cohorte", months).agg(F.count("*").alias("clientes"))
    # Everybody of a cohort orders in its first month, which therefore has the most customers.
    counted = counted.withColumn("tamano", F.max("clientes").over(Window.partitionBy("cohorte")))
    return counted.withColumn("retencion", F.col("clientes") / F.col("tamano"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of products that share an order: shared orders, orders of each, and how far above chance they meet."""
    items = read_input(spark, data_dir, "src_order_details").select("order_id", "product_id").distinct()
    orders = items.select("order_id").distinct().count()
    per_product = items.groupBy("product_id").agg(F.count("*").alias("n"))
    first = per_product.select(F.col("product_id").alias("producto_a"), F.col("n").alias("pedidos_a"))
    second = per_product.select(F.col("product_id").alias("producto_b"), F.col("n").alias("pedidos_b"))
    pairs = count_pairs(items, "order_id", "product_id").select(F.col("a").alias("producto_a"), F.col("b").alias("producto_b"), F.col("together").alias("pedidos"))
    expected = F.col("pedidos_a").cast("double") * F.col("pedidos_b")
    lift = F.col("pedidos").cast("double") * F.lit(orders) / expected
    return pairs.join(first, "producto_a").join(second, "producto_b").select("producto_a", "producto_b", "pedidos", "pedidos_a", "pedidos_b", lift.alias("lift"))


# ----------------------------------------------------------- equivalent SQL

TEAM_SALES_SQL = f"""WITH RECURSIVE {PER_ORDER_CTE},
lines(member, above) AS (
  SELECT employee_id, employee_id FROM src_employees
  UNION
  SELECT l.member, m.employee_id
  FROM lines l JOIN src_employees e ON e.employee_id = l.above JOIN src_employees m ON m.employee_id = e.reports_to),
own AS (
  SELECT o.employee_id, count(*) AS n, sum(coalesce(p.revenue, 0.0)) AS revenue
  FROM src_orders o LEFT JOIN per_order p ON p.order_id = o.order_id GROUP BY o.employee_id)
SELECT l.above AS employee_id, count(*) AS equipo, coalesce(sum(w.n), 0)::BIGINT AS pedidos,
       coalesce(sum(w.revenue), 0.0) AS revenue,
       coalesce(sum(w.revenue) FILTER (WHERE l.member = l.above), 0.0) AS revenue_propio
FROM lines l LEFT JOIN own w ON w.employee_id = l.member GROUP BY l.above"""

ORDER_COHORTS_SQL = """WITH o AS (
  SELECT customer_id, date_trunc('month', order_date)::TIMESTAMP AS m FROM src_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohorte FROM o GROUP BY customer_id),
s AS (SELECT cohorte, count(*) AS tamano FROM f GROUP BY cohorte)
SELECT f.cohorte, date_diff('month', f.cohorte, o.m)::INTEGER AS meses, count(DISTINCT o.customer_id) AS clientes,
       s.tamano, count(DISTINCT o.customer_id) / s.tamano AS retencion
FROM o JOIN f USING (customer_id) JOIN s ON s.cohorte = f.cohorte
GROUP BY f.cohorte, meses, s.tamano"""

BOUGHT_TOGETHER_SQL = """WITH d AS (SELECT DISTINCT order_id, product_id FROM src_order_details),
n AS (SELECT product_id, count(*) AS n FROM d GROUP BY product_id),
p AS (SELECT x.product_id AS producto_a, y.product_id AS producto_b, count(*) AS pedidos
      FROM d x JOIN d y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT producto_a, producto_b, pedidos, a.n AS pedidos_a, b.n AS pedidos_b,
       pedidos::DOUBLE * (SELECT count(DISTINCT order_id) FROM d) / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN n a ON a.product_id = producto_a JOIN n b ON b.product_id = producto_b"""
