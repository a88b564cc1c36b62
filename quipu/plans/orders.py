"""Order database reports: revenue, customers, employees, shipping, joins.

Detail lines are always reduced to one row per order before they meet the
orders, and orders to one row per customer before they meet the customers,
so no join multiplies rows and no key that holds many orders (a large
customer) ever concentrates a big share of the data in one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from quipu.functions.draws import LOAN_STATES, assign_category, uniform_column
from quipu.operators.ranking import numbered_sort, top_k
from quipu.operators.relational import concat_by_key, join_full_outer, join_inner_on, rename_columns
from quipu.session import read_input
from quipu.sources.local import from_rows, from_rows_typed

MICROS_PER_DAY = 86_400_000_000.0

# Shippers by ``ship_via`` code: land, air and sea.
SHIPPERS = [(1, "Terrestre"), (2, "Aéreo"), (3, "Marítimo")]


def _src(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, f"src_{name}")


def line_revenue() -> Column:
    """unit_price * quantity * (1 - discount) in double."""
    return (
        F.col("unit_price").cast("double")
        * F.col("quantity").cast("double")
        * (F.lit(1.0) - F.col("discount").cast("double"))
    )


def elapsed_days(start: str, end: str) -> Column:
    """Days from ``start`` to ``end`` as a double (fractions count)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")
    return micros.cast("double") / F.lit(MICROS_PER_DAY)


def revenue_per_order(details: DataFrame) -> DataFrame:
    return details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum(F.col("quantity").cast("long")).alias("unidades"),
        F.sum(line_revenue()).alias("revenue"),
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail lines, units and revenue of every order that has detail lines."""
    return revenue_per_order(_src(spark, data_dir, "order_details"))


def orders_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their revenue (0 for orders without detail lines)."""
    per_order = revenue_per_order(_src(spark, data_dir, "order_details")).select("order_id", "revenue")
    return _src(spark, data_dir, "orders").join(per_order, "order_id", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0))
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per customer that has at least one order."""
    orders = orders_with_revenue(spark, data_dir).where(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("revenue").alias("revenue")
    )
    customers = _src(spark, data_dir, "customers").select("customer_id", "company_name")
    return customers.join(per_customer, "customer_id", "inner").select(
        "customer_id", "company_name", "pedidos", "revenue"
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue (ties by id)."""
    totals = customer_totals(spark, data_dir).select("customer_id", "company_name", "revenue")
    return top_k(totals, [F.col("revenue").desc(), F.col("customer_id").asc()], k)


def employee_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per employee and calendar year of the order date."""
    orders = orders_with_revenue(spark, data_dir).where(
        F.col("employee_id").isNotNull() & F.col("order_date").isNotNull()
    )
    per_year = orders.groupBy("employee_id", F.year("order_date").alias("anio")).agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("revenue").alias("revenue")
    )
    employees = _src(spark, data_dir, "employees").select("employee_id", "last_name")
    return per_year.join(employees, "employee_id", "left").select(
        "employee_id", F.col("anio").cast("int").alias("anio"), "last_name", "pedidos", "revenue"
    )


def territory_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories joined to their regions, keeping both key columns."""
    return join_inner_on(
        _src(spark, data_dir, "territories"), _src(spark, data_dir, "region"), "region_id", "region_id"
    )


def customers_orders_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer-order pair, plus customers without orders and orders without a customer."""
    customers = _src(spark, data_dir, "customers").select("customer_id", "company_name")
    orders = _src(spark, data_dir, "orders").select("customer_id", "order_id")
    return join_full_outer(customers, orders, "customer_id")


def outer_rows_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the customer-order full outer join per customer country.

    Computed without forming the join: orders are first counted per customer,
    then each customer contributes its order count (or 1 when it has none)
    to its country, and orders whose customer is NULL or unknown go to the
    NULL group.
    """
    per_customer = _src(spark, data_dir, "orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders")
    )
    customers = _src(spark, data_dir, "customers").select("customer_id", "country")
    rows = customers.join(per_customer, "customer_id", "full").select(
        F.when(F.col("country").isNotNull(), F.col("country")).alias("country"),
        F.coalesce("_orders", F.lit(1)).alias("_rows"),
    )
    return rows.groupBy("country").agg(F.sum("_rows").cast("long").alias("total"))


def shipping_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped and pending orders and mean days to ship, per shipper."""
    shipped = F.col("shipped_date").isNotNull()
    return (
        _src(spark, data_dir, "orders")
        .groupBy("ship_via")
        .agg(
            F.count("shipped_date").alias("enviados"),
            F.sum((~shipped).cast("long")).alias("pendientes"),
            F.avg(F.when(shipped, elapsed_days("order_date", "shipped_date"))).alias("dias_medio"),
        )
    )


def late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shipped after their required date, with whole days late."""
    orders = _src(spark, data_dir, "orders").where(F.col("shipped_date") > F.col("required_date"))
    return orders.select(
        "order_id",
        "customer_id",
        "employee_id",
        F.floor(elapsed_days("required_date", "shipped_date")).cast("int").alias("dias_tarde"),
    )


def shipper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with a known shipper, named through a three-row lookup table.

    The lookup is written in code and has exactly three rows, so it is
    broadcast to the tasks reading orders.
    """
    lookup = from_rows(spark, SHIPPERS, ["ship_via", "transportista"])
    orders = _src(spark, data_dir, "orders").select("order_id", "ship_via")
    return orders.join(F.broadcast(lookup), "ship_via", "inner").select("order_id", "transportista")


# Declared schema of the typed employee table: the id number is text and required.
EMPLOYEE_ID_SCHEMA = StructType(
    [
        StructField("Nombre", StringType(), True),
        StructField("Apellido", StringType(), True),
        StructField("DNI", StringType(), False),
        StructField("Salario", FloatType(), True),
    ]
)


def employees_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows rebuilt with a declared schema; the id arrives as an integer
    for the non-nullable text field ``DNI``, which holds its digits.  The rows
    stay distributed: they are mapped as an RDD and checked row by row."""
    employees = _src(spark, data_dir, "employees").select("first_name", "last_name", "employee_id")
    rows = employees.rdd.map(lambda r: (r[0], r[1], r[2], None))
    return from_rows_typed(spark, rows, EMPLOYEE_ID_SCHEMA)


def region_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions with their columns renamed by position to id and name."""
    return rename_columns(_src(spark, data_dir, "region"), ["id", "name"])


def orders_by_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders numbered in one global order: freight (NULL first), then id."""
    orders = _src(spark, data_dir, "orders").select("order_id", "freight")
    return numbered_sort(orders, [F.col("freight").asc_nulls_first(), F.col("order_id").asc()])


def products_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's product ids, ascending, joined with commas."""
    return concat_by_key(_src(spark, data_dir, "order_details"), "order_id", "product_id", "productos")


def order_amount_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable pseudo-random amount in [2000, 5000) for every order."""
    return uniform_column(
        _src(spark, data_dir, "orders").select("order_id"), "order_id", "monto", 2000.0, 5000.0
    )


def customer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of four labels per customer, evenly and repeatably."""
    return assign_category(
        _src(spark, data_dir, "customers").select("customer_id"), "customer_id", "categoria", LOAN_STATES
    )


# ----------------------------------------------------------- equivalent SQL
# The same reports in DuckDB SQL over the ``src_`` tables.

PER_ORDER_CTE = """per_order AS (
  SELECT order_id, count(*) AS lineas, sum(quantity)::BIGINT AS unidades,
         sum(unit_price * quantity * (1 - discount::DOUBLE)) AS revenue
  FROM src_order_details GROUP BY order_id)"""

ORDER_REVENUE_SQL = f"WITH {PER_ORDER_CTE} SELECT * FROM per_order"

CUSTOMER_TOTALS_SQL = f"""WITH {PER_ORDER_CTE}
SELECT c.customer_id, c.company_name, count(*) AS pedidos, sum(coalesce(p.revenue, 0.0)) AS revenue
FROM src_customers c JOIN src_orders o ON o.customer_id = c.customer_id
LEFT JOIN per_order p ON p.order_id = o.order_id
GROUP BY c.customer_id, c.company_name"""

TOP_CUSTOMERS_SQL = f"""WITH t AS ({CUSTOMER_TOTALS_SQL})
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INTEGER AS posicion,
       customer_id, company_name, revenue
FROM t ORDER BY revenue DESC, customer_id LIMIT 10"""

EMPLOYEE_SALES_BY_YEAR_SQL = f"""WITH {PER_ORDER_CTE},
y AS (SELECT o.employee_id, year(o.order_date)::INTEGER AS anio, count(*) AS pedidos,
             sum(coalesce(p.revenue, 0.0)) AS revenue
      FROM src_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
      WHERE o.employee_id IS NOT NULL AND o.order_date IS NOT NULL
      GROUP BY ALL)
SELECT y.employee_id, y.anio, e.last_name, y.pedidos, y.revenue
FROM y LEFT JOIN src_employees e ON e.employee_id = y.employee_id"""

TERRITORY_REGION_SQL = """
SELECT t.territory_id, t.territory_description, t.region_id, r.region_id AS region_id_right,
       r.region_description
FROM src_territories t JOIN src_region r ON t.region_id = r.region_id"""

CUSTOMERS_ORDERS_OUTER_SQL = """
SELECT coalesce(c.customer_id, o.customer_id) AS customer_id, c.company_name, o.order_id
FROM src_customers c FULL OUTER JOIN src_orders o ON c.customer_id = o.customer_id"""

OUTER_ROWS_BY_COUNTRY_SQL = """
SELECT c.country, count(*) AS total
FROM src_customers c FULL OUTER JOIN src_orders o ON c.customer_id = o.customer_id
GROUP BY c.country"""

SHIPPING_BY_SHIPPER_SQL = """
SELECT ship_via, count(shipped_date) AS enviados, count(*) - count(shipped_date) AS pendientes,
       avg((epoch_us(shipped_date) - epoch_us(order_date)) / 86400000000.0) AS dias_medio
FROM src_orders GROUP BY ship_via"""

LATE_SHIPMENTS_SQL = """
SELECT order_id, customer_id, employee_id,
       floor((epoch_us(shipped_date) - epoch_us(required_date)) / 86400000000.0)::INTEGER AS dias_tarde
FROM src_orders WHERE shipped_date > required_date"""

SHIPPER_NAMES_SQL = """
SELECT o.order_id, s.transportista
FROM src_orders o JOIN (VALUES (1, 'Terrestre'), (2, 'Aéreo'), (3, 'Marítimo')) s(ship_via, transportista)
  ON o.ship_via = s.ship_via"""

EMPLOYEES_TYPED_SQL = """
SELECT first_name AS Nombre, last_name AS Apellido, employee_id::VARCHAR AS DNI, NULL::FLOAT AS Salario
FROM src_employees"""

REGION_RENAMED_SQL = "SELECT region_id AS id, region_description AS name FROM src_region"

ORDERS_BY_FREIGHT_SQL = """
SELECT row_number() OVER (ORDER BY freight ASC NULLS FIRST, order_id) AS posicion, order_id, freight
FROM src_orders ORDER BY posicion"""

PRODUCTS_PER_ORDER_SQL = """
SELECT order_id, string_agg(product_id::VARCHAR, ',' ORDER BY product_id) AS productos
FROM src_order_details GROUP BY order_id"""

ORDER_AMOUNT_DRAW_SQL = """
SELECT order_id,
       ('0x' || substr(md5('0:' || order_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 * 3000.0 + 2000.0 AS monto
FROM src_orders"""

CUSTOMER_CATEGORY_SQL = """
SELECT customer_id,
       ['CA', 'TX', 'NY', 'WA'][
         floor(('0x' || substr(md5('0:' || customer_id), 1, 8))::BIGINT / 4294967296.0 * 4)::INTEGER + 1
       ] AS categoria
FROM src_customers"""
