"""The backlog of orders: what waits to be shipped at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.session import read_input

COUNTS = ["nuevos", "enviados", "abiertos", "atrasados"]


def backlog_changes(orders: DataFrame) -> DataFrame:
    """What each order changes and when: ``dia``, ``ship_via`` and the change of every count.

    An order is open from the day it is placed to the day before it is shipped,
    and overdue from the day after its required date, if it is still open then.
    """
    placed, shipped, late_from = F.col("placed"), F.col("shipped"), F.greatest("placed", F.date_add("required", 1))
    opens = shipped.isNull() | (shipped > placed)
    overdue = F.col("required").isNotNull() & (shipped.isNull() | (shipped > late_from))

    def change(day, holds, **counts):
        return F.when(holds, F.struct(day.alias("dia"), *[F.lit(counts.get(c, 0)).alias(c) for c in COUNTS]))

    changes = F.array(
        change(placed, F.lit(True), nuevos=1),
        change(shipped, shipped.isNotNull(), enviados=1),
        change(placed, opens, abiertos=1),
        change(shipped, opens & shipped.isNotNull(), abiertos=-1),
        change(late_from, overdue, atrasados=1),
        change(shipped, overdue & shipped.isNotNull(), atrasados=-1),
    )
    dates = {"placed": "order_date", "shipped": "shipped_date", "required": "required_date"}
    days = orders.select("ship_via", *[F.to_date(column).alias(name) for name, column in dates.items()])
    return days.select("ship_via", F.inline(F.array_compact(changes)))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and shipper: orders placed, shipped, still open at the end of the day, and overdue among these.

    Orders are first reduced to the sum of changes per day and shipper, so the
    running totals cover one row per day, however many orders there are.  Days
    without orders get a row too; a NULL shipper is a shipper.
    """
    orders = read_input(spark, data_dir, "src_orders").where("order_date is not null")
    first, last = orders.agg(F.min(F.to_date("order_date")), F.max(F.to_date("order_date"))).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("dia")
    quiet = orders.select("ship_via").distinct().select("ship_via", every_day, *[F.lit(0).alias(c) for c in COUNTS])
    changes = backlog_changes(orders).where(F.col("dia").between(F.lit(first), F.lit(last)))
    days = changes.unionByName(quiet).groupBy("dia", "ship_via").agg(*[F.sum(c).alias(c) for c in COUNTS])
    so_far = Window.partitionBy("ship_via").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.sum(c).over(so_far).alias(c) for c in ("abiertos", "atrasados")]
    return days.select(F.col("dia").cast("timestamp_ntz").alias("dia"), "ship_via", "nuevos", "enviados", *running)


# ----------------------------------------------------------- equivalent SQL

DAILY_BACKLOG_SQL = """WITH o AS (
  SELECT order_date::DATE AS o, shipped_date::DATE AS s, required_date::DATE AS r, ship_via
  FROM src_orders WHERE order_date IS NOT NULL),
d AS (SELECT unnest(generate_series(min(o)::TIMESTAMP, max(o)::TIMESTAMP, INTERVAL 1 DAY)) AS dia FROM o),
v AS (SELECT DISTINCT ship_via FROM o)
SELECT dia, v.ship_via, count(*) FILTER (o = dia) AS nuevos, count(*) FILTER (s = dia) AS enviados,
       count(*) FILTER (o <= dia AND (s IS NULL OR s > dia)) AS abiertos,
       count(*) FILTER (o <= dia AND (s IS NULL OR s > dia) AND r < dia) AS atrasados
FROM d CROSS JOIN v JOIN o ON o.ship_via IS NOT DISTINCT FROM v.ship_via
GROUP BY dia, v.ship_via"""
