"""Monthly credit loads: one history table, and how loads and risk bands change over time.

A load is all lines with one ``load_date``, from however many files.  The history
table holds one part per load date, so a date can be loaded again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quipu.operators.latest import latest_per_key
from quipu.operators.ranking import roc_area
from quipu.plans.credit import SEP
from quipu.session import read_input, run_table
from quipu.sources.delimited import CREDIT_SCHEMA, parse_lines, typed_value, with_fields
from quipu.sources.delimited_sql import parsed_lines_ctes
from quipu.sources.parts import part_name, replace_parts

HISTORY_TABLE = "quipu_credit.historia"
REJECTED_TABLE = "quipu_credit.historia_rechazos"
PART = "carga"

VALUES = [f.name for f in CREDIT_SCHEMA if f.name not in ("ID", "ID_1")]
HISTORY_COLUMNS = ["load_date", "ID", *VALUES, "file_name", "line_no"]


def customers_per_load(lines: DataFrame) -> DataFrame:
    """Each load's customers, one row per load date and ID: the customer's last line in that load, NULLs included."""
    rows = parse_lines(lines, CREDIT_SCHEMA, SEP, carry=["load_date"]).drop("ID_1").where("ID is not null")
    return latest_per_key(rows, ["load_date", "ID"], ["file_name", "line_no"]).select(*HISTORY_COLUMNS)


def lines_without_id(lines: DataFrame) -> DataFrame:
    """Data lines whose ID is missing or no 32-bit integer: ``load_date, file_name, line_no, line``."""
    fielded = with_fields(lines, CREDIT_SCHEMA, SEP, carry=["load_date"])
    return fielded.where(typed_value(F.col("_raw_ID"), IntegerType()).isNull()).select("load_date", "file_name", "line_no", "line")


def load_history(lines: DataFrame, table: str = HISTORY_TABLE, rejected: str = REJECTED_TABLE) -> DataFrame:
    """Load all lines of one or more dates: these dates are replaced in both tables, all others stay.

    ``lines`` must hold whole loads.  Dates may come in any order and again.
    """
    dates = [r[0] for r in lines.select(part_name("load_date")).distinct().collect()]
    for rows, target in ((customers_per_load(lines), table), (lines_without_id(lines), rejected)):
        replace_parts(rows.withColumn(PART, part_name("load_date")), target, PART, dates)
    return lines.sparkSession.read.table(table).select(*HISTORY_COLUMNS)


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all monthly files into this run's history table, lines without a valid ID into a table beside it."""
    return load_history(read_input(spark, data_dir, "credit_load_lines"), run_table(HISTORY_TABLE), run_table(REJECTED_TABLE))


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the history table, without storing it."""
    return customers_per_load(read_input(spark, data_dir, "credit_load_lines"))


def load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: customers, new ones, observed default rate and its change, mean PD and how well PD ranks defaults."""
    rows = history_rows(spark, data_dir).select("load_date", "ID", "DEFAULT", "PD")
    labelled = F.col("DEFAULT").isin("0", "1")
    bad = F.col("DEFAULT") == "1"
    loads = rows.groupBy("load_date").agg(
        F.count("*").alias("clientes"),
        F.count(F.when(labelled, 1)).alias("etiquetados"),
        F.avg(F.when(labelled, bad.cast("double"))).alias("tasa_default"),
        F.avg(F.when(labelled, F.col("PD"))).alias("pd_medio"),
    )
    first_seen = rows.groupBy("ID").agg(F.min("load_date").alias("load_date")).groupBy("load_date").agg(F.count("*").alias("nuevos"))
    areas = roc_area(rows.where(labelled), "load_date", "PD", bad)
    change = F.col("tasa_default") - F.lag("tasa_default").over(Window.orderBy("load_date"))
    joined = loads.join(first_seen, "load_date", "left").join(areas, "load_date", "left").withColumn("cambio_tasa", change)
    nuevos = F.coalesce("nuevos", F.lit(0)).alias("nuevos")
    return joined.select("load_date", "clientes", nuevos, "etiquetados", "tasa_default", "cambio_tasa", "pd_medio", "auc")


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per change of risk band from each load to the next, with those who join or leave.

    A row of a load counts twice: as the earlier state for the next load and as
    the later state for its own.  Both meet by load and customer, so any number
    of loads is compared in one pass.
    """
    rows = history_rows(spark, data_dir).select("load_date", "ID", "RPD")
    dates = rows.select("load_date").distinct()
    in_order = Window.orderBy("load_date")
    dates = dates.select("load_date", F.lag("load_date").over(in_order).alias("previous"), F.lead("load_date").over(in_order).alias("next"))
    states = rows.join(dates, "load_date").select(
        "ID",
        F.explode(
            F.array(
                F.struct(F.when(F.col("previous").isNotNull(), F.col("load_date")).alias("at"), F.lit(True).alias("later"), "RPD"),
                F.struct(F.col("next").alias("at"), F.lit(False).alias("later"), "RPD"),
            )
        ).alias("s"),
    )
    later = F.col("s.later")
    customers = states.where("s.at is not null").groupBy(F.col("s.at").alias("load_date"), "ID").agg(
        F.bool_or(~later).alias("before"),
        F.bool_or(later).alias("after"),
        F.max(F.when(~later, F.col("s.RPD"))).alias("rpd_anterior"),
        F.max(F.when(later, F.col("s.RPD"))).alias("rpd_actual"),
    )
    estado = F.when(F.col("before") & F.col("after"), "sigue").when(F.col("after"), "nuevo").otherwise("sale")
    moves = customers.groupBy("load_date", estado.alias("estado"), "rpd_anterior", "rpd_actual").agg(F.count("*").alias("clientes"))
    known = F.col("estado") != "nuevo"
    of_band = F.sum(F.when(known, F.col("clientes"))).over(Window.partitionBy("load_date", "rpd_anterior"))
    return moves.withColumn("cuota", F.when(known, F.col("clientes") / of_band))


# ----------------------------------------------------------- equivalent SQL

_HISTORY = "WITH " + parsed_lines_ctes("credit_load_lines", SEP, CREDIT_SCHEMA, carry="load_date") + """,
history AS (
  SELECT load_date, ID, COLUMNS(* EXCLUDE (load_date, ID, ID_1, nth, file_name, line_no)), file_name, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY load_date, ID ORDER BY encode(file_name) DESC, line_no DESC) AS nth
        FROM parsed WHERE ID IS NOT NULL) WHERE nth = 1)
"""

HISTORY_SQL = _HISTORY + "SELECT * FROM history"

LOAD_MONITOR_SQL = _HISTORY + """,
l AS (SELECT load_date, count(*) AS clientes,
             count(*) FILTER (WHERE ID NOT IN (SELECT p.ID FROM history p WHERE p.load_date < h.load_date)) AS nuevos,
             count(*) FILTER (WHERE "DEFAULT" IN ('0', '1')) AS etiquetados,
             avg(("DEFAULT" = '1')::INTEGER) FILTER (WHERE "DEFAULT" IN ('0', '1')) AS tasa_default,
             avg(PD) FILTER (WHERE "DEFAULT" IN ('0', '1')) AS pd_medio
      FROM history h GROUP BY load_date),
s AS (SELECT load_date, PD, count(*) FILTER (WHERE "DEFAULT" = '1') AS bad, count(*) FILTER (WHERE "DEFAULT" = '0') AS good
      FROM history WHERE "DEFAULT" IN ('0', '1') AND PD IS NOT NULL GROUP BY load_date, PD),
a AS (SELECT x.load_date, sum(x.bad * y.good * CASE WHEN x.PD > y.PD THEN 1.0 WHEN x.PD = y.PD THEN 0.5 ELSE 0 END)::DOUBLE
             / nullif(sum(x.bad * y.good), 0) AS auc
      FROM s x JOIN s y ON x.load_date = y.load_date GROUP BY x.load_date)
SELECT load_date, clientes, nuevos, etiquetados, tasa_default,
       tasa_default - lag(tasa_default) OVER (ORDER BY load_date) AS cambio_tasa, pd_medio, auc
FROM l LEFT JOIN a USING (load_date)"""

BAND_MIGRATION_SQL = _HISTORY + """,
d AS (SELECT load_date AS earlier, lead(load_date) OVER (ORDER BY load_date) AS later FROM (SELECT DISTINCT load_date FROM history)),
e AS (SELECT d.later, h.ID, h.RPD FROM history h JOIN d ON h.load_date = d.earlier WHERE d.later IS NOT NULL),
a AS (SELECT h.load_date AS later, h.ID, h.RPD FROM history h JOIN d ON h.load_date = d.later),
m AS (SELECT coalesce(a.later, e.later) AS load_date,
             CASE WHEN e.ID IS NULL THEN 'nuevo' WHEN a.ID IS NULL THEN 'sale' ELSE 'sigue' END AS estado,
             e.RPD AS rpd_anterior, a.RPD AS rpd_actual
      FROM e FULL OUTER JOIN a ON e.later = a.later AND e.ID = a.ID),
b AS (SELECT later, RPD, count(*) AS total FROM e GROUP BY later, RPD)
SELECT m.load_date, m.estado, m.rpd_anterior, m.rpd_actual, count(*) AS clientes,
       CASE WHEN m.estado <> 'nuevo' THEN count(*) / any_value(b.total) END AS cuota
FROM m LEFT JOIN b ON b.later = m.load_date AND b.RPD IS NOT DISTINCT FROM m.rpd_anterior
GROUP BY m.load_date, m.estado, m.rpd_anterior, m.rpd_actual"""
