"""Credit customer jobs: load the semicolon files, profile, screen and score customers.

The files arrive as lines (``credit_csv_lines``) and are parsed by position
against the declared 18-field schema; the second id column is dropped.  Every
report below starts from those parsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.operators.ranking import top_k
from quipu.operators.relational import (
    count_rows,
    distinct_keys,
    group_count,
    group_mean,
    group_mean_filtered,
    group_profile,
)
from quipu.operators.sketches import approx_distinct, approx_quantiles
from quipu.session import read_input
from quipu.sources.catalog import save_table
from quipu.sources.delimited import CREDIT_SCHEMA, parse_lines
from quipu.sources.delimited_sql import parsed_lines_ctes

CREDIT_TABLE = "quipu_credit.clientes"
SEP = ";"

# Percentiles reported for the probability of default.
PD_QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed credit customer rows (lazy), ``ID_1`` dropped."""
    lines = read_input(spark, data_dir, "credit_csv_lines")
    return parse_lines(lines, CREDIT_SCHEMA, SEP).drop("ID_1")


def load_credit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the credit files and replace the customer table with the rows."""
    return save_table(credit_rows(spark, data_dir), CREDIT_TABLE)


def education_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct education levels exactly as stored (NULL is one value)."""
    return distinct_keys(credit_rows(spark, data_dir), ["NIVEL_EDUCATIVO"])


def age_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age (``Promedio``) and customers (``Total``) per level, smallest first."""
    return group_profile(credit_rows(spark, data_dir), ["NIVEL_EDUCATIVO"], "EDAD", "Promedio", "Total")


def screen_no_risk(spark: SparkSession, data_dir: str, age_over: int = 35, n: int = 5) -> DataFrame:
    """Ids older than ``age_over`` with PD = 0, the first ``n`` by id (the legacy screen)."""
    rows = credit_rows(spark, data_dir)
    hits = rows.where(F.col("ID").isNotNull() & (F.col("EDAD") > age_over) & (F.col("PD") == 0))
    return hits.select("ID").orderBy("ID").limit(n)


def screen_card_users(
    spark: SparkSession,
    data_dir: str,
    status: str = "SOLTERO",
    age_under: int = 35,
    min_uses: int = 3,
    pd: float = 1.0,
    n: int = 10,
) -> DataFrame:
    """Ids with the marital status, age under, card uses at least, PD equal (the legacy screen)."""
    rows = credit_rows(spark, data_dir)
    hits = rows.where(
        F.col("ID").isNotNull()
        & (F.col("ESTADO_CIVIL") == status)
        & (F.col("EDAD") < age_under)
        & (F.col("UTILIZACION_TARJETAS") >= min_uses)
        & (F.col("PD") == pd)
    )
    return hits.select("ID").orderBy("ID").limit(n)


def lowest_pd(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` customers (distinct ids, each at its lowest PD) with the lowest PD."""
    per_customer = (
        rows.where(F.col("ID").isNotNull() & F.col("PD").isNotNull())
        .groupBy("ID")
        .agg(F.min("PD").alias("PD"))
    )
    return top_k(per_customer, [F.col("PD").asc(), F.col("ID").asc()], k)


def lowest_pd_over_35(spark: SparkSession, data_dir: str, age_over: int = 35, k: int = 5) -> DataFrame:
    """The ``k`` customers older than ``age_over`` with the lowest PD, ranked by PD."""
    rows = credit_rows(spark, data_dir).where(F.col("EDAD") > age_over)
    return lowest_pd(rows, k)


def lowest_pd_single_heavy_users(
    spark: SparkSession,
    data_dir: str,
    status: str = "SOLTERO",
    age_under: int = 35,
    uses_over: int = 3,
    k: int = 10,
) -> DataFrame:
    """The ``k`` single customers under ``age_under`` using their card more than
    ``uses_over`` times with the lowest PD, ranked by PD."""
    rows = credit_rows(spark, data_dir).where(
        (F.col("ESTADO_CIVIL") == status)
        & (F.col("EDAD") < age_under)
        & (F.col("UTILIZACION_TARJETAS") > uses_over)
    )
    return lowest_pd(rows, k)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customer rows loaded from the credit files (repeated lines included)."""
    return count_rows(credit_rows(spark, data_dir), "total")


def count_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows per sex code exactly as stored (NULL is one group)."""
    return group_count(credit_rows(spark, data_dir), ["SEXO"], "total")


def mean_age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the known ages per sex code exactly as stored."""
    return group_mean(credit_rows(spark, data_dir), ["SEXO"], "EDAD", "avg_edad")


def mean_age_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age per sex code, kept only for 'F' (the filter reaches the scan side)."""
    return group_mean_filtered(credit_rows(spark, data_dir), "SEXO", "EDAD", ["F"], "avg_edad")


def labelled(rows: DataFrame) -> DataFrame:
    """Rows whose observed default label is exactly '0' (good) or '1' (bad)."""
    return rows.where(F.col("DEFAULT").isin("0", "1")).withColumn(
        "_bad", (F.col("DEFAULT") == "1").cast("long")
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate per education level and marital status."""
    rows = labelled(credit_rows(spark, data_dir))
    return (
        rows.groupBy("NIVEL_EDUCATIVO", "ESTADO_CIVIL")
        .agg(F.count(F.lit(1)).alias("clientes"), F.sum("_bad").alias("defaults"))
        .withColumn("tasa_default", F.col("defaults").cast("double") / F.col("clientes"))
    )


def woe_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence and information value of each education level.

    woe = ln((buenos / G) / (malos / B)), iv = (buenos / G - malos / B) * woe,
    NULL when the group has no goods or no bads.  The overall totals G and B
    come from a window over the per-level rows (one row per level).
    """
    rows = labelled(credit_rows(spark, data_dir))
    per_level = rows.groupBy("NIVEL_EDUCATIVO").agg(
        (F.count(F.lit(1)) - F.sum("_bad")).alias("buenos"), F.sum("_bad").alias("malos")
    )
    everything = Window.partitionBy()
    good_share = F.col("buenos") / F.sum("buenos").over(everything)
    bad_share = F.col("malos") / F.sum("malos").over(everything)
    defined = (F.col("buenos") > 0) & (F.col("malos") > 0)
    woe = F.when(defined, F.log(good_share / bad_share))
    return per_level.select(
        "NIVEL_EDUCATIVO",
        "buenos",
        "malos",
        woe.alias("woe"),
        F.when(defined, (good_share - bad_share) * woe).alias("iv"),
    )


def pd_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PD against the observed default rate in ten fixed PD bands."""
    rows = labelled(credit_rows(spark, data_dir)).where(F.col("PD").isNotNull())
    band = F.least(F.floor(F.col("PD") * 10), F.lit(9)).cast("int")
    return (
        rows.groupBy(band.alias("banda"))
        .agg(
            F.count(F.lit(1)).alias("clientes"),
            F.avg("PD").alias("pd_medio"),
            F.avg(F.col("_bad").cast("double")).alias("tasa_default"),
        )
    )


def pd_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of PD (each one an input value)."""
    rows = credit_rows(spark, data_dir)
    out = approx_quantiles(rows, [], "PD", PD_QUANTILES)
    return out.select(F.col("q").cast("double").alias("q"), F.col("value").cast("float").alias("pd"))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct customer ids."""
    return approx_distinct(credit_rows(spark, data_dir), [], "ID", "clientes")


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more rows: how many rows and how many distinct contents.

    Contents compare every loaded column except the source position, NULL
    equal to NULL (a struct groups its NULL fields as equal).
    """
    rows = credit_rows(spark, data_dir).where(F.col("ID").isNotNull())
    content = [c for c in rows.columns if c not in ("file_name", "line_no")]
    return (
        rows.groupBy("ID")
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            F.count_distinct(F.struct(*content)).alias("distintas"),
        )
        .where(F.col("lineas") >= 2)
    )


# ----------------------------------------------------------- equivalent SQL
# The same reports in DuckDB SQL over the raw ``credit_csv_lines`` table, an
# independent statement of what each job returns.

_CREDIT_ROWS = "WITH " + parsed_lines_ctes("credit_csv_lines", SEP, CREDIT_SCHEMA, "parsed") + """,
cr AS (SELECT * EXCLUDE ("ID_1") FROM parsed)
"""

LOADED_CREDIT_ROWS_SQL = _CREDIT_ROWS + "SELECT * FROM cr"

EDUCATION_LEVELS_SQL = _CREDIT_ROWS + "SELECT DISTINCT NIVEL_EDUCATIVO FROM cr"

AGE_BY_EDUCATION_SQL = _CREDIT_ROWS + """
SELECT NIVEL_EDUCATIVO, avg(EDAD)::DOUBLE AS Promedio, count(*) AS Total
FROM cr GROUP BY NIVEL_EDUCATIVO ORDER BY Total"""

SCREEN_NO_RISK_SQL = _CREDIT_ROWS + """
SELECT ID FROM cr WHERE ID IS NOT NULL AND EDAD > 35 AND PD = 0 ORDER BY ID LIMIT 5"""

SCREEN_CARD_USERS_SQL = _CREDIT_ROWS + """
SELECT ID FROM cr
WHERE ID IS NOT NULL AND ESTADO_CIVIL = 'SOLTERO' AND EDAD < 35
  AND UTILIZACION_TARJETAS >= 3 AND PD = 1
ORDER BY ID LIMIT 10"""

LOWEST_PD_OVER_35_SQL = _CREDIT_ROWS + """,
c AS (SELECT ID, min(PD) AS PD FROM cr
      WHERE ID IS NOT NULL AND PD IS NOT NULL AND EDAD > 35 GROUP BY ID)
SELECT (row_number() OVER (ORDER BY PD, ID))::INTEGER AS posicion, ID, PD
FROM c ORDER BY PD, ID LIMIT 5"""

LOWEST_PD_SINGLE_HEAVY_USERS_SQL = _CREDIT_ROWS + """,
c AS (SELECT ID, min(PD) AS PD FROM cr
      WHERE ID IS NOT NULL AND PD IS NOT NULL AND ESTADO_CIVIL = 'SOLTERO'
        AND EDAD < 35 AND UTILIZACION_TARJETAS > 3 GROUP BY ID)
SELECT (row_number() OVER (ORDER BY PD, ID))::INTEGER AS posicion, ID, PD
FROM c ORDER BY PD, ID LIMIT 10"""

ROW_COUNT_SQL = _CREDIT_ROWS + "SELECT count(*) AS total FROM cr"

COUNT_BY_SEX_SQL = _CREDIT_ROWS + "SELECT SEXO, count(*) AS total FROM cr GROUP BY SEXO"

MEAN_AGE_BY_SEX_SQL = _CREDIT_ROWS + "SELECT SEXO, avg(EDAD)::DOUBLE AS avg_edad FROM cr GROUP BY SEXO"

MEAN_AGE_FEMALE_SQL = _CREDIT_ROWS + """
SELECT SEXO, avg(EDAD)::DOUBLE AS avg_edad FROM cr WHERE SEXO = 'F' GROUP BY SEXO"""

DEFAULT_RATE_BY_SEGMENT_SQL = _CREDIT_ROWS + """
SELECT NIVEL_EDUCATIVO, ESTADO_CIVIL, count(*) AS clientes,
       count(*) FILTER (WHERE "DEFAULT" = '1') AS defaults,
       (count(*) FILTER (WHERE "DEFAULT" = '1'))::DOUBLE / count(*) AS tasa_default
FROM cr WHERE "DEFAULT" IN ('0', '1')
GROUP BY NIVEL_EDUCATIVO, ESTADO_CIVIL"""

WOE_BY_EDUCATION_SQL = _CREDIT_ROWS + """,
g AS (SELECT NIVEL_EDUCATIVO,
             count(*) FILTER (WHERE "DEFAULT" = '0') AS buenos,
             count(*) FILTER (WHERE "DEFAULT" = '1') AS malos
      FROM cr WHERE "DEFAULT" IN ('0', '1') GROUP BY NIVEL_EDUCATIVO),
s AS (SELECT *, buenos / sum(buenos) OVER () AS gs, malos / sum(malos) OVER () AS bs FROM g)
SELECT NIVEL_EDUCATIVO, buenos, malos,
       CASE WHEN buenos > 0 AND malos > 0 THEN ln(gs / bs) END AS woe,
       CASE WHEN buenos > 0 AND malos > 0 THEN (gs - bs) * ln(gs / bs) END AS iv
FROM s"""

PD_CALIBRATION_SQL = _CREDIT_ROWS + """
SELECT least(floor(PD * 10), 9)::INTEGER AS banda, count(*) AS clientes,
       avg(PD)::DOUBLE AS pd_medio,
       avg(CASE WHEN "DEFAULT" = '1' THEN 1.0 ELSE 0.0 END)::DOUBLE AS tasa_default
FROM cr WHERE "DEFAULT" IN ('0', '1') AND PD IS NOT NULL
GROUP BY 1"""

REPEATED_IDS_SQL = _CREDIT_ROWS + """,
per_content AS (SELECT COLUMNS(* EXCLUDE (file_name, line_no)), count(*) AS k
                FROM cr WHERE ID IS NOT NULL GROUP BY ALL)
SELECT ID, sum(k)::BIGINT AS lineas, count(*) AS distintas
FROM per_content GROUP BY ID HAVING sum(k) >= 2"""
