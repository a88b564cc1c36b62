"""The clean customer table that reports read: folded text, real types, one row per customer.

The loaded rows keep every value as the source wrote it, so ``casado`` and
``CASADO`` are two groups and an age of ``41.0`` is lost.  Here text is trimmed and
put into upper case, and numbers are taken in every spelling that the files use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.latest import latest_per_key
from quipu.operators.relational import cast_column
from quipu.plans.credit import SEP
from quipu.session import read_input, run_table
from quipu.sources.catalog import save_table
from quipu.sources.delimited import CREDIT_SCHEMA, INTEGER_TEXT, with_fields
from quipu.sources.delimited_sql import parsed_lines_ctes

CLEAN_TABLE = "quipu_credit.clientes_limpios"
REJECTED_TABLE = "quipu_credit.clientes_sin_id"

# A number as the files write it: with a decimal point, a decimal comma or neither.
NUMBER_TEXT = r"^[+-]?[0-9]+([.,][0-9]+)?\z"

TEXTS = {"nivel_educativo": "NIVEL_EDUCATIVO", "sexo": "SEXO", "categoria_empleo": "CATEGORIA_EMPLEO", "estado_civil": "ESTADO_CIVIL"}
WHOLE_NUMBERS = {"experiencia": "EXPERIENCIA_LABORAL", "edad": "EDAD", "uso_tarjetas": "UTILIZACION_TARJETAS", "entidades": "NUMERO_ENTIDADES"}
COLUMNS = [
    "ID", "nivel_educativo", "sexo", "categoria_empleo", "experiencia", "estado_civil", "edad", "uso_tarjetas", "entidades", "incumplio", "pd"
]


def field_text(name: str) -> Column:
    """A field of a parsed line without outer spaces and carriage returns; NULL when nothing is left."""
    trimmed = F.trim(F.col(f"_raw_{name}"), F.lit(" \r"))
    return F.when(trimmed != "", trimmed)


def number_text(text: Column) -> Column:
    """A number's text with a decimal point, or NULL for other text."""
    return F.when(text.rlike(NUMBER_TEXT), F.translate(text, ",", "."))


def _fields(lines: DataFrame) -> DataFrame:
    fielded = with_fields(lines, CREDIT_SCHEMA, SEP)
    known = field_text("ID")
    return fielded.withColumn("ID", F.when(known.rlike(INTEGER_TEXT), known.try_cast("int")))


def clean_customers(lines: DataFrame) -> DataFrame:
    """One clean row per customer: the last line with the customer's ID, by file name and line number."""
    fields = _fields(lines).where("ID is not null")
    entities = F.regexp_replace(field_text("NUMERO_ENTIDADES"), r"\+\z", "")
    whole = {out: field_text(name) if out != "entidades" else entities for out, name in WHOLE_NUMBERS.items()}
    label = field_text("DEFAULT")
    rows = fields.select(
        "ID",
        "file_name",
        "line_no",
        *[F.upper(field_text(name)).alias(out) for out, name in TEXTS.items()],
        *[F.substring_index(number_text(text), ".", 1).alias(out) for out, text in whole.items()],
        F.when(label.isin("0", "1"), label).alias("incumplio"),
        number_text(field_text("PD")).alias("pd"),
    )
    last = latest_per_key(rows, "ID", ["file_name", "line_no"])
    for column in (*WHOLE_NUMBERS, "incumplio"):
        last = cast_column(last, column, "int")
    return cast_column(last, "pd", "double").select(*COLUMNS)


def lines_without_id(lines: DataFrame) -> DataFrame:
    """Lines that carry data but no ID of 32 bits: ``file_name, line_no, line``."""
    return _fields(lines).where("ID is null").select("file_name", "line_no", "line")


def build_clean_table(lines: DataFrame, table: str = CLEAN_TABLE, rejected: str = REJECTED_TABLE) -> DataFrame:
    """Replace the clean table, and the table of lines that belong to no customer."""
    save_table(lines_without_id(lines), rejected)
    return save_table(clean_customers(lines), table)


def customer_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's clean customer table from all credit files."""
    return build_clean_table(read_input(spark, data_dir, "credit_csv_lines"), run_table(CLEAN_TABLE), run_table(REJECTED_TABLE))


# ----------------------------------------------------------- equivalent SQL


def _text_sql(name: str) -> str:
    return f"nullif(trim(u[{CREDIT_SCHEMA.names.index(name) + 1}], chr(13) || ' '), '')"


def _number_sql(text: str, kind: str) -> str:
    digits = f"replace({text}, ',', '.')"
    value = f"split_part({digits}, '.', 1)" if kind == "INTEGER" else digits
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.,][0-9]+)?') THEN TRY_CAST({value} AS {kind}) END"


CUSTOMER_CLEAN_SQL = f"""WITH {parsed_lines_ctes("credit_csv_lines", SEP, CREDIT_SCHEMA)},
k AS (SELECT *, CASE WHEN regexp_full_match({_text_sql("ID")}, '[+-]?[0-9]+') THEN TRY_CAST({_text_sql("ID")} AS INTEGER) END AS ID
      FROM lines_fields),
c AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY encode(file_name) DESC, line_no DESC) AS nth FROM k WHERE ID IS NOT NULL)
SELECT ID, upper({_text_sql("NIVEL_EDUCATIVO")}) AS nivel_educativo, upper({_text_sql("SEXO")}) AS sexo,
       upper({_text_sql("CATEGORIA_EMPLEO")}) AS categoria_empleo, {_number_sql(_text_sql("EXPERIENCIA_LABORAL"), "INTEGER")} AS experiencia,
       upper({_text_sql("ESTADO_CIVIL")}) AS estado_civil, {_number_sql(_text_sql("EDAD"), "INTEGER")} AS edad,
       {_number_sql(_text_sql("UTILIZACION_TARJETAS"), "INTEGER")} AS uso_tarjetas,
       {_number_sql(f"regexp_replace({_text_sql('NUMERO_ENTIDADES')}, '[+]$', '')", "INTEGER")} AS entidades,
       CASE {_text_sql("DEFAULT")} WHEN '0' THEN 0 WHEN '1' THEN 1 END AS incumplio,
       {_number_sql(_text_sql("PD"), "DOUBLE")} AS pd
FROM c WHERE nth = 1"""
