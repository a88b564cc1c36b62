"""Delimited text files held as lines, parsed by position against a declared schema.

Files arrive as a table of physical lines ``(file_name, line_no, line)``.  Each
line is parsed on its own, so the work spreads over every partition however
the lines are distributed and no file is ever gathered in one task.

Rules (the same for every delimiter and schema):

* line 1 of each file is a header and gives no row; its names are not trusted,
  fields bind by position to the declared schema;
* one trailing carriage return is removed; a line empty after that gives no row;
* the line splits on the delimiter outside double quotes; a quoted field loses
  its quotes (a doubled quote inside stands for one quote) and keeps its
  delimiters;
* missing fields are NULL, fields past the schema are ignored, an empty field
  is NULL;
* text fields are kept exactly;
* numeric fields ignore surrounding spaces; an integer is an optional sign and
  digits within the 32-bit range; a float is an optional sign, digits and at
  most one decimal point, stored as the nearest 32-bit float.  Any other text
  is NULL.

The parse is built from Spark SQL expressions only, so it runs inside
whole-stage code generation without a Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Declared schema of the comma-delimited sales files (fields bind by position).
SALES_SCHEMA = StructType(
    [
        StructField("codigo", IntegerType(), True),
        StructField("producto", StringType(), True),
        StructField("cliente", StringType(), True),
        StructField("cantidad", FloatType(), True),
        StructField("precio", FloatType(), True),
    ]
)

# Declared schema of the semicolon-delimited credit customer files.
CREDIT_SCHEMA = StructType(
    [
        StructField("ID", IntegerType(), True),
        StructField("ID_1", IntegerType(), True),
        StructField("NIVEL_EDUCATIVO", StringType(), True),
        StructField("SEXO", StringType(), True),
        StructField("CATEGORIA_EMPLEO", StringType(), True),
        StructField("EXPERIENCIA_LABORAL", IntegerType(), True),
        StructField("ESTADO_CIVIL", StringType(), True),
        StructField("EDAD", IntegerType(), True),
        StructField("UTILIZACION_TARJETAS", IntegerType(), True),
        StructField("NUMERO_ENTIDADES", StringType(), True),
        StructField("DEFAULT", StringType(), True),
        StructField("NUM_ENT_W", FloatType(), True),
        StructField("EDUC_W", FloatType(), True),
        StructField("EXP_LAB_W", FloatType(), True),
        StructField("EDAD_W", FloatType(), True),
        StructField("UTIL_TC_W", FloatType(), True),
        StructField("PD", FloatType(), True),
        StructField("RPD", FloatType(), True),
    ]
)

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

LINE_COLUMNS = ["file_name", "line_no"]


def field_pattern(sep: str) -> str:
    """Regex over ``sep + line`` whose group 1 is each field, quotes respected.

    A field is a run of quoted chunks and characters other than the
    delimiter and the quote; an unterminated quote runs to the end of the
    line.  So a delimiter splits exactly when an even number of quotes
    precedes it.  Possessive quantifiers keep the match linear.
    """
    s = re.escape(sep)
    return f'{s}((?:"[^"]*+"|[^{s}"]++|"[^"]*+\\z)*+)'


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return (plain string functions, no regex)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(body: Column, sep: str) -> Column:
    """The fields of a line as an array of raw strings.

    Lines without a double quote take a plain split; only quoted lines pay for
    the quote-aware pattern.
    """
    plain = F.split(body, re.escape(sep), -1)
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), body), F.lit(field_pattern(sep)), 1)
    return F.when(F.instr(body, '"') == 0, plain).otherwise(quoted)


def unquote(raw: Column) -> Column:
    """A field wrapped in double quotes loses them; a doubled quote becomes one."""
    wrapped = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(wrapped, inner).otherwise(raw)


def typed_value(text: Column, dtype: DataType) -> Column:
    """Convert one unquoted field to ``dtype`` (NULL when empty or invalid)."""
    if isinstance(dtype, StringType):
        return F.when(text != "", text)
    trimmed = F.trim(text)
    if isinstance(dtype, IntegerType):
        return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))
    if isinstance(dtype, FloatType):
        return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("float"))
    raise TypeError(f"unsupported field type {dtype.simpleString()}")


def body_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Lines that carry data: not a header, not empty after one CR is removed."""
    return lines.select(*carry, *LINE_COLUMNS, "line", strip_one_cr(F.col("line")).alias("_body")).where(
        (F.col("line_no") != 1) & (F.col("_body") != "")
    )


def computed_once(value: Column) -> Column:
    """``value``, computed once per row even when later filters refer to it.

    Catalyst copies the defining expression of a column into any filter it
    pushes below the projection, and filters do not share common
    subexpressions, so a filter on three parsed fields would split the line
    three times and again for the projection.  ``spark_partition_id() >= 0``
    is always true, but it is not deterministic, which keeps filters above
    this projection where the split is an ordinary column.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def with_fields(lines: DataFrame, schema: StructType, sep: str, carry: Sequence[str] = ()) -> DataFrame:
    """Body lines plus ``_raw_<name>`` (unquoted text) and ``_n`` (field count)."""
    body = body_lines(lines, carry).withColumn("_f", computed_once(split_fields(F.col("_body"), sep)))
    raw = [unquote(F.get(F.col("_f"), i)).alias(f"_raw_{f.name}") for i, f in enumerate(schema)]
    return body.select("*", F.size("_f").alias("_n"), *raw)


def parse_lines(lines: DataFrame, schema: StructType, sep: str, carry: Sequence[str] = ()) -> DataFrame:
    """Typed rows ``(file_name, line_no, <schema fields>)`` of the data lines, after the line table's columns to ``carry``."""
    fielded = with_fields(lines, schema, sep, carry)
    typed = [
        typed_value(F.col(f"_raw_{f.name}"), f.dataType).cast(f.dataType).alias(f.name)
        for f in schema
    ]
    return fielded.select(*carry, *LINE_COLUMNS, *typed)


def failure_reason(schema: StructType) -> Column:
    """Over :func:`with_fields` columns: why a data line does not parse cleanly, or NULL.

    ``field_count`` when the line has another number of fields than the
    schema; otherwise ``bad_number`` when a non-empty numeric field is not a
    valid number of its type.  Empty numeric fields are not errors.
    """
    any_bad = F.lit(False)
    for f in schema:
        if isinstance(f.dataType, StringType):
            continue
        raw = F.col(f"_raw_{f.name}")
        bad = (raw != "") & typed_value(raw, f.dataType).isNull()
        any_bad = any_bad | F.coalesce(bad, F.lit(False))
    return F.when(F.col("_n") != len(schema.fields), F.lit("field_count")).when(
        any_bad, F.lit("bad_number")
    )


def quarantine_lines(lines: DataFrame, schema: StructType, sep: str) -> DataFrame:
    """Data lines that do not parse cleanly: ``file_name, line_no, line, reason``."""
    fielded = with_fields(lines, schema, sep)
    return fielded.select(*LINE_COLUMNS, "line", failure_reason(schema).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def classify_lines(lines: DataFrame, schema: StructType, sep: str) -> DataFrame:
    """Every line with ``kind`` ('header', 'empty' or 'data') and, for data
    lines, ``reason`` as in :func:`quarantine_lines`."""
    body = strip_one_cr(F.col("line"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(body == "", F.lit("empty"))
        .otherwise(F.lit("data"))
    )
    fields = computed_once(split_fields(body, sep))
    staged = lines.select(*LINE_COLUMNS, kind.alias("kind"), fields.alias("_f"))
    raw = [unquote(F.get(F.col("_f"), i)).alias(f"_raw_{f.name}") for i, f in enumerate(schema)]
    fielded = staged.select(*LINE_COLUMNS, "kind", F.size("_f").alias("_n"), *raw)
    reason = F.when(F.col("kind") == "data", failure_reason(schema))
    return fielded.select(*LINE_COLUMNS, "kind", reason.alias("reason"))
