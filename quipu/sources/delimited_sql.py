"""The delimited-line parse written as standard SQL (DuckDB dialect).

Equivalent SQL for the parsing jobs builds on this: it restates the rules of
``quipu.sources.delimited`` declaratively, so tests can compare the Spark
parse with an independent engine.
"""

from __future__ import annotations

import re

from pyspark.sql.types import FloatType, IntegerType, StringType, StructType


def field_regex(sep: str) -> str:
    s = re.escape(sep)
    return f'{s}((?:"[^"]*"|[^{s}"]+|"[^"]*$)*)'


def _typed(i: int, dtype) -> str:
    raw = f"u[{i}]"
    if isinstance(dtype, StringType):
        return f"CASE WHEN {raw} <> '' THEN {raw} END"
    t = f"trim({raw})"
    if isinstance(dtype, IntegerType):
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
    if isinstance(dtype, FloatType):
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS FLOAT) END"
        )
    raise TypeError(dtype)


def parsed_lines_ctes(table: str, sep: str, schema: StructType, name: str = "parsed", carry: str = "") -> str:
    """CTEs ``lines_body``, ``lines_fields`` and ``<name>`` (typed rows of data lines).

    ``lines_fields`` keeps ``line``, the field count ``n`` and the unquoted
    fields ``u`` for every data line.  ``carry`` names a further column to keep.
    """
    kept = f"{carry}, " if carry else ""
    typed = ",\n    ".join(f'{_typed(i, f.dataType)} AS "{f.name}"' for i, f in enumerate(schema, 1))
    return f"""lines_body AS (
  SELECT {kept}file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS b
  FROM {table}
),
lines_fields AS (
  SELECT {kept}file_name, line_no, line, len(f) AS n,
         list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS u
  FROM (SELECT {kept}file_name, line_no, line,
               regexp_extract_all('{sep}' || b, '{field_regex(sep)}', 1) AS f
        FROM lines_body WHERE line_no <> 1 AND b <> '')
),
{name} AS (
  SELECT {kept}file_name, line_no,
    {typed}
  FROM lines_fields
)"""


def bad_number_sql(schema: StructType) -> str:
    """SQL condition over ``lines_fields``: a non-empty numeric field is invalid."""
    parts = []
    for i, f in enumerate(schema, 1):
        if isinstance(f.dataType, StringType):
            continue
        parts.append(f"(coalesce(u[{i}], '') <> '' AND ({_typed(i, f.dataType)}) IS NULL)")
    return " OR ".join(parts)
