"""Plain text and XML files: staging tables as files and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quipu.sources.delimited import parse_lines, strip_one_cr


def stage_lines_as_text(lines: DataFrame, path: str) -> str:
    """Write a table of lines as text files: one folder per ``file_name``.

    Lines go out in ``line_no`` order, each followed by a line feed.  A file
    may be split into several part files, written in parallel in line order,
    so no file is ever funnelled through a single task.
    """
    (
        lines.select("file_name", "line_no", "line")
        .repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", F.col("line").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .option("lineSep", "\n")
        .text(path)
    )
    return path


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (``value``); a trailing CR is removed."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return raw.select(strip_one_cr(F.col("value")).alias("value"))


def stage_xml(df: DataFrame, path: str, row_tag: str, root_tag: str = "rows") -> str:
    """Write a table as XML: one ``row_tag`` element per row, one child per non-NULL column."""
    (
        df.write.mode("errorifexists")
        .option("rowTag", row_tag)
        .option("rootTag", root_tag)
        .xml(path)
    )
    return path


def scan_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType) -> DataFrame:
    """Read XML records with a declared schema; an absent element is NULL."""
    return (
        spark.read.schema(schema)
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .xml(path)
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(file_name, line_no, line)``, lines numbered from 1 per file.

    ``file_name`` is the file's full path, so equally named files in different
    folders stay apart.

    Large files are read in several splits by several tasks.  Each line's
    number is its index within its split plus the number of lines in the
    file's earlier splits: the lines are counted per split, the counts are
    summed per file over the small table of splits (one row per split, so it
    is broadcast), and nothing gathers a whole file in one task.  Lines end at
    a line feed; a carriage return before it stays in the line.
    """
    mid = F.monotonically_increasing_id()
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            mid.alias("_mid"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["file_name", "_block"])
    line_no = (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str) -> DataFrame:
    """Delimited text files parsed by position against ``schema`` (see
    ``quipu.sources.delimited`` for the rules)."""
    return parse_lines(scan_lines(spark, path), schema, sep)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True
) -> DataFrame:
    """Delimited files through Spark's own CSV reader: fields bind by position to
    ``schema``, the header line of each file is skipped, malformed values are
    NULL.  Use :func:`read_delimited` for the stricter rules of the loads."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
