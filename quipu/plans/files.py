"""Jobs that stage tables as plain files and read them back: text lines and XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quipu.session import read_input, run_folder
from quipu.sources.files import scan_text, scan_xml, stage_lines_as_text, stage_xml


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every sales file as text (lines in order, each ending in a line
    feed) in a fresh folder under the shared root, then read it as lines."""
    folder = stage_lines_as_text(read_input(spark, data_dir, "sales_txt_lines"), run_folder(spark, "text"))
    return scan_text(spark, folder)


def xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the suppliers as XML (one <supplier> per row) and read them back
    with the suppliers' declared schema."""
    suppliers = read_input(spark, data_dir, "src_suppliers")
    folder = stage_xml(suppliers, run_folder(spark, "xml"), "supplier")
    return scan_xml(spark, folder, "supplier", suppliers.schema)


# ----------------------------------------------------------- equivalent SQL

TEXT_LINES_SQL = """
SELECT CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS value
FROM sales_txt_lines"""

XML_RECORDS_SQL = "SELECT * FROM src_suppliers"
