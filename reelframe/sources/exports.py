"""Reading flat CSV exports.

Exports come as many CSV files.  Video exports share one header; comment
exports exist in more than one column order, and Spark's CSV reader maps
columns by position, so each file's own header row names its columns.
Every row keeps its file name and its data line number, which define the
"first" row wherever a job keeps the first of several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.sources.csv_io import READ_OPTIONS
from reelframe.sources.tables import SCHEMAS


def _declared_types(table: str) -> dict[str, str]:
    return {c.split(" ", 1)[0]: c.split(" ", 1)[1] for c in SCHEMAS[table].split(", ")}


def _with_file_order(df: DataFrame) -> DataFrame:
    """Add file_path, source_file (its base name) and line_no (1-based data line inside the file).

    Files are read whole (multi-line CSV is never split), so the scan order
    inside a file is its line order; numbering happens per file.
    """
    staged = df.withColumns(
        {
            "file_path": F.col("_metadata.file_path"),
            "source_file": F.regexp_extract(F.col("_metadata.file_path"), r"[^/]*$", 0),
            "_scan_order": F.monotonically_increasing_id(),
        }
    )
    w = Window.partitionBy("file_path").orderBy("_scan_order")
    return staged.withColumn("line_no", F.row_number().over(w).cast("bigint")).drop("_scan_order")


def read_export_csvs(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every row of the CSV exports under ``path`` with the declared types of ``table``.

    Files are scanned once, positionally and without header handling; each
    file's first row is its header, which is joined back to the file's data
    rows to map positions to column names.  Layouts of any column order line
    up by name, with no per-layout scan and nothing collected on the driver.
    Text that does not fit a column's type becomes null; a declared column a
    file lacks is null.
    """
    types = _declared_types(table)
    # Every header names the declared text column, so no file has more columns than such a line has commas and one.
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    marker = "cid" if "cid" in types else "video_id"
    width = 1 + (spark.read.text(path).where(F.contains("value", F.lit(marker))).agg(F.max(commas)).first()[0] or 0)
    positional = ", ".join(f"_c{i} string" for i in range(width))
    options = {**READ_OPTIONS, "header": "false", "enforceSchema": "true", "mode": "PERMISSIVE"}
    raw = spark.read.schema(positional).options(**options).csv(path)
    cells = F.array(*[F.col(f"_c{i}") for i in range(width)])
    rows = _with_file_order(raw.select(cells.alias("_cells"), "_metadata")).drop("_metadata")
    headers = rows.where(F.col("line_no") == 1).select(
        "file_path", F.transform("_cells", lambda c: F.btrim(c)).alias("_names")
    )
    data = rows.where(F.col("line_no") > 1).join(headers, "file_path")
    named = F.map_from_arrays(
        F.filter("_names", lambda n: n.isNotNull()), F.slice("_cells", 1, F.size(F.filter("_names", lambda n: n.isNotNull())))
    )
    data = data.select("source_file", (F.col("line_no") - 1).alias("line_no"), named.alias("_row"))
    return data.select(
        *[
            _cast(F.try_element_at(F.col("_row"), F.lit(n)), t).alias(n)
            for n, t in types.items()
            if n not in ("source_file", "line_no")
        ],
        "source_file",
        "line_no",
    ).select(*types)


def _cast(c, type_name: str):
    if type_name == "string":
        return c
    if type_name == "boolean":
        return F.when(F.lower(c).isin("true", "1"), F.lit(True)).when(F.lower(c).isin("false", "0"), F.lit(False))
    if type_name == "bigint":
        # Counters may be written as 12.0 by tools that went through floats.
        return F.trim(c).try_cast("decimal(38,6)").try_cast("bigint")
    return c.try_cast(type_name)


def read_video_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Flat video exports as ``video_exports`` rows (no dedup; upload time stays text)."""
    return read_export_csvs(spark, path, "video_exports")


def read_comment_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Flat comment exports of any column order as ``comment_exports`` rows."""
    return read_export_csvs(spark, path, "comment_exports")
