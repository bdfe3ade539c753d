"""Landed feed files, read by column position.

A feed file's first line is a header whose names are not trusted; the first
field of every other line is the observation date and the second the value.
Two entry points give the same columns: ``feed_fields`` over a table that holds
the raw lines of landed files (one row per line), and ``read_series_csv`` over
CSV files on storage. ``landed_files`` and ``landed_lines`` turn a folder of such files
into the tables of files and lines that a load takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keelson.functions.text import drop_final_cr, first_fields
from keelson.sources.tables import few_listing_tasks, from_partition_text


def feed_fields(lines: DataFrame) -> DataFrame:
    """Positional fields of every data line of landed feed files.

    Skips line 0 of each file (the header) and lines that are empty once a final
    carriage return is dropped. Fields split on commas outside double quotes and
    lose their enclosing quotes; obs_date is field 1 and obs_value field 2, as
    text without trimming, NULL when missing. A narrow projection: no shuffle.
    """
    text = lines.select("batch_id", "line_no", "series_code", drop_final_cr(F.col("line")).alias("_text"))
    data = text.where((F.col("line_no") != 0) & (F.col("_text") != F.lit("")))
    date, value = first_fields("_text")
    return data.select("batch_id", "line_no", "series_code", date.alias("obs_date"), value.alias("obs_value"))


RAW_FEED_SCHEMA = StructType(
    [StructField("obs_date", StringType(), True), StructField("obs_value", StringType(), True)]
)


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files by position: a distributed scan, one task per split.

    The header line is skipped and its names ignored; further columns are
    dropped by the two-field schema. Each row carries the file it came from.
    """
    return (
        spark.read.schema(RAW_FEED_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("obs_date", "obs_value", F.col("_metadata.file_path").alias("file_path"))
    )


# How landed files are filed: one folder for each file, named after its series and number.
LANDED_FOLDERS = "series_code string, batch_id bigint"


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per CSV file below ``folder``: batch_id, series_code, landed_at, source_url.

    Files lie in ``series_code=<text>/batch_id=<number>/``. A file landed when it was last
    modified, and its source is its own location. Only the folders are listed, no file is
    opened. Files of no bytes at all are passed over.
    """
    schema = f"path string, modificationTime timestamp, length bigint, content binary, {LANDED_FOLDERS}"
    with few_listing_tasks(spark):
        files = spark.read.schema(schema).format("binaryFile").load(folder)
    return files.select(
        "batch_id",
        from_partition_text(F.col("series_code")).alias("series_code"),
        F.col("modificationTime").alias("landed_at"),
        F.col("path").alias("source_url"),
    )


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines of all CSV files below ``folder``, numbered from 0: batch_id, series_code, line_no, line.

    Large files are read in splits. Lines are numbered once a file's lines are together,
    by their split's place in the file and their place in the split.
    """
    with few_listing_tasks(spark):
        text = spark.read.schema(f"value string, {LANDED_FOLDERS}").option("lineSep", "\n").text(folder)
    placed = text.select(
        "batch_id",
        from_partition_text(F.col("series_code")).alias("series_code"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    in_file = Window.partitionBy("batch_id").orderBy("_split", "_place")
    return placed.select("batch_id", "series_code", (F.row_number().over(in_file) - 1).alias("line_no"), "line")
