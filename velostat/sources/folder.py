"""Reads a folder of monthly CSV files and zipped exports as they arrive in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.functions.names import is_monthly_file
from velostat.session import fresh_folder
from velostat.sources.archives import archive_member_lines


def csv_file_lines(spark: SparkSession, folder: str, periods: list[str] | None = None) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of the monthly CSV files under ``folder``.

    Large files are read in blocks by many tasks.  The lines of each block are
    counted first, and a line's number is its place in the block after those of
    the blocks before.
    """
    months = "*" if periods is None else "{" + ",".join(periods) + "}-*"
    text = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"{months}.csv", lineSep="\n").text(folder)
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    ).where(is_monthly_file("file_name"))
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = fresh_folder(spark, "line-counts")  # written, so that the join knows how small it is
    blocks.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n").write.parquet(counted)
    number = F.col("earlier") + F.col("at") - F.col("first") + 1
    return lines.join(spark.read.parquet(counted), ["path", "block"]).select("file_name", number.alias("line_no"), "line")


def zipped_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same of the monthly CSV files inside the zip archives under ``folder``, each of up to 2 GB."""
    found = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.zip").load(folder)
    members = archive_member_lines(found.select(F.col("path").alias("archive_name"), "content"))
    return members.select(F.substring_index("member_name", "/", -1).alias("file_name"), "line_no", "line")


def trip_file_lines(spark: SparkSession, folder: str, periods: list[str] | None = None) -> DataFrame:
    """All lines of the monthly files under ``folder``, loose or zipped; other files are skipped."""
    zipped = zipped_file_lines(spark, folder)
    if periods is not None:
        zipped = zipped.where(F.substring("file_name", 1, 6).isin(periods))
    return csv_file_lines(spark, folder, periods).unionByName(zipped)
