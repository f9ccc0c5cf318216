"""The raw area: each monthly trip file landed unchanged, one folder per month.

Rows are stored as they arrived (no column parsed, changed, dropped or
deduplicated) in Parquet under ``period=YYYYMM/source_file=<name>``, so
several files of one month sit side by side in the month's folder.  Landing a
file again replaces that file's folder instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.names import is_monthly_file, period_of_monthly_file
from velostat.session import tasks_for


def land_raw_files(trips: DataFrame, raw_root: str) -> None:
    """Write each monthly file's rows unchanged under its month and name.

    The writer sorts a task's rows by folder, so each task gets a moderate stretch
    of the files, however large the pieces are in which the rows are read.
    """
    monthly = trips.where(is_monthly_file("source_file")).withColumn(
        "period", period_of_monthly_file("source_file")
    )
    (
        monthly.repartitionByRange(tasks_for(monthly.count()), "source_file", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period", "source_file")
        .parquet(raw_root)
    )


def landed_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows stored per landed file."""
    landed = spark.read.schema("line_no bigint, period string, source_file string").parquet(raw_root)
    return landed.groupBy("period", "source_file").agg(F.count(F.lit(1)).alias("rows"))
