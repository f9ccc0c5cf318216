"""The KPI file: one headed CSV holding one record per month.

Year and month are stored as text (``2016``, ``01``), the two means as
numbers, and the six lists as bracketed text.  Writing replaces the whole
file; reading restores typed records, lists included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.operators.kpi_text import LIST_COLUMNS, decode_kpi_lists, encode_kpi_lists
from velostat.session import cut_lineage
from velostat.sources.enriched import CSV_OPTIONS

KPI_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("avg_trip_duration", T.DoubleType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LIST_COLUMNS]
)


def kpi_text_rows(kpis: DataFrame) -> DataFrame:
    """Monthly records in their stored text form, in file column order."""
    return encode_kpi_lists(kpis, ["period", "avg_trip_duration", "avg_trip_distance"]).select(
        F.substring("period", 1, 4).alias("year"),
        F.substring("period", 5, 2).alias("month"),
        "avg_trip_duration",
        "avg_trip_distance",
        *LIST_COLUMNS,
    )


def write_kpi_csv(kpis: DataFrame, path: str) -> None:
    """Replace the KPI file at ``path`` with the records of ``kpis``.

    The records are one row per month, so gathering them into a single file
    is bounded by the number of months, not by the number of trips.  The
    records are materialised once (a reliable checkpoint), so the emptiness
    check and the write do not compute them twice.  Empty input is refused
    before anything is written.
    """
    text = cut_lineage(kpi_text_rows(kpis))
    if text.isEmpty():
        raise ValueError("no monthly KPI records to write; the existing KPI file is kept")
    (
        text.repartition(1)
        .sortWithinPartitions("year", "month")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_kpi_text(spark: SparkSession, path: str) -> DataFrame:
    """The KPI file as stored: text year and month, numbers, list text."""
    return spark.read.schema(KPI_TEXT_SCHEMA).options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)


def scan_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed monthly records from the KPI file."""
    text = read_kpi_text(spark, path).withColumn("period", F.concat("year", "month"))
    decoded = decode_kpi_lists(
        text, keep=["period", "year", "month", "avg_trip_duration", "avg_trip_distance"]
    )
    return decoded.select(
        "period",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "avg_trip_duration",
        "avg_trip_distance",
        *LIST_COLUMNS,
    )
