"""Indicators over other groupings: start month of the trip, and whole years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.operators.kpis import ranked_counts, scalar_indicators, with_measures

SCALAR_OUTPUT = ["trips", "avg_trip_duration", "avg_trip_distance", "male", "female", "other"]


def kpis_by_start_month(monthly: DataFrame) -> DataFrame:
    """Indicators grouped by the month the trip started (NULL start time is one group)."""
    keyed = with_measures(monthly).withColumn("start_month", F.date_format("starttime", "yyyyMM"))
    return scalar_indicators(keyed, ["start_month"]).select("start_month", *SCALAR_OUTPUT)


def yearly_kpis(monthly: DataFrame) -> DataFrame:
    """Indicators per file year, with the year's busiest start station."""
    keyed = with_measures(monthly).withColumn("year", F.substring("source_file", 1, 4).cast("int"))
    scalars = scalar_indicators(keyed, ["year"]).select("year", *SCALAR_OUTPUT)
    top = ranked_counts(keyed, "start_station_id", "start_station_name", keys=["year"], k=1).select(
        "year",
        F.col("start_station_id").alias("top_start_station_id"),
        F.col("name").alias("top_start_station_name"),
    )
    return scalars.join(top, "year", "left")
