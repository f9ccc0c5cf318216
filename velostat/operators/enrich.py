"""Trip enrichment and the published trip columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.age import rider_age
from velostat.functions.geo import haversine_km, trip_distance
from velostat.functions.names import period_month, period_year
from velostat.functions.slots import SLOT_COUNT, time_slot_flags

SLOT_COLUMNS = [f"timeslot_{i}" for i in range(1, SLOT_COUNT + 1)]
DERIVED_COLUMNS = ["tripdistance", "age", *SLOT_COLUMNS]

# Columns removed when trips are published.
UNPUBLISHED_COLUMNS = [
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
    "usertype",
    "birth_year",
    "starttime",
    "stoptime",
]

# The 13 published trip columns, in catalog order.
PUBLISHED_COLUMNS = [
    "tripduration",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "bikeid",
    "gender",
    "tripdistance",
    "age",
    *SLOT_COLUMNS,
]


def km_column(df: DataFrame) -> Column:
    """Unrounded haversine km between the row's start and end coordinates."""
    return haversine_km(
        F.col("start_station_latitude"),
        F.col("start_station_longitude"),
        F.col("end_station_latitude"),
        F.col("end_station_longitude"),
    )


def distance_column() -> Column:
    """Trip distance in km rounded half-even to three decimals."""
    return trip_distance(
        F.col("start_station_latitude"),
        F.col("start_station_longitude"),
        F.col("end_station_latitude"),
        F.col("end_station_longitude"),
    )


def slot_columns() -> dict[str, Column]:
    """The four slot flag columns by name."""
    flags = time_slot_flags(F.col("starttime"), F.col("stoptime"))
    return dict(zip(SLOT_COLUMNS, flags))


def enrich_trips(trips: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Append ``tripdistance``, ``age`` and ``timeslot_1..4``; every row and column is kept."""
    derived = {"tripdistance": distance_column(), "age": rider_age(F.col("birth_year"), as_of_year)}
    derived.update(slot_columns())
    return trips.withColumns(derived)


def prune_trip_columns(enriched: DataFrame) -> DataFrame:
    """Drop coordinates, user type, birth year and timestamps; other columns pass through."""
    return enriched.drop(*UNPUBLISHED_COLUMNS)


def filter_by_value(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def conform_catalog_schema(published: DataFrame) -> DataFrame:
    """Published trips under the catalog's names, order and narrow types.

    Values that do not fit a narrow decimal (an age of 122) become NULL rather
    than failing.  ``partition_*`` are the period's year and month and day 1.
    """
    narrow = {
        "gender": "decimal(1,0)",
        "tripdistance": "float",
        "age": "decimal(2,0)",
        **{c: "decimal(1,0)" for c in SLOT_COLUMNS},
    }
    cols = [
        F.col(c).try_cast(narrow[c]).alias(c) if c in narrow else F.col(c) for c in PUBLISHED_COLUMNS
    ]
    return published.select(
        *cols,
        period_year("period").alias("partition_year"),
        period_month("period").alias("partition_month"),
        F.lit(1).alias("partition_day"),
    )
