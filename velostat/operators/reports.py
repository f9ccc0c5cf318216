"""Report tables: the yearly summary and detail layouts, built from the
monthly indicator records (or from their ranked parts)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.names import period_month, period_year

SLOTS = range(1, 5)
TOP_N = 3

SUMMARY_COLUMNS = [
    "year", "month", "avg_trip_duration", "avg_trip_distance",
    "male_share", "female_share", "other_share",
    "age_1", "age_2", "age_3", "bike_1", "bike_2", "bike_3",
    "start_station_1", "start_station_2", "start_station_3",
    "end_station_1", "end_station_2", "end_station_3",
    "slot_1_share", "slot_2_share", "slot_3_share", "slot_4_share",
]


def _nth(arr: Column, k: int, field: str) -> Column:
    return F.get(arr, k - 1)[field]


def _share_columns() -> list[Column]:
    return [
        (F.col("gender_share.male") / 100).alias("male_share"),
        (F.col("gender_share.female") / 100).alias("female_share"),
        (F.col("gender_share.other") / 100).alias("other_share"),
    ]


def _slot_columns() -> list[Column]:
    return [(_nth(F.col("time_slots"), i, "pct") / 100).alias(f"slot_{i}_share") for i in SLOTS]


def _known_age_columns() -> list[Column]:
    known = F.filter(F.col("age_share"), lambda e: e["age"] != 0)
    return [_nth(known, k, "age").alias(f"age_{k}") for k in range(1, TOP_N + 1)]


def _leader_columns() -> list[Column]:
    ranks = range(1, TOP_N + 1)
    return [
        *[_nth(F.col("top_used_bikes"), k, "bikeid").alias(f"bike_{k}") for k in ranks],
        *[_nth(F.col("top_start_stations"), k, "name").alias(f"start_station_{k}") for k in ranks],
        *[_nth(F.col("top_end_stations"), k, "name").alias(f"end_station_{k}") for k in ranks],
    ]


def leaders(kpis: DataFrame) -> DataFrame:
    """First three bikes, start and end station names per month, without counts."""
    return kpis.select("period", *_leader_columns())


def known_ages(kpis: DataFrame) -> DataFrame:
    """The three most frequent ages other than 0 (unknown) per month."""
    return kpis.select("period", *_known_age_columns())


def report_summary(kpis: DataFrame) -> DataFrame:
    """One wide row per month, as laid out in the yearly summary sheet."""
    return kpis.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "avg_trip_duration",
        "avg_trip_distance",
        *_share_columns(),
        *_known_age_columns(),
        *_leader_columns(),
        *_slot_columns(),
    )


def report_details(kpis: DataFrame) -> DataFrame:
    """The four detail tables stacked as long rows: (year, month, detail, rank, key, trips)."""
    lists = {
        "age": ("age_share", "age", "age"),
        "bike": ("top_used_bikes", "bikeid", "bikeid"),
        "start_station": ("top_start_stations", "name", "station_name"),
        "end_station": ("top_end_stations", "name", "station_name"),
    }
    parts = []
    for detail, (col, field, target) in lists.items():
        exploded = kpis.select("year", "month", F.posexplode(col).alias("pos", "e"))
        values = {
            "age": F.lit(None).cast("int"),
            "bikeid": F.lit(None).cast("int"),
            "station_name": F.lit(None).cast("string"),
        }
        values[target] = F.col("e")[field]
        parts.append(
            exploded.select(
                F.col("year").cast("int").alias("year"),
                F.col("month").cast("int").alias("month"),
                F.lit(detail).alias("detail"),
                (F.col("pos") + 1).cast("int").alias("rank"),
                values["age"].alias("age"),
                values["bikeid"].alias("bikeid"),
                values["station_name"].alias("station_name"),
                F.col("e.trips").alias("trips"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_by_year(summary: DataFrame) -> DataFrame:
    """Summary rows with their position among the months of their year and the year's month count."""
    by_year = Window.partitionBy("year")
    return summary.select(
        "year",
        "month",
        F.row_number().over(by_year.orderBy("month")).cast("int").alias("position"),
        F.count(F.lit(1)).over(by_year).cast("int").alias("months_in_year"),
        *[c for c in SUMMARY_COLUMNS if c not in ("year", "month")],
    )


def details_from_ranked_parts(ranked: DataFrame) -> DataFrame:
    """The detail rows from ``kpis.ranked_parts`` (lists only): one scan for all four tables."""
    part = F.col("part")
    none_int, none_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    detail = (
        F.when(part == "age", "age").when(part == "bike", "bike").when(part == "start", "start_station")
        .otherwise("end_station")
    )
    return ranked.where(part != "month").select(
        period_year("period").alias("year"),
        period_month("period").alias("month"),
        detail.alias("detail"),
        F.col("rank").cast("int").alias("rank"),
        F.when(part == "age", F.col("key")).otherwise(none_int).alias("age"),
        F.when(part == "bike", F.col("key")).otherwise(none_int).alias("bikeid"),
        F.when(part.isin("start", "end"), F.col("name")).otherwise(none_str).alias("station_name"),
        F.col("trips").cast("long").alias("trips"),
    )
