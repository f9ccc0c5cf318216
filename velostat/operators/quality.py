"""Data-quality views over landed trip rows: repeated lines, late rows,
station spelling variants and a per-file defect report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.age import readable_birth_year
from velostat.functions.names import is_monthly_file, month_bounds
from velostat.operators.enrich import distance_column
from velostat.operators.kpis import station_sides


def off_period_trips(monthly: DataFrame) -> DataFrame:
    """Per period: trips, and those starting before, after, or without a start time."""
    first, following = month_bounds("period")
    start = F.col("starttime")
    return monthly.groupBy("period").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(start < first).alias("earlier"),
        F.count_if(start >= following).alias("later"),
        F.count_if(start.isNull()).alias("missing"),
    )


def repeated_trip_lines(trips: DataFrame) -> DataFrame:
    """(source_file, line_no) pairs present in more than one row, with their number of copies."""
    counts = trips.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def station_name_variants(monthly: DataFrame) -> DataFrame:
    """Station ids carrying two or more distinct names within a period, per side.

    Distinct (period, side, id, name) tuples are formed by a partial
    aggregate first, so the final lists hold only distinct spellings.
    """
    named = station_sides(monthly).where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
    distinct_names = named.distinct()
    grouped = distinct_names.groupBy("period", "side", "station_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_names"), F.sort_array(F.collect_list("name")).alias("names")
    )
    return grouped.where(F.col("n_names") >= 2)


def trip_defects() -> Column:
    """What makes a trip unfit for analysis, as a list of reasons; empty for a clean trip."""
    start, stop = F.col("starttime"), F.col("stoptime")
    reasons = {
        "missing_times": start.isNull() | stop.isNull(),
        "stop_before_start": stop < start,
        "missing_station": F.col("start_station_id").isNull() | F.col("end_station_id").isNull(),
    }
    return F.array_compact(F.array(*[F.when(applies, name) for name, applies in reasons.items()]))


def trip_row_validation(trips: DataFrame) -> DataFrame:
    """Per source file: row count and counts of each kind of defect.

    ``extra_copies`` is rows minus distinct rows.  Rows that agree on
    (source_file, line_no) are copies of one source line, so distinct rows are
    counted on that pair: the shuffle carries two columns, not the whole row.
    """
    monthly = is_monthly_file("source_file")
    first, following = month_bounds(F.substring("source_file", 1, 6))
    start, stop = F.col("starttime"), F.col("stoptime")
    per_file = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(start.isNull() | stop.isNull()).alias("missing_times"),
        F.count_if(stop < start).alias("stop_before_start"),
        F.count_if(distance_column().isNull()).alias("no_distance"),
        F.count_if(readable_birth_year(F.col("birth_year")).isNull()).alias("unreadable_birth_year"),
        F.count_if(F.col("start_station_id").isNull() | F.col("end_station_id").isNull()).alias(
            "missing_station"
        ),
        F.count_if(start.isNotNull() & ((start < first) | (start >= following))).alias("off_period"),
    )
    distinct_lines = (
        trips.select("source_file", "line_no").distinct().groupBy("source_file").agg(
            F.count(F.lit(1)).alias("distinct_rows")
        )
    )
    per_file = per_file.join(distinct_lines, "source_file")
    return per_file.select(
        "source_file",
        monthly.alias("monthly"),
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        "missing_times",
        "stop_before_start",
        "no_distance",
        "unreadable_birth_year",
        "missing_station",
        F.when(monthly, F.col("off_period")).alias("off_period"),
    )
