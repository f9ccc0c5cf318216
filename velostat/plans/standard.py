"""Indicators and row-level views over the landed trip tables.

Each function takes a SparkSession and the folder holding the Parquet tables
and returns a DataFrame.  All are lazy except the approximate top keys, which
first materialise their small per-month sketches.  Rider ages are computed as
of ``as_of_year`` (default 2021).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions import names as N
from velostat.functions.age import rider_age as age_of
from velostat.operators import approx as A
from velostat.operators import demand as D
from velostat.operators import enrich as E
from velostat.operators import fleet as Fl
from velostat.operators import kpi_text as X
from velostat.operators import kpis as K
from velostat.operators import quality as Q
from velostat.operators import reports as R
from velostat.operators import rollups as U
from velostat.operators import routes as Ro
from velostat.operators import stations as St
from velostat.sources import archives as Z
from velostat.sources import csv_lines as C
from velostat.sources.tables import read_monthly_trips, read_table, read_trip_rows

AS_OF_YEAR = 2021


def enriched_monthly(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Monthly rows of ``trip_rows`` with distance, age and slot flags appended."""
    return E.enrich_trips(read_monthly_trips(spark, data_dir), as_of_year)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator record per data month."""
    return K.monthly_kpis(enriched_monthly(spark, data_dir))


def avg_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per month in whole minutes (half-even)."""
    return K.avg_trip_duration(read_monthly_trips(spark, data_dir))


def avg_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip distance per month in km, to three decimals (half-even over whole metres)."""
    return K.avg_trip_distance(K.with_measures(read_monthly_trips(spark, data_dir)))


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each month's trips with gender code 1, 2 and any other code."""
    return K.gender_share(read_monthly_trips(spark, data_dir))


def age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per rider age per month, every age kept, ranked by trips then age."""
    return K.age_share(enriched_monthly(spark, data_dir)).select("period", "age", "rank", "trips")


def time_slot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot's share of all slot flags set in a month, four rows per month."""
    return K.time_slot_share(K.with_measures(read_monthly_trips(spark, data_dir)))


def top_used_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten bikes with the most trips per month."""
    return K.top_used_bikes(read_monthly_trips(spark, data_dir))


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest start stations per month, counted by id and named by their smallest name."""
    return K.top_start_stations(read_monthly_trips(spark, data_dir))


def top_end_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest end stations per month, counted by id and named by their smallest name."""
    return K.top_end_stations(read_monthly_trips(spark, data_dir))


def station_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per station id, month and side (start or end)."""
    return K.station_name_lookup(read_monthly_trips(spark, data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly row with all its columns plus distance, age and the four slot flags."""
    return enriched_monthly(spark, data_dir)


def prune_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched monthly rows reduced to the published trip columns."""
    return E.prune_trip_columns(enriched_monthly(spark, data_dir))


def filter_by_value(spark: SparkSession, data_dir: str, column: str = "gender", value=2) -> DataFrame:
    """Published trips whose ``column`` equals ``value`` (default: gender 2)."""
    return E.filter_by_value(prune_trip_columns(spark, data_dir), column, value)


def conform_catalog_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published trips under the catalog table's names, order and narrow types."""
    return E.conform_catalog_schema(prune_trip_columns(spark, data_dir))


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded great-circle km per monthly row."""
    trips = read_monthly_trips(spark, data_dir)
    return trips.select("source_file", "line_no", E.km_column(trips).alias("km"))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km per monthly row, rounded half-even to whole metres."""
    return read_monthly_trips(spark, data_dir).select(
        "source_file", "line_no", E.distance_column().alias("tripdistance")
    )


def rider_age(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Rider age per monthly row relative to ``as_of_year`` (0 when unreadable)."""
    return read_monthly_trips(spark, data_dir).select(
        "source_file", "line_no", "birth_year", age_of(F.col("birth_year"), as_of_year).alias("age")
    )


def time_slot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four slot flags per monthly row."""
    trips = read_monthly_trips(spark, data_dir)
    return trips.select("source_file", "line_no", *[c.alias(n) for n, c in E.slot_columns().items()])



def kpis_by_start_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators grouped by the month each trip started in."""
    return U.kpis_by_start_month(read_monthly_trips(spark, data_dir))


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators per file year with the year's busiest start station."""
    return U.yearly_kpis(read_monthly_trips(spark, data_dir))


def off_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: trips, and those starting before or after the file's month or without a start."""
    return Q.off_period_trips(read_monthly_trips(spark, data_dir))


def repeated_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines present in more than one row, with their number of copies."""
    return Q.repeated_trip_lines(read_trip_rows(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids carrying two or more spellings within a month, per side."""
    return Q.station_name_variants(read_monthly_trips(spark, data_dir))


def trip_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, extra copies and the count of each kind of defect."""
    return Q.trip_row_validation(read_trip_rows(spark, data_dir))


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct data months of the monthly files, with the number of files per month."""
    files = read_trip_rows(spark, data_dir).select("source_file").distinct()
    monthly = files.where(N.is_monthly_file("source_file")).withColumn(
        "period", N.period_of_monthly_file("source_file")
    )
    return monthly.groupBy("period").agg(F.count(F.lit(1)).alias("files")).select(
        "period", N.period_year("period").alias("year"), N.period_month("period").alias("month"), "files"
    )


def period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period, year and month derived from every distinct source file name."""
    files = read_trip_rows(spark, data_dir).select("source_file").distinct()
    period, year, month = N.period_from_filename(F.col("source_file"))
    return files.select("source_file", period.alias("period"), year.alias("year"), month.alias("month"))


def date_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog partition date and values of every data month."""
    periods = read_monthly_trips(spark, data_dir).select("period").distinct()
    day1, y, m, d = N.partition_date_values(F.col("period"))
    return periods.select(
        "period", day1.alias("partition_date"), y.alias("partition_year"),
        m.alias("partition_month"), d.alias("partition_day"),
    )


def discover_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip CSVs of the landing folder listing; everything else is skipped."""
    listing = read_table(spark, data_dir, "landed_files")
    return listing.where(N.is_monthly_file("file_name")).select(
        "path", "file_name", N.period_of_monthly_file("file_name").alias("period")
    )


def percent_to_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and slot percentages of each month as fractions in 0-1."""
    scalars = K.scalar_indicators(K.with_measures(read_monthly_trips(spark, data_dir)))
    return scalars.select(
        "period",
        (F.col("male") / 100).alias("male_share"),
        (F.col("female") / 100).alias("female_share"),
        (F.col("other") / 100).alias("other_share"),
        *[(F.col(f"slot_{i}_pct") / 100).alias(f"slot_{i}_share") for i in range(1, 5)],
    )


def top3_known_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent ages other than 0 per month."""
    return R.known_ages(K.kpi_lists(enriched_monthly(spark, data_dir), ["age_share"]))


def top3_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three bikes, start and end stations per month, without counts."""
    lists = K.kpi_lists(
        read_monthly_trips(spark, data_dir), ["top_used_bikes", "top_start_stations", "top_end_stations"], k=3
    )
    return R.leaders(lists)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide summary row per month, as in the yearly summary table."""
    return R.report_summary(monthly_kpis(spark, data_dir))


def report_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail-table rows: full age list and top bikes and stations per month, ranked."""
    return R.details_from_ranked_parts(K.ranked_parts(enriched_monthly(spark, data_dir), with_month=False))


def rider_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each month's trips made by subscribers and by casual customers."""
    return K.rider_type_share(read_monthly_trips(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile trip duration per month, which weeks-long outliers hardly move."""
    return K.duration_percentiles(read_monthly_trips(spark, data_dir))


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route and month, busiest routes first."""
    return Ro.station_flows(read_monthly_trips(spark, data_dir))


def station_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that leave and reach each station by weekday and hour, to plan when to bring or remove them."""
    return Ro.station_hour_balance(read_monthly_trips(spark, data_dir))


def encode_kpi_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly records' lists as bracketed text."""
    return X.encode_kpi_lists(monthly_kpis(spark, data_dir))


def decode_kpi_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bracketed list text decoded back into typed lists."""
    return X.decode_kpi_lists(encode_kpi_lists(spark, data_dir))


def approx_top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten busiest start station ids per month, from mergeable sketches."""
    top = A.approx_top_keys(read_monthly_trips(spark, data_dir), "start_station_id")
    return top.select("period", "start_station_id", "est_trips")


def approx_top_used_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten most used bikes per month, from mergeable sketches."""
    return A.approx_top_keys(read_monthly_trips(spark, data_dir), "bikeid").select("period", "bikeid", "est_trips")


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows parsed from ``trip_lines``."""
    return C.scan_raw_csv(read_table(spark, data_dir, "trip_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_lines`` lines without exactly 15 fields, set aside with their text."""
    return C.quarantine_bad_lines(read_table(spark, data_dir, "trip_lines"))


def scan_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows from the monthly members of the zipped exports."""
    return Z.scan_zip_archives(read_table(spark, data_dir, "archives"))


def monthly_kpis_from_raw_lines(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Indicator records straight from CSV text lines: parse, enrich, aggregate."""
    return K.monthly_kpis(E.enrich_trips(scan_raw_csv(spark, data_dir), as_of_year), one_pass=True)


def monthly_kpis_from_archives(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Indicator records from the monthly members of zipped exports."""
    return K.monthly_kpis(E.enrich_trips(scan_zip_archives(spark, data_dir), as_of_year), one_pass=True)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes carried between stations without a trip, per month and station."""
    return Ro.bike_relocations(read_monthly_trips(spark, data_dir))


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips per start station in the latest month, beside the actual ones and last year's."""
    return D.forecast_station_demand(read_monthly_trips(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one instant of each date, and when that was first so."""
    return Fl.trips_under_way(read_monthly_trips(spark, data_dir))


def bike_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trips that a bike makes without an hour's pause, to see when bikes can be checked."""
    return Fl.bike_shifts(read_monthly_trips(spark, data_dir))


def frequent_station_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of stations from which at least 20 bikes set out one after another."""
    return Ro.frequent_station_chains(read_monthly_trips(spark, data_dir))


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where bikes gather in the long run if they only follow riders' trips."""
    return St.station_importance(read_monthly_trips(spark, data_dir))


def nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stations at most 300 metres apart."""
    return St.nearby_stations(read_monthly_trips(spark, data_dir))
