"""Each table query against independent DuckDB SQL over the same Parquet tables."""

import duckdb
import pytest

from row_checks import assert_same_rows, normalise
from velostat.plans import reference_sql as SQL
from velostat.plans import runs, standard

CASES = [
    ("avg_trip_duration", SQL.AVG_TRIP_DURATION_BY_MONTH),
    ("avg_trip_distance", SQL.AVG_TRIP_DISTANCE_BY_MONTH),
    ("gender_share", SQL.GENDER_SHARE_BY_MONTH),
    ("age_share", SQL.TRIPS_PER_AGE_BY_MONTH),
    ("time_slot_share", SQL.SLOT_SHARE_BY_MONTH),
    ("top_used_bikes", SQL.TOP_BIKES_BY_MONTH),
    ("top_start_stations", SQL.TOP_START_STATIONS_BY_MONTH),
    ("top_end_stations", SQL.TOP_END_STATIONS_BY_MONTH),
    ("station_name_lookup", SQL.STATION_NAME_PER_ID),
    ("enrich_trips", SQL.ENRICHED_TRIPS),
    ("prune_trip_columns", SQL.PUBLISHED_TRIPS),
    ("filter_by_value", SQL.PUBLISHED_TRIPS_OF_GENDER_2),
    ("conform_catalog_schema", SQL.CATALOG_TYPED_TRIPS),
    ("haversine_km", SQL.HAVERSINE_KM_PER_TRIP),
    ("trip_distance", SQL.TRIP_DISTANCE_PER_TRIP),
    ("rider_age", SQL.RIDER_AGE_PER_TRIP),
    ("time_slot_flags", SQL.SLOT_FLAGS_PER_TRIP),
    ("monthly_kpis", SQL.MONTHLY_KPI_RECORDS),
    ("kpis_by_start_month", SQL.INDICATORS_BY_START_MONTH),
    ("yearly_kpis", SQL.INDICATORS_BY_YEAR),
    ("off_period_trips", SQL.TRIPS_OUTSIDE_FILE_MONTH),
    ("repeated_trip_lines", SQL.REPEATED_SOURCE_LINES),
    ("station_name_variants", SQL.STATION_SPELLING_VARIANTS),
    ("trip_row_validation", SQL.DEFECTS_PER_FILE),
    ("distinct_periods", SQL.DATA_MONTHS),
    ("period_from_filename", SQL.PERIOD_OF_EACH_FILE_NAME),
    ("date_partition_values", SQL.PARTITION_VALUES_PER_MONTH),
    ("discover_monthly_files", SQL.MONTHLY_FILES_IN_LANDING),
    ("percent_to_fraction", SQL.SHARES_AS_FRACTIONS),
    ("top3_known_ages", SQL.TOP_THREE_KNOWN_AGES),
    ("top3_leaders", SQL.TOP_THREE_LEADERS),
    ("report_summary", SQL.MONTHLY_SUMMARY_ROWS),
    ("report_details", SQL.DETAIL_ROWS),
    ("rider_type_share", SQL.RIDER_TYPES_BY_MONTH),
    ("duration_percentiles", SQL.DURATION_QUANTILES_BY_MONTH),
    ("station_flows", SQL.TRIPS_PER_ROUTE),
    ("station_hour_balance", SQL.BIKES_IN_AND_OUT_PER_HOUR),
    ("bike_relocations", SQL.BIKES_MOVED_WITHOUT_TRIP),
]

JOB_CASES = [
    ("enrich_monthly_files", SQL.PUBLISHED_TRIPS),
    ("write_enriched_csv", SQL.STORED_TRIPS_PER_MONTH),
    ("scan_enriched_csv", SQL.PUBLISHED_TRIPS_OF_2016),
    ("refresh_single_month", SQL.STORED_TRIPS_PER_MONTH),
    ("compute_monthly_kpis", SQL.MONTHLY_KPI_RECORDS),
    ("upsert_month_kpis", SQL.MONTHLY_KPI_RECORDS),
    ("scan_kpi_csv", SQL.MONTHLY_KPI_RECORDS),
    ("decode_kpi_lists", SQL.MONTHLY_KPI_LISTS),
    ("report_by_year", SQL.SUMMARY_ROWS_BY_YEAR),
    ("build_yearly_reports", SQL.SUMMARY_ROWS_BY_YEAR),
    ("full_refresh", SQL.MONTHLY_SUMMARY_ROWS),
    ("land_raw_files", SQL.LANDED_ROWS_PER_FILE),
    ("register_partitions", SQL.CATALOG_PARTITIONS_AFTER_REGISTRATION),
    ("publish_trip_catalog", SQL.TRIPS_PER_CATALOG_PARTITION),
    ("stream_enrich_landed_files", SQL.PUBLISHED_TRIPS),
    ("stream_monthly_kpis", SQL.MONTHLY_INDICATORS),
    ("publish_clean_trips", SQL.SOURCE_LINES_WITH_DEFECTS),
    ("stream_bike_positions", SQL.LAST_STATION_PER_BIKE),
]

TABLES = ["trip_rows", "trip_lines", "landed_files", "registered_partitions", "archives"]


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _reference_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [normalise(dict(zip(names, r))) for r in cur.fetchall()]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(standard, name)(spark, sf001)
    got = [normalise(r) for r in df.collect()]
    ref = _reference_rows(_duck(sf001), sql)
    assert list(got[0].keys()) == list(ref[0].keys()) if got and ref else True
    assert_same_rows(got, ref)


@pytest.mark.parametrize("name,sql", CASES[:10] + CASES[17:28] + CASES[-5:], ids=[c[0] for c in CASES[:10] + CASES[17:28] + CASES[-5:]])
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    df = getattr(standard, name)(spark, odd_dir)
    got = [normalise(r) for r in df.collect()]
    ref = _reference_rows(_duck(odd_dir), sql)
    assert_same_rows(got, ref)


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job_output_matches_reference_sql(spark, sf001, name, sql):
    module = runs if hasattr(runs, name) else standard
    got = [normalise(r) for r in getattr(module, name)(spark, sf001).collect()]
    ref = _reference_rows(_duck(sf001), sql)
    assert_same_rows(got, ref)
