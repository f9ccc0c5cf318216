"""The jobs run over the landed tables, each into a fresh working folder.

Each function takes a SparkSession and the folder holding the Parquet tables,
runs a job (or a short sequence of jobs) writing into a new folder under the
session's shared checkpoint directory, and returns what the outputs hold when
read back.  Rider ages are computed as of 2021.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.names import period_of_monthly_file
from velostat.operators import enrich as E
from velostat.operators import kpis as K
from velostat.operators import reports as R
from velostat.operators.fleet import distinct_bikes
from velostat.plans import jobs as J
from velostat.session import fresh_folder
from velostat.sources import catalog as Cat
from velostat.sources import csv_lines as C
from velostat.sources import enriched as Enr
from velostat.sources import kpi_file as Kf
from velostat.sources import landing as Land
from velostat.sources.tables import monthly_rows, read_table, read_trip_rows
from velostat.streaming import ingest as S

AS_OF_YEAR = 2021
CHECK_PERIOD = "201607"
YEAR_2016 = [f"2016{m:02d}" for m in range(1, 13)]


def _layout(spark: SparkSession, label: str) -> J.Layout:
    return J.Layout(fresh_folder(spark, label))


def _table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.prune_trip_columns(E.enrich_trips(monthly_rows(read_trip_rows(spark, data_dir)), AS_OF_YEAR))


def enrich_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job into a fresh folder; the stored rows read back."""
    layout = _layout(spark, "enrich")
    return J.enrich_monthly_files(read_trip_rows(spark, data_dir), layout.enriched, AS_OF_YEAR)


def write_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write published trips into a fresh enriched folder; rows stored per month."""
    layout = _layout(spark, "enriched")
    Enr.write_enriched_csv(_published(spark, data_dir), layout.enriched)
    return Enr.stored_counts(spark, layout.enriched)


def scan_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched folder, then read back the twelve months of 2016."""
    layout = _layout(spark, "enriched")
    Enr.write_enriched_csv(_published(spark, data_dir), layout.enriched)
    return Enr.scan_enriched_csv(spark, layout.enriched, YEAR_2016)


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows parsed from ``trip_lines``; the bad lines go to a folder of their own."""
    folder = fresh_folder(spark, "raw-lines")
    return C.parse_once(read_table(spark, data_dir, "trip_lines"), f"{folder}/lines", f"{folder}/quarantine")


def monthly_kpis_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly records straight from CSV text lines: set bad lines aside, parse, enrich, aggregate."""
    return K.monthly_kpis(E.enrich_trips(scan_raw_csv(spark, data_dir), AS_OF_YEAR), one_pass=True)


def report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary report per year; the reports' rows."""
    layout = _layout(spark, "reports")
    J.write_summary_reports(R.report_summary(_monthly_kpis(spark, data_dir)), layout.reports)
    return J.read_summary_reports(spark, layout.reports)


def _monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_kpis(E.enrich_trips(monthly_rows(read_trip_rows(spark, data_dir)), AS_OF_YEAR))


def write_kpi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI file; its content read back as text columns."""
    layout = _layout(spark, "kpis")
    Kf.write_kpi_csv(_monthly_kpis(spark, data_dir), layout.kpis)
    return Kf.read_kpi_text(spark, layout.kpis)


def scan_kpi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI file, then load it as typed monthly records."""
    layout = _layout(spark, "kpis")
    Kf.write_kpi_csv(_monthly_kpis(spark, data_dir), layout.kpis)
    return Kf.scan_kpi_csv(spark, layout.kpis)


def compute_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich into a folder, then run the KPI job over it; the stored records."""
    layout = _layout(spark, "kpi-job")
    J.enrich_monthly_files(read_trip_rows(spark, data_dir), layout.enriched, AS_OF_YEAR)
    return J.compute_monthly_kpis(spark, layout.enriched, layout.kpis)


def build_yearly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, compute the KPI file, then build the yearly reports; the summary rows."""
    layout = _layout(spark, "report-job")
    J.enrich_monthly_files(read_trip_rows(spark, data_dir), layout.enriched, AS_OF_YEAR)
    J.compute_monthly_kpis(spark, layout.enriched, layout.kpis)
    return J.build_yearly_reports(spark, layout.kpis, layout.reports)


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog state from the registrations table, then the data months of ``trip_rows`` attached."""
    layout = _layout(spark, "catalog")
    periods = monthly_rows(read_trip_rows(spark, data_dir)).select("period").distinct()
    registrations = read_table(spark, data_dir, "registered_partitions")
    return J.register_month_partitions(spark, layout, _table_name("trips_final"), periods, registrations)


def publish_trip_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, then attach the months to the catalog; trips visible per partition."""
    layout = _layout(spark, "publish")
    trips = read_trip_rows(spark, data_dir)
    J.enrich_monthly_files(trips, layout.enriched, AS_OF_YEAR)
    periods = monthly_rows(trips).select("period").distinct()
    registrations = read_table(spark, data_dir, "registered_partitions")
    return J.publish_trip_catalog(spark, layout, _table_name("trips_final"), periods, registrations)


def create_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, declare the catalog table and attach the months; its columns and how many values each holds."""
    layout, table = _layout(spark, "declare"), _table_name("trips_final")
    J.enrich_monthly_files(read_trip_rows(spark, data_dir), layout.enriched, AS_OF_YEAR)
    J.register_month_partitions(spark, layout, table, J.stored_periods(spark, layout.enriched), report=False)
    return Cat.described_columns(spark, table)


def publish_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean trips and set defective ones aside; every source line with its defects."""
    layout = _layout(spark, "clean")
    trips = read_trip_rows(spark, data_dir)
    return J.publish_clean_trips(trips, layout.path("clean"), layout.path("defective"), AS_OF_YEAR)


def build_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the station register; its rows."""
    return J.publish_station_register(read_trip_rows(spark, data_dir), _layout(spark, "register").path("stations"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh into a fresh folder; the summary report rows."""
    layout = _layout(spark, "refresh")
    return J.full_refresh(
        read_trip_rows(spark, data_dir),
        layout,
        _table_name("trips_final"),
        read_table(spark, data_dir, "registered_partitions"),
        AS_OF_YEAR,
    )


def refresh_single_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all months, re-enrich one month in place; rows stored per month."""
    layout = _layout(spark, "refresh-month")
    trips = read_trip_rows(spark, data_dir)
    J.enrich_monthly_files(trips, layout.enriched, AS_OF_YEAR)
    J.refresh_single_month(trips, layout.enriched, CHECK_PERIOD, AS_OF_YEAR)
    return Enr.stored_counts(spark, layout.enriched)


def upsert_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI file, re-enrich one month and merge its new record; the records."""
    layout = _layout(spark, "upsert")
    trips = read_trip_rows(spark, data_dir)
    J.enrich_monthly_files(trips, layout.enriched, AS_OF_YEAR)
    J.compute_monthly_kpis(spark, layout.enriched, layout.kpis)
    J.refresh_single_month(trips, layout.enriched, CHECK_PERIOD, AS_OF_YEAR)
    return J.upsert_month_kpis(spark, layout.enriched, layout.kpis, CHECK_PERIOD)


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each monthly file unchanged in a fresh raw area; rows per landed file."""
    layout = _layout(spark, "landing")
    Land.land_raw_files(read_trip_rows(spark, data_dir), layout.raw)
    return Land.landed_counts(spark, layout.raw).select("period", "source_file", "rows")


# ---- streaming runs: catch up with everything that has arrived, then stop ----

def _trip_rows_glob(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trip_row[s].parquet"


def _trip_lines_glob(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trip_line[s].parquet"


def stream_enrich_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-enrich ``trip_rows`` until caught up; the committed rows."""
    folder = fresh_folder(spark, "stream-enrich")
    query = S.start_enrich_stream(
        S.trip_rows_stream(spark, _trip_rows_glob(data_dir)), f"{folder}/enriched", f"{folder}/checkpoint", AS_OF_YEAR
    )
    query.awaitTermination()
    return S.read_streamed_enriched(spark, f"{folder}/enriched")


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream monthly indicators over ``trip_rows`` until caught up; the final table."""
    folder = fresh_folder(spark, "stream-kpis")
    query = S.start_indicator_stream(
        S.trip_rows_stream(spark, _trip_rows_glob(data_dir)), f"{folder}/indicators", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return S.read_indicators(spark, f"{folder}/indicators")


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_rows`` until caught up; the last known station of every bike."""
    folder = fresh_folder(spark, "stream-positions")
    rows = S.trip_rows_stream(spark, _trip_rows_glob(data_dir))
    S.start_position_stream(rows, f"{folder}/positions", f"{folder}/checkpoint").awaitTermination()
    return S.read_positions(spark, f"{folder}/positions")


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_rows`` until caught up; departures per start station and hour."""
    folder = fresh_folder(spark, "stream-demand")
    rows = S.trip_rows_stream(spark, _trip_rows_glob(data_dir))
    S.start_demand_stream(rows, f"{folder}/demand", f"{folder}/checkpoint").awaitTermination()
    return S.read_hourly_demand(spark, f"{folder}/demand")


def stream_raw_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-parse ``trip_lines`` until caught up; the parsed rows."""
    folder = fresh_folder(spark, "stream-lines")
    query = S.start_line_ingest(
        S.trip_lines_stream(spark, _trip_lines_glob(data_dir)), f"{folder}/out", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return S.read_ingested(spark, f"{folder}/out", "parsed")


def distinct_bikes_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bikes in use in the month, quarter and year up to each month, from stored sketches."""
    sketches = J.update_bike_sketches(read_trip_rows(spark, data_dir), fresh_folder(spark, "bike-sketches"))
    last = sketches.select(period_of_monthly_file("source_file").alias("last_period")).distinct()
    lengths = last.withColumn("months", F.explode(F.array(*map(F.lit, (1, 3, 12)))))
    first = F.date_format(F.add_months(F.try_to_date("last_period", "yyyyMM"), 1 - F.col("months")), "yyyyMM")
    return distinct_bikes(sketches, lengths.select(first.alias("first_period"), "last_period"))
