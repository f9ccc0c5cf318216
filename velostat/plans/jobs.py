"""The batch jobs: enrichment, KPIs, reports, catalog and the full refresh.

Every job reads its inputs, writes its outputs with overwrite semantics that
make a rerun safe, and returns what its outputs hold when read back.  All
months are processed by one Spark job per step; the number of jobs does not
grow with the number of months, and no trip row reaches the driver.

Folder layout under a base folder (``Layout``)::

    warehouse/trips_final/period=YYYYMM/   enriched trips, headed CSV
    kpis/                                 the KPI file (one headed CSV)
    reports/summary/year=YYYY/            yearly summary tables
    reports/details/year=YYYY/detail=*/   yearly detail tables
    raw/period=YYYYMM/source_file=*/      landed raw files
    quarantine/                           lines of the last refresh from files that are no trips
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.functions.names import MONTHLY_FILE, is_monthly_file, period_of_monthly_file
from velostat.operators import enrich as E
from velostat.operators import kpis as K
from velostat.operators import quality as Q
from velostat.operators import reports as R
from velostat.operators.fleet import bike_sketches
from velostat.operators.stations import station_register
from velostat.session import cut_lineage, fresh_folder
from velostat.sources import catalog as Cat
from velostat.sources import csv_lines as C
from velostat.sources import enriched as Enr
from velostat.sources import kpi_file as Kf
from velostat.sources.enriched import TABLE_OPTIONS, one_line_texts, original_texts
from velostat.sources.folder import trip_file_lines
from velostat.sources.tables import monthly_rows


class NoMonthlyFiles(ValueError):
    """Raised before anything is written when no input file is a monthly trip file."""


@dataclass(frozen=True)
class Layout:
    base: str
    enriched_rel: str = "warehouse/trips_final"
    kpi_rel: str = "kpis"
    reports_rel: str = "reports"
    raw_rel: str = "raw"

    def path(self, rel: str) -> str:
        return f"{self.base.rstrip('/')}/{rel}"

    @property
    def enriched(self) -> str:
        return self.path(self.enriched_rel)

    @property
    def kpis(self) -> str:
        return self.path(self.kpi_rel)

    @property
    def reports(self) -> str:
        return self.path(self.reports_rel)

    @property
    def raw(self) -> str:
        return self.path(self.raw_rel)


def _selected_monthly(trips: DataFrame, file_names: list[str] | None) -> DataFrame:
    """Monthly rows; with ``file_names``, those of every file of the months that these files belong to.

    A month is stored as a whole, so a late file brings its month's earlier
    files along.
    """
    monthly = monthly_rows(trips)
    if file_names is not None:
        monthly = monthly.where(F.col("period").isin(periods_of(file_names)))
    return monthly


def periods_of(file_names: list[str]) -> list[str]:
    """The months of the monthly trip files among some base names."""
    return sorted({name[:6] for name in file_names if re.fullmatch(MONTHLY_FILE, name)})


def require_monthly_files(trips: DataFrame, file_names: list[str] | None = None) -> None:
    """Fail before any write when no input row comes from a monthly file."""
    names = trips.select("source_file").where(is_monthly_file("source_file"))
    if file_names is not None:
        names = names.where(F.col("source_file").isin(list(file_names)))
    if names.isEmpty():
        raise NoMonthlyFiles("no monthly trip file matches; nothing was written")


def enrich_monthly_files(
    trips: DataFrame, enriched_root: str, as_of_year: int | None = None, file_names: list[str] | None = None
) -> DataFrame:
    """The enrichment job: enrich, prune and publish monthly rows per period.

    Only the periods present in this run are replaced.  Returns the stored
    rows of the whole folder (source line, period and published columns).
    """
    require_monthly_files(trips, file_names)
    published = E.prune_trip_columns(E.enrich_trips(_selected_monthly(trips, file_names), as_of_year))
    Enr.write_enriched_csv(published, enriched_root)
    stored = Enr.read_enriched_csv(trips.sparkSession, enriched_root)
    return stored.select("source_file", "line_no", "period", *E.PUBLISHED_COLUMNS)


def refresh_single_month(trips: DataFrame, enriched_root: str, period: str, as_of_year: int | None = None) -> None:
    """Re-enrich one period into an existing folder; other periods' files are untouched.

    A period without rows is refused, since its stored rows would stay.
    """
    monthly = monthly_rows(trips).where(F.col("period") == period)
    if monthly.isEmpty():
        raise NoMonthlyFiles(f"no rows for {period}; its stored rows are unchanged")
    published = E.prune_trip_columns(E.enrich_trips(monthly, as_of_year))
    Enr.write_enriched_csv(published, enriched_root)


def compute_monthly_kpis(
    spark: SparkSession, enriched_root: str, kpi_path: str, periods: list[str] | None = None
) -> DataFrame:
    """The KPI job: records from the stored enriched rows, written as the KPI file."""
    stored = Enr.scan_enriched_csv(spark, enriched_root, periods)
    Kf.write_kpi_csv(K.monthly_kpis(stored, one_pass=True), kpi_path)
    return Kf.scan_kpi_csv(spark, kpi_path)


def update_monthly_kpis(trips: DataFrame, parts_root: str, as_of_year: int | None = None) -> DataFrame:
    """Bring the monthly records up to date with new or corrected files, without reading any earlier trips.

    ``trips`` holds these files as a whole.  Each file's counts and sums are
    stored under its name in ``parts_root``, where a corrected file replaces its
    own; all files' together give the records.  The order in which files arrive
    makes no difference.  Ages need the same ``as_of_year`` in every run.
    """
    require_monthly_files(trips)
    parts = K.kpi_groups_of_files(E.enrich_trips(monthly_rows(trips), as_of_year))
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(parts_root)
    stored = trips.sparkSession.read.schema(parts.schema).parquet(parts_root)
    return K.monthly_kpis_of_groups(stored.withColumn("period", period_of_monthly_file("source_file")))


def update_bike_sketches(trips: DataFrame, sketches_root: str) -> DataFrame:
    """Store a sketch of the bikes in each new or corrected file; returns those of all files.

    ``distinct_bikes`` counts the bikes of any months from them, without reading
    a trip again.
    """
    require_monthly_files(trips)
    sketches = bike_sketches(monthly_rows(trips))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(sketches_root)
    return trips.sparkSession.read.schema(sketches.schema).parquet(sketches_root)


def publish_station_register(trips: DataFrame, path: str) -> DataFrame:
    """Store the register of stations, their names and places over time, in place of the previous one."""
    station_register(monthly_rows(trips)).write.mode("overwrite").parquet(path)
    return trips.sparkSession.read.parquet(path)


def upsert_month_kpis(spark: SparkSession, enriched_root: str, kpi_path: str, period: str) -> DataFrame:
    """Recompute one period's record and merge it into the KPI file by period.

    The merged records are materialised before the file is replaced, so the
    job never reads the file it is overwriting; running it twice gives the
    same file.
    """
    fresh = K.monthly_kpis(Enr.scan_enriched_csv(spark, enriched_root, [period]), one_pass=True)
    kept = Kf.scan_kpi_csv(spark, kpi_path).where(F.col("period") != period)
    merged = cut_lineage(kept.unionByName(fresh))
    Kf.write_kpi_csv(merged, kpi_path)
    return Kf.scan_kpi_csv(spark, kpi_path)


SUMMARY_SCHEMA = T.StructType(
    [T.StructField("month", T.IntegerType()), T.StructField("position", T.IntegerType()),
     T.StructField("months_in_year", T.IntegerType())]
    + [
        T.StructField(c, T.DoubleType() if c.endswith("share") or c.startswith("avg") else
                      (T.StringType() if "station" in c else T.IntegerType()))
        for c in R.SUMMARY_COLUMNS if c not in ("year", "month")
    ]
    + [T.StructField("year", T.IntegerType())]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("bikeid", T.IntegerType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("trips", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("detail", T.StringType()),
    ]
)


def build_yearly_reports(spark: SparkSession, kpi_path: str, reports_root: str) -> DataFrame:
    """The report job: per year a monthly summary table and four ranked detail tables.

    Values come from the decoded KPI file only.  Each year is its own folder,
    rows ordered by month (and detail rows by rank).
    """
    kpis = cut_lineage(Kf.scan_kpi_csv(spark, kpi_path))
    write_summary_reports(R.report_summary(kpis), reports_root)
    details = R.report_details(kpis)
    (
        one_line_texts(details.repartition("year"))
        .sortWithinPartitions("year", "detail", "month", "rank")
        .write.mode("overwrite")
        .options(**TABLE_OPTIONS)
        .partitionBy("year", "detail")
        .csv(f"{reports_root}/details")
    )
    return read_summary_reports(spark, reports_root)


def write_summary_reports(summary: DataFrame, reports_root: str) -> None:
    """One summary table per year, in a folder of its own, months ascending."""
    (
        one_line_texts(R.report_by_year(summary).repartition("year"))
        .sortWithinPartitions("year", "month")
        .write.mode("overwrite")
        .options(**TABLE_OPTIONS)
        .partitionBy("year")
        .csv(f"{reports_root}/summary")
    )


def read_summary_reports(spark: SparkSession, reports_root: str) -> DataFrame:
    """The yearly summary tables read back."""
    stored = _read_report(spark, SUMMARY_SCHEMA, f"{reports_root}/summary")
    return stored.select("year", "month", "position", "months_in_year",
                         *[c for c in R.SUMMARY_COLUMNS if c not in ("year", "month")])


def _read_report(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    return original_texts(spark.read.schema(schema).options(**TABLE_OPTIONS).option("mode", "FAILFAST").csv(path))


def read_detail_reports(spark: SparkSession, reports_root: str) -> DataFrame:
    """The yearly detail tables read back as long rows."""
    stored = _read_report(spark, DETAIL_SCHEMA, f"{reports_root}/details")
    return stored.select("year", "month", "detail", "rank", "age", "bikeid", "station_name", "trips")


def stored_periods(spark: SparkSession, enriched_root: str) -> DataFrame:
    """The months present in the enriched folder."""
    return Enr.read_enriched_csv(spark, enriched_root).select("period").distinct()


def register_month_partitions(
    spark: SparkSession,
    layout: Layout,
    table: str,
    periods: DataFrame,
    registrations: DataFrame | None = None,
    report: bool = True,
) -> DataFrame | None:
    """Declare the catalog table if absent and attach every data month that is missing.

    With ``report`` the table's partitions afterwards are returned (spec,
    location, whether added); without it nothing is looked up or returned.
    """
    Cat.create_external_table(spark, table, layout.enriched)
    if registrations is not None:
        Cat.seed_registrations(spark, table, registrations, layout.base)
    wanted = Cat.wanted_month_specs(periods, layout.enriched_rel)
    if not report:
        Cat.attach_missing_partitions(spark, table, wanted, layout.base)
        return None
    return Cat.register_partitions(spark, table, wanted, layout.base)


def partition_trip_counts(spark: SparkSession, table: str, specs: DataFrame) -> DataFrame:
    """Rows visible through each partition spec in ``specs`` (0 for a folder without data)."""
    counts = spark.table(table).groupBy(*Cat.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("trips"))
    specs = specs.select(*Cat.PARTITION_COLUMNS)
    return specs.join(counts, Cat.PARTITION_COLUMNS, "left").select(
        *Cat.PARTITION_COLUMNS, F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )


def publish_trip_catalog(
    spark: SparkSession,
    layout: Layout,
    table: str,
    periods: DataFrame | None = None,
    registrations: DataFrame | None = None,
) -> DataFrame:
    """Make the enriched months queryable through the catalog; trips per registered partition.

    ``periods`` are the months to attach (by default every stored month).
    """
    if periods is None:
        periods = stored_periods(spark, layout.enriched)
    register_month_partitions(spark, layout, table, periods, registrations, report=False)
    return partition_trip_counts(spark, table, Cat.registered_specs(spark, table))


def full_refresh(
    trips: DataFrame,
    layout: Layout,
    table: str,
    registrations: DataFrame | None = None,
    as_of_year: int | None = None,
    file_names: list[str] | None = None,
) -> DataFrame:
    """Monthly files to enriched data, catalog, KPI file and yearly reports.

    With ``file_names``, newly arrived files, only their months are done again
    on top of what an earlier full refresh has written.

    Fails before writing anything when no file is a monthly file.  Every step
    overwrites what it owns, so a rerun - also after a stop at any point -
    ends with the same outputs.  Returns the summary report rows.
    """
    spark = trips.sparkSession
    require_monthly_files(trips, file_names)
    monthly = _selected_monthly(trips, file_names)
    published = E.prune_trip_columns(E.enrich_trips(monthly, as_of_year))
    Enr.write_enriched_csv(published, layout.enriched)
    register_month_partitions(spark, layout, table, monthly.select("period").distinct(), registrations, report=False)
    # The records equal those of the KPI job over the enriched folder; they are computed from the
    # columnar source here, so the refresh does not parse the text it has just written.
    records = K.monthly_kpis(E.enrich_trips(monthly, as_of_year))
    if file_names is not None:
        others = _stored_records(spark, layout.kpis)
        if others is not None:
            others = others.where(~F.col("period").isin(periods_of(file_names)))
            records = cut_lineage(others.unionByName(records))
    Kf.write_kpi_csv(records, layout.kpis)
    reports = build_yearly_reports(spark, layout.kpis, layout.reports)
    return reports.drop("position", "months_in_year")


def _stored_records(spark: SparkSession, kpi_path: str) -> DataFrame | None:
    """The records of an earlier run, if there was one."""
    try:
        return Kf.scan_kpi_csv(spark, kpi_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def refresh_from_files(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    table: str,
    registrations: DataFrame | None = None,
    as_of_year: int | None = None,
    file_names: list[str] | None = None,
) -> DataFrame:
    """The full refresh from a folder of monthly CSV files and zipped exports.

    The files are parsed once into a columnar working copy.  A damaged archive
    or a folder without monthly files fails there, before any output changes.
    Lines that are no trips go to ``quarantine`` with their field counts.  With
    ``file_names``, only the months of these files are done again.
    """
    lines = trip_file_lines(spark, folder, None if file_names is None else periods_of(file_names))
    folder = fresh_folder(spark, "parsed-trips")
    trips = C.parse_once(lines, f"{folder}/lines", f"{folder}/quarantine").drop("period").withColumnRenamed("file_name", "source_file")
    require_monthly_files(trips, file_names)
    spark.read.parquet(f"{folder}/quarantine").write.mode("overwrite").parquet(layout.path("quarantine"))
    return full_refresh(trips, layout, table, registrations, as_of_year, file_names)


def publish_clean_trips(trips: DataFrame, clean_root: str, quarantine: str, as_of_year: int | None = None) -> DataFrame:
    """Publish each source line once: clean trips per month, defective ones in a quarantine with their reasons.

    Both folders are replaced as a whole.  Returns what they hold: the source
    line, its period and its defects.
    """
    require_monthly_files(trips)
    judged = monthly_rows(trips).withColumn("defects", Q.trip_defects())
    line = ["source_file", "line_no"]
    judged.where(F.size("defects") > 0).dropDuplicates(line).write.mode("overwrite").parquet(quarantine)
    clean = judged.where(F.size("defects") == 0).drop("defects").dropDuplicates(line)
    Enr.write_enriched_csv(E.prune_trip_columns(E.enrich_trips(clean, as_of_year)), clean_root, replace_all=True)
    spark = trips.sparkSession
    published = Enr.read_enriched_csv(spark, clean_root).withColumn("defects", F.array().cast("array<string>"))
    return published.select(*line, "period", "defects").unionByName(
        spark.read.parquet(quarantine).select(*line, "period", "defects")
    )


def outputs_per_period(spark: SparkSession, layout: Layout) -> DataFrame:
    """Per period: rows stored in the enriched folder and records in the KPI file."""
    enriched = Enr.stored_counts(spark, layout.enriched).withColumnRenamed("trips", "enriched_rows")
    records = (
        Kf.read_kpi_text(spark, layout.kpis)
        .groupBy(F.concat("year", "month").alias("period"))
        .agg(F.count(F.lit(1)).alias("kpi_records"))
    )
    both = enriched.join(records, "period", "full")
    return both.select(
        "period",
        F.coalesce("enriched_rows", F.lit(0)).cast("long").alias("enriched_rows"),
        F.coalesce("kpi_records", F.lit(0)).cast("long").alias("kpi_records"),
    )
