"""Refreshing from a folder of files, the declared catalog table, and the demand forecast.  All file contents are made up."""

import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F


from velostat.operators.demand import expected_trips, forecast_station_demand
from velostat.plans import jobs as J
from velostat.plans import runs, standard
from velostat.session import fresh_folder
from velostat.sources import catalog as Cat
from velostat.sources.folder import csv_file_lines
from velostat.sources.tables import TRIP_HEADER, read_monthly_trips

LINE = "{seconds},2016-01-01 10:00:00,2016-01-01 10:01:00,{station},S{station},40,-73,2,B,40,-73,9,Customer,1980,1"


def local_folder(spark, label: str) -> str:
    path = fresh_folder(spark, label).removeprefix("file:")
    os.makedirs(f"{path}/deeper")
    return path


def file_text(stations) -> str:
    return "\n".join([TRIP_HEADER, *[LINE.format(seconds=60 * s, station=s) for s in stations], "not,a,trip"]) + "\n"


def test_refresh_from_a_folder(spark):
    folder = local_folder(spark, "landing")
    for name, stations in {"201601-city-tripdata.csv": [1, 2], "deeper/201602-city-tripdata.csv": [3], "201601-City-x.csv": [9], "notes.txt": [9]}.items():
        with open(f"{folder}/{name}", "w") as out:
            out.write(file_text(stations))
    with zipfile.ZipFile(f"{folder}/more.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("in/201601-city-tripdata.csv", file_text([6]))
        z.writestr("readme.csv", "x")
    layout, table = J.Layout(fresh_folder(spark, "out")), f"trips_{uuid.uuid4().hex[:8]}"
    listed = J.refresh_from_files(spark, folder, layout, table, None, 2021, ["201602-city-tripdata.csv"]).collect()
    assert [(r.month, r.avg_trip_duration) for r in listed] == [(2, 3.0)]
    for _ in range(2):
        rows = J.refresh_from_files(spark, folder, layout, table, None, 2021).collect()
        assert sorted((r.month, r.avg_trip_duration) for r in rows) == [(1, 3.0), (2, 3.0)]
        assert {r.period: r.enriched_rows for r in J.outputs_per_period(spark, layout).collect()} == {"201601": 3, "201602": 1}
    bad = spark.read.parquet(layout.path("quarantine")).collect()
    assert sorted((r.file_name, r.line_no) for r in bad) == [("201601-city-tripdata.csv", 3), ("201601-city-tripdata.csv", 4), ("201602-city-tripdata.csv", 3)]


def test_a_damaged_archive_stops_the_refresh_before_it_writes(spark):
    folder = local_folder(spark, "damaged")
    with open(f"{folder}/broken.zip", "wb") as out:
        out.write(b"PK no archive")
    layout = J.Layout(fresh_folder(spark, "out"))
    with pytest.raises(Exception, match="broken.zip is damaged"):
        J.refresh_from_files(spark, folder, layout, "unused_table", None, 2021)
    assert not os.path.exists(layout.base.removeprefix("file:"))


def test_lines_keep_their_numbers_when_a_file_is_read_in_blocks(spark):
    folder = local_folder(spark, "blocks")
    with open(f"{folder}/201601-city-tripdata.csv", "w") as out:
        out.writelines(f"{i}\n" for i in range(1, 20001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = csv_file_lines(spark, folder)
        assert lines.select("line_no", "line").distinct().count() == 20000
        assert lines.where("line_no != cast(line as bigint)").isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_declared_table_shows_the_published_columns(spark, sf001):
    rows = runs.create_external_table(spark, sf001).collect()
    want = standard.conform_catalog_schema(spark, sf001)
    assert [r.column_name for r in rows] == want.columns
    assert [r.data_type for r in rows] == [t for _, t in want.dtypes]
    assert [r.filled for r in rows] == list(want.agg(*[F.count(c) for c in want.columns]).first())
    assert [r.column_name for r in rows if r.is_partition] == Cat.PARTITION_COLUMNS


def test_forecast_beats_last_year_and_ignores_the_month_itself(spark, sf001):
    trips = read_monthly_trips(spark, sf001)
    rows = forecast_station_demand(trips).collect()
    error = sum((r.expected - r.actual) ** 2 for r in rows)
    assert error <= 0.9 * sum((r.last_year - r.actual) ** 2 for r in rows)
    latest = trips.agg(F.max("period")).first()[0]
    fewer = forecast_station_demand(trips.where((F.col("period") < latest) | (F.col("line_no") % 5 == 0))).collect()
    assert {r.start_station_id: r.expected for r in fewer} == pytest.approx({r.start_station_id: r.expected for r in rows})
    assert forecast_station_demand(trips.limit(0)).collect() == []


def test_expected_trips_of_short_histories():
    assert expected_trips({}) == 0
    assert expected_trips({1: 10, 2: 20}) == 15
    assert expected_trips({1: 10, 12: 30}) == 30
    assert expected_trips({1: 20, 12: 30, 13: 10}) == 60
