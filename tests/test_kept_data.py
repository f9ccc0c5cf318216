"""Jobs lose no rows, change no text, and refuse damaged input.  All rows here are made up."""

import io
import uuid
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from row_checks import assert_same_rows, normalise

from velostat.operators import approx as A
from velostat.operators import enrich as E
from velostat.plans import jobs as J
from velostat.session import fresh_folder
from velostat.sources import archives as Z
from velostat.sources import catalog as Cat
from velostat.sources import csv_lines as C
from velostat.sources import enriched as Enr
from velostat.sources.landing import land_raw_files, landed_counts
from velostat.sources.tables import TRIP_HEADER, TRIP_ROWS_SCHEMA, monthly_rows, read_trip_rows

LINE = "60,2016-01-01 10:00:00.123456789,2016-01-01 10:01:00,1,{name},40,-73,2,B,40,-73,9,Customer,1980,1"


def test_long_quoted_fields_and_fine_fractions(spark):
    names = ["x" * 1_000_000, '"' * 100_000, 'a,"b"']
    quoted = [(f"201601-city-tripdata.csv", i, LINE.format(name='"' + n.replace('"', '""') + '"')) for i, n in enumerate(names)]
    rows = C.scan_raw_csv(spark.createDataFrame(quoted, "file_name string, line_no bigint, line string")).collect()
    assert {r.line_no: r.start_station_name for r in rows} == dict(enumerate(names))
    assert {r.starttime for r in rows} == {datetime(2016, 1, 1, 10, 0, 0, 123456)}


def test_bad_lines_are_written(spark):
    lines = [("201601-city-tripdata.csv", 2, LINE.format(name="A")), ("201601-city-tripdata.csv", 3, "a,b")]
    path = fresh_folder(spark, "bad")
    given = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    trips = C.parse_once(given, f"{path}/lines", f"{path}/bad")
    assert sorted(map(tuple, trips.collect())) == sorted(map(tuple, C.scan_raw_csv(given).collect()))
    assert [(r.line_no, r.n_fields, r.line) for r in spark.read.parquet(f"{path}/bad").collect()] == [(3, 2, "a,b")]


def test_a_late_file_keeps_its_months_other_rows(spark, sf001):
    trips = read_trip_rows(spark, sf001)
    root = fresh_folder(spark, "late")
    want = {r.period: r["count"] for r in monthly_rows(trips).groupBy("period").count().collect()}
    J.enrich_monthly_files(trips, root, 2021)
    late = [r.source_file for r in trips.where("source_file like '%-addendum.csv'").select("source_file").distinct().collect()]
    J.enrich_monthly_files(trips, root, 2021, file_names=late[:1])
    assert late and {r.period: r.trips for r in Enr.stored_counts(spark, root).collect()} == want


def test_listed_files_end_like_one_full_refresh(spark, sf001):
    trips = read_trip_rows(spark, sf001).where("source_file < '201507'")
    registrations = spark.createDataFrame([], "partition_year int, partition_month int, partition_day int, location string, registered_at timestamp")
    whole, listed = (J.Layout(fresh_folder(spark, "refresh")) for _ in range(2))
    table = f"trips_{uuid.uuid4().hex[:8]}"
    want = J.full_refresh(trips, whole, f"{table}_a", registrations, 2021).collect()
    new = trips.where("source_file >= '201506'").select("source_file").distinct()
    J.full_refresh(trips.where("source_file < '201506'"), listed, f"{table}_b", registrations, 2021)
    for _ in range(2):
        got = J.full_refresh(trips, listed, f"{table}_b", registrations, 2021, [r[0] for r in new.collect()] + ["notes.txt"])
        assert_same_rows([normalise(r) for r in got.collect()], [normalise(r) for r in want])
    assert_same_rows(*[[normalise(r) for r in J.outputs_per_period(spark, layout).collect()] for layout in (listed, whole)])


def test_a_month_without_rows_is_refused(spark, sf001):
    root = fresh_folder(spark, "empty-month")
    trips = read_trip_rows(spark, sf001).where("source_file < '201503'")
    J.enrich_monthly_files(trips, root, 2021)
    before = Enr.stored_counts(spark, root).collect()
    with pytest.raises(J.NoMonthlyFiles, match="201502"):
        J.refresh_single_month(trips.where("source_file < '201502'"), root, "201502", 2021)
    assert sorted(Enr.stored_counts(spark, root).collect()) == sorted(before)


def test_registered_partitions_stay_where_they_are(spark):
    table, base = f"trips_{uuid.uuid4().hex[:8]}", fresh_folder(spark, "catalog")
    Cat.create_external_table(spark, table, f"{base}/warehouse")
    schema = "partition_year int, partition_month int, partition_day int, location string, registered_at timestamp"
    for day, folder in enumerate(["old", "new"], 1):
        rows = spark.createDataFrame([(2016, 1, 1, folder, datetime(2020, 1, day))], schema)
        Cat.seed_registrations(spark, table, rows, base)
    assert Cat.partition_location(spark, table, 2016, 1, 1).endswith("/old")


def archive(text: bytes, damage=lambda data: data) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("201601-city-tripdata.csv", text)
    return damage(out.getvalue())


def test_damaged_members_are_refused_by_name(spark):
    text = "\n".join([TRIP_HEADER, *[LINE.format(name=f"S{i * 7919 % 1000}") for i in range(5000)]]).encode()

    def changed(data: bytes) -> bytes:
        return data[:5000] + bytes([data[5000] ^ 255]) + data[5001:]

    def table(content):
        return spark.createDataFrame([("trips.zip", bytearray(content))], "archive_name string, content binary")

    assert Z.scan_zip_archives(table(archive(text))).count() == 5000
    for broken in (archive(text, changed), archive(text.replace(b"S7", b"S\xff"))):
        with pytest.raises(Exception, match="trips.zip: member 201601-city-tripdata.csv is damaged"):
            Z.scan_zip_archives(table(broken)).collect()


def test_stored_text_comes_back_identical(spark):
    names = ["", None, "a\nb\r\nc", '"q", \'x\'', "  edges\t", "\\N", "back\\slash\\n", "null"]
    rows = [("201601-city-tripdata.csv", i, 60, None, None, 1, n, None, None, 2, n, None, None, 9, None, None, 1) for i, n in enumerate(names)]
    columns = [f.name for f in TRIP_ROWS_SCHEMA]
    given = {c: v for c, v in zip(columns, rows[0])}
    assert len(given) == len(columns)
    order = ["source_file", "line_no", "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
             "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
             "end_station_latitude", "end_station_longitude", "bikeid", "usertype", "birth_year", "gender"]
    data = [tuple(dict(zip(order, row))[c] for c in columns) for row in rows]
    root = fresh_folder(spark, "texts")
    stored = J.enrich_monthly_files(spark.createDataFrame(data, TRIP_ROWS_SCHEMA), root, 2021).collect()
    assert {r.line_no: r.start_station_name for r in stored} == dict(enumerate(names))
    assert {r.line_no: r.end_station_name for r in stored} == dict(enumerate(names))


def test_keys_that_a_small_sketch_lost_are_counted(spark):
    rows = spark.range(3000).select(F.lit("201601").alias("period"), (F.col("id") % 1000).cast("int").alias("bikeid"))
    top = A.approx_top_keys(rows, "bikeid", k=10, max_tracked=12).collect()
    assert len(top) == 10 and all(r.est_trips >= 3 for r in top)


def test_enrichment_of_published_trips_is_rebalanced_not_collected(spark, sf001):
    published = E.prune_trip_columns(E.enrich_trips(monthly_rows(read_trip_rows(spark, sf001)), 2021))
    root = fresh_folder(spark, "files")
    Enr.write_enriched_csv(published, root)
    files = spark.read.text(root).select(F.input_file_name().alias("f"), "period").distinct().groupBy("period").count()
    assert files.agg(F.max("count")).first()[0] == 1


def test_files_of_impossible_months_take_part(spark, sf001):
    """Months 13 and 00 and a year below 1000 are made up for the test."""
    monthly = read_trip_rows(spark, sf001).where("source_file like '201601-%'")
    odd = [monthly.limit(5).withColumn("source_file", F.lit(f"{p}-city-tripdata.csv")) for p in ("201613", "201600", "000112")]
    trips = monthly.unionByName(odd[0]).unionByName(odd[1]).unionByName(odd[2])
    layout, table = J.Layout(fresh_folder(spark, "odd-months")), f"trips_{uuid.uuid4().hex[:8]}"
    first, second = (sorted(map(str, J.full_refresh(trips, layout, table, None, 2021).collect())) for _ in range(2))
    assert first == second and len(first) == 4
    specs = {(r.partition_year, r.partition_month, r.partition_day) for r in Cat.registered_specs(spark, table).collect()}
    assert specs == {(2016, 1, 1), (2016, 13, 1), (2016, 0, 1), (1, 12, 1)}
    land_raw_files(trips, layout.raw)
    assert {(r.period, r.rows) for r in landed_counts(spark, layout.raw).collect()} == {
        ("201601", monthly.count()), ("201613", 5), ("201600", 5), ("000112", 5)
    }


def test_no_task_lands_all_rows_of_a_large_file(spark, monkeypatch):
    monkeypatch.setattr("velostat.session.ROWS_PER_TASK", 100)
    name = F.lit("201601-city-tripdata.csv")
    trips = spark.range(1000, numPartitions=1).select(name.alias("source_file"), F.col("id").alias("line_no"))
    root = fresh_folder(spark, "landing")
    land_raw_files(trips, root)
    per_task = spark.read.parquet(root).groupBy(F.input_file_name()).count()
    assert per_task.agg(F.sum("count"), F.max("count") <= 200).first() == (1000, True)
