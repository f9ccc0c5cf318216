"""Streaming queries stopped and restarted over input that arrives in parts."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, normalise
from velostat.plans import jobs, standard
from velostat.session import fresh_folder
from velostat.sources import csv_lines as C
from velostat.sources.enriched import FilledByStream
from velostat.sources.tables import monthly_rows, read_table, read_trip_rows
from velostat.streaming import ingest as S
from velostat.streaming import merged


def _land_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one landing after another."""
    salted = df.withColumn("_part", F.abs(F.hash("line_no", *df.columns[:1])) % parts)
    for i in range(parts):
        salted.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i}")


def test_enrich_stream_restarts_without_loss_or_doubling(spark, sf001):
    work = fresh_folder(spark, "stream-test")
    trips = read_trip_rows(spark, sf001)
    _land_parts(trips, f"{work}/landing-src", 3)
    landing = f"{work}/landing"
    os.makedirs(landing, exist_ok=True)
    out, cp = f"{work}/enriched", f"{work}/cp"
    for i in range(3):
        os.rename(f"{work}/landing-src/part-{i}", f"{landing}/part-{i}")
        q = S.start_enrich_stream(S.trip_rows_stream(spark, f"{landing}/*", 1), out, cp, 2021)
        q.awaitTermination()
    got = [normalise(r) for r in S.read_streamed_enriched(spark, out).collect()]
    assert_same_rows(got, [normalise(r) for r in standard.prune_trip_columns(spark, sf001).collect()])


def test_streamed_folder_keeps_texts_and_refuses_batch_writes(spark, sf001):
    work = fresh_folder(spark, "stream-texts-test")
    names = ["", None, "a\nb\r\nc", '"q"', "  edges\t", "\\N"]  # made up for the test
    trips = read_trip_rows(spark, sf001).where("source_file like '201601%'").limit(len(names)).collect()
    rows = [{**r.asDict(), "line_no": i, "start_station_name": n} for i, (r, n) in enumerate(zip(trips, names))]
    table = spark.createDataFrame(rows, read_trip_rows(spark, sf001).schema)
    table.write.parquet(f"{work}/landing/part-0")
    out = f"{work}/enriched"
    S.start_enrich_stream(S.trip_rows_stream(spark, f"{work}/landing/*"), out, f"{work}/cp", 2021).awaitTermination()
    with pytest.raises(FilledByStream):
        jobs.refresh_single_month(table, out, "201601", 2021)
    got = {r.line_no: r.start_station_name for r in S.read_streamed_enriched(spark, out).collect()}
    assert got == dict(enumerate(names))


def test_indicator_stream_restarts(spark, sf001):
    work = fresh_folder(spark, "stream-kpi-test")
    _land_parts(read_trip_rows(spark, sf001), f"{work}/src", 2)
    landing = f"{work}/landing"
    os.makedirs(landing, exist_ok=True)
    for i in range(2):
        os.rename(f"{work}/src/part-{i}", f"{landing}/part-{i}")
        S.start_indicator_stream(S.trip_rows_stream(spark, f"{landing}/*"), f"{work}/out", f"{work}/cp").awaitTermination()
    got = [normalise(r) for r in S.read_indicators(spark, f"{work}/out").collect()]
    from velostat.operators import kpis as K
    from velostat.sources.tables import read_monthly_trips

    want = K.scalar_indicators(K.with_measures(read_monthly_trips(spark, sf001))).select(*S.KPI_OUTPUT)
    assert_same_rows(got, [normalise(r) for r in want.collect()])


def test_line_ingest_restarts_with_same_side_output(spark, sf001):
    work = fresh_folder(spark, "stream-lines-test")
    lines = read_table(spark, sf001, "trip_lines")
    _land_parts(lines, f"{work}/src", 3)
    landing = f"{work}/landing"
    os.makedirs(landing, exist_ok=True)
    for i in range(3):
        os.rename(f"{work}/src/part-{i}", f"{landing}/part-{i}")
        S.start_line_ingest(S.trip_lines_stream(spark, f"{landing}/*"), f"{work}/out", f"{work}/cp").awaitTermination()
    parsed = [normalise(r) for r in S.read_ingested(spark, f"{work}/out", "parsed").collect()]
    bad = [normalise(r) for r in S.read_ingested(spark, f"{work}/out", "quarantine").collect()]
    assert_same_rows(parsed, [normalise(r) for r in C.scan_raw_csv(lines).collect()])
    assert_same_rows(bad, [normalise(r) for r in C.quarantine_bad_lines(lines).collect()])


@pytest.mark.parametrize("block", [2, 100])
def test_merged_streams_with_late_parts_and_restarts(spark, sf001, monkeypatch, block):
    """Each part arrives after the stream has stopped, the latest trips first, and one batch is written twice."""
    monkeypatch.setattr(merged, "BLOCK", block)
    work = fresh_folder(spark, "stream-merged-test")
    trips = read_trip_rows(spark, sf001)
    landing = f"{work}/landing"
    bounds = ["201701", "201607", "201601", "2015", ""]
    seen: list[int] = []
    for i, (low, high) in enumerate(zip(bounds, ["9", *bounds])):
        trips.where((F.col("source_file") >= low) & (F.col("source_file") < high)).coalesce(1).write.parquet(f"{landing}/part-{i}")
        S.start_demand_stream(S.trip_rows_stream(spark, f"{landing}/*"), f"{work}/demand", f"{work}/cp-demand").awaitTermination()
        S.start_position_stream(S.trip_rows_stream(spark, f"{landing}/*"), f"{work}/positions", f"{work}/cp-positions").awaitTermination()
        seen.append(S.read_hourly_demand(spark, f"{work}/demand").agg(F.sum("departures")).first()[0])
        if i == 2:  # as if the stream had stopped between writing the batch and noting it as done
            for name in ("2", ".2.crc"):
                os.remove(f"{work}/cp-demand/commits/{name}")
    rows = [r for r in monthly_rows(trips).collect()]
    demand = Counter((r.start_station_id, r.starttime.replace(minute=0, second=0, microsecond=0)) for r in rows if r.starttime and r.start_station_id is not None)
    got = {(r.start_station_id, r.hour): r.departures for r in S.read_hourly_demand(spark, f"{work}/demand").collect()}
    assert got == demand and seen == sorted(seen)
    last: dict = {}
    for r in rows:
        if None not in (r.bikeid, r.stoptime, r.end_station_id):
            last[r.bikeid] = max(last.get(r.bikeid, (datetime.min,)), (r.stoptime, r.source_file, r.line_no, r.end_station_id))
    positions = {r.bikeid: (r.station_id, r.since) for r in S.read_positions(spark, f"{work}/positions").collect()}
    assert positions == {bike: (trip[3], trip[0]) for bike, trip in last.items()}
    assert S.read_hourly_demand(spark, f"{work}/nothing-yet").collect() == []
