"""Fleet use, stations over time and landing differences against plain Python over the same rows."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from velostat.operators import differences, fleet, stations
from velostat.plans import jobs as J
from velostat.plans import standard
from velostat.session import fresh_folder
from velostat.sources.tables import read_monthly_trips, read_trip_rows


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def monthly(spark, folder):
    return read_monthly_trips(spark, folder).collect()


def test_trips_under_way(spark, folder, monthly):
    trips = {(r.source_file, r.line_no): (r.starttime, r.stoptime) for r in monthly}
    changes = Counter()
    for start, stop in trips.values():
        if start and stop and start < stop:
            changes[start] += 1
            changes[stop] -= 1
    day = min(changes).replace(hour=0, minute=0, second=0, microsecond=0)
    while day <= max(changes):
        changes[day] += 0
        day += timedelta(days=1)
    open_trips, peaks = 0, {}
    for at in sorted(changes):
        open_trips += changes[at]
        if open_trips > peaks.get(at.date(), (0,))[0]:
            peaks[at.date()] = (open_trips, at)
    got = {r.day: (r.peak_trips, r.peak_at) for r in standard.trips_under_way(spark, folder).collect()}
    assert got == peaks


def test_trips_that_end_as_others_start_do_not_overlap(spark):
    def at(day, hour):
        return datetime(2016, 1, day, hour)

    times = [(at(1, 8), at(1, 9)), (at(1, 9), at(4, 0)), (at(6, 5), at(6, 5)), (at(7, 5), None), (at(6, 7), at(6, 8))]
    rows = [("f", i, *t) for i, t in enumerate(times)] + [("f", 4, *times[4])]
    trips = spark.createDataFrame(rows, "source_file string, line_no int, starttime timestamp_ntz, stoptime timestamp_ntz")
    got = sorted((r.day.day, r.peak_trips, r.peak_at) for r in fleet.trips_under_way(trips).collect())
    assert got == [(1, 1, at(1, 8)), (2, 1, at(2, 0)), (3, 1, at(3, 0)), (6, 1, at(6, 7))]
    assert fleet.trips_under_way(trips.limit(0)).collect() == []


def readings_of(rows):
    for r in rows:
        for side in ("start", "end"):
            yield r.period, *(r[f"{side}_station_{c}"] for c in ("id", "name", "latitude", "longitude"))


def most_frequent(counts: Counter) -> str:
    return min(counts, key=lambda name: (-counts[name], name))


def test_station_register(spark, folder, monthly):
    spelt, places = defaultdict(lambda: defaultdict(Counter)), defaultdict(lambda: defaultdict(list))
    for period, station, name, latitude, longitude in readings_of(monthly):
        if station is None or name is None:
            continue
        spelt[station][period][name] += 1
        if None not in (latitude, longitude) and abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude, longitude) != (0, 0):
            places[station][period].append((latitude, longitude))
    want = []
    for station, periods in spelt.items():
        runs = []
        for period in sorted(periods):
            plain = Counter()
            for name, n in periods[period].items():
                plain[re.sub(" +", " ", name).strip(" ").lower()] += n
            if not runs or runs[-1][0] != most_frequent(plain):
                runs.append((most_frequent(plain), []))
            runs[-1][1].append(period)
        for plain, own in runs:
            names, found = Counter(), []
            for period in own:
                names.update({n: k for n, k in periods[period].items() if re.sub(" +", " ", n).strip(" ").lower() == plain})
                found += places[station][period]
            middle = [median(axis) for axis in zip(*found)] if found else [None, None]
            want.append((station, own[0], own[-1], most_frequent(names), *middle))
    path = fresh_folder(spark, "register")
    for _ in range(2):
        got = J.publish_station_register(read_trip_rows(spark, folder), path)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_nearby_stations(spark, sf001):
    places = stations.median_places(stations.station_readings(read_monthly_trips(spark, sf001)), ["station_id"]).collect()

    def apart(a, b):
        (p, q), (r, s) = (map(math.radians, (x.latitude, x.longitude)) for x in (a, b))
        return 12742000 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    for metres in (60, 300, 2000):
        want = {(a.station_id, b.station_id) for a in places for b in places if a.station_id < b.station_id and apart(a, b) <= metres}
        assert {(r.station_id, r.other_id) for r in stations.nearby_stations(read_monthly_trips(spark, sf001), metres).collect()} == want
        assert metres < 100 or want


def test_station_importance(spark, folder, monthly):
    routes = Counter((r.start_station_id, r.end_station_id) for r in monthly if None not in (r.start_station_id, r.end_station_id))
    ids = sorted({station for route in routes for station in route})
    moves = np.zeros((len(ids), len(ids)))
    for (start, end), n in routes.items():
        moves[ids.index(end), ids.index(start)] = n
    leaving = moves.sum(0)
    chances = np.where(leaving > 0, 0.85 * moves / np.maximum(leaving, 1) + 0.15 / len(ids), 1 / len(ids))
    want = np.linalg.solve(np.vstack([(chances - np.eye(len(ids)))[1:], np.ones(len(ids))]), np.append(np.zeros(len(ids) - 1), 1))
    got = {r.station_id: r.share for r in standard.station_importance(spark, folder).collect()}
    assert sorted(got) == ids
    assert [got[i] for i in ids] == pytest.approx(want.tolist(), rel=1e-9)


def test_station_importance_with_dead_ends(spark):
    trips = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (None, 4)], "start_station_id int, end_station_id int")
    got = {r.station_id: r.share for r in stations.station_importance(trips).collect()}
    assert sum(got.values()) == pytest.approx(1) and got[3] > got[2] > got[1] and 4 not in got
    assert stations.station_importance(trips.limit(0)).collect() == []


def test_station_identity(spark, sf001):
    """Made-up new ids from July 2016 on are traced back, whatever the numbers are."""
    trips = read_monthly_trips(spark, sf001)

    def renumbered(factor, offset):
        moved = (F.col("period") >= "201607") & (F.col("start_station_id") % 3 == 0)
        moved_end = (F.col("period") >= "201607") & (F.col("end_station_id") % 3 == 0)
        new = {
            f"{side}_station_id": F.when(m, offset - F.col(f"{side}_station_id") * factor).otherwise(F.col(f"{side}_station_id"))
            for side, m in (("start", moved), ("end", moved_end))
        }
        return trips.withColumns(new)

    seen = defaultdict(set)
    for period, station, *_ in readings_of(trips.collect()):
        seen[station].add(period >= "201607")
    right = {s for s, eras in seen.items() if s is not None and s % 3 == 0 and len(eras) == 2}
    for factor, offset in ((1, 100_000), (7, -5)):
        got = {(r.old_id, r.new_id) for r in stations.station_identity(renumbered(factor, offset)).collect()}
        want = {(s, offset - s * factor) for s in right}
        assert len(got & want) >= 0.95 * len(want) and len(got - want) <= 0.05 * len(got)


def test_landing_differences(spark):
    """Made-up landings with copies, nulls and moved lines."""
    before = [("a", 1, 5, None), ("a", 2, 5, None), ("a", 3, 5, None), ("a", 4, 6, "x"), ("b", 1, 1, "y"), ("gone", 1, 1, "y")]
    after = [("a", 9, 5, None), ("a", 8, 5, None), ("a", 4, 6, "X"), ("b", 7, 1, "y"), ("new", 1, 1, "y"), ("new", 2, 1, "y")]
    earlier, later = (spark.createDataFrame(rows, "source_file string, line_no int, bikeid int, name string") for rows in (before, after))
    path = fresh_folder(spark, "differences")
    got = {tuple(r) for r in differences.landing_differences(earlier, later, path).collect()}
    assert got == {("a", 2, 2, 1), ("b", 1, 0, 0), ("gone", 0, 1, 0), ("new", 0, 0, 2)}
    assert {tuple(r) for r in differences.landing_differences(later, earlier).collect()} == {(f, k, a, r) for f, k, r, a in got}
    changed = {tuple(r) for r in spark.read.parquet(path).collect()}
    assert changed == {("a", 5, None, 1, 0), ("a", 6, "x", 1, 0), ("a", 6, "X", 0, 1), ("gone", 1, "y", 1, 0), ("new", 1, "y", 0, 2)}


def test_no_task_compares_all_trips_of_a_large_landing(spark, monkeypatch):
    monkeypatch.setattr("velostat.session.ROWS_PER_TASK", 100)
    trips = spark.range(1000, numPartitions=1).selectExpr("'a' source_file", "id line_no", "id bikeid", "id / 2 latitude")
    path = fresh_folder(spark, "differences")
    compared = differences.landing_differences(trips, trips.withColumn("latitude", F.col("latitude") + 1), path)
    assert [tuple(r) for r in compared.collect()] == [("a", 0, 1000, 1000)]
    per_task = spark.read.parquet(path).groupBy(F.input_file_name()).count()
    assert per_task.agg(F.sum("count"), F.max("count") <= 400).first() == (2000, True)


def test_monthly_records_from_files_in_any_order(spark, sf001):
    trips = read_trip_rows(spark, sf001)
    names = sorted(r.source_file for r in read_monthly_trips(spark, sf001).select("source_file").distinct().collect())
    store = fresh_folder(spark, "kpi-parts")
    wrong = trips.where(F.col("source_file").isin(names[:3])).withColumn("gender", F.lit(2))
    J.update_monthly_kpis(wrong, store, 2021)
    for own in (names[20:], names[:20]):
        records = J.update_monthly_kpis(trips.where(F.col("source_file").isin(own)), store, 2021)
    assert sorted(map(str, records.collect())) == sorted(map(str, standard.monthly_kpis(spark, sf001).collect()))
    with pytest.raises(J.NoMonthlyFiles):
        J.update_monthly_kpis(trips.limit(0), store, 2021)
