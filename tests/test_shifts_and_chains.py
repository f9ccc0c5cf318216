"""Shifts of bikes, chains of stations and distinct bikes against plain Python over the same rows."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from velostat.operators import fleet, routes
from velostat.plans import jobs as J
from velostat.plans import runs
from velostat.session import fresh_folder
from velostat.sources.tables import read_monthly_trips, read_trip_rows

TRIP = "source_file string, line_no int, bikeid int, starttime timestamp_ntz, stoptime timestamp_ntz, start_station_id int"


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def trips_of_bikes(rows):
    bikes = defaultdict(dict)
    for r in rows:
        if r.bikeid is not None and r.starttime is not None:
            bikes[r.bikeid][r.source_file, r.line_no] = r
    return {bike: sorted(own.values(), key=lambda r: (r.starttime, r.source_file, r.line_no)) for bike, own in bikes.items()}


def shifts_by_hand(rows, pause):
    shifts = []
    for bike, trips in trips_of_bikes(rows).items():
        own = []
        for r in trips:
            stop = max(r.starttime, r.stoptime or r.starttime)
            if not own or r.starttime > own[-1][1] + pause:
                own.append([r.starttime, stop, 0, 0.0])
            own[-1][1] = max(own[-1][1], stop)
            own[-1][2] += 1
            own[-1][3] += (stop - r.starttime).total_seconds()
        shifts += [(bike, *s[:3], round(s[3], 3)) for s in own]
    return sorted(shifts)


@pytest.mark.parametrize("minutes", [60, 3000])
def test_bike_shifts(spark, folder, minutes):
    trips = read_monthly_trips(spark, folder)
    want = shifts_by_hand(trips.collect(), timedelta(minutes=minutes))
    got = fleet.bike_shifts(trips, minutes).select("bikeid", "shift_start", "shift_end", "trips", F.round("ridden_seconds", 3)).collect()
    assert sorted(map(tuple, got)) == want
    assert minutes == 60 or max(s[3] for s in want) > 1


def test_shifts_over_midnight_and_of_equal_times(spark):
    def at(minute):
        return datetime(2016, 1, 1, 23, 0) + timedelta(minutes=minute)

    times = [(0, 10), (70, 80), (75, 3000), (100, 90), (2000, None), (3060, 3070), (3131, 3140), (3131, 3140)]
    rows = [("f", i, 1, at(a), None if b is None else at(b), 1) for i, (a, b) in enumerate(times)]
    rows += [rows[0], ("f", 20, None, at(0), at(5), 1), ("f", 21, 2, None, at(5), 1)]
    trips = spark.createDataFrame(rows, TRIP)
    got = [(r.shift_start, r.shift_end, r.trips) for r in fleet.bike_shifts(trips).orderBy("shift_start").collect()]
    assert got == [(at(0), at(3070), 6), (at(3131), at(3140), 2)]
    assert fleet.bike_shifts(trips.limit(0)).collect() == []


def chains_by_hand(rows, min_bikes):
    bikes, times = defaultdict(set), Counter()
    for bike, trips in trips_of_bikes(rows).items():
        stations = [r.start_station_id for r in trips]
        for first in range(len(stations)):
            for end in range(first + 1, len(stations) + 1):
                if stations[end - 1] is None:
                    break
                chain = tuple(stations[first:end])
                if len(chain) > 1:
                    bikes[chain].add(bike)
                    times[chain] += 1
    return {chain: (len(own), times[chain]) for chain, own in bikes.items() if len(own) >= min_bikes}


@pytest.mark.parametrize("min_bikes", [3, 20])
def test_frequent_station_chains(spark, folder, min_bikes):
    trips = read_monthly_trips(spark, folder)
    got = {tuple(r.stations): (r.bikes, r.times) for r in routes.frequent_station_chains(trips, min_bikes).collect()}
    assert got == chains_by_hand(trips.collect(), min_bikes)


def test_long_chains_that_repeat_themselves(spark):
    stations = {1: [5, 5, 5, 6, 7, None, 5], 2: [5, 5, 6, 7, 5], 3: [9]}
    rows = [
        ("f", 100 * bike + i, bike, datetime(2016, 1 + 2 * i, 1), None, station)
        for bike, own in stations.items()
        for i, station in enumerate(own[:6])
    ]
    trips = spark.createDataFrame(rows + rows[:3], TRIP)
    got = {tuple(r.stations): (r.bikes, r.times) for r in routes.frequent_station_chains(trips, 2).collect()}
    assert got == chains_by_hand(trips.collect(), 2)
    assert got[5, 5] == (2, 3) and got[5, 5, 6, 7] == (2, 2)
    assert routes.frequent_station_chains(trips.limit(0)).collect() == []


def test_distinct_bikes(spark, folder):
    months = defaultdict(set)
    for r in read_monthly_trips(spark, folder).select("period", "bikeid").distinct().collect():
        months[r.period] |= {r.bikeid} - {None}
    got = runs.distinct_bikes_any_range(spark, folder).collect()
    assert len(got) == 3 * len(months)
    for r in got:
        assert r.bikes == len(set().union(*(bikes for p, bikes in months.items() if r.first_period <= p <= r.last_period)))


def test_sketches_of_late_and_corrected_files_and_large_fleets(spark):
    def landed(name, first, end):
        return spark.range(first, end).selectExpr(f"'{name}' source_file", "id line_no", "cast(id as int) bikeid")

    root = fresh_folder(spark, "sketches")
    J.update_bike_sketches(landed("201602-city-tripdata.csv", 0, 50), root)
    J.update_bike_sketches(landed("201601-city-tripdata.csv", 0, 60_000).unionAll(landed("201604-city-tripdata.csv", 30_000, 90_000)), root)
    sketches = J.update_bike_sketches(landed("201602-city-tripdata.csv", 0, 70), root)
    spans = [("201602", "201602"), ("201602", "201603"), ("201601", "201604"), ("201603", "201603"), ("201604", "201601"), ("201613", "201701")]
    asked = spark.createDataFrame(spans, "first_period string, last_period string")
    got = {(r.first_period, r.last_period): r.bikes for r in fleet.distinct_bikes(sketches, asked).collect()}
    assert [got[s] for s in spans[:2] + spans[3:]] == [70, 70, 0, None, None]
    assert got["201601", "201604"] == pytest.approx(90_000, rel=0.03)
