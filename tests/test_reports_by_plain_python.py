"""Reports on routes, riders and stations, and the cleaned trips, against plain Python over the same rows."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from velostat.plans import jobs as J
from velostat.plans import standard
from velostat.session import fresh_folder
from velostat.sources import enriched as Enr
from velostat.sources.tables import read_trip_rows

MONTHLY = re.compile(r"[0-9]{6}-[a-z]+-[a-z]+\.csv")


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(data_dir) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/trip_rows.parquet").to_pylist()
    return [{**r, "period": r["source_file"][:6]} for r in rows if r["source_file"] and MONTHLY.fullmatch(r["source_file"])]


def source_lines(trips: list[dict]) -> list[dict]:
    """Each source line once."""
    return list({(r["source_file"], r["line_no"]): r for r in trips}.values())


def collected(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_routes(spark, data_dir, trips):
    names = {(r.period, r.side, r.station_id): r.station_name for r in standard.station_name_lookup(spark, data_dir).collect()}
    routes = Counter((r["period"], r["start_station_id"], r["end_station_id"]) for r in trips)

    def place(route):
        (period, start, end), n = route
        return period, -n, start is None, start or 0, end is None, end or 0

    want, rank = [], Counter()
    for (period, start, end), n in sorted(routes.items(), key=place):
        rank[period] += 1
        want.append((period, rank[period], start, names.get((period, "start", start)), end, names.get((period, "end", end)), n))
    assert sorted(collected(standard.station_flows(spark, data_dir)), key=lambda r: r[:2]) == want


def test_departures_and_arrivals_per_hour(spark, data_dir, trips):
    counts = defaultdict(lambda: [0, 0])
    for r in trips:
        for i, (station, time) in enumerate([("start_station_id", "starttime"), ("end_station_id", "stoptime")]):
            if r[station] is not None and r[time] is not None:
                counts[r[station], r[time].isoweekday(), r[time].hour][i] += 1
    want = sorted((*key, out, back, back - out) for key, (out, back) in counts.items())
    assert sorted(collected(standard.station_hour_balance(spark, data_dir))) == want


def test_relocated_bikes(spark, data_dir, trips):
    bikes = defaultdict(list)
    for r in source_lines(trips):
        if r["bikeid"] is not None and r["starttime"] is not None:
            bikes[r["bikeid"]].append(r)
    taken, brought = Counter(), Counter()
    for ridden in bikes.values():
        ridden.sort(key=lambda r: (r["starttime"], r["stoptime"] is None, r["stoptime"] or datetime.min, r["source_file"], r["line_no"]))
        for before, after in zip(ridden, ridden[1:]):
            left, found = before["end_station_id"], after["start_station_id"]
            if left is not None and found is not None and left != found:
                taken[f"{after['starttime']:%Y%m}", left] += 1
                brought[f"{after['starttime']:%Y%m}", found] += 1
    want = sorted((*key, taken[key], brought[key]) for key in taken.keys() | brought.keys())
    assert sorted(collected(standard.bike_relocations(spark, data_dir))) == want


def test_duration_percentiles(spark, data_dir, trips):
    months = defaultdict(list)
    for r in trips:
        months[r["period"]] += [r["tripduration"]] if r["tripduration"] is not None else []

    def quantile(seconds: list[int], tenths: int) -> float | None:
        if not seconds:
            return None
        at, part = divmod(tenths * (len(seconds) - 1), 10)
        return (seconds[at] + (seconds[min(at + 1, len(seconds) - 1)] - seconds[at]) * part / 10) / 60

    got = {r[0]: r[1:] for r in collected(standard.duration_percentiles(spark, data_dir))}
    assert got.keys() == months.keys()
    for period, seconds in months.items():
        seconds.sort()
        assert got[period] == pytest.approx((quantile(seconds, 5), quantile(seconds, 9)), rel=1e-12)


def test_rider_types(spark, data_dir, trips):
    months = defaultdict(Counter)
    for r in trips:
        months[r["period"]][r["usertype"]] += 1
    got = {r[0]: r[1:] for r in collected(standard.rider_type_share(spark, data_dir))}
    assert got.keys() == months.keys()
    for period, types in months.items():
        n = sum(types.values()) - types[None]
        riders = [types["Subscriber"], types["Customer"], n - types["Subscriber"] - types["Customer"]]
        assert got[period] == (tuple(round(k / n * 100, 2) for k in riders) if n else (None, None, None))


def defects(r: dict) -> list[str]:
    reasons = []
    if r["starttime"] is None or r["stoptime"] is None:
        reasons.append("missing_times")
    elif r["stoptime"] < r["starttime"]:
        reasons.append("stop_before_start")
    return reasons + ["missing_station"] * (r["start_station_id"] is None or r["end_station_id"] is None)


def test_cleaned_trips_and_quarantine_stay_the_same_in_a_second_run(spark, data_dir, trips):
    root = fresh_folder(spark, "clean-test")
    want = {(r["source_file"], r["line_no"]): r for r in source_lines(trips)}
    for _ in range(2):
        lines = J.publish_clean_trips(read_trip_rows(spark, data_dir), f"{root}/clean", f"{root}/defective", 2021)
        assert sorted(map(str, collected(lines))) == sorted(str((*key, r["period"], defects(r))) for key, r in want.items())
        quarantine = spark.read.parquet(f"{root}/defective").collect()
        assert {(r.source_file, r.line_no): r.asDict() for r in quarantine} == {
            key: {**r, "defects": defects(r)} for key, r in want.items() if defects(r)
        }
        clean = Enr.read_enriched_csv(spark, f"{root}/clean").collect()
        assert sorted((r.source_file, r.line_no) for r in clean) == sorted(key for key, r in want.items() if not defects(r))
