"""Row-level functions and the monthly records on small hand-built trips."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velostat.functions.age import rider_age
from velostat.functions.geo import haversine_km
from velostat.functions.names import period_from_filename
from velostat.functions.slots import time_slot_flags
from velostat.operators import enrich as E
from velostat.operators import kpis as K
from velostat.operators import reports as R
from velostat.sources import csv_lines as C
from velostat.sources.tables import TRIP_HEADER

# Two invented monthly files: a December file and a January file whose only
# trip is dated December (the file name decides the month).
DECEMBER = [
    '600,2015-12-01 05:55:00,2015-12-01 06:05:00,1,Alder,42.00,-71.00,2,"Birch, North",42.01,-71.00,10,Member,1985,1',
    "900,2015-12-02 12:00:00,2015-12-02 12:15:00,1,Alder,42.00,-71.00,3,Cedar,42.03,-71.00,10,Member,1985,2",
    '1200,2015-12-03 23:50:00,2015-12-04 00:10:00,2,"Birch, North",42.01,-71.00,3,Cedar,42.03,-71.00,11,Casual,\\N,0',
    "300,2015-12-05 18:00:00,2015-12-05 18:05:00,3,Cedar,42.03,-71.00,3,Cedar,42.03,-71.00,12,Member,1990,1",
    '750,2015-12-06 08:00:00,2015-12-06 08:12:30,1,Alder,42.00,-71.00,2,"Birch, North",\\N,\\N,11,Casual,\\N,null',
]
JANUARY = [
    '810,2015-12-31 09:00:00,2015-12-31 09:13:30,2,"Birch, North",42.01,-71.00,1,Alder,42.00,-71.00,12,Member,null,2',
]


@pytest.fixture(scope="module")
def golden_lines(spark):
    rows = []
    for name, body in (("201512-city-tripdata.csv", DECEMBER), ("201601-city-tripdata.csv", JANUARY)):
        rows.append((name, 1, TRIP_HEADER))
        rows += [(name, i + 2, line) for i, line in enumerate(body)]
    # decoy files that must be skipped
    rows += [("stations.csv", 2, DECEMBER[0]), ("201512-City-tripdata.csv", 2, DECEMBER[0])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_golden_rows(spark, golden_lines):
    enriched = E.enrich_trips(C.scan_raw_csv(golden_lines), 2021).orderBy("file_name", "line_no").collect()
    got = [(r.tripdistance, r.age, "".join(str(r[f"timeslot_{i}"]) for i in range(1, 5))) for r in enriched]
    assert got == [
        (1.112, 36, "1100"),
        (3.336, 36, "0010"),
        (2.224, 0, "1111"),
        (0.0, 31, "0001"),
        (None, 0, "0100"),
        (1.112, 0, "0100"),
    ]


def test_golden_monthly_records(spark, golden_lines):
    kpis = {r.period: r for r in K.monthly_kpis(E.enrich_trips(C.scan_raw_csv(golden_lines), 2021)).collect()}
    dec, jan = kpis["201512"], kpis["201601"]
    assert (dec.avg_trip_duration, jan.avg_trip_duration) == (12.0, 14.0)
    assert (dec.avg_trip_distance, jan.avg_trip_distance) == (1.668, 1.112)
    assert tuple(dec.gender_share) == (50.0, 25.0, 25.0) and tuple(jan.gender_share) == (0.0, 100.0, 0.0)
    assert [tuple(e) for e in dec.age_share] == [(0, 2), (36, 2), (31, 1)]
    assert [tuple(e) for e in dec.top_used_bikes] == [(10, 2), (11, 2), (12, 1)]
    assert [tuple(e) for e in dec.top_start_stations] == [("Alder", 3), ("Birch, North", 1), ("Cedar", 1)]
    assert [tuple(e) for e in dec.top_end_stations] == [("Cedar", 3), ("Birch, North", 2)]
    assert [e.pct for e in dec.time_slots] == [22.22, 33.33, 22.22, 22.22]
    assert [e.pct for e in jan.time_slots] == [0.0, 100.0, 0.0, 0.0]
    summary = {(r.year, r.month): r for r in R.report_summary(K.monthly_kpis(E.enrich_trips(C.scan_raw_csv(golden_lines), 2021))).collect()}
    assert (summary[(2015, 12)].age_1, summary[(2015, 12)].age_2, summary[(2015, 12)].age_3) == (36, 31, None)
    assert summary[(2016, 1)].end_station_1 == "Alder" and summary[(2016, 1)].end_station_2 is None


SLOT_CASES = [
    ("2015-06-01 05:59:59", "2015-06-01 05:59:59", "1000"),
    ("2015-06-01 05:59:59", "2015-06-01 06:00:00", "1100"),
    ("2015-06-01 05:00:00", "2015-06-01 13:00:00", "1110"),
    ("2015-06-01 23:59:00", "2015-06-02 00:00:00", "1111"),
    ("2015-06-01 13:00:00", "2015-06-01 05:00:00", "1010"),
    ("2015-06-02 00:10:00", "2015-06-01 23:50:00", "0110"),
    ("2015-06-01 05:59:59.900", "2015-06-01 06:10:00.100", "0100"),
    (None, "2015-06-01 06:10:00", "0000"),
]


def test_slot_edge_cases(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in SLOT_CASES], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("s"), F.col("b").cast("timestamp_ntz").alias("e")
    )
    flags = df.select(*time_slot_flags(F.col("s"), F.col("e"))).collect()
    assert ["".join(str(v) for v in r) for r in flags] == [c for _, _, c in SLOT_CASES]


AGE_CASES = [
    ("1985", 36), (" 1985", 36), ("1985.0", 36), ("\\N", 0), ("", 0), ("NULL", 0), ("unknown", 0),
    (None, 0), ("1899", 122), ("2030", -9), ("+1990", 31), ("1985.5", 0), ("19 85", 0),
]


def test_rider_age_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGE_CASES], "b string")
    got = [r[0] for r in df.select(rider_age(F.col("b"), 2021)).collect()]
    assert got == [age for _, age in AGE_CASES]


def test_period_from_filename(spark):
    df = spark.createDataFrame(
        [("201509-citybb-addendum.csv",), ("2015-cityaa-tripdata.csv",), ("stations.csv",), ("201611-Cityaa-x.csv",)],
        "n string",
    )
    got = [tuple(r) for r in df.select(*period_from_filename(F.col("n"))).collect()]
    assert got == [("201509", 2015, 9), ("2015", 2015, None), ("stations.csv", None, None), ("201611", 2016, 11)]


def _haversine_py(lat1, lon1, lat2, lon2):
    def rad(d):
        return d * math.pi / 180

    h = math.sin(rad(lat2 - lat1) / 2) ** 2 + math.sin(rad(lon2 - lon1) / 2) ** 2 * math.cos(rad(lat1)) * math.cos(rad(lat2))
    return 6371 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h)) if 0 <= h <= 1 else None


coord = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coord, lon, coord, lon), min_size=1, max_size=20))
def test_haversine_is_symmetric_and_matches_python(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
        haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y"),
        haversine_km(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("z"),
    ).collect()
    for (a, b, c, d), r in zip(points, rows):
        assert r.z == 0.0
        assert math.isclose(r.x, r.y, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.x, _haversine_py(a, b, c, d), rel_tol=1e-12, abs_tol=1e-9)


def test_bad_coordinates_give_null(spark):
    df = spark.createDataFrame(
        [(None, 1.0, 2.0, 3.0), (float("nan"), 1.0, 2.0, 3.0), (0.0, 0.0, 0.0, 0.0)], "a double, b double, c double, d double"
    )
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == [None, None, 0.0]


def test_kpi_plans_agree(spark, sf001, odd_dir):
    from row_checks import assert_same_rows, normalise
    from velostat.sources.tables import read_monthly_trips

    for folder in (sf001, odd_dir):
        enriched = E.enrich_trips(read_monthly_trips(spark, folder), 2021)
        by_parts = [normalise(r) for r in K.monthly_kpis(enriched).collect()]
        one_pass = [normalise(r) for r in K.monthly_kpis(enriched, one_pass=True).collect()]
        assert_same_rows(one_pass, by_parts)


def test_partitioning_does_not_change_records(spark, sf001):
    from row_checks import assert_same_rows, normalise
    from velostat.sources.tables import read_monthly_trips

    enriched = E.enrich_trips(read_monthly_trips(spark, sf001), 2021)
    base = [normalise(r) for r in K.monthly_kpis(enriched).collect()]
    spread = [normalise(r) for r in K.monthly_kpis(enriched.repartition(13, "bikeid")).collect()]
    assert_same_rows(spread, base)


@pytest.mark.parametrize("name", ["monthly_kpis_from_raw_lines", "monthly_kpis_from_archives"])
def test_records_from_text_sources_equal_per_part_plan(spark, sf001, name):
    from row_checks import assert_same_rows, normalise
    from velostat.plans import standard
    from velostat.sources import archives as Z
    from velostat.sources.tables import read_table

    if name == "monthly_kpis_from_raw_lines":
        parsed = C.scan_raw_csv(read_table(spark, sf001, "trip_lines"))
    else:
        parsed = Z.scan_zip_archives(read_table(spark, sf001, "archives"))
    want = [normalise(r) for r in K.monthly_kpis(E.enrich_trips(parsed, 2021)).collect()]
    got = [normalise(r) for r in getattr(standard, name)(spark, sf001).collect()]
    assert want and len({r["period"] for r in got}) == len(got)
    assert_same_rows(got, want)


def test_age_counts_add_up_to_monthly_rows(spark, sf001):
    from velostat.plans import standard
    from velostat.sources.tables import read_monthly_trips

    ages = standard.age_share(spark, sf001).groupBy("period").agg(F.sum("trips").alias("n"))
    rows = read_monthly_trips(spark, sf001).groupBy("period").count()
    assert {r.period: r.n for r in ages.collect()} == {r.period: r["count"] for r in rows.collect()}


def _half_even(num, den):
    from fractions import Fraction

    q = Fraction(num, den)
    floor = q.numerator // q.denominator
    rest = q - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        return floor + 1
    return floor


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=-(2**62), max_value=2**62), st.integers(min_value=1, max_value=2**31)),
        min_size=1,
        max_size=30,
    )
)
def test_half_even_ratio_is_exact(spark, pairs):
    from velostat.functions.numeric import half_even_ratio

    pairs = pairs + [(5, 2), (7, 2), (-5, 2), (-7, 2), (2**60 + 1, 2), (3 * 2**55 + 1, 2), (2**56 - 4, 5)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_even_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [float(_half_even(n, d)) for n, d in pairs]
