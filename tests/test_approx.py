"""Approximate busiest keys against exact counts, within the promised bounds."""

from collections import Counter, defaultdict

import pytest

from velostat.operators.approx import approx_top_keys
from velostat.sources.tables import monthly_rows, read_trip_rows


def _check(rows, estimates, key):
    exact = defaultdict(Counter)
    for period, k in rows:
        exact[period][k] += 1
    by_period = defaultdict(list)
    for r in estimates:
        by_period[r.period].append((r[key], r.est_trips))
    assert set(by_period) == set(exact)
    for period, counts in exact.items():
        n = sum(counts.values())
        listed = dict(by_period[period])
        assert len(by_period[period]) == min(10, len(counts))
        c10 = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        for k, est in listed.items():
            assert abs(est - counts[k]) <= 0.01 * n
            assert counts[k] >= c10 - 0.02 * n
        for k, c in counts.items():
            if c > c10 + 0.02 * n:
                assert k in listed


@pytest.mark.parametrize("key", ["start_station_id", "bikeid"])
def test_bounds_on_trip_rows(spark, sf001, key):
    trips = monthly_rows(read_trip_rows(spark, sf001))
    rows = [(r.period, r[key]) for r in trips.select("period", key).collect()]
    _check(rows, approx_top_keys(trips, key).collect(), key)


def test_bounds_with_a_small_sketch_and_a_hot_key(spark):
    # invented rows: one key holds a third of a month, a long tail shares the rest, NULL keys too
    rows = [("201601", 1)] * 3000 + [("201601", k) for k in range(2, 6002)] + [("201601", None)] * 400
    rows += [("201602", k % 7) for k in range(700)]
    df = spark.createDataFrame(rows, "period string, k int").repartition(8)
    _check(rows, approx_top_keys(df, "k", max_tracked=512).collect(), "k")
