"""The file-writing jobs: round trips, partial rewrites, reruns and the catalog."""

import hashlib
import os
import uuid

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, normalise
from velostat.operators import enrich as E
from velostat.operators import kpis as K
from velostat.plans import jobs as J
from velostat.plans import standard
from velostat.session import fresh_folder
from velostat.sources import enriched as Enr
from velostat.sources import kpi_file as Kf
from velostat.sources.tables import monthly_rows, read_table, read_trip_rows


def _files(root):
    out = {}
    for dirpath, _, names in os.walk(root.removeprefix("file:")):
        for n in names:
            if n.endswith(".csv") or n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[os.path.relpath(p, root.removeprefix("file:"))] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return out


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return read_trip_rows(spark, sf001)


@pytest.fixture(scope="module")
def layout(spark):
    return J.Layout(fresh_folder(spark, "jobs-test"))


@pytest.fixture(scope="module")
def enriched_folder(spark, trips, layout):
    J.enrich_monthly_files(trips, layout.enriched, 2021)
    return layout.enriched


def test_enriched_round_trip(spark, sf001, enriched_folder):
    back = [normalise(r) for r in Enr.read_enriched_csv(spark, enriched_folder).collect()]
    want = [normalise(r) for r in standard.prune_trip_columns(spark, sf001).collect()]
    order = list(want[0].keys())
    assert_same_rows([{k: r[k] for k in order} for r in back], want)


def test_scan_of_listed_periods(spark, sf001, enriched_folder):
    periods = [f"2016{m:02d}" for m in range(1, 13)]
    got = Enr.scan_enriched_csv(spark, enriched_folder, periods)
    want = standard.prune_trip_columns(spark, sf001).where(F.col("period").isin(periods)).drop("source_file", "line_no")
    assert_same_rows([normalise(r) for r in got.collect()], [normalise(r) for r in want.collect()])


def test_single_month_refresh_leaves_other_months_alone(spark, trips, layout, enriched_folder):
    before = _files(enriched_folder)
    J.refresh_single_month(trips, enriched_folder, "201607", 2021)
    after = _files(enriched_folder)
    untouched = {k: v for k, v in before.items() if not k.startswith("period=201607/")}
    assert {k: v for k, v in after.items() if not k.startswith("period=201607/")} == untouched
    counts = {r.period: r.trips for r in Enr.stored_counts(spark, enriched_folder).collect()}
    expected = {r.period: r["count"] for r in monthly_rows(trips).groupBy("period").count().collect()}
    assert counts == expected


def test_kpi_file_round_trip_and_upsert(spark, sf001, trips, layout, enriched_folder):
    kpis = J.compute_monthly_kpis(spark, enriched_folder, layout.kpis)
    want = [normalise(r) for r in standard.monthly_kpis(spark, sf001).collect()]
    assert_same_rows([normalise(r) for r in kpis.collect()], want)
    text = Kf.read_kpi_text(spark, layout.kpis).collect()
    assert len(text) == len(want) and all(len(r.month) == 2 for r in text)
    parts = [p for p in os.listdir(layout.kpis.removeprefix("file:")) if p.endswith(".csv")]
    assert len(parts) == 1
    merged = J.upsert_month_kpis(spark, enriched_folder, layout.kpis, "201607")
    assert_same_rows([normalise(r) for r in merged.collect()], want)
    again = J.upsert_month_kpis(spark, enriched_folder, layout.kpis, "201607")
    assert_same_rows([normalise(r) for r in again.collect()], want)


def test_empty_kpi_input_is_refused(spark, trips, layout):
    before = _files(layout.kpis)
    no_rows = monthly_rows(trips).where(F.lit(False))
    with pytest.raises(ValueError):
        Kf.write_kpi_csv(K.monthly_kpis(E.enrich_trips(no_rows, 2021)), layout.kpis)
    assert _files(layout.kpis) == before


def test_no_monthly_file_fails_before_writing(spark, trips):
    target = J.Layout(fresh_folder(spark, "nothing"))
    with pytest.raises(J.NoMonthlyFiles):
        J.full_refresh(trips.where(~F.col("source_file").rlike("^[0-9]{6}-")), target, "t_none")
    assert not os.path.exists(target.enriched.removeprefix("file:"))


def test_full_refresh_twice_gives_same_outputs(spark, sf001, trips):
    target = J.Layout(fresh_folder(spark, "refresh-twice"))
    table = f"trips_{uuid.uuid4().hex[:8]}"
    registrations = read_table(spark, sf001, "registered_partitions")
    first = [normalise(r) for r in J.full_refresh(trips, target, table, registrations, 2021).collect()]
    parts1 = [tuple(r) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    second = [normalise(r) for r in J.full_refresh(trips, target, table, registrations, 2021).collect()]
    parts2 = [tuple(r) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert_same_rows(first, second)
    assert parts1 == parts2
    want = [normalise(r) for r in standard.report_summary(spark, sf001).collect()]
    assert_same_rows(first, want)
    details = J.read_detail_reports(spark, target.reports)
    assert_same_rows([normalise(r) for r in details.collect()], [normalise(r) for r in standard.report_details(spark, sf001).collect()])


def test_register_twice_adds_nothing(spark, sf001, trips):
    target = J.Layout(fresh_folder(spark, "catalog"))
    table = f"trips_{uuid.uuid4().hex[:8]}"
    periods = monthly_rows(trips).select("period").distinct()
    regs = read_table(spark, sf001, "registered_partitions")
    first = {(r[0], r[1], r[2]): (r.location, r.added) for r in J.register_month_partitions(spark, target, table, periods, regs).collect()}
    second = {(r[0], r[1], r[2]): (r.location, r.added) for r in J.register_month_partitions(spark, target, table, periods).collect()}
    assert first.keys() == second.keys()
    assert all(not added for _, added in second.values())
    assert {k: loc for k, (loc, _) in first.items()} == {k: loc for k, (loc, _) in second.items()}
    # an old run-date registration keeps pointing at the month it was given
    assert first[(2021, 3, 14)] == ("warehouse/trips_final/period=201501", False)
    assert first[(2015, 1, 1)] == ("warehouse/trips_final/period=201501", True)


def test_publish_counts_rows_per_partition(spark, sf001, trips):
    target = J.Layout(fresh_folder(spark, "publish"))
    J.enrich_monthly_files(trips, target.enriched, 2021)
    table = f"trips_{uuid.uuid4().hex[:8]}"
    counts = {(r[0], r[1], r[2]): r.trips for r in J.publish_trip_catalog(
        spark, target, table, None, read_table(spark, sf001, "registered_partitions")).collect()}
    monthly = {r.period: r["count"] for r in monthly_rows(trips).groupBy("period").count().collect()}
    for period, n in monthly.items():
        assert counts[(int(period[:4]), int(period[4:]), 1)] == n
    assert counts[(2021, 3, 14)] == monthly["201501"]


def test_landing_keeps_rows_unchanged_and_replaces_on_rerun(spark, trips):
    from velostat.sources import landing as Land

    target = J.Layout(fresh_folder(spark, "landing"))
    Land.land_raw_files(trips, target.raw)
    Land.land_raw_files(trips, target.raw)
    landed = spark.read.option("basePath", target.raw).parquet(target.raw)
    cols = [c for c in trips.columns]
    got = [normalise(r) for r in landed.select(*cols).collect()]
    want = [normalise(r) for r in monthly_rows(trips).select(*cols).collect()]
    assert_same_rows(got, want)
    folders = {p for p in os.listdir(target.raw.removeprefix("file:")) if p.startswith("period=")}
    assert folders == {f"period={r.period}" for r in monthly_rows(trips).select("period").distinct().collect()}
