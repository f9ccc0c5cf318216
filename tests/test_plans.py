"""Physical plans: no Python in the row path, and a plan shape independent of the number of months."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from velostat.operators import enrich as E
from velostat.operators import kpis as K
from velostat.plans import standard
from velostat.sources.tables import read_monthly_trips

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_and_parsing_run_without_python(spark, sf001):
    for df in (standard.monthly_kpis(spark, sf001), standard.scan_raw_csv(spark, sf001), standard.enrich_trips(spark, sf001)):
        assert not PYTHON_NODES.search(_plan(df))


def test_scans_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(standard.avg_trip_duration(spark, sf001))
    assert "ReadSchema: struct<source_file:string,tripduration:int>" in plan


def test_plan_shape_does_not_grow_with_months(spark, sf001):
    enriched = E.enrich_trips(read_monthly_trips(spark, sf001), 2021)
    one = _plan(K.monthly_kpis(enriched.where(F.col("period") == "201601")))
    every = _plan(K.monthly_kpis(enriched))

    def shape(plan):
        return {n: len(re.findall(rf"\b{n}\b", plan)) for n in ("Scan parquet", "Exchange", "Window", "HashAggregate")}

    assert shape(one) == shape(every)


def test_rankings_are_cut_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(standard.monthly_kpis(spark, sf001))


def test_both_station_sides_come_from_one_scan(spark, sf001):
    for query in (standard.station_name_lookup, standard.station_name_variants):
        assert len(re.findall(r"\(\d+\) Scan parquet", _plan(query(spark, sf001)).partition("\n\n")[2])) == 1
