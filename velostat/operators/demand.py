"""Forecasts how many trips will start at each station in the latest month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions.names import period_month, period_year
from velostat.session import cut_lineage

YEAR = 12


def expected_trips(totals: dict[int, int]) -> float:
    """Trips of all stations in the month to forecast, from the totals by months before it.

    The same month of last year, times the growth over the months that both of
    the last two years have.  Without last year's month: the mean of the last
    twelve months.
    """
    recent = [totals[ago] for ago in range(1, YEAR + 1) if ago in totals]
    if YEAR not in totals:
        return sum(recent) / len(recent) if recent else 0.0
    both = [ago for ago in range(1, YEAR + 1) if ago in totals and ago + YEAR in totals]
    if not both:
        return float(totals[YEAR])
    return totals[YEAR] * sum(totals[ago] for ago in both) / sum(totals[ago + YEAR] for ago in both)


def forecast_station_demand(monthly: DataFrame) -> DataFrame:
    """Per station of earlier months: ``expected``, ``actual`` and ``last_year`` trips of the latest month.

    A station is expected to keep its share of the last twelve months' trips.
    A small station's own month of last year is mostly chance; its share of a
    year and the season of the whole network are not.  Rows that repeat a source
    line count once.  Only one total per month comes to the driver.
    """
    lines = monthly.select("source_file", "line_no", "period", "start_station_id").distinct()
    number = YEAR * period_year("period") + period_month("period")
    counts = cut_lineage(lines.groupBy(number.alias("month"), "start_station_id").agg(F.count(F.lit(1)).alias("trips")))
    latest = counts.agg(F.max("month")).first()[0]
    aged = counts.withColumn("ago", F.lit(latest).cast("int") - F.col("month")).where("start_station_id is not null")
    totals = {r["ago"]: r["n"] for r in aged.where("ago > 0").groupBy("ago").agg(F.sum("trips").alias("n")).collect()}
    last_twelve = sum(n for ago, n in totals.items() if ago <= YEAR)

    def trips(when: str):
        return F.coalesce(F.sum(F.when(F.expr(when), F.col("trips"))), F.lit(0))

    stations = aged.groupBy("start_station_id").agg(
        trips(f"ago between 1 and {YEAR}").alias("recent"),
        trips("ago = 0").alias("actual"),
        trips(f"ago = {YEAR}").alias("last_year"),
        F.max("ago").alias("oldest"),
    )
    expected = F.col("recent") * F.lit(expected_trips(totals) / max(last_twelve, 1))
    return stations.where("oldest > 0").select("start_station_id", expected.alias("expected"), "actual", "last_year")
