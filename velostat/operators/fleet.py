"""How the fleet is used: trips under way at once, runs of trips without a long pause, and distinct bikes over months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.names import period_of_monthly_file
from velostat.functions.slots import hour_start

SKETCH_SIZE = 14  # a sketch keeps 2**14 hashes: counts up to there are exact, larger ones have a standard error of 0.8 %


def trips_under_way(trips: DataFrame) -> DataFrame:
    """For each date the most trips under way at one instant, ``peak_trips``, and the first such instant, ``peak_at``.

    A trip is under way from its start up to, but not including, its stop.
    Trips without either time, or with a stop not after the start, are left out;
    rows that repeat a source line count once.  Dates without any trip are left
    out.

    Starts and stops are counted per instant and added up hour by hour.  What is
    under way as an hour begins comes from the hours' totals, so no task needs
    the trips of more than an hour in order.
    """
    lasting = trips.where("starttime < stoptime").select("source_file", "line_no", "starttime", "stoptime").distinct()
    ends = lasting.select(
        F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("starttime", 1), ("stoptime", -1))]))
    )
    first, last = (F.to_date(end) for end in (F.min("starttime"), F.max("stoptime")))
    days = lasting.agg(first.alias("first"), last.alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = days.select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    changes = ends.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour_start("at"))
    hours = changes.groupBy("hour").agg(F.sum("change").alias("change"))
    before = F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    open_trips = hours.select("hour", F.coalesce(before, F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    counted = changes.withColumn("so_far", so_far).join(open_trips, "hour")
    fewest = F.min(F.struct((-F.col("so_far") - F.col("before")).alias("trips"), "at")).alias("peak")
    peaks = counted.groupBy(F.to_date("at").alias("day")).agg(fewest)
    return peaks.where("peak.trips < 0").select("day", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def bike_shifts(trips: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """Runs of trips that a bike makes without standing still for more than ``pause_minutes``.

    One row per bike and shift: when it began and ended, its ``trips`` and
    ``ridden_seconds``, in which trips that overlap both count.  A trip without a
    stop, or with one before its start, takes no time.  Trips without a bike or
    start are left out; rows that repeat a source line count once.

    Trips are first joined to shifts within each day of a bike.  A day holds few
    shifts however many trips it has, so putting the days together is light
    even for a bike with very many trips.
    """
    stop = F.greatest("starttime", "stoptime")
    ridden = trips.where("bikeid is not null and starttime is not null").select("source_file", "line_no", "bikeid", "starttime", stop.alias("stop"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("starttime"), F.col("stop")) / 1e6
    single = ridden.distinct().select(
        "bikeid", F.col("starttime").alias("shift_start"), F.col("stop").alias("shift_end"), F.lit(1).alias("trips"), seconds.alias("ridden_seconds")
    )
    of_days = _joined_shifts(single.withColumn("day", F.to_date("shift_start")), ["bikeid", "day"], pause_minutes)
    return _joined_shifts(of_days, ["bikeid"], pause_minutes)


def _joined_shifts(shifts: DataFrame, keys: list[str], pause_minutes: int) -> DataFrame:
    """Shifts of equal ``keys`` as one where no more than the pause lies between them."""
    before = Window.partitionBy(*keys).orderBy("shift_start", "shift_end").rowsBetween(Window.unboundedPreceding, -1)
    until = F.max("shift_end").over(before) + F.expr(f"INTERVAL '{pause_minutes}' MINUTE")
    begins = F.coalesce(F.col("shift_start") > until, F.lit(True)).cast("int")
    so_far = Window.partitionBy(*keys).orderBy("shift_start", "shift_end").rowsBetween(Window.unboundedPreceding, 0)
    numbered = shifts.withColumn("begins", begins).withColumn("shift", F.sum("begins").over(so_far))
    return numbered.groupBy(*keys, "shift").agg(
        F.min("shift_start").alias("shift_start"),
        F.max("shift_end").alias("shift_end"),
        F.sum("trips").alias("trips"),
        F.sum("ridden_seconds").alias("ridden_seconds"),
    ).drop("shift")


def bike_sketches(monthly: DataFrame) -> DataFrame:
    """For each file a sketch of the bikes in it, of bounded size."""
    return monthly.groupBy("source_file").agg(F.theta_sketch_agg("bikeid", SKETCH_SIZE).alias("bikes"))


def distinct_bikes(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct bikes in each span of months ``first_period`` to ``last_period``, from the sketches of the files in it.

    Bikes of several months count once.  A span without files has none, and one
    that ends before it starts or names a month that doesn't exist has NULL.
    """
    first, last = (F.try_to_date(c, "yyyyMM") for c in ("first_period", "last_period"))
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL '1' MONTH")))
    of_months = spans.distinct().select("first_period", "last_period", F.explode_outer(months).alias("month"))
    own = sketches.select(period_of_monthly_file("source_file").alias("period"), "bikes")
    held = of_months.withColumn("period", F.date_format("month", "yyyyMM")).join(own, "period", "left")
    found = held.groupBy("first_period", "last_period").agg(F.count("month").alias("months"), F.theta_union_agg("bikes", SKETCH_SIZE).alias("bikes"))
    count = F.coalesce(F.theta_sketch_estimate("bikes"), F.lit(0)).cast("bigint")
    return found.select("first_period", "last_period", F.when(F.col("months") > 0, count).alias("bikes"))
