"""How bikes move between stations: the busiest routes and chains of stations, gains and losses by the hour, moves without a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.operators.kpis import station_name_lookup
from velostat.session import cut_lineage


def station_flows(trips: DataFrame) -> DataFrame:
    """Every route of each period with its trips, ranked by them; ties by station ids, NULL last.

    Trips are counted per route before anything is ranked or named.  A station
    has the name that ``station_name_lookup`` gives it on that side.
    """
    routes = trips.groupBy("period", "start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips"))
    busiest = Window.partitionBy("period").orderBy(
        F.desc("trips"), F.asc_nulls_last("start_station_id"), F.asc_nulls_last("end_station_id")
    )
    named = routes.withColumn("rank", F.row_number().over(busiest))
    names = station_name_lookup(trips)
    for side in ("start", "end"):
        own = names.where(F.col("side") == side).select(
            F.col("period").alias("of"), F.col("station_id").alias("id"), F.col("station_name").alias(f"{side}_station_name")
        )
        same = (F.col("period") == F.col("of")) & F.col(f"{side}_station_id").eqNullSafe(F.col("id"))
        named = named.join(own, same, "left").drop("of", "id")
    return named.select(
        "period", "rank", "start_station_id", "start_station_name", "end_station_id", "end_station_name", "trips"
    )


def station_hour_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station, weekday (1 Monday to 7 Sunday) and hour.

    One scan turns each trip into a departure and an arrival; those without a
    station or a time are left out.
    """
    events = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("starttime").alias("at"), F.lit(1).alias("leaves")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("stoptime").alias("at"), F.lit(0).alias("leaves")),
            )
        )
    ).where("station_id is not null and at is not null")
    counts = events.groupBy(
        "station_id", (F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour")
    ).agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals"))
    return counts.withColumn("net", F.col("arrivals") - F.col("departures"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Per month and station: bikes taken away from it and brought to it without a trip.

    A bike was relocated if its next trip starts elsewhere than the last one
    ended.  Trips without a bike or start time are left out, and a missing
    station is not bridged.  Rows that repeat a source line sort next to each
    other and count once.  Each bike's trips are compared month by month, with
    the last trip of the month before carried over, so no task needs all trips
    of a bike.
    """
    stop_missing = F.col("stoptime").isNull().alias("stop_missing")
    order = ["starttime", stop_missing, "stoptime", "source_file", "line_no"]
    month = ["bikeid", "start_month"]
    ridden = trips.where("bikeid is not null and starttime is not null").select(
        "bikeid",
        F.date_format("starttime", "yyyyMM").alias("start_month"),
        F.struct(*order, "start_station_id", "end_station_id").alias("trip"),
    )
    months = Window.partitionBy("bikeid").orderBy("start_month")
    carried = ridden.groupBy(*month).agg(F.max("trip").alias("last")).select(*month, F.lag("last").over(months).alias("carried"))
    pairs = (
        ridden.withColumn("previous", F.lag("trip").over(Window.partitionBy(*month).orderBy("trip")))
        .join(carried, month)
        .withColumn("previous", F.coalesce("previous", "carried"))
    )
    repeated = (F.col("previous.source_file") == F.col("trip.source_file")) & (F.col("previous.line_no") == F.col("trip.line_no"))
    moved = pairs.where((F.col("previous.end_station_id") != F.col("trip.start_station_id")) & ~repeated)
    ends = moved.select(
        "start_month",
        F.inline(
            F.array(
                F.struct(F.col("previous.end_station_id").alias("station_id"), F.lit(1).alias("taken")),
                F.struct(F.col("trip.start_station_id").alias("station_id"), F.lit(0).alias("taken")),
            )
        ),
    )
    return ends.groupBy("start_month", "station_id").agg(
        F.sum("taken").alias("taken_away"), F.sum(1 - F.col("taken")).alias("brought_in")
    )


def departures_in_order(trips: DataFrame) -> DataFrame:
    """Every trip's bike, start station and ``position`` among the bike's trips, counted from 1.

    Trips are numbered within each month of a bike and continue the months
    before, so no task needs all trips of a bike.  Trips without a bike or start
    time are left out; rows that repeat a source line count once.
    """
    ridden = trips.where("bikeid is not null and starttime is not null").select(
        "bikeid", F.date_format("starttime", "yyyyMM").alias("start_month"), "starttime", "source_file", "line_no", "start_station_id"
    ).distinct()
    month = ["bikeid", "start_month"]
    earlier = F.sum("trips").over(Window.partitionBy("bikeid").orderBy("start_month").rowsBetween(Window.unboundedPreceding, -1))
    counted = ridden.groupBy(*month).agg(F.count(F.lit(1)).alias("trips"))
    offsets = counted.select(*month, F.coalesce(earlier, F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy(*month).orderBy("starttime", "source_file", "line_no"))
    return ridden.withColumn("own", own).join(offsets, month).select(
        "bikeid", (F.col("earlier") + F.col("own")).alias("position"), F.col("start_station_id").alias("station_id")
    )


def frequent_station_chains(trips: DataFrame, min_bikes: int = 20) -> DataFrame:
    """Chains of two or more stations from which at least ``min_bikes`` bikes set out one after another.

    ``stations`` are the start stations of consecutive trips of a bike, ``bikes``
    the bikes that followed the chain and ``times`` how often they did.  A trip
    without a start station ends a chain.

    A chain is frequent only if it is so without its first and without its last
    station.  So each step joins the frequent chains that begin one trip apart,
    which leaves fewer and fewer, until none grows.  The joins are by bike and
    position: every key has one row on each side.
    """
    spark = trips.sparkSession
    single = departures_in_order(trips).where("station_id is not null")
    places = cut_lineage(single.select("bikeid", "position", F.array("station_id").alias("stations")))
    found = spark.createDataFrame([], "stations array<int>, bikes bigint, times bigint")
    while True:
        following = places.select("bikeid", (F.col("position") - 1).alias("position"), F.element_at("stations", -1).alias("next"))
        longer = places.join(following, ["bikeid", "position"]).select("bikeid", "position", F.array_append("stations", F.col("next")).alias("stations"))
        per_bike = longer.groupBy("stations", "bikeid").agg(F.count(F.lit(1)).alias("times"))
        counts = per_bike.groupBy("stations").agg(F.count(F.lit(1)).alias("bikes"), F.sum("times").alias("times"))
        frequent = cut_lineage(counts.where(F.col("bikes") >= min_bikes))
        if frequent.isEmpty():
            return found
        found = found.unionByName(frequent)
        places = cut_lineage(longer.join(frequent.select("stations"), "stations", "left_semi"))
