"""Stations over time: their names and places, which ones go on under a new id, and where bikes gather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.geo import EARTH_RADIUS_KM, haversine_km
from velostat.session import cut_lineage

FOLLOWED = 0.85  # part of a bike's moves that follow riders' trips


def plain_name(name: Column) -> Column:
    """The name in lower case, without outer spaces, and with single spaces inside."""
    return F.lower(F.btrim(F.regexp_replace(name, " +", " "), F.lit(" ")))


def station_readings(trips: DataFrame) -> DataFrame:
    """Both ends of every trip: ``period``, ``station_id``, ``name``, ``latitude`` and ``longitude``.

    Readings without id or name are left out.  Coordinates that are (0, 0), out
    of range or partly missing are null.
    """
    sides = [
        F.struct(*[F.col(f"{side}_station_{c}").alias(c) for c in ("id", "name", "latitude", "longitude")]) for side in ("start", "end")
    ]
    given = trips.select("period", F.inline(F.array(*sides))).where("id is not null and name is not null")
    sound = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    place = [F.when(sound, F.col(c)).alias(c) for c in ("latitude", "longitude")]
    return given.select("period", F.col("id").alias("station_id"), "name", *place)


def median_places(readings: DataFrame, keys: list[str]) -> DataFrame:
    """The median ``latitude`` and ``longitude`` of each group with any.

    Equal values are counted first, and a group's values are sorted on disk if
    they don't fit in memory.
    """
    axes = F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).alias("value")) for c in ("latitude", "longitude")])
    values = readings.select(*keys, F.inline(axes)).where("value is not null")
    counts = values.groupBy(*keys, "axis", "value").agg(F.count(F.lit(1)).alias("times"))
    group = Window.partitionBy(*keys, "axis")
    placed = counts.withColumns({"upto": F.sum("times").over(group.orderBy("value")), "total": F.sum("times").over(group)})

    def median(axis: str) -> Column:
        own = F.col("axis") == axis
        low = F.min(F.when(own & (2 * F.col("upto") >= F.col("total")), F.col("value")))
        high = F.min(F.when(own & (2 * F.col("upto") > F.col("total")), F.col("value")))
        return ((low + high) / 2).alias(axis)

    return placed.groupBy(*keys).agg(median("latitude"), median("longitude"))


def station_register(trips: DataFrame) -> DataFrame:
    """Each station's names over time: ``station_id``, ``first_period``, ``last_period``, ``name`` and median place.

    A station's name in a month is the one with most readings, whatever its
    spacing and capitals; ties go to the smallest by code point.  Months with
    the same name form a run, which months without readings don't break.  Its
    ``name`` is the most frequent spelling.
    """
    readings = station_readings(trips).withColumn("plain", plain_name(F.col("name")))
    spellings = readings.groupBy("station_id", "period", "plain", "name").agg(F.count(F.lit(1)).alias("times"))
    names = spellings.groupBy("station_id", "period", "plain").agg(F.sum("times").alias("times"))
    best = names.groupBy("station_id", "period").agg(F.min(F.struct(-F.col("times"), "plain")).alias("best")).select("station_id", "period", "best.plain")
    months = Window.partitionBy("station_id").orderBy("period")
    begins = F.coalesce(F.col("plain") != F.lag("plain").over(months), F.lit(True)).cast("int")
    runs = best.withColumn("begins", begins).withColumn("run", F.sum("begins").over(months)).select("station_id", "period", "plain", "run")

    run = ["station_id", "run"]
    periods = runs.groupBy(*run).agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    written = spellings.join(runs, ["station_id", "period", "plain"]).groupBy(*run, "name").agg(F.sum("times").alias("times"))
    spelt = written.groupBy(*run).agg(F.min(F.struct(-F.col("times"), "name")).alias("best")).select(*run, "best.name")
    places = median_places(readings.join(runs.drop("plain"), ["station_id", "period"]), run)
    joined = periods.join(spelt, run).join(places, run, "left")
    return joined.select("station_id", "first_period", "last_period", "name", "latitude", "longitude")


def in_cells(places: DataFrame, metres: float, around: bool) -> DataFrame:
    """Adds ``cell``: the cube of this width that each place lies in, or with ``around`` also all its neighbours."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    point = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    cell = [F.floor(c * EARTH_RADIUS_KM * 1000 / metres) for c in point]
    steps = [-1, 0, 1] if around else [0]
    cells = [F.struct(*[(c + s).alias(n) for c, s, n in zip(cell, step, "xyz")]) for step in ((a, b, c) for a in steps for b in steps for c in steps)]
    return places.where("latitude is not null").withColumn("cell", F.explode(F.array(*cells)))


def close_places(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """Pairs of ``left`` and ``right``, structs of their rows, that lie at most so far apart, with their ``distance``.

    Places meet only in the cubes around them, so the tables aren't compared
    row by row.
    """
    a = in_cells(left, metres, around=True).select("cell", F.struct(*left.columns).alias("left"))
    b = in_cells(right, metres, around=False).select("cell", F.struct(*right.columns).alias("right"))
    apart = 1000 * haversine_km(F.col("left.latitude"), F.col("left.longitude"), F.col("right.latitude"), F.col("right.longitude"))
    return a.join(b, "cell").withColumn("distance", apart).where(F.col("distance") <= metres).drop("cell")


def nearby_stations(trips: DataFrame, metres: float = 300) -> DataFrame:
    """Stations that riders can swap for one another: pairs of ids at most ``metres`` apart, the smaller id first."""
    places = median_places(station_readings(trips), ["station_id"])
    pairs = close_places(places, places, metres).where("left.station_id < right.station_id")
    return pairs.select(F.col("left.station_id").alias("station_id"), F.col("right.station_id").alias("other_id"), "distance")


def station_identity(trips: DataFrame, metres: float = 150) -> DataFrame:
    """Stations that go on under a new id: ``old_id`` and ``new_id``.

    The new id must appear after the last month of the old one.  Both must have
    the same name and no places far apart, similar names at most ``metres`` apart,
    or lie at the same place but for the error of its readings.  Each must be the other's best match, by name, then distance, then the
    months between them; where two fit equally well, none is taken.
    """
    readings = station_readings(trips).withColumn("plain", plain_name(F.col("name")))
    periods = readings.groupBy("station_id").agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    stations = periods.join(median_places(readings, ["station_id"]), "station_id", "left")
    counts = readings.groupBy("station_id", "plain").agg(F.count(F.lit(1)).alias("times"))
    usual = counts.groupBy("station_id").agg(F.min(F.struct(-F.col("times"), "plain")).alias("best")).select("station_id", "best.plain")
    known = cut_lineage(stations.join(usual, "station_id"))

    row = F.struct(*known.columns)
    same_name = known.select("plain", row.alias("left")).join(known.select("plain", row.alias("right")), "plain").drop("plain")
    a, b = F.col("left"), F.col("right")
    apart = 1000 * haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
    named = same_name.withColumn("distance", apart).where(F.coalesce(F.col("distance") <= 4 * metres, F.lit(True)))
    longer = F.greatest(F.length(a["plain"]), F.length(b["plain"]))
    similar = 3 * F.levenshtein(a["plain"], b["plain"]) <= longer
    placed = close_places(known, known, metres).where(similar | (F.col("distance") <= metres / 6))
    pairs = named.unionByName(placed).where(a["last_period"] < b["first_period"]).distinct()

    months = F.months_between(F.to_date(b["first_period"], "yyyyMM"), F.to_date(a["last_period"], "yyyyMM"))
    order = [F.desc(a["plain"] == b["plain"]), F.asc_nulls_last("distance"), months]
    sole = pairs
    for side in ("left", "right"):
        own = Window.partitionBy(f"{side}.station_id").orderBy(*order)
        sole = sole.withColumn(f"{side}_rank", F.rank().over(own))
        sole = sole.withColumn(f"{side}_ties", F.count(F.lit(1)).over(Window.partitionBy(f"{side}.station_id", f"{side}_rank")))
    best = sole.where("left_rank = 1 and right_rank = 1 and left_ties = 1 and right_ties = 1")
    return best.select(F.col("left.station_id").alias("old_id"), F.col("right.station_id").alias("new_id"))


def station_importance(trips: DataFrame, followed: float = FOLLOWED, precision: float = 1e-12, steps: int = 5) -> DataFrame:
    """Where a bike stands in the long run if it only follows riders' trips: ``station_id`` and its ``share`` of all steps.

    With probability ``followed`` the bike takes one of the trips that start at
    its station.  Otherwise, or where no trip starts, it is put at any station.
    The shares are refined until a few more ``steps`` change them by less than
    ``precision`` in all.  Trips are counted per route once, so each step reads
    routes only.
    """
    routes = trips.where("start_station_id is not null and end_station_id is not null").groupBy("start_station_id", "end_station_id")
    counts = routes.agg(F.count(F.lit(1)).alias("trips"))
    leaving = F.sum("trips").over(Window.partitionBy("start_station_id"))
    moves = cut_lineage(counts.select(F.col("start_station_id").alias("station_id"), "end_station_id", (F.col("trips") / leaving).alias("chance")))
    stations = cut_lineage(moves.select("station_id").union(moves.select("end_station_id")).distinct())
    n = stations.count()
    shares, change = stations.withColumn("share", F.lit(1.0) / max(n, 1)), 1.0 if n else 0.0
    while change >= precision:
        before = shares
        for _ in range(steps):
            arriving = moves.join(shares, "station_id").groupBy("end_station_id").agg(F.sum(F.col("share") * F.col("chance")).alias("arriving"))
            placed = stations.join(arriving.withColumnRenamed("end_station_id", "station_id"), "station_id", "left")
            carried = F.coalesce(F.sum("arriving").over(Window.partitionBy(F.lit(0))), F.lit(0.0))
            share = followed * F.coalesce("arriving", F.lit(0.0)) + (1 - followed * carried) / n
            shares = placed.select("station_id", share.alias("share"))
        shares = cut_lineage(shares)
        moved = shares.join(before.withColumnRenamed("share", "earlier"), "station_id")
        change = moved.agg(F.sum(F.abs(F.col("share") - F.col("earlier")))).first()[0]
    return shares
