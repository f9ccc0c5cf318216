"""Monthly trip indicators.

Every indicator is an aggregate keyed by the grouping columns (``period`` by
default), so all months are computed in one job with map-side partial
aggregation; no trip row reaches the driver.  Means are finished from exact
integer sums, so the order in which partial sums are combined cannot change a
rounded result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.geo import distance_metres
from velostat.functions.names import period_month, period_year
from velostat.functions.numeric import half_even_ratio, percent_share, rank_in_group
from velostat.operators.enrich import SLOT_COLUMNS, distance_column, slot_columns

TOP_K = 10
GENDER_MALE, GENDER_FEMALE = 1, 2


def with_measures(trips: DataFrame) -> DataFrame:
    """Add ``tripdistance`` and the slot flags to raw trips (a lazy projection)."""
    return trips.withColumns({"tripdistance": distance_column(), **slot_columns()})


def indicator_sums() -> list[Column]:
    """Partial, mergeable aggregates behind the scalar indicators.

    Counts and integer sums only, so they can be summed again across batches
    or partitions without changing the finished values.
    """
    metres = distance_metres(F.col("tripdistance"))
    gender = F.col("gender")
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("tripduration").cast("long")).alias("duration_sum"),
        F.count("tripduration").alias("duration_n"),
        F.sum(metres).alias("metres_sum"),
        F.count(metres).alias("metres_n"),
        F.count(gender).alias("gender_n"),
        F.count_if(gender == GENDER_MALE).alias("male_n"),
        F.count_if(gender == GENDER_FEMALE).alias("female_n"),
        *[F.sum(F.col(c).cast("long")).alias(f"{c}_n") for c in SLOT_COLUMNS],
    ]


SUM_COLUMNS = [
    "trips",
    "duration_sum",
    "duration_n",
    "metres_sum",
    "metres_n",
    "gender_n",
    "male_n",
    "female_n",
    *[f"{c}_n" for c in SLOT_COLUMNS],
]


def finished_indicators() -> dict[str, Column]:
    """Scalar indicators from the partial sums."""
    gender_n = F.col("gender_n")
    other_n = gender_n - F.col("male_n") - F.col("female_n")
    slot_total = sum((F.col(f"{c}_n") for c in SLOT_COLUMNS), F.lit(0))
    out = {
        "avg_trip_duration": half_even_ratio(F.col("duration_sum"), F.col("duration_n") * 60),
        "avg_trip_distance": half_even_ratio(F.col("metres_sum"), F.col("metres_n")) / 1000,
        "male": percent_share(F.col("male_n"), gender_n),
        "female": percent_share(F.col("female_n"), gender_n),
        "other": percent_share(other_n, gender_n),
    }
    for i, c in enumerate(SLOT_COLUMNS, start=1):
        out[f"slot_{i}_pct"] = percent_share(F.col(f"{c}_n"), slot_total)
    return out


def scalar_indicators(measured: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per group: trip count, mean duration and distance, gender and slot percentages.

    ``measured`` needs ``tripduration``, ``tripdistance``, ``gender`` and the slot flags.
    """
    keys = keys or ["period"]
    sums = measured.groupBy(*keys).agg(*indicator_sums())
    return sums.withColumns(finished_indicators()).drop(*[c for c in SUM_COLUMNS if c != "trips"])


def avg_trip_duration(measured: DataFrame) -> DataFrame:
    """Mean duration per period in whole minutes."""
    sums = measured.groupBy("period").agg(
        F.sum(F.col("tripduration").cast("long")).alias("s"), F.count("tripduration").alias("n")
    )
    return sums.select("period", half_even_ratio(F.col("s"), F.col("n") * 60).alias("avg_trip_duration"))


def avg_trip_distance(measured: DataFrame) -> DataFrame:
    """Mean distance per period in km to three decimals, from whole metres."""
    metres = distance_metres(F.col("tripdistance"))
    sums = measured.groupBy("period").agg(F.sum(metres).alias("s"), F.count(metres).alias("n"))
    return sums.select("period", (half_even_ratio(F.col("s"), F.col("n")) / 1000).alias("avg_trip_distance"))


def gender_share(trips: DataFrame) -> DataFrame:
    """Male, female and other percentages per period."""
    g = F.col("gender")
    sums = trips.groupBy("period").agg(
        F.count(g).alias("n"),
        F.count_if(g == GENDER_MALE).alias("m"),
        F.count_if(g == GENDER_FEMALE).alias("f"),
    )
    return sums.select(
        "period",
        percent_share(F.col("m"), F.col("n")).alias("male"),
        percent_share(F.col("f"), F.col("n")).alias("female"),
        percent_share(F.col("n") - F.col("m") - F.col("f"), F.col("n")).alias("other"),
    )


def rider_type_share(trips: DataFrame) -> DataFrame:
    """Percentages of subscribers, casual customers and other rider types per period; NULL types don't count."""
    kind = F.col("usertype")
    sums = trips.groupBy("period").agg(
        F.count(kind).alias("n"), F.count_if(kind == "Subscriber").alias("s"), F.count_if(kind == "Customer").alias("c")
    )
    return sums.select(
        "period",
        percent_share(F.col("s"), F.col("n")).alias("subscriber"),
        percent_share(F.col("c"), F.col("n")).alias("customer"),
        percent_share(F.col("n") - F.col("s") - F.col("c"), F.col("n")).alias("other"),
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile duration per period, in minutes.

    The aggregate counts trips per distinct duration, so trips are never sorted.
    """
    both = trips.groupBy("period").agg(F.percentile("tripduration", [0.5, 0.9]).alias("q"))
    return both.select(
        "period", (F.col("q")[0] / 60).alias("median_trip_duration"), (F.col("q")[1] / 60).alias("p90_trip_duration")
    )


def slot_counts(measured: DataFrame) -> DataFrame:
    """Rows flagged in each slot per period."""
    return measured.groupBy("period").agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in SLOT_COLUMNS])


def time_slot_share(measured: DataFrame) -> DataFrame:
    """Four rows per period: each slot's share of all slot flags set, in percent."""
    counts = slot_counts(measured)
    total = sum((F.col(c) for c in SLOT_COLUMNS), F.lit(0))
    pcts = counts.select(
        "period",
        *[percent_share(F.col(c), total).alias(str(i)) for i, c in enumerate(SLOT_COLUMNS, start=1)],
    )
    long = pcts.unpivot("period", [str(i) for i in range(1, len(SLOT_COLUMNS) + 1)], "slot", "pct")
    return long.select("period", F.col("slot").cast("int").alias("slot"), "pct")


def age_share(aged: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trips per (group, age), every age kept, ranked by trips then age."""
    keys = keys or ["period"]
    counts = aged.groupBy(*keys, "age").agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("rank", rank_in_group(keys, "trips", "age"))


def ranked_counts(
    trips: DataFrame,
    key_col: str,
    name_col: str | None = None,
    keys: list[str] | None = None,
    k: int | None = TOP_K,
) -> DataFrame:
    """Rows per (group, key), ranked by count then key (NULL last), cut at ``k`` when given.

    With ``name_col``, each key also carries the smallest non-NULL name seen
    with it in the group (see ``named_counts``); counts are summed over all
    spellings, so variants never split a key's count.
    """
    keys = keys or ["period"]
    if name_col:
        counts = named_counts(trips, keys + [key_col], name_col)
    else:
        counts = trips.groupBy(*keys, key_col).agg(F.count(F.lit(1)).alias("trips"))
    ranked = counts.withColumn("rank", rank_in_group(keys, "trips", key_col))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def named_counts(trips: DataFrame, keys: list[str], name_col: str) -> DataFrame:
    """Rows per key group and the group's smallest non-NULL name.

    Rows are first counted per (keys, name) with a hash aggregate, which
    collapses repeated names map-side (a hot station costs one partial row
    per task); the smallest name is then taken over those few distinct
    spellings, so no task ever sorts trip rows to find a minimum string.
    """
    spelled = trips.groupBy(*keys, F.col(name_col).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return spelled.groupBy(*keys).agg(F.sum("n").alias("trips"), F.min("name").alias("name"))


def top_used_bikes(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` bikes with the most trips per period."""
    return ranked_counts(trips, "bikeid", k=k).select("period", "rank", "bikeid", "trips")


def top_start_stations(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest start stations per period."""
    r = ranked_counts(trips, "start_station_id", "start_station_name", k=k)
    return r.select("period", "rank", "start_station_id", "name", "trips")


def top_end_stations(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest end stations per period."""
    r = ranked_counts(trips, "end_station_id", "end_station_name", k=k)
    return r.select("period", "rank", "end_station_id", "name", "trips")


def station_sides(trips: DataFrame) -> DataFrame:
    """Each trip as a start row and an end row: period, side, station id and name."""
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_station_name").alias("name"),
        )
        for side in ("start", "end")
    ]
    return trips.select("period", F.inline(F.array(*sides)))


def station_name_lookup(trips: DataFrame) -> DataFrame:
    """One name per (period, side, station id): the smallest non-NULL name on that side."""
    named = named_counts(station_sides(trips), ["period", "side", "station_id"], "name")
    return named.select("period", "side", "station_id", F.col("name").alias("station_name"))


def _ranked_list(ranked: DataFrame, fields: dict[str, str], alias: str) -> DataFrame:
    """Collapse ranked rows (at most one list per period, bounded length) into an ordered array."""
    packed = F.sort_array(F.collect_list(F.struct("rank", *fields.values())))
    as_list = F.transform(packed, lambda e: F.struct(*[e[src].alias(dst) for dst, src in fields.items()]))
    return ranked.groupBy("period").agg(as_list.alias(alias))


LIST_TYPES = {
    "age_share": "struct<age:int,trips:bigint>",
    "top_used_bikes": "struct<bikeid:int,trips:bigint>",
    "top_start_stations": "struct<name:string,trips:bigint>",
    "top_end_stations": "struct<name:string,trips:bigint>",
}


def _list_part(trips: DataFrame, name: str, k: int) -> DataFrame:
    if name == "age_share":
        return _ranked_list(age_share(trips), {"age": "age", "trips": "trips"}, name)
    if name == "top_used_bikes":
        return _ranked_list(ranked_counts(trips, "bikeid", k=k), {"bikeid": "bikeid", "trips": "trips"}, name)
    side = "start" if name == "top_start_stations" else "end"
    ranked = ranked_counts(trips, f"{side}_station_id", f"{side}_station_name", k=k)
    return _ranked_list(ranked, {"name": "name", "trips": "trips"}, name)


def kpi_lists(trips: DataFrame, names: list[str], k: int = TOP_K) -> DataFrame:
    """Per period, the requested ranked lists (``age_share``, ``top_used_bikes``, ...).

    Every period with rows has at least one entry in every list (a NULL key is
    a group of its own), so the parts join on ``period`` without losing months.
    """
    out = _list_part(trips, names[0], k)
    for name in names[1:]:
        out = out.join(_list_part(trips, name, k), "period", "left")
    return out.select(
        "period", *[F.coalesce(F.col(n), F.array().cast(f"array<{LIST_TYPES[n]}>")).alias(n) for n in names]
    )


_GROUP_COLUMNS = ["age", "bikeid", "start_station_id", "start_station_name", "end_station_id", "end_station_name"]


def kpi_groups(enriched: DataFrame, with_month: bool = True) -> DataFrame:
    """All per-month partial results in one pass: ``part`` tells which one a row is.

    One scan feeds five grouping sets - the month, (month, age), (month, bike),
    (month, start id, start name) and (month, end id, end name) - through a
    single partial hash aggregate and one shuffle, so a source that is costly
    to read (CSV text, zipped exports) is read once.  The result holds one row
    per month and distinct age, bike and station spelling: bounded by the
    keys, not by the trips.
    """
    sets = [
        *([["period"]] if with_month else []),
        ["period", "age"],
        ["period", "bikeid"],
        ["period", "start_station_id", "start_station_name"],
        ["period", "end_station_id", "end_station_name"],
    ]
    sums = indicator_sums() if with_month else [F.count(F.lit(1)).alias("trips")]
    grouped = enriched.groupingSets(sets, "period", *_GROUP_COLUMNS).agg(
        *sums,
        F.grouping("age").alias("_g_age"),
        F.grouping("bikeid").alias("_g_bike"),
        F.grouping("start_station_id").alias("_g_start"),
        F.grouping("end_station_id").alias("_g_end"),
    )
    part = (
        F.when(F.col("_g_age") == 0, "age")
        .when(F.col("_g_bike") == 0, "bike")
        .when(F.col("_g_start") == 0, "start")
        .when(F.col("_g_end") == 0, "end")
        .otherwise("month")
    )
    return grouped.withColumn("part", part).drop("_g_age", "_g_bike", "_g_start", "_g_end")


def ranked_parts(enriched: DataFrame, k: int = TOP_K, with_month: bool = True) -> DataFrame:
    """Ranked per-month rows of every list from one scan: (period, part, key, name, rank, sums).

    ``part`` is ``age``, ``bike``, ``start`` or ``end`` (and ``month`` for the
    scalar sums when ``with_month``).  The grouping-sets rows are merged per
    (period, part, key) - which sums a station's spellings and keeps its
    smallest name - and ranked within (period, part) by trips, then key with
    NULL last; bikes and stations keep their first ``k`` ranks, ages all.
    """
    return ranked_groups(kpi_groups(enriched, with_month), k, with_month)


def ranked_groups(groups: DataFrame, k: int = TOP_K, with_month: bool = True) -> DataFrame:
    """The rows of ``kpi_groups``, also those of several tables together, merged and ranked."""
    sum_columns = SUM_COLUMNS if with_month else ["trips"]
    part = F.col("part")
    key = (
        F.when(part == "age", F.col("age"))
        .when(part == "bike", F.col("bikeid"))
        .when(part == "start", F.col("start_station_id"))
        .when(part == "end", F.col("end_station_id"))
    )
    name = F.when(part == "start", F.col("start_station_name")).when(part == "end", F.col("end_station_name"))
    merged = groups.select("period", "part", key.alias("key"), name.alias("name"), *sum_columns).groupBy(
        "period", "part", "key"
    ).agg(*[F.sum(c).alias(c) for c in sum_columns], F.min("name").alias("name"))
    order = Window.partitionBy("period", "part").orderBy(F.col("trips").desc(), F.col("key").asc_nulls_last())
    return merged.withColumn("rank", F.row_number().over(order).cast("int")).where(
        part.isin("month", "age") | (F.col("rank") <= k)
    )


def _gathered_parts(ranked: DataFrame, with_month: bool = True) -> DataFrame:
    """Scalar sums and the four lists per period from ranked rows.

    They are gathered by a single aggregate.  Nothing branches, so the source is
    read once and nothing is materialised.
    """
    part = F.col("part")

    def gathered(which: str, fields: dict[str, str]) -> Column:
        picked = F.collect_list(F.when(part == which, F.struct("rank", *[F.col(src) for src in set(fields.values())])))
        return F.transform(F.sort_array(picked), lambda e: F.struct(*[e[src].alias(dst) for dst, src in fields.items()]))

    month_sums = [F.max(F.when(part == "month", F.col(c))).alias(c) for c in SUM_COLUMNS] if with_month else []
    return ranked.groupBy("period").agg(
        *month_sums,
        gathered("age", {"age": "key", "trips": "trips"}).alias("age_share"),
        gathered("bike", {"bikeid": "key", "trips": "trips"}).alias("top_used_bikes"),
        gathered("start", {"name": "name", "trips": "trips"}).alias("top_start_stations"),
        gathered("end", {"name": "name", "trips": "trips"}).alias("top_end_stations"),
    )


def _record(joined: DataFrame) -> DataFrame:
    return joined.select(
        "period",
        period_year("period").alias("year"),
        period_month("period").alias("month"),
        "avg_trip_duration",
        "avg_trip_distance",
        F.struct(F.col("male"), F.col("female"), F.col("other")).alias("gender_share"),
        *[F.coalesce(F.col(n), F.array().cast(f"array<{t}>")).alias(n) for n, t in LIST_TYPES.items()],
        F.array(
            *[
                F.struct(F.lit(i).alias("slot"), F.col(f"slot_{i}_pct").alias("pct"))
                for i in range(1, len(SLOT_COLUMNS) + 1)
            ]
        ).alias("time_slots"),
    )


def kpi_groups_of_files(enriched: DataFrame) -> DataFrame:
    """``kpi_groups`` of every ``source_file`` instead of every month."""
    by_file = kpi_groups(enriched.withColumn("period", F.col("source_file")))
    return by_file.withColumnRenamed("period", "source_file")


def monthly_kpis_of_groups(groups: DataFrame, k: int = TOP_K) -> DataFrame:
    """The records of ``monthly_kpis`` from rows of ``kpi_groups``; a month may have several sets of them."""
    return _record(_gathered_parts(ranked_groups(groups, k)).withColumns(finished_indicators()))


def monthly_kpis(enriched: DataFrame, k: int = TOP_K, one_pass: bool = False) -> DataFrame:
    """One record per period: means, gender shares, full age list, top bikes and stations, slot shares.

    ``enriched`` carries ``period`` and the enriched trip columns (raw trips
    after ``enrich_trips``, or published trips read back).

    Two plans give the same records:

    * default, for columnar sources: the scalar sums and each ranked list are
      an aggregate of their own that reads only its columns, and the rankings
      are cut to their first ranks before and after the shuffle;
    * ``one_pass`` (for sources that are costly to read - CSV text, zipped
      exports, the enriched CSV folder): the scalar sums join the grouping
      sets too, so the source is parsed once, not once per part.

    The per-month results are small and are joined on ``period``.
    """
    if one_pass:
        return monthly_kpis_of_groups(kpi_groups(enriched), k)
    lists = kpi_lists(enriched, list(LIST_TYPES), k)
    return _record(scalar_indicators(enriched).join(lists, "period", "left"))
