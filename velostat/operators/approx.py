"""Approximate busiest keys per month for very large months.

Each month keeps a mergeable frequent-items sketch per key column
(``approx_top_k``): map tasks build partial sketches, the final step merges
them, so the memory per month is bounded by the sketch size whatever the
number of distinct keys.  With ``max_tracked`` counters the count error is at
most about ``3.5 / max_tracked`` of the month's rows - with the default 10000,
far inside one percent - and months with fewer distinct keys than counters are
counted exactly.  The NULL key is counted exactly beside the sketch (its
sketch entry is ignored) and competes for the ten places like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions.numeric import rank_in_group
from velostat.session import cut_lineage

MAX_TRACKED = 10000


def approx_top_keys(trips: DataFrame, key_col: str, k: int = 10, max_tracked: int = MAX_TRACKED) -> DataFrame:
    """At most ``k`` rows (period, key, est_trips) per period, ranked by estimate then key.

    A month whose sketch keeps fewer than ``k`` keys (a long tail of rare keys
    purged from a small sketch) is filled up with its most frequent other keys,
    counted exactly.  That fill reads only the months that need it; the check runs on the
    per-month sketch results, which are materialised once (one row per month).
    """
    spark = trips.sparkSession
    sketch = F.call_function("approx_top_k", F.col(key_col), F.lit(k + 1), F.lit(max_tracked))
    per_period = cut_lineage(
        trips.groupBy("period").agg(
            sketch.alias("top"),
            F.count_if(F.col(key_col).isNull()).alias("null_trips"),
        )
    )
    listed = (
        per_period.select("period", F.explode("top").alias("e"))
        .where(F.col("e.item").isNotNull())
        .select("period", F.col("e.item").cast("int").alias(key_col), F.col("e.count").cast("long").alias("est_trips"))
    )
    nulls = per_period.where(F.col("null_trips") > 0).select(
        "period", F.lit(None).cast("int").alias(key_col), F.col("null_trips").alias("est_trips")
    )
    candidates = listed.unionByName(nulls)
    kept = F.size(F.filter("top", lambda e: e["item"].isNotNull()))
    short = per_period.where(kept < k).select("period")
    if not short.isEmpty():
        rows = trips.join(short, "period", "left_semi").where(F.col(key_col).isNotNull())
        counted = rows.groupBy("period", key_col).agg(F.count(F.lit(1)).alias("est_trips"))
        others = counted.join(listed, ["period", key_col], "left_anti")
        ranked_others = others.withColumn("_r", rank_in_group("period", "est_trips", key_col))
        fill = ranked_others.where(F.col("_r") <= k).drop("_r")
        candidates = candidates.unionByName(fill)
    ranked = candidates.withColumn("_rank", rank_in_group("period", "est_trips", key_col))
    return ranked.where(F.col("_rank") <= k).drop("_rank")
