"""Compares two landings of the monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.session import fresh_folder, tasks_for


def changed_trips(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every distinct trip of a file with how often the two landings agree on it: ``kept``, ``removed`` and ``added``.

    Trips are equal if all columns but ``line_no`` are, null equal to null.
    Equal trips are matched one to one, so copies count.  The trips are dealt out
    before they are counted, so that no task counts all trips of a large input piece.
    """
    columns = [c for c in earlier.columns if c != "line_no"]
    sides = [
        landing.select(*columns, F.lit(was).alias("before"), F.lit(1 - was).alias("after")) for landing, was in ((earlier, 1), (later, 0))
    ]
    both = sides[0].unionByName(sides[1])
    # Grouping rewrites fractional numbers (-0.0 as 0.0), so dealing by them would not spare it a second shuffle.
    whole = [c for c, kind in both.select(*columns).dtypes if kind not in ("double", "float")]
    counts = both.repartition(tasks_for(both.count()), *whole).groupBy(*columns).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    kept = F.least("before", "after")
    return counts.select(
        *columns, kept.alias("kept"), (F.col("before") - kept).alias("removed"), (F.col("after") - kept).alias("added")
    )


def landing_differences(earlier: DataFrame, later: DataFrame, changes: str | None = None) -> DataFrame:
    """Per file, how many trips two landings share, and how many only the earlier or the later one has.

    The trips that were removed or added are written to ``changes`` as Parquet,
    with all their columns and how often each was.
    """
    compared = changed_trips(earlier, later)
    path = changes or fresh_folder(earlier.sparkSession, "landing-differences")
    compared.where("removed + added > 0").drop("kept").write.mode("overwrite").parquet(path)
    counts = [F.sum(c).alias(c) for c in ("kept", "removed", "added")]
    return compared.groupBy("source_file").agg(*counts)
