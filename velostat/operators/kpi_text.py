"""KPI records to and from their stored text form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions import listtext as L

GENDER_FIELDS = ["male", "female", "other"]

# (column, key field, key type, value field, value type) of each pair list.
PAIR_LISTS = [
    ("age_share", "age", "int", "trips", "bigint"),
    ("top_used_bikes", "bikeid", "int", "trips", "bigint"),
    ("top_start_stations", "name", "string", "trips", "bigint"),
    ("top_end_stations", "name", "string", "trips", "bigint"),
    ("time_slots", "slot", "int", "pct", "double"),
]
LIST_COLUMNS = ["gender_share"] + [c for c, *_ in PAIR_LISTS]


def encode_kpi_lists(kpis: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The six list columns of the monthly records as bracketed text; ``keep`` names columns passed through."""
    return kpis.select(
        *(keep or ["period"]),
        L.triple_text(F.col("gender_share"), GENDER_FIELDS).alias("gender_share"),
        *[
            L.pair_list_text(F.col(c), k, v, key_is_string=(kt == "string")).alias(c)
            for c, k, kt, v, _ in PAIR_LISTS
        ],
    )


def decode_kpi_lists(text: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed lists back from bracketed text; ``keep`` names columns passed through unchanged."""
    keep = keep if keep is not None else ["period"]
    return text.select(
        *keep,
        L.triple_value(F.col("gender_share"), GENDER_FIELDS).alias("gender_share"),
        *[L.pair_list_value(F.col(c), k, kt, v, vt).alias(c) for c, k, kt, v, vt in PAIR_LISTS],
    )
