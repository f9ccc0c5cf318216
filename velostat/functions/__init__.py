"""Column functions: each takes and returns ``Column`` expressions, so they stay
inside Spark's generated code and can be combined freely."""

from velostat.functions.age import rider_age
from velostat.functions.geo import haversine_km, trip_distance, distance_metres
from velostat.functions.names import (
    MONTHLY_FILE_PATTERN,
    is_monthly_file,
    period_of_monthly_file,
    period_from_filename,
    period_year,
    period_month,
    partition_date_values,
)
from velostat.functions.numeric import half_even_ratio, percent_share, rank_in_group
from velostat.functions.slots import time_slot_flags, SLOT_COUNT

__all__ = [
    "rider_age",
    "haversine_km",
    "trip_distance",
    "distance_metres",
    "MONTHLY_FILE_PATTERN",
    "is_monthly_file",
    "period_of_monthly_file",
    "period_from_filename",
    "period_year",
    "period_month",
    "partition_date_values",
    "half_even_ratio",
    "percent_share",
    "rank_in_group",
    "time_slot_flags",
    "SLOT_COUNT",
]
