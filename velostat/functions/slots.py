"""Time-of-day slot flags.

The day has four six-hour slots: night (0-6), morning (6-12), afternoon (12-18)
and evening (18-24).  For slot ``i`` the window opens at the start's date at hour
``6(i-1)`` and closes at the stop's date at ``(6i-1):59:59``, each carrying the
fractional second of its own timestamp.  A trip flags a slot when its start or
stop falls inside the window, or when it encloses the window.  Kept on purpose:
a trip ending on a later date flags all four slots, and a trip whose stop is
before its start on the same day flags only its endpoints' slots.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_COUNT = 4
SLOT_HOURS = 6


def _clock(ts: Column) -> Column:
    """Time of day of ``ts`` in whole seconds, as a day-time interval."""
    return (
        F.hour(ts) * F.expr("INTERVAL '1' HOUR")
        + F.minute(ts) * F.expr("INTERVAL '1' MINUTE")
        + F.second(ts) * F.expr("INTERVAL '1' SECOND")
    )


def hour_start(time: Column | str) -> Column:
    """The full hour that the wall-clock time lies in."""
    return F.to_date(time).cast("timestamp_ntz") + F.hour(time) * F.expr("INTERVAL '1' HOUR")


def time_slot_flags(start: Column, stop: Column) -> list[Column]:
    """Four 0/1 integer columns, one per slot; all 0 when start or stop is NULL.

    ``start - clock(start)`` is the start's date at midnight plus the start's
    fractional second; each window bound adds a constant interval to such a
    base, so the per-row work is a few integer operations.
    """
    opens_base = start - _clock(start)
    closes_base = stop - _clock(stop)
    both = start.isNotNull() & stop.isNotNull()
    flags = []
    for i in range(1, SLOT_COUNT + 1):
        opens = opens_base + F.expr(f"INTERVAL '{SLOT_HOURS * (i - 1)}' HOUR")
        closes = closes_base + F.expr(f"INTERVAL '{SLOT_HOURS * i - 1}:59:59' HOUR TO SECOND")
        touches = (
            start.between(opens, closes)
            | stop.between(opens, closes)
            | ((start <= opens) & (stop >= closes))
        )
        flags.append(F.when(both & F.coalesce(touches, F.lit(False)), 1).otherwise(0).cast("int"))
    return flags
