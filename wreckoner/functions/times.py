"""Wall-clock timestamp arithmetic that ignores the session time zone and DST transitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, month, pmod, year

MICROS_PER_SECOND = 1_000_000


def _to_decimal_seconds(duration: Column) -> Column:
    return duration.cast("decimal(18, 6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down; negative if ``end`` is before ``start``."""
    return floor(_to_decimal_seconds(end - start)).cast("bigint")


def wall_clock_micros(timestamp: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (_to_decimal_seconds(since_epoch) * MICROS_PER_SECOND).cast("bigint")


def floor_to_multiple(micros: Column, step: int) -> Column:
    """Round ``micros`` down to the nearest multiple of ``step``."""
    return micros - pmod(micros, lit(step))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``; 0 within the same month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)
