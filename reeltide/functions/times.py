"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from reeltide.functions.columns import ColumnLike

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MICROS_PER_UNIT = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
UNITS = (*_MICROS_PER_UNIT, *_MONTHS_PER_UNIT)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_path_timestamp(dt: datetime) -> str:
    """Format a datetime as a compact UTC string that is safe in a directory name."""
    return to_utc(dt).strftime("%Y%m%dT%H%M%S.%f").removesuffix(".000000")


def instant(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit((to_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed microseconds; negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_DAY)).cast(
        "int"
    )


def _intervals_since_epoch(time: ColumnLike, interval_seconds: int) -> Column:
    return floor(unix_seconds(time) / interval_seconds)


def utc_date(time: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_intervals_since_epoch(time, 86_400).cast("int"))


def utc_month(time: ColumnLike) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def utc_midnight(time: ColumnLike) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return timestamp_seconds(_intervals_since_epoch(time, 86_400) * 86_400)


def utc_hour_start(time: ColumnLike) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_intervals_since_epoch(time, 3_600) * 3_600)


def utc_hour(time: ColumnLike) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(_intervals_since_epoch(time, 3_600), 24).cast("int")


def utc_weekday(time: ColumnLike) -> Column:
    """Return the UTC day of the week, 0 (Sunday) to 6 (Saturday). The offset is 4 because the epoch was a Thursday."""
    return pmod(_intervals_since_epoch(time, 86_400) + 4, 7).cast("int")


def start_of_date(day: ColumnLike) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * 86_400)


def validate_time_unit(unit: str) -> None:
    """Raise ``ValueError`` if ``unit`` is not one of :data:`UNITS`."""
    if unit not in UNITS:
        raise ValueError(f"unknown time unit {unit!r}; use one of {', '.join(UNITS)}")


def shift(time: ColumnLike, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` units to a timestamp using the UTC calendar."""
    validate_time_unit(unit)
    amount = lit(amount)
    if unit in _MICROS_PER_UNIT:
        return timestamp_micros(
            unix_micros(time) + amount.cast("bigint") * _MICROS_PER_UNIT[unit]
        )
    day = utc_date(time)
    return shift(
        time,
        datediff(add_months(day, amount.cast("int") * _MONTHS_PER_UNIT[unit]), day),
        "day",
    )


def floor_periods_between(start: ColumnLike, time: ColumnLike, unit: str) -> Column:
    """Return the largest ``n`` such that ``shift(start, n, unit) <= time``; negative if ``time < start``."""
    validate_time_unit(unit)
    if unit in _MICROS_PER_UNIT:
        elapsed_micros = micros_between(start, time)
        unit_micros = lit(_MICROS_PER_UNIT[unit])
        return call_function(
            "div", elapsed_micros - pmod(elapsed_micros, unit_micros), unit_micros
        )
    start_date = utc_date(start)
    end_date = utc_date(time)
    months = (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
    overshoots = micros_between(shift(start, months, "month"), time) < 0
    return floor((months - overshoots.cast("int")) / _MONTHS_PER_UNIT[unit])


def ceil_periods_between(start: ColumnLike, time: ColumnLike, unit: str) -> Column:
    """Return the smallest ``n`` such that ``shift(start, n, unit) >= time``."""
    return (
        floor_periods_between(start, timestamp_micros(unix_micros(time) - 1), unit) + 1
    )
