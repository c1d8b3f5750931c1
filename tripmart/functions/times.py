"""Date and time expressions. They use epoch arithmetic, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
HOURS_PER_WEEK = 168
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
TWO_HOUR_RANGES = [f"{start} - {start + 2}" for start in range(0, 24, 2)]

_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` between the epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours between the epoch and a timestamp."""
    return epoch_period(timestamp, SECONDS_PER_HOUR)


def hour_start(epoch_hours: Column) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(epoch_hour(timestamp), 24).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(epoch_period(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def hours_of_month(month: Column | str) -> Column:
    """Return an array of every `epoch_hour` in a month."""
    return sequence(
        epoch_hour(utc_midnight(month)),
        epoch_hour(utc_midnight(add_months(month, 1))) - 1,
    )


def to_utc_wall_clock(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `TIMESTAMP_NTZ` holding its UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_WALL_CLOCK_EPOCH))


def from_utc_wall_clock(wall_clock: Column) -> Column:
    """Convert a `TIMESTAMP_NTZ` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds(
        (wall_clock - expr(_WALL_CLOCK_EPOCH)).cast("decimal(19,6)")
    )


def weekday_name(timestamp: Column | str, time_zone: str) -> Column:
    """Return the weekday name, `Monday` to `Sunday`, in the given time zone."""
    return get(
        lit(WEEKDAYS), weekday(utc_date(from_utc_timestamp(timestamp, time_zone)))
    )


def two_hour_range(hour: Column) -> Column:
    """Return the two-hour bucket label for an `hour_of_day`: `0 - 2` to `22 - 24`."""
    return get(lit(TWO_HOUR_RANGES), (hour / 2).cast("int"))
