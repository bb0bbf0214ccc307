"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``timestamp_diff``, ``date_format`` and ``date_trunc`` convert through the session time zone and give
incorrect results around daylight-saving transitions. These functions are time zone independent.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    expr,
    hour,
    last_day,
    lit,
    make_dt_interval,
    minute,
    month,
    rpad,
    split_part,
    substring_index,
    trunc,
    weekday,
    when,
    year,
)

from tillwatch.functions.numbers import as_column

_EPOCH = date(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` with a space or T separator; null for anything else."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS.ffffff``, always with six fractional digits."""
    text = as_column(timestamp).cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)


def shift_days(timestamp: Column | str, days: Column) -> Column:
    """Shift a timestamp by whole days, preserving the time of day."""
    return as_column(timestamp) + make_dt_interval(days)


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Count the whole periods between two timestamps."""
    return call_function(
        "div", as_column(end) - as_column(start), interval_literal(period)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return periods_between(start, end, _MICROSECOND) / 1e6


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return periods_between(start, end, _MICROSECOND) / 60e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    return periods_between(start, end, _MICROSECOND) / 3600e6


def epoch_micros(timestamp: Column | str) -> Column:
    return periods_between(timestamp_literal(_EPOCH), timestamp, _MICROSECOND)


def from_epoch_micros(micros: Column | str) -> Column:
    return timestamp_literal(_EPOCH) + interval_literal(_MICROSECOND) * as_column(
        micros
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return periods_between(timestamp_literal(date.min), timestamp, width)


def calendar_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    return trunc(calendar_date(timestamp), "month")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def is_weekend(timestamp: Column | str) -> Column:
    return iso_weekday(timestamp) >= 6


def is_night(timestamp: Column | str) -> Column:
    return hour(timestamp) < 6


def is_payday(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on a payday: the 15th or the last day of the month."""
    day = calendar_date(timestamp)
    return (dayofmonth(day) == 15) | (day == last_day(day))


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the calendar attributes of the time dimension, keyed by column name."""
    return {
        "anio": year(timestamp),
        "mes": month(timestamp),
        "dia": dayofmonth(timestamp),
        "hora": hour(timestamp),
        "minuto": minute(timestamp),
        "dia_semana": iso_weekday(timestamp),
        "es_fin_de_semana": is_weekend(timestamp),
    }
