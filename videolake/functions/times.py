"""Column expressions for publish and fetch timestamps. All timestamps are UTC values stored as `timestamp_ntz`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    replace,
    split,
    to_date,
    trunc,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Validate the format first, since Spark's cast also accepts partial dates, time-only values and zone offsets.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}(\.\d+)?"
_STAGED_TIME = rf"\A\s*{_DATE}( {_TIME})?\s*\z"
_SERVICE_TIME = rf"\A{_DATE}T{_TIME}Z\z"


def clean_iso_text(text: Column) -> Column:
    """Replace every `T` with a space and remove every `Z`."""
    return replace(replace(text, lit("T"), lit(" ")), lit("Z"))


def split_date_time(text: Column) -> tuple[Column, Column]:
    """Return the first two space-separated parts of the cleaned text without validation. Missing parts are null."""
    parts = split(clean_iso_text(text), " ")
    return get(parts, 0), get(parts, 1)


def staged_time(text: Column) -> Column:
    """Parse a staged publish date with an optional time. Return null for malformed or out-of-range values."""
    cleaned = clean_iso_text(text)
    return when(cleaned.rlike(_STAGED_TIME), cleaned.try_cast("timestamp_ntz"))


def service_time(text: Column) -> Column:
    """Read a time as the service sends it (`2023-05-01T13:45:10Z`, fraction allowed), else null."""
    return when(text.rlike(_SERVICE_TIME), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from `start` to `end`, using 86,400 seconds per day."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return floor(seconds_between(timestamp_ntz_literal("1970-01-01"), time)).cast(
        "bigint"
    )


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (
        seconds_between(timestamp_ntz_literal("1970-01-01"), time) * 1_000_000
    ).cast("bigint")


def timestamp_ntz_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(text).cast("timestamp_ntz")


def without_fraction(time: Column) -> Column:
    """Truncate a timestamp to the second."""
    return timestamp_ntz_literal("1970-01-01") + make_dt_interval(
        secs=epoch_seconds(time)
    )


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which depends on the session time zone."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def week_start(time: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(to_date(time), "week")
