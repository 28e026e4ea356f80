"""UTC time expressions that are independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# 9999-12-31 23:59:59 UTC, the last second that a timestamp column can hold.
MAX_EPOCH_SECOND = 253402300799
MICROS_PER_SECOND = 1_000_000

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - _EPOCH) // _MICROSECOND))


def truncate_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC second, minute, hour or day."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period // _MICROSECOND)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, in microseconds."""
    return unix_micros(end) - unix_micros(start)


def is_epoch_second(seconds: Column) -> Column:
    """Return whether ``seconds`` since the epoch is within the supported timestamp range."""
    return seconds.between(0, MAX_EPOCH_SECOND)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_date(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd``."""
    return substring_index(format_timestamp(timestamp), " ", 1)


def format_hour_minute(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``HH:mm``."""
    return substring(format_timestamp(timestamp), -8, 5)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO-8601 without a zone, with six fractional digits if nonzero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(replace(format_timestamp(timestamp), lit(" "), lit("T")), fraction)
