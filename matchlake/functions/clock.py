"""Convert epoch milliseconds to timestamps and calendar periods, ignoring the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.columns import ColumnOrName, as_column

# The time zone used for dates and hours in reports.
LOCAL_TIMEZONE = "America/Argentina/Buenos_Aires"

HOUR_MS = 3_600_000

# Timestamps are stored as 64-bit microseconds, so larger offsets from the epoch risk overflow.
_MAX_EPOCH_MS = 9 * 10**15
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_to_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, or null if out of range."""
    return _to_utc_ntz(_millis_to_timestamp(epoch_ms))


def local_time(epoch_ms: ColumnOrName, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in ``zone``, using historical offsets."""
    # from_utc_timestamp looks the zone up once per task, whereas convert_timezone does so per row.
    return _to_utc_ntz(F.from_utc_timestamp(_millis_to_timestamp(epoch_ms), zone))


def epoch_microseconds(utc_timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (as_column(utc_timestamp) - F.expr(_EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def parse_timestamp_ntz(text: str) -> Column:
    """Parse an ISO 8601 date or datetime string as a ``timestamp_ntz``."""
    return F.lit(text).cast("timestamp_ntz")


def month_of(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``, at a fraction of the cost of ``date_format``."""
    date = as_column(timestamp).cast("date")
    year = F.year(date).cast("string")
    padded_year = F.lpad(year, F.greatest(F.length(year), F.lit(4)), "0")
    return F.concat(
        padded_year, F.lit("-"), F.lpad(F.month(date).cast("string"), 2, "0")
    )


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    date = as_column(timestamp).cast("date")
    return F.date_sub(date, F.weekday(date))


def _millis_to_timestamp(epoch_ms: ColumnOrName) -> Column:
    epoch_ms = as_column(epoch_ms)
    return F.timestamp_millis(
        F.when(epoch_ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), epoch_ms)
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    # Avoid a cast, which would apply the session time zone.
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))
