"""Expressions for TIMESTAMP_NTZ values in UTC, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with seconds, at most six fractional digits and an explicit offset.
ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def time_sql(dt: datetime) -> str:
    """Format a datetime as a TIMESTAMP_NTZ SQL literal in UTC. Naive values are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{dt.isoformat()}'"


def time_literal(dt: datetime) -> Column:
    """Build a timestamp literal. ``lit`` would read a naive datetime in the system time zone."""
    return F.expr(time_sql(dt))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", time_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def instant_in_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 instant to UTC, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN), instant_in_utc(text.try_cast("timestamp"))
    )


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the Unix epoch."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would use the session time zone."""
    return floor_time(timestamp, 3600)
