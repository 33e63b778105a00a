"""UTC date and time arithmetic. Uses epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are treated as UTC, and ``None`` returns the current time."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def floor_time(timestamp_col: Column | str, seconds: int) -> Column:
    """Round ``timestamp_col`` down to the start of its epoch-aligned interval of length ``seconds``."""
    if seconds <= 0:
        raise ValueError(f"A period must last at least one second, not {seconds}.")
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(timestamp_col: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp_col) + seconds * MICROS_PER_SECOND
    )


def utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / DAY).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    return F.expr(f"pmod(unix_seconds({timestamp_col}), {DAY}) DIV {HOUR}")


def utc_minute(timestamp_col: str) -> Column:
    return F.expr(f"pmod(unix_seconds({timestamp_col}), {HOUR}) DIV {MINUTE}")
