"""UTC date and time helpers that do not depend on the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(timestamp_col: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains a timestamp, counted from the Unix epoch."""
    return F.expr(f"floor(unix_seconds({timestamp_col}) / {period_seconds})")


def utc_date(timestamp_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {DAY})))"
    )


def date_to_epoch_seconds(iso_date: str) -> int:
    """Convert a ``YYYY-MM-DD`` date to epoch seconds at midnight UTC."""
    return int(datetime.combine(date.fromisoformat(iso_date), time(), UTC).timestamp())


def timestamp_literal(iso_timestamp: str) -> Column:
    """Build a timestamp literal from an ISO 8601 string, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return F.lit(parsed.replace(tzinfo=parsed.tzinfo or UTC))


def is_before(timestamp_col: str, iso_date: str) -> Column:
    """Check whether a timestamp is before midnight UTC at the start of a ``YYYY-MM-DD`` date."""
    return F.expr(
        f"{timestamp_col} < timestamp_seconds({date_to_epoch_seconds(iso_date)})"
    )
