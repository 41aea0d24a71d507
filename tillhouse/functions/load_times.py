"""The warehouse load schedule: one daily load at 23:00, covering all rows ingested up to that cutoff.

Timestamps are timezone-naive local times in the load time zone, so nothing here depends on the
session or system time zone.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

LOAD_HOUR = 23
LOAD_ZONE = "America/New_York"


def timestamp_literal(local_time: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session time zone."""
    return lit(local_time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_local_time(instant: datetime, zone: str) -> Column:
    """Convert an instant to a local timestamp literal in the given time zone."""
    return timestamp_literal(instant.astimezone(ZoneInfo(zone)))


def scheduled_load_utc(day: date, zone: str) -> datetime:
    """Return the scheduled load time for the given day, in UTC."""
    return datetime.combine(day, time(LOAD_HOUR), ZoneInfo(zone)).astimezone(UTC)


def load_time(day: date | Column) -> Column:
    """Return the load timestamp for the given day."""
    return lit(day).cast("timestamp_ntz") + expr(f"INTERVAL {LOAD_HOUR} HOURS")


def next_load_time(last_load: datetime, today: date | None) -> datetime:
    """Return the next day's load time or, if not due by `today`, a supplemental one a second after `last_load`."""
    if today and last_load.date() >= today:
        return last_load + timedelta(seconds=1)
    return datetime.combine(last_load.date() + timedelta(days=1), time(LOAD_HOUR))


def first_load_day(ingested_at: Column) -> Column:
    """Return the date of the first load at or after `ingested_at`."""
    return (
        ingested_at + expr(f"INTERVAL {24 - LOAD_HOUR} HOURS - INTERVAL 1 MICROSECOND")
    ).cast("date")
