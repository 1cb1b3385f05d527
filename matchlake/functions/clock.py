"""Date and time helpers for UTC values stored as TIMESTAMP_NTZ.

`date_format`, `date_trunc` and `to_timestamp` convert through the session time zone and shift timestamps
that fall in its DST gap. These helpers avoid that conversion, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of all `_pl` columns.
LOCAL_ZONE = "Europe/Warsaw"


def to_local_time(utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`, accounting for DST."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date of a UTC timestamp in `zone`."""
    return to_local_time(utc, zone).cast("date")


def format_hour_minute(timestamp: Column) -> Column:
    """Format a timestamp as 24-hour `HH:mm`."""
    hour, minute = (
        F.lpad(extract(timestamp).cast("string"), 2, "0")
        for extract in (F.hour, F.minute)
    )
    return F.concat(hour, F.lit(":"), minute)


def hours(num_hours: int | Column) -> Column:
    """Return an interval of `num_hours` hours."""
    return F.make_dt_interval(hours=F.lit(num_hours))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + hours(F.hour(timestamp))


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return F.trunc(timestamp.cast("date"), "month")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(19,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def compact_time(text: Column) -> Column:
    """Parse `yyyyMMdd_HHmmss` with optional `_SSSSSS` microseconds, returning null for invalid input."""
    pattern = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)(?:_(\d{6}))?$"
    iso = F.regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6.$7")
    return F.when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def to_utc_time(instant: Column) -> Column:
    """Convert a timezone-aware timestamp, such as `current_timestamp()`, to TIMESTAMP_NTZ in UTC."""
    seconds = (F.unix_micros(instant).cast("decimal(19,0)") / 1_000_000).cast(
        "decimal(18,6)"
    )
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
