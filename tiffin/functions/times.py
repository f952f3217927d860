"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and shift timestamps that fall in
a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PRECISE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
FRACTION_PATTERN = r"(?:\.\d{1,6})?"

# Sentinel end timestamp for an open-ended validity period.
OPEN_END_TS = datetime(2099, 12, 31)


def timestamp_ntz_lit(value: date | None) -> Column:
    """Create a `timestamp_ntz` literal. A date without a time is treated as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a timestamp, returning null unless it is valid and matches `TIME_FORMAT` exactly."""
    return F.regexp_extract(text, rf"\A{TIME_PATTERN}\z", 0).try_cast("timestamp_ntz")


def truncate_to_seconds(ts: Column) -> Column:
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts) % 1)


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """Round `ts` down to a multiple of `minutes` since midnight."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def time_of_day(ts: Column) -> Column:
    """Format `ts` as 24-hour `HH:mm:ss`."""
    return F.substring(F.substring_index(ts.cast("string"), " ", -1), 1, 8)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    return seconds_between(timestamp_ntz_lit(date(1970, 1, 1)), ts)
