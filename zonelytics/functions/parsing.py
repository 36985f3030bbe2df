"""Strict parsers for the text fields of the readings feed.

Readings carry their time and value as text. These parsers accept only the
exact layouts the feed documents and return NULL for anything else, so a bad
row never aborts a job under ANSI mode and never parses to a wrong value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also accept a final line break.
# Layouts of ``time_instant``: hourly sensors and daily sensors.
HOURLY_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"
DAILY_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
# Legend names of the two layouts.
HOURLY_FORMAT = "YYYY/MM/DD HH24:MI"
DAILY_FORMAT = "YYYY/MM/DD"

WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _date_part(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy/MM/dd")


def parse_hourly_time(text: Column) -> Column:
    """'yyyy/MM/dd HH:mm' with hour 00-23 and minute 00-59 to TIMESTAMP_NTZ, else NULL."""
    hour = F.substring(text, 12, 2).cast("int")
    minute = F.substring(text, 15, 2).cast("int")
    ok = text.rlike(HOURLY_PATTERN) & (hour <= 23) & (minute <= 59)
    ts = F.timestamp_add(
        "MINUTE", hour * 60 + minute, _date_part(text).cast("timestamp_ntz")
    )
    return F.when(ok, ts)


def parse_daily_time(text: Column) -> Column:
    """'yyyy/MM/dd' to midnight TIMESTAMP_NTZ, else NULL."""
    return F.when(text.rlike(DAILY_PATTERN), _date_part(text).cast("timestamp_ntz"))


def parse_any_time(text: Column) -> Column:
    """Hourly layout first, else the daily layout read as midnight."""
    return F.coalesce(parse_hourly_time(text), parse_daily_time(text))


def parse_time_by_format(text: Column, time_format: Column) -> Column:
    """Parse with the sensor's own layout; an unknown sensor (NULL format) is hourly."""
    return (
        F.when(time_format == F.lit(DAILY_FORMAT), parse_daily_time(text))
        .when(
            time_format.isNull() | (time_format == F.lit(HOURLY_FORMAT)),
            parse_hourly_time(text),
        )
    )


def parse_whole_number(text: Column) -> Column:
    """An optional '-' followed by digits, as BIGINT; anything else is NULL."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_decimal_number(text: Column) -> Column:
    """A decimal number with optional '-' and fraction after trimming, as DOUBLE."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))
