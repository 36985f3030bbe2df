"""Time conversions that do not depend on the session time zone.

Activity slots are epoch milliseconds. Wall-clock times are computed as
``TIMESTAMP_NTZ`` in an explicit zone, so window bounds and calendar dates
never shift with ``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC_NAMES = {"UTC", "Z", "GMT", "+00:00", "ETC/UTC"}


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def is_utc(tz: str) -> bool:
    return tz.upper() in _UTC_NAMES


def wall_clock(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of an epoch-millisecond instant, as TIMESTAMP_NTZ."""
    utc = F.timestamp_add("MILLISECOND", epoch_ms, _epoch_ntz())
    if is_utc(tz):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def instant(epoch_ms: Column) -> Column:
    """The instant of an epoch-millisecond value, as TIMESTAMP."""
    return F.timestamp_millis(epoch_ms)


def local_date(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of an epoch-millisecond instant."""
    return F.to_date(wall_clock(epoch_ms, tz))


def is_weekend(date_col: Column) -> Column:
    """True on Saturday and Sunday (``dayofweek`` numbers Sunday 1, Saturday 7)."""
    return F.dayofweek(date_col).isin(1, 7)


def epoch_ms(wall: Column, tz: str = "UTC") -> Column:
    """The epoch-millisecond instant of a wall-clock time (TIMESTAMP_NTZ) in ``tz``, to the second."""
    utc = wall if is_utc(tz) else F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)
    days = F.datediff(F.to_date(utc), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (days * 86400 + F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc)) * 1000
