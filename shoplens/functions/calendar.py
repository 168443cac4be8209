"""UTC calendar fields of epoch-millisecond times.

Days and hours are computed with integer arithmetic on the epoch value, so they are
UTC whatever the session time zone is, and they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999: the range a
# timestamp can hold.  Outside it the calendar fields are null instead of failing.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def _in_range(ms: Column) -> Column:
    return ms.between(F.lit(MIN_MS), F.lit(MAX_MS))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP (an instant)."""
    return F.when(_in_range(ms), F.timestamp_millis(ms))


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    return F.when(_in_range(ms), F.date_from_unix_date(days))


def utc_hour_of_ms(ms: Column) -> Column:
    """Two-digit UTC hour "00"-"23" of an epoch-millisecond time."""
    hour = F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24))
    return F.when(_in_range(ms), F.lpad(hour.cast("string"), 2, "0"))


def utc_minute_text_of_ms(ms: Column) -> Column:
    """UTC minute of an epoch-millisecond time as ``yyyy-MM-dd HH:mm``."""
    minute = F.pmod(F.floor(ms / F.lit(MS_PER_MINUTE)), F.lit(60))
    return F.concat(
        utc_date_of_ms(ms).cast("string"), F.lit(" "), utc_hour_of_ms(ms), F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
    )
