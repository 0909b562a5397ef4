"""Time parsing and calendar features, computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed time text: four-digit year, then one- or two-digit month, day, hour and minute.
FEED_TIME_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$"


def parse_feed_time(text: Column) -> Column:
    """``yyyy/M/d H:m`` text (one- or two-digit parts) as a UTC timestamp; any other text,
    or an impossible date or hour, gives null.

    The text is read with an explicit +0000 offset, so the result is the same instant
    whatever the session time zone. The pattern bounds the number of digits, the formatter the values.
    """
    stamp = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy/M/d H:m Z"))
    return F.when(text.rlike(FEED_TIME_PATTERN), stamp)


def parse_iso_time(text: Column) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm[:ss]`` text as a UTC timestamp, null otherwise."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?$"
    part = [F.regexp_extract(text, pattern, i) for i in range(1, 7)]
    secs = F.when(part[5] == "", F.lit(0)).otherwise(part[5].cast("int"))
    stamp = F.try_make_timestamp(*[p.cast("int") for p in part[:5]], secs, F.lit("UTC"))
    return F.when(text.rlike(pattern), stamp)


def parse_any_time(text: Column) -> Column:
    """Mixed-format time: the feed form first, then ISO; unreadable text gives null."""
    return F.coalesce(parse_feed_time(text), parse_iso_time(text))


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6 (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def time_feature_columns(ts: Column) -> dict[str, Column]:
    """hour, day_of_week, day_of_month, is_weekend, is_night; a null time reads as hour 0,
    weekday 0, day 1, so it counts as night and not as weekend."""
    hour = F.coalesce(utc_hour(ts), F.lit(0))
    dow = F.coalesce(utc_weekday(ts), F.lit(0))
    dom = F.coalesce(F.dayofmonth(utc_day(ts)), F.lit(1))
    return {
        "hour": hour,
        "day_of_week": dow,
        "day_of_month": dom,
        "is_weekend": (dow >= 5).cast("int"),
        "is_night": ((hour < 6) | (hour >= 22)).cast("int"),
    }


def minutes_between(earlier: Column, later: Column) -> Column:
    """Minutes from ``earlier`` to ``later``; null on either side or a negative gap gives 0."""
    gap = (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
    return F.when(gap.isNull() | (gap < 0), F.lit(0.0)).otherwise(gap)
