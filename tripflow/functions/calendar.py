"""Zone-less time parsing and calendar features."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hours of day counted as rush hours: morning 7-9 and evening 17-19.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
FEED_HOUR_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ntz(text, pattern: str = TRIP_TIME_PATTERN) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` as zone-less time.

    Text of another layout and impossible dates (such as June 31) give null.
    The cast never consults the session time zone.
    """
    text = _col(text)
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_feed_hour(text) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` feed times as zone-less hours."""
    text = _col(text)
    return F.when(text.rlike(FEED_HOUR_PATTERN),
                  F.concat(F.regexp_replace(text, "T", " "), F.lit(":00")).try_cast("timestamp_ntz"))


def ntz_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, by calendar arithmetic.

    Casting a zone-less value to a zoned timestamp would consult the session
    time zone and shift differences across daylight-saving changes; days,
    hours, minutes and fractional seconds are taken from the wall clock
    instead, so the result never depends on the session.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + (seconds * 1_000_000).cast("long")


def floor_hour(ts) -> Column:
    """Zone-less start of the hour of a zone-less timestamp."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def calendar_features(df: DataFrame, ts: str = "datetime", with_day: bool = True) -> DataFrame:
    """hour, weekday (Monday 0), month, optional day, weekend and rush-hour flags."""
    t = F.col(ts)
    out = df.withColumn("hour", F.hour(t)).withColumn("weekday", F.weekday(t)).withColumn("month", F.month(t))
    if with_day:
        out = out.withColumn("day", F.dayofmonth(t))
    return (out.withColumn("is_weekend", (F.col("weekday") >= 5).cast("int"))
               .withColumn("is_rush_hour", F.col("hour").isin(*RUSH_HOURS).cast("int")))


def cyclic_features(df: DataFrame) -> DataFrame:
    """Sine and cosine of the hour over 24 and of the weekday over 7."""
    h = F.col("hour").cast("double")
    w = F.col("weekday").cast("double")
    return (df.withColumn("hour_sin", F.sin(F.lit(2 * math.pi) * h / 24))
              .withColumn("hour_cos", F.cos(F.lit(2 * math.pi) * h / 24))
              .withColumn("weekday_sin", F.sin(F.lit(2 * math.pi) * w / 7))
              .withColumn("weekday_cos", F.cos(F.lit(2 * math.pi) * w / 7)))
