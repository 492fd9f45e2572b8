"""Hourly calendar and the arithmetic keys that point into it.

The calendar numbers every hour from ``CALENDAR_START`` (key 1) up to but
excluding ``CALENDAR_END``. Because the numbering is a plain count of hours,
a timestamp's key is computed from the timestamp itself; the fact never joins
the 657,456-row calendar to find it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.datetime(1950, 1, 1)
CALENDAR_END = dt.datetime(2025, 1, 1)


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def hour_key(ts: Column | str, start: dt.datetime = CALENDAR_START,
             end: dt.datetime = CALENDAR_END) -> Column:
    """Calendar key of the hour containing ``ts``; NULL outside [start, end)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    c = c.cast("timestamp_ntz")
    key = (F.datediff(F.to_date(c), F.lit(start.date())).cast("long") * 24
           + F.hour(c).cast("long") - F.lit(start.hour) + 1)
    return F.when((c >= _ntz(start)) & (c < _ntz(end)), key).cast("long")


def day_key(d: Column | str, start: dt.datetime = CALENDAR_START,
            end: dt.datetime = CALENDAR_END) -> Column:
    """Calendar key of midnight of date ``d``; NULL outside the calendar."""
    c = F.col(d) if isinstance(d, str) else d
    return hour_key(c.cast("timestamp_ntz"), start, end)


def key_hour(key: Column | str, start: dt.datetime = CALENDAR_START) -> Column:
    """The hour a calendar key denotes (inverse of ``hour_key``)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.timestamp_add("HOUR", k - F.lit(1), _ntz(start))


def dim_date(spark: SparkSession, start: dt.datetime = CALENDAR_START,
             end: dt.datetime = CALENDAR_END) -> DataFrame:
    """One row per hour in [start, end), numbered from 1 in time order.

    Generated with ``spark.range`` so the rows are spread over many tasks;
    the key is the row offset plus one, so no global window is needed.
    """
    hours = int((end - start).total_seconds() // 3600)
    ts = key_hour(F.col("id") + 1, start)
    return spark.range(0, hours).select(
        (F.col("id") + 1).cast("long").alias("sk_date"),
        ts.alias("date_day"),
    ).select(
        "sk_date",
        "date_day",
        F.year("date_day").cast("long").alias("year"),
        F.month("date_day").cast("long").alias("month"),
        F.hour("date_day").cast("long").alias("hour"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
    )


def completed_years(birth: Column | str, at: Column | str) -> Column:
    """Whole years from a birth date to a moment: the age at that moment."""
    b = F.col(birth) if isinstance(birth, str) else birth
    a = F.col(at) if isinstance(at, str) else at
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age: Column | str, width: int = 10) -> Column:
    """Band such as '20-29' for an age; NULL for a NULL age."""
    a = F.col(age) if isinstance(age, str) else age
    low = (F.floor(a / width) * width).cast("long")
    return F.when(a.isNotNull(), F.concat(low.cast("string"), F.lit("-"),
                                          (low + width - 1).cast("string")))


def calendar_parts(key: Column | str, start: dt.datetime = CALENDAR_START,
                   end: dt.datetime = CALENDAR_END) -> dict[str, Column]:
    """Calendar attributes of a key, as a left join to the calendar gives them.

    A NULL key, or one outside the calendar, gives NULL attributes.
    """
    k = F.col(key) if isinstance(key, str) else key
    last = int((end - start).total_seconds() // 3600)
    ts = F.when((k >= 1) & (k <= last), key_hour(k, start))
    return {
        "date_day": ts,
        "year": F.year(ts).cast("long"),
        "month": F.month(ts).cast("long"),
        "hour": F.hour(ts).cast("long"),
        "day_name": F.date_format(ts, "EEEE"),
        "is_weekend": F.when(ts.isNotNull(), F.dayofweek(ts).isin(1, 7)),
    }
