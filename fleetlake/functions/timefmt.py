"""Time-zone-independent views of timestamps.

Event times are instants.  The row key, day folders and hour buckets are
all defined on their UTC wall-clock, whatever the session time zone is, so
these helpers convert to a UTC ``timestamp_ntz`` first.  When the session
already runs in UTC the conversion is a plain cast.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_wallclock(spark: SparkSession, ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``.

    Outside UTC it is counted from the epoch: local time would not tell apart
    the two passes through the hour that clocks repeat in autumn.
    """
    if (spark.conf.get("spark.sql.session.timeZone") or "UTC") in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return ts.cast("timestamp_ntz")
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    none = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, seconds)


def utc_text(spark: SparkSession, ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.fraction`` without trailing zeros
    when the fraction is not zero.  NULL stays NULL.

    Spark's cast of a timestamp to text already drops trailing zeros of the
    fraction (``05.560`` prints as ``05.56``; whole seconds print no dot).
    """
    return utc_wallclock(spark, ts).cast("string")


def utc_date(spark: SparkSession, ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(spark, ts))


def utc_hour(spark: SparkSession, ts: Column) -> Column:
    """The UTC hour of the day (0 to 23) of an instant."""
    return F.hour(utc_wallclock(spark, ts))


def parse_utc(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Parse UTC wall-clock text into an instant, NULL when it does not parse.

    An explicit ``+0000`` offset is appended so the result never depends on
    the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
