"""Wall-clock time helpers that never depend on the session time zone.

Detector readings carry their local time with the UTC offset written after
it, like ``2015-10-19 07:05:08-04``. Grouping uses the written wall clock, so
readings of one local minute stay together across a daylight-saving change;
delivery delays use the instant, the wall clock minus the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' followed by a sign and two digits of UTC offset.
MEASUREMENT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})([+-]\d{2})\z"


def _field(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def with_wall_clock(df: DataFrame, text_col: str = "measurement_start") -> DataFrame:
    """Parse the written local time of each row.

    Adds ``measured_local`` (timestamp_ntz, null when the text is not a real
    calendar date and 24-hour time in the expected layout),
    ``utc_offset_hours``, ``reading_date``, ``minute_of_day`` and
    ``local_epoch_seconds`` (the wall clock read as if it were UTC).

    The layout is checked once with a regular expression; the fields then sit
    at fixed positions and are cut out with ``substring``.
    """
    text = F.col(text_col)
    well_formed = F.coalesce(text.rlike(MEASUREMENT_PATTERN), F.lit(False))
    year, month, day = _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2)
    hour, minute, second = _field(text, 12, 2), _field(text, 15, 2), _field(text, 18, 2)
    offset = _field(text, 20, 3)
    valid_clock = (hour <= 23) & (minute <= 59) & (second <= 59)
    local = F.when(well_formed & valid_clock,
                   F.try_make_timestamp_ntz(year, month, day, hour, minute,
                                            second.cast("decimal(8,6)")))
    parsed = df.withColumn("measured_local", local)
    ok = F.col("measured_local").isNotNull()
    reading_date = F.to_date(F.col("measured_local"))
    wall = F.col("measured_local")
    return (
        parsed
        .withColumn("utc_offset_hours", F.when(ok, offset))
        .withColumn("reading_date", reading_date)
        .withColumn("minute_of_day", F.hour(wall) * 60 + F.minute(wall))
        .withColumn(
            "local_epoch_seconds",
            F.unix_date(F.col("reading_date")).cast("long") * 86400
            + F.hour(wall).cast("long") * 3600 + F.minute(wall) * 60 + F.second(wall))
    )


def measurement_instant_seconds(local_epoch: Column, offset_hours: Column) -> Column:
    """Epoch seconds of the measured instant: the wall clock minus its offset."""
    return local_epoch - offset_hours.cast("long") * 3600


def epoch_seconds_of_date(d: Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to midnight UTC of a date."""
    return F.unix_date(d).cast("long") * 86400
