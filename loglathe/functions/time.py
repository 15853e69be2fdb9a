"""Time parsing without dependence on the session time zone.

Wall times are built field by field with ``try_make_timestamp_ntz``, so a text
that is not a real time (day 32, hour 25, ISO text where compact text is
expected) gives null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The UTC epoch as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _part(col: Column, start: int, length: int) -> Column:
    return F.substring(col, start, length).try_cast("int")


def compact_time(col: Column) -> Column:
    """``yyyyMMddHHmmss`` text to a wall time; null unless exactly 14 digits of a real time."""
    t = F.try_make_timestamp_ntz(_part(col, 1, 4), _part(col, 5, 2), _part(col, 7, 2),
                                 _part(col, 9, 2), _part(col, 11, 2), _part(col, 13, 2))
    return F.when(col.rlike(r"\A[0-9]{14}\z"), t)


def iso_millis_time(col: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` text to a wall time; null for any other form."""
    secs = F.concat(F.substring(col, 18, 2), F.lit("."), F.substring(col, 21, 3)).try_cast("decimal(16,6)")
    t = F.try_make_timestamp_ntz(_part(col, 1, 4), _part(col, 6, 2), _part(col, 9, 2),
                                 _part(col, 12, 2), _part(col, 15, 2), secs)
    return F.when(col.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"), t)


def epoch_to_wall(seconds: Column) -> Column:
    """Epoch seconds to the UTC wall time, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def wall_to_epoch(ts: Column) -> Column:
    """A UTC wall time to epoch seconds."""
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def hour_text(time: Column) -> Column:
    """The two-digit hour of a wall time, whatever the session time zone."""
    return F.substring(time.cast("string"), 12, 2)


def iso_text(time: Column) -> Column:
    """A wall time as ``yyyy-MM-ddTHH:mm:ss.SSS``, whatever the session time zone."""
    text = time.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 3), 3, "0"))
