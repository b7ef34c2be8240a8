"""Wall-clock and UTC time expressions.

All timestamps are TIMESTAMP_NTZ.  Local times become UTC through an explicit
zone, never through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date used for a missing calendar date, as the timetable view does.
NULL_DATE = "1900-01-01 00:00:00"

# The time text H:mm or HH:mm after trimming spaces.
_HHMM = r"^([0-9]{1,2}):([0-9]{2})\z"

EPOCH = "1970-01-01 00:00:00"


def ts_lit(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd HH:mm:ss'."""
    return F.lit(text).cast("timestamp_ntz")


def time_of_day_minutes(text: Column | str) -> Column:
    """Minutes after midnight of an `H:mm`/`HH:mm` text; NULL text is 00:00.

    Text of any other shape, an hour above 23 or a minute above 59 gives NULL.
    """
    t = F.trim(_col(text))
    hh = F.regexp_extract(t, _HHMM, 1)
    mm = F.regexp_extract(t, _HHMM, 2)
    ok = t.rlike(_HHMM) & (hh.cast("int") <= 23) & (mm.cast("int") <= 59)
    return (
        F.when(_col(text).isNull(), F.lit(0))
        .when(ok, hh.cast("int") * 60 + mm.cast("int"))
    )


def is_valid_time_text(text: Column | str) -> Column:
    """True when non-NULL text is a well-formed H:mm or HH:mm time."""
    return _col(text).isNotNull() & time_of_day_minutes(text).isNotNull()


def start_from_minutes(map_date: Column | str, minutes: Column | str) -> Column:
    """Calendar date plus a parsed time of day (see time_of_day_minutes); a NULL date counts as 1900-01-01."""
    base = F.coalesce(_col(map_date), ts_lit(NULL_DATE))
    return F.timestamp_add("MINUTE", _col(minutes), base)


def add_minutes(ts: Column | str, minutes: Column | str | int) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else _col(minutes)
    return F.timestamp_add("MINUTE", m, _col(ts))


def local_to_utc(ts: Column | str, zone: str) -> Column:
    """Read a wall-clock time in `zone` as UTC.

    In the autumn repeated hour the earlier (summer) offset applies; a time in
    the spring gap moves forward by the gap.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def utc_to_local(ts: Column | str, zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def week_start(ts: Column | str) -> Column:
    """Date of the Monday on or before the date of ts."""
    return F.date_trunc("week", _col(ts)).cast("date")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from start to end."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def epoch_minutes(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 (monotone in ts)."""
    return F.timestamp_diff("MINUTE", ts_lit(EPOCH), _col(ts))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
