"""Time expressions that do not depend on the session time zone.

Zone-less timestamps (``timestamp_ntz``) are read as wall-clock values in UTC:
``unix_timestamp``, ``hour``, ``to_date`` and string casts on them ignore the
session zone, so bucket ids and labels are the same whatever zone a session
runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The epoch as a zone-less timestamp literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# English month abbreviations, January to December, as date patterns print them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

RENTAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a zone-less timestamp (fraction dropped)."""
    return F.unix_timestamp(_col(ts))


def nearest_bucket(ts: Column | str, seconds: int = 300) -> Column:
    """Bucket id: epoch seconds / ``seconds`` rounded to the nearest integer, halves up.

    A bucket spans half a width before its label to half a width after it.
    Sub-second fractions cannot move a value across a half-way point of whole
    seconds, so whole seconds suffice.  The id is a long, so it never wraps.
    """
    x = epoch_seconds(ts)
    return F.floor((x * 2 + F.lit(seconds)) / F.lit(2 * seconds)).cast("long")


def bucket_start(bucket: Column | str, seconds: int = 300) -> Column:
    """Zone-less timestamp ``bucket * seconds`` after the epoch."""
    return F.timestamp_add("SECOND", _col(bucket) * F.lit(seconds), epoch_ntz())


def bucket_label(bucket: Column | str, seconds: int = 300) -> Column:
    """Bucket id as text 'yyyy-MM-dd HH:mm:ss' of its label time.

    Rendered by a string cast, which is zone-free for zone-less timestamps;
    pattern formatting would move wall-clock times that fall in the session
    zone's daylight-saving gap.
    """
    return F.substring(bucket_start(bucket, seconds).cast("string"), 1, 19)


def parse_wallclock(text: Column | str, fmt: str = RENTAL_TIME_FORMAT) -> Column:
    """Parse text to a zone-less timestamp with the same wall-clock value.

    Unreadable or null text gives null, and so does text that is shorter or
    longer than the format (fewer fraction digits).  The validity test uses the tolerant
    parser; the value comes from the zone-less parser, so wall-clock times
    that a session zone skips (daylight-saving gaps) are not shifted.
    """
    t = _col(text)
    valid = F.try_to_timestamp(t, F.lit(fmt)).isNotNull() & (F.length(t) == len(fmt))
    return F.when(valid, F.to_timestamp_ntz(t, F.lit(fmt)))


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def strict_two_digit_date(text: Column | str, fmt: str = "dd-MMM-yy") -> Column:
    """Parse 'dd-MMM-yy' exactly as written: two day digits, capitalised month.

    A two-digit year yy means 20yy.  Any other shape, and days that do not exist,
    give null.
    """
    t = _col(text)
    shape = "^[0-9]{2}-(" + "|".join(MONTH_ABBREVIATIONS) + ")-[0-9]{2}$"
    return F.when(t.rlike(shape), F.try_to_date(t, fmt))


def pivot_year_date(text: Column | str, pivot: int = 20) -> Column:
    """Parse 'd-MMM-yy' or 'dd-MMM-yy', restoring the century from a pivot year.

    Two-digit years from ``pivot`` to 99 mean 19yy and 00 to ``pivot - 1`` mean
    20yy.  Other shapes, impossible days and null give null.
    """
    t = _col(text)
    shape = "^([0-9]{1,2})-(" + "|".join(MONTH_ABBREVIATIONS) + ")-([0-9]{2})$"
    day = F.regexp_extract(t, shape, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.regexp_extract(t, shape, 2))
    yy = F.regexp_extract(t, shape, 3).cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    iso = F.concat_ws("-", year.cast("string"), month.cast("string"), day)
    return F.when(t.rlike(shape), F.try_to_date(iso, "y-M-d"))
