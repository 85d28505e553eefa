"""Duration and instant expressions.

Durations travel as interchange text of the form `D days HH:MM:SS[.ffffff]`
(day count first, then a clock; a negative value has a negative day count and
a non-negative clock, e.g. -1.5 s is `-1 days +23:59:58.500000`).  Inside
Spark they are `interval day to second` columns with a `*_Seconds` double
beside them.  Everything is computed on whole microseconds so parse and format
round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Interchange duration text: day count, optional '+', clock, optional fraction of up to six digits.
DURATION_TEXT_PATTERN = r"^\s*(-?\d{1,8}) days \+?(\d{1,2}):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_text_micros(text: Column | str) -> Column:
    """Whole microseconds of a duration text; null when null, empty or malformed.

    One regular-expression match validates the text; the parts are then cut
    out with plain string splits.
    """
    t = F.trim(_col(text))
    days = F.substring_index(t, " days ", 1)
    clock = F.ltrim(F.substring_index(t, " days ", -1), F.lit("+"))
    hms = F.split(clock, ":")
    sec = hms.getItem(2)
    whole = F.substring_index(sec, ".", 1)
    frac = F.when(sec.contains("."), F.substring_index(sec, ".", -1)).otherwise(F.lit(""))
    micros = (
        days.try_cast("long") * F.lit(MICROS_PER_DAY)
        + hms.getItem(0).try_cast("long") * F.lit(3_600 * MICROS_PER_SECOND)
        + hms.getItem(1).try_cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + whole.try_cast("long") * F.lit(MICROS_PER_SECOND)
        + F.rpad(frac, 6, "0").try_cast("long")
    )
    return F.when(t.rlike(DURATION_TEXT_PATTERN), micros)


def micros_to_seconds(micros: Column | str) -> Column:
    return _col(micros).cast("double") / F.lit(float(MICROS_PER_SECOND))


def micros_to_interval(micros: Column | str) -> Column:
    """Exact interval from whole microseconds (null stays null)."""
    secs = (_col(micros).cast("decimal(38,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def duration_text_seconds(text: Column | str) -> Column:
    """Seconds (double) of a duration text."""
    return micros_to_seconds(duration_text_micros(text))


def duration_text_interval(text: Column | str) -> Column:
    """Interval of a duration text."""
    return micros_to_interval(duration_text_micros(text))


def seconds_to_micros(seconds: Column | str) -> Column:
    """Seconds rounded half away from zero to whole microseconds."""
    return F.round(_col(seconds).cast("decimal(38,9)") * F.lit(MICROS_PER_SECOND), 0).cast("long")


def seconds_to_interval(seconds: Column | str) -> Column:
    """Interval holding a number of seconds (rounded to microseconds)."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(seconds).cast("decimal(18,6)"))


def interval_seconds(interval: Column | str) -> Column:
    """Seconds of an `interval day to second` as a double."""
    return micros_to_seconds(interval_micros(interval))


def interval_micros(interval: Column | str) -> Column:
    """Whole microseconds of an `interval day to second`."""
    secs = _col(interval).cast("interval second").cast("decimal(38,6)")
    return (secs * F.lit(MICROS_PER_SECOND)).cast("long")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_duration_micros(micros: Column | str) -> Column:
    """Interchange text of whole microseconds (floor days, non-negative clock)."""
    m = _col(micros)
    rem = F.pmod(m, F.lit(MICROS_PER_DAY))
    days = ((m - rem) / F.lit(MICROS_PER_DAY)).cast("long")
    hh = (rem / F.lit(3_600 * MICROS_PER_SECOND)).cast("long")
    mm = F.pmod((rem / F.lit(60 * MICROS_PER_SECOND)).cast("long"), F.lit(60))
    ss = F.pmod((rem / F.lit(MICROS_PER_SECOND)).cast("long"), F.lit(60))
    us = F.pmod(m, F.lit(MICROS_PER_SECOND))
    frac = F.when(us != 0, F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0"))).otherwise(F.lit(""))
    sign = F.when(m < 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(m.isNotNull(), F.concat(days.cast("string"), F.lit(" days "), sign, _two(hh), F.lit(":"),
                                          _two(mm), F.lit(":"), _two(ss), frac))


def format_duration_seconds(seconds: Column | str) -> Column:
    """Interchange text of a number of seconds."""
    return format_duration_micros(seconds_to_micros(seconds))


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text (with offset) to a UTC timestamp; null for empty or junk text."""
    return F.try_to_timestamp(_col(text))


def elapsed_micros(ts: Column | str, start: Column | str) -> Column:
    """Microseconds from `start` to `ts`; negative before the start."""
    return F.unix_micros(_col(ts)) - F.unix_micros(_col(start))
