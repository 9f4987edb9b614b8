"""Epoch-millisecond conversions.

All of them use integer arithmetic on the epoch, never the session time zone, so a day or a text
is the UTC one whatever the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Epoch milliseconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z: the range of four-digit years.
FIRST_MS = -62_135_596_800_000
END_MS = 253_402_300_800_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_year_range(ms: Column) -> Column:
    return (ms >= F.lit(FIRST_MS)) & (ms < F.lit(END_MS))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds. Years outside 1..9999 give null."""
    ms = _col(ms).cast("long")
    return F.timestamp_millis(F.when(_in_year_range(ms), ms))


def truncate_to_second_ms(ms: Column | str) -> Column:
    """Drop the fraction of a second, toward zero (Java remainder keeps the dividend's sign)."""
    ms = _col(ms).cast("long")
    return ms - ms % F.lit(1000)


def epoch_ms_to_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp with the fraction of a second truncated toward zero.
    Years outside 1..9999 give null."""
    return epoch_ms_to_timestamp(truncate_to_second_ms(ms))


def unix_day(ms: Column | str) -> Column:
    """Days since 1970-01-01 of an epoch-millisecond instant (floor, so 23:59:59.999 stays that day)."""
    ms = _col(ms).cast("long")
    return F.floor(F.when(_in_year_range(ms), ms) / F.lit(MS_PER_DAY)).cast("int")


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond instant."""
    return F.date_from_unix_date(unix_day(ms))


def timestamp_to_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return epoch_ms_to_date(F.unix_millis(_col(ts)))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def epoch_ms_to_iso(ms: Column | str) -> Column:
    """UTC ISO-8601 text ending in ``+00:00``.

    ``YYYY-MM-DDTHH:MM:SS+00:00`` on a whole second, otherwise six fraction digits
    (the milliseconds followed by ``000``). Years outside 1..9999 give null.
    """
    ms = _col(ms).cast("long")
    day = unix_day(ms)
    tod = ms - day.cast("long") * F.lit(MS_PER_DAY)
    hh = F.floor(tod / 3_600_000)
    mi = F.floor(tod / 60_000) % 60
    ss = F.floor(tod / 1000) % 60
    frac = tod % 1000
    text = F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit("T"),
        _two(hh), F.lit(":"), _two(mi), F.lit(":"), _two(ss),
        F.when(frac == 0, F.lit("")).otherwise(
            F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"), F.lit("000"))
        ),
        F.lit("+00:00"),
    )
    return F.when(_in_year_range(ms), text)


def iso_date_part(iso: Column | str) -> Column:
    """Calendar day of an ISO text: everything before the first ``T``; null or empty gives null."""
    return F.substring_index(F.nullif(_col(iso), F.lit("")), "T", 1)


def date_text(d: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return _col(d).cast("date").cast("string")


def midnight(d) -> Column:
    """Midnight UTC of a date (a ``datetime.date``, ISO text or date column) as a timestamp."""
    day = F.lit(str(d)).cast("date") if not isinstance(d, Column) else d.cast("date")
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
