"""Time buckets on epoch-millisecond columns, all in UTC.

Fixed widths are aligned to the epoch and floor (a time before 1970 goes to
the earlier bucket); calendar units go through dates, so no result depends on
the session time zone.  Buckets are half-open: a time on a boundary starts the
next bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

#: Fixed bucket widths in milliseconds, by granularity name.
FIXED_WIDTH_MS = {
    "SECOND": 1_000,
    "MINUTE": 60_000,
    "FIVE_MINUTE": 300_000,
    "TEN_MINUTE": 600_000,
    "FIFTEEN_MINUTE": 900_000,
    "THIRTY_MINUTE": 1_800_000,
    "HOUR": 3_600_000,
    "SIX_HOUR": 21_600_000,
    "DAY": DAY_MS,
}

#: Calendar granularities and the unit ``trunc`` takes for each.
CALENDAR_UNITS = {"WEEK": "week", "MONTH": "month", "QUARTER": "quarter", "YEAR": "year"}

#: Index granularities a cube definition may name.
INDEX_GRANULARITIES = ("SECOND", "MINUTE", "FIFTEEN_MINUTE", "THIRTY_MINUTE", "HOUR", "DAY")

#: The single bucket of granularity ALL starts at the first instant of year 1.
ALL_START_MS = -62_135_596_800_000


def _ms(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def floor_ms(ts: Column | str, width_ms: int) -> Column:
    """``ts`` floored to a multiple of ``width_ms`` (epoch aligned)."""
    t = _ms(ts)
    return t - F.pmod(t, F.lit(width_ms).cast("long"))


def epoch_day(ts: Column | str) -> Column:
    """Whole UTC days since the epoch (floor), as INT."""
    return (floor_ms(ts, DAY_MS) / F.lit(DAY_MS)).cast("long").cast("int")


def day_ms(ts: Column | str) -> Column:
    """Start of the UTC day of ``ts`` in epoch ms."""
    return floor_ms(ts, DAY_MS)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an epoch-ms column (floor, also before 1970)."""
    return F.date_from_unix_date(epoch_day(ts))


def date_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return utc_date(F.unix_millis(_ms(ts)))


def floor_granularity_ms(ts: Column | str, granularity: str) -> Column:
    """``ts`` floored to a granularity, in epoch ms."""
    g = granularity.upper()
    t = _ms(ts)
    if g in FIXED_WIDTH_MS:
        return floor_ms(t, FIXED_WIDTH_MS[g])
    if g in CALENDAR_UNITS:
        start = F.trunc(utc_date(t), CALENDAR_UNITS[g])
        return F.unix_date(start).cast("long") * F.lit(DAY_MS)
    if g == "NONE":
        return t
    if g == "ALL":
        return F.when(t.isNotNull(), F.lit(ALL_START_MS))
    raise ValueError(f"unknown granularity {granularity!r}")


def bucket(ts: Column | str, granularity: str) -> Column:
    """``ts`` floored to a granularity, as TIMESTAMP."""
    return F.timestamp_millis(floor_granularity_ms(ts, granularity))


def width_ms(granularity: str) -> int | None:
    """Width of a fixed granularity, None for calendar units."""
    return FIXED_WIDTH_MS.get(granularity.upper())


def parse_period_ms(period: str | None, default: str = "PT10M") -> int:
    """Length of an ISO-8601 period such as ``PT10M`` or ``P1D`` in ms.

    Empty or absent means ``default``.  Years and months are not fixed lengths
    and are refused.
    """
    import re

    text = (period or "").strip() or default
    m = re.fullmatch(
        r"P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?", text.upper()
    )
    if not m or text.upper() in ("P", "PT"):
        raise ValueError(f"unsupported period {period!r}")
    weeks, days, hours, minutes, seconds = m.groups()
    total = (
        int(weeks or 0) * 7 * DAY_MS
        + int(days or 0) * DAY_MS
        + int(hours or 0) * 3_600_000
        + int(minutes or 0) * 60_000
        + round(float(seconds or 0) * 1000)
    )
    return total
