"""Calendar expressions and gap-free date spines.

Timestamps are zone-less (``timestamp_ntz``), so every expression here works
on wall-clock values and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def month_label(c: str | Column) -> Column:
    """The month as ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def wall_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp's wall-clock time.

    Built from the day number and the time fields, so no session time zone
    (and no daylight-saving shift) enters the result.
    """
    c = _col(c)
    day = F.unix_date(c.cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (day * MICROS_PER_DAY + F.hour(c).cast("bigint") * MICROS_PER_HOUR
            + F.minute(c).cast("bigint") * 60_000_000
            + (seconds * 1_000_000).cast("bigint"))


# Session zones without daylight saving or offset changes.
STEADY_ZONES = {"UTC", "GMT", "Z", "Etc/UTC", "Etc/GMT", "+00:00", "-00:00", "UCT", "Universal",
                "Zulu"}


def _session_zone_is_steady() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.session.timeZone", "") in STEADY_ZONES


def delay_micros(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if end is earlier),
    measured on the wall clock of zone-less timestamps.

    Spark's ``timestamp_diff`` goes through the session time zone, which is
    exact only where that zone has no clock changes; it is used then (it is
    cheaper), and the zone-free field arithmetic otherwise. The zone is fixed
    when the plan is analysed, so the choice matches the plan's zone.
    """
    if _session_zone_is_steady():
        return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return wall_micros(end) - wall_micros(start)


def months_between_starts(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from month-start date ``start`` to ``end`` (zone-free)."""
    start, end = _col(start), _col(end)
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
