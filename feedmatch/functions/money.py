"""Arithmetic on amounts and dates used by the matching rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(c: Column, money: str = "double") -> Column:
    """Round an amount to cents, halves to even.

    For doubles this scales by 100 and rounds the binary value, so 1.015
    (stored as 1.01499...) gives 1.01.  For decimals it rounds the exact value.
    """
    if money == "decimal":
        return F.bround(c, 2)
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def day_gap(a: Column, b: Column) -> Column:
    """Whole elapsed days between two timestamps, truncated, never negative.

    71 hours give 2 and 72 hours give 3, in either direction.
    """
    return F.abs(signed_day_lag(a, b))


def signed_day_lag(start: Column, end: Column) -> Column:
    """Whole days from start to end, truncated toward zero, with sign.

    The difference of two timestamps without zone is an interval, so the session's
    time zone and its clock changes play no part.
    """
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 for a timestamp without zone, in any session time zone."""
    since = ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    part = lambda name, micros: F.extract(F.lit(name), since) * F.lit(micros).cast("long")
    return (part("DAY", 86_400_000_000) + part("HOUR", 3_600_000_000) + part("MINUTE", 60_000_000) + part("SECOND", 1_000_000)).cast("bigint")


def band_bucket(ts: Column, window_days: int) -> Column:
    """Bucket of window+1 calendar days.

    Two timestamps whose whole-day gap is at most ``window_days`` lie less than
    window+1 days apart, so their buckets differ by at most one.
    """
    return F.floor(F.unix_date(ts.cast("date")) / F.lit(window_days + 1)).cast("bigint")


def within_tolerance(a: Column, b: Column, tolerance, money: str = "double") -> Column:
    """|a - b| <= tolerance, in doubles or exact decimals."""
    if money == "decimal":
        return F.abs(a - b) <= F.lit(str(tolerance)).cast("decimal(30,12)")
    return F.abs(a - b) <= F.lit(float(tolerance))


def rate_pct(n: Column, d: Column) -> Column:
    """100 * n / max(1, d), rounded to two decimals (0 when d is 0)."""
    return F.round(F.lit(100.0) * n / F.greatest(F.lit(1), d), 2)
