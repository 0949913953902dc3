"""Hashed row selectors for fault injection.

A row is selected by hashing its key, so the choice is deterministic, needs no
state, survives recomputation of lost tasks, and selects every copy of a key
together.  h(x) is the first 8 hex digits of MD5 of the UTF-8 text
``seed:x`` read as an unsigned 32-bit integer; a row is selected when
h / 2**32 < rate.  A null key is never selected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column, seed: int) -> Column:
    """h(x) as a bigint in [0, 2**32), null for a null key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def selected(key: Column, seed: int, rate: float) -> Column:
    """True for rows picked at the given rate; false (never null) otherwise."""
    # h / 2**32 < rate, compared as h < rate * 2**32 (exact: scaling by a power of two).
    return F.coalesce(key_hash(key, seed) < F.lit(float(rate) * 2.0**32), F.lit(False))


def key_mod(key: Column, seed: int, n: int) -> Column:
    """h(x) mod n, used to pick one of n variants for a selected row."""
    return F.pmod(key_hash(key, seed), F.lit(n))
