"""Reading rules for the raw feed text.

Every feed value arrives as text.  These expressions turn it into typed values
without ever failing a row: anything unreadable becomes null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value", compared exactly (no trimming, case as written).
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# A decimal number: optional sign, digits, optional point and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS with an optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Surrounding white space removed from amounts before they are read.
_EDGE_SPACE = r"^\s+|\s+$"

DECIMAL_TYPE = "decimal(38,12)"


def is_missing(c: Column) -> Column:
    """True when the cell is null or exactly one of the missing markers."""
    return c.isNull() | c.isin(*MISSING_MARKERS)


def text(c: Column) -> Column:
    """Missing markers become null; any other text is kept verbatim."""
    return F.when(~is_missing(c), c)


def amount_double(c: Column) -> Column:
    """Amount text as a double; non-numbers, NaN and infinities become null."""
    s = F.regexp_replace(c, _EDGE_SPACE, "")
    d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def amount_decimal(c: Column) -> Column:
    """Amount text as an exact decimal (same acceptance rule as ``amount_double``)."""
    s = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(DECIMAL_TYPE))


def timestamp_ntz(c: Column) -> Column:
    """ISO date or date-time text as a timestamp without zone; anything else null.

    The pattern check comes first because Spark's own cast trims white space and
    accepts partial forms that the feed rules reject.
    """
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


# Parts of a date format, in the order of an ISO date-time.
_FORMAT_PARTS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def timestamp_in_format(c: Column, form: str) -> Column:
    """Text written wholly in ``form`` as a timestamp without zone; anything else null.

    ``form`` is "iso" or a pattern of yyyy, MM, dd and perhaps HH, mm, ss, such as
    dd/MM/yyyy; a part that it lacks after the day is 0.  Impossible dates are null.
    """
    if form == "iso":
        return timestamp_ntz(c)
    parts = re.split(r"(yyyy|MM|dd|HH|mm|ss)", form)
    used = parts[1::2]
    if not {"yyyy", "MM", "dd"} <= set(used) or len(set(used)) < len(used) or re.search("[A-Za-z]", "".join(parts[::2])):
        raise ValueError(f"{form!r} is not a date format: it needs yyyy, MM and dd once each, and may have HH, mm and ss")
    pattern = "^" + "".join(f"([0-9]{{{len(x)}}})" if x in _FORMAT_PARTS else re.escape(x) for x in parts) + r"\z"
    found = [F.regexp_extract(c, pattern, used.index(x) + 1) if x in used else F.lit("00") for x in _FORMAT_PARTS]
    day, time = F.concat_ws("-", *found[:3]), F.concat_ws(":", *found[3:])
    return F.when(c.rlike(pattern), F.concat_ws(" ", day, time).try_cast("timestamp_ntz"))


def timestamp_in_formats(c: Column, formats: Sequence[str]) -> Column:
    """What the first of ``formats`` that fits makes of the whole text."""
    return F.coalesce(*[timestamp_in_format(c, form) for form in formats])


def unreadable(raw: Column, typed: Column) -> Column:
    """True when a present (non-missing) cell could not be read."""
    return ~is_missing(raw) & typed.isNull()
