"""Cleaning expressions for raw text columns.

The landing files mark a missing value with the two characters backslash and ``N``. Raw tables keep
the marker as text; staging turns it into NULL only in the columns that need it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-character missing-value marker used by the landing files: backslash, capital N.
MISSING_MARKER = "\\N"

YMD_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}$"
# What an integer and a decimal number look like.
WHOLE_TEXT = r"^\s*[+-]?\d+\s*\z"
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_marker(c: Column | str) -> Column:
    """NULL where the text is exactly the marker; no trimming, so `` \\N`` stays."""
    return F.nullif(_col(c), F.lit(MISSING_MARKER))


def nullif_zero(c: Column | str) -> Column:
    """NULL where a number is 0, for durations where zero means unknown."""
    return F.nullif(_col(c), F.lit(0))


def is_missing(c: Column | str) -> Column:
    """True when the raw value is NULL or the marker; never NULL itself."""
    return nullif_marker(c).isNull()


def listed(c: Column | str) -> Column:
    """True when a value is present: neither NULL nor the marker."""
    return nullif_marker(c).isNotNull()


def _strict(c: Column | str, type_name: str, pattern: str) -> Column:
    text = nullif_marker(c)
    value = F.when(text.rlike(pattern), text.try_cast(type_name))
    failure = F.raise_error(F.concat(F.lit(f"not a valid {type_name}: "), text))
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(failure.cast(type_name))


def strict_long(c: Column | str) -> Column:
    """Marker to NULL, then bigint; any other text that is not an integer fails the job.

    The check does not depend on the session's ANSI setting.
    """
    return _strict(c, "bigint", WHOLE_TEXT)


def strict_double(c: Column | str) -> Column:
    """Marker to NULL, then double; any other text that is not a decimal number fails the job.

    Type suffixes, hexadecimal notation, ``NaN`` and infinities are not decimal numbers.
    """
    return _strict(c, "double", DECIMAL_TEXT)


def parse_ymd_date(c: Column | str) -> Column:
    """Read ``year-month-day`` text as a date, leniently.

    A four-digit year and one- or two-digit month and day, separated by ``-``; surrounding spaces
    are ignored. The marker, impossible dates such as ``1985-02-30`` and any other text give NULL
    and never an error.
    """
    text = F.trim(nullif_marker(c))
    return F.when(text.rlike(YMD_TEXT), F.try_to_date(text, "yyyy-M-d"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, untrimmed; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
