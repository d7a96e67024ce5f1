"""Text normalisation.

Two normal forms are used throughout the warehouse:

* ``code(c)``  for matching coded values: spaces trimmed on both sides, upper case.
* ``key(c)``   for joining, grouping and ordering business keys: upper case,
  trailing spaces removed.  This mirrors a case-insensitive, trailing-blank
  insensitive comparison without changing the stored values.

Spark's ``trim``/``rtrim`` remove only U+0020, so tabs and other white space
survive, as the cleansing rules require.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only); NULL stays NULL."""
    return F.trim(_col(c))


def code(c: Column | str) -> Column:
    """Normal form of a coded value: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def key(c: Column | str) -> Column:
    """Normal form of a business key: upper-cased without trailing spaces."""
    return F.upper(F.rtrim(_col(c)))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case; other values unchanged."""
    c = _col(c)
    return F.when(F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
                  F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def untrimmed(c: Column | str) -> Column:
    """True when a non-NULL value has leading or trailing spaces."""
    c = _col(c)
    return c.isNotNull() & (c != F.trim(c))
