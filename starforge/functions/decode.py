"""Decoding of coded values into their descriptive form."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

from starforge.functions.text import _col, code

NOT_AVAILABLE = "n/a"

# Code tables of the CRM and ERP extracts: normalised code -> description.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER_CODE = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
GENDER_TEXT = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode(c: Column | str, mapping: Mapping[str, str],
           default: Column | str | None = NOT_AVAILABLE) -> Column:
    """Map ``code(c)`` through ``mapping``; anything else (NULL included) gives ``default``."""
    normalised = code(c)
    expr = None
    for raw, label in mapping.items():
        cond = normalised == raw
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def decode_marital_status(c: Column | str) -> Column:
    """``S`` gives Single, ``M`` Married, anything else n/a."""
    return decode(c, MARITAL_STATUS)


def decode_gender_code(c: Column | str) -> Column:
    """CRM gender letter: ``F`` Female, ``M`` Male; spelled-out words give n/a."""
    return decode(c, GENDER_CODE)


def decode_product_line(c: Column | str) -> Column:
    """``M`` Mountain, ``R`` Road, ``S`` Other Sales, ``T`` Touring, else n/a."""
    return decode(c, PRODUCT_LINE)


def normalize_gender_text(c: Column | str) -> Column:
    """ERP gender: letter or whole word in any case gives Female/Male, else n/a."""
    return decode(c, GENDER_TEXT)


def normalize_country(c: Column | str) -> Column:
    """Country codes to names; blank or NULL gives n/a; other values pass through trimmed."""
    c = _col(c)
    return F.when(F.coalesce(code(c), F.lit("")) == "", F.lit(NOT_AVAILABLE)).otherwise(
        decode(c, COUNTRY, default=F.trim(c)))


def prefer_source(primary: Column | str, fallback: Column | str,
                  unknown: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is ``unknown`` or NULL; then the fallback; then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
