"""Derivation of keys from the CRM product key ``XX-YY-<product number>``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from starforge.functions.text import _col


def derive_category_id(c: Column | str) -> Column:
    """First five characters with ``-`` turned into ``_`` (``AA-BB-X`` gives ``AA_BB``)."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def derive_product_number(c: Column | str) -> Column:
    """The key from character 7 on; ``''`` when the key is shorter."""
    return F.substr(_col(c), F.lit(7))
