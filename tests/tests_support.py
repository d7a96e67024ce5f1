"""Copies of test tables that a test may change."""

from __future__ import annotations

import os
import shutil
from pathlib import Path


def copy_tables(target: Path, tables: list[str]) -> str:
    """Copy tables of the smallest scale into the new folder ``target``."""
    target.mkdir()
    for table in tables:
        shutil.copyfile(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table}.parquet"), target / f"{table}.parquet")
    return str(target)
