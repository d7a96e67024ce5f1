"""Readers and writers: bronze tables, raw CSV deliveries and the table store."""

from starforge.sources.bronze import read_bronze, read_table
from starforge.sources.store import TableStore, table_scan
from starforge.sources.files import read_delivery_files

__all__ = ["read_bronze", "read_table",
           "TableStore", "table_scan", "read_delivery_files"]
