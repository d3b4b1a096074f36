"""Readers and writers: marketplace tables, collected responses, saved tables, views and CSV exports."""

from marketlens.sources.tables import read_table, read_tables, table_path
from marketlens.sources.sinks import create_table, export_csv, publish_view, replace_table, save_table

__all__ = [
    "create_table",
    "export_csv",
    "publish_view",
    "read_table",
    "read_tables",
    "replace_table",
    "save_table",
    "table_path",
]
