"""Readers and writers at the edges of the jobs."""

from orderlane.sources.export_csv import read_export_csv, write_export_csv
from orderlane.sources.messages import read_event_log, read_event_messages, write_event_log
from orderlane.sources.tables import read_export_tables, read_table, table_path, work_folder

__all__ = [
    "read_event_log",
    "read_event_messages",
    "read_export_csv",
    "read_export_tables",
    "read_table",
    "table_path",
    "work_folder",
    "write_event_log",
    "write_export_csv",
]
