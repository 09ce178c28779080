"""Readers and sinks: Parquet and CSV tables with declared schemas, text folders, raw CSV
lines, CSV folders, single published CSV files, line reports and previews."""

from tablewise.sources.tables import read_table, read_tables, register_tables
from tablewise.sources.text import read_text_folder
from tablewise.sources.sinks import (
    preview, publish_single_csv, write_csv_folder, write_lines, write_table,
)

__all__ = [
    "read_table", "read_tables", "register_tables", "read_text_folder", "preview", "publish_single_csv",
    "write_csv_folder", "write_lines", "write_table",
]
