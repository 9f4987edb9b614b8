"""Writers: run-partition replacement, append-only tables, CSV and text layers."""

from eventlake.sinks.writers import (
    CSV_OPTIONS,
    WriteReport,
    append_rows,
    replace_runs,
    write_csv_runs,
    write_text_runs,
)

__all__ = ["CSV_OPTIONS", "WriteReport", "append_rows", "replace_runs", "write_csv_runs", "write_text_runs"]
