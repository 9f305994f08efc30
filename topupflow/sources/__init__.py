"""Schemas, readers, writers and the run-folder layout."""

from topupflow.sources.buckets import default_buckets, read_bucketed, write_bucketed
from topupflow.sources.tables import (STORED_MONTH, Tables, ensure_work_root, files_touched, month_location,
                                      months_touched, new_run_dir, scan_table, table_path, work_root, write_and_read,
                                      write_table)

__all__ = ["STORED_MONTH", "Tables", "default_buckets", "ensure_work_root", "files_touched", "month_location",
           "months_touched", "new_run_dir", "read_bucketed", "scan_table", "table_path", "work_root", "write_and_read", "write_bucketed", "write_table"]
