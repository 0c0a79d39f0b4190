"""Sources and sinks: raw landings and month-partitioned stores."""

from ledgerlake.sources.raw import read_csv_text, read_raw, read_raw_tables, raw_path
from ledgerlake.sources.store import (
    append_manifest,
    new_run_folder,
    read_manifest,
    read_snapshot,
    read_store,
    shared_root,
    write_snapshots,
)

__all__ = [
    "read_csv_text", "read_raw", "read_raw_tables", "raw_path", "append_manifest", "new_run_folder",
    "read_manifest", "read_snapshot", "read_store", "shared_root", "write_snapshots",
]
