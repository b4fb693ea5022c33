"""Sources: raw tables, landed pages and reference files."""

from hiremap.sources.files import load_seed_csv, scan_json_reference
from hiremap.sources.tables import (
    latest_snapshot,
    partition_range,
    read_raw,
    scan_parquet_dir,
    table_path,
)

__all__ = [
    "latest_snapshot",
    "load_seed_csv",
    "partition_range",
    "read_raw",
    "scan_json_reference",
    "scan_parquet_dir",
    "table_path",
]
