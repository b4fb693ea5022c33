"""Sinks: catalog layers, run partitions, stock loads and clustered tables."""

from hiremap.sinks.storage import checkpoint_root, work_root
from hiremap.sinks.tables import (
    Warehouse,
    load_stock_snapshot,
    write_clustered,
    write_run_partition,
)

__all__ = [
    "Warehouse",
    "checkpoint_root",
    "load_stock_snapshot",
    "work_root",
    "write_clustered",
    "write_run_partition",
]
