"""Reading the landed raw tables and picking snapshots or bounded ranges.

Raw tables live under one root folder, one Parquet table per source
(``<root>/offres.parquet``, ``<root>/etablissements.parquet``, ...). Types come from
the Parquet footers; staging then casts and cleans. Codes are strings from the
first read, so leading zeros are never lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremap.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Raw table ``name`` for a file stream: a pattern, as a stream takes no path of a single file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_raw(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema (no footer inference job).

    ``schema`` overrides the declared one; a table without either is read with the
    schema of its Parquet footers.
    """
    schema = schema or RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_parquet_dir(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a folder of Parquet files in place, merging their schemas.

    A folder seeded with an empty placeholder file still gives the real columns,
    because footers are merged (or the explicit schema wins). Partition folders such
    as ``run_date=2024-01-01`` become columns.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path)


def latest_snapshot(df: DataFrame, run_col: str = "run_date") -> DataFrame:
    """Rows of the newest run only, found with a scalar subquery on ``run_col``."""
    newest = df.select(F.max(run_col)).scalar()
    return df.where(F.col(run_col) == newest)


def partition_range(
    df: DataFrame,
    column: str,
    lo: dt.date | str | None,
    hi: dt.date | str | None,
) -> DataFrame:
    """Rows with ``lo <= column <= hi``; both bounds are required.

    This stands in for a table that refuses unfiltered scans: a missing bound raises
    instead of silently reading everything. The literal bounds reach the Parquet
    scan as pushed filters (and prune partitions when the column is a partition).
    """
    if lo is None or hi is None:
        raise ValueError(f"a read of {column} needs both bounds, got lo={lo!r}, hi={hi!r}")
    lo_d = dt.date.fromisoformat(lo) if isinstance(lo, str) else lo
    hi_d = dt.date.fromisoformat(hi) if isinstance(hi, str) else hi
    if lo_d > hi_d:
        raise ValueError(f"empty range for {column}: {lo_d} > {hi_d}")
    return df.where((F.col(column) >= F.lit(lo_d)) & (F.col(column) <= F.lit(hi_d)))
