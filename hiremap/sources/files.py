"""Readers for landed reference files: geography JSON and CSV lookup seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hiremap.sources.schemas import (
    COMMUNE_API_SCHEMA,
    DEPARTMENT_SCHEMA,
    NAF_LABEL_SCHEMA,
    REGION_SCHEMA,
)

__all__ = [
    "COMMUNE_API_SCHEMA",
    "DEPARTMENT_SCHEMA",
    "NAF_LABEL_SCHEMA",
    "REGION_SCHEMA",
    "load_seed_csv",
    "scan_json_reference",
]


def scan_json_reference(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landed geography JSON (a top-level array per file) with a fixed schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def load_seed_csv(spark: SparkSession, path: str, schema: StructType = NAF_LABEL_SCHEMA) -> DataFrame:
    """Read a lookup CSV with a header row and a fixed schema (codes stay text)."""
    return spark.read.schema(schema).option("header", True).csv(path)
