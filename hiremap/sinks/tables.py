"""Publishing results: session views, layered catalog tables and laid-out Parquet.

Layers (``raw``, ``staging``, ``intermediate``, ``marts``) are catalog databases whose
tables are external Parquet tables under one root folder. Every write is a full
overwrite of its own target, so rerunning a job never appends rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "staging", "intermediate", "marts")


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Layered tables under ``root``: ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {_sql_string(self.root + '/' + layer)}"
        )

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a staging result as a session view (a view is a name, not a copy)."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def write_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Fully rebuild ``layer.name`` from ``df`` and return the table as read back.

        Each rebuild has a folder of its own, so that readers of the table before it can finish.
        """
        self.ensure_layer(layer)
        writer = df.write.mode("overwrite").format("parquet").option("path", f"{self.location(layer, name)}/{uuid.uuid4().hex}")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{layer}.{name}")
        return self.spark.table(f"{layer}.{name}")

    def stored_rows(self, layer: str, name: str) -> DataFrame | None:
        """The rows of ``layer.name`` read from its files, so that it can be rebuilt from them; None if there is no such table."""
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return None
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}").where("col_name = 'Location'")
        # Spark refuses to overwrite a table from an equal read of its files; the option tells the two apart.
        # It is safe here, as each rebuild has a folder of its own.
        reader = self.spark.read.schema(self.spark.table(f"{layer}.{name}").schema).option("mergeSchema", False)
        return reader.parquet(about.first()["data_type"])

    def write_documented_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        table_comment: str,
        column_comments: Mapping[str, str],
        tags: Mapping[str, str],
    ) -> DataFrame:
        """Write a table whose description, column descriptions and tags live in the catalog.

        Column descriptions travel as column metadata (``comment``), the table
        description as the table comment and the tags as table properties.
        """
        missing = [c for c in df.columns if not column_comments.get(c)]
        if missing or not table_comment:
            raise ValueError(f"every column and the table need a description; missing: {missing}")
        described = df.select(
            *[F.col(c).alias(c, metadata={"comment": column_comments[c]}) for c in df.columns]
        )
        self.write_table(described, layer, name)
        props = {"comment": table_comment, **{f"tag.{k}": v for k, v in tags.items()}}
        assignments = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {layer}.{name} SET TBLPROPERTIES ({assignments})")
        return self.spark.table(f"{layer}.{name}")


def write_run_partition(df: DataFrame, path: str, partition_col: str = "run_date", fmt: str = "parquet") -> None:
    """Land rows under their run partition; a rerun replaces only its own run dates.

    Dynamic partition overwrite rewrites exactly the partitions present in ``df``;
    older runs stay as they are.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def load_stock_snapshot(df: DataFrame, path: str, partition_col: str = "run_date") -> int:
    """Bulk-load a stock by overwrite and return the number of rows written.

    The count is observed while the rows are written (no second pass over the input).
    """
    obs = Observation("stock_load")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    return int(obs.get["rows"])


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    spread_by: Sequence[str] = (),
) -> None:
    """Write Parquet partitioned by ``partition_by`` and sorted by ``cluster_by`` inside files.

    Rows are range-partitioned on the partition and cluster columns first, so each
    task writes few, large, sorted files, and a hot partition value is split over
    several tasks instead of landing in one. Parquet min/max statistics on the
    sorted columns then let readers skip row groups. Rows that are equal in all of these
    columns are spread by a hash of ``spread_by``.
    """
    keys = [*partition_by, *cluster_by]
    (
        df.repartitionByRange(*keys, *([F.xxhash64(*spread_by)] if spread_by else []))
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .parquet(path)
    )
