"""Intermediate tables of the corpus operators.

A written table cuts the lineage of what follows: if an executor is lost, its tasks read the table
again instead of repeating all earlier steps. Tables go to a new folder under the session's shared
folder, which every executor reaches; a cleaning rule for that folder may delete them once the
result has been written.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.sinks.storage import checkpoint_root

BATCH_ROWS = 1000  # texts are long: Spark's default of 10,000 rows can fill a Python worker
BITMAP_BITS = 1 << 23
_BUCKET_BITS = 32768  # of each piece that bitmap_construct_agg makes


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one call of an operator."""
    return f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting the Arrow batches of its session to BATCH_ROWS rows."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def texts_of(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only ``id`` and ``text`` of every row, whatever the table's columns are called."""
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return small_batches(chosen)


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    Spark keeps the shuffle files of earlier steps until the driver collects its garbage, by default
    every half an hour; asking for it here keeps the disks of a long job free.
    """
    df.sparkSession.sparkContext._jvm.System.gc()
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete a table that ``saved`` wrote in this run, once all that was made from it is written too."""
    jvm = df.sparkSession.sparkContext._jvm
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def slot(key: str | Column) -> Column:
    """The bit that stands for a key in ``key_bitmap``."""
    return F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))


def key_bitmap(df: DataFrame, key: str) -> np.ndarray:
    """One boolean for each slot: whether any key of ``df`` has it. 1 MB reaches the driver at any input size.

    Rows whose slot is not set cannot be in ``df``; the few others that pass are told apart by a
    later join.
    """
    pieces = (
        df.select(slot(key).alias("bit"))
        .groupBy((F.col("bit") / _BUCKET_BITS).cast("long").alias("piece"))
        .agg(F.expr(f"bitmap_construct_agg(bit % {_BUCKET_BITS})").alias("bits"))
        .collect()
    )
    out = np.zeros(BITMAP_BITS, bool)
    for row in pieces:
        bits = np.unpackbits(np.frombuffer(bytes(row["bits"]), np.uint8), bitorder="little")
        out[row["piece"] * _BUCKET_BITS :][: len(bits)] = bits.astype(bool)
    return out
