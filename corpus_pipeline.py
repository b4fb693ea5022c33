"""From raw documents to packed training sequences.

The stages run in order, each on what its predecessor kept: documents of low quality go, one of each
group of near copies stays, repeated passages are cut, documents that hold benchmark items go, and the
rest is packed. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.decontamination import find_leaks
from hiremap.llm.jaccard_join import near_copies
from hiremap.llm.packing import pack
from hiremap.llm.quality import fit_quality, score_quality
from hiremap.llm.repeated_passages import remove_repeats
from hiremap.llm.scratch import saved, shared_folder
from hiremap.operators.joins import bounded_broadcast

#: Ids that are broadcast to leave out their documents; more of them are joined by a shuffle.
BROADCAST_IDS = 1_000_000
ROW = "row of the document"  # no column of a documents table has this name


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, in the order of ids, null ids last.

    Ids may repeat or be null, so rows are told apart by their place in the files of ``docs``.
    """
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    order = F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id")
    return docs.withColumn(ROW, F.struct(*order, *place))


def _leave_out(rows: DataFrame, keys: DataFrame) -> DataFrame:
    keys = saved(keys, shared_folder(rows.sparkSession), "left-out")
    return rows.join(bounded_broadcast(keys, BROADCAST_IDS), ROW, "left_anti").drop(ROW)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds more likely good than bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, fit_quality(docs, labels)).where("score >= 0.5").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, null ids last."""
    rows = _with_rows(docs)
    groups = near_copies(rows, id_column=ROW)
    return _leave_out(rows, groups.where(F.col("component_id") != F.col(ROW)).select(ROW))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages that other documents hold; a document of which nothing is left goes."""
    clean = remove_repeats(docs).where("size(removed) = 0 or text <> ''")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    rows = _with_rows(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=ROW)
    return _leave_out(rows, leaks.select(ROW).distinct())


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, placed in sequences of 2048 tokens."""
    return pack(docs)


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each writes its result for the next."""
    folder = shared_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
