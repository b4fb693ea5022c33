"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same result.

The nearest centroid is found by a tournament. For each pair of centroids the border halfway between
them is kept as an integer normal and a threshold. A vector starts with centroid 0 and meets the others
in turn; the sign of one scalar product tells which of two is nearer, and at zero the smaller number
stays. Distances are computed for the last winners only. Tasks send one sum for each centroid and
component; the driver sees those totals, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.scratch import saved, shared_folder


def whole_numbers(lists: pa.Array, length: int, scale: int) -> np.ndarray:
    """floor(scale * x) of all components, one row for each list; all lists have ``length`` numbers."""
    values = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.floor(values.reshape(-1, length) * scale).astype(np.int64)


def borders(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds: x is nearer to j than to i if x * normals[i, j] > thresholds[i, j]."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of each vector, the smallest among equally near ones."""
    best = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("nd,nd->n", vectors, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best


def clusters(vectors: DataFrame, count: int = 16, rounds: int = 3, length: int = 64, scale: int = 64,
             seed: str = "1", id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``count`` centroids after ``rounds`` of moving them.

    Columns: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid``. Components are read as floor(scale * x).
    Centroids start as the vectors with the smallest SHA-256 of "seed:id", and move to the floor of the
    mean of their vectors; one without vectors stays.

    Vectors of another length take no part, nor do those with a null or infinite component or one so large
    that a squared distance might not fit a long (2**27 after scaling, for 64 components). Rows with equal
    ids are vectors of their own. Those without an id start a centroid only if there are too few others.
    With fewer vectors than ``count`` each starts one; without any the result is empty.
    """
    spark = vectors.sparkSession
    limit = 2.0**30 / length**0.5 / scale
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("x")).where(
        (F.size("x") == length) & F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < limit))
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(count).select("x").toArrow()
    centroids = whole_numbers(first.column("x").combine_chunks(), length, scale)

    def sums(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals, thresholds = borders(centroids)
        totals, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in found:
            x = whole_numbers(batch.column("x"), length, scale)
            best = nearest(x, normals, thresholds)
            np.add.at(totals, best, x)
            sizes += np.bincount(best, minlength=len(sizes))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(sizes)), "size": sizes, "totals": list(totals)})

    for _ in range(rounds if len(centroids) else 0):
        parts = rows.select("x").mapInArrow(sums, "cluster bigint, size bigint, totals array<bigint>")
        parts = parts.where("size > 0").select("cluster", "size", F.posexplode("totals").alias("at", "total"))
        moved = centroids.copy()
        for r in parts.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
            moved[r["cluster"], r["at"]] = r["total"] // r["size"]
        centroids = moved

    def assign(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals, thresholds = borders(centroids)
        for batch in found:
            x = whole_numbers(batch.column("x"), length, scale)
            best = nearest(x, normals, thresholds)
            distance = ((x - centroids[best]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    placed = saved(rows.mapInArrow(assign, f"id {kind}, cluster int, distance bigint"), shared_folder(spark), "placed")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    joined = placed.join(F.broadcast(about), "cluster")
    return joined.select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen clusters of all embeddings, each centroid given by its digest."""
    found = clusters(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
