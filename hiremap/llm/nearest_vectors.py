"""Exact top-k search by inner product, as a join over Voronoi cells.

Queries and data are grouped by their nearest pivots. Each cell is summed up by its size and radius;
from these the driver derives, for the queries of a cell, a score that their k best are sure to reach,
and the best score that each cell of data can offer. Data goes only to groups of queries for which it
can matter. Groups are solved on their own, against data in slices of bounded size, and the best of all
slices are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremap.llm.scratch import saved, shared_folder

PIVOTS = 64
GROUP, SLICE = 1024, 20_000  # queries and data vectors that one task compares
SCALE = 1024


def integer_vectors(lists: pa.Array, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold only finite numbers, and floor(scale * x) of all their components, end to end."""
    whole = lists.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for i in np.flatnonzero(whole):
        row = np.array(lists[int(i)].values.to_numpy(zero_copy_only=False), np.float64)
        whole[i] = len(row) > 0 and bool(np.isfinite(row).all())
        if whole[i]:
            out.append(np.floor(row * scale))
    return np.flatnonzero(whole), np.array(out, dtype=object if len({len(r) for r in out}) > 1 else np.float64)


def needed_cells(pivots: np.ndarray, size: np.ndarray, radius: np.ndarray, reach: np.ndarray, k: int) -> np.ndarray:
    """Which cells of data (columns) the queries of each cell (rows) need for the k best rows, their own included.

    ``radius`` and ``reach`` are the largest distances of data and of queries to their pivots.
    """
    length = np.linalg.norm(pivots, axis=1)
    slack = length[:, None] * radius + reach[:, None] * length + reach[:, None] * radius
    between = pivots @ pivots.T
    least = np.where(size > 0, between - slack, -np.inf)
    order = np.argsort(-least, axis=1)
    enough = np.cumsum(size[order], axis=1) >= k
    place = np.where(enough.any(axis=1), enough.argmax(axis=1), len(size) - 1)
    rows = np.arange(len(pivots))
    sure = np.where(enough.any(axis=1), least[rows, order[rows, place]], -np.inf)
    return (between + slack >= sure[:, None] - 1e-6 * np.abs(between + slack)) & (size > 0)


def best_of(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """The k best of these data for each of these queries; ties go to the smaller id."""
    q, v = (np.array([np.frombuffer(x.as_py()) for x in t.column("vector")]) for t in (queries, data))
    ids, own = data.column("id").to_numpy(), queries.column("id").to_numpy()
    rows: list[tuple[np.ndarray, ...]] = []
    if len(q) and len(v):
        # Sums of integers are exact in floating point up to 2**53.
        exact = np.linalg.norm(q, axis=1).max() * np.linalg.norm(v, axis=1).max() < 2**52
        scores = (q @ v.T if exact else q.astype(np.int64) @ v.astype(np.int64).T).astype(np.int64)
        for i, row in enumerate(scores):
            others = np.flatnonzero(ids != own[i])
            if len(others) > k:
                bound = np.partition(row[others], len(others) - k)[len(others) - k]
                others = others[row[others] >= bound]
            best = others[np.lexsort((ids[others], -row[others]))[:k]]
            rows.append((np.full(len(best), own[i]), ids[best], row[best]))
    query, found, score = (np.concatenate(c).astype(np.int64) for c in zip(*rows, strict=True)) if rows else [[]] * 3
    return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(found, pa.int64()),
                     "score": pa.array(score, pa.int64())})


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The k other rows with the highest integer inner products for each query row.

    Columns: ``query_id``, ``rank`` from 1, the id and ``score``. ``is_query`` is a condition on
    ``vectors``. Components are read as floor(1024 * x).

    Rows with a null id, a null or empty vector, or a null or infinite component take no part, nor do
    vectors of another length than that of the pivot with the lowest hash. Ids are long; rows that repeat
    a query's id are not among its results, and ask once, with the smallest vector. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = shared_folder(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("x"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null")

    def read(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            kept, made = integer_vectors(batch.column("x"))
            data = pa.array([np.asarray(row, np.float64).tobytes() for row in made], pa.binary())
            picked = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(picked), batch.column("asks").take(picked), data], ["id", "asks", "vector"]
            )

    rows = saved(rows.mapInArrow(read, "id bigint, asks boolean, vector binary"), folder, "vectors")
    some = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOTS).collect()
    pivots = np.array([np.frombuffer(r["vector"]) for r in some if len(r["vector"]) == len(some[0]["vector"])])
    empty = "query_id bigint, rank int, id bigint, score bigint"
    if not len(pivots):
        return spark.createDataFrame([], empty).withColumnRenamed("id", id_column)
    rows = rows.where(F.length("vector") == len(some[0]["vector"]))
    shared = spark.sparkContext.broadcast(pivots)

    def place(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = (shared.value**2).sum(axis=1)
        for batch in found:
            v = np.array([np.frombuffer(x.as_py()) for x in batch.column("vector")]).reshape(-1, shared.value.shape[1])
            cell = np.argmin(own - 2 * v @ shared.value.T, axis=1)
            away = np.linalg.norm(v - shared.value[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)],
                                             [*batch.schema.names, "cell", "away"])

    schema = "id bigint, asks boolean, vector binary, cell bigint, away double"
    rows = saved(rows.mapInArrow(place, schema), folder, "cells")
    size, radius, asked, reach = np.zeros((4, len(pivots)))
    asks = F.when(F.col("asks"), F.col("away"))
    for r in rows.groupBy("cell").agg(F.count("*"), F.max("away"), F.count(asks), F.max(asks)).collect():
        size[r[0]], radius[r[0]], asked[r[0]], reach[r[0]] = r[1], r[2], r[3], r[4] or 0
    own = rows.groupBy("id").agg(F.count("*").alias("n"), F.max("asks").alias("asks")).where("asks").agg(F.max("n")).first()[0]
    need = needed_cells(pivots, size, radius * (1 + 1e-9), reach * (1 + 1e-9), k + (own or 0))

    # Small cells of queries share a group; a large one is dealt over several.
    groups, first, filled = [], 0, 0
    for cell in np.flatnonzero(asked):
        if filled and filled + asked[cell] > GROUP:
            first, filled = first + 1, 0
        parts = int(-(-asked[cell] // GROUP))
        groups.append((int(cell), first, parts))
        first, filled = first + parts - 1, filled + asked[cell]
    if not groups:
        return spark.createDataFrame([], empty).withColumnRenamed("id", id_column)
    placed = spark.createDataFrame(groups, "cell bigint, first bigint, parts bigint")
    wanted = {(int(c), first + p) for cell, first, parts in groups for p in range(parts) for c in np.flatnonzero(need[cell])}
    wanted = spark.createDataFrame(sorted(wanted), "cell bigint, group bigint")
    slices = int(-(-size.sum() // SLICE))
    queries = (
        rows.where("asks").groupBy("id").agg(F.min(F.struct("vector", "cell")).alias("asked")).select("id", "asked.*")
        .join(placed, "cell")
        .withColumn("group", F.col("first") + F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        .select("group", "slice", "id", "vector")
    )
    data = rows.join(wanted, "cell").select("group", F.pmod(F.hash("id"), F.lit(slices)), "id", "vector")
    found = (
        queries.groupBy("group", "slice")
        .cogroup(data.toDF("group", "slice", "id", "vector").groupBy("group", "slice"))
        .applyInArrow(lambda q, v: best_of(q, v, k), "query_id bigint, id bigint, score bigint")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
