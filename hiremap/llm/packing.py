"""Packing documents into training sequences of one length, with little padding.

Documents are dealt at random into groups, and each group is packed on its own by first-fit
decreasing. A document longer than a sequence first fills whole sequences; its rest is packed with
the others. A tournament tree over the free space of a group's sequences finds the first sequence
that takes a piece in a logarithmic number of steps. What first-fit leaves open in larger gaps is
filled by cutting up the emptiest sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.scratch import texts_of
from hiremap.llm.tokenizing import Tokens, rank_file

LENGTH = 2048
GROUP = 4096  # documents packed together: their rests take at most 32 MB
LEAST_GAP = 16  # smaller gaps are padded instead of cutting a document for them
END = 1  # id after each document


class FreeSpace:
    """A tournament tree over sequences: each inner node has the most free space below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has it, and return that sequence."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        found = at - self.leaves
        most[at] -= size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return found


def first_fit_decreasing(sizes: list[int], length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Pack items of at most ``length`` into sequences: lists of (item, start within it, size)."""
    space = FreeSpace(len(sizes), length)
    packed: list[list[tuple[int, int, int]]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = space.place(sizes[item])
        if at == len(packed):
            packed.append([])
        packed[at].append((item, 0, sizes[item]))
    return _filled(packed, length)


def _filled(packed: list[list[tuple[int, int, int]]], length: int) -> list[list[tuple[int, int, int]]]:
    """Cut up the emptiest sequences to fill the larger gaps of the fuller ones."""
    free = [length - sum(size for _, _, size in pieces) for pieces in packed]
    order = sorted((i for i in range(len(packed)) if free[i] >= LEAST_GAP), key=lambda i: free[i])
    at = 0
    while at < len(order) - 1:
        gap, donor = free[order[at]], packed[order[-1]]
        while gap and donor:
            item, start, size = donor.pop()
            moved = min(gap, size)
            packed[order[at]].append((item, start + size - moved, moved))
            if size > moved:
                donor.append((item, start, size - moved))
            gap -= moved
            free[order[-1]] += moved
        free[order[at]] = gap
        if not donor:
            order.pop()
        if gap < LEAST_GAP:
            at += 1
    return [pieces for pieces in packed if pieces]


def pack(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranks: str | None = None,
    length: int = LENGTH,
    seed: int = 0,
) -> DataFrame:
    """One row for each piece of a document, with its token ids and its place in a sequence.

    Columns: the id; ``start`` and ``length`` (the piece within its document's ids); ``ids`` (binary:
    unsigned 32-bit little-endian token ids); ``doc_tokens`` (of the whole document, with the end id);
    ``sequence_id`` and ``offset`` (where the piece begins in that sequence). ``ranks`` is the path of
    a rank file.

    A null or empty text is the end id alone. Repeated rows and ids are packed each on their own;
    an empty table gives no rows; other columns are ignored, whatever their names.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(rank_file(ranks))
    rows = texts_of(documents, id_column, text_column)
    kind = rows.schema["id"].dataType

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(shared.value)
        next_sequence = TaskContext.get().partitionId() << 40
        kept: list[tuple[object, np.ndarray, int, int]] = []  # id, rest of the token ids, its start, all ids
        rows: list[tuple] = []

        def close() -> None:
            nonlocal next_sequence
            for pieces in first_fit_decreasing([len(rest) for _, rest, _, _ in kept], length):
                offset = 0
                for item, start, size in pieces:
                    key, rest, before, total = kept[item]
                    ids = rest[start : start + size].tobytes()
                    rows.append((key, before + start, size, ids, total, next_sequence, offset))
                    offset += size
                next_sequence += 1
            kept.clear()

        def ready() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)], schema=schema
            )
            rows.clear()
            return batch

        schema = None
        for batch in found:
            schema = schema or pa.schema(
                [("id", batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()),
                 ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                 ("offset", pa.int64())]
            )
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(tokens.ids(text.as_py()), END).astype("<u4")
                whole = len(ids) // length * length
                for start in range(0, whole, length):
                    part = ids[start : start + length].tobytes()
                    rows.append((key, start, length, part, len(ids), next_sequence, 0))
                    next_sequence += 1
                if whole < len(ids):
                    kept.append((key, ids[whole:].copy(), whole, len(ids)))
                if len(kept) == GROUP:
                    close()
                if len(rows) >= GROUP:
                    yield ready()
        if schema:
            close()
            yield ready()

    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out evenly whatever the ids are; sorted, so that a task which runs again packs alike.
    dealt = rows.repartition(groups).sortWithinPartitions(F.xxhash64(F.lit(seed), "id", "text"))
    out = f"id {kind.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint"
    packed = dealt.mapInArrow(run, f"{out}, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_column)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack(spark.read.parquet(f"{tables}/documents.parquet"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
