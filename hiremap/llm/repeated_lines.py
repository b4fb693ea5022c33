"""Removal of lines that earlier documents hold, kept up to date as documents come and go.

The index stores which document holds which line, as signed references in one table for each batch of
changes. In front of this exact table stand cuckoo filters, one for each shard of the lines. New lines
pass through the filter of their shard: most have never been seen and need no further work. Only those
that may be held twice are counted exactly, over all references. Deleting a document takes back its
references; lines that nobody holds any more leave the filters, and lines that only one document still
holds come back into its text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.cuckoo import CuckooFilter
from hiremap.llm.scratch import saved, shared_folder, small_batches
from hiremap.sinks.storage import child_dirs, path_exists

LEAST_CHARACTERS = 10
SHARD_LINES = 1_000_000  # references that one filter is made for
LEAST_SHARDS = 8
_CHUNK = 1_000_000  # references whose repeats a task puts together before they are dealt out
_INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z as a-z; None if it is too short to count."""
    core = line.strip()  # bytes: ASCII white space, and lower() reads A-Z only
    if len(core) < least or (len(core) < 4 * least and len(core.translate(None, _INSIDE_CHARACTERS)) < least):
        return None
    return hashlib.blake2b(core.lower(), digest_size=16).digest()


def _hashes(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, 2)[:, 0]


class LineIndex:
    """The lines of a changing set of documents, stored in ``folder``.

    Ids may have any type that Spark can order. Rows that share an id are parts of one document, and rows
    without an id together are the last document: no line is lost that only they hold. ``least`` is the
    number of characters from which a line counts; it must be the same for every use of a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = LEAST_CHARACTERS):
        self.spark, self.folder, self.least = spark, folder.rstrip("/"), least
        # Let Spark split the references of one very common line, although that takes one more shuffle.
        spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")

    def _batches(self) -> dict[str, str]:
        """Folders of the finished batches by name, the newest first. A batch is finished once it has filters."""
        found = [n for n in child_dirs(self.spark, self.folder) if path_exists(self.spark, f"{self.folder}/{n}/filters/_SUCCESS")]
        return {unquote(n.split("-", 2)[2]): f"{self.folder}/{n}" for n in reversed(found)}

    def _new_folder(self, batch: str) -> str:
        return f"{self.folder}/{len(self._batches()):08d}-{uuid.uuid4().hex}-{quote(batch, safe='')}"

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{place}/{table}" for place in self._batches().values()])

    def add(self, batch: str, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> bool:
        """Add documents; False, and no work, if this batch has been added before."""
        if batch in self._batches():
            return False
        place, least = self._new_folder(batch), self.least
        rows = small_batches(documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")))

        def read(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in found:
                held = [{line_key(x, least) for x in (t.as_py() or b"").split(b"\n")} - {None} for t in part.column("text")]
                owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner)), pa.array([k for h in held for k in h], pa.binary())], ["id", "key"]
                )

        kind = rows.schema["id"].dataType.simpleString()
        references = rows.mapInArrow(read, f"id {kind}, key binary").withColumn("sign", F.lit(1))
        references = saved(references, place, "references")

        def put_together(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """One row, or two for more, for the equal lines of many documents."""
            counts: dict[bytes, int] = {}

            def rows_of() -> pa.RecordBatch:
                keys = [k for k, n in counts.items() for _ in range(min(n, 2))]
                return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], ["key"])

            for part in found:
                for key in part.column("key").to_pylist():
                    counts[key] = counts.get(key, 0) + 1
                if len(counts) >= _CHUNK:
                    yield rows_of()
                    counts.clear()
            yield rows_of()

        def sift(filter_: CuckooFilter, keys: pa.Array, _: np.ndarray) -> pa.Array:
            """Add the lines that the filter doesn't know; return those that may be held twice."""
            counted = keys.value_counts()
            unique, twice = counted.field("values"), counted.field("counts").to_numpy() > 1
            hashes = _hashes(unique)
            known = filter_.contains(hashes)
            filter_.add(hashes[~known])
            return unique.filter(pa.array(known | twice))

        keys = references.select("key").mapInArrow(put_together, "key binary").withColumn("dead", F.lit(False))
        self._through_filters(keys, sift, place)
        return True

    def remove(self, batch: str, ids: DataFrame, id_column: str = "doc_id") -> bool:
        """Remove documents by id; False, and no work, if this batch has been finished before.

        Ids that the index doesn't hold are ignored; a null removes the document without an id.
        """
        done = self._batches()
        if batch in done or not done:
            return False
        place, stored = self._new_folder(batch), self._stored("references")
        gone = ids.select(F.col(id_column).alias("gone")).distinct()
        held = stored.join(gone, F.col("id").eqNullSafe(F.col("gone")), "left_semi")
        held = held.groupBy("id", "key").agg(F.sum("sign").alias("n")).where("n > 0")
        references = saved(held.select("id", "key", (-F.col("n")).cast("int").alias("sign")), place, "references")
        left = stored.unionByName(references)
        dead = left.join(references.select("key").distinct(), "key", "left_semi")
        dead = saved(dead.groupBy("key").agg(F.sum("sign").alias("n")).where("n = 0").select("key"), place, "dead")
        # Lines that share the print of a dead one may lose it too, so they go through the filter again.
        bits = F.substring("key", 7, 2)
        mark = F.when(bits == F.lit(b"\0\0"), F.lit(b"\1\0")).otherwise(bits).alias("mark")
        near = left.withColumn("mark", mark).join(dead.select(mark).distinct(), "mark", "left_semi")
        near = near.groupBy("key").agg(F.sum("sign").alias("n")).where("n > 0").select("key")

        def forget(filter_: CuckooFilter, keys: pa.Array, gone: np.ndarray) -> pa.Array:
            hashes = _hashes(keys)
            filter_.remove(hashes[gone])
            others = hashes[~gone]
            filter_.add(others[~filter_.contains(others)])
            return keys[:0]

        keys = dead.withColumn("dead", F.lit(True)).unionByName(near.withColumn("dead", F.lit(False)))
        self._through_filters(keys, forget, place)
        return True

    def _through_filters(self, keys: DataFrame, change: Callable, place: str) -> None:
        """Run each shard's lines through its filter, and write the new filters and what ``change`` returns.

        The size of the first batch sets the number of shards. Later on filters grow as they fill up.
        """
        done = list(self._batches().values())
        lines = self.spark.read.parquet(f"{done[-1] if done else place}/references").count()
        shards = max(LEAST_SHARDS, lines // SHARD_LINES)
        keys = keys.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "key",
                           F.lit(None).cast("binary").alias("filter"), F.lit(None).cast("int").alias("slots"), "dead")
        if done:
            filters = self.spark.read.parquet(f"{done[0]}/filters").where("filter is not null")
            keys = filters.withColumn("dead", F.lit(False)).unionByName(keys)
        kinds = pa.int32(), pa.binary(), pa.binary(), pa.int32()

        def batch(*columns: list) -> pa.RecordBatch:
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["shard", "key", "filter", "slots"])

        def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held = None, None
            for part in found:
                shard_of = part.column("shard").to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(shard_of)) + 1), len(shard_of)]
                for piece in (part.slice(a, b - a) for a, b in pairwise(edges) if b > a):
                    if piece.column("shard")[0].as_py() != shard:
                        if held:
                            yield batch([shard], [None], [held.table.tobytes()], [held.table.shape[1]])
                        shard, stored = piece.column("shard")[0].as_py(), piece.column("filter")[0].as_py()
                        held = CuckooFilter.sized_for(lines // shards)
                        if stored:  # it comes before the lines of its shard
                            table = np.frombuffer(stored, np.uint16).reshape(-1, piece.column("slots")[0].as_py())
                            held, piece = CuckooFilter(table.copy()), piece.slice(1)
                    if piece.num_rows:
                        dead = piece.column("dead").to_numpy(zero_copy_only=False).astype(bool)
                        out = change(held, piece.column("key"), dead).to_pylist()
                        yield batch([shard] * len(out), out, [None] * len(out), [None] * len(out))
            if held:
                yield batch([shard], [None], [held.table.tobytes()], [held.table.shape[1]])

        ordered = keys.repartition("shard").sortWithinPartitions("shard", F.isnull("filter"), F.desc("dead"))
        saved(ordered.mapInArrow(run, "shard int, key binary, filter binary, slots int"), place, "filters")

    def counts(self) -> DataFrame:
        """``key``, ``documents`` and ``first`` (smallest id, null ids last) of all lines held more than once."""
        references = self._stored("references")
        suspects = self._stored("filters").where("key is not null").select("key")
        held = references.join(suspects, "key", "left_semi").groupBy("key", "id").agg(F.sum("sign").alias("n"))
        return held.where("n > 0").groupBy("key").agg(F.count("*").alias("documents"), F.min("id").alias("first")).where("documents > 1")

    def clean(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """``documents`` without the lines that an earlier document of the index holds.

        All columns stay; ``n_lines`` (before) and ``n_dropped`` are added, or replace columns of that name.
        A null text is one empty line, and stays a text: "".
        """
        folder = shared_folder(self.spark)
        least = self.least
        counts = saved(self.counts(), folder, "counts").select("key", "first")
        references = self._stored("references").join(counts, "key").where(~F.col("id").eqNullSafe(F.col("first")))
        drops = references.groupBy(F.col("id").alias("holder")).agg(F.collect_set("key").alias("drops"))
        rest = [c for c in documents.columns if c not in (text_column, "n_lines", "n_dropped")]
        rows = small_batches(documents.select(
            F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)]).alias("rest"),
            F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
        ))
        rows = rows.join(drops, F.col("id").eqNullSafe(F.col("holder")), "left").select("rest", "text", "drops")

        def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in found:
                texts, before, dropped = [], [], []
                for text, drop in zip(part.column("text"), part.column("drops").to_pylist(), strict=True):
                    lines = (text.as_py() or b"").split(b"\n")
                    keys = set(drop or ())
                    kept = [x for x in lines if line_key(x, least) not in keys] if keys else lines
                    texts.append(b"\n".join(kept))
                    before.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column("rest"), pa.array(texts, pa.binary()), pa.array(before), pa.array(dropped)],
                    ["rest", "text", "n_lines", "n_dropped"],
                )

        kind = rows.schema["rest"].dataType.simpleString()
        done = rows.mapInArrow(cut, f"rest {kind}, text binary, n_lines bigint, n_dropped bigint")
        return done.select(*[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(rest)],
                           F.col("text").cast("string").alias(text_column), "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents indexed and cleaned; the kept text is given by its digest."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    index = LineIndex(spark, f"{shared_folder(spark)}/lines")
    index.add("documents", documents)
    return index.clean(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
