"""Finding passages of benchmark items in documents.

The documents are read in windows as long as the items are, counted in words, and cut off where the
text begins or ends. Only windows that begin or end with a five-word shingle of some item, and have
enough of such shingles, are compared.
Each such window gets a SimHash fingerprint of 64 bits. Items of its length are looked up by 16 blocks
of four bits: fingerprints that differ in at most 15 bits agree in one block at least, so that none
within this radius is missed. An exact similarity of the shingle sets, weighted by the letters of the
shingles, then decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.hashing import LETTERS, Words, batches, character_counts, shingles, words
from hiremap.llm.scratch import texts_of

WORDS = 5
SIMILARITY = 0.8
RADIUS, BLOCKS = 15, 16
ITEMS = 50_000  # held by each task at once; a larger benchmark takes several passes
_BITS = np.arange(64, dtype=np.uint64)


def _weights(found: Words, k: int) -> np.ndarray:
    """Bytes in the words of the shingle that starts at each word."""
    sums = np.concatenate(([0], np.cumsum(found.ends - found.starts)))
    at = np.arange(len(found.hashes))
    return sums[np.minimum(at + k, len(found.hashes))] - sums[at]


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


def _signed(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    bits = ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int64)
    return (2 * bits - 1) * weights[:, None]


class Items:
    """Benchmark items with their shingles, and an index of their fingerprints."""

    def __init__(self, ids: list, texts: list[str | None], k: int = WORDS):
        found = words(pc.utf8_lower(pa.array(texts, pa.string())), LETTERS)
        hashes, _ = shingles(found, k)
        weights = _weights(found, k)
        sizes = np.diff(found.bounds)
        self.k = k
        self.ids, self.sizes, self.shingles, prints, total = [], [], [], [], []
        for i in np.flatnonzero(sizes >= k):
            own = slice(found.bounds[i], found.bounds[i + 1] - k + 1)
            self.ids.append(ids[i])
            self.sizes.append(int(sizes[i]))
            self.shingles.append(dict(zip(hashes[own].tolist(), weights[own].tolist(), strict=True)))
            prints.append(_fingerprints(_signed(hashes[own], weights[own]).sum(axis=0)[None])[0])
            total.append(sum(self.shingles[-1].values()))
        self.prints = np.array(prints, np.uint64)
        self.total = total
        self.known = np.unique(np.array([h for s in self.shingles for h in s], np.uint64))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known >> np.uint64(42)] = True
        self.least = {n: min(t for t, m in zip(total, self.sizes, strict=True) if m == n) for n in set(self.sizes)}
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for item, (size, fingerprint) in enumerate(zip(self.sizes, prints, strict=True)):
            for block in range(BLOCKS):
                self.blocks[size, block, int(fingerprint) >> 4 * block & 15].append(item)

    def near(self, size: int, fingerprint: int) -> set[int]:
        """Items of ``size`` words whose fingerprints differ from this one in at most RADIUS bits."""
        met = {i for b in range(BLOCKS) for i in self.blocks.get((size, b, fingerprint >> 4 * b & 15), ())}
        return {i for i in met if (int(self.prints[i]) ^ fingerprint).bit_count() <= RADIUS}

    def similarity(self, item: int, hashes: np.ndarray, weights: np.ndarray) -> float:
        """Weight of the shingles that both have, as a share of the weight of all."""
        window = dict(zip(hashes.tolist(), weights.tolist(), strict=True))
        both = sum(weight for h, weight in window.items() if h in self.shingles[item])
        return both / (sum(window.values()) + self.total[item] - both)

    def windows(self, hashes: np.ndarray, weights: np.ndarray, hits: np.ndarray, begins: np.ndarray, stops: np.ndarray):
        """First and end shingle, text, fingerprint and full size of the windows that can resemble an item.

        ``hits`` are the places of the items' shingles, ``begins`` and ``stops`` the borders of their
        texts. The text is given as the number of a hit in it.
        """
        longest = max(self.sizes)
        covered = np.zeros(len(hashes) + longest + 1, np.int64)
        np.add.at(covered, np.maximum(hits - longest, 0), 1)
        np.add.at(covered, hits + longest, -1)
        places = np.flatnonzero(np.cumsum(covered)[: len(hashes)])
        sums = np.zeros((len(places) + 1, 64), np.int64)
        np.cumsum(_signed(hashes[places], weights[places]), axis=0, out=sums[1:])
        known = np.concatenate(([0], np.cumsum(weights[hits])))
        hit = np.tile(np.arange(len(hits)), 2)
        for size, least in self.least.items():
            start = np.concatenate((hits, hits + self.k - size))
            end = np.minimum(start + size, stops[hit]) - self.k + 1  # of the window's shingles
            start = np.maximum(start, begins[hit])
            shared = known[np.searchsorted(hits, end)] - known[np.searchsorted(hits, start)]
            fits = np.flatnonzero(shared >= SIMILARITY * least)
            fits = fits[np.unique(start[fits] * (longest + 1) + end[fits] - start[fits], return_index=True)[1]]
            if len(fits):
                first, last = np.searchsorted(places, start[fits]), np.searchsorted(places, end[fits])
                yield from zip(start[fits].tolist(), end[fits].tolist(), hit[fits].tolist(),
                               _fingerprints(sums[last] - sums[first]).tolist(), [size] * len(fits), strict=True)

    def leaks(self, texts: pa.Array) -> list[tuple[int, object, int, int, float]]:
        """Text number, item id, start and end in characters, and similarity of each item found."""
        found = words(pc.utf8_lower(texts), LETTERS)
        hashes, counts = shingles(found, self.k)
        hits = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        hits = hits[np.isin(hashes[hits], self.known)]
        text = np.searchsorted(found.bounds, hits, side="right") - 1
        inside = hits - found.bounds[text] < counts[text]
        hits, text = hits[inside], text[inside]
        if not len(hits):
            return []
        weights = _weights(found, self.k)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        borders = found.bounds[text], found.bounds[text + 1]
        for start, end, hit, fingerprint, size in self.windows(hashes, weights, hits, *borders):
            for item in self.near(size, fingerprint):
                similarity = self.similarity(item, hashes[start:end], weights[start:end])
                key = int(text[hit]), item
                if similarity >= SIMILARITY:
                    best[key] = max(best.get(key, (0.0, 0, 0)), (similarity, -start, -end))
        before = character_counts(found.data) if best else None
        out = []
        for (number, item), (similarity, start, end) in best.items():
            base, last = before[found.offsets[number]], -end + self.k - 2
            span = int(before[found.starts[-start]] - base), int(before[found.ends[last]] - base)
            out.append((number, self.ids[item], *span, similarity))
        return out


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item that it holds: where, and how similar.

    Columns: both ids, ``start`` and ``end`` (characters in the document's text) of the most similar
    window, the earliest among equals, and ``similarity`` (0.8 to 1). Case, punctuation and white
    space do not count.

    Items with fewer than five words prove nothing and are never found. Null texts hold nothing.
    Repeated rows are searched each; other columns are ignored, whatever their names.
    """
    spark = documents.sparkSession
    texts = texts_of(documents, id_column, text_column)
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text"))
    kinds = texts.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    passes = max(1, math.ceil(1.1 * items.count() / ITEMS))

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        shared = spark.sparkContext.broadcast(Items([r["item"] for r in rows], [r["text"] for r in rows]))

        def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in found:
                for piece in batches(batch, "text") if shared.value.ids else ():
                    leaks = shared.value.leaks(piece.column("text"))
                    if leaks:
                        number, item, start, end, similarity = map(pa.array, zip(*leaks, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [piece.column("id").take(number), item, start, end, similarity],
                            ["id", "item", "start", "end", "similarity"],
                        )

        return texts.mapInArrow(run, f"id {kinds[0]}, item {kinds[1]}, start bigint, end bigint, similarity double")

    found = reduce(DataFrame.union, map(search, range(passes)))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(*(spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark")))
