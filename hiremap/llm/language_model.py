"""Scoring texts with a Katz backoff model of word pairs, learned from the same corpus.

Counts of words and of pairs are discounted by Good-Turing. What a word's seen successors lose goes to
its unseen ones, in proportion to their discounted shares among all words; a factor for each word makes
its successors' probabilities sum to one exactly. The discounts of single words leave a share for one
unknown word.

Words are numbered within chunks of the corpus. A chunk asks for the totals of its distinct words and
pairs in tables that are partitioned by hash, gets them back in the same order, and evaluates its texts
word by word. So a common word is one entry for each chunk, and no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.hashing import batches, mix, words
from hiremap.llm.scratch import saved, shared_folder, small_batches

CHUNK = 700_000  # words
PARTITIONS, PARTITION_WORDS = 256, 2_000_000
MOST = 5  # counts above it lose as much as this one does, so that every word leaves a share to unseen successors
END = np.uint64(1)  # stands for the end of a text, and before its first word


class Level(NamedTuple):
    """What discounting needs to know of the words, or of the pairs, of the whole corpus."""

    total: int
    distinct: int
    discounts: np.ndarray  # factors by count, up to MOST
    unknown: float  # share that the discounts leave


def kept(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return np.where(counts > MOST, counts - MOST * (1 - discounts[MOST]), counts * discounts[np.minimum(counts, MOST)])


def good_turing(often: np.ndarray) -> np.ndarray:
    """Discount factors for counts 0 to MOST, where ``often[r]`` things have the count r.

    If the counts of counts are too irregular for Good-Turing, as in a tiny corpus, a fixed part is taken
    from every small count instead.
    """
    r = np.arange(1, MOST + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        high = (MOST + 1) * often[MOST + 1] / often[1]
        factors = ((r + 1) * often[r + 1] / often[r] / r - high) / (1 - high)
    if not (np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()):
        part = np.clip(often[1] / max(often[1] + 2 * often[2], 1), 0.1, 0.9)
        factors = 1 - part / r
    return np.concatenate(([0.0], factors))


class Chunk(NamedTuple):
    """Texts as numbers of distinct words, whose hashes are in ascending order."""

    vocabulary: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    trains: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Chunk:
        return cls(np.frombuffer(row["vocabulary"], np.uint64), np.frombuffer(row["words"], np.uint32),
                   np.frombuffer(row["bounds"], np.int64), np.frombuffer(row["trains"], bool))

    def in_training(self) -> np.ndarray:
        return np.repeat(self.trains, np.diff(self.bounds))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct pairs in ascending order, their two words, and each word's pair."""
        end = np.searchsorted(self.vocabulary, END)
        before = np.concatenate(([end], self.words[:-1])).astype(np.int64)
        found, place = np.unique(before * len(self.vocabulary) + self.words, return_inverse=True)
        first, second = np.divmod(found, len(self.vocabulary))
        hashes = mix(self.vocabulary[first] * np.uint64(3) + self.vocabulary[second])
        order = np.argsort(hashes, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return hashes[order], first[order], second[order], rank[place]


def _chunks(rows: DataFrame, kind: str) -> DataFrame:
    """Cut the corpus into chunks. Every text ends with END, which is also what precedes the next."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids, hashes, sizes, trains = (list(column) for column in zip(*held, strict=True))
            vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
            bounds = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
            held.clear()
            everything = pa.concat_arrays(ids)
            data = [vocabulary, numbers.astype(np.uint32), bounds.astype(np.int64), np.concatenate(trains)]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(everything)], pa.int32()), everything),
                 *(pa.array([d.tobytes()], pa.binary()) for d in data)],
                ["chunk", "ids", "vocabulary", "words", "bounds", "trains"])

        for batch in found:
            for part in batches(batch, "text"):
                texts = words(part.column("text"))
                hashes = np.insert(texts.hashes, texts.bounds[1:], END)
                trains = part.column("trains").to_numpy(zero_copy_only=False).astype(bool)
                held.append((part.column("id"), hashes, np.diff(texts.bounds) + 1, trains))
                if sum(len(h) for _, h, _, _ in held) >= CHUNK:
                    yield close()
                    number += 1
        if held:
            yield close()

    schema = f"chunk bigint, ids array<{kind}>, vocabulary binary, words binary, bounds binary, trains binary"
    return rows.mapInArrow(run, schema)


def _dealt(chunk: int, keys: np.ndarray, partitions: int, *values: np.ndarray) -> list[dict]:
    """Cut sorted keys, and values that belong to them, into the partitions of the key range."""
    part = (keys >> np.uint64(32)).astype(np.int64) * partitions >> 32
    borders = np.searchsorted(part, np.arange(partitions + 1))
    return [
        {"part": p, "chunk": chunk, "keys": keys[a:b].tobytes(), **{f"v{i}": v[a:b].tobytes() for i, v in enumerate(values)}}
        for p, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)) if b > a
    ]


def _table(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64() if name in ("part", "chunk") else pa.binary() for name in names]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[name] for row in rows], kind) for name, kind in zip(names, kinds, strict=True)], names)


def _column(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in table.column(name)]


def _total_counts(asked: DataFrame) -> DataFrame:
    """Answer each chunk with its keys' training counts in the whole corpus.

    ``first`` marks, for each key, one of the chunks that trained it. The rows of chunk -1 hold how many
    keys have the counts 1 to MOST + 1, all keys, and their total.
    """

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        keys, counts = np.concatenate(_column(table, "keys", np.uint64)), np.concatenate(_column(table, "v0", np.int32))
        place = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(place, counts).astype(np.int64)
        first = np.zeros(len(keys), bool)
        trained = np.flatnonzero(counts)
        first[trained[np.unique(place[trained], return_index=True)[1]]] = True
        often = np.bincount(np.minimum(totals, MOST + 2), minlength=MOST + 3)
        summary = np.array([*often[1 : MOST + 2], (totals > 0).sum(), totals.sum()])
        sizes = [len(k) for k in _column(table, "keys", np.uint64)]
        cuts = np.cumsum(sizes)[:-1]
        part = table.column("part")[0].as_py()
        rows = [{"part": part, "chunk": -1, "totals": summary.tobytes(), "first": b""}]
        for chunk, t, f in zip(table.column("chunk").to_pylist(), np.split(totals[place], cuts), np.split(first, cuts), strict=True):
            rows.append({"part": part, "chunk": chunk, "totals": t.tobytes(), "first": np.packbits(f).tobytes()})
        return pa.Table.from_batches([_table(rows, ["part", "chunk", "totals", "first"])])

    return asked.groupBy("part").applyInArrow(add, "part bigint, chunk bigint, totals binary, first binary")


def _level(totals: DataFrame) -> Level:
    rows = totals.where("chunk = -1").select("totals").collect()
    summary = sum((np.frombuffer(r[0], np.int64) for r in rows), np.zeros(MOST + 3, np.int64))
    often = np.concatenate(([0], summary[: MOST + 1]))
    discounts, distinct, total = good_turing(often), int(summary[-2]), int(summary[-1])
    lost = np.arange(MOST + 1) * (1 - discounts)
    lost = (often[:-1] * lost).sum() + (distinct - often[:-1].sum()) * lost[MOST]
    return Level(total, distinct, discounts, lost / total if total else 1.0)


def _answers(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The answers to one chunk from all partitions, in the order of its keys."""
    found = _column(table.sort_by("part"), name, kind)
    return np.concatenate(found) if found else np.zeros(0, kind)


def score_texts(documents: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model and under add-one word counts.

    ``trains`` is a condition on ``documents`` that says which rows the model learns from. Words are
    runs without white space with A-Z lower-cased; each text ends with one more token. Columns: the id,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.

    A null text is an empty one. Repeated rows are counted and scored each. If nothing trains the model,
    every token is the one unknown word, of probability 1.
    """
    spark = documents.sparkSession
    folder = shared_folder(spark)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                            F.coalesce(trains, F.lit(False)).alias("trains"))
    kind = rows.schema["id"].dataType.simpleString()
    chunks = saved(_chunks(small_batches(rows), kind), folder, "chunks")
    size = chunks.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    partitions = PARTITIONS << max(0, int(size / 4 / PARTITION_WORDS / PARTITIONS)).bit_length()

    def asked(keys_of: Callable[[Chunk], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in found:
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                    chunk = Chunk.of(row)
                    keys, places = keys_of(chunk)
                    counts = np.bincount(places[chunk.in_training()], minlength=len(keys)).astype(np.int32)
                    yield _table(_dealt(row["chunk"], keys, partitions, counts), ["part", "chunk", "keys", "v0"])

        plain = chunks.select("chunk", "vocabulary", "words", "bounds", "trains")
        return plain.mapInArrow(run, "part bigint, chunk bigint, keys binary, v0 binary")

    singles = saved(_total_counts(asked(lambda c: (c.vocabulary, c.words))), folder, "words")
    pairs = saved(_total_counts(asked(lambda c: c.pairs()[::3])), folder, "pairs")
    levels = _level(singles), _level(pairs)
    answers = singles.withColumn("pair", F.lit(False)).union(pairs.withColumn("pair", F.lit(True))).where("chunk >= 0")
    state = saved(_evaluated(chunks, answers, levels, partitions, kind), folder, "evaluated")
    return _finished(state, levels[0], kind).withColumnRenamed("id", id_column)


STATE = ("part bigint, chunk bigint, keys binary, v0 binary, v1 binary, v2 binary, ids array<{}>, "
         "numbers binary, texts binary, contexts binary")


def _evaluated(chunks: DataFrame, answers: DataFrame, levels: tuple[Level, Level], partitions: int, kind: str) -> DataFrame:
    """Scores of each chunk's texts but for the backoff factors, and its part in these factors."""
    single, double = levels

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        row = chunk.drop_columns(["ids"]).to_pylist()[0]
        own = Chunk.of(row)
        of_pairs = found.column("pair").to_numpy()
        one, two = found.filter(pa.array(~of_pairs)), found.filter(pa.array(of_pairs))
        count, pair_count = _answers(one, "totals", np.int64), _answers(two, "totals", np.int64)
        share = np.where(count > 0, kept(count, single.discounts) / max(single.total, 1), single.unknown)
        _, before, after, place = own.pairs()
        two = two.sort_by("part")
        first = np.concatenate([
            np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=len(total.as_py()) // 8)
            for bits, total in zip(two.column("first"), two.column("totals"), strict=True)
        ]).astype(bool)
        seen = pair_count > 0
        chance = np.where(seen, kept(pair_count, double.discounts) / np.maximum(count[before], 1), share[after])
        text = np.repeat(np.arange(len(own.trains)), np.diff(own.bounds))
        known = count[own.words]
        base = np.log10((known + 1) / (single.total + single.distinct + 1))
        numbers = [np.bincount(text, w, len(own.trains)) for w in (None, known > 0, base, np.log10(chance)[place])]
        # Backoff factors are still to come for unseen successors of known words.
        waits = (~seen & (count[before] > 0))[place]
        contexts, context = np.unique(before[place[waits]], return_inverse=True)
        asks = np.zeros(len(own.vocabulary), bool)
        asks[contexts] = True
        taken = np.bincount(before[first], chance[first], len(asks))
        lower = np.bincount(before[first], share[after[first]], len(asks))
        sent = np.flatnonzero(asks | (taken > 0))
        rows = _dealt(row["chunk"], own.vocabulary[sent], partitions, taken[sent], lower[sent], asks[sent])
        dealt = _table(rows, ["part", "chunk", "keys", "v0", "v1", "v2"])
        texts = {"part": [-1], "chunk": [row["chunk"]], "ids": chunk.column("ids"),
                 "numbers": [np.array(numbers, np.float64).tobytes()],
                 "texts": [text[waits].astype(np.int32).tobytes()], "contexts": [context.astype(np.int32).tobytes()]}
        schema = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), *((n, pa.binary()) for n in ("keys", "v0", "v1", "v2")),
                            ("ids", chunk.schema.field("ids").type), *((n, pa.binary()) for n in ("numbers", "texts", "contexts"))])
        tables = [pa.Table.from_batches([dealt]), pa.table(texts)]
        return pa.concat_tables([
            pa.table([t.column(f.name).cast(f.type) if f.name in t.column_names else pa.nulls(len(t), f.type) for f in schema],
                     schema=schema) for t in tables])

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, STATE.format(kind))


def _finished(state: DataFrame, single: Level, kind: str) -> DataFrame:
    """Work out the backoff factors and add them to the texts that wait for them."""

    def factors(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        keys = _column(table, "keys", np.uint64)
        place = np.unique(np.concatenate(keys), return_inverse=True)[1]
        taken, lower = (np.bincount(place, np.concatenate(_column(table, v, np.float64))) for v in ("v0", "v1"))
        factor = np.log10(np.maximum(1 - taken, 1e-300) / np.maximum(1 - lower, 1e-300))[place]
        parts = np.split(factor, np.cumsum([len(k) for k in keys])[:-1])
        asks = _column(table, "v2", bool)
        return pa.table({"part": table.column("part"), "chunk": table.column("chunk"),
                         "factors": pa.array([f[a].tobytes() for f, a in zip(parts, asks, strict=True)], pa.binary())})

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        factor = _answers(found, "factors", np.float64)
        ids = texts.column("ids").combine_chunks().flatten()
        tokens, known, base, score = np.frombuffer(texts.column("numbers")[0].as_py()).reshape(4, -1)
        text, context = (np.frombuffer(texts.column(n)[0].as_py(), np.int32) for n in ("texts", "contexts"))
        score = score + np.bincount(text, factor[context], len(score))
        total = np.full(len(score), single.total)
        return pa.table({"id": ids, "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "train_tokens": total, "base_score": base, "score": score})

    dealt = state.where("part >= 0").select("part", "chunk", "keys", "v0", "v1", "v2")
    found = dealt.groupBy("part").applyInArrow(factors, "part bigint, chunk bigint, factors binary")
    texts = state.where("part < 0").select("chunk", "ids", "numbers", "texts", "contexts")
    schema = f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(finish, schema)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
    return scores.withColumn("held_out", held_out)
