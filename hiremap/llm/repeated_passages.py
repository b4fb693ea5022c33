"""Removing passages that repeat across documents, found by hashing runs of words.

Every run of ``least_words`` words that an earlier place holds is removed, wherever it starts and ends.
To compare all runs of all documents would take more room than the documents. So shorter runs are
compared first, picked by their own hashes such that each run of ``least_words`` words holds at least
one (winnowing). Around those that occur again, runs are compared in full: one for each within a
passage, and all that hold it at the passage's ends, so that these are found to the word.

Whole lines of at least LEAST_LINE words are compared as well, so that menus, notices and other
short lines that documents share go too.

Case, punctuation and white space do not count. Of equal runs the one in the document with the
smallest id stays, and there the first. Shorter phrases within a line may repeat freely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.hashing import LETTERS, Words, batches, character_counts, run_hashes, text_bytes, word_borders, words
from hiremap.llm.scratch import discard, saved, shared_folder, texts_of

LEAST_WORDS = 20
LEAST_LINE = 5  # words; shorter lines, such as answers and headings, are no sign of a copy
ROW, SPANS = "key of the row", "key of the removed spans"  # no column of a documents table has these names


def _same(a: str, b: str) -> Column:
    """Whether two keys are equal; a null id equals another."""
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.part") == F.col(f"{b}.part"))


def _runs(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within a text."""
    places = np.arange(max(0, len(found.hashes) - size + 1))
    stops = np.repeat(found.bounds[1:], np.diff(found.bounds))
    places = places[places + size <= stops[places]]
    return places, run_hashes(found.hashes, places, places + size)


def _window(least_words: int) -> int:
    """Neighbouring short runs of which one is picked; together they are ``least_words`` long."""
    return max(1, 2 * least_words // 5)


def picked_runs(found: Words, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the short runs that have the least hash of a window."""
    window = _window(least_words)
    places, hashes = _runs(found, least_words - window + 1)
    if len(places) < window:
        return places[:0], hashes[:0]
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    picked = np.unique(least + np.arange(len(least)))
    return places[picked], hashes[picked]


def short_lines(found: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of the whole lines that are too short to hold a run of ``least_words`` words."""
    breaks = np.zeros(len(found.data) + 1, np.int64)
    np.cumsum((found.data == 10) | (found.data == 13), out=breaks[1:])
    opens = np.ones(len(found.hashes), bool)
    opens[1:] = breaks[found.starts[1:]] > breaks[found.ends[:-1]]
    opens[found.bounds[found.bounds < len(opens)]] = True
    places = np.flatnonzero(opens)
    stops = np.append(places, len(opens))[1:]
    fits = (stops - places >= LEAST_LINE) & (stops - places < least_words)
    places, stops = places[fits], stops[fits]
    return places, stops, run_hashes(found.hashes, places, stops)


def units(texts: pa.Array, known: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, start and end (in characters of its text) of ``known`` lines and of the runs around known short ones."""
    found = words(pc.utf8_lower(texts), LETTERS)
    data, offsets = text_bytes(texts)
    starts, ends = word_borders(data, offsets, LETTERS)  # the same words, before lower-casing
    places, hashes = picked_runs(found, least_words)
    again = np.isin(hashes, known)
    owner = np.searchsorted(found.bounds, places, side="right")
    linked = again[1:] & again[:-1] & (owner[1:] == owner[:-1])
    inside = np.append(False, linked) & np.append(linked, False) if len(places) else again
    places, reach = places[again], np.where(inside[again], 0, _window(least_words) - 1)
    near = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(near, np.maximum(places - reach, 0), 1)
    np.add.at(near, places + 1, -1)
    places, hashes = _runs(found, least_words)
    chosen = np.cumsum(near)[places] > 0
    lines, line_stops, line_hashes = short_lines(found, least_words)
    again = np.isin(line_hashes, known)
    stops = np.concatenate((places[chosen] + least_words, line_stops[again]))
    places = np.concatenate((places[chosen], lines[again]))
    hashes = np.concatenate((hashes[chosen], line_hashes[again]))
    text = np.searchsorted(found.bounds, places, side="right") - 1
    before = character_counts(data)
    base = before[offsets[text]]
    return text, hashes.view(np.int64), before[starts[places]] - base, before[ends[stops - 1]] - base


def merged_spans(spans: pa.Array) -> pa.Array:
    """The lists of spans, each sorted and with those merged that touch or overlap."""
    sizes = pc.list_value_length(spans).to_numpy(zero_copy_only=False)
    start, end = (pc.struct_field(spans.flatten(), name).to_numpy(zero_copy_only=False) for name in ("start", "end"))
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((start, text))
    # Each text's places are shifted past those of the text before, so that one pass merges the spans of all.
    shift = text * (end.max(initial=0) + 2)
    start, reach = (start + shift)[order], np.maximum.accumulate((end + shift)[order])
    opens = np.append(True, start[1:] > reach[:-1] + 1)[: len(start)]
    closes = np.append(opens[1:], True)[: len(start)]
    parts = pa.StructArray.from_arrays([pa.array(start[opens] - shift[opens]), pa.array(reach[closes] - shift[closes])], ["start", "end"])
    bounds = np.append(0, np.cumsum(np.bincount(text[opens], minlength=len(sizes))))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)


def cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the spans, and the spans merged where they touch or overlap."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    kept, at = [], 0
    for start, end in merged:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]]).strip(), merged


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """All rows and columns of ``documents``, with repeated passages cut from the text.

    The new column ``removed`` lists their start and end in the original text, in characters; it is
    empty for an untouched text, which stays as it was. A column of that name is replaced.

    Null texts stay null. Rows with a null id rank last. Rows that share an id, or have none, are
    documents of their own; only those that share the text as well count as one and keep the same.
    """
    spark = documents.sparkSession
    folder = shared_folder(spark)

    def key_of(name: str, text: str) -> Column:
        """Tells rows apart and puts them in order: null ids last, then the id, then a hash of the text."""
        return F.struct(F.isnull(name).alias("unnamed"), F.col(name).alias("id"), F.hash(F.col(text).cast("string")).alias("part"))

    texts = texts_of(documents, id_column, text_column)
    texts = texts.select(key_of("id", "text").alias("id"), "text")
    kind = texts.schema["id"].dataType.simpleString()

    def short(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in batches(batch, "text"):
                seen = words(pc.utf8_lower(part.column("text")), LETTERS)
                places, hashes = picked_runs(seen, least_words)
                lines, _, line_hashes = short_lines(seen, least_words)
                places, hashes = np.concatenate((places, lines)), np.concatenate((hashes, line_hashes))
                ids = part.column("id").take(pa.array(np.searchsorted(seen.bounds, places, side="right") - 1))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], ["id", "run"])

    def full(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in batches(batch, "text"):
                known = part.column("runs").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                text, unit, start, end = units(part.column("text"), known, least_words)
                ids = part.column("id").take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (unit, start, end))], ["id", "unit", "start", "end"])

    def merge(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            yield pa.RecordBatch.from_arrays([batch.column("id"), merged_spans(batch.column("removed"))], ["id", "removed"])

    # Joins of written tables, so that Spark can split the partition of a very common run.
    runs = saved(texts.mapInArrow(short, f"id {kind}, run bigint"), folder, "runs")
    often = saved(runs.groupBy("run").agg(F.count("*").alias("times")).where("times > 1").select("run"), folder, "often")
    marked = runs.join(often, "run").groupBy(F.col("id").alias("marked")).agg(F.collect_set("run").alias("runs"))
    marked = saved(marked, folder, "marked")
    discard(runs)
    near = texts.join(marked, _same("id", "marked")).select("id", "text", "runs")
    repeated = saved(near.mapInArrow(full, f"id {kind}, unit bigint, start bigint, end bigint"), folder, "repeated")
    first = repeated.groupBy("unit").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("times"))
    first = saved(first.where("times > 1").drop("times"), folder, "first")
    # Where words repeat at once ("la la la"), equal runs overlap; what the first of them covers stays.
    apart = F.col("start") >= F.col("first.start") + F.col("end") - F.col("start")
    spans = (
        repeated.join(first, "unit")
        .where(~_same("id", "first.id") | apart)
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "end")).alias("removed"))
    )
    # A span for each run would be more to join with the documents than the few that they make together.
    spans = saved(spans.mapInArrow(merge, spans.schema), folder, "spans").withColumnRenamed("id", SPANS)
    discard(repeated)
    discard(first)
    rest = documents.drop("removed")
    joined = rest.withColumn(ROW, key_of(id_column, text_column)).join(spans, _same(f"`{ROW}`", f"`{SPANS}`"), "left")
    joined = joined.drop(ROW, SPANS)
    return _without(joined, text_column)


def _without(joined: DataFrame, text_column: str) -> DataFrame:
    at = joined.columns.index(text_column)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            touched = batch.column(batch.num_columns - 1)
            texts, removed = [], []
            for text, spans in zip(batch.column(at), touched, strict=True):
                if not spans.is_valid:
                    texts.append(text.as_py())
                    removed.append([])
                    continue
                left, merged = cut(text.as_py() or "", [(s["start"], s["end"]) for s in spans.as_py()])
                texts.append(left)
                removed.append([{"start": s, "end": e} for s, e in merged])
            columns = [*batch.columns[:-1], pa.array(removed, touched.type)]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return joined.mapInArrow(run, joined.schema)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier documents hold, and where these were."""
    clean = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    cut_length = "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
    return clean.select("doc_id", "text", "removed", F.expr(cut_length).alias("removed_chars"))
