"""Spans of repeated passages are merged before they are joined with the documents."""

from __future__ import annotations

import random

import pyarrow as pa

from hiremap.llm import repeated_passages
from hiremap.llm.repeated_passages import cut, merged_spans, remove_repeats

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def test_merged_spans_are_those_that_are_cut():
    chance = random.Random(3)
    starts = [[chance.randrange(200) for _ in range(chance.randrange(12))] for _ in range(300)]
    lists = [[], *[[(s, s + chance.randrange(1, 25)) for s in some] for some in starts], []]
    column = pa.array([[{"start": s, "end": e} for s, e in spans] for spans in lists], SPANS)
    for part, expected in ((column, lists), (column.slice(7, 50), lists[7:57]), (column.slice(0, 1), [[]]), (column.slice(0, 0), [])):
        merged = [[(s["start"], s["end"]) for s in spans] for spans in merged_spans(part).to_pylist()]
        assert merged == [cut("", spans)[1] for spans in expected]


def test_a_repeated_passage_is_one_span_for_the_join(spark, monkeypatch):
    sizes, save = [], repeated_passages.saved

    def noted(df, folder, name):
        out = save(df, folder, name)
        if name == "spans":
            sizes.extend(len(r.removed) for r in out.collect())
        return out

    monkeypatch.setattr(repeated_passages, "saved", noted)
    passage = " ".join(f"word{i}" for i in range(200))
    rows = [(1, f"one starts {passage} so ends"), (2, f"two begins {passage} then stops"), (3, None), (4, "")]
    clean = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [clean[i].text for i in (1, 2, 3, 4)] == [rows[0][1], "two begins  then stops", None, ""]
    assert sizes == [1]
