"""Line index, centroid clusters and filter audit on small made-up tables, against direct computations.

All texts, labels and vectors here are invented for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from hiremap.llm.centroid_clusters import borders, clusters, nearest
from hiremap.llm.cuckoo import CuckooFilter
from hiremap.llm.filter_audit import audit, fair_shares
from hiremap.llm.repeated_lines import LineIndex

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# ---------------------------------------------------------------- cuckoo filter


def test_filter_finds_all_added_keys_and_few_others():
    rng = np.random.default_rng(1)
    keys, others = rng.integers(0, 1 << 63, (2, 20_000), dtype=np.uint64)
    held = CuckooFilter.sized_for(5_000)  # filled fourfold, so that buckets must grow
    for part in np.split(keys, 40):
        held.add(part)
    assert held.contains(keys).all()
    assert held.contains(others).mean() < 0.01
    held.remove(keys[:10_000])
    assert held.contains(keys[10_000:]).mean() > 0.99
    assert held.contains(keys[:10_000]).mean() < 0.01


# ---------------------------------------------------------------- line index


def without_repeats(rows: list[tuple]) -> Counter:
    """The rule itself, over all rows at once."""
    holders = defaultdict(set)
    last = 1 << 62  # rows without an id come last

    def key(line):
        core = lower(line.strip(SPACE))
        return core if len(core) >= 10 else None

    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if key(line):
                holders[key(line)].add(last if i is None else i)
    out = []
    for i, text, extra in rows:
        lines = (text or "").split("\n")
        own = last if i is None else i
        kept = [x for x in lines if not key(x) or min(holders[key(x)]) == own]
        out.append((i, "\n".join(kept), extra, len(lines), len(lines) - len(kept)))
    return Counter(out)


def made_up_documents(seed: int, ids: range) -> list[tuple]:
    rng = random.Random(seed)
    common = [f"A common line number {n}" for n in range(15)] + ["short", "ééééééééé", "éééééééééé", " padded  "]
    rows = []
    for i in ids:
        lines = [rng.choice(common) if rng.random() < 0.6 else f"only here {i} {rng.random()}" for _ in range(rng.randint(0, 12))]
        lines = [rng.choice([x, x.upper() if x.isascii() else x, f"\t{x}\r"]) for x in lines]
        rows.append((i, "\n".join(lines), "x"))
    return rows


ODD = [(None, "A common line number 3\nheld only without an id"), (None, "held only without an id"), (700, None), (701, ""),
       (702, "\n\n"), (703, "only in two rows of one id"), (703, "ONLY in two rows of one id\nA common line number 1"),
       (704, "long " * 100_000 + "\nA common line number 2")]
SCHEMA = "doc_id bigint, text string, id string"


def cleaned(spark, index, rows):
    return Counter(map(tuple, index.clean(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text", "id", "n_lines", "n_dropped").collect()))


def test_lines_follow_documents_that_come_and_go(spark, scratch):
    index = LineIndex(spark, f"{scratch}/lines")
    odd = [(i, t, "x") for i, t in ODD]
    first, second, third = made_up_documents(1, range(50, 90)), made_up_documents(2, range(50)) + odd, made_up_documents(3, range(90, 110))
    assert index.add("first", spark.createDataFrame(first, SCHEMA))
    assert cleaned(spark, index, first) == without_repeats(first)
    assert index.add("second", spark.createDataFrame(second, SCHEMA))
    assert not index.add("second", spark.createDataFrame(second, SCHEMA))
    assert cleaned(spark, index, first + second) == without_repeats(first + second)

    gone = {*range(0, 60, 2), None, 9999}
    assert index.remove("deletions", spark.createDataFrame([(i,) for i in gone], "doc_id bigint"))
    assert not index.remove("deletions", spark.createDataFrame([(1,)], "doc_id bigint"))
    left = [r for r in first + second if r[0] not in gone]
    assert cleaned(spark, index, left) == without_repeats(left)
    assert index.add("third", spark.createDataFrame(third, SCHEMA))
    assert cleaned(spark, index, left + third) == without_repeats(left + third)


def test_no_documents_have_no_lines(spark, scratch):
    index = LineIndex(spark, f"{scratch}/lines")
    assert index.add("none", spark.createDataFrame([], SCHEMA))
    assert not cleaned(spark, index, [])
    rows = made_up_documents(4, range(5))
    assert index.add("some", spark.createDataFrame(rows, SCHEMA))
    assert cleaned(spark, index, rows) == without_repeats(rows)


# ---------------------------------------------------------------- centroid clusters


def test_tournament_finds_the_smallest_of_the_nearest():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-3, 4, (12, 3))
    centroids[7] = centroids[2]
    x = rng.integers(-4, 5, (5000, 3))  # small numbers, so that many distances are equal
    away = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (nearest(x, *borders(centroids)) == away.argmin(axis=1)).all()


def plain_clusters(rows, count, rounds, length, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:count]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[place(v)[1]].append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(c) // len(vs) for c in zip(*vs, strict=True)]
    found = [(i, *place(v)[::-1]) for i, v in kept]
    own = defaultdict(int)
    for _, c, d in found:
        own[c] += d
    return Counter((i, c, d, own[c], sum(own.values()), tuple(centroids[c])) for i, c, d in found)


@pytest.mark.parametrize("size", [0, 3, 300])
def test_clusters_are_those_of_plain_arithmetic(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=4), 1)]) for i in range(size)]
    rows += rows[:20] + [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4),
                         (904, [float("-inf"), 0.0, 0.0, 0.0]), (905, [0.5] * 5)] + [(None, [0.25, 0.5, -0.5, 1.0])] * bool(size)
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, cluster int")
    found = clusters(table, count=7, rounds=3, length=4, scale=16).collect()
    assert Counter((*r[:-1], tuple(r[-1])) for r in found) == plain_clusters(rows, 7, 3, 4, 16)


# ---------------------------------------------------------------- filter audit


def test_fair_shares_are_means_over_all_orders():
    rng = random.Random(5)
    held = [rng.randint(0, 50) for _ in range(32)]
    removed = [sum(n for bits, n in enumerate(held) if bits & s) for s in range(32)]
    sums = [0] * 5
    for order in permutations(range(5)):
        before = 0
        for i in order:
            sums[i] += removed[before | 1 << i] - removed[before]
            before |= 1 << i
    assert fair_shares(removed) == [Fraction(x, 120) for x in sums]


def plain_audit(docs, labels):
    fails = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in docs)
        fails.append((lang or "", i, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": smaller}))
    good = {i for i, q, _ in labels if q == 1 and i is not None}  # a label without an id is nobody's
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    out = set()
    for part in {f[0] for f in fails}:
        own = [(i, f) for p, i, f in fails if p == part]
        rows, total = [], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                here = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                failing = sum(f[name] for _, f in own)
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in own)
                total[name] += len(here)
                rows.append((part, "".join(order), step, len(left), len(here), failing - len(here), alone,
                             sum(i in good for i, _ in here), sum(i in toxic for i, _ in here)))
        out |= {(*r, total[r[1][r[2] - 1]]) for r in rows}
    return out


def test_audit_counts_what_each_order_removes(spark):
    rng = random.Random(6)
    docs = []
    for i in range(60):
        words = [f"w{rng.randint(0, rng.choice([40, 4000]))}" for _ in range(rng.choice([20, 199, 200, 300]))]
        text = " ".join(words) + rng.choice(["", "", " #", " |x", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3])
        docs.append((i, text, rng.choice(["en", "fr", None, ""])))
    docs += [(100 + i, docs[i * 3][1], "en") for i in range(15)]
    docs += [(7, docs[7][1], "fr"), (None, docs[1][1], "fr"), (None, "alone", "fr"), (None, "alone", "de"), (200, None, "de"), (201, "", "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 110, 2)] + [(None, 1, 1)]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, lang string, part string, failed int")
    found = audit(table, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    assert len(found) == len(set(found)) == 600 * 4
    assert set(map(tuple, found)) == plain_audit(docs, labels)
    assert not audit(table.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count()
