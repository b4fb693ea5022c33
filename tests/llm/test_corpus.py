"""The corpus operators on small made-up tables, against direct computations.

All texts, pages and labels here are invented for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group, without_benchmarks
from hiremap.llm import language_model
from hiremap.llm.archive import as_warc, derive_records, digest
from hiremap.llm.decontamination import find_leaks
from hiremap.llm.hashing import LETTERS, shingles, words
from hiremap.llm.jaccard_join import near_copies
from hiremap.llm.language_model import score_texts
from hiremap.llm.nearest_vectors import top_k
from hiremap.llm.packing import first_fit_decreasing, pack
from hiremap.llm.quality import fit_quality, score_quality
from hiremap.llm.repeated_passages import remove_repeats
from hiremap.llm.token_totals import TokenTotals, with_token_counts
from hiremap.llm.wrappers import extract_text

# Columns whose names the operators use inside, and odd rows: null, empty, blank, repeated, null id.
SCHEMA = "doc_id bigint, text string, id string, n string, removed string, score string, node string, ids string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z", "w", "v", "u") for i, t in rows], SCHEMA)


def prose(seed: int, n: int) -> str:
    """Made-up sentences of n words."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(3, 7))) for _ in range(n)]
    return ". ".join(" ".join(made[i : i + 8]).capitalize() for i in range(0, n, 8)) + "."


ODD = [(900, None), (901, ""), (902, " \n "), (903, "one two"), (904, "One  TWO"), (None, prose(1, 90)), (905, "é" * 5000)]


@pytest.fixture(scope="module")
def texts():
    base = [prose(seed, 90) for seed in range(12)]
    near = [re.sub(r"\w+\.$", f"other{i}.", base[0]) for i in range(5)]
    rows = list(enumerate([*base, *near, base[3].upper(), base[4], " ".join(base)]))
    return rows + ODD + [(5, base[5])]


def exact_components(rows, k, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    names = defaultdict(list)
    for i, r in enumerate(root):
        names[r].append(rows[i][0])
    smallest = {r: min((x for x in ids if x is not None), default=None) for r, ids in names.items()}
    return Counter((rows[i][0], len(sets[i]), smallest[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_copies_are_those_of_all_pairs(spark, texts, k, percent):
    found = near_copies(table(spark, texts), shingle_words=k, percent=percent)
    assert Counter(map(tuple, found.collect())) == exact_components(texts, k, percent)


def test_near_copies_in_several_blocks(spark, monkeypatch, texts):
    monkeypatch.setattr("hiremap.llm.jaccard_join.CELL_NODES", 2)
    found = near_copies(table(spark, texts))
    assert Counter(map(tuple, found.collect())) == exact_components(texts, 5, 80)


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_null(spark, scratch):
    rows = [(1, prose(1, 90)), (1, prose(1, 90)), (1, prose(2, 90)), (None, prose(1, 90)), (None, prose(3, 90)), (None, prose(3, 90)),
            (None, prose(2, 90)), (7, prose(4, 90)), (5, prose(4, 90))]
    table(spark, rows).repartition(3).write.parquet(f"{scratch}/copies")
    kept = one_of_each_group(spark, spark.read.parquet(f"{scratch}/copies"), "").collect()
    expected = [(1, prose(1, 90)), (1, prose(2, 90)), (None, prose(3, 90)), (5, prose(4, 90))]
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in expected)


def test_only_leaking_rows_go_when_ids_repeat_or_are_null(spark, scratch):
    item = prose(9, 40)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/tables/benchmark.parquet")
    leaking = [(None, f"{prose(1, 60)} {item}"), (4, f"{item} {prose(2, 60)}")]
    clean = [(None, prose(3, 90)), (4, prose(4, 90)), (5, None), (6, "")]
    table(spark, leaking + clean).repartition(3).write.parquet(f"{scratch}/docs")
    kept = without_benchmarks(spark, spark.read.parquet(f"{scratch}/docs"), f"{scratch}/tables")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(clean)


def test_packing_keeps_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*{i: t for i, t in texts}.items(), (950, prose(7, 4000)), (951, "  a\n\n b's <|endoftext|> ١٢ ß ")]
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for p in pack(table(spark, rows)).collect():
        pieces[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in rows:
        joined = [x for _, ids, _ in sorted(pieces[i]) for x in ids]
        assert joined == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert {total for _, _, total in pieces[i]} == {len(joined)}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_first_fit_decreasing_fills_sequences():
    sizes = [random.Random(3).randint(1, 2047) for _ in range(1)] + [random.Random(i).randint(1, 2047) for i in range(3000)]
    packed = first_fit_decreasing(sizes)
    assert sum(size for pieces in packed for _, _, size in pieces) == sum(sizes)
    assert len(packed) <= sum(sizes) / 2048 * 1.01 + 1
    assert first_fit_decreasing([]) == []


def test_repeats_are_cut_after_their_first_occurrence(spark):
    passage, rows = prose(50, 70), [(i, prose(60 + i, 80)) for i in range(6)]
    for i in (2, 4):
        rows[i] = (i, rows[i][1][:200] + " " + passage + " " + rows[i][1][200:])
    whole = dict(rows)
    clean = {r.doc_id: r for r in remove_repeats(table(spark, rows + ODD)).collect() if r.doc_id is not None}
    assert all(clean[i].text == text and clean[i].removed == [] for i, text in rows if i != 4)
    assert clean[900].text is None and clean[904].text == "One  TWO"
    cut = "".join(whole[4][s:e] for s, e in clean[4].removed)
    assert cut in whole[2] and len(cut) > 0.85 * len(passage)
    assert len(clean[4].text) >= len(whole[4]) - len(passage) - 3


def test_rows_that_share_an_id_or_have_none_lose_only_what_repeats(spark):
    passage = prose(55, 70)
    rows = [(1, passage), (None, f"{prose(56, 60)}\n{passage}"), (None, prose(57, 80)), (7, prose(58, 80)), (7, f"{prose(59, 60)}\n{passage}"),
            (8, prose(54, 80)), (8, prose(54, 80))]
    clean = Counter((r.doc_id, r.text) for r in remove_repeats(table(spark, rows)).collect())
    assert clean == Counter((i, t.replace(f"\n{passage}", "\n.")) for i, t in rows)  # the last full stop is in no word


def test_repeats_are_cut_to_the_word_in_texts_without_sentences(spark):
    plain = [re.sub(r"\W+", " ", prose(400 + i, 90)).lower().strip().split() for i in range(5)]
    passages = {1: plain[4][:50], 2: plain[4][60:80]}
    rows = [(0, " ".join(plain[0] + passages[1] + plain[0][::-1] + passages[2]))]
    rows += [(i, " ".join([*plain[i][:37], *passage, *plain[i][37:]])) for i, passage in passages.items()]
    rows.append((3, "la " * 60))
    clean = {r.doc_id: r for r in remove_repeats(table(spark, rows)).collect()}
    assert clean[0].text == rows[0][1] and clean[3].text == ("la " * 20).strip()
    for i, passage in passages.items():
        assert [rows[i][1][s:e] for s, e in clean[i].removed] == [" ".join(passage)]


def test_short_lines_are_cut_only_where_they_repeat_whole(spark):
    line = "Read more of our stories here"
    rows = [(i, f"{prose(500 + i, 30)}\n{line}\nI agree.\n{prose(510 + i, 30)}") for i in range(3)]
    rows.append((3, f"{prose(503, 30)} {line} {prose(513, 30)}"))
    clean = {r.doc_id: r for r in remove_repeats(table(spark, rows)).collect()}
    assert [[rows[i][1][s:e] for s, e in clean[i].removed] for i in range(4)] == [[], [line], [line], []]


def test_leaks_are_found_wherever_they_stand(spark):
    items = [(i, prose(200 + i, n)) for i, n in enumerate((12, 25, 25, 60))] + [(8, None), (9, "Two words"), (None, "")]
    rows = [(i, prose(300 + i, 120)) for i in range(8)]
    rows[1] = (1, rows[1][1][:100] + " " + items[1][1].upper() + " " + rows[1][1][100:])
    rows[3] = (3, items[3][1])
    rows[5] = (5, items[0][1] + "\n" + re.sub(r"\w+\.$", "changed.", items[2][1]))
    found = find_leaks(table(spark, rows + ODD), spark.createDataFrame(items, "item_id bigint, text string"))
    got = {(r.doc_id, r.item_id): r for r in found.collect()}
    assert set(got) == {(1, 1), (3, 3), (5, 0), (5, 2)}
    assert rows[1][1][got[1, 1].start : got[1, 1].end] == items[1][1].upper().rstrip(".")
    assert got[3, 3].similarity == 1 and 0.8 <= got[5, 2].similarity < 1
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(table(spark, rows), none).count() == 0


def test_changed_items_are_found_at_the_borders_of_a_text(spark):
    items = [(i, prose(600 + i, 25)) for i in range(10)]
    plain = [text.split() for _, text in items]
    changes = [lambda w: ["other", *w[1:]], lambda w: w[1:], lambda w: w[:-1], lambda w: [*w[:-1], "other"]]
    copies = [(i, " ".join(change(w))) for i, w in enumerate(plain) for change in changes]
    places = [lambda copy: copy, lambda copy: f"{prose(700, 60)} {copy}", lambda copy: f"{copy} {prose(700, 60)}"]
    rows = [(i, place(copy)) for i, copy in copies for place in places]
    found = find_leaks(table(spark, [(n, text) for n, (_, text) in enumerate(rows)]),
                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, i) for n, (i, _) in enumerate(rows)}


def test_best_vectors_are_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr("hiremap.llm.nearest_vectors.SLICE", 100)
    monkeypatch.setattr("hiremap.llm.nearest_vectors.GROUP", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (5, 8))
    vectors = np.round(centres[rng.integers(0, 5, 400)] + rng.normal(0, 0.05, (400, 8)), 2)  # rounded, so that ties occur
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [None] * 8), (920, [math.nan] * 8), (930, []), (None, [1.0] * 8), (940, [math.inf] + [0.0] * 7)]
    found = top_k(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0)
    whole = np.floor(vectors * 1024)
    expected = set()
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected
    twice = spark.createDataFrame(rows[:20] + rows[10:11], "vec_id bigint, embedding array<double>")
    matches = [r.vec_id for r in top_k(twice, F.col("vec_id") == 10).collect()]
    assert len(matches) == len(set(matches)) == 10
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert top_k(empty, F.lit(True)).count() == 0


def test_language_model_equals_a_direct_evaluation(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK", 300)
    end = "\n"
    rows = [(i, t) for i, t in texts if i is not None]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), end] for _, t in rows]
    trained = [t for (i, _), t in zip(rows, tokens, strict=True) if i % 4]
    single = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in zip([end, *t], t, strict=False))

    def kept(counts):
        often = Counter(counts.values())
        discounts = language_model.good_turing(np.array([0] + [often[r] for r in range(1, language_model.MOST + 2)]))
        return {k: float(language_model.kept(np.array([c]), discounts)[0]) for k, c in counts.items()}

    one, two, total = kept(single), kept(pairs), sum(single.values())
    unknown = 1 - sum(one.values()) / total

    def share(w):
        return one[w] / total if w in one else unknown

    seen = defaultdict(list)
    for v, w in pairs:
        seen[v].append(w)
    factor = {v: (1 - sum(two[v, w] for w in ws) / single[v]) / (1 - sum(map(share, ws))) for v, ws in seen.items()}

    def chance(v, w):
        return two[v, w] / single[v] if (v, w) in two else factor.get(v, 1) * share(w)

    for v in list(seen)[:20]:
        assert sum(chance(v, w) for w in [*single, "never seen"]) == pytest.approx(1)
    expected = sorted(
        (i, len(t), sum(w in single for w in t), total, sum(math.log10(chance(v, w)) for v, w in zip([end, *t], t, strict=False)))
        for (i, _), t in zip(rows, tokens, strict=True)
    )
    found = score_texts(table(spark, rows), F.col("doc_id") % 4 != 0).drop("base_score").collect()
    for got, want in zip(sorted(map(tuple, found)), expected, strict=True):
        assert got == pytest.approx(want)
    assert score_texts(table(spark, []), F.lit(True)).count() == 0
    assert {r.score for r in score_texts(table(spark, rows), F.lit(False)).collect()} == {0.0}


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(2)
    junk = [" ".join(w + rng.choice(["%%", "$$", "##"]) for w in prose(i, 60).split()) for i in range(300, 420)]
    rows = [*enumerate(prose(i, 60) for i in range(120)), *enumerate(junk, 120)]
    labels = [(i, int(i < 120)) for i in range(240) if i % 3] + [(None, 1), (7, None)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    documents = table(spark, rows + ODD)
    scores = score_quality(documents, fit_quality(documents, labels)).collect()
    held = [(r.score >= 0.5) == (r.doc_id < 120) for r in scores if r.doc_id is not None and r.doc_id < 240 and r.doc_id % 3 == 0]
    assert len(held) == 80 and sum(held) >= 76
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == len(rows) + len(ODD)
    unlabelled = score_quality(documents, fit_quality(documents, labels.limit(0)))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_articles_are_read_through_the_wrapper(spark):
    def page(i, story, inner="div", more=""):
        menu = "<div class='top-menu'><a href=/>Home</a> | <a href=/b>About</a></div>"
        body = "".join(f"<p>{p} &amp; more<br>so</p>" for p in story)
        return (i, f"https://{inner}.example.org/{i}", f"<html><head><title>T</title><style>p{{}}</style></head><body>{menu}"
                f"<{inner} id='story-{i}'><h1>Head {i}</h1>{body}{more}</{inner}><div class=comments><p>Nice!</p></div>"
                f"<div><span>Made by us</span></div><footer>Foot</footer>")

    stories = {i: [prose(i * 9 + j, 30) for j in range(1 + i % 4)] for i in range(24)}
    pages = [page(i, s, "div" if i % 2 else "article", "<aside>Buy</aside><form><p>Send</p></form>") for i, s in stories.items()]
    odd = [(900, None, None), (901, "no address", ""), (902, None, "plain words"), (903, "http://x.org", "<p>cut <b>off</b> he<a hre")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages + odd, "page_id bigint, url string, html string")).collect()}
    for i, story in stories.items():
        assert found[i] == " ".join([f"Head {i}", *(f"{p} & more so" for p in story)])
    assert [found[i] for i in (900, 901, 902, 903)] == ["", "", "plain words", "cut off he"]


def test_each_template_of_a_host_keeps_its_articles(spark):
    kinds = [("<article>", "</article>"), ("<main>", "</main>"), ("<div class=story>", "</div>"), ("<section><div>", "</div></section>")]
    stories = {i: prose(800 + i, 40) for i in range(40)}
    pages = [(i, "http://mixed.org/" if i % 8 < 4 else None, f"<div class=menu><p>Home</p></div>{kinds[i % 4][0]}<p>{story}</p>{kinds[i % 4][1]}")
             for i, story in stories.items() if i % 4 < 3 or i < 8]
    found = extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: stories[i] for i, _, _ in pages}


def test_equal_texts_within_articles_stay_on_any_number_of_pages(spark):
    pages = [(i, f"http://{kind}.org/", f"<{kind}><h2>Summary</h2><p>{prose(900 + i, 20)}</p></{kind}>")
             for kind in ("article", "main") for i in range(12)]
    found = extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert len(found) == 24 and all(r.text == f"Summary {prose(900 + r.page_id, 20)}" for r in found)


def test_derived_records_refer_to_their_response(spark):
    schema = "record_id string, target_uri string, date string, headers string, payload string, payload_digest string"
    rows = [("<urn:uuid:1>", "http://a.org", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x", "<p>Hé<p>you", None),
            (None, None, None, None, None, "sha1:ABC")]
    records = derive_records(spark.createDataFrame(rows, schema))
    meta, text = sorted(records.where("refers_to is not null").collect(), key=lambda r: r.type, reverse=True)[::-1][::-1]
    meta, text = (meta, text) if meta.type == "metadata" else (text, meta)
    assert text.block == "Hé\nyou" and text.content_length == 7 and text.block_digest == digest("Hé\nyou".encode())
    assert text.record_id in meta.block and "source-header: Server: x" in meta.block
    assert meta.source_digest == text.source_digest == digest("<p>Hé<p>you".encode())
    assert {r.source_digest for r in records.where("refers_to is null").collect()} == {"sha1:ABC"}
    assert records.count() == 4 and as_warc(records).where("value like 'WARC/1.1%'").count() == 4


def test_token_totals_count_each_batch_once(spark, scratch):
    totals = TokenTotals(spark, f"{scratch}/totals")
    schema = "source string, lang string, tokenizer string, tokens bigint, sign int"
    first = spark.createDataFrame([("a", "en", "v1", 5, 1), ("a", "en", "v1", 7, 1), (None, "en", "v1", None, 1)], schema)
    revised = spark.createDataFrame([("a", "en", "v1", 5, -1), ("a", "en", "v2", 6, 1), (None, "en", "v1", None, -1)], schema)
    assert totals.totals().count() == 0
    assert [totals.commit(*b) for b in (("1/a", first), ("2", revised), ("2", revised), ("1/a", first))] == [True, True, False, False]
    assert sorted(map(tuple, totals.totals().collect())) == [("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6)]
    counted = with_token_counts(table(spark, [(1, "a b"), (2, None)])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.tokens) for r in counted] == [(1, 2), (2, 0)]


def test_hashes_do_not_depend_on_neighbouring_texts():
    texts = ["A b c", None, "", "c d", "b c", "x" * 300_000 + " b c"]
    found = words(pa.array(texts), LETTERS)
    assert np.diff(found.bounds).tolist() == [3, 0, 0, 2, 2, 3]
    runs, sizes = shingles(found, 2)
    assert sizes.tolist() == [2, 0, 0, 1, 1, 2]
    last = [runs[found.bounds[i + 1] - 2] for i in (0, 4, 5)]
    assert len(set(last)) == 1 and runs[found.bounds[3]] not in last


@pytest.mark.parametrize("operator", [near_copies, pack, remove_repeats])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_class_names_and_deep_nesting_leave_the_article(spark):
    menu, body = "<nav><ul><li>Home</li></ul></nav>", "<h1>Title {0}</h1><p>" + prose(70, 60) + " {0}</p>"
    around = ['<body class="has-sidebar"><article>{}</article></body>', '<div class="with-sidebar"><main>{}</main></div>',
              '<article class="social-science">{}</article>', "<div>" * 1000 + "<article>{}</article>" + "</div>" * 1000, "<div>" * 1500 + "{}"]
    rows = [(i, f"https://h{i}.example/{n}", menu + frame.format(body.format(n)) + "<footer>About us</footer>")
            for i, frame in enumerate(around) for n in range(3)]
    rows = [(i, u, h.replace("<footer>About us</footer>", "") if i == 4 else h) for i, u, h in rows]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    expected = {u: f"Title {u[-1]} {prose(70, 60)} {u[-1]}" for _, u, _ in rows}
    assert {r.url: r.text for r in found.collect()} == expected
