"""Keyed dedupe, idempotent upserts and the offer streams."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hiremap.operators.dedupe import SortKey, keep_first, keep_first_without, latest, smallest
from hiremap.plans import staging
from hiremap.plans.current_offers import upsert_offers
from hiremap.sinks import Warehouse
from hiremap.sources import read_raw
from hiremap.sources.schemas import OFFER_RAW_SCHEMA


def test_keep_first_matches_sorting(spark):
    rows = [
        ("k1", 3, None, "b"),
        ("k1", 3, None, "a"),
        ("k1", 2, 9, "a"),
        ("k2", None, 1, None),
        ("k2", None, 1, "x"),
        ("k2", 1, None, "z"),
        ("k3", 5, 5, None),
    ]
    df = spark.createDataFrame(rows, "k string, a int, b int, c string")
    got = keep_first(df, ["k"], [latest("a"), SortKey("b", descending=True, nulls_last=True), smallest("c")])
    # Brute force: sort each key's rows by the same rule in Python.
    def key(r):
        return (r[1] is None, -(r[1] or 0), r[2] is None, -(r[2] or 0), r[3] is not None, r[3] or "")

    expected = {}
    for r in sorted(rows, key=key):
        expected.setdefault(r[0], r)
    assert sorted(map(tuple, got.collect())) == sorted(expected.values())


def test_dedupe_is_idempotent(spark, sf0001):
    raw = read_raw(spark, sf0001, "offres")
    once = staging.dedupe_offers(raw)
    again = staging.dedupe_offers(once.drop("offre_id"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def _runs(raw):
    return [r[0] for r in raw.select("run_date").distinct().orderBy("run_date").collect()]


def _chunks(runs, n):
    """Split the run dates into ``n`` consecutive groups."""
    size = -(-len(runs) // n)
    return [runs[i : i + size] for i in range(0, len(runs), size)]


def test_upsert_run_by_run_equals_dedupe(spark, sf0001, scratch):
    raw = read_raw(spark, sf0001, "offres")
    runs = _runs(raw)
    tables = Warehouse(spark, scratch), "run_by_run"
    # The first runs one load each, in date order, then the rest in a few loads;
    # one load is applied twice.
    loads = [[d] for d in runs[:4]] + _chunks(runs[4:], 3)
    for i, days in enumerate(loads):
        view = upsert_offers(*tables, raw.where(F.col("run_date").isin(days)))
        if i == 2:
            before = sorted(map(tuple, view.collect()), key=repr)
            view = upsert_offers(*tables, raw.where(F.col("run_date").isin(days)))
            assert sorted(map(tuple, view.collect()), key=repr) == before
    final = sorted(map(tuple, view.collect()), key=repr)
    deduped = staging.dedupe_offers(raw).drop("offre_id")
    expected_view = staging.stage_offers(deduped).join(
        staging.dedupe_offers(raw).select("offre_id", "run_date"), "offre_id"
    )
    assert final == sorted(map(tuple, expected_view.collect()), key=repr)
    assert len({r[0] for r in final}) == len(final)


def test_upsert_out_of_order_and_all_at_once_agree(spark, sf0001, scratch):
    raw = read_raw(spark, sf0001, "offres")
    runs = _runs(raw)
    warehouse = Warehouse(spark, scratch)
    # Newest loads first, oldest last.
    for days in reversed(_chunks(runs, 3)):
        view_b = upsert_offers(warehouse, "backwards", raw.where(F.col("run_date").isin(days)))
    at_once = upsert_offers(warehouse, "at_once", raw)
    assert sorted(map(tuple, view_b.collect()), key=repr) == sorted(map(tuple, at_once.collect()), key=repr)


def _offer(offer, created, run, title):
    """A made-up raw offer."""
    values = {"id_offre": offer, "date_creation": created, "run_date": run, "intitule": title}
    return tuple(values.get(name) for name in OFFER_RAW_SCHEMA.fieldNames())


def _land_runs(spark, sf0001, folder, groups):
    """Write one file per group of run dates into ``folder``."""
    raw = read_raw(spark, sf0001, "offres")
    for days in groups:
        raw.where(F.col("run_date").isin(days)).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, f"runs_from={days[0].isoformat()}")
        )


def test_wide_column_is_read_only_to_break_ties(spark, scratch):
    order = [latest("day"), smallest("a"), smallest("text"), smallest("b"), smallest("c")]
    rows = [
        ("one", 1, "x", "t", "p", None),
        ("one", 2, "y", "t", "q", None),
        ("repeated", 1, "x", "t", "p", None),
        ("repeated", 1, "x", "t", "p", None),
        ("text differs alone", 1, "x", "t", "p", "r"),
        ("text differs alone", 1, "x", "s", "p", "r"),
        ("text decides", 1, "x", "t", "p", "r"),
        ("text decides", 1, "x", "s", "q", "r"),
        ("text decides", 1, "x", None, "z", None),
        ("nulls change places", 1, "x", "t", "p", None),
        ("nulls change places", 1, "x", "s", None, "p"),
        ("older tie", 1, "x", "t", "p", None),
        ("older tie", 1, "x", "s", "q", None),
        ("older tie", 2, "x", "t", "r", None),
    ]
    schema = "k string, day int, a string, text string, b string, c string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/ties")
    ties = spark.read.parquet(f"{scratch}/ties")
    expected = keep_first(ties, ["k"], order).drop("text")
    got = keep_first_without(ties, ["k"], order, "text")
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_wide_column_is_not_shuffled_without_ties(spark, scratch):
    spark.range(2000).selectExpr("id % 500 as k", "id as day", "repeat(uuid(), 300) as text", "id as b").write.parquet(
        f"{scratch}/wide"
    )
    wide = spark.read.parquet(f"{scratch}/wide")
    got = keep_first_without(wide, ["k"], [latest("day"), smallest("text"), smallest("b")], "text")
    assert got.count() == 500
    got.collect()
    final, initial = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")
    assert "text" in initial
    assert "text" not in final
