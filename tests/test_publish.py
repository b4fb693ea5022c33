"""Sinks, landing, checks, lifecycle rules and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.operators.lifecycle import RetentionRules, check_file_integrity, landed_files, retention_plan
from hiremap.sinks import Warehouse, load_stock_snapshot, write_clustered, write_run_partition
from hiremap.sources import partition_range, read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_partition_rerun_replaces_only_its_dates(spark, scratch):
    path = os.path.join(scratch, "landed")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = spark.createDataFrame([("a", d1), ("b", d2)], "v string, run_date date")
    write_run_partition(first, path)
    rerun = spark.createDataFrame([("c", d2)], "v string, run_date date")
    write_run_partition(rerun, path)
    got = sorted((r["v"], str(r["run_date"])) for r in spark.read.parquet(path).collect())
    assert got == [("a", "2024-01-01"), ("c", "2024-01-02")]


def test_land_offer_pages_job(spark, sf0001):
    landed = jobs.land_offer_pages(spark, sf0001)
    first = landed.count()
    assert landed.columns[0] == "run_date"
    assert jobs.land_offer_pages(spark, sf0001).count() == first > 0


def test_stock_load_reports_rows(spark, sf0001, scratch):
    raw = read_raw(spark, sf0001, "etablissements")
    path = os.path.join(scratch, "stock")
    assert load_stock_snapshot(raw, path) == raw.count()
    assert load_stock_snapshot(raw, path) == raw.count()
    assert spark.read.parquet(path).count() == raw.count()


def test_documented_table_keeps_descriptions_and_tags(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    out = wh.write_documented_table(
        df, "marts", "documented_probe", "Probe table.", {"k": "Key.", "v": "Value."}, {"owner": "team"}
    )
    assert out.count() == 1
    cols = {c.name: c.description for c in spark.catalog.listColumns("documented_probe", "marts")}
    assert cols == {"k": "Key.", "v": "Value."}
    assert spark.catalog.getTable("marts.documented_probe").description == "Probe table."
    props = {r[0]: r[1] for r in spark.sql("SHOW TBLPROPERTIES marts.documented_probe").collect()}
    assert props.get("tag.owner") == "team"
    with pytest.raises(ValueError):
        wh.write_documented_table(df, "marts", "undocumented", "T", {"k": "Key."}, {})


def test_mart_rebuild_never_appends(spark, sf0001):
    first = jobs.job_market_mart(spark, sf0001).count()
    assert jobs.job_market_mart(spark, sf0001).count() == first
    assert spark.table("marts.mart_job_market").count() == first


def test_clustered_write_prunes_partitions(spark, scratch):
    rows = [(f"o{i}", dt.date(2024, 1 + i % 3, 1), f"{i % 5:02d}", "62.01Z") for i in range(30)]
    df = spark.createDataFrame(rows, "offre_id string, mois date, code_departement string, code_naf string")
    path = os.path.join(scratch, "clustered")
    write_clustered(df, path, ["mois"], ["code_departement", "code_naf"])
    names = sorted(n for n in os.listdir(path) if not n.startswith("."))
    assert names == ["_SUCCESS", "mois=2024-01-01", "mois=2024-02-01", "mois=2024-03-01"]
    one = spark.read.parquet(path).where(F.col("mois") == dt.date(2024, 2, 1))
    assert one.count() == 10
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(mois" in plan


def test_bounded_read_refuses_missing_bounds(spark, sf0001):
    raw = read_raw(spark, sf0001, "offres")
    with pytest.raises(ValueError):
        partition_range(raw, "run_date", None, "2024-03-31")
    march = partition_range(raw, "run_date", "2024-03-01", "2024-03-31")
    april = partition_range(raw, "run_date", "2024-04-01", "2024-04-30")
    both = partition_range(raw, "run_date", "2024-03-01", "2024-04-30")
    assert march.count() + april.count() == both.count()
    assert "PushedFilters: [IsNotNull(run_date), GreaterThanOrEqual(run_date" in _plan(march)


def test_retention_rules(spark):
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    files = [
        ("gs://b/raw/geo/run_date=x/a.parquet", as_of - dt.timedelta(days=90), "STANDARD"),
        ("gs://b/raw/geo/run_date=x/b.parquet", as_of - dt.timedelta(days=89, hours=23), "STANDARD"),
        ("gs://b/raw/offres/c.parquet", as_of - dt.timedelta(days=365), "NEARLINE"),
        ("gs://b/raw/offres/d.parquet", as_of - dt.timedelta(days=30), "STANDARD"),
        ("gs://b/raw/offres/e.parquet", as_of - dt.timedelta(days=100), "NEARLINE"),
        ("gs://b/raw/offres/f.parquet", as_of - dt.timedelta(days=29), "STANDARD"),
    ]
    inv = spark.createDataFrame(files, "path string, created_at timestamp, storage_class string")
    got = [(r["age_jours"], r["action"]) for r in retention_plan(inv, as_of).orderBy("path").collect()]
    assert got == [(90, "delete"), (89, "cold"), (365, "delete"), (30, "cold"), (100, "keep"), (29, "keep")]
    off = RetentionRules(cold_after_days=None)
    assert retention_plan(inv, as_of, off).where("action = 'cold'").count() == 0


def test_file_integrity_against_manifest(spark, scratch):
    payloads = {"a.bin": b"abc", "b.bin": b"", "c.bin": b"xyz"}
    for name, data in payloads.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    landed = landed_files(spark, scratch, "*.bin")
    prefix = landed.first()["path"].rsplit("/", 1)[0]
    manifest = spark.createDataFrame(
        [
            (f"{prefix}/a.bin", 3, hashlib.sha256(b"abc").hexdigest()),
            (f"{prefix}/b.bin", 0, hashlib.sha256(b"").hexdigest()),
            (f"{prefix}/c.bin", 3, hashlib.sha256(b"xyw").hexdigest()),
            (f"{prefix}/d.bin", 5, None),
        ],
        "path string, length long, sha256 string",
    )
    got = sorted((r["path"].rsplit("/", 1)[1], r["statut"]) for r in check_file_integrity(landed, manifest).collect())
    assert got == [("b.bin", "empty"), ("c.bin", "checksum_mismatch"), ("d.bin", "missing")]


def test_plans_stay_native(spark, sf0001):
    detail_plan = _plan(jobs.offers_by_department(spark, sf0001))
    for plan in (detail_plan, _plan(jobs.enriched_offers(spark, sf0001)), _plan(jobs.salary_ranges(spark, sf0001))):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in detail_plan
