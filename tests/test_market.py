"""Market views and landing checks on small made-up tables with expected rows, and exact reruns of loads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.functions.salary import salary_struct
from hiremap.operators.lifecycle import landed_files
from hiremap.plans import landing, market, staging
from hiremap.sinks import Warehouse
from hiremap.sources import read_raw
from hiremap.sources.schemas import OFFER_RAW_SCHEMA

DETAIL = (
    "offre_id string, siren string, denomination string, code_region string, region string, code_naf string, "
    "libelle_naf string, date_publication date, mois date, salaire_annuel double"
)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def detail(spark):
    rows = [
        ("a", "1", "One", "11", "IdF", "62", "IT", "2024-01-05", 30.0),
        ("b", "1", "One", "11", "IdF", "62", "IT", "2024-01-09", 50.0),
        ("c", "1", "One", "11", "IdF", None, None, "2024-04-01", None),
        ("d", "2", None, None, None, "62", "IT", "2024-05-20", 40.0),
        ("e", None, None, None, None, "62", "IT", "2024-05-21", 60.0),
    ]
    made = [(*r[:7], day(r[7]), day(r[7]).replace(day=1), r[8]) for r in rows]
    return spark.createDataFrame(made, DETAIL)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_heat_map(spark):
    assert rows(market.salary_by_region_and_sector(detail(spark))) == sorted([
        ("11", "IdF", "62", "IT", 2, 2, 40.0), ("11", "IdF", None, None, 1, 0, None), (None, None, "62", "IT", 2, 2, 50.0)
    ], key=repr)


def test_companies_keep_months_without_offers(spark):
    found = {(r.siren, r.mois.month): (r.n_offres, r.variation) for r in market.employer_monthly_offers(detail(spark)).collect()}
    assert found == {("1", 1): (2, None), ("1", 2): (0, -2), ("1", 3): (0, 0), ("1", 4): (1, 1), ("1", 5): (0, -1), ("2", 5): (1, None)}


def test_employers_found_by_name_count(spark):
    by_name = spark.createDataFrame([("e", "1")], "offre_id string, siren string")
    units = spark.createDataFrame([("1", "One")], "siren string, denomination string")
    found = rows(market.offers_by_resolved_employer(detail(spark), by_name, units))
    assert found == [("1", "One", 4, 3, 1, 50.0), ("2", None, 1, 1, 0, 40.0)]


def test_quarterly_report(spark):
    report = {(r.trimestre.month, r.angle, r.valeur): r for r in market.quarterly_market_report(detail(spark)).collect()}
    assert len(report) == 12
    total, region = report[4, "total", None], report[4, "region", "11"]
    assert (total.n_offres, total.part, total.salaire_median, total.evolution) == (3, 1.0, 50.0, 0.5)
    assert (region.libelle, region.n_offres, region.evolution) == ("IdF", 1, -0.5)
    assert report[4, "entreprise", "2"].evolution is None


def test_open_offers_include_days_that_a_run_missed(spark):
    runs = [("a", "01", "2024-01-01"), ("a ", "02", "2024-01-04"), ("b", "02", "2024-01-03"), (None, "02", "2024-01-09")]
    made = [{"id_offre": i, "departement": d, "run_date": day(r)} for i, d, r in runs]
    raw = spark.createDataFrame([[row.get(f) for f in OFFER_RAW_SCHEMA.fieldNames()] for row in made], OFFER_RAW_SCHEMA)
    found = [(r.jour.day, r.departement, r.n_ouvertes, r.n_nouvelles) for r in market.open_offers_by_day(raw).orderBy("jour").collect()]
    assert found == [(1, "02", 1, 1), (2, "02", 1, 0), (3, "02", 2, 1), (4, "02", 1, 0)]


def test_landing_completeness(spark):
    files = [("raw/offres/run_date=2024-01-30/a", 5), ("raw/offres/run_date=2024-02-01/a", 0), ("raw/geo/run_date=2024-01-15/a", 0),
             ("raw/geo/run_date=2024-01-16/b", 3), ("raw/geo/run_date=2024-02-30/b", 3), ("tmp/raw/geo/run_date=2023-02-01/b", 3)]
    inventory = spark.createDataFrame([(f"gs://bucket/{p}", n) for p, n in files], "path string, length bigint")
    found = {(r.source, str(r.periode)): (r.n_fichiers, r.n_vides, r.octets, r.statut) for r in landing.landing_completeness(inventory).collect()}
    assert found == {
        ("offres", "2024-01-30"): (1, 0, 5, "recu"), ("offres", "2024-01-31"): (0, 0, 0, "manquant"),
        ("offres", "2024-02-01"): (1, 1, 0, "vide"), ("geo", "2024-01-01"): (2, 1, 3, "recu"), ("geo", "2024-02-01"): (0, 0, 0, "manquant"),
    }


PAGES = "run_date date, departement string, page int, body string"


def land(spark, folder, pages):
    spark.createDataFrame([(day(d), "75", p, b) for d, p, b in pages], PAGES).coalesce(1).write.mode("append").parquet(f"{folder}/offre_pages.parquet")


def test_page_reruns_are_exact(spark, scratch):
    """Made-up pages: a date becomes empty, a broken page is repaired, and text follows a body's end."""
    old, new, other = (os.path.join(scratch, n) for n in ("old", "new", "other"))
    land(spark, old, [("1999-01-01", 1, '{"resultats":[{"id":"A"}]}'), ("1999-01-02", 1, '{"resultats":[{"id":"B"')])
    land(spark, new, [("1999-01-01", 1, '{"resultats":[]}'), ("1999-01-02", 1, '{"resultats":[{"id":"B"}]}'),
                      ("1999-01-02", 2, '{"resultats":[{"id":"C"}]} and more')])
    land(spark, other, [("1999-01-03", 1, '{"resultats":[{"id":"D"}]}')])
    ids = [[r.id_offre for r in jobs.land_offer_pages(spark, folder).collect()] for folder in (old, new, other)]
    assert ids == [["A"], ["B"], ["D"]]


def test_streams_continue_and_survive_lost_progress(spark, sf0001, scratch, monkeypatch):
    """The offers arrive in two parts, as files of a folder; then all progress is lost."""
    monkeypatch.setattr(jobs, "work_root", lambda spark: f"{scratch}/first")
    raw = read_raw(spark, sf0001, "offres")
    path = f"{scratch}/in/offres.parquet"
    os.makedirs(path)
    assert jobs.ingest_new_offer_files(spark, f"{scratch}/in").count() == 0
    for late in (False, True):
        raw.where((F.col("run_date") > "2024-06-01") == late).coalesce(1).write.mode("append").parquet(path)
        staged = jobs.ingest_new_offer_files(spark, f"{scratch}/in")
        current = jobs.maintain_current_offers(spark, f"{scratch}/in")
    expected = rows(staging.stage_offers(raw)), rows(jobs.upsert_offers(spark, sf0001))
    assert (rows(staged), rows(current)) == expected
    places = jobs._stream_paths
    monkeypatch.setattr(jobs, "_stream_paths", lambda *a: (places(*a)[0], f"{places(*a)[1]}-anew"))
    again = jobs.ingest_new_offer_files(spark, f"{scratch}/in"), jobs.maintain_current_offers(spark, f"{scratch}/in")
    assert tuple(map(rows, again)) == expected


def test_readers_survive_a_rebuild(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    first = warehouse.write_table(spark.range(3), "marts", "rebuilt_probe")
    assert warehouse.write_table(spark.range(5), "marts", "rebuilt_probe").count() == 5
    assert first.count() == 3


def test_salary_texts_with_decimals_and_thousands(spark):
    texts = {"Annuel de 35000.0 Euros à 40000.0 Euros sur 12.0 mois": ("year", 35000, 40000), "45keuros": ("year", 45000, 45000),
             "Mensuel de 3000 Euros sur 13.0 mois": ("month", 39000, 39000), "45 km euros": (None, None, None)}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", salary_struct("t").alias("s")).collect()
    assert {r.t: tuple(r.s) for r in found} == texts


def test_codes_padded_with_tabs_are_kept(spark):
    raw = spark.createDataFrame([("M1811\t",), (" M1805",), ("M9999",)], "code_rome string")
    assert staging.filter_occupations(raw).count() == 2


def test_large_files_are_checked_by_size_only(spark, scratch):
    for name, size in (("small.bin", 3), ("large.bin", 9)):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(b"x" * size)
    found = {r.length: r.sha256 is None for r in landed_files(spark, scratch, "*.bin", limit=5).collect()}
    assert found == {3: False, 9: True}
