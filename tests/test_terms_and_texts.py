"""Salary texts that can't be read, terms of offers, and columns with SIRETs or names. All texts are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hiremap import jobs
from hiremap.plans.offer_terms import count_terms, term_trends
from hiremap.plans.salary_texts import salary_text_coverage
from hiremap.plans.sensitive import sensitive_columns


def test_forms_of_unread_salary_texts(spark):
    texts = ["TJM 1 450,50 €", "tjm 450  €", "Annuel de 40000.00 Euros", "38-45K", "", " ", None, "Selon\tprofil", "SELON profil "]
    rows = spark.createDataFrame([(t,) for t in texts], "salaire_libelle string")
    found = {r.forme: (r.exemple, r.n_offres, r.part) for r in salary_text_coverage(rows).collect()}
    assert found == {
        None: (None, 1, 1 / 8),
        "tjm 0 €": ("TJM 1 450,50 €", 2, 2 / 8),
        "0-0k": ("38-45K", 1, 1 / 8),
        "": ("", 2, 2 / 8),
        "selon profil": ("SELON profil ", 2, 2 / 8),
    }
    assert [tuple(r) for r in salary_text_coverage(rows.limit(0)).collect()] == [(None, None, 0, None)]


def test_terms_change_from_quarter_to_quarter(spark):
    offers = [
        (dt.date(2024, 1, 5), "Spark, spark et SQL"), (dt.date(2024, 3, 31), None),
        (dt.date(2024, 4, 1), "Développeur SPARK"), (dt.date(2024, 10, 1), "dé-ve SQL"), (None, "Spark"),
    ]
    rows = spark.createDataFrame(offers, "date_publication date, description string")
    found = {(r.trimestre.month, r.terme): (r.n_offres, r.part, r.evolution) for r in term_trends(count_terms(rows)).collect()}
    first, late = (1, 0.5, None), (1, 1.0, None)
    assert found == {
        **{(1, t): first for t in ("SPARK", "ET", "SQL", "SPARK SPARK", "SPARK ET", "ET SQL")},
        (4, "SPARK"): (1, 1.0, 0.5), (4, "DEVELOPPEUR"): (1, 1.0, 1.0), (4, "DEVELOPPEUR SPARK"): (1, 1.0, 1.0),
        **{(10, t): late for t in ("DE", "VE", "SQL", "DE VE", "VE SQL")},
    }


def has_siret(text: str) -> bool:
    for run in re.findall("[0-9]+(?: [0-9]+)*", text):
        digits = [int(c) for c in run if c != " "]
        doubled = [d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)]
        if len(digits) == 14 and sum(doubled) % 10 == 0:
            return True
    return False


def columns_read_one_by_one(tables: dict[str, pa.Table], names: list) -> dict:
    known = {n.strip().lower() for n in names if n and n.strip()}
    found = {}
    for name, table in tables.items():
        for field in table.schema:
            if pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
                values = Counter(v for v in table[field.name].to_pylist() if v is not None)
                found[name, field.name] = (
                    sum(values.values()),
                    sum(n for v, n in values.items() if has_siret(v)),
                    sum(n for v, n in values.items() if v.strip().lower() in known),
                )
    return found


def test_columns_with_sirets_and_names(spark):
    valid, spaced = "73282932000074", "732 829 320 00074"
    texts = [valid, f"Siret {spaced}.", f"1 {valid}", f"{valid}9", f"{valid} 9", f"1  {valid}  9", "73282932000075", f"n°{valid},{valid}",
             "732  82932000074", "0" * 14, " Café du Port ", "CAFÉ DU PORT", "Cafe du port", "café du port à Brest", "", None, "x" * 100_000 + valid]
    table = pa.table({"texte": texts, "nombre": range(len(texts)), "vide": pa.array([None] * len(texts), pa.string())})
    names = ["Café du port", " ", None, "Café du port"]
    companies = spark.createDataFrame([(n,) for n in names], "denomination string")
    rows = spark.createDataFrame(list(zip(*table.to_pydict().values())), "texte string, nombre int, vide string")
    for given, read in ((rows, table), (rows.limit(0), table.slice(0, 0))):
        found = {(r[0], r[1]): tuple(r[2:]) for r in sensitive_columns({"t": given}, companies).collect()}
        assert found == columns_read_one_by_one({"t": read}, names)
    assert found["t", "vide"] == (0, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sensitive_columns_of_the_given_tables(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    tables = {os.path.basename(f)[: -len(".parquet")]: pq.read_table(f) for f in glob.glob(f"{path}/*.parquet")}
    names = tables["unites_legales"]["denomination"].to_pylist()
    expected = columns_read_one_by_one({t: tables[t] for t in jobs.LAKE_TABLES}, names)
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.sensitive_columns(spark, path).collect()}
    assert found == expected
