"""Sources that change: the register as of a date, unknown fields, and files whose schemas differ.

All pages, files and register rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, TimestampType

from hiremap.plans.register_history import offers_with_employer_at_publication, site_history, unit_history
from hiremap.sources.changed_files import read_changed_files, wider
from hiremap.sources.fields import land_all_fields, page_fields
from hiremap.sources.schemas import RAW_SCHEMAS


def day(month: int, n: int = 1) -> dt.date:
    return dt.date(2024, month, n)


def test_offers_take_the_employer_of_their_publication_date(spark):
    def site(run, state, naf="6201Z", siret="S1", town=None):
        return siret, "U1", naf, town, None, "75056", state, day(1), run

    sites = [site(day(3), "A"), site(day(5), " F\t"), site(day(5), "A", town="B"), site(day(8), "A", "62.02z", " S 1"), site(day(8), "A", siret=" ")]
    units = [("U1", name, "5499", "62.01Z", "12", "A", run) for run, name in ((day(4), " First "), (day(7), "Second"), (day(7), "Third"))]
    offers = [("before", day(1)), ("on", day(5)), ("between", day(7, 31)), ("after", day(12)), ("undated", None)]
    rows = [(o, d, "S1") for o, d in offers] + [("unknown", day(5), "S2"), ("blank", day(5), ""), ("null", day(5), None)]
    got = offers_with_employer_at_publication(
        spark.createDataFrame(rows, "offre_id string, date_publication date, siret string"),
        site_history(spark.createDataFrame(sites, RAW_SCHEMAS["etablissements"])),
        unit_history(spark.createDataFrame(units, RAW_SCHEMAS["unites_legales"])),
    )
    found = {r.offre_id: (r.date_registre, r.etat_administratif, r.code_naf, r.denomination) for r in got.collect()}
    nothing = (None,) * 4
    assert found == {
        "before": (day(3), "A", "62.01Z", "First"), "on": (day(5), "F", "62.01Z", "First"),
        "between": (day(5), "F", "62.01Z", "Second"), "after": (day(8), "A", "62.02Z", "Second"),
        "undated": (day(8), "A", "62.02Z", "Second"), "unknown": nothing, "blank": nothing, "null": nothing,
    }


def test_every_field_of_any_offer_is_found_and_landed(spark):
    offers = [
        {"id": "1", "lieuTravail": {"codePostal": "75012", "pays": None}, "tags": [{"code": 1}, "x"], "codeROME": ""},
        {"id": 2, "lieuTravail": None, "CodeRome": "M1811", "tags": [], "it's": True},
    ]
    bodies = [json.dumps({"resultats": offers}), json.dumps({"resultats": [offers[0], "no offer", None]}), '{"resultats": []}',
              '{"resultats": [{"id": "cut', "", None, '{"other": 1}', "[]", '{"resultats": [{"id": NaN}]}', '{"resultats": [{}]} more']
    pages = spark.createDataFrame([(day(1), "75", i, b) for i, b in enumerate(bodies)], "run_date date, departement string, page int, body string")
    fields = page_fields(pages)
    found = {r.champ: (r.colonne, r.types, r.n_offres, r.n_remplies) for r in fields.collect()}
    assert found == {
        "id": ("id", ["number", "string"], 3, 3),
        "lieuTravail": ("lieu_travail", ["null", "object"], 3, 2),
        "lieuTravail.codePostal": ("lieu_travail_code_postal", ["string"], 2, 2),
        "lieuTravail.pays": ("lieu_travail_pays", ["null"], 2, 0),
        "tags": ("tags", ["array"], 3, 3),
        "tags[]": ("tags", ["object", "string"], 2, 2),
        "tags[].code": ("tags_code", ["number"], 2, 2),
        "codeROME": ("code_rome", ["string"], 2, 2),
        "CodeRome": ("code_rome", ["string"], 1, 1),
        "it's": ("it's", ["boolean"], 1, 1),
    }
    landed, unread = land_all_fields(pages, fields)
    assert set(landed.columns) == {"extrait", "id", "lieu_travail", "lieu_travail_code_postal", "lieu_travail_pays", "tags", "code_rome", "it's"}
    rows = {(r.extrait.page, r.id): r for r in landed.collect()}
    assert set(rows) == {(0, "1"), (0, "2"), (1, "1")}
    assert rows[0, "1"].lieu_travail_code_postal == "75012"
    assert json.loads(rows[0, "1"].tags) == [{"code": 1}, "x"]
    assert (rows[0, "1"].code_rome, rows[0, "2"].code_rome, rows[0, "2"]["it's"]) == ("", "M1811", "true")
    assert {r.page for r in unread.collect()} == {3, 4, 5, 8, 9}


def test_files_with_other_columns_and_types_are_one_table(spark, scratch):
    folder = f"{scratch}/files"
    first = spark.createDataFrame([("a", day(2), 1)], "id string, at date, n int")
    second = spark.createDataFrame([(2**40, dt.datetime(2024, 3, 1, 13), "b", "new")], "n bigint, at timestamp, id string, extra string")
    third = spark.createDataFrame([("c", Decimal("1.25"))], "id string, n decimal(5,2)")
    for name, rows in {"1": first, "2": second, "3": third, "0": spark.createDataFrame([], "id string")}.items():
        rows.coalesce(1).write.parquet(f"{folder}/{name}")
    rows, types = read_changed_files(spark, folder)
    assert dict(rows.dtypes) == {"id": "string", "at": "timestamp", "n": "decimal(21,2)", "extra": "string"}
    got = {r.id: (r.at, r.n, r.extra) for r in rows.withColumn("at", F.date_format("at", "yyyy-MM-dd HH:mm")).collect()}
    assert got == {"a": ("2024-02-01 00:00", 1, None), "b": ("2024-03-01 13:00", 2**40, "new"), "c": (None, Decimal("1.25"), None)}
    assert types.where("colonne = 'n'").select("type").distinct().count() == 3
    assert types.count() == 10


def test_wider_types_hold_both():
    assert wider(DateType(), TimestampType()) == TimestampType()
    assert wider(LongType(), IntegerType()) == LongType()
    assert wider(DecimalType(38, 0), DecimalType(10, 5)) == wider(DateType(), IntegerType()) == StringType()
