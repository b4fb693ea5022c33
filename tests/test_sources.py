"""Reference-file readers and nested-record flattening."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from hiremap.operators.flatten import rename_snake_case, snake_case
from hiremap.sources import load_seed_csv, scan_json_reference
from hiremap.sources.schemas import REGION_SCHEMA


def test_snake_case_names():
    assert snake_case("codePostal") == "code_postal"
    assert snake_case("codeROME") == "code_rome"
    assert snake_case("typeContrat") == "type_contrat"
    assert snake_case("HTTPCode") == "http_code"
    assert snake_case("libelle") == "libelle"


def test_rename_snake_case_flattens_every_level(spark):
    schema = (
        "id string, lieuTravail struct<libelle:string, codePostal:string>, "
        "entreprise struct<nom:string, adresse:struct<codeCommune:string>>, codesPostaux array<string>"
    )
    rows = [
        ("a", ("PARIS", "75001"), ("ACME", ("75101",)), ["75001"]),
        ("b", None, ("X", None), None),  # missing objects give null leaves
    ]
    out = rename_snake_case(spark.createDataFrame(rows, schema))
    assert out.columns == [
        "id",
        "lieu_travail_libelle",
        "lieu_travail_code_postal",
        "entreprise_nom",
        "entreprise_adresse_code_commune",
        "codes_postaux",
    ]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a", "PARIS", "75001", "ACME", "75101", ["75001"]), ("b", None, None, "X", None, None)]


def test_rename_snake_case_refuses_clashes(spark):
    df = spark.createDataFrame([(1, (2,))], "a_b int, a struct<b:int>")
    with pytest.raises(ValueError):
        rename_snake_case(df)


def test_json_reference_and_csv_seed(spark, scratch):
    regions = [{"code": "11", "nom": "Île-de-France"}, {"code": "84", "nom": "Auvergne-Rhône-Alpes"}]
    with open(os.path.join(scratch, "regions.json"), "w", encoding="utf-8") as f:
        json.dump(regions, f, ensure_ascii=False)
    got = sorted(tuple(r) for r in scan_json_reference(spark, os.path.join(scratch, "regions.json"), REGION_SCHEMA).collect())
    assert got == [("11", "Île-de-France"), ("84", "Auvergne-Rhône-Alpes")]

    with open(os.path.join(scratch, "naf.csv"), "w", encoding="utf-8") as f:
        f.write("code_naf,libelle_naf\n01.11Z,Culture de céréales\n62.01Z,Programmation informatique\n")
    seed = load_seed_csv(spark, os.path.join(scratch, "naf.csv"))
    assert seed.schema == StructType([StructField("code_naf", StringType()), StructField("libelle_naf", StringType())])
    assert sorted(tuple(r) for r in seed.collect()) == [
        ("01.11Z", "Culture de céréales"),
        ("62.01Z", "Programmation informatique"),
    ]
