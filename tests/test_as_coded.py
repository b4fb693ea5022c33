"""Golden rows for the as-coded transform: cleaning, UTC dates, postal fan-out, coalesce."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hiremap.plans import enrich, staging

OFFER_COLUMNS = (
    "id_offre string, intitule string, entreprise_siret string, "
    "lieu_travail_code_postal string, date_creation string, type_contrat string"
)

# Made-up offers covering the cleaning rules: padded ids, hyphens and both
# apostrophes, a time zone offset, blank and missing values, repeated rows.
OFFERS = [
    (" 001 A\t", " ingénieur-données\n(H/F) ", "111 111 111 00011", "75 001", "2024-03-01T00:30:00+01:00", "cdi"),
    ("002B", "chef d’équipe", None, "01400", "2024-03-02T10:00:00Z", "Intérim"),
    ("003C", "chargé d'études", "22222222200022", "75001", "2024-03-03T10:00:00Z", "cdd"),
    ("004D", "--", "33333333300033", "42000", "2024-03-04T10:00:00Z", "cdi"),
    ("005e", None, " ", "99999", None, None),
    ("006F", "cœur  data", "99999999900099", "42000", "2024-03-06T10:00:00Z", "cdi"),
    ("006F", "cœur  data", "99999999900099", "42000", "2024-03-06T10:00:00Z", "cdi"),
    (None, "dropped", None, "75001", None, "cdi"),
    (" \t", "dropped", None, "75001", None, "cdi"),
]

SITES = [
    ("11111111100011", "111 111 111", "62.01z", "Paris", "75001"),
    ("22222222200022", "222222222", "70-22z", "Saint-Étienne", "42000"),
    ("33333333300033", "333333333", None, " ", "42000"),
    (" ", "444444444", "62.01z", "dropped", "75001"),
]

COMMUNES = [
    ("75001", "75056", "Paris", "Île-de-France"),
    ("01400", "01001", "L'Abergement-Clémenciat", "Auvergne-Rhône-Alpes"),
    ("01400", "01093", "Châtillon-sur-Chalaronne", "Auvergne-Rhône-Alpes"),
    ("42000", "42218", "Saint-Étienne", "Auvergne-Rhône-Alpes"),
    (None, "00000", "dropped", "dropped"),
]

EXPECTED_MART = [
    ("001A", "INGÉNIEUR DONNÉES (H/F)", "CDI", dt.date(2024, 2, 29), "11111111100011", "111111111", "62.01Z", "PARIS", "ÎLE DE FRANCE"),
    ("002B", "CHEF D ÉQUIPE", "INTÉRIM", dt.date(2024, 3, 2), None, None, None, "L ABERGEMENT CLÉMENCIAT", "AUVERGNE RHÔNE ALPES"),
    ("002B", "CHEF D ÉQUIPE", "INTÉRIM", dt.date(2024, 3, 2), None, None, None, "CHÂTILLON SUR CHALARONNE", "AUVERGNE RHÔNE ALPES"),
    ("003C", "CHARGÉ D ÉTUDES", "CDD", dt.date(2024, 3, 3), "22222222200022", "222222222", "70 22Z", "SAINT ÉTIENNE", "ÎLE DE FRANCE"),
    ("004D", "", "CDI", dt.date(2024, 3, 4), "33333333300033", "333333333", None, "", "AUVERGNE RHÔNE ALPES"),
    ("005e", None, None, None, "", None, None, None, None),
    ("006F", "CŒUR DATA", "CDI", dt.date(2024, 3, 6), "99999999900099", None, None, "SAINT ÉTIENNE", "AUVERGNE RHÔNE ALPES"),
    ("006F", "CŒUR DATA", "CDI", dt.date(2024, 3, 6), "99999999900099", None, None, "SAINT ÉTIENNE", "AUVERGNE RHÔNE ALPES"),
]


def _frames(spark):
    offers = spark.createDataFrame(OFFERS, OFFER_COLUMNS).withColumn(
        "date_creation", F.col("date_creation").cast("timestamp")
    )
    sites = spark.createDataFrame(
        SITES,
        "siret string, siren string, nomenclature_activite_principale string, "
        "libelle_commune string, code_postal string",
    )
    communes = spark.createDataFrame(
        COMMUNES, "code_postal string, code_insee string, nom_commune string, region string"
    )
    return offers, sites, communes


def test_mart_golden_rows(spark):
    offers, sites, communes = _frames(spark)
    mart = enrich.job_market_mart(
        enrich.enrich_offers_as_coded(
            staging.stage_offers(offers),
            staging.stage_establishments(sites),
            staging.stage_communes(communes),
        )
    )
    got = sorted([tuple(r) for r in mart.collect()], key=repr)
    assert got == sorted(EXPECTED_MART, key=repr)


def test_staging_normalized_columns(spark):
    offers, _, _ = _frames(spark)
    rows = {
        r["offre_id"]: r
        for r in staging.stage_offers(offers).select("offre_id", "intitule_poste_normalized").collect()
    }
    assert rows["001A"]["intitule_poste_normalized"] == "INGENIEUR DONNEES (H/F)"
    assert rows["006F"]["intitule_poste_normalized"] == "CŒUR DATA"
    assert None not in rows and "" not in rows


def test_cleaning_is_idempotent(spark):
    offers, _, _ = _frames(spark)
    once = staging.stage_offers(offers)
    again = once.select(
        F.col("offre_id").alias("id_offre"),
        F.col("intitule_poste").alias("intitule"),
        F.col("siret").alias("entreprise_siret"),
        F.col("code_postal").alias("lieu_travail_code_postal"),
        F.lit(None).cast("timestamp").alias("date_creation"),
        "type_contrat",
    )
    twice = staging.stage_offers(again)
    cols = ["offre_id", "intitule_poste", "siret", "code_postal", "type_contrat"]
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == sorted(
        map(tuple, twice.select(cols).collect()), key=repr
    )
