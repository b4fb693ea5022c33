"""Explicit schemas of the raw sources, for streams and for reads that skip inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Flat daily offer extract, in landing order.
OFFER_RAW_SCHEMA = StructType(
    [
        StructField("id_offre", StringType()),
        StructField("intitule", StringType()),
        StructField("description", StringType()),
        StructField("date_creation", TimestampType()),
        StructField("lieu_travail_code_postal", StringType()),
        StructField("lieu_travail_commune", StringType()),
        StructField("entreprise_nom", StringType()),
        StructField("entreprise_siret", StringType()),
        StructField("salaire_libelle", StringType()),
        StructField("salaire_complement1", StringType()),
        StructField("type_contrat", StringType()),
        StructField("code_rome", StringType()),
        StructField("appellation_libelle", StringType()),
        StructField("departement", StringType()),
        StructField("run_date", DateType()),
    ]
)

# Register sites, one snapshot per run_date.
ESTABLISHMENT_RAW_SCHEMA = StructType(
    [
        StructField("siret", StringType()),
        StructField("siren", StringType()),
        StructField("nomenclature_activite_principale", StringType()),
        StructField("libelle_commune", StringType()),
        StructField("code_postal", StringType()),
        StructField("code_commune", StringType()),
        StructField("etat_administratif", StringType()),
        StructField("date_debut", DateType()),
        StructField("run_date", DateType()),
    ]
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


LEGAL_UNIT_RAW_SCHEMA = StructType(
    _strings(
        "siren",
        "denomination",
        "categorie_juridique",
        "activite_principale",
        "tranche_effectifs",
        "etat_administratif",
    )
    + [StructField("run_date", DateType())]
)

OFFER_PAGE_SCHEMA = StructType(
    [
        StructField("run_date", DateType()),
        StructField("departement", StringType()),
        StructField("page", IntegerType()),
        StructField("body", StringType()),
    ]
)

FLAT_COMMUNE_SCHEMA = StructType(_strings("code_postal", "code_insee", "nom_commune", "region"))

COMMUNE_API_SCHEMA = StructType(
    _strings("code", "nom", "codeDepartement", "codeRegion")
    + [
        StructField("codesPostaux", ArrayType(StringType())),
        StructField("population", LongType()),
        StructField(
            "centre",
            StructType(
                [StructField("type", StringType()), StructField("coordinates", ArrayType(DoubleType()))]
            ),
        ),
    ]
)

DEPARTMENT_SCHEMA = StructType(_strings("code", "nom", "codeRegion"))
REGION_SCHEMA = StructType(_strings("code", "nom"))
NAF_LABEL_SCHEMA = StructType(_strings("code_naf", "libelle_naf"))

BILLING_SCHEMA = StructType(
    [
        StructField("usage_ts", TimestampType()),
        StructField("service", StringType()),
        StructField("sku", StringType()),
        StructField("project", StringType()),
        StructField("cost", DecimalType(14, 2)),
        StructField("currency", StringType()),
    ]
)

BUDGET_SCHEMA = StructType(
    [StructField("service", StringType()), StructField("monthly_budget", DecimalType(14, 2))]
)

FILE_INVENTORY_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("created_at", TimestampType()),
        StructField("length", LongType()),
        StructField("storage_class", StringType()),
    ]
)

# Raw table name -> schema, so reads skip footer inference.
RAW_SCHEMAS = {
    "offres": OFFER_RAW_SCHEMA,
    "offre_pages": OFFER_PAGE_SCHEMA,
    "etablissements": ESTABLISHMENT_RAW_SCHEMA,
    "unites_legales": LEGAL_UNIT_RAW_SCHEMA,
    "geo_communes": FLAT_COMMUNE_SCHEMA,
    "geo_communes_api": COMMUNE_API_SCHEMA,
    "geo_departements": DEPARTMENT_SCHEMA,
    "geo_regions": REGION_SCHEMA,
    "naf_labels": NAF_LABEL_SCHEMA,
    "billing": BILLING_SCHEMA,
    "budgets": BUDGET_SCHEMA,
    "file_inventory": FILE_INVENTORY_SCHEMA,
}
