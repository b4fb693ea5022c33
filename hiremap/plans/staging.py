"""Staging: typed, cleaned versions of the raw sources.

Two families live here:

* the *as-coded* staging (``stage_offers``, ``stage_establishments``,
  ``stage_communes``) cleans every row with a usable key and keeps repeats; it feeds
  the published job-market mart;
* the *specified* staging (``*_full``, legal units and geography) also picks the
  latest snapshot, keeps one row per key, canonicalises codes and parses salaries;
  it feeds the offer detail mart and every dashboard aggregate.

All functions are pure ``DataFrame -> DataFrame`` and use native expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions import (
    canonical_code,
    canonical_naf,
    clean_identifier,
    clean_label,
    clean_label_folded,
    fold_accents,
    trimmed_or_null,
    utc_date,
)
from hiremap.functions.salary import with_salary_columns
from hiremap.functions.text import strip_unicode_space
from hiremap.operators.dedupe import SortKey, keep_first, keep_first_without, latest, smallest
from hiremap.sources.tables import latest_snapshot

# Raw offer columns in table order, as the daily extract lands them.
OFFER_RAW_COLUMNS = (
    "id_offre",
    "intitule",
    "description",
    "date_creation",
    "lieu_travail_code_postal",
    "lieu_travail_commune",
    "entreprise_nom",
    "entreprise_siret",
    "salaire_libelle",
    "salaire_complement1",
    "type_contrat",
    "code_rome",
    "appellation_libelle",
    "departement",
    "run_date",
)

# Columns of the as-coded offer staging, in output order.
STAGE_OFFER_COLUMNS = (
    "offre_id",
    "intitule_poste",
    "intitule_poste_normalized",
    "siret",
    "code_postal",
    "date_publication",
    "type_contrat",
    "type_contrat_normalized",
)


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [c for c in names if c in df.columns]


# ---------------------------------------------------------------- as-coded staging


def offer_core_columns(df: DataFrame) -> list:
    """The eight cleaned offer columns shared by every offer staging."""
    return [
        clean_identifier("id_offre").alias("offre_id"),
        clean_label("intitule").alias("intitule_poste"),
        clean_label_folded("intitule").alias("intitule_poste_normalized"),
        clean_identifier("entreprise_siret").alias("siret"),
        clean_identifier("lieu_travail_code_postal").alias("code_postal"),
        utc_date("date_creation").alias("date_publication"),
        clean_label("type_contrat").alias("type_contrat"),
        clean_label_folded("type_contrat").alias("type_contrat_normalized"),
    ]


def stage_offers(raw: DataFrame) -> DataFrame:
    """Every raw offer row with a non-blank cleaned id, repeats kept."""
    return raw.select(*offer_core_columns(raw)).where(F.col("offre_id") != "")


def stage_establishments(raw: DataFrame) -> DataFrame:
    """Every register row with a non-blank cleaned SIRET; snapshots and repeats kept."""
    return raw.select(
        clean_identifier("siret").alias("siret"),
        clean_identifier("siren").alias("siren"),
        clean_label("nomenclature_activite_principale").alias("code_naf"),
        clean_label("libelle_commune").alias("commune"),
        clean_label_folded("libelle_commune").alias("commune_normalized"),
        clean_identifier("code_postal").alias("code_postal"),
    ).where(F.col("siret") != "")


def stage_communes(raw: DataFrame) -> DataFrame:
    """Every flat commune row with a non-blank cleaned postal code; nothing deduplicated."""
    return raw.select(
        clean_identifier("code_postal").alias("code_postal"),
        clean_identifier("code_insee").alias("code_insee"),
        clean_label("nom_commune").alias("commune"),
        clean_label_folded("nom_commune").alias("commune_normalized"),
        clean_label("region").alias("region"),
        clean_label_folded("region").alias("region_normalized"),
    ).where(F.col("code_postal") != "")


# ---------------------------------------------------------------- offer selection


def keyed_offers(raw: DataFrame) -> DataFrame:
    """Raw offer rows with their cleaned id in front; null or empty ids dropped."""
    cols = _present(raw, OFFER_RAW_COLUMNS)
    return raw.select(clean_identifier("id_offre").alias("offre_id"), *cols).where(
        F.col("offre_id") != ""
    )


def offer_order(keyed: DataFrame) -> list[SortKey]:
    """Latest ``run_date``, latest ``date_creation``, then the smallest remaining raw columns."""
    rest = [c for c in keyed.columns if c not in ("offre_id", "run_date", "date_creation")]
    return [latest("run_date"), latest("date_creation"), *[smallest(c) for c in rest]]


def pick_offer_rows(keyed: DataFrame) -> DataFrame:
    """One keyed row per offer id under the offer order rule.

    The kept row has the latest ``run_date``, then the latest ``date_creation``
    (nulls last), then the smallest remaining raw columns in table order (nulls
    first).
    """
    return keep_first(keyed, ["offre_id"], offer_order(keyed))


def dedupe_offers(raw: DataFrame) -> DataFrame:
    """One raw row per cleaned offer id, with the cleaned id in front."""
    return pick_offer_rows(keyed_offers(raw))


def dedupe_offers_without_description(raw: DataFrame) -> DataFrame:
    """The rows of ``dedupe_offers`` without their long texts, which are read only to break ties."""
    keyed = keyed_offers(raw)
    if "description" not in keyed.columns:
        return pick_offer_rows(keyed)
    return keep_first_without(keyed, ["offre_id"], offer_order(keyed), "description")


def valid_offer_condition() -> F.Column:
    """An offer is valid with a non-empty cleaned title and a canonical location."""
    located = canonical_code("lieu_travail_code_postal").isNotNull() | canonical_code(
        "lieu_travail_commune"
    ).isNotNull()
    return (clean_label("intitule") != "") & located


def filter_valid_offers(raw: DataFrame) -> DataFrame:
    """Raw offer rows with a title and a location, unchanged; repeats kept."""
    return raw.where(valid_offer_condition())


def filter_occupations(
    raw: DataFrame, codes: Sequence[str] = ("M1811", "M1805", "M1810")
) -> DataFrame:
    """Raw offer rows of the given occupation codes (outer white space ignored)."""
    return raw.where(strip_unicode_space("code_rome").isin(list(codes)))


def stage_offers_full(raw: DataFrame) -> DataFrame:
    """One cleaned, deduplicated, valid row per offer id, with codes and salary."""
    return _clean_kept_offers(dedupe_offers_without_description(raw)).where("valid").drop("valid")


def offer_descriptions(raw: DataFrame) -> DataFrame:
    """Publication date and long text of each offer of ``stage_offers_full``."""
    kept = dedupe_offers(raw).where(valid_offer_condition())
    return kept.select("offre_id", utc_date("date_creation").alias("date_publication"), "description")


def offer_versions(raw: DataFrame) -> DataFrame:
    """Each offer as every run showed it: the rows of ``stage_offers_full`` had the extracts ended with that run.

    One row per offer id and run date in which it was seen. Offers that are not ``valid`` stay, as they
    end what an earlier run showed.
    """
    keyed = keyed_offers(raw).where(F.col("run_date").isNotNull())
    order = [k for k in offer_order(keyed) if k.column != "run_date"]
    return _clean_kept_offers(keep_first_without(keyed, ["offre_id", "run_date"], order, "description"))


def _clean_kept_offers(kept: DataFrame) -> DataFrame:
    coded = kept.select(
        "*",
        clean_label("intitule").alias("intitule_poste"),
        canonical_code("lieu_travail_code_postal").alias("code_postal"),
        canonical_code("lieu_travail_commune").alias("code_commune"),
    )
    located = F.col("code_postal").isNotNull() | F.col("code_commune").isNotNull()
    staged = coded.select(
        ((F.coalesce("intitule_poste", F.lit("")) != "") & located).alias("valid"),
        F.col("offre_id"),
        F.col("intitule_poste"),
        fold_accents(F.col("intitule_poste")).alias("intitule_poste_normalized"),
        clean_identifier("entreprise_siret").alias("siret"),
        F.col("code_postal"),
        F.col("code_commune"),
        utc_date("date_creation").alias("date_publication"),
        clean_label("type_contrat").alias("type_contrat"),
        clean_label_folded("type_contrat").alias("type_contrat_normalized"),
        clean_identifier("code_rome").alias("code_rome"),
        F.col("entreprise_nom"),
        F.col("salaire_libelle"),
        F.col("run_date"),
    )
    return with_salary_columns(staged).select(
        "offre_id",
        "intitule_poste",
        "intitule_poste_normalized",
        "siret",
        "code_postal",
        "code_commune",
        "date_publication",
        "type_contrat",
        "type_contrat_normalized",
        "code_rome",
        "entreprise_nom",
        "salaire_periode",
        "salaire_annuel_min",
        "salaire_annuel_max",
        "run_date",
        "valid",
    )


def salary_ranges(raw: DataFrame) -> DataFrame:
    """Period and annual range of every distinct non-null free-text salary."""
    texts = raw.select("salaire_libelle").where(F.col("salaire_libelle").isNotNull()).distinct()
    return with_salary_columns(texts)


def normalize_postal_codes(raw: DataFrame) -> DataFrame:
    """Canonical form of every distinct non-null raw workplace postal code."""
    codes = (
        raw.select(F.col("lieu_travail_code_postal").alias("code_brut"))
        .where(F.col("code_brut").isNotNull())
        .distinct()
    )
    return codes.select("code_brut", canonical_code("code_brut").alias("code_postal"))


# ---------------------------------------------------------------- register


ESTABLISHMENT_RAW_COLUMNS = (
    "siret",
    "siren",
    "nomenclature_activite_principale",
    "libelle_commune",
    "code_postal",
    "code_commune",
    "etat_administratif",
    "date_debut",
    "run_date",
)


def filter_active_establishments(raw: DataFrame) -> DataFrame:
    """Register rows whose administrative state is exactly ``'A'`` (pushed to the scan)."""
    return raw.where(F.col("etat_administratif") == "A")


def stage_establishments_full(raw: DataFrame) -> DataFrame:
    """One row per active site of the newest snapshot, keyed by cleaned SIRET."""
    cols = _present(raw, ESTABLISHMENT_RAW_COLUMNS)
    newest = latest_snapshot(raw)
    active = newest.where(
        F.col("etat_administratif").isNotNull()
        & (strip_unicode_space("etat_administratif") == "A")
    )
    keyed = active.select(clean_identifier("siret").alias("siret_key"), *cols).where(
        F.col("siret_key") != ""
    )
    rest = [c for c in cols if c != "siret"]
    one = keep_first(keyed, ["siret_key"], [smallest(c) for c in rest], rest)
    return one.select(
        F.col("siret_key").alias("siret"),
        clean_identifier("siren").alias("siren"),
        clean_label("nomenclature_activite_principale").alias("code_naf"),
        clean_label("libelle_commune").alias("commune"),
        clean_identifier("code_postal").alias("code_postal"),
        clean_identifier("code_commune").alias("code_commune"),
        strip_unicode_space("etat_administratif").alias("etat_administratif"),
        F.col("run_date"),
    )


LEGAL_UNIT_RAW_COLUMNS = (
    "siren",
    "denomination",
    "categorie_juridique",
    "activite_principale",
    "tranche_effectifs",
    "etat_administratif",
    "run_date",
)


def stage_legal_units(raw: DataFrame) -> DataFrame:
    """One typed row per SIREN of the newest snapshot; closed units stay."""
    cols = _present(raw, LEGAL_UNIT_RAW_COLUMNS)
    newest = latest_snapshot(raw)
    keyed = newest.select(clean_identifier("siren").alias("siren_key"), *cols).where(
        F.col("siren_key") != ""
    )
    rest = [c for c in cols if c != "siren"]
    one = keep_first(keyed, ["siren_key"], [smallest(c) for c in rest], rest)
    return one.select(
        F.col("siren_key").alias("siren"),
        trimmed_or_null("denomination").alias("denomination"),
        trimmed_or_null("categorie_juridique").alias("categorie_juridique"),
        canonical_naf("activite_principale").alias("code_naf"),
        trimmed_or_null("tranche_effectifs").alias("tranche_effectifs"),
        strip_unicode_space("etat_administratif").alias("etat_administratif"),
    )


# ---------------------------------------------------------------- geography


def stage_regions(raw: DataFrame) -> DataFrame:
    """Region code (trimmed) and name (unchanged)."""
    return raw.select(strip_unicode_space("code").alias("code_region"), F.col("nom").alias("region"))


def stage_departments(raw: DataFrame) -> DataFrame:
    """Department code, name and parent region code."""
    return raw.select(
        strip_unicode_space("code").alias("code_departement"),
        F.col("nom").alias("departement"),
        strip_unicode_space("codeRegion").alias("code_region"),
    )


def stage_communes_full(raw: DataFrame) -> DataFrame:
    """One row per INSEE commune code with parents, population, postal codes, centre.

    ``centre.coordinates`` is GeoJSON: element 0 is the longitude, element 1 the
    latitude. A missing centre or a short list gives null coordinates.
    """
    coords = F.col("centre.coordinates")
    return raw.select(
        F.col("code").alias("code_commune"),
        F.col("nom").alias("commune"),
        F.col("codeDepartement").alias("code_departement"),
        F.col("codeRegion").alias("code_region"),
        F.col("population"),
        F.col("codesPostaux").alias("codes_postaux"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 0).alias("longitude"),
    )


def commune_postal_codes(raw: DataFrame) -> DataFrame:
    """One row per commune and postal code; a commune without codes keeps one null row."""
    return raw.select(
        F.col("code").alias("code_commune"),
        F.explode_outer("codesPostaux").alias("code_postal"),
    )
