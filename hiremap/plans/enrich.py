"""Linking offers to their employer and to the geography.

Join plan, chosen for a large offer table and a register of millions of sites:

* sites and legal units are joined first, on the register side (``companies``),
  so the offer table is shuffled once, on SIRET, instead of twice;
* offers with no SIRET (a large share) cannot match; they are salted by offer id
  so they spread over all tasks of that shuffle instead of piling into one, see
  ``left_join_keyed``; a hot SIRET is left to adaptive skew-join splitting;
* the geography and label references are broadcast after their size is checked,
  so attaching them costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions import month_start
from hiremap.operators.joins import bounded_broadcast, left_join_keyed

# Columns of the as-coded intermediate table and of the mart published from it.
JOB_MARKET_COLUMNS = (
    "offre_id",
    "intitule_poste",
    "type_contrat",
    "date_publication",
    "siret",
    "siren",
    "code_naf",
    "commune",
    "region",
)

# Columns of the offer detail mart, in output order.
DETAIL_COLUMNS = (
    "offre_id",
    "intitule_poste",
    "type_contrat",
    "code_rome",
    "date_publication",
    "mois",
    "siret",
    "siren",
    "denomination",
    "code_naf",
    "libelle_naf",
    "categorie_juridique",
    "tranche_effectifs",
    "has_siret_match",
    "code_postal",
    "code_commune",
    "commune",
    "code_departement",
    "departement",
    "code_region",
    "region",
    "latitude",
    "longitude",
    "has_geo_match",
    "salaire_annuel_min",
    "salaire_annuel_max",
    "salaire_annuel",
)


# ---------------------------------------------------------------- as-coded


def enrich_offers_as_coded(offers: DataFrame, sites: DataFrame, communes: DataFrame) -> DataFrame:
    """Staged offers left-joined to staged sites by SIRET and to communes by postal code.

    Repeated sites and postal codes shared by several communes multiply rows (the
    published mart keeps that fan-out; count offers with distinct ids); blank keys
    never match. ``siret`` comes from the offer even
    when unmatched, ``commune`` prefers the employer's (an empty one wins) and
    ``region`` follows the workplace postal code.
    """
    s = sites.select("siret", "siren", "code_naf", F.col("commune").alias("site_commune"))
    with_site = left_join_keyed(offers, s, "siret", spread_by=["offre_id"])
    g = bounded_broadcast(
        communes.select(
            F.col("code_postal").alias("geo_code_postal"),
            F.col("commune").alias("geo_commune"),
            F.col("region").alias("geo_region"),
        )
    )
    joined = with_site.join(g, with_site["code_postal"] == g["geo_code_postal"], "left")
    return joined.select(
        "offre_id",
        "intitule_poste",
        "type_contrat",
        "date_publication",
        "siret",
        "siren",
        "code_naf",
        F.coalesce("site_commune", "geo_commune").alias("commune"),
        F.col("geo_region").alias("region"),
    )


def job_market_mart(enriched: DataFrame) -> DataFrame:
    """The published mart: the nine enriched columns, unchanged."""
    return enriched.select(*JOB_MARKET_COLUMNS)


# ---------------------------------------------------------------- specified


def companies(sites: DataFrame, units: DataFrame) -> DataFrame:
    """Active sites with their legal unit's name, category, industry and size band."""
    u = units.select(
        "siren", "denomination", "categorie_juridique", "code_naf", "tranche_effectifs"
    )
    s = sites.select(
        "siret", "siren", F.lit(True).alias("has_siret_match")
    )
    return left_join_keyed(s, u, "siren", spread_by=["siret"])


def offers_with_company(offers: DataFrame, sites: DataFrame, units: DataFrame) -> DataFrame:
    """Each staged offer with its employer; ``has_siret_match`` is never null."""
    comp = companies(sites, units)
    o = offers.select("offre_id", "siret")
    joined = left_join_keyed(o, comp, "siret", spread_by=["offre_id"])
    return joined.select(
        "offre_id",
        "siret",
        "siren",
        "denomination",
        "code_naf",
        "categorie_juridique",
        "tranche_effectifs",
        F.coalesce("has_siret_match", F.lit(False)).alias("has_siret_match"),
    )


def geography(communes: DataFrame, departments: DataFrame, regions: DataFrame) -> DataFrame:
    """Communes with department and region names.

    All three are reference tables; the planner broadcasts the two small ones by
    their size, and callers bound the row count of the result before broadcasting it.
    """
    c = communes.select(
        "code_commune", "commune", "code_departement", "code_region", "latitude", "longitude"
    )
    d = departments.select("code_departement", "departement")
    r = regions.select("code_region", "region")
    return (
        c.join(d, "code_departement", "left")
        .join(r, "code_region", "left")
        .select(
            "code_commune",
            "commune",
            "code_departement",
            "departement",
            "code_region",
            "region",
            "latitude",
            "longitude",
            F.lit(True).alias("has_geo_match"),
        )
    )


def offers_with_geography(
    offers: DataFrame, communes: DataFrame, departments: DataFrame, regions: DataFrame
) -> DataFrame:
    """Each staged offer with its commune, department, region and coordinates.

    The join is on the INSEE commune code only; unmatched offers keep nulls and a
    false ``has_geo_match``.
    """
    geo = bounded_broadcast(geography(communes, departments, regions))
    o = offers.select("offre_id", "code_commune")
    return o.join(geo, "code_commune", "left").select(
        "offre_id",
        "code_commune",
        "commune",
        "code_departement",
        "departement",
        "code_region",
        "region",
        "latitude",
        "longitude",
        F.coalesce("has_geo_match", F.lit(False)).alias("has_geo_match"),
    )


def label_sectors(units: DataFrame, labels: DataFrame) -> DataFrame:
    """Each legal unit's industry code with its label, or the code when unlabelled."""
    lab = bounded_broadcast(labels.select("code_naf", "libelle_naf"))
    return units.select("siren", "code_naf").join(lab, "code_naf", "left").select(
        "siren", "code_naf", F.coalesce("libelle_naf", "code_naf").alias("libelle_naf")
    )


def offer_detail(
    offers: DataFrame,
    sites: DataFrame,
    units: DataFrame,
    communes: DataFrame,
    departments: DataFrame,
    regions: DataFrame,
    labels: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per valid offer with employer, industry label, geography and salary.

    Row count equals ``offers`` (one row per offer id): every join is a left join
    on a key that is unique on the right side. ``keep`` names further columns of ``offers`` to keep.
    """
    comp = companies(sites, units)
    geo = bounded_broadcast(geography(communes, departments, regions))
    lab = bounded_broadcast(labels.select("code_naf", "libelle_naf"))
    o = offers.select(
        "offre_id",
        "intitule_poste",
        "type_contrat",
        "code_rome",
        "date_publication",
        "siret",
        "code_postal",
        "code_commune",
        "salaire_annuel_min",
        "salaire_annuel_max",
        *keep,
    )
    with_company = left_join_keyed(o, comp, "siret", spread_by=["offre_id"])
    with_geo = with_company.join(geo, "code_commune", "left")
    with_label = with_geo.join(lab, "code_naf", "left")
    salary_mean = F.when(
        F.col("salaire_annuel_min").isNotNull() & F.col("salaire_annuel_max").isNotNull(),
        (F.col("salaire_annuel_min") + F.col("salaire_annuel_max")) / 2,
    )
    return with_label.select(
        "offre_id",
        "intitule_poste",
        "type_contrat",
        "code_rome",
        "date_publication",
        month_start("date_publication").alias("mois"),
        "siret",
        "siren",
        "denomination",
        "code_naf",
        F.coalesce("libelle_naf", "code_naf").alias("libelle_naf"),
        "categorie_juridique",
        "tranche_effectifs",
        F.coalesce("has_siret_match", F.lit(False)).alias("has_siret_match"),
        "code_postal",
        "code_commune",
        "commune",
        "code_departement",
        "departement",
        "code_region",
        "region",
        "latitude",
        "longitude",
        F.coalesce("has_geo_match", F.lit(False)).alias("has_geo_match"),
        "salaire_annuel_min",
        "salaire_annuel_max",
        salary_mean.alias("salaire_annuel"),
        *keep,
    )


def establishment_locations(sites: DataFrame, communes: DataFrame) -> DataFrame:
    """Each active site with its department, region and coordinates by commune code."""
    c = bounded_broadcast(
        communes.select("code_commune", "code_departement", "code_region", "latitude", "longitude")
    )
    return sites.select("siret", "code_commune").join(c, "code_commune", "left").select(
        "siret", "code_commune", "code_departement", "code_region", "latitude", "longitude"
    )
