"""Dashboard tables aggregated from the offer detail mart.

Every function takes the detail mart (one row per offer) and returns a small
DataFrame. Aggregations are partial (map-side combine) hash or sort aggregates.
Exact medians and quartiles come from ``exact_percentiles``: salaries are counted
per distinct value first (map-side), then ranked with a running sum, so no group's
salaries are held in one buffer; ``approx_salary_quantiles`` uses the
bounded-memory sketch.
Null group keys stay as their own group so totals reconcile with the detail.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.operators.quantiles import exact_percentiles

SALARY = "salaire_annuel"


def _with_share(counts: DataFrame, n: str = "n_offres") -> DataFrame:
    """Add ``part`` = n / total over a small, already aggregated table."""
    total = F.sum(n).over(Window.partitionBy())
    return counts.withColumn("part", F.col(n) / total)


def _salary_stats(detail: DataFrame, groups: Sequence[str], carry_max: Sequence[str] = ()) -> DataFrame:
    """Offer count, salary count, mean and exact median per group, in one pass."""
    return exact_percentiles(
        detail, groups, SALARY, [0.5], ["salaire_median"], carry_max=carry_max, keep_empty=True
    ).withColumnsRenamed({"n_rows": "n_offres", "n": "n_avec_salaire", "mean": "salaire_moyen"})


def offers_by_department(detail: DataFrame) -> DataFrame:
    return _salary_stats(detail, ["code_departement"], ["departement"]).select(
        "code_departement", "departement", "n_offres", "salaire_moyen", "salaire_median"
    )


def offers_by_sector(detail: DataFrame) -> DataFrame:
    return detail.groupBy("code_naf").agg(
        F.max("libelle_naf").alias("libelle_naf"), F.count(F.lit(1)).alias("n_offres")
    )


def offers_by_month(detail: DataFrame) -> DataFrame:
    return _salary_stats(detail, ["mois"]).select(
        "mois", "n_offres", "n_avec_salaire", "salaire_moyen", "salaire_median"
    )


def offers_by_region(detail: DataFrame) -> DataFrame:
    return detail.groupBy("code_region").agg(
        F.max("region").alias("region"), F.count(F.lit(1)).alias("n_offres")
    )


def offers_by_employer(detail: DataFrame) -> DataFrame:
    """Offers, sites, departments and median salary per legal unit.

    The detail is first counted per (SIREN, SIRET, department, salary); the distinct
    counts and the median are both computed from that one aggregate, so the detail
    plan runs once and the two branches share its shuffle.
    """
    base = (
        detail.where(F.col("siren").isNotNull())
        .groupBy("siren", "siret", "code_departement", SALARY)
        .agg(F.max("denomination").alias("denomination"), F.count(F.lit(1)).alias("n"))
    )
    counts = base.groupBy("siren").agg(
        F.max("denomination").alias("denomination"),
        F.sum("n").alias("n_offres"),
        F.count_distinct("siret").alias("n_sites"),
        F.count_distinct("code_departement").alias("n_departements"),
    )
    medians = exact_percentiles(base, ["siren"], SALARY, [0.5], ["salaire_median"], keep_empty=True, weight="n")
    return counts.join(medians.select("siren", "salaire_median"), "siren", "left").select(
        "siren", "denomination", "n_offres", "n_sites", "n_departements", "salaire_median"
    )


def employer_site_concentration(detail: DataFrame) -> DataFrame:
    """Per legal unit: sites with offers, offers, and the share held by its busiest site.

    Offers are counted per (SIREN, SIRET) first, so the per-company step only sees one
    row per site; ``site_principal`` is the busiest site, ties to the lowest SIRET.
    """
    per_site = (
        detail.where(F.col("siren").isNotNull())
        .groupBy("siren", "siret")
        .agg(F.max("denomination").alias("denomination"), F.count(F.lit(1)).alias("n"))
    )
    agg = per_site.groupBy("siren").agg(
        F.max("denomination").alias("denomination"),
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("n").alias("n_offres"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("siret"))).alias("_busiest"),
    )
    return agg.select(
        "siren",
        "denomination",
        "n_sites",
        "n_offres",
        F.col("_busiest.siret").alias("site_principal"),
        (-F.col("_busiest.neg_n")).alias("n_offres_site_principal"),
        ((-F.col("_busiest.neg_n")) / F.col("n_offres")).alias("part_site_principal"),
    )


def coverage_kpis(detail: DataFrame) -> DataFrame:
    return detail.agg(
        F.count(F.lit(1)).alias("n_offres"),
        F.count_distinct("code_departement").alias("n_departements"),
        F.count_distinct("siren").alias("n_entreprises"),
        F.count_distinct("code_region").alias("n_regions"),
    )


def share_by(detail: DataFrame, column: str) -> DataFrame:
    """Offer count and share of all offers per value of ``column``."""
    counts = detail.groupBy(column).agg(F.count(F.lit(1)).alias("n_offres"))
    return _with_share(counts).select(column, "n_offres", "part")


def contract_mix(detail: DataFrame) -> DataFrame:
    return share_by(detail, "type_contrat")


def company_size_mix(detail: DataFrame) -> DataFrame:
    return share_by(detail, "tranche_effectifs")


def legal_category_mix(detail: DataFrame) -> DataFrame:
    return share_by(detail, "categorie_juridique")


def salary_by(detail: DataFrame, column: str) -> DataFrame:
    """Offers, offers with a salary, share of all offers and median salary per value of ``column``."""
    stats = _salary_stats(detail, [column])
    return _with_share(stats).select(column, "n_offres", "part", "n_avec_salaire", "salaire_median")


def offers_by_occupation(detail: DataFrame) -> DataFrame:
    return salary_by(detail, "code_rome")


def salary_by_company_size(detail: DataFrame) -> DataFrame:
    return salary_by(detail, "tranche_effectifs")


def contract_mix_by_region(detail: DataFrame) -> DataFrame:
    """Offers per (region, contract type) and their share within the region.

    Counting first leaves one row per pair, so the per-region total is a window over
    a few rows per region; null regions and contract types form their own groups.
    """
    counts = detail.groupBy("code_region", "type_contrat").agg(F.count(F.lit(1)).alias("n_offres"))
    total = F.sum("n_offres").over(Window.partitionBy("code_region"))
    return counts.select("code_region", "type_contrat", "n_offres", (F.col("n_offres") / total).alias("part"))


def salary_histogram(detail: DataFrame, width: float = 5000) -> DataFrame:
    """Offers per salary bin ``[k * width, (k + 1) * width)``; empty bins are absent."""
    if width <= 0:
        raise ValueError("width must be positive")
    w = F.lit(float(width))
    bin_min = (F.floor(F.col(SALARY) / w) * w).cast("double")
    # Offers without a salary fall in the null bin, whose count of salaries is 0; the
    # test runs on aggregated rows, so it is not inlined into the detail plan.
    return (
        detail.groupBy(bin_min.alias("bin_min"))
        .agg(F.count(SALARY).alias("n_offres"))
        .where(F.col("n_offres") > 0)
    )


# Dimensions a salary box plot can be split by, and the detail column of each.
BOXPLOT_DIMENSIONS = (("region", "code_region"), ("sector", "code_naf"), ("contract", "type_contrat"))


def salary_boxplot(
    detail: DataFrame, dimensions: Sequence[str] = ("region", "sector", "contract")
) -> DataFrame:
    """Exact minimum, quartiles and maximum of salary per value of each dimension.

    Each salary is emitted once per chosen dimension as (dimension, value, salary),
    and all dimensions are ranked in one pass; a null value stays its own group.
    """
    chosen = [(name, col) for name, col in BOXPLOT_DIMENSIONS if name in dimensions]
    if not chosen:
        raise ValueError(f"unknown dimensions {dimensions!r}")
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), F.col(col).cast("string").alias("valeur")) for name, col in chosen]
    )
    long = detail.select(F.explode(pairs).alias("d"), SALARY).select("d.dimension", "d.valeur", SALARY)
    stats = exact_percentiles(long, ["dimension", "valeur"], SALARY, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return stats.select("dimension", "valeur", "n", "minimum", "q1", "median", "q3", "maximum")


def median_salary_breakdown(detail: DataFrame) -> DataFrame:
    """Exact median salary per region, per sector and overall, in one table."""
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("region").alias("niveau"), F.col("code_region").alias("code_region"), none.alias("code_naf")),
        F.struct(F.lit("sector").alias("niveau"), none.alias("code_region"), F.col("code_naf").alias("code_naf")),
        F.struct(F.lit("total").alias("niveau"), none.alias("code_region"), none.alias("code_naf")),
    )
    long = detail.select(F.explode(levels).alias("l"), SALARY).select(
        "l.niveau", "l.code_region", "l.code_naf", SALARY
    )
    stats = exact_percentiles(long, ["niveau", "code_region", "code_naf"], SALARY, [0.5], ["salaire_median"])
    return stats.select("niveau", "code_region", "code_naf", "n", "salaire_median")


def approx_salary_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary deciles per region with a bounded-memory sketch.

    ``percentile_approx`` with ``accuracy`` A keeps each returned value within
    ``n / A`` ranks of the exact one; the default keeps it within 0.01 % of n.
    """
    probs = [k / 10 for k in range(1, 10)]
    agg = (
        detail.groupBy("code_region")
        .agg(
            F.count(SALARY).alias("n"),
            F.percentile_approx(SALARY, probs, accuracy).alias("q"),
        )
        .where(F.col("n") > 0)
    )
    return agg.select("code_region", "n", F.posexplode("q").alias("pos", "value")).select(
        "code_region", (F.col("pos") + 1).cast("int").alias("k"), "n", F.col("value").cast("double").alias("value")
    )


def match_rates(detail: DataFrame) -> DataFrame:
    agg = detail.agg(
        F.count(F.lit(1)).alias("n_offres"),
        F.count_if(F.col("has_siret_match")).alias("n_siret_match"),
        F.count_if(F.col("has_geo_match")).alias("n_geo_match"),
    )
    n = F.col("n_offres").cast("double")
    return agg.select(
        "n_offres",
        "n_siret_match",
        "n_geo_match",
        F.try_divide(F.col("n_siret_match").cast("double"), F.when(n > 0, n)).alias("taux_siret"),
        F.try_divide(F.col("n_geo_match").cast("double"), F.when(n > 0, n)).alias("taux_geo"),
    )


def _top(counts: DataFrame, order_col: str, k: int) -> DataFrame:
    """The ``k`` largest counts, ties by ascending code, numbered from 1."""
    top = counts.orderBy(F.desc("n_offres"), F.asc(order_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_offres"), F.asc(order_col)))
    return top.withColumn("rang", rank.cast("int"))


def top_departments(detail: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        detail.where(F.col("code_departement").isNotNull())
        .groupBy("code_departement")
        .agg(F.max("departement").alias("departement"), F.count(F.lit(1)).alias("n_offres"))
    )
    return _top(counts, "code_departement", k).select(
        "rang", "code_departement", "departement", "n_offres"
    )


def top_regions(detail: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        detail.where(F.col("code_region").isNotNull())
        .groupBy("code_region")
        .agg(F.max("region").alias("region"), F.count(F.lit(1)).alias("n_offres"))
    )
    return _top(counts, "code_region", k).select("rang", "code_region", "region", "n_offres")


def top_sectors(detail: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        detail.where(F.col("code_naf").isNotNull())
        .groupBy("code_naf")
        .agg(F.max("libelle_naf").alias("libelle_naf"), F.count(F.lit(1)).alias("n_offres"))
    )
    return _top(counts, "code_naf", k).select("rang", "code_naf", "libelle_naf", "n_offres")


def top_employers_by_region(detail: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` companies with most offers in each region, ties by ascending SIREN.

    Offers are first counted per (region, SIREN), so the ranking window only sees
    one row per company and region, never the offers themselves.
    """
    counts = (
        detail.where(F.col("code_region").isNotNull() & F.col("siren").isNotNull())
        .groupBy("code_region", "siren")
        .agg(F.max("denomination").alias("denomination"), F.count(F.lit(1)).alias("n_offres"))
    )
    w = Window.partitionBy("code_region").orderBy(F.desc("n_offres"), F.asc("siren"))
    return (
        counts.withColumn("rang", F.row_number().over(w).cast("int"))
        .where(F.col("rang") <= k)
        .select("code_region", "rang", "siren", "denomination", "n_offres")
    )


def monthly_offers_by_region(detail: DataFrame) -> DataFrame:
    return _salary_stats(detail, ["code_region", "mois"]).select("code_region", "mois", "n_offres", "salaire_median")


def offers_by_commune_map(detail: DataFrame) -> DataFrame:
    located = detail.where(F.col("has_geo_match"))
    carried = ["commune", "code_departement", "latitude", "longitude"]
    return _salary_stats(located, ["code_commune"], carried).select(
        "code_commune", "commune", "code_departement", "latitude", "longitude", "n_offres", "salaire_median"
    )


def slice_offers(
    detail: DataFrame,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
    regions: Sequence[str] | None = None,
    departments: Sequence[str] | None = None,
    sectors: Sequence[str] | None = None,
    contracts: Sequence[str] | None = None,
) -> DataFrame:
    """Cross-filter the detail as dashboard filters do; an absent filter keeps all.

    A row whose filtered column is null fails that filter.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("date_publication") >= F.lit(_as_date(lo)))
    if hi is not None:
        cond = cond & (F.col("date_publication") <= F.lit(_as_date(hi)))
    for col, values in (
        ("code_region", regions),
        ("code_departement", departments),
        ("code_naf", sectors),
        ("type_contrat", contracts),
    ):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    return detail.where(F.coalesce(cond, F.lit(False)))


def _as_date(v: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v
