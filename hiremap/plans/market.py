"""Market views over the offer detail and its history: trends, heat maps and stocks of open offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.operators.quantiles import exact_percentiles
from hiremap.plans.dashboard import SALARY
from hiremap.plans.staging import dedupe_offers_without_description, keyed_offers

ONE_MONTH = "interval 1 month"


def salary_by_region_and_sector(detail: DataFrame) -> DataFrame:
    """Offers, offers with a salary and median salary per region and industry; null codes are kept."""
    stats = exact_percentiles(detail, ["code_region", "code_naf"], SALARY, [0.5], ["salaire_median"],
                              carry_max=["region", "libelle_naf"], keep_empty=True)
    return stats.select(
        "code_region",
        F.when(F.col("code_region").isNotNull(), F.col("region")).alias("region"),
        "code_naf",
        F.when(F.col("code_naf").isNotNull(), F.col("libelle_naf")).alias("libelle_naf"),
        F.col("n_rows").alias("n_offres"),
        F.col("n").alias("n_avec_salaire"),
        "salaire_median",
    )


def employer_monthly_offers(detail: DataFrame) -> DataFrame:
    """Offers per company and month, from its first month to the last month of all, gaps as 0."""
    counts = (
        detail.where("siren is not null and mois is not null")
        .groupBy("siren", "mois")
        .agg(F.count(F.lit(1)).alias("n"), F.max("denomination").alias("denomination"))
    )
    last = counts.select(F.max("mois")).scalar()
    companies = counts.groupBy("siren").agg(F.max("denomination").alias("denomination"), F.min("mois").alias("first"))
    months = companies.select("siren", "denomination", F.explode(F.sequence("first", last, F.expr(ONE_MONTH))).alias("mois"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    by_month = Window.partitionBy("siren").orderBy("mois")
    return (
        months.join(counts.select("siren", "mois", "n"), ["siren", "mois"], "left")
        .select("siren", "denomination", "mois", n.alias("n_offres"))
        .withColumn("variation", F.col("n_offres") - F.lag("n_offres").over(by_month))
    )


def open_offers_by_day(raw: DataFrame) -> DataFrame:
    """Offers online and new offers per day and department.

    An offer is open from the first to the last run that returned it. Openings and closings are
    counted per day first, so that no offer is multiplied by its days.
    """
    runs = keyed_offers(raw).groupBy("offre_id").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    kept = dedupe_offers_without_description(raw)
    offers = runs.join(kept.select("offre_id", "departement"), "offre_id")
    changes = F.array(
        F.struct(F.col("first").alias("jour"), F.lit(1).alias("change"), F.lit(1).alias("new")),
        F.struct(F.date_add("last", 1).alias("jour"), F.lit(-1).alias("change"), F.lit(0).alias("new")),
    )
    days = (
        offers.where("first is not null")
        .select("departement", F.inline(changes))
        .groupBy("departement", "jour")
        .agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    )
    by_day = Window.partitionBy("departement").orderBy("jour")
    steps = days.select(
        "departement", "jour", "new", F.sum("change").over(by_day).alias("n_ouvertes"),
        F.date_sub(F.lead("jour").over(by_day), 1).alias("until"),
    )  # the last step of a department closes its last offers
    return (
        steps.where("n_ouvertes > 0")
        .select("*", F.explode(F.sequence("jour", "until")).alias("day"))
        .select(
            F.col("day").alias("jour"),
            "departement",
            "n_ouvertes",
            F.when(F.col("day") == F.col("jour"), F.col("new")).otherwise(0).cast("long").alias("n_nouvelles"),
        )
    )


def offers_by_resolved_employer(detail: DataFrame, by_name: DataFrame, units: DataFrame) -> DataFrame:
    """Offers and median salary per company, with offers whose employer was found by name and place."""
    found = by_name.select("offre_id", F.col("siren").alias("found"))
    offers = (
        detail.select("offre_id", "siren", SALARY)
        .join(found, "offre_id", "left")
        .select(F.coalesce("siren", "found").alias("siren"), F.col("siren").isNotNull().alias("by_siret"), SALARY)
        .where("siren is not null")
        .groupBy("siren", SALARY)
        .agg(F.count_if("by_siret").alias("n_par_siret"), F.count(F.lit(1)).alias("n"))
    )
    medians = exact_percentiles(offers, ["siren"], SALARY, [0.5], ["salaire_median"], keep_empty=True, weight="n")
    counts = offers.groupBy("siren").agg(F.sum("n").alias("n_offres"), F.sum("n_par_siret").alias("n_par_siret"))
    return (
        counts.join(medians.select("siren", "salaire_median"), "siren")
        .join(units.select("siren", "denomination"), "siren", "left")
        .select("siren", "denomination", "n_offres", "n_par_siret",
                (F.col("n_offres") - F.col("n_par_siret")).alias("n_par_nom"), "salaire_median")
    )


def quarterly_market_report(detail: DataFrame) -> DataFrame:
    """Offers, share, median salary and change on the quarter before: in total, by region, industry and company."""
    none = F.lit(None).cast("string")
    angles = [("total", none, none), ("region", F.col("code_region"), F.col("region")),
              ("secteur", F.col("code_naf"), F.col("libelle_naf")), ("entreprise", F.col("siren"), F.col("denomination"))]
    rows = F.array(*(
        F.struct(F.lit(name).alias("angle"), code.alias("valeur"), F.when(code.isNotNull(), label).alias("libelle"))
        for name, code, label in angles
    ))
    quarter = F.trunc("date_publication", "quarter").alias("trimestre")
    long = detail.where("date_publication is not null").select(quarter, SALARY, F.inline(rows))
    keys = ["trimestre", "angle", "valeur"]
    stats = exact_percentiles(long, keys, SALARY, [0.5], ["salaire_median"], carry_max=["libelle"], keep_empty=True)
    in_quarter = F.sum(F.when(F.col("angle") == "total", F.col("n_rows"))).over(Window.partitionBy("trimestre"))
    over_time = Window.partitionBy("angle", "valeur").orderBy("trimestre")
    before = F.when(F.lag("trimestre").over(over_time) == F.add_months("trimestre", -3), F.lag("n_rows").over(over_time))
    return stats.select(
        *keys, "libelle", F.col("n_rows").alias("n_offres"), (F.col("n_rows") / in_quarter).alias("part"),
        "salaire_median", (F.col("n_rows") / before - 1).alias("evolution"),
    )
