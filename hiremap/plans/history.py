"""Histories across daily extracts and monthly register snapshots.

The raw layers keep every run, so the history of an offer or a site can be read back
from them: how long an offer stayed online, whether its salary text was revised, and
which register sites changed state or industry between two snapshots. Every table
here is a keyed aggregation (partial, map-side) or a join on the key, never a window
over a whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions import clean_identifier, clean_label, utc_date
from hiremap.functions.text import strip_unicode_space
from hiremap.operators.dedupe import keep_first, smallest
from hiremap.operators.joins import bounded_broadcast
from hiremap.sources.tables import latest_snapshot


def _offer_rows(raw_offers: DataFrame) -> DataFrame:
    ids = raw_offers.withColumn("offre_id", clean_identifier("id_offre"))
    return ids.where(F.col("offre_id").isNotNull() & (F.col("offre_id") != ""))


def offer_lifetimes(raw_offers: DataFrame) -> DataFrame:
    """Per cleaned offer id: creation, first and last extraction, runs and delays.

    ``n_extractions`` counts distinct run dates, ``n_lignes`` raw rows (repeats in one
    run included); ``jours_en_ligne`` is the number of days from the first to the
    last extraction, both included; ``delai_premiere_extraction`` the days from the
    UTC creation date (the earliest seen) to the first extraction.
    """
    rows = _offer_rows(raw_offers)
    per_run = rows.groupBy("offre_id", "run_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_creation").alias("date_creation")
    )
    agg = per_run.groupBy("offre_id").agg(
        F.min("date_creation").alias("date_creation"),
        F.min("run_date").alias("premiere_extraction"),
        F.max("run_date").alias("derniere_extraction"),
        F.count("run_date").alias("n_extractions"),
        F.sum("n").alias("n_lignes"),
    )
    return agg.select(
        "offre_id",
        "date_creation",
        "premiere_extraction",
        "derniere_extraction",
        "n_extractions",
        "n_lignes",
        (F.datediff("derniere_extraction", "premiere_extraction") + 1).alias("jours_en_ligne"),
        F.datediff("premiere_extraction", utc_date("date_creation")).alias("delai_premiere_extraction"),
    )


def salary_revisions(raw_offers: DataFrame) -> DataFrame:
    """Offers seen with more than one distinct non-null salary text.

    ``premier_libelle`` is the text of the earliest run that had one (the smallest
    text when that run has several), ``dernier_libelle`` the text of the latest run
    (the greatest when it has several); ``n_libelles`` counts distinct texts.
    """
    rows = _offer_rows(raw_offers).where(F.col("salaire_libelle").isNotNull())
    texts = rows.groupBy("offre_id", "salaire_libelle").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run")
    )
    agg = texts.groupBy("offre_id").agg(
        F.count(F.lit(1)).alias("n_libelles"),
        F.min(F.struct("first_run", "salaire_libelle")).alias("first"),
        F.max(F.struct("last_run", "salaire_libelle")).alias("last"),
    )
    return agg.where(F.col("n_libelles") > 1).select(
        "offre_id",
        "n_libelles",
        F.col("first.first_run").alias("premiere_date"),
        F.col("first.salaire_libelle").alias("premier_libelle"),
        F.col("last.last_run").alias("derniere_date"),
        F.col("last.salaire_libelle").alias("dernier_libelle"),
    )


def register_state_changes(raw_sites: DataFrame) -> DataFrame:
    """Sites whose administrative state or industry code differs between consecutive snapshots.

    Each snapshot is reduced to one row per cleaned SIRET (the smallest state, then
    industry code, when a snapshot repeats a site). The ordered list of snapshot
    dates is tiny (one per month), so numbering them is a window over a few rows;
    sites of snapshot ``i`` are then joined to those of snapshot ``i + 1`` on
    (SIRET, number). Sites missing from either snapshot are not reported.
    """
    sites = raw_sites.select(
        clean_identifier("siret").alias("siret"),
        strip_unicode_space("etat_administratif").alias("etat"),
        clean_label("nomenclature_activite_principale").alias("naf"),
        "run_date",
    ).where(F.col("siret").isNotNull() & (F.col("siret") != "") & F.col("run_date").isNotNull())
    per_snapshot = keep_first(sites, ["siret", "run_date"], [smallest("etat"), smallest("naf")])
    dates = per_snapshot.select("run_date").distinct()
    numbered = dates.withColumn("i", F.row_number().over(Window.orderBy("run_date")))
    state = per_snapshot.join(bounded_broadcast(numbered), "run_date")
    before = state.select(
        "siret",
        F.col("i"),
        F.col("run_date").alias("ancienne_date"),
        F.col("etat").alias("ancien_etat"),
        F.col("naf").alias("ancien_naf"),
    )
    after = state.select(
        "siret",
        (F.col("i") - 1).alias("i"),
        F.col("run_date").alias("nouvelle_date"),
        F.col("etat").alias("nouvel_etat"),
        F.col("naf").alias("nouveau_naf"),
    )
    pairs = before.join(after, ["siret", "i"])
    changed = ~F.col("ancien_etat").eqNullSafe(F.col("nouvel_etat")) | ~F.col("ancien_naf").eqNullSafe(
        F.col("nouveau_naf")
    )
    return pairs.where(changed).select(
        "siret",
        "ancienne_date",
        "nouvelle_date",
        "ancien_etat",
        "nouvel_etat",
        "ancien_naf",
        "nouveau_naf",
    )


def closed_employer_offers(offers: DataFrame, raw_sites: DataFrame) -> DataFrame:
    """Staged offers whose employer site is closed in the newest register snapshot.

    ``offers`` is the specified offer staging (one row per offer id). A site is
    closed when the newest snapshot has a row with state ``'F'`` for its cleaned
    SIRET and no row with state ``'A'``. Offers without a SIRET, or whose SIRET is
    not in the newest snapshot, are not reported.
    """
    newest = latest_snapshot(raw_sites).select(
        clean_identifier("siret").alias("siret"), strip_unicode_space("etat_administratif").alias("etat")
    )
    states = newest.where(F.col("siret").isNotNull() & (F.col("siret") != "")).groupBy("siret").agg(
        F.count_if(F.col("etat") == "F").alias("n_closed"), F.count_if(F.col("etat") == "A").alias("n_active")
    )
    closed = states.where((F.col("n_closed") > 0) & (F.col("n_active") == 0)).select("siret")
    return offers.join(closed, "siret", "left_semi").select(
        "offre_id", "siret", "intitule_poste", "date_publication", "run_date"
    )


def publication_delays(raw_offers: DataFrame) -> DataFrame:
    """Offers per extract department and delay between creation and first extraction.

    Per department's extracts and cleaned offer id: the first run that saw the offer
    and its earliest UTC creation date; ``delai_jours`` is the number of days between
    them (null when the creation time is missing, its own group). ``n_offres`` counts
    offers, so an offer counts once per department whose extract listed it.
    """
    first = _offer_rows(raw_offers).groupBy("departement", "offre_id").agg(
        F.min("run_date").alias("first_run"), F.min("date_creation").alias("created")
    )
    delay = F.datediff("first_run", utc_date("created")).alias("delai_jours")
    return first.groupBy("departement", delay).agg(F.count(F.lit(1)).alias("n_offres"))
