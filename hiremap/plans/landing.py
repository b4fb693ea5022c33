"""Checks of what landed: pages against the flat extract, and loads against their schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremap.functions import clean_identifier
from hiremap.sources.pages import FLAT_COLUMNS

#: Scheduled sources and the period of their loads.
SCHEDULE = {"offres": "day", "sirene/etablissements": "month", "sirene/unites_legales": "month", "geo": "month"}
LANDED_PATH = r"^gs://[^/]+/raw/(" + "|".join(SCHEDULE) + r")/run_date=(\d{4}-\d{2}-\d{2})/[^/]+$"


def reconcile_landed_offers(landed: DataFrame, extract: DataFrame) -> DataFrame:
    """Offers of one run and department that only one side has, or that differ between the sides."""
    keys = ["run_date", "departement", "offre_id"]
    compared = [c for c in FLAT_COLUMNS if c not in ("run_date", "departement", "id_offre", "description")]

    def side(rows: DataFrame, name: str) -> DataFrame:
        values = [F.unix_micros(c) if c == "date_creation" else F.col(c) for c in compared]
        values += [F.isnull(c) for c in compared]  # hashing skips nulls
        # Two hashes have 128 bits together: equal hashes are equal rows.
        row = F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))
        return rows.select("run_date", "departement", clean_identifier("id_offre").alias("offre_id"), row.alias(name)).where("offre_id <> ''")

    # One grouping of both sides instead of a join moves each row once; null keys are equal in it.
    rows = side(landed, "pages").unionByName(side(extract, "extrait"), allowMissingColumns=True)
    both = rows.groupBy(*keys).agg(
        *[F.count(name).alias(f"n_{name}") for name in ("pages", "extrait")],
        *[F.array_sort(F.collect_set(name)).alias(f"rows_{name}") for name in ("pages", "extrait")],
    )
    status = (
        F.when(F.col("n_extrait") == 0, "absent_extrait")
        .when(F.col("n_pages") == 0, "absent_pages")
        .when(F.col("rows_pages") != F.col("rows_extrait"), "different")
    )
    return both.select(*keys, status.alias("ecart"), "n_pages", "n_extrait").where("ecart is not null")


def _period(source: Column, day: Column) -> Column:
    monthly = source.isin([name for name, period in SCHEDULE.items() if period == "month"])
    return F.when(monthly, F.trunc(day, "month")).otherwise(day)


def landing_completeness(inventory: DataFrame) -> DataFrame:
    """Each due load of each source: received, empty or missing."""
    day = F.regexp_extract("path", LANDED_PATH, 2).try_cast("date")
    files = inventory.select(F.regexp_extract("path", LANDED_PATH, 1).alias("source"), day.alias("day"), "length")
    files = files.where("source <> '' and day is not null")
    loads = files.groupBy("source", _period(F.col("source"), F.col("day")).alias("periode")).agg(
        F.count(F.lit(1)).alias("n_fichiers"), F.count_if(F.col("length") == 0).alias("n_vides"), F.sum("length").alias("octets")
    )
    last = _period(F.col("source"), files.select(F.max("day")).scalar())
    days = F.sequence("first", last, F.expr("interval 1 day"))
    firsts = loads.groupBy("source").agg(F.min("periode").alias("first"))
    due = firsts.select("source", F.explode(days).alias("periode")).where(_period(F.col("source"), F.col("periode")) == F.col("periode"))
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_fichiers", "n_vides", "octets")]
    status = F.when(F.col("n_fichiers") == 0, "manquant").when(F.col("n_vides") == F.col("n_fichiers"), "vide").otherwise("recu")
    return due.join(loads, ["source", "periode"], "left").select("source", "periode", *count).withColumn("statut", status)
