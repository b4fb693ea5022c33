"""The register as of any date.

Every snapshot of the register holds the current state of each site and legal unit. Put together,
they give versions, each with the period in which it holds: from its snapshot up to the next one that
has the same key. The first version also stands for the time before it. An offer takes the version
that holds on its publication date, so that a later closure or reclassification leaves it unchanged.

Versions of one key are few, one for each snapshot. They travel as one list to the offers, by the same
join that spreads blank and hot keys elsewhere, and each offer picks its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions import canonical_naf, clean_identifier, trimmed_or_null
from hiremap.functions.text import strip_unicode_space
from hiremap.operators.dedupe import keep_first, smallest
from hiremap.operators.joins import left_join_keyed
from hiremap.plans.staging import ESTABLISHMENT_RAW_COLUMNS, LEGAL_UNIT_RAW_COLUMNS

#: The period of a version: ``valid_from`` is null for the first, ``valid_to`` (not included) for the last.
PERIOD = ("valid_from", "valid_to")


def _versions(raw: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """One raw row for each cleaned ``key`` and snapshot, the smallest, with its period."""
    rest = [c for c in columns if c not in (key, "run_date")]
    keyed = raw.select(clean_identifier(key).alias("key"), "run_date", *rest).where("key <> ''")
    one = keep_first(keyed, ["key", "run_date"], [smallest(c) for c in rest])
    by_date = Window.partitionBy("key").orderBy("run_date")
    first = F.lag("run_date").over(by_date).isNull()
    return one.select("*", F.when(~first, F.col("run_date")).alias("valid_from"), F.lead("run_date").over(by_date).alias("valid_to"))


def site_history(raw: DataFrame) -> DataFrame:
    """Every version of every site, open or closed."""
    return _versions(raw, "siret", ESTABLISHMENT_RAW_COLUMNS).select(
        F.col("key").alias("siret"),
        F.col("run_date").alias("date_registre"),
        clean_identifier("siren").alias("siren"),
        strip_unicode_space("etat_administratif").alias("etat_administratif"),
        canonical_naf("nomenclature_activite_principale").alias("code_naf"),
        *PERIOD,
    )


def unit_history(raw: DataFrame) -> DataFrame:
    """Every version of every legal unit's name."""
    named = trimmed_or_null("denomination").alias("denomination")
    return _versions(raw, "siren", LEGAL_UNIT_RAW_COLUMNS).select(F.col("key").alias("siren"), named, *PERIOD)


def holds_at(version: Column, day: Column) -> Column:
    """Whether a version holds on a day; the last one does if the day is null."""
    begun = version["valid_from"].isNull() | day.isNull() | (day >= version["valid_from"])
    return begun & F.coalesce(day < version["valid_to"], version["valid_to"].isNull())


def join_as_of(left: DataFrame, history: DataFrame, key: str, day: str, spread_by: str) -> DataFrame:
    """``left`` with the columns of that version of ``key`` in ``history`` that holds on ``day``, or nulls."""
    columns = [c for c in history.columns if c not in (key, *PERIOD)]
    versions = history.groupBy(key).agg(F.collect_list(F.struct(*columns, *PERIOD)).alias("versions"))
    joined = left_join_keyed(left, versions, key, spread_by=[spread_by])
    held = F.get(F.filter("versions", lambda v: holds_at(v, F.col(day))), 0).alias("version")
    return joined.select(*left.columns, held).select(*left.columns, *[F.col(f"version.{c}").alias(c) for c in columns])


def offers_with_employer_at_publication(offers: DataFrame, sites: DataFrame, units: DataFrame) -> DataFrame:
    """Each staged offer with its employer as the register knew it on the day of publication."""
    dated = offers.select("offre_id", "date_publication", "siret")
    with_site = join_as_of(dated, sites, "siret", "date_publication", "offre_id")
    return join_as_of(with_site, units, "siren", "date_publication", "offre_id")
