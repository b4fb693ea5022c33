"""Dashboard figures that follow the daily loads without being rebuilt.

A store of four tables, each partitioned by the first run of every load, keeps what the next load needs:

* ``versions``: for each offer the runs in which what the dashboard shows of it changed, with its
  state before and after;
* ``counts``: how many offers each run added to, or took from, each salary of each group;
* ``figures``: the groups whose figures a run changed, with the new figures;
* ``loads``: the last run of each load, written when all else is.

A load takes an offer out of the groups of its last state and puts it into those of the new one. Only
groups with such changes are touched: their salaries are summed up from the signed counts, which gives
exact medians without reading any other offer. Runs that were loaded before are ignored; a load that was
interrupted is done anew and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremap.sinks.storage import path_exists
from hiremap.sinks.tables import write_run_partition

#: Column of the offer detail behind each dimension of the dashboard.
DIMENSIONS = {"departement": "code_departement", "secteur": "code_naf", "mois": "mois"}
_STATE = "struct<departement: string, secteur: string, mois: string, salaire: double>"
SCHEMAS = {
    "versions": f"offre_id string, before {_STATE}, after {_STATE}, run_date date, since date",
    "counts": "dimension string, valeur string, salaire double, n bigint, run_date date, since date",
    "figures": "dimension string, valeur string, n_offres bigint, salaire_median double, run_date date, since date",
    "loads": "until date, since date",
}
_STORED = -(1 << 40)  # stands for the day of all that was counted before a load


def median(values: np.ndarray, counts: np.ndarray) -> float | None:
    """Median of sorted distinct ``values``, each held ``counts`` times; None if none is held."""
    ends = counts.cumsum()
    if not len(ends) or not ends[-1]:
        return None
    middle = np.searchsorted(ends, [(ends[-1] - 1) // 2, ends[-1] // 2], side="right")
    return float(values[middle].mean())


def changed_figures(counts: pd.DataFrame) -> pd.DataFrame:
    """One group's figures after each run that changed them, from its signed counts by day and salary."""
    values = np.unique(counts["salaire"].dropna())
    held, offers, last, out = np.zeros(len(values), np.int64), 0, (0, None), []
    for day, part in counts.groupby("day"):
        paid = part[part["salaire"].notna()]
        np.add.at(held, np.searchsorted(values, paid["salaire"]), paid["n"])
        offers += int(part["n"].sum())
        now = offers, median(values, held)
        if day != _STORED and now != last:
            out.append((counts["dimension"].iloc[0], counts["valeur"].iloc[0], *now, day))
        last = now
    return pd.DataFrame(out, columns=["dimension", "valeur", "n_offres", "salaire_median", "day"])


class DashboardFigures:
    """The store in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self, table: str) -> DataFrame:
        """One of the tables; empty before the first load."""
        path = f"{self.folder}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def load(self, versions: DataFrame) -> None:
        """Load one or more runs, the oldest first; rows of runs up to the last loaded one are ignored.

        ``versions`` has one row for each offer and run that it was seen in: ``offre_id``, ``run_date``,
        ``valid`` (false if the offer leaves the dashboard with this run) and the columns of the offer
        detail behind the dimensions, with ``salaire_annuel``.
        """
        new = self.after_last_run(versions)
        self.load_runs(new, *new.agg(F.min("run_date"), F.max("run_date")).first())

    def load_runs(self, versions: DataFrame, first: dt.date | None, until: dt.date | None) -> None:
        """``load`` for a caller that knows the first and last of the runs, all of them new; None if there are none."""
        if first is None:
            return
        state = F.struct(*[F.col(c).cast("string").alias(d) for d, c in DIMENSIONS.items()], F.col("salaire_annuel").alias("salaire"))
        seen = versions.select("offre_id", F.when(F.col("valid"), state).alias("after"), "run_date")
        stored = self.read("versions").where(F.col("since") < first)
        known = stored.groupBy("offre_id").agg(F.max_by("after", "run_date").alias("after"), F.max("run_date").alias("run_date"))
        known = known.join(seen.select("offre_id"), "offre_id", "left_semi")
        before = F.lag("after").over(Window.partitionBy("offre_id").orderBy("run_date"))
        changed = known.unionByName(seen).withColumn("before", before).where(
            (F.col("run_date") >= first) & ~F.col("after").eqNullSafe(F.col("before"))
        )
        self._write("versions", changed, first)
        self._write("counts", self._signed_counts(self.read("versions").where(F.col("since") == first)), first)

        new, old = (self.read("counts").where(c).drop("since") for c in (F.col("since") == first, F.col("since") < first))
        group = F.struct("dimension", "valeur")
        touched = new.select(group.alias("group")).distinct()
        old = old.withColumn("group", group).join(touched, "group", "left_semi")
        old = old.groupBy("dimension", "valeur", "salaire").agg(F.sum("n").alias("n")).withColumn("day", F.lit(_STORED))
        counts = new.withColumn("day", F.unix_date("run_date").cast("bigint")).drop("run_date").unionByName(old)
        schema = "dimension string, valeur string, n_offres bigint, salaire_median double, day bigint"
        figures = counts.groupBy("dimension", "valeur").applyInPandas(changed_figures, schema)
        self._write("figures", figures.withColumn("run_date", F.date_from_unix_date(F.col("day").cast("int"))), first)
        self._write("loads", self.spark.createDataFrame([(until,)], "until date"), first)

    def after_last_run(self, rows: DataFrame) -> DataFrame:
        """Those ``rows`` whose ``run_date`` is later than all that was loaded."""
        last = self.read("loads").agg(F.max("until")).first()[0]
        return rows if last is None else rows.where(F.col("run_date") > last)

    def _write(self, table: str, rows: DataFrame, since: dt.date) -> None:
        names = self.spark.createDataFrame([], SCHEMAS[table]).columns
        write_run_partition(rows.withColumn("since", F.lit(since)).select(*names), f"{self.folder}/{table}", "since")

    @staticmethod
    def _signed_counts(versions: DataFrame) -> DataFrame:
        """What each run adds to or takes from the salaries of each group."""
        moves = F.array(F.struct(F.col("after").alias("state"), F.lit(1).alias("sign")),
                        F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign")))
        moved = versions.select("run_date", F.inline(moves)).where("state is not null")
        groups = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"state.{d}").alias("valeur")) for d in DIMENSIONS])
        rows = moved.select("run_date", F.col("state.salaire").alias("salaire"), "sign", F.inline(groups))
        return rows.groupBy("run_date", "dimension", "valeur", "salaire").agg(F.sum("sign").alias("n")).where("n <> 0")

    def figures(self) -> DataFrame:
        """Every figure that a run changed: ``run_date``, ``dimension``, ``valeur`` and the new figures."""
        return self.read("figures").select("run_date", "dimension", "valeur", "n_offres", "salaire_median")
