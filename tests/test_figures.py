"""Figures that follow the daily loads, against rebuilds from all offers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.plans import dashboard, staging
from hiremap.plans.figures import DashboardFigures

COLUMNS = "offre_id string, run_date date, valid boolean, code_departement string, code_naf string, mois date, salaire_annuel double"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def version(offer, run, departement="75", salary=40.0, valid=True):
    """A made-up offer of January as one run shows it."""
    return offer, day(run), valid, departement, None, day(1), salary


def changes(store, dimension):
    rows = store.figures().where(F.col("dimension") == dimension).collect()
    return {(r.run_date.day, r.valeur): (r.n_offres, r.salaire_median) for r in rows}


def test_runs_change_only_the_figures_they_touch(spark, scratch):
    runs = [
        [version("a", 1), version("b", 1, salary=None), version("c", 1, "13", 30.0)],
        [version("a", 2), version("b", 2, salary=None)],  # seen again, unchanged
        [version("a", 3, salary=50.0), version("d", 3, salary=60.0)],
        [version("d", 4, "13", 60.0)],  # moves to another department
        [version("c", 5, "13", valid=False), version("d", 5, None, 60.0), version("e", 5, valid=False)],
    ]
    expected = {(1, "75"): (2, 40.0), (1, "13"): (1, 30.0), (3, "75"): (3, 55.0), (4, "75"): (2, 50.0),
                (4, "13"): (2, 45.0), (5, "13"): (0, None), (5, None): (1, 60.0)}
    at_once, daily = (DashboardFigures(spark, f"{scratch}/{n}") for n in ("at_once", "daily"))
    at_once.load(spark.createDataFrame([v for run in runs for v in run], COLUMNS))
    for run in [*runs[:3], runs[2], [], *runs[3:], runs[4]]:  # some runs come twice, one is empty
        daily.load(spark.createDataFrame(run, COLUMNS))
    for store in (at_once, daily):
        assert changes(store, "departement") == expected
        assert changes(store, "secteur") == {(1, None): (3, 35.0), (3, None): (4, 50.0), (5, None): (3, 55.0)}
        assert set(changes(store, "mois")) == {(1, "2024-01-01"), (3, "2024-01-01"), (5, "2024-01-01")}


def test_latest_figures_equal_a_rebuild(spark, sf0001, scratch, monkeypatch):
    """Two loads over the given tables; after chosen runs the figures are those of the offers until then."""
    monkeypatch.setattr(jobs, "work_root", lambda spark: scratch)
    r = jobs._raw(spark, sf0001)
    store = DashboardFigures(spark, f"{scratch}/two_loads")
    for part in (F.col("run_date") <= "2024-08-01", F.col("run_date") > "2024-08-01"):
        store.load(jobs._detail_of(r, staging.offer_versions(r.offres.where(part)), ["run_date", "valid"]))
    found = jobs.dashboard_figures_by_run(spark, sf0001)
    everything = sorted(map(tuple, found.collect()), key=repr)
    assert everything == sorted(map(tuple, store.figures().collect()), key=repr)
    assert sorted(map(tuple, jobs.dashboard_figures_by_run(spark, sf0001).collect()), key=repr) == everything
    for until in ("2024-05-20", "2024-12-31"):
        now = {}
        for run, dimension, value, n, median in sorted(everything, key=lambda x: x[0]):
            if str(run) <= until:
                now[dimension, value] = n, median
        detail = jobs._detail_of(r, staging.stage_offers_full(r.offres.where(F.col("run_date") <= until)))
        rebuilt = {}
        for dimension, by in (("departement", dashboard.offers_by_department), ("mois", dashboard.offers_by_month)):
            for row in by(detail).collect():
                value = row["code_departement"] if dimension == "departement" else row["mois"] and str(row["mois"])
                rebuilt[dimension, value] = row["n_offres"], row["salaire_median"]
        for (dimension, value), (n, median) in rebuilt.items():
            assert now[dimension, value][0] == n
            assert now[dimension, value][1] == pytest.approx(median)
        assert {k for k, v in now.items() if k[0] != "secteur" and v[0]} == set(rebuilt)
