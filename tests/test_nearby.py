"""Offers near a commune: medians over communes, and how few salaries are compared for them."""

from __future__ import annotations

import random
import statistics

import pytest

from hiremap.plans import nearby

COMMUNES = "code_commune string, commune string, code_departement string, latitude double, longitude double"
DETAIL = "code_commune string, latitude double, longitude double, salaire_annuel double"
# A and B are about 11 km apart; C is far from both, D has no place.
PLACES = {"A": (48.0, 2.0), "B": (48.1, 2.0), "C": (45.0, 2.0), "D": (None, None)}


@pytest.fixture()
def near(spark):
    def run(salaries: dict[str, list[float | None]]) -> dict[str, tuple[int, float | None]]:
        communes = spark.createDataFrame([(c, c.lower(), "01", *at) for c, at in PLACES.items()], COMMUNES)
        detail = spark.createDataFrame([(c, *PLACES[c], s) for c, all_ in salaries.items() for s in all_], DETAIL)
        return {r["code_commune"]: (r["n_offres"], r["salaire_median"]) for r in nearby.offers_near_communes(detail, communes).collect()}

    return run


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([30_000.0, None], [30_000.0, 90_000.0]),
        ([20_000.0], [95_000.0]),  # the two middle values lie in brackets far apart
        ([0.0, 1.0, 250_000.0], [400_000.0, 1_000_000.0]),  # beyond the last bracket's start
        ([34_999.99, 35_000.0], [35_000.0, 40_000.0]),
        ([-5.0, -7.0], [None]),
        ([None, None], [None]),
    ],
)
def test_median_over_both_communes(near, a, b):
    paid = [s for s in a + b if s is not None]
    expected = (len(a + b), statistics.median(paid) if paid else None)
    assert near({"A": a, "B": b, "D": [50_000.0]}) == {"A": expected, "B": expected}


def test_only_salaries_around_the_median_are_compared(near, monkeypatch):
    compared, exact = [], nearby.exact_percentiles

    def counted(rows, *args, **options):
        compared.append(rows.where("code_commune = 'A'").count())
        return exact(rows, *args, **options)

    monkeypatch.setattr(nearby, "exact_percentiles", counted)
    chance = random.Random(7)
    salaries = {c: [float(s) for s in chance.sample(range(20_000, 90_000), 300)] for c in "ABC"}
    both = statistics.median(salaries["A"] + salaries["B"])
    assert near(salaries) == {"A": (600, both), "B": (600, both), "C": (300, statistics.median(salaries["C"]))}
    assert compared[0] < 150
