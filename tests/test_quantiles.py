"""Exact percentiles from value counts against numpy over odd small groups."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from hiremap.operators.quantiles import exact_percentiles


def _rows():
    rng = random.Random(7)
    rows = []
    # A hot group with many repeated values, a one-value group, a null group key,
    # a group with only null values, negative values and ties across groups.
    for _ in range(500):
        rows.append(("hot", float(rng.choice([30000, 35000, 35000, 42000, 55000.5]))))
    rows += [("one", 41000.0), (None, 10.0), (None, -5.0), (None, 10.0), ("empty", None), ("empty", None)]
    for i in range(37):
        rows.append(("mixed", float(rng.randint(-3, 3) * 1000 + i % 2)))
    return rows


def test_matches_numpy_linear_percentiles(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)  # a group with no value is absent
    for g, values in groups.items():
        r = got[g]
        assert r["n"] == len(values)
        assert r["minimum"] == min(values) and r["maximum"] == max(values)
        for i, p in enumerate(probs):
            want = float(np.percentile(values, p * 100, method="linear"))
            assert math.isclose(r[f"p{i}"], want, rel_tol=1e-12, abs_tol=1e-9), (g, p, r[f"p{i}"], want)


def test_agrees_with_spark_median(spark):
    df = spark.createDataFrame(_rows(), "g string, v double")
    ours = {r["g"]: r["m"] for r in exact_percentiles(df, ["g"], "v", [0.5], ["m"]).collect()}
    builtin = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    for g, m in builtin.items():
        if m is None:
            assert g not in ours
        else:
            assert math.isclose(ours[g], m, rel_tol=1e-12)


def test_approx_deciles_stay_within_one_percent_of_exact_rank(spark):
    from hiremap.plans.dashboard import approx_salary_quantiles

    rng = random.Random(11)
    rows = [("11", float(rng.randint(20, 90) * 1000)) for _ in range(3000)]
    rows += [("84", float(rng.gauss(45000, 8000))) for _ in range(700)]
    rows += [(None, 30000.0), (None, 50000.0), ("93", None), ("93", None)]
    detail = spark.createDataFrame(rows, "code_region string, salaire_annuel double")
    got = approx_salary_quantiles(detail).collect()
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert {(r["code_region"], r["k"]) for r in got} == {(g, k) for g in groups for k in range(1, 10)}
    for r in got:
        values = sorted(groups[r["code_region"]])
        n = len(values)
        assert r["n"] == n
        exact_rank = math.ceil(r["k"] * n / 10)
        # 1-based ranks the returned value occupies among the sorted salaries.
        lo = values.index(r["value"]) + 1
        hi = n - values[::-1].index(r["value"])
        tol = 0.01 * n
        assert lo - tol <= exact_rank <= hi + tol, (r, exact_rank, lo, hi)


def test_weighted_rows_equal_repeated_rows(spark):
    rows = _rows()
    counted = {}
    for g, v in rows:
        counted[(g, v)] = counted.get((g, v), 0) + 1
    weighted = spark.createDataFrame([(g, v, n) for (g, v), n in counted.items()], "g string, v double, n long")
    plain = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    a = {r["g"]: tuple(r) for r in exact_percentiles(plain, ["g"], "v", probs, keep_empty=True).collect()}
    b = {r["g"]: tuple(r) for r in exact_percentiles(weighted, ["g"], "v", probs, keep_empty=True, weight="n").collect()}
    assert a.keys() == b.keys() and "empty" in a
    for g in a:
        for x, y in zip(a[g], b[g]):
            assert x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-12))
