"""Coverage of any period from daily summaries, against exact counts."""

from __future__ import annotations

import datetime as dt

from hiremap.plans.coverage import coverage_by_period, daily_coverage


def test_periods_are_close_to_exact_counts(spark):
    """Made-up offers: many companies, of which some come back each month, and a month without offers."""
    days = [dt.date(2024, m, d) for m in (1, 2, 4) for d in (1, 15, 28)]
    rows = [(day, f"c{(i * (1 + n % 3)) % 4000}", str(i % 700), str(i % 15)) for n, day in enumerate(days) for i in range(2000)]
    rows += [(None, "none", "none", "none"), (days[0], None, None, None)]
    detail = spark.createDataFrame(rows, "date_publication date, siren string, code_commune string, code_departement string")
    found = {(r.debut.month, r.fin.month): r for r in coverage_by_period(daily_coverage(detail)).collect()}
    assert set(found) == {(1, 1), (1, 2), (1, 4), (2, 2), (2, 4), (4, 4)}
    for (first, last), got in found.items():
        inside = [r for r in rows if r[0] and first <= r[0].month <= last]
        assert got.n_offres == len(inside)
        assert got.n_departements == 15
        for name, at in (("n_entreprises", 1), ("n_communes", 2)):
            exact = len({r[at] for r in inside} - {None})
            assert abs(got[name] - exact) <= 0.03 * exact
