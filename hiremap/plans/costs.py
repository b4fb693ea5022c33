"""Cloud spend analysis over the billing export and the monthly budgets.

Amounts stay decimal end to end (exact sums); only ratios and projections are
doubles. Days, weeks and months are UTC calendar periods of ``usage_ts``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions import month_start, utc_date, week_start
from hiremap.operators.joins import bounded_broadcast

MONEY = "decimal(24,2)"
GRAINS = ("day", "week", "month")


def cost_by_service(billing: DataFrame) -> DataFrame:
    """Total spend and row count per service; repeated export rows count as they are."""
    return billing.groupBy("service").agg(
        F.sum("cost").cast(MONEY).alias("cout_total"), F.count(F.lit(1)).alias("n_lignes")
    )


def _period(grain: str):
    d = F.col("jour")
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return month_start(d)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def cost_over_time(billing: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Spend per UTC day, Monday-based week or month, labelled by grain."""
    if isinstance(grains, str):
        grains = [grains]
    daily = billing.groupBy(utc_date("usage_ts").alias("jour")).agg(F.sum("cost").alias("cost"))
    periods = F.array(*(F.struct(F.lit(g).alias("grain"), _period(g).alias("periode")) for g in grains))
    totals = daily.select(F.inline(periods), "cost").groupBy("grain", "periode")
    return totals.agg(F.sum("cost").cast(MONEY).alias("cout_total"))


def _as_date(v: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def cost_projection(billing: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Month-to-date spend per service and its projection to the whole month.

    projection = spend / day of month of ``as_of`` x days in that month. ``as_of``
    is always an argument, never the clock.
    """
    day = _as_date(as_of)
    first = day.replace(day=1)
    lo, hi = (dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) for d in (first, day + dt.timedelta(days=1)))
    window = billing.where((F.col("usage_ts") >= F.lit(lo)) & (F.col("usage_ts") < F.lit(hi)))
    mtd = window.groupBy("service").agg(F.sum("cost").cast(MONEY).alias("cout_mois_a_date"))
    dom = F.dayofmonth(F.lit(day))
    dim = F.dayofmonth(F.last_day(F.lit(day)))
    return mtd.select(
        "service",
        "cout_mois_a_date",
        (F.col("cout_mois_a_date").cast("double") / dom * dim).alias("projection"),
    )


def daily_spend(billing: DataFrame) -> DataFrame:
    """Spend per (service, UTC day) for non-null services."""
    return (
        billing.where(F.col("service").isNotNull())
        .groupBy("service", utc_date("usage_ts").alias("jour"))
        .agg(F.sum("cost").cast(MONEY).alias("cout_jour"))
    )


def budget_overruns(billing: DataFrame, budgets: DataFrame) -> DataFrame:
    """Days on which a service's month-to-date spend exceeds its monthly budget.

    Spend is first reduced to one row per service and day, so the running-sum window
    only orders days, never billing rows.
    """
    daily = daily_spend(billing)
    w = (
        Window.partitionBy("service", month_start("jour"))
        .orderBy("jour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumul = daily.withColumn("cumul_mois", F.sum("cout_jour").over(w).cast(MONEY))
    b = bounded_broadcast(budgets.select("service", "monthly_budget"))
    return (
        cumul.join(b, "service", "inner")
        .where(F.col("cumul_mois") > F.col("monthly_budget"))
        .select("service", "jour", "cout_jour", "cumul_mois", "monthly_budget")
    )


def monthly_cost_vs_budget(billing: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spend against budget per service and month over the whole billing span.

    Every service with spend or a budget gets a row for each month from the first to
    the last UTC usage month; months without spend show 0. The span's bounds are
    scalar subqueries, so no cross join is needed to lay out the months.
    """
    month = month_start(utc_date("usage_ts"))
    monthly = (
        billing.where(F.col("service").isNotNull())
        .groupBy("service", month.alias("mois"))
        .agg(F.sum("cost").cast(MONEY).alias("spent"))
    )
    first = billing.select(F.min(month)).scalar()
    last = billing.select(F.max(month)).scalar()
    services = (
        billing.where(F.col("service").isNotNull())
        .select("service")
        .unionByName(budgets.select("service"))
        .distinct()
    )
    grid = services.select(
        "service", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("mois")
    )
    b = bounded_broadcast(budgets.select("service", "monthly_budget"))
    out = grid.join(monthly, ["service", "mois"], "left").join(b, "service", "left")
    total = F.coalesce(F.col("spent"), F.lit(0).cast(MONEY)).cast(MONEY)
    return out.select(
        "service",
        "mois",
        total.alias("cout_total"),
        "monthly_budget",
        F.try_divide(total.cast("double"), F.col("monthly_budget").cast("double")).alias("part"),
    )
