"""Exact percentiles that never hold a whole group's values in one buffer.

Values are first counted per (group, value): an ordinary partial aggregation, so a
group holding a large share of all rows is reduced on every map task to one row per
distinct value before the shuffle. A running sum over those counts, ordered by
value, then gives the 0-based rank range each distinct value covers; the window
streams through the sorted rows and spills like any sort. The values at the two
ranks around ``p * (n - 1)`` are picked with a second, per-group aggregation and
interpolated linearly, exactly as ``percentile`` and ``median`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    carry_max: Sequence[str] = (),
    keep_empty: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Per group: counts, mean, extremes and one column per probability, in one pass.

    Returns the group keys, ``n_rows`` (all rows), ``n`` (non-null values),
    ``mean``, ``minimum``, ``maximum``, the greatest value of each ``carry_max``
    column over the group's rows, and column ``names[i]`` holding percentile
    ``probs[i]`` (default ``p0``, ``p1``, ...). Nulls in ``value`` are ignored by
    the statistics; a null group key forms its own group. Groups with no non-null
    value are dropped unless ``keep_empty``, in which case their statistics are null.
    ``weight`` names a column of row multiplicities, for input that is already
    counted per value (each row then stands for that many rows).
    """
    groups = list(groups)
    carry_max = list(carry_max)
    names = list(names) if names is not None else [f"p{i}" for i in range(len(probs))]
    if len(names) != len(probs) or any(not 0.0 <= p <= 1.0 for p in probs):
        raise ValueError("one name per probability, each probability in [0, 1]")
    v = F.col(value).cast("double")
    # Nulls are counted with weight 0 instead of being filtered out first: a filter on
    # a computed column would be pushed down and inlined into the plan that computes
    # it, duplicating that whole expression.
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(*groups, v.alias("_v")).agg(
        rows.alias("_rows"), *[F.max(c).alias(c) for c in carry_max]
    )
    weight = F.when(F.col("_v").isNotNull(), F.col("_rows")).otherwise(F.lit(0))
    order = Window.partitionBy(*groups).orderBy("_v")
    ranked = counts.select(
        *groups,
        *carry_max,
        "_v",
        "_rows",
        weight.alias("_c"),
        F.sum(weight).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum(weight).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )

    def at_rank(r: Column) -> Column:
        covers = (F.col("_cum") - F.col("_c") <= r) & (r < F.col("_cum"))
        return F.max(F.when(covers, F.col("_v")))

    picks = [
        F.sum("_rows").alias("n_rows"),
        F.max("_n").alias("n"),
        F.sum(F.col("_v") * F.col("_c")).alias("_sum"),
        F.min("_v").alias("minimum"),
        F.max("_v").alias("maximum"),
        *[F.max(c).alias(c) for c in carry_max],
    ]
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        picks.append(at_rank(F.floor(pos)).alias(f"_lo{i}"))
        picks.append(at_rank(F.ceil(pos)).alias(f"_hi{i}"))
        picks.append(F.max(pos).alias(f"_pos{i}"))
    per_group = ranked.groupBy(*groups).agg(*picks)
    if not keep_empty:
        per_group = per_group.where(F.col("n") > 0)

    out = [
        *groups,
        "n_rows",
        "n",
        F.when(F.col("n") > 0, F.col("_sum") / F.col("n")).alias("mean"),
        "minimum",
        "maximum",
        *carry_max,
    ]
    for i, name in enumerate(names):
        lo, hi, pos = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_pos{i}")
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        interpolated = (hi_rank - pos) * lo + (pos - lo_rank) * hi
        out.append(F.when(F.col("n") > 0, F.when(lo_rank == hi_rank, lo).otherwise(interpolated)).alias(name))
    return per_group.select(*out)
