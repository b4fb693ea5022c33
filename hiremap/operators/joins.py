"""Join helpers sized for a large fact table and skewed keys.

* ``bounded_broadcast`` broadcasts a side only after proving that it holds at most a
  given number of rows; beyond that bound the planner and adaptive execution pick
  a shuffle join.
* ``left_join_keyed`` salts rows whose key is null or empty: such keys can never
  match, and hashing them as they are would pile them all into one task. Rows with
  a real key go through the same equi-join, where adaptive skew handling splits any
  hot key across several tasks.
* ``shuffled`` keeps a side from being broadcast whose size the planner can't tell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference tables (communes, departments, regions, industry labels) stay far below
# this many rows; larger inputs are joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is proven to be within ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is never broadcast.

    The planner takes an array for one element and an exploded row for one row, also after a
    checkpoint. So it would collect large tables of such rows on the driver to broadcast them.
    """
    return df.hint("merge")


def blank_key(c: Column) -> Column:
    """A join key that cannot match anything: null, or empty once cleaned."""
    return c.isNull() | (c == "")


def left_join_keyed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    right_columns: Sequence[str] | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left outer equi-join that spreads rows with a blank key over all tasks.

    A null or empty key can never match, but hashing it would send every such row
    to one task (a large share of offers has no SIRET). Such rows get a salt, a hash
    of the row, in place of the key, plus a flag that is true only on the left, so
    they still cannot match and come back once with nulls on the right. It is one
    join over one read of ``left``: nothing is split and unioned back, so the plan
    that produces ``left`` runs once.

    ``spread_by`` names the left columns hashed into the salt (all columns by
    default); a cheap, varied column such as a row id keeps the salt small when the
    optimizer copies the key expression into inferred filters. ``right`` should hold
    only rows with non-blank keys (others are dropped); its non-key columns must not
    clash with ``left``'s.
    """
    keys = [on] if isinstance(on, str) else list(on)
    extra = [c for c in (right_columns or right.columns) if c not in keys]
    blank = None
    for k in keys:
        cond = blank_key(F.col(k))
        blank = cond if blank is None else (blank | cond)
    salt = F.concat(F.lit("#"), F.xxhash64(*[F.col(c) for c in (spread_by or left.columns)]).cast("string"))
    left_keyed = left.select(
        *left.columns,
        blank.alias("_blank"),
        *[
            (F.when(blank, salt if i == 0 else F.lit(None)).otherwise(F.col(k).cast("string"))).alias(f"_jk{i}")
            for i, k in enumerate(keys)
        ],
    )
    right_blank = None
    for k in keys:
        cond = blank_key(F.col(k))
        right_blank = cond if right_blank is None else (right_blank | cond)
    right_keyed = right.where(~right_blank).select(
        F.lit(False).alias("_blank"),
        *[F.col(k).cast("string").alias(f"_jk{i}") for i, k in enumerate(keys)],
        *extra,
    )
    join_cols = ["_blank", *[f"_jk{i}" for i in range(len(keys))]]
    joined = left_keyed.join(right_keyed, join_cols, "left")
    return joined.select(*left.columns, *extra)
