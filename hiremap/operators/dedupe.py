"""Keeping one row per key under an explicit order.

The winner of each key is found with a ``min`` over a struct whose leading fields
encode the order. That is an ordinary aggregation: every map task first reduces its
own rows to one per key, so a key that holds a large share of all rows never lands
whole in one task, unlike a ``row_number`` window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

_WINNER = "__winner"

#: Groups of keys in which ``keep_first_without`` looks for ties, a power of two; bounds what it broadcasts.
_KEY_GROUPS = 1 << 20


@dataclass(frozen=True)
class SortKey:
    """One ordering term: a column, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = False


def latest(column: str) -> SortKey:
    """Greatest value first, nulls last."""
    return SortKey(column, descending=True, nulls_last=True)


def smallest(column: str) -> SortKey:
    """Smallest value first, nulls first."""
    return SortKey(column, descending=False, nulls_last=False)


def _key_fields(df: DataFrame, key: SortKey, pos: int) -> list[Column]:
    """Struct fields that sort ascending exactly as ``key`` asks."""
    c = F.col(key.column)
    fields: list[Column] = []
    # In a struct comparison a null field sorts first, so "nulls last" needs a flag.
    if key.nulls_last:
        fields.append(c.isNull().alias(f"_n{pos}"))
    if key.descending:
        dtype = df.schema[key.column].dataType
        if isinstance(dtype, DateType):
            neg = -F.unix_date(c)
        elif isinstance(dtype, (TimestampType, TimestampNTZType)):
            neg = -F.unix_micros(c.cast("timestamp"))
        else:
            neg = -c
        fields.append(neg.alias(f"_k{pos}"))
    else:
        fields.append(c.alias(f"_k{pos}"))
    return fields


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first under ``order``; returns ``keys`` + ``columns``.

    Descending keys must be numeric, dates or timestamps. Rows still tied after the
    whole order are identical in the ordered columns, so which one wins does not
    change the result when ``order`` covers every returned column. A returned
    column that is also an ascending order term is read back from that term, so
    wide columns (long texts) travel through the shuffle once, not twice.
    """
    keys = list(keys)
    wanted = [c for c in (columns or df.columns) if c not in keys]
    ordering = [field for i, k in enumerate(order) for field in _key_fields(df, k, i)]
    payload = [c for c in wanted if c not in _in_order(order)]
    winner = F.min(F.struct(*ordering, F.struct(*payload).alias("row"))).alias(_WINNER)
    return df.groupBy(*keys).agg(winner).select(*keys, *winner_columns(F.col(_WINNER), order, wanted))


def _in_order(order: Sequence[SortKey]) -> dict[str, str]:
    """Columns that are read back from the order terms of a winner, with the field that holds each."""
    return {k.column: f"_k{i}" for i, k in reversed(list(enumerate(order))) if not k.descending}


def winner_columns(winner: Column, order: Sequence[SortKey], columns: Sequence[str]) -> list[Column]:
    """``columns`` of the row that ``keep_first`` chose under ``order``, from the struct that it keeps for each key."""
    held = _in_order(order)
    return [(winner[held[c]] if c in held else winner["row"][c]).alias(c) for c in columns]


def keep_first_without(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey], heavy: str) -> DataFrame:
    """The rows of ``keep_first``, without the wide column ``heavy`` that only breaks ties.

    A first pass picks the winners without reading ``heavy`` and notices the keys whose
    best rows agree up to ``heavy`` but differ after it. Only those keys need it: their
    rows are found by a broadcast of key hashes, of which there are at most
    ``_KEY_GROUPS``, and decided by the whole order. Without such keys ``heavy`` is
    never read. ``keys`` must not be null, and ``order`` must cover all other columns.
    """
    keys = list(keys)
    at = [k.column for k in order].index(heavy)
    columns = [c for c in df.columns if c not in keys and c != heavy]
    if set(columns) - {k.column for k in order}:
        raise ValueError("order must cover every column")
    later = [F.col(k.column) for k in order[at + 1 :]]
    # Hashing skips nulls, so the flags tell (null, "a") from ("a", null).
    later_hash = F.xxhash64(*later, *[c.isNull() for c in later])
    lead = [field for i, k in enumerate(order[:at]) for field in _key_fields(df, k, i)]
    firsts = df.groupBy(*keys).agg(
        F.min(F.struct(*lead, later_hash.alias("hash"), F.struct(*columns).alias("row"))).alias(_WINNER),
        F.min(F.struct(*lead, F.bitwise_not(later_hash).alias("hash"))).alias("__last"),
    )
    tied = F.col(f"{_WINNER}.hash") != F.bitwise_not(F.col("__last.hash"))
    # Bits of a hash are never null; a remainder could be, and the filter for that would make ``firsts`` run twice.
    group = F.xxhash64(*keys).bitwiseAND(F.lit(_KEY_GROUPS - 1)).alias("__group")
    tied_groups = F.broadcast(firsts.where(tied).select(group).distinct())
    close = df.select("*", group).join(tied_groups, "__group", "left_semi").drop("__group")
    exact = keep_first(close, keys, order, columns).select(*keys, F.struct(*columns).alias("__exact"))
    # Testing for ties here too makes both uses of ``firsts`` equal, so that Spark runs it once.
    row = F.when(tied, F.col("__exact")).otherwise(F.col(f"{_WINNER}.row")).alias("__row")
    return firsts.join(exact, keys, "left").select(*keys, row).select(*keys, "__row.*")
