"""Matching offers without a SIRET to a register site by company name and place.

A pair (offer name ``a``, site name ``b``) is accepted when
``1 - levenshtein(a, b) / max(len(a), len(b)) >= min_score`` and the site shares the
offer's postal code or commune code. Names meet by place and length: an accepted pair
differs in length by no more than its edits, so each offer name goes to the few lengths
that a site name can have. Both sides are shuffled once and grow with their rows; pairs are
tested where they meet, and only accepted ones leave the join. Three tests follow each
other there, none of which loses an accepted pair:

* each edit takes away at most one character and adds at most one, so two names can't
  have more characters apart than edits. The characters of a name are kept as bits, one
  for the first and one for the second time that it holds one;
* the edit distance is given up once it exceeds the edits allowed;
* the score itself.

Both place kinds go through one equi-join on (kind, code, length), so no ``OR`` join
condition (and no nested-loop join) is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremap.operators.dedupe import SortKey, keep_first, smallest
from hiremap.operators.joins import shuffled

DEFAULT_MIN_SCORE = 0.8


def _places(df: DataFrame, postal: str, commune: str) -> Column:
    """Array of (kind, code) for the non-null place codes of a row."""
    return F.filter(
        F.array(
            F.struct(F.lit("cp").alias("kind"), F.col(postal).alias("code")),
            F.struct(F.lit("cc").alias("kind"), F.col(commune).alias("code")),
        ),
        lambda p: p["code"].isNotNull() & (p["code"] != ""),
    )


def _most_edits(length: Column, min_score: float) -> Column:
    """Largest edit count an accepted pair can have, given the length of its longer name."""
    return F.floor(length * F.lit(1.0 - min_score) + F.lit(1e-9)).cast("int")


def _letters(name: Column) -> Column:
    """Two longs with a bit for each character of ``name``: those it holds, and those it holds at least twice."""
    none = F.lit(0).cast("long")
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c).bitwiseAND(63))
    return F.aggregate(
        F.split(name, ""),
        F.struct(none.alias("once"), none.alias("twice")),
        lambda seen, c: F.struct(
            seen["once"].bitwiseOR(bit(c)).alias("once"),
            seen["twice"].bitwiseOR(seen["once"].bitwiseAND(bit(c))).alias("twice"),
        ),
    )


def _letters_only_in(a: str, b: str) -> Column:
    """Number of bits that the letters ``a`` have and the letters ``b`` lack."""
    return sum(F.bit_count(F.col(f"{a}.{n}").bitwiseAND(F.bitwise_not(F.col(f"{b}.{n}")))) for n in ("once", "twice"))


def candidate_pairs(o_names: DataFrame, s_names: DataFrame, min_score: float) -> DataFrame:
    """All pairs of an offer's and a site's name at one place that score at least ``min_score``, with their ``score``.

    ``o_names``: distinct ``kind, code, oname``. ``s_names``: distinct ``kind, code, sname``; further columns are kept.
    """
    n = F.length("oname")
    shortest = F.greatest(n - _most_edits(n, min_score), F.lit(1))
    longest = F.floor(n / F.lit(min_score) + F.lit(1e-9)).cast("int")
    offers = o_names.select("*", _letters(F.col("oname")).alias("o_letters"), F.explode(F.sequence(shortest, longest)).alias("length"))
    sites = s_names.select("*", _letters(F.col("sname")).alias("s_letters"), F.length("sname").alias("length"))

    edits = _most_edits(F.greatest(n, F.col("length")), min_score)
    apart = F.greatest(_letters_only_in("o_letters", "s_letters"), _letters_only_in("s_letters", "o_letters"))
    # One expression, as the optimizer may change the order of several conditions.
    distance = F.when(apart <= edits, F.call_function("levenshtein", F.col("oname"), F.col("sname"), edits))
    score = F.lit(1.0) - F.levenshtein("oname", "sname") / F.greatest(n, F.length("sname"))
    met = shuffled(offers).join(shuffled(sites), ["kind", "code", "length"]).where(distance >= 0)
    return met.select(*o_names.columns, *[c for c in s_names.columns if c not in ("kind", "code")], score.alias("score"))


def fuzzy_match_company(
    offers: DataFrame,
    sites: DataFrame,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Best site per offer by name similarity at the same place.

    ``offers``: ``offre_id, name, code_postal, code_commune`` (names already
    normalised and non-empty). ``sites``: ``siret, siren, name, code_postal,
    code_commune``. Returns ``offre_id, siret, siren, score, match_method`` for
    offers with a site scoring at least ``min_score``; ties go to the lowest SIRET.
    """
    if not 0.0 < min_score <= 1.0:
        raise ValueError("min_score must be in (0, 1]")
    o_places = offers.select(
        "offre_id", F.col("name").alias("oname"), F.explode(_places(offers, "code_postal", "code_commune")).alias("p")
    ).select("offre_id", "oname", F.col("p.kind").alias("kind"), F.col("p.code").alias("code"))
    s_places = sites.select(
        "siret", "siren", F.col("name").alias("sname"), F.explode(_places(sites, "code_postal", "code_commune")).alias("p")
    ).select("siret", "siren", "sname", F.col("p.kind").alias("kind"), F.col("p.code").alias("code"))

    # Of the sites with one name in one place only the lowest SIRET can win, and offers with one
    # name in one place have the same winner: both are settled before any offer is joined.
    o_names = o_places.select("kind", "code", "oname").distinct()
    s_names = s_places.groupBy("kind", "code", "sname").agg(F.min(F.struct("siret", "siren")).alias("site"))
    order = [SortKey("score", descending=True), smallest("siret"), smallest("siren")]
    winners = keep_first(
        candidate_pairs(o_names, s_names, min_score).select("kind", "code", "oname", "score", "site.siret", "site.siren"),
        ["kind", "code", "oname"],
        order,
    )
    best = keep_first(
        o_places.join(shuffled(winners), ["kind", "code", "oname"]).select("offre_id", "siret", "siren", "score"),
        ["offre_id"],
        order,
    )
    return best.select("offre_id", "siret", "siren", "score", F.lit("name").alias("match_method"))
