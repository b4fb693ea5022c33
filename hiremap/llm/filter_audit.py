"""What each quality filter removes, alone and together with the others.

Every document gets one bit for each filter that it fails, so that all orders of the filters follow from
how many documents have each combination of bits. For each set of filters (a coalition) the documents
that it removes are summed up; the steps of an order are differences between such sums. A filter's fair
share of all removals, its Shapley value, is the solution of a least-squares problem: shares whose sums
come closest to what the coalitions remove, weighted by the Shapley kernel, and add up to what all
filters remove. It is solved in fractions, so that the shares are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.scratch import saved, shared_folder, small_batches

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no character
COPY = 1 << FILTERS.index("E")


def failures(text: bytes) -> int:
    """A bit for each of the filters A to D that a text fails."""
    words = text.split()  # at ASCII white space, as the text is given in bytes
    capitals = len(text) - len(text.translate(None, CAPITALS))
    tests = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * len(text.translate(None, INSIDE_CHARACTERS)),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(tests) if failed)


def solve(matrix: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations; each row ends with its right side."""
    rows, n = [list(r) for r in matrix], len(matrix)
    for i in range(n):
        pivot = next(j for j in range(i, n) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(n):
            if j != i and rows[j][i]:
                rows[j] = [a - rows[j][i] * b for a, b in zip(rows[j], rows[i], strict=True)]
    return [r[n] for r in rows]


def fair_shares(removed: list[int]) -> list[Fraction]:
    """Each filter's Shapley value, from what each coalition removes (indexed by its bits)."""
    n = len(removed).bit_length() - 1
    whole = len(removed) - 1
    equations = [[Fraction(0)] * (n + 2) for _ in range(n)] + [[Fraction(1)] * n + [Fraction(0), Fraction(removed[whole])]]
    for coalition in range(1, whole):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                equations[i][j] += weight
            equations[i][-1] += weight * removed[coalition]
    for row in equations[:n]:
        row[n] = Fraction(1)  # the multiplier of the condition that all shares add up
    return solve(equations)[:n]


def steps_of_orders(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters, from one part's counts for each combination of failures."""
    n = len(FILTERS)
    tables = {}
    for name in ("documents", "good", "toxic"):
        with_bits = [0] * (1 << n)
        for bits, value in zip(counts["failed"], counts[name], strict=True):
            with_bits[bits] += int(value)
        removed = [sum(x for bits, x in enumerate(with_bits) if bits & coalition) for coalition in range(1 << n)]
        tables[name] = with_bits, removed
    (alone, removed), good, toxic = tables["documents"], tables["good"][1], tables["toxic"][1]
    shares = [int(x * factorial(n)) for x in fair_shares(removed)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append(("".join(FILTERS[j] for j in order), step, sum(alone) - removed[after], here,
                         removed[1 << i] - here, alone[1 << i], good[after] - good[before],
                         toxic[after] - toxic[before], shares[i]))
            before = after
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return pd.DataFrame(rows, columns=names).assign(part=counts["part"].iloc[0])[["part", *names]]


def audit(documents: DataFrame, labels: DataFrame, part: str = "lang", id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Steps of all orders of the five filters, for each value of the column ``part``.

    A document fails A with under 200 words, B if fewer than half of its words are distinct, C if over 3
    percent of its characters are capitals A-Z, D with any of ``#$%&*|``, and E if a document with a smaller
    id has the same text. ``shapley`` is a filter's share of all removals times the number of orders.

    A null text is empty, a null part is the part "". A document without an id comes after all others:
    it is a copy if one with an id has its text. Rows that repeat an id are documents of their own, but not
    copies of each other. Labels that repeat an id count as good or toxic if any of them is, and
    those without an id belong to no document. Without documents there are no rows.
    """
    folder = shared_folder(documents.sparkSession)
    rows = small_batches(documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
    ))

    def judge(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts = [text.as_py() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(map(failures, texts), pa.int32()),
                 pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary())],
                ["id", "part", "failed", "digest"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInArrow(judge, f"id {kind}, part string, failed int, digest binary")
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = saved(judged.join(marks, "id", "left"), folder, "judged")
    # The earliest holders are found by their text and id together, which no large group of copies shares.
    earliest = judged.groupBy("digest").agg(F.min("id").alias("first")).select(F.col("digest").alias("same"), "first")
    original = F.col("same").isNotNull()
    counts = (
        judged.join(earliest, (F.col("digest") == F.col("same")) & F.col("id").eqNullSafe(F.col("first")), "left")
        .groupBy("part", F.when(original, F.col("failed")).otherwise(F.col("failed") + COPY).alias("failed"))
        .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
             F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    schema = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
              "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")
    return counts.groupBy("part").applyInPandas(steps_of_orders, schema)


def document_filters(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
