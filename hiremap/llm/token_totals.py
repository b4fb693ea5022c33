"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds +1 for each document that came and -1 for each that went; a revised document
is both. The changes are summed up by key before they are stored, under the id of their batch. Totals
are the sums over all batches. A batch that is committed again, after a failure or by mistake, counts
once: the first attempt that was written to its end stands.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.scratch import small_batches
from hiremap.llm.tokenizing import Tokens, rank_file
from hiremap.sinks.storage import child_dirs, path_exists

KEYS = ["source", "lang", "tokenizer"]


def with_token_counts(documents: DataFrame, text_column: str = "text", ranks: str | None = None) -> DataFrame:
    """All rows and columns but the text, with ``tokens``; a null text has none. ``ranks`` as in packing."""
    shared = documents.sparkSession.sparkContext.broadcast(rank_file(ranks))
    rest = [c for c in documents.columns if c not in (text_column, "tokens")]
    rows = small_batches(documents.select(*rest, F.col(text_column).cast("string").alias("tokens")))

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(shared.value)
        for batch in found:
            sizes = np.array([len(tokens.ids(text.as_py())) for text in batch.column(len(rest))], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes)], batch.schema.names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("tokens").schema)
    return rows.mapInArrow(run, f"{kinds}, tokens bigint" if rest else "tokens bigint")


class TokenTotals:
    """The totals stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _attempts(self, place: str) -> list[str]:
        """Finished attempts at the batch in the folder ``place``, the earliest first."""
        return [f"{place}/{a}" for a in child_dirs(self.spark, place) if path_exists(self.spark, f"{place}/{a}/_SUCCESS")]

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Count a batch of changes; False, and no work, if it has been counted before.

        ``changes`` has the keys, ``tokens`` (of the document) and ``sign`` (1 or -1). Null keys are keys
        of their own; a null count is 0. An empty batch is a batch.
        """
        place = f"{self.folder}/{quote(batch, safe='')}"
        if self._attempts(place):
            return False
        tokens = F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0)))
        summed = changes.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), tokens.alias("tokens"))
        summed.write.parquet(f"{place}/{time.time_ns():020d}")
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` for each key that still has any."""
        schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
        paths = [done[0] for b in child_dirs(self.spark, self.folder) if (done := self._attempts(f"{self.folder}/{b}"))]
        stored = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        sums = stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")
