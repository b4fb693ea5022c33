"""A quality classifier for documents: random-indexing word vectors and a small neural network.

Random indexing gives every word slot a sparse random index vector and sums up, for each slot, the
index vectors of its neighbours. A document is the mean of its words' vectors, with the length of that
mean and the number of words. Runs of punctuation count as words. A network with one hidden layer
scores it; its temperature is fitted on held-back rows, so that scores are probabilities.

Vectors and network are fitted on at most ``SAMPLE`` labelled documents; scoring covers all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hiremap.llm.hashing import LETTERS_AND_SIGNS, batches, words
from hiremap.llm.scratch import saved, shared_folder, small_batches, texts_of

SAMPLE = 20_000
SLOT_BITS, WIDTH, MARKS = 14, 64, 4  # word slots, width of the vectors, entries of an index vector
HIDDEN = 32
_BLOCK = 1 << 16  # words pooled at a time

_random = np.random.default_rng(11)
_PLACES = _random.integers(0, WIDTH, (1 << SLOT_BITS, MARKS))
_SIGNS = _random.choice([-1.0, 1.0], (1 << SLOT_BITS, MARKS))


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts, LETTERS_AND_SIGNS)
    return (found.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), found.bounds


def context_sums(texts: pa.Array) -> np.ndarray:
    """For each word slot, the sum of its neighbours' index vectors."""
    slots, bounds = _slots(texts)
    pair = np.ones(max(len(slots) - 1, 0), bool)
    inner = bounds[1:-1]
    pair[inner[(inner > 0) & (inner < len(slots))] - 1] = False  # the last word of a text and the next text's first
    left, right = slots[:-1][pair], slots[1:][pair]
    size = WIDTH << SLOT_BITS
    sums = np.zeros(size)
    for word, neighbour in ((left, right), (right, left)):
        for mark in range(MARKS):
            cells = word * WIDTH + _PLACES[neighbour, mark]
            sums += np.bincount(cells, _SIGNS[neighbour, mark], size)
    return sums.reshape(-1, WIDTH)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of inputs for each text."""
    slots, bounds = _slots(texts)
    sizes = np.diff(bounds)
    sums = np.zeros((len(sizes), WIDTH))
    for at in range(0, len(slots), _BLOCK):
        block = vectors[slots[at : at + _BLOCK]]
        first, last = np.searchsorted(bounds, [at, at + len(block) - 1], side="right") - 1
        of = np.flatnonzero(sizes[first : last + 1]) + first
        sums[of] += np.add.reduceat(block, np.maximum(bounds[of] - at, 0), axis=0)
    mean = sums / np.maximum(sizes, 1)[:, None]
    return np.column_stack([mean, np.linalg.norm(mean, axis=1), np.log1p(sizes)])


class Model(NamedTuple):
    """All that scoring needs, as arrays."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        inputs = (pooled(texts, self.vectors) - self.centre) / self.scale
        logits = np.tanh(inputs @ self.hidden + self.hidden_bias) @ self.out + self.out_bias
        return _sigmoid(logits / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.003) -> list:
    """Weights and biases of both layers, fitted by Adam on the cross-entropy."""
    random = np.random.default_rng(5)
    share = np.clip(y.mean(), 0.01, 0.99)
    state = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
             random.normal(0, HIDDEN**-0.5, HIDDEN), np.array(np.log(share / (1 - share)))]
    mean, square = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            active = np.tanh(x[rows] @ state[0] + state[1])
            error = (_sigmoid(active @ state[2] + state[3]) - y[rows]) / len(rows)
            back = np.outer(error, state[2]) * (1 - active**2)
            slopes = [x[rows].T @ back + 1e-4 * state[0], back.sum(0), active.T @ error + 1e-4 * state[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                state[i] = state[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return state


def best_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least cross-entropy."""
    choices = np.geomspace(0.25, 8, 61)
    p = np.clip(_sigmoid(logits[None] / choices[:, None]), 1e-9, 1 - 1e-9)
    return float(choices[np.argmin(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean(axis=1))])


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample: int = SAMPLE) -> Model:
    """Fit a model on the documents that ``labels`` marks 0 or 1, at most ``sample`` of them.

    The sample holds the rows with the lowest hashes of their ids. Rows with a null id or label are
    left out. With one kind of label only, or none, every text gets nearly that label, or 0.5.
    """
    spark = documents.sparkSession
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample)
    )
    texts = texts_of(documents, id_column, text_column)
    # At most ``sample`` pairs of numbers are broadcast.
    rows = saved(texts.join(F.broadcast(chosen), "id"), shared_folder(spark), "labelled")

    def sums(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << SLOT_BITS, WIDTH))
        for batch in found:
            for part in batches(batch, "text"):
                total += context_sums(part.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("f4").tobytes()])], ["sums"])

    vectors = np.zeros((1 << SLOT_BITS, WIDTH), "f4")
    for row in rows.select("text").repartition(8).mapInArrow(sums, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row["sums"], "f4").reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    shared = spark.sparkContext.broadcast(vectors)

    def inputs(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in batches(batch, "text"):
                made = pooled(part.column("text"), shared.value)
                data = pa.array([row.tobytes() for row in made], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), data], ["id", "label", "x"])

    kind = rows.schema["id"].dataType.simpleString()
    fitted = rows.mapInArrow(inputs, f"id {kind}, label double, x binary").orderBy(F.xxhash64("id"), "x").toArrow()
    y = fitted.column("label").to_numpy()
    x = np.array([np.frombuffer(v.as_py()) for v in fitted.column("x")]).reshape(-1, WIDTH + 2)
    if len(set(y)) < 2:
        sure = 0.0 if not len(y) else 5.0 * (2 * y[0] - 1)
        flat = np.zeros((WIDTH + 2, HIDDEN))
        return Model(vectors, np.zeros(WIDTH + 2), np.ones(WIDTH + 2), flat, flat[0], flat[0], sure, 1.0)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / scale
    held = np.arange(len(x)) % 5 == 0
    layers = train_network(x[~held], y[~held])
    logits = np.tanh(x[held] @ layers[0] + layers[1]) @ layers[2] + layers[3]
    return Model(vectors, centre, scale, *layers[:3], float(layers[3]), best_temperature(logits, y[held]))


def score_quality(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``documents`` with ``score``, the probability of label 1.

    A null text is scored as an empty one. An existing column ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = small_batches(documents.drop("score"))
    at = rows.columns.index(text_column)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in batches(batch, batch.schema.names[at]):
                scores = pa.array(shared.value.scores(part.column(at)))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out."""
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(documents.select("doc_id", "text"), fit_quality(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
