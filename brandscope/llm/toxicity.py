"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

Training is FTRL-proximal: every weight has its own learning rate, and the L1 penalty keeps
the weights of uninformative features at exactly zero, so that the model which goes to the
executors is small. Features are the words of a text in lower case, pairs of neighbours and
pairs with one word between, each counted once per text.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents (those with the smallest
hash of their id), streamed through one task. Scoring covers every document and whole texts.

Null and empty texts get the score of a text without features. A document with several
labels counts as toxic if any of them says so; null labels are ignored. Without any labelled
document all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.llm.arrays import PUNCTUATION, SubstringHashes, chunks, distinct, lower_ascii, mix, text_bytes, words

FEATURE_BITS = 22
TRAINING_ROWS = 10_000
PASSES = 2
THRESHOLD = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a run of texts and the text that each belongs to."""
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets, PUNCTUATION)
    word = SubstringHashes(data).of(starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, owners = [word], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(word[:-gap] * np.uint64(2 * gap + 1) + word[gap:])[same])
        owners.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


class Ftrl:
    """FTRL-proximal for logistic loss. ``state`` holds each weight's two sums side by side;
    the last row is the intercept, which has no L1 penalty."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.state = np.zeros((size + 1, 2), np.float32)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Weights of rows of ``state`` that end with the intercept's."""
        z, n = state[:, 0], state[:, 1]
        beyond = np.maximum(np.abs(z) - self.l1, 0)
        beyond[-1] = abs(z[-1])
        return -np.copysign(beyond, z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, active: np.ndarray, label: int) -> None:
        """One step on a text with the given distinct features."""
        at = np.append(active, len(self.state) - 1)
        state = self.state[at]
        weights = self.weights(state)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(dtype=float), -35, 35))) - label
        grown = state[:, 1] + np.float32(slope ** 2)
        state[:, 0] += slope - (np.sqrt(grown) - np.sqrt(state[:, 1])) / self.alpha * weights
        state[:, 1] = grown
        self.state[at] = state


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, seen = Ftrl(2 ** FEATURE_BITS), 0
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        labels = batch.column("toxic").to_pylist()
        for a, b in chunks(offsets):
            found, owner = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            pairs = distinct(owner << FEATURE_BITS | found)
            cuts = np.searchsorted(pairs, np.arange(b - a + 1) << FEATURE_BITS)
            for i in range(b - a):
                model.learn(pairs[cuts[i]:cuts[i + 1]] & (2 ** FEATURE_BITS - 1), labels[a + i])
                seen += 1
    weights = model.weights(model.state).astype(float)
    kept = np.flatnonzero(weights) if seen else np.empty(0, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and weights of the features that matter, from columns ``doc_id, text, toxic``."""
    sample = labelled.select("text", F.col("toxic").cast("int").alias("toxic"),
                             F.xxhash64("doc_id", "text").alias("turn")).orderBy("turn").limit(rows)
    model = sample.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES)))).repartition(1) \
        .sortWithinPartitions("pass", "turn").mapInArrow(_train, "feature long, weight double").toPandas()
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], column: str = "score") -> DataFrame:
    """Add each text's probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers, values = shared.value
        table = np.zeros(2 ** FEATURE_BITS + 1, np.float32)
        table[numbers] = values
        for batch in batches:
            data, offsets = text_bytes(batch)
            sums = np.full(len(batch), float(table[-1]))
            for a, b in chunks(offsets):
                found, owner = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                matter = table[found] != 0
                pairs = distinct(owner[matter] << FEATURE_BITS | found[matter])
                sums[a:b] += np.bincount(pairs >> FEATURE_BITS, table[pairs & (2 ** FEATURE_BITS - 1)], b - a)
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))) if len(numbers) else np.zeros(len(batch)))

    return docs.withColumn(column, scored(F.col("text").cast("string")))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from training to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic IS NOT NULL")
    chosen = labels.orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    model = fit(docs.join(F.broadcast(chosen), "doc_id"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
