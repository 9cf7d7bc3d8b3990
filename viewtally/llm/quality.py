"""Text quality by logistic regression over hashed word n-grams.

Features are the words and word pairs of a text as written, hashed into a table of weights; pairs of one
word with itself also count in a weight of their own.  A text's features are scaled to unit length.  Training follows the regularised leader (FTRL-Proximal): one pass
after another over a bounded sample of labelled texts, each update touching only the weights of one text.
Scoring is a sparse dot product and covers every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.words import chunks, split_words, whole_windows, window_hashes

TABLE_BITS = 20
SAMPLE_ROWS = 12_000


@dataclass(frozen=True)
class Learning:
    """FTRL-Proximal settings."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1
    passes: int = 5


def features(texts: pa.Array, bits: int = TABLE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of all texts' words and word pairs, the text of each, and scaled values."""
    words = split_words(texts)
    hashes, owner = words.hashes(), words.texts()
    pairs = whole_windows(words.first, 2)
    second = np.flatnonzero(pairs) + 1
    twice = owner[second[hashes[second] == hashes[second - 1]]]
    slots = np.concatenate([hashes, window_hashes(hashes, 2)[pairs], np.zeros(len(twice), np.uint64)])
    slots >>= np.uint64(64 - bits)
    owner = np.concatenate([owner, owner[second], twice])
    keys, counts = np.unique((owner.astype(np.uint64) << np.uint64(bits)) | slots, return_counts=True)
    owner = (keys >> np.uint64(bits)).astype(np.int64)
    values = 1 + np.log(counts)
    length = np.sqrt(np.bincount(owner, values ** 2, len(texts)))
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), owner, values / length[owner]


def train(slots: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, settings: Learning,
          bits: int = TABLE_BITS) -> np.ndarray:
    """Weights after the given passes; the last one is the bias."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - settings.l1, 0) * -np.sign(z[at])
        return pull / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    bias = np.array([1 << bits])
    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for i in order.permutation(len(labels)):
            at, value = np.append(slots[i], bias), np.append(values[i], 1.0)
            now = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(now @ value, -35, 35))) - labels[i]) * value
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - step * now
            n[at] += gradient ** 2
    return weights(slice(None))


def _train_task(batches: Iterator[pa.RecordBatch], settings: Learning) -> Iterator[pa.RecordBatch]:
    slots, values, labels = [], [], []
    for part in chunks(batches, "text"):
        at, owner, value = features(part.column("text"))
        cuts = np.searchsorted(owner, np.arange(1, part.num_rows))
        slots += np.split(at.astype(np.int32), cuts)
        values += np.split(value.astype(np.float32), cuts)
        labels.append(part.column("label").to_numpy(zero_copy_only=False))
    if labels:
        found = train(slots, values, np.concatenate(labels), settings)
        yield pa.record_batch([pa.array([found.astype("<f4").tobytes()])], ["weights"])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", sample_rows: int = SAMPLE_ROWS,
                        settings: Learning = Learning()) -> np.ndarray:
    """Learn from about ``sample_rows`` labelled texts, picked by a hash of their id.

    Rows without an id or a label teach nothing.  With nothing to learn from, every weight is 0 and
    every score 0.5.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample's size is bounded, so its ids may go to every task.
    rows = (texts.join(F.broadcast(sample), "id").select("id", "text", "label")
            .repartition(1).sortWithinPartitions("id", "text")
            .mapInArrow(lambda batches: _train_task(batches, settings), "weights binary").collect())
    return np.frombuffer(rows[0][0], "<f4") if rows else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column | str = "text") -> Column:
    """The quality of each text from 0 to 1, higher is better; null and empty texts get the bias alone."""
    shared = spark.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        learned, found = shared.value, []
        for part in chunks(iter([pa.record_batch([texts], ["text"])]), "text"):
            at, owner, value = features(part.column("text"))
            total = np.bincount(owner, learned[at] * value, part.num_rows) + learned[-1]
            found.append(1 / (1 + np.exp(-total)))
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return F.arrow_udf(score, "double")(text)
