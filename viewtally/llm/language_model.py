"""Text likelihood under an interpolated, modified Kneser-Ney model of word runs (n-grams).

Spark counts the words and the runs of ``order`` words of all training texts; counts of shorter runs follow from
these.  Words are numbered in the order of their hashes, and a run's key is a hash of its numbers.  Counts lie in
sorted arrays, cut into shards by key, in a folder that all machines mount; scoring workers map the files into
memory and look up one chunk's different words and runs in sorted order, so a model may be far larger than a
worker's memory.

A text's tokens are its lower-cased words and one end token, which also fills the contexts of its first words.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.tables import without_old_shuffles, written
from viewtally.llm.words import chunks, mix, split_words
from viewtally.session import new_run_folder

#: Words in the longest runs.
ORDER = 3
END = 1
CHUNK_BYTES = 4 << 20
SHARD_TOKENS = 3_000_000
#: Stands for the numbers that don't fit in a byte.
RARE = 255
SUMS = ("n1", "n2", "n3", "n4", "total")


def mounted(folder: str) -> str:
    """The path of a shared folder in the file system; workers can't map files that lie elsewhere."""
    if ":/" in folder and not folder.startswith("file:/"):
        raise ValueError(f"the model needs a shared folder that every machine mounts, not {folder}")
    return "/" + folder.removeprefix("file:").lstrip("/")


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with the end token after each text, and each text's place."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.int64)
    inside = np.ones(len(out), bool)
    inside[first[1:] - 1] = False
    out[inside] = words.hashes().view(np.int64)
    return out, first


@dataclass
class SortedTable:
    """Keys with integer columns, in shards named by a key's top ``bits`` bits.

    A shard cuts its keys into buckets by their next bits and stores where each bucket starts and the bits after those:
    all of them, or only the next 32 (``short``), which mistake one in a billion absent keys for a present one.  Most keys
    have one of few combinations of small values, so a shard holds each combination once, from the most common on, and
    its number per key in one byte; the few keys with rarer ones are listed apart.
    """

    folder: str
    name: str
    bits: int
    columns: int
    short: bool = True
    open: dict[int, tuple[np.ndarray, ...]] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def _cut(self, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each key of a shard, and what is stored of the key."""
        inside = keys.view(np.uint64) << np.uint64(self.bits)
        width = np.uint64(buckets.bit_length() - 1)
        rest = inside << width
        return (inside >> (np.uint64(64) - width)).astype(np.int64), (
            (rest >> np.uint64(32)).astype(np.uint32) if self.short else rest)

    def write(self, shard: int, keys: np.ndarray, *columns: np.ndarray) -> None:
        """Write a shard's ascending keys; each file appears whole, so a repeated task does no harm."""
        number, values = np.zeros(len(keys), np.int64), np.zeros((1, 0), np.int64)
        for column in columns:
            size = int(column.max(initial=0)) + 1
            number, found = pd.factorize(number * size + column)
            values = np.column_stack([values[found // size], found % size])
        common = np.argsort(-np.bincount(number, minlength=len(values)), kind="stable")
        rank = np.empty(len(common), np.int64)
        rank[common] = np.arange(len(common))
        number, values = rank[number], values[common]
        rare = np.flatnonzero(number >= RARE)
        buckets = 1 << min(max(1, len(keys).bit_length() - 3), 32 - self.bits)
        bucket, rest = self._cut(keys, buckets)
        starts = np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
        for part, values in (("starts", starts.astype(np.uint32)), ("keys", rest),
                             ("numbers", np.minimum(number, RARE).astype(np.uint8)),
                             ("rare", np.array([rare, number[rare]], np.uint32)),
                             ("values", values.astype(np.min_scalar_type(values.max(initial=0))))):
            draft = f"{self.folder}/_{self.name}-{shard}-{part}-{TaskContext.get().taskAttemptId()}.npy"
            np.save(draft, values)
            os.replace(draft, f"{self.folder}/{self.name}-{shard}-{part}.npy")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Columns of ascending keys; zeros for keys that aren't there."""
        out = np.zeros((len(keys), self.columns), np.int64)
        shards, first = np.unique(shards_of(keys, self.bits), return_index=True)
        for shard, low, high in zip(shards.tolist(), first, [*first[1:], len(keys)], strict=True):
            if shard not in self.open:
                path = f"{self.folder}/{self.name}-{shard}"
                if not os.path.exists(f"{path}-values.npy"):
                    continue
                self.open[shard] = tuple(np.load(f"{path}-{part}.npy", mmap_mode="r").view(np.ndarray)
                                         for part in ("starts", "keys", "numbers", "rare", "values"))
            starts, there, numbers, rare, values = self.open[shard]
            bucket, wanted = self._cut(keys[low:high], len(starts) - 1)
            place, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64) - 1
            # The last key of the bucket that isn't greater, by steps of halved size.
            step = 1 << int((end - place).max()).bit_length() if len(place) else 0
            while step := step >> 1:
                ahead = np.minimum(place + step, len(there) - 1)
                place = np.where((place + step <= end) & (there[ahead] <= wanted), ahead, place)
            hit = np.flatnonzero((place <= end) & (there[np.minimum(place, len(there) - 1)] == wanted))
            number = numbers[place[hit]].astype(np.int64)
            apart = np.flatnonzero(number == RARE)
            number[apart] = rare[1][np.searchsorted(rare[0], place[hit[apart]])]
            out[low + hit] = values[number]
        return out


def discounts(kinds: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(x) for x in kinds)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    raw = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(raw, 0, [0, 1, 2, 3])


def kinds_of(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def windows_of(numbers: np.ndarray, first: np.ndarray, order: int, end: int) -> list[np.ndarray]:
    """Each token's ``order - 1`` predecessors, the farthest first, and the token; before a text lie end tokens."""
    place = np.arange(len(numbers)) - np.repeat(first[:-1], np.diff(first))
    return [*(np.where(place >= k, np.roll(numbers, k), end) for k in range(order - 1, 0, -1)), numbers]


def gram_keys(grams: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of runs of words and of their contexts, all words but the last.

    Both start with the same bits, which name the shard, so a context's runs lie together.  A single word counts
    as its own context, as otherwise all words would lie in one shard.
    """
    context = np.zeros(len(grams[0]), np.uint64)
    for numbers in grams[:-1] or grams:
        context = mix(context + numbers.astype(np.uint64) + np.uint64(1))
    key = mix(context + grams[-1].astype(np.uint64) + np.uint64(1)) >> np.uint64(bits)
    top = context >> np.uint64(64 - bits) << np.uint64(64 - bits)
    return (top | key).view(np.int64), context.view(np.int64)


def shards_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The shard of each key; shards ascend with the signed keys."""
    return ((keys.view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(64 - bits)).astype(np.int32)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and where each group of equal keys starts there."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])


def _find_any(table: SortedTable, keys: np.ndarray) -> np.ndarray:
    order, at = _groups(keys)
    out = np.empty((len(keys), table.columns), np.int64)
    out[order] = np.repeat(table.find(keys[order[at]]), np.diff(np.append(at, len(keys))), axis=0)
    return out


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each group's values."""
    return np.add.reduceat(values, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)


@dataclass
class Level:
    """Counts of all runs of one length, what follows each context, and how many counts are 1, 2, 3 and 4."""

    grams: SortedTable
    contexts: SortedTable
    kinds: np.ndarray
    total: int


@dataclass
class WordModel:
    """A trained model; ``score`` runs on workers."""

    words: SortedTable
    levels: list[Level]
    bits: int
    tokens: int
    distinct: int

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, add-one unigram score and model score of each text, in log10."""
        tokens, first = tokens_of(texts)
        inverse, words = pd.factorize(tokens)
        count, number = _find_any(self.words, words).T
        # Number 0 stands for unknown words.
        end = number[inverse[-1]] if len(tokens) else 0
        grams = windows_of(number[inverse], first, len(self.levels), end)

        single = self.levels[0]
        off, total = discounts(single.kinds), max(1, single.total)
        follow = _find_any(single.grams, gram_keys([number], self.bits)[0])[:, 0]
        spare = (single.kinds[:2] @ off[1:3]
                 + (self.distinct - single.kinds[:2].sum()) * off[3]) / total if single.total else 1.0
        chance = ((follow - off[np.minimum(follow, 3)]) / total + spare / (self.distinct + 1))[inverse]
        for length, level in enumerate(self.levels[1:], 2):
            keys, contexts = gram_keys(grams[-length:], self.bits)
            seen = _find_any(level.grams, keys)[:, 0]
            total, n1, n2, more = _find_any(level.contexts, contexts).T
            off = discounts(level.kinds)
            spare = np.where(total > 0, (n1 * off[1] + n2 * off[2] + more * off[3]) / np.maximum(total, 1), 1.0)
            chance = (seen - off[np.minimum(seen, 3)]) / np.maximum(total, 1) + spare * chance
        base = np.log10((count + 1) / (self.tokens + self.distinct + 1))[inverse]
        add = lambda values: np.add.reduceat(values, first[:-1]) if len(first) > 1 else values[:0]
        return np.diff(first), add((count > 0)[inverse].astype(np.int64)), add(base), add(np.log10(chance))


BLOBS = "shard int, grams binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, the first one ascending, compressed.

    The first row becomes steps, and the lowest bytes lie together, then the next ones: high bytes hardly vary.
    """
    steps = np.vstack([np.diff(numbers[:1], prepend=np.uint32(0)), numbers[1:]])
    return pa.compress(np.ascontiguousarray(steps).view(np.uint8).reshape(*steps.shape, 4).swapaxes(1, 2).tobytes(),
                       codec="zstd", asbytes=True)


def _unpacked(packed: bytes, rows: int) -> np.ndarray:
    """As many rows of numbers as were packed."""
    planes = np.frombuffer(pa.input_stream(pa.py_buffer(packed), compression="zstd").read(), np.uint8)
    numbers = planes.reshape(rows, 4, -1).swapaxes(1, 2).copy().view(np.uint32)[..., 0]
    numbers[0] = np.cumsum(numbers[0], dtype=np.uint32)
    return numbers


def _blobs(grams: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """Distinct runs with their counts, one row per shard.  They are sorted by first word, as that compresses well."""
    keys = gram_keys(grams, bits)[0]
    order, at = _groups(keys)
    shard, counts = shards_of(keys[order[at]], bits), np.diff(np.append(at, len(keys)))
    runs = np.array([*(x[order[at]] for x in grams), counts], np.uint32)
    order = np.argsort(shard.astype(np.uint64) << np.uint64(32) | runs[0])
    shard, runs = shard[order], runs[:, order]
    found, first = np.unique(shard, return_index=True)
    return pa.record_batch([pa.array(found), pa.array([_packed(runs[:, a:b]) for a, b in pairwise([*first, len(shard)])],
                                                      pa.binary())], ["shard", "grams"])


def train_word_model(texts: DataFrame, order: int = ORDER) -> WordModel:
    """Count all rows of a table with one column, ``text``."""
    if order < 2:
        raise ValueError(f"the model needs an order of 2 or more, not {order}")
    spark = texts.sparkSession
    folder = new_run_folder(spark, "language-model")
    path = mounted(folder)
    os.makedirs(path, exist_ok=True)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", CHUNK_BYTES):
            found, counts = np.unique(tokens_of(part.column("text"))[0], return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(counts)], ["word", "n"])

    words = written(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
                    .repartitionByRange("word"), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # Hashes are spread evenly, so shards by their top bits are about equal.
    bits = max(1, int(tokens // SHARD_TOKENS).bit_length())
    ranged = words.withColumn("shard", F.shiftrightunsigned(
        F.col("word").bitwiseXOR(F.lit(-(1 << 63))), 64 - bits).cast("int"))
    table = SortedTable(path, "words", bits, 2, short=False)

    def save_words(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("word")
        shard = int(frame["shard"].iloc[0])
        # Common words get small numbers, which take less space in runs; shards take turns.
        rank = np.empty(len(frame), np.int64)
        rank[np.argsort(-frame["n"].to_numpy(), kind="stable")] = np.arange(len(frame))
        table.write(shard, frame["word"].to_numpy(), frame["n"].to_numpy(), 1 + (rank << bits) + shard)
        return frame.iloc[:0][["shard"]]

    ranged.groupBy("shard").applyInPandas(save_words, "shard int").count()

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", CHUNK_BYTES):
            found, first = tokens_of(part.column("text"))
            inverse, words = pd.factorize(found)
            number = _find_any(table, words)[:, 1][inverse]
            # Each text ends with the end token.
            yield _blobs(windows_of(number, first, order, number[-1] if len(number) else 0), bits)

    def saver(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def save_grams(frame: pd.DataFrame) -> pd.DataFrame:
            shard = int(frame["shard"].iloc[0])
            *grams, counts = np.concatenate([_unpacked(x, length + 1) for x in frame["grams"]], axis=1)
            keys = gram_keys(grams, bits)[0]
            order, at = _groups(keys)
            counts = _sums(counts[order], at)
            keys, grams = keys[order[at]], [x[order[at]] for x in grams]
            SortedTable(path, f"grams{length}", bits, 1).write(shard, keys, counts)
            rows = pd.DataFrame({"shard": [shard], "grams": [b""]})
            if length > 1:
                contexts = gram_keys(grams, bits)[1]
                order, at = _groups(contexts)
                after = counts[order]
                SortedTable(path, f"contexts{length}", bits, 4).write(shard, contexts[order[at]], *(
                    _sums(x, at) for x in (after, after == 1, after == 2, after > 2)))
                # A shorter run counts once for each different word before it.
                rows = _blobs(grams[1:], bits).to_pandas()
            sums = [*kinds_of(counts), counts.sum()]
            return rows.assign(**{name: [int(n)] + [0] * (len(rows) - 1) for name, n in zip(SUMS, sums, strict=True)})

        return save_grams

    levels = []
    rows = texts.mapInArrow(count_grams, BLOBS)
    for length in range(order, 0, -1):
        saved = written(rows.groupBy("shard").applyInPandas(
            saver(length), ", ".join([BLOBS, *(f"{name} long" for name in SUMS)])), "gram-counts")
        *kinds, total = saved.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in SUMS)).first()
        levels.insert(0, Level(SortedTable(path, f"grams{length}", bits, 1),
                               SortedTable(path, f"contexts{length}", bits, 4), np.array(kinds), total))
        rows = saved.select("shard", "grams")
    return WordModel(table, levels, bits, tokens, distinct)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                order: int = ORDER) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row's whole text.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigrams with add-one smoothing) and ``score`` (the model), both log10 probabilities.  Null
    and empty texts have the end token alone.  Where the condition is null, the row is held out.  With no
    training rows, every token is unknown and has probability 1.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       (~F.coalesce(training, F.lit(False))).alias("held_out"))
    with without_old_shuffles(docs.sparkSession):
        model = train_word_model(rows.where("NOT held_out").select("text"), order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", CHUNK_BYTES):
            n_tokens, n_known, base, found = model.score(part.column("text"))
            yield pa.record_batch([part.column("id"), part.column("held_out"), pa.array(n_tokens), pa.array(n_known),
                                   pa.array(np.full(part.num_rows, model.tokens)), pa.array(base), pa.array(found)],
                                  ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return rows.mapInArrow(score, T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("held_out", T.BooleanType()),
        *(T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")),
        *(T.StructField(name, T.DoubleType()) for name in ("base_score", "score"))])
    ).withColumnRenamed("id", id_column)
