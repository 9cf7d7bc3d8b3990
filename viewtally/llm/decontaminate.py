"""Documents that contain benchmark passages, copied, edited or paraphrased.

Runs of three words of the test items are looked up in all documents and counted.  The runs of an item that are
rare in the corpus, judged against that item's other runs, are its seeds: where a document has
one, the words around it are aligned with the whole item (Smith-Waterman, on words).  A passage counts as a copy
if the alignment reaches a share of the score that the item has with itself.

Items are taken in blocks of a fixed number of words, so what every task receives is bounded.  Each block is
compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from viewtally.llm.tables import written
from viewtally.llm.words import chunks, split_words, whole_windows, window_hashes

SEED_WORDS = 3
#: Share of an item's own score from which an aligned passage is a copy of it.
LEAST_SHARE = 0.5
#: Items of fewer words are too short to tell a copy from chance.
LEAST_WORDS = 8
BLOCK_WORDS = 500_000
#: A run is rare if it is in few documents, or in few for its item.
RARE_COUNT, RARE_FACTOR = 50, 4
MATCH, MISMATCH, GAP = 2, -1, 1


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment score of two word sequences, as a share of the item's score with itself."""
    steps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


class Items:
    """A block of test items: their words, and the places of each run of words."""

    def __init__(self, names: list, texts: list[str | None]) -> None:
        words = split_words(pa.array(texts, pa.string()), lower=True)
        hashes = words.hashes()
        self.names = names
        self.words = np.split(hashes, words.first[1:-1])
        places = np.flatnonzero(whole_windows(words.first, SEED_WORDS))
        item = np.searchsorted(words.first, places, "right") - 1
        enough = words.counts()[item] >= LEAST_WORDS
        places, self.item = places[enough], item[enough]
        self.offset = places - words.first[self.item]
        self.run = window_hashes(hashes, SEED_WORDS)[places]
        self._sort()

    def _sort(self) -> None:
        order = np.argsort(self.run, kind="stable")
        self.run, self.item, self.offset = self.run[order], self.item[order], self.offset[order]

    def keep_rare(self, counts: dict[int, int]) -> None:
        """Drop the runs that are common both in the corpus and for their item."""
        seen = np.array([counts.get(int(x), 0) for x in self.run.view(np.int64)])
        keep = np.zeros(len(seen), bool)
        for item in np.unique(self.item):
            own = np.flatnonzero(self.item == item)
            keep[own] = seen[own] <= max(RARE_COUNT, RARE_FACTOR * np.quantile(seen[own], 0.25))
        self.run, self.item, self.offset = self.run[keep], self.item[keep], self.offset[keep]

    def found(self, runs: np.ndarray) -> np.ndarray:
        """Places in ``runs`` whose value some item has."""
        if not len(self.run):
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.run[np.minimum(np.searchsorted(self.run, runs), len(self.run) - 1)] == runs)


def _document_runs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(part.column("text"), lower=True)
    hashes = words.hashes()
    runs = window_hashes(hashes, SEED_WORDS)
    runs[~whole_windows(words.first, SEED_WORDS)] = 0
    return hashes, words.first, runs


def _count(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """In how many documents of each chunk a run of the items occurs."""
    for part in chunks(batches, "text"):
        _, first, runs = _document_runs(part)
        at = shared.value.found(runs)
        text = np.searchsorted(first, at, "right") - 1
        order = np.lexsort((text, runs[at]))
        run, text = runs[at][order], text[order]
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
        values, counts = np.unique(run[new], return_counts=True)
        yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["run", "n"])


def _copies(hashes: np.ndarray, at: np.ndarray, runs: np.ndarray, items: Items) -> Iterator[tuple[int, float]]:
    """Items whose words are in one document, with the best share; ``at``: the places of seeds."""
    low, high = np.searchsorted(items.run, runs[at]), np.searchsorted(items.run, runs[at], "right")
    entry = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])
    place = np.repeat(at, high - low)
    for item in np.unique(items.item[entry]):
        own = items.item[entry] == item
        words = items.words[item]
        # Where the item would begin; seeds of one copy agree but for words added or lost.
        begins = np.unique(place[own] - items.offset[entry[own]])
        slack = len(words) // 2 + 1
        best = 0.0
        for near in np.split(begins, np.flatnonzero(np.diff(begins) > slack) + 1):
            best = max(best, align(words, hashes[max(0, near[0] - slack):near[-1] + len(words) + slack]))
        yield int(item), best


def _align(batches: Iterator[pa.RecordBatch], shared, kind: pa.DataType, least: float) -> Iterator[pa.RecordBatch]:
    items = shared.value
    for part in chunks(batches, "text"):
        hashes, first, runs = _document_runs(part)
        at = items.found(runs)
        text = np.searchsorted(first, at, "right") - 1
        rows = [(i, items.names[item], share) for i in np.unique(text)
                for item, share in _copies(hashes[first[i]:first[i + 1]], at[text == i] - first[i],
                                           runs[first[i]:first[i + 1]], items) if share >= least]
        yield pa.record_batch([part.column("id").take(pa.array([r[0] for r in rows], pa.int64())),
                               pa.array([r[1] for r in rows], kind),
                               pa.array([r[2] for r in rows], pa.float64())], ["id", "item", "share"])


def find_benchmark_copies(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          item_column: str = "item_id", item_text_column: str = "text",
                          least_share: float = LEAST_SHARE) -> DataFrame:
    """One row for each document and test item of which it has a copy: the id, the item's id and ``share``
    (the alignment's score, 1 for an exact copy).

    Null, empty and very short items have no copies; null and empty texts hold none.  Documents without
    an id are reported under null.  Rows that share an id are compared one by one, and the best share counts.
    Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    tests = items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("item", tests.schema["item"].dataType), T.StructField("share", T.DoubleType())])
    kind = to_arrow_type(schema["item"].dataType)
    found = [spark.createDataFrame([], schema)]

    def compare(names: list, texts: list) -> None:
        block = Items(names, texts)
        shared = spark.sparkContext.broadcast(block)
        counts = (rows.mapInArrow(lambda batches: _count(batches, shared), "run long, n long")
                  .groupBy("run").agg(F.sum("n")).collect())  # one row per run of the block at most
        block.keep_rare(dict(map(tuple, counts)))
        seeds = spark.sparkContext.broadcast(block)
        found.append(written(rows.mapInArrow(lambda batches: _align(batches, seeds, kind, least_share), schema), "copies"))

    names, texts, size = [], [], 0
    for row in tests.dropna(subset=["text"]).toLocalIterator():
        names.append(row["item"])
        texts.append(row["text"])
        size += len(row["text"].split())
        if size >= BLOCK_WORDS:
            compare(names, texts)
            names, texts, size = [], [], 0
    if names:
        compare(names, texts)
    return (reduce(DataFrame.unionByName, found).groupBy("id", "item").agg(F.max("share").alias("share"))
            .withColumnsRenamed({"id": id_column, "item": item_column}))
