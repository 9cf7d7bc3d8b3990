"""Exact best matches by BM25 over an inverted index.

The documents form shards with a bounded number of postings, and a shard's index lives within one task.  All queries meet
every shard: they lie in files of bounded size in a folder that all machines mount, and tasks map these into memory.
Scores use the number of documents, their mean length and the terms' document counts of the whole corpus, so the best of
each shard merge into the exact best of all.

A few documents are searched first, then more, then all.  The k-th best score of one search is one that each of a query's k
best matches reaches, so later searches return only documents that do, and their number doesn't grow with the corpus.
Common words, which most postings belong to, are scored for many queries and documents at once by a matrix product.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.language_model import mounted
from viewtally.llm.tables import written
from viewtally.llm.words import chunks, split_words
from viewtally.session import new_run_folder

BEST = 10
K1, B = 1.2, 0.75
#: Postings in a shard; a longer document has a shard of its own.
SHARD_POSTINGS = 1_000_000
#: Terms in a file of queries; a longer query has a file of its own.
QUERY_TERMS = 500_000
#: One in so many documents is searched before all, and as small a part of these before them.
FIRST_PART = 8
#: A word is common if one in so many documents of a shard has it.
COMMON = 16
#: Queries scored at once.
BLOCK = 128
#: Sums of the same numbers in another order may differ by this part.
ROUNDING = 1e-9


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its length in words, its distinct terms (sorted hashes) and their counts."""
    for part in chunks(batches, "text"):
        words = split_words(part.column("text"), lower=True)
        hashes = words.hashes().view(np.int64)
        terms, counts = [], []
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            found, times = np.unique(hashes[low:high], return_counts=True)
            terms.append(found.tobytes())
            counts.append(times.astype(np.int32).tobytes())
        yield pa.record_batch([part.column("id"), part.column("is_query"), pa.array(words.counts()),
                               pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                              ["id", "is_query", "length", "terms", "counts"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, counts = np.unique(_joined(batch.column("terms"), np.int64), return_counts=True)
        yield pa.record_batch([pa.array(found), pa.array(counts)], ["term", "n"])


def _joined(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers of all rows of a binary column."""
    return np.frombuffer(b"".join(x.as_buffer() for x in column), kind)


def _cuts(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Ranges of rows with about ``limit`` in all."""
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1).tolist(), len(sizes)]
    return [(low, high) for low, high in zip(edges[:-1], edges[1:], strict=True) if low < high]


def _inside(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Queries:
    """Some queries in a file: their terms from the most common on, as places in a sorted list of different ones."""

    COLUMNS = ("ids", "names", "first", "terms", "weights", "least")

    @classmethod
    def write(cls, batch: pa.RecordBatch, path: str) -> None:
        names, terms = np.unique(pc.list_flatten(batch.column("terms")).to_numpy(), return_inverse=True)
        first = np.append(0, np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy()))
        columns = [batch.column("query"), pa.array(names), pa.array(first), pa.array(terms),
                   pc.list_flatten(batch.column("weights")), batch.column("least")]
        row = pa.record_batch([pa.LargeListArray.from_arrays(pa.array([0, len(x)], pa.int64()), x) for x in columns],
                              cls.COLUMNS)
        with pa.ipc.new_file(path, row.schema) as file:
            file.write(row)

    def __init__(self, path: str) -> None:
        row = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.ids = row.column("ids")[0].values
        self.names, self.first, self.terms, self.weights, self.least = (
            row.column(name)[0].values.to_numpy() for name in self.COLUMNS[1:])


class Shard:
    """Index of some documents; ``impact`` is what a posting adds to a score, without the term's weight."""

    def __init__(self, docs: pa.Table, mean_length: float) -> None:
        docs = docs.sort_by("id").combine_chunks()
        self.ids = docs.column("id").combine_chunks()
        self.id_number = pc.rank(self.ids, tiebreaker="min").to_numpy()
        #: The most rows that share an id.
        self.copies = int(np.unique(self.id_number, return_counts=True)[1].max())
        self.norm = K1 * (1 - B + B * docs.column("length").to_numpy() / mean_length)
        self.sizes = pc.binary_length(docs.column("terms")).to_numpy() // 8
        self.places = np.cumsum(self.sizes) - self.sizes
        self.terms, number = np.unique(_joined(docs.column("terms"), np.int64), return_inverse=True)
        self.number = number = number.astype(np.int32)
        self.counts = _joined(docs.column("counts"), np.int32)
        order = np.argsort(self.number, kind="stable")
        self.document = np.repeat(np.arange(len(docs), dtype=np.int32), self.sizes)[order]
        counts = self.counts[order].astype(np.float32)
        self.impact = counts * np.float32(K1 + 1) / (counts + self.norm.astype(np.float32)[self.document])
        self.list_size = np.bincount(self.number, minlength=len(self.terms))
        self.list_start = np.cumsum(self.list_size) - self.list_size
        self.weight = np.zeros(len(self.terms))
        common = np.flatnonzero(self.list_size * COMMON >= len(docs))
        #: The row of each common term in ``table``, which has a column per document; -1 for other terms.
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), len(docs)), np.float32)
        for row, low, size in zip(self.table, self.list_start[common], self.list_size[common], strict=True):
            row[self.document[low:low + size]] = self.impact[low:low + size]

    def best(self, asked: Queries, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the k best different ids (as rows) and their scores, as far as they reach its least score."""
        place = np.minimum(np.searchsorted(self.terms, asked.names), len(self.terms) - 1)
        here = self.terms[place] == asked.names
        kept = np.flatnonzero(here[asked.terms])
        first, place, weights = np.searchsorted(kept, asked.first), place[asked.terms[kept]], asked.weights[kept]
        row = self.row[place]
        for start in range(0, len(asked.ids), BLOCK):
            edges = first[start:start + BLOCK + 1]
            part = slice(edges[0], edges[-1])
            common = row[part] >= 0
            block = np.zeros((len(edges) - 1, len(self.table)), np.float32)
            block[np.repeat(np.arange(len(block)), np.diff(edges))[common], row[part][common]] = weights[part][common]
            for query, reached in enumerate(block @ self.table):
                low, high = edges[query:query + 2]
                yield self._best(place[low:high], weights[low:high], reached, asked.least[start + query], k)

    def _best(self, place: np.ndarray, weights: np.ndarray, reached: np.ndarray, least: float,
              k: int) -> tuple[np.ndarray, np.ndarray]:
        """``reached`` has what the common terms add to each document's score."""
        rare = self.row[place] < 0
        lists, sizes = place[rare], self.list_size[place[rare]]
        postings = _inside(self.list_start[lists], sizes)
        np.add.at(reached, self.document[postings], np.repeat(weights[rare].astype(np.float32), sizes) * self.impact[postings])
        # These sums are in single precision and choose documents only, so bounds leave room for their rounding.
        room = 1 - min(1, (len(place) + 8) * 2.0 ** -22)
        least *= 1 - ROUNDING
        found = np.flatnonzero((reached > 0) & (reached >= least * room))
        enough = k * self.copies
        if len(found) > enough:
            # These documents have at least k different ids.
            sure = np.partition(reached[found], len(found) - enough)[len(found) - enough]
            found = found[reached[found] >= sure * room]
        # Equal texts add up the same terms in the same order, so that their scores are equal.
        self.weight[place] = weights
        sizes = self.sizes[found]
        postings = _inside(self.places[found], sizes)
        counts, owner = self.counts[postings], np.repeat(np.arange(len(found)), sizes)
        scores = np.bincount(owner, self.weight[self.number[postings]] * counts * (K1 + 1)
                             / (counts + self.norm[found][owner]), minlength=len(found))
        self.weight[place] = 0
        order = np.lexsort((found, -scores))
        order = order[scores[order] >= least]
        if self.copies > 1:
            order = order[np.sort(np.unique(self.id_number[found[order]], return_index=True)[1])]
        return found[order[:k]], scores[order[:k]]


def _search(batches: Iterator[pa.RecordBatch], files: list[str], mean_length: float, k: int,
            limit: int) -> Iterator[pa.RecordBatch]:
    """Each shard's best matches for all queries; ``limit`` bounds the postings of a shard."""
    held: list[pa.RecordBatch] = []
    size = 0

    def answers() -> Iterator[pa.RecordBatch]:
        shard = Shard(pa.Table.from_batches(held), mean_length)
        held.clear()
        for path in files:
            asked = Queries(path)
            found = list(shard.best(asked, k))
            owner = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
            yield pa.record_batch([asked.ids.take(pa.array(owner)), shard.ids.take(pa.array(np.concatenate([x for x, _ in found]))),
                                   pa.array(np.concatenate([x for _, x in found]))], ["query_id", "match", "score"])

    for batch in batches:
        sizes = pc.binary_length(batch.column("terms")).to_numpy() // 8
        for low, high in _cuts(sizes, limit):
            if held and size + sizes[low:high].sum() > limit:
                yield from answers()
                size = 0
            held.append(batch.slice(low, high - low))
            size += int(sizes[low:high].sum())
    if held:
        yield from answers()


def best_matches(docs: DataFrame, is_query: Column, k: int = BEST, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` rows that match its whole text best by BM25.

    Returns ``query_id``, ``rank`` from 1, the match's id and ``score``; the query itself is no match, and ties
    go to the smaller id.  Each distinct word of a query counts once.  Null and empty texts match nothing, and rows
    without an id take no part.  Rows that share an id are matched one by one, and a query's texts too; each id keeps
    its best score.  Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query")).where("id IS NOT NULL")
    kind = rows.schema["id"].dataType
    indexed = written(rows.mapInArrow(_postings, T.StructType([
        T.StructField("id", kind), T.StructField("is_query", T.BooleanType()), T.StructField("length", T.LongType()),
        T.StructField("terms", T.BinaryType()), T.StructField("counts", T.BinaryType())])).where("length > 0"), "postings")
    total, mean = indexed.agg(F.count("*"), F.avg("length")).first()
    counts = (indexed.select("terms").mapInArrow(_document_counts, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    weight = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))

    def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("terms")).to_numpy() // 8
            yield pa.record_batch([batch.column("id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                                   pa.array(_joined(batch.column("terms"), np.int64))], ["query", "term"])

    asked = indexed.where("is_query").select("id", "terms").mapInArrow(
        query_terms, T.StructType([T.StructField("query", kind), T.StructField("term", T.LongType())]))
    queries = written(asked.distinct().join(counts, "term").groupBy("query")
                      .agg(F.sort_array(F.collect_list(F.struct(weight.alias("weight"), "term"))).alias("terms"))
                      .select("query", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")), "queries")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "match")

    def search(part: DataFrame, asked: DataFrame) -> DataFrame:
        folder, file_terms, shard_postings = mounted(new_run_folder(spark, "query-files")), QUERY_TERMS, SHARD_POSTINGS
        os.makedirs(folder, exist_ok=True)

        def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high in _cuts(pc.list_value_length(batch.column("terms")).to_numpy(), file_terms):
                    path = f"{folder}/{uuid.uuid4().hex}.arrow"
                    Queries.write(batch.slice(low, high - low), path)
                    yield pa.record_batch([pa.array([path])], ["path"])

        files = [row.path for row in asked.mapInArrow(save, "path string").collect()]
        found = part.select("id", "length", "terms", "counts").mapInArrow(
            lambda batches: _search(batches, files, mean, k + 1, shard_postings), T.StructType([
                T.StructField("query_id", kind), T.StructField("match", kind), T.StructField("score", T.DoubleType())]))
        return (found.where("match <> query_id").groupBy("query_id", "match").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))

    asked = queries.withColumn("least", F.lit(0.0))
    tasks = indexed.rdd.getNumPartitions()
    for part in (FIRST_PART ** 2, FIRST_PART):
        # Few tasks, so that their shards are full: each shard returns its own best matches.
        some = indexed.where(F.pmod(F.xxhash64("id"), F.lit(part)) == 0).coalesce(tasks // part + 1)
        least = written(search(some, asked).where(F.col("rank") == k)
                        .select(F.col("query_id").alias("query"), F.col("score").alias("least")), "least-scores")
        asked = queries.join(least, "query", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
    return search(indexed, asked.select("query", "terms", "weights", "least")).select(
        "query_id", "rank", F.col("match").alias(id_column), "score")
