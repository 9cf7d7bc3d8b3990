"""Exact ranked search over an index whose documents are grouped by length.

A posting's share of a score depends on how often the term occurs (tf) and on the document's normaliser m, which
follows from its length.  So each shard of the index sorts its documents into strata of equal m, and a term's
postings in a stratum by tf: the share is worked out once per tf, not per posting, and the first one is the greatest.

A query adds up these greatest shares per stratum and visits the strata from the most promising on.  It ends
when no stratum left can reach the k-th best score so far.  Statistics are those of the whole corpus, so the best
of all shards merge into the exact best.  Scores are integers and don't depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.substring_dedup import runs
from viewtally.llm.tables import with_every, written
from viewtally.llm.words import chunks, split_words

BEST = 10
QUERIES = 500
SHARD_POSTINGS = 300_000
#: Terms that no query asks for mostly miss this table of marks and stay out of the index.
MARKS = 1 << 22
GAPS = np.ones(256, bool)
GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _terms(texts: pa.Array, marks: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Terms per text with repeats, its distinct terms as hashes, and how often each occurs."""
    words = split_words(texts, lower=True, gaps=GAPS)
    hashes, text = words.hashes(), words.texts()
    if marks is not None:
        asked = marks[hashes % np.uint64(MARKS)]
        hashes, text = hashes[asked], text[asked]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first, times = runs(new)
    offsets = pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32))
    return (words.counts(), pa.ListArray.from_arrays(offsets, pa.array(hashes[first].view(np.int64))),
            pa.ListArray.from_arrays(offsets, pa.array(times)))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        yield pa.record_batch([part.column("id"), _terms(part.column("text"))[1]], ["id", "terms"])


def _postings(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        length, terms, times = _terms(part.column("text"), marks)
        yield pa.record_batch([part.column("id"), pa.array(length), terms, times], ["id", "length", "terms", "times"])


class Stratified(NamedTuple):
    """A shard of the index.  Documents are numbered by id; each level below tells where its parts begin."""

    terms: np.ndarray  #: hashes in order; term t has lists term_lists[t] to term_lists[t + 1]
    term_lists: np.ndarray
    list_stratum: np.ndarray  #: one list per term and stratum
    list_groups: np.ndarray
    group_share: np.ndarray  #: one group per list and tf, the greatest first
    group_documents: np.ndarray
    documents: np.ndarray

    @classmethod
    def build(cls, owner: np.ndarray, terms: np.ndarray, times: np.ndarray, normaliser: np.ndarray) -> Stratified:
        """``owner`` is the document of each posting; ``normaliser`` is in the order of documents."""
        stratum = np.unique(normaliser, return_inverse=True)[1]
        order = np.lexsort((owner, -times, stratum[owner], terms))
        owner, terms, times = owner[order], terms[order], times[order]
        place = stratum[owner]
        new = np.ones((3, len(terms)), bool)
        new[0, 1:] = terms[1:] != terms[:-1]
        new[1, 1:] = new[0, 1:] | (place[1:] != place[:-1])
        new[2, 1:] = new[1, 1:] | (times[1:] != times[:-1])
        starts = [np.flatnonzero(x) for x in new]
        ends = [*(np.append(x, len(terms)) for x in starts), np.arange(len(terms) + 1)]
        inner = [np.searchsorted(ends[k + 1], ends[k]) for k in range(3)]
        tf = times[starts[2]]
        share = 1_000_000_000 * tf // (1000 * tf + 8 * normaliser[owner[starts[2]]])
        return cls(terms[starts[0]], inner[0], place[starts[1]], inner[1], share, inner[2], owner)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents, ties by the smaller number, and their scores."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        here = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), bool)
        lists, owner = _inside(self.term_lists, place[here])
        if not len(lists):
            return found, scores
        weight, stratum = weights[here][owner], self.list_stratum[lists]
        bound = np.zeros(int(stratum.max()) + 1, np.int64)
        np.add.at(bound, stratum, weight * self.group_share[self.list_groups[lists]])
        by_stratum = np.argsort(stratum, kind="stable")
        edges = np.searchsorted(stratum[by_stratum], np.arange(len(bound) + 1))
        waiting, step, least = np.argsort(-bound, kind="stable"), 4, 1
        while len(waiting) and bound[waiting[0]] >= least:
            taken, waiting, step = waiting[:step], waiting[step:], step * 2
            chosen = by_stratum[_inside(edges, taken)[0]]
            groups, owner = _inside(self.list_groups, lists[chosen])
            postings, group = _inside(self.group_documents, groups)
            documents, at = np.unique(self.documents[postings], return_inverse=True)
            total = np.zeros(len(documents), np.int64)
            np.add.at(total, at, (weight[chosen][owner] * self.group_share[groups])[group])
            found, scores = np.append(found, documents), np.append(scores, total)
            keep = np.lexsort((found, -scores))[:k]
            found, scores = found[keep], scores[keep]
            least = max(1, int(scores[-1])) if len(scores) == k else 1
        return found[scores > 0], scores[scores > 0]


#: How the arrays are stored: hashes take eight bytes, and places in a shard and shares, up to a million, four.
STORED = [np.int64, *[np.int32] * 6]


def _inside(starts: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places inside the given parts, and which of the parts each is in."""
    sizes = starts[parts + 1] - starts[parts]
    owner = np.repeat(np.arange(len(parts)), sizes)
    return np.arange(len(owner)) + (starts[parts] - np.cumsum(sizes) + sizes)[owner], owner


def _build(batches: Iterator[pa.RecordBatch], documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """Shards of about ``SHARD_POSTINGS`` postings."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("terms")).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SHARD_POSTINGS)) + 1
        for low, high in pairwise([0, *cuts.tolist(), len(sizes)]):
            if low < high:
                yield _shard(batch.slice(low, high - low), documents, terms)


def _shard(part: pa.RecordBatch, documents: int, terms: int) -> pa.RecordBatch:
    normaliser = 10 + 90 * part.column("length").to_numpy() * documents // terms
    ranked = pa.table({"id": part.column("id")})
    order = pc.sort_indices(ranked, [("id", "ascending")], null_placement="at_start").to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    owner = np.repeat(number, pc.list_value_length(part.column("terms")).to_numpy())
    shard = Stratified.build(owner, pc.list_flatten(part.column("terms")).to_numpy(),
                             pc.list_flatten(part.column("times")).to_numpy(), normaliser[order])
    ids = part.column("id").take(pa.array(order))
    return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                            *(pa.array([column.astype(kind).tobytes()]) for column, kind in zip(shard, STORED, strict=True))],
                           ["ids", *shard._fields])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, asked = batch.column("ids")[row].values, batch.column("asked")[row].values
            shard = Stratified(*(np.frombuffer(batch.column(name)[row].as_buffer(), kind).astype(np.int64)
                                 for name, kind in zip(Stratified._fields, STORED, strict=True)))
            found = [shard.best(terms.values.to_numpy(), weights.values.to_numpy(), k)
                     for terms, weights in zip(asked.field("terms"), asked.field("weights"), strict=True)]
            owner = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
            yield pa.record_batch([asked.field("id").take(pa.array(owner)),
                                   ids.take(pa.array(np.concatenate([x for x, _ in found]))),
                                   pa.array(np.concatenate([x for _, x in found]))], ["item", "match", "score"])


def ranked_matches(items: DataFrame, docs: DataFrame, k: int = BEST, item_column: str = "item_id",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, without regard to the case of A-Z.  With N
    documents that have a term, L terms in all of them and n in one, df documents that hold a term and tf
    occurrences of it in one, and whole division throughout, a document scores for each distinct term of the item

        floor(1000 ln((2N + 2) / (2df + 1))) * (1000000000 tf / (1000 tf + 8m)),  m = 10 + 90nN / L

    Returns the item's id, ``rank`` from 1, the document's id and ``score``, which is above 0; ties go to the smaller id.
    Null and empty texts match nothing.  Items that share an id, or lack one, are one item with the terms
    of all.  Documents may share or lack an id: each is ranked by itself, a missing id before others.  Other
    columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    queries = items.select(F.col(item_column).alias("id"), F.col(text_column).alias("text"))
    id_field, item_field = (T.StructField("id", x.schema["id"].dataType) for x in (rows, queries))
    terms = T.StructField("terms", T.ArrayType(T.LongType()))
    asked = written(queries.mapInArrow(_query_terms, T.StructType([item_field, terms]))
                    .select("id", F.explode("terms").alias("term")).distinct(), "query-terms")
    marks = np.zeros(MARKS, bool)
    unsigned = F.pmod("term", F.lit(MARKS))  # the count of marks divides 2 ** 64
    marks[asked.select(unsigned).distinct().toArrow().column(0).to_numpy()] = True
    shared = spark.sparkContext.broadcast(np.packbits(marks))

    postings = written(rows.mapInArrow(
        lambda batches: _postings(batches, np.unpackbits(shared.value).view(bool)),
        T.StructType([id_field, T.StructField("length", T.LongType()), terms,
                      T.StructField("times", T.ArrayType(T.LongType()))])).where("length > 0"), "postings")
    documents, length = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    asked = written(asked.join(held, "term").groupBy("id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
                    .select("id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), "queries")
    index = written(postings.mapInArrow(lambda batches: _build(batches, documents, length), T.StructType(
        [T.StructField("ids", T.ArrayType(id_field.dataType)),
         *(T.StructField(name, T.BinaryType()) for name in Stratified._fields)])), "search-index")

    first = Window.partitionBy("item").orderBy(F.desc("score"), "match")
    return (with_every(index, asked, QUERIES).mapInArrow(lambda batches: _search(batches, k), T.StructType([
        T.StructField("item", item_field.dataType), T.StructField("match", id_field.dataType),
        T.StructField("score", T.LongType())]))
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
        .select(F.col("item").alias(item_column), "rank", F.col("match").alias(id_column), "score"))
