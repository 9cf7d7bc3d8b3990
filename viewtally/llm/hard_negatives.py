"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Vectors are scaled to integers, and scores are exact inner products, worked out by table lookup (Four Russians).  For
each eight components of an anchor, a table holds the sums of all 256 subsets.  The candidates' components are cut
into bit planes: the same bit of eight components makes a byte, which selects a sum.  Sums are added over
the groups of components, and shifted and added over the planes.  One lookup serves many anchors at once.

Rows travel in blocks of one Arrow batch.  Every block of rows meets every block of anchors, and a block passes on
only its best few per anchor.  First come the positives, which need scores within one label only; then the
negatives, whose range of scores the positives set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.tables import with_every, written

SCALE = 256
ANCHORS = 1024
TILE = 128
LIMIT = 1 << 62


def integers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """One row of scaled components per vector, shorter vectors filled up with zeros to a multiple of eight."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    flat = np.floor(scale * pc.list_flatten(vectors).to_numpy().astype(np.float64))
    values[np.arange(values.shape[1]) < sizes[:, None]] = np.clip(flat, -LIMIT, LIMIT).astype(np.int64)
    return values


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes by plane (lowest bit first, the last one is the sign), group of eight components, and row."""
    planes = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(values >> p & 1, axis=1, bitorder="little").T for p in range(planes)])


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products, a row per candidate and a column per anchor (64-bit arithmetic, which wraps)."""
    most = int(np.abs(anchors).astype(np.float64).sum(axis=1).max(initial=0))
    narrow = np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64
    wide = np.int32 if most << len(planes) < 1 << 31 else np.int64
    tables = []
    for group in np.split(anchors.T.astype(narrow), anchors.shape[1] // 8):
        table = np.zeros((256, len(anchors)), narrow)
        for bit, component in enumerate(group):
            table[1 << bit:2 << bit] = table[:1 << bit] + component
        tables.append(table)
    total = np.zeros((planes.shape[2], len(anchors)), wide)
    picked = np.empty(total.shape, narrow)
    for p in range(len(planes) - 1, -1, -1):
        sums = np.zeros(total.shape, narrow)
        for table, selected in zip(tables, planes[p], strict=False):
            sums += np.take(table, selected, axis=0, out=picked, mode="clip")
        total <<= 1
        if p == len(planes) - 1:
            total -= sums
        else:
            total += sums
    return total


def _one(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _pack(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """A block per batch, ordered by label and id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch.sort_by([("label", "ascending"), ("id", "ascending")])
        values = integers(batch.column("vector"), scale)
        planes = bit_planes(values)
        yield pa.record_batch([_one(batch.column("id")), _one(batch.column("label")), pa.array([len(planes)], pa.int32()),
                               pa.array([planes.tobytes()])], ["ids", "labels", "planes", "bits"])


def _pairs(batches: Iterator[pa.RecordBatch], scale: int):
    """Each block with a tile of anchors: ids, labels, places in the order of ids, bit planes; anchors, their vectors."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, labels = batch.column("ids")[row].values, batch.column("labels")[row].values.to_numpy(zero_copy_only=False)
            planes = np.frombuffer(batch.column("bits")[row].as_buffer(), np.uint8)
            planes = planes.reshape(batch.column("planes")[row].as_py(), -1, len(ids))
            order = pc.rank(ids, "ascending", tiebreaker="first").to_numpy()
            held = batch.column("asked")[row].values
            for low in range(0, len(held), TILE):
                tile = held.slice(low, TILE)
                yield ids, labels, order, planes, tile, integers(tile.field("vector"), scale)


def _best(values: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest values, of equal ones the first."""
    places = np.arange(len(values))
    if len(values) > k:
        places = np.flatnonzero(values >= np.partition(values, len(values) - k)[len(values) - k])
    return places[np.argsort(-values[places], kind="stable")[:k]]


def _positives(batches: Iterator[pa.RecordBatch], scale: int, k: int) -> Iterator[pa.RecordBatch]:
    for ids, labels, _, planes, anchors, vectors in _pairs(batches, scale):
        own = anchors.field("label").to_numpy(zero_copy_only=False)
        for label in np.unique(own):
            low, high = np.searchsorted(labels, label), np.searchsorted(labels, label, "right")
            asked = np.flatnonzero(own == label)
            table = scores(vectors[asked], planes[:, :, low:high])
            for column, anchor in enumerate(asked.tolist()):
                name = anchors.field("id")[anchor]
                others = np.flatnonzero(pc.not_equal(ids.slice(low, high - low), name).to_numpy(zero_copy_only=False))
                picked = others[_best(table[others, column], k)]
                yield pa.record_batch([pa.array([name.as_py()] * len(picked), ids.type), ids.take(pa.array(picked + low)),
                                       pa.array(table[picked, column].astype(np.int64))], ["anchor_id", "id", "score"])


def _negatives(batches: Iterator[pa.RecordBatch], scale: int, k: int, percent: int) -> Iterator[pa.RecordBatch]:
    for ids, labels, order, planes, anchors, vectors in _pairs(batches, scale):
        table = scores(vectors, planes)
        rows: list[tuple] = []
        for column, anchor in enumerate(anchors.to_pylist()):
            found, positives = table[:, column].astype(np.int64), anchor["positives"]
            least = min(percent * p["score"] for p in positives)
            close = np.flatnonzero((found <= positives[0]["score"]) & (100 * found >= least) & (labels != anchor["label"]))
            close = close[np.lexsort((order[close], -found[close]))]
            for place, positive in enumerate(positives):
                first = np.searchsorted(-found[close], -positive["score"])
                rows += [(anchor["id"], place, positive["id"], positive["score"], i, found[i])
                         for i in close[first:first + k].tolist() if 100 * found[i] >= percent * positive["score"]]
        if rows:
            anchor, place, positive, positive_score, picked, score = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(anchor, ids.type), pa.array(place, pa.int32()), pa.array(positive, ids.type),
                                   pa.array(positive_score, pa.int64()), ids.take(pa.array(picked)),
                                   pa.array(score, pa.int64())],
                                  ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score close below the positive.

    A component x counts as floor(scale * x), a row's score is its inner product with the anchor, and ties go to the
    smaller id.  An anchor's positives are its best other rows of the same label.  Negatives score at most
    as much as the positive and at least ``percent`` of that.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part.  Shorter vectors
    count as filled up with zeros.  Rows may repeat: each takes a place of its own, but none is compared with an
    anchor of the same id, and of anchors that share an id the one with the least label, then vector,
    counts.  Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL "
                      "AND forall(vector, x -> coalesce(abs(x) < double('infinity'), false))")
    kind = rows.schema["id"].dataType
    blocks = written(rows.select("id", "label", "vector").mapInArrow(lambda batches: _pack(batches, scale), T.StructType([
        T.StructField("ids", T.ArrayType(kind)), T.StructField("labels", T.ArrayType(rows.schema["label"].dataType)),
        T.StructField("planes", T.IntegerType()), T.StructField("bits", T.BinaryType())])), "vector-blocks")
    anchors = written(rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                      .select("id", "row.label", "row.vector"), "anchors")

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = with_every(blocks, anchors, ANCHORS).mapInArrow(lambda batches: _positives(batches, scale, positives), T.StructType(
        [T.StructField("anchor_id", kind), T.StructField("id", kind), T.StructField("score", T.LongType())]))
    found = (found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
             .groupBy(F.col("anchor_id").alias("id"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives")))
    asked = written(anchors.join(found, "id"), "anchors")

    close = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (with_every(blocks, asked, ANCHORS)
            .mapInArrow(lambda batches: _negatives(batches, scale, negatives, percent), T.StructType([
                T.StructField("anchor_id", kind), T.StructField("place", T.IntegerType()),
                T.StructField("positive_id", kind), T.StructField("positive_score", T.LongType()),
                T.StructField("negative_id", kind), T.StructField("negative_score", T.LongType())]))
            .withColumn("rank", F.row_number().over(close)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
