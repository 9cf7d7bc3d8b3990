"""Removal of every byte passage that a corpus already holds earlier on.

Positions are ranked by the text that follows them, and ranks for twice the length come from sorting pairs: the rank
at a position and the rank half a window further on.  Positions whose rank is unique leave; the doubling ends when
ranks cover a whole window.

- First ranks cover half a window.  They are hashes, so equal text has equal ranks in every task.
- Not every position needs one.  A window is looked up under the least rank inside it, which equal windows share, and
  neighbouring windows mostly have the same one.  Such neighbours form an extent, one row for about thirty positions.
- Spark sorts the extents by rank.  A unique rank ends the search for all windows of its extent.  An extent that is
  equal to an earlier one is settled as a whole.
- Only where the same rank has different surroundings are the positions ranked one by one by their pairs.

An extent or a window never waits for others in memory: Spark sorts them, and sorting spills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.substring_dedup import runs, sliding
from viewtally.llm.tables import written
from viewtally.llm.words import BYTE_VALUES, chunks, mix, string_parts, window_hashes

WINDOW_BYTES = 100
BLOCK_BYTES = 1 << 19


def _pairs(ranks: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
    """Rank of each place for a whole window: that of its first half with that of its last half."""
    return mix(ranks[places] + mix(ranks[places + step]))


def _blocks(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ranks for half a window, and the places where a whole window starts, for blocks of bounded size.

    Texts may be cut between blocks: windows at the cut only form smaller extents.
    """
    half = (window + 1) // 2
    last = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    for low in range(0, len(data), BLOCK_BYTES):
        size = min(BLOCK_BYTES, len(data) - low)
        edge = np.zeros(size + 1, np.int32)
        np.add.at(edge, np.clip(offsets[:-1] - low, 0, size), 1)
        np.add.at(edge, np.clip(last - low, 0, size), -1)
        places = np.flatnonzero(np.cumsum(edge[:-1]))
        if len(places):
            yield low, window_hashes(BYTE_VALUES[data[low:low + size + window - 1]], half), places


def _extents(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows with the same least rank.

    Of equal extents in a chunk only the first is compared with other chunks.  Later ones are settled: ``around`` is
    null, and the rank is one of their own, so that copies of a very common passage don't meet in one task.
    """
    half = (window + 1) // 2
    step = window - half
    for part in chunks(batches, "text"):
        data, offsets = string_parts(part.column("text"))
        order = pc.rank(part.column("id"), "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
        found = []
        for low, ranks, places in _blocks(data, offsets, window):
            # The place in the low bits tells where the least rank is, the first one if it repeats.
            bits = np.uint64((1 << len(ranks).bit_length()) - 1)
            least = sliding(np.minimum, ranks & ~bits | np.arange(len(ranks), dtype=np.uint64), step + 1)[places] & bits
            text = np.searchsorted(offsets, places + low, "right") - 1
            breaks = np.ones(len(places), bool)
            breaks[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
            first, length = runs(breaks)
            around = mix(_pairs(ranks, places[first], step) + mix(_pairs(ranks, places[first + length - 1], step)
                                                                  + length.astype(np.uint64)))
            text = text[first]
            found.append((ranks[least[first].astype(np.int64)], around, text, places[first] + low - offsets[text], length))
        if not found:
            continue
        rank, around, text, start, length = map(np.concatenate, zip(*found, strict=True))
        place = np.lexsort((start, order[text], around, rank))
        rank, around, text, start, length = (x[place] for x in (rank, around, text, start, length))
        same = np.zeros(len(rank), bool)
        same[1:] = (rank[1:] == rank[:-1]) & (around[1:] == around[:-1])
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(rank))))
        settled = (order[text] > order[text[head]]) | (start > start[head])
        rank[settled] = mix(rank[settled] + np.flatnonzero(settled).astype(np.uint64))
        rows = pa.array(text)
        yield pa.record_batch([pa.array(rank.view(np.int64)), pa.array(around.view(np.int64), mask=settled),
                               part.column("id").take(rows), part.column("text_hash").take(rows),
                               pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))],
                              ["rank", "around", "id", "text_hash", "start", "length"])


def _marked(found: list[dict], size: int, reach: int) -> np.ndarray:
    """Marks the ``reach`` bytes from each start in the given runs of starts."""
    edge = np.zeros(size + 1, np.int32)
    start = np.fromiter((run["start"] for run in found), np.int64, len(found))
    length = np.fromiter((run["length"] for run in found), np.int64, len(found))
    np.add.at(edge, start, 1)
    np.add.at(edge, start + length + reach - 1, -1)
    return np.cumsum(edge[:-1]) > 0


def _positions(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row per window of the given extents, with the pair of its halves' ranks."""
    step = window // 2
    for part in chunks(batches, "text"):
        data, offsets = string_parts(part.column("text"))
        open_places = np.concatenate([np.zeros(0, bool), *(
            _marked(found, size, 1) for found, size in
            zip(part.column("found").to_pylist(), np.diff(offsets).tolist(), strict=True))])
        for low, ranks, places in _blocks(data, offsets, window):
            places = places[open_places[places + low]]
            text = np.searchsorted(offsets, places + low, "right") - 1
            rows = pa.array(text)
            yield pa.record_batch([pa.array(_pairs(ranks, places, step).view(np.int64)), part.column("id").take(rows),
                                   part.column("text_hash").take(rows),
                                   pa.array((places + low - offsets[text]).astype(np.int32))],
                                  ["pair", "id", "text_hash", "start"])


def _strip(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        data, offsets = string_parts(part.column("text"))
        kept, removed, spans = [], [], []
        for i, found in enumerate(part.column("found").to_pylist()):
            text = data[offsets[i]:offsets[i + 1]]
            gone = _marked(found or [], len(text), window)
            kept.append(text[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
        yield pa.record_batch([part.column("id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                               pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                              ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_earlier_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            window: int = WINDOW_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of ``window`` bytes which also starts earlier in the corpus.

    Earlier means under a smaller id, or further ahead in the same document; strings are compared on the input.  The
    first occurrence stays.  Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept`` (the bytes left, which may cut a character in two).  Null texts are empty, and texts
    shorter than ``window`` stay whole.  A missing id is smaller than any other.  Rows that share an id are one
    document: of equal strings at the same place in both, neither is earlier.  Other columns are not read.
    """
    if window < 2:
        raise ValueError("a window has two bytes or more")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.hash(text_column).alias("text_hash"))
    owner = [T.StructField("id", rows.schema["id"].dataType), T.StructField("text_hash", T.IntegerType())]
    start, length = T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())

    def with_runs(found: DataFrame, how: str) -> DataFrame:
        """Documents with the runs of places found in them."""
        found = found.groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "length")).alias("found"))
        found = found.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "found")
        return rows.join(found, F.col("id").eqNullSafe(F.col("found_id"))
                         & (F.col("text_hash") == F.col("found_hash")), how).select("id", "text", "text_hash", "found")

    extents = rows.mapInArrow(lambda batches: _extents(batches, window), T.StructType(
        [T.StructField("rank", T.LongType()), T.StructField("around", T.LongType()), *owner, start, length]))
    same_rank = Window.partitionBy("rank")
    ranked = written(extents.withColumn("place", F.rank().over(Window.partitionBy("rank", "around").orderBy("id", "start")))
                     .withColumn("mixed", F.min("around").over(same_rank) != F.max("around").over(same_rank))
                     .withColumn("repeated", F.expr("place > 1 OR around IS NULL")).where("repeated OR mixed")
                     .select("id", "text_hash", "start", "length", "repeated"), "ranked-extents")
    positions = with_runs(ranked.where("NOT repeated"), "inner").mapInArrow(
        lambda batches: _positions(batches, window), T.StructType([T.StructField("pair", T.LongType()), *owner, start]))
    again = (positions.withColumn("place", F.rank().over(Window.partitionBy("pair").orderBy("id", "start")))
             .where("place > 1").select("id", "text_hash", "start", F.lit(1).alias("length")))
    found = ranked.where("repeated").drop("repeated").union(again)
    return with_runs(found, "left").mapInArrow(lambda batches: _strip(batches, window), T.StructType([
        owner[0], *(T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")),
        T.StructField("kept", T.BinaryType())])).withColumnRenamed("id", id_column)
