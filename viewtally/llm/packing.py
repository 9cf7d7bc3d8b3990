"""Packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces are packed best-fit,
longest first, and then improved by local search: sequences with room take pieces from emptier ones, by moving
them or by exchanging one for one or two for one, as long as this raises the sum of squared fills.  A sequence
that runs empty is saved.

Pieces are dealt at random into groups of about 40,000, each packed by itself, so the work spreads
over the cluster at the cost of less than one sequence per group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.tables import written
from viewtally.llm.tokens import default_tokenizer, ids_crc32, text_encoder
from viewtally.llm.words import chunks

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 40_000


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half the capacity need a bin each, and the rest need what room is left."""
    ranked = np.sort(sizes)
    total = np.append(0, np.cumsum(ranked))
    best = -(-int(total[-1]) // capacity)
    half = int(np.searchsorted(ranked, capacity // 2, "right"))
    for small in np.unique(ranked[:half]):
        low = int(np.searchsorted(ranked, small))
        huge = int(np.searchsorted(ranked, capacity - small, "right"))
        middle = len(ranked) - half - (len(ranked) - huge)
        room = middle * capacity - int(total[huge] - total[half])
        short = int(total[half] - total[low]) - room
        best = max(best, len(ranked) - half + max(0, -(-short // capacity)))
    return max(best, len(ranked) - half)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(piece)
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def _offers(bins: list[list[int]], some: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """What the given bins can part with, one piece or two of each, by size: the sizes, the bins and the pieces."""
    found = [(b, taken) for b in some.tolist() for n in (1, 2) for taken in combinations(bins[b], n)]
    size = np.array([sum(int(sizes[i]) for i in taken) for _, taken in found], np.int64)
    order = np.argsort(size, kind="stable")
    return size[order], np.array([b for b, _ in found], np.int64)[order], [found[i][1] for i in order.tolist()]


def _best_gain(taker: int, bins: list[list[int]], sizes: np.ndarray, fill: np.ndarray, free: np.ndarray, room: int,
               offers: tuple[np.ndarray, np.ndarray, list[tuple]]) -> tuple[int, tuple, int] | None:
    """The exchange that fills a bin most: by how much, what it gives back (nothing, a piece or two), and the offer."""
    size, owner, taken = offers
    best = None
    for back in [(), *((i,) for i in bins[taker]), *combinations(bins[taker], 2)]:
        given = sum(int(sizes[i]) for i in back)
        low, high = np.searchsorted(size, [given + (best[0] if best else 0), given + room], "right").tolist()
        step = 64
        while high > low:
            part = slice(max(low, high - step), high)
            # Squared fill grows only if the taker ends up fuller than the giver was.
            good = np.flatnonzero(free[owner[part]] & (owner[part] != taker) & (fill[taker] + size[part] - given > fill[owner[part]]))
            good = [i for i in good.tolist() if len(back) < 2 or len(taken[part.start + i]) < 2]
            if good:
                offer = part.start + good[-1]
                best = int(size[offer]) - given, back, offer
                break
            high, step = part.start, step * 2
    return best


def improve(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty as many bins as the local search can, down to the lower bound.

    Bins with room take pieces from others, the fullest first: by a move, or by exchanging one piece for one, two for
    one or one for two.  Each change raises the sum of squared fills, so pieces leave the emptier
    bins until some hold none.  The search ends when no exchange between any two bins helps.
    """
    least = fewest_bins(sizes, capacity)
    bins = [list(b) for b in bins]
    fill = np.array([int(sizes[b].sum()) for b in bins])
    changed = True
    while changed and np.count_nonzero(fill) > least:
        changed = False
        some = np.flatnonzero((fill > 0) & (fill < capacity))
        offers, free = _offers(bins, some, sizes), np.ones(len(bins), bool)
        for taker in some[np.argsort(-fill[some], kind="stable")].tolist():
            # Offers of bins that have changed wait for the next pass.
            best = _best_gain(taker, bins, sizes, fill, free, capacity - int(fill[taker]), offers) if free[taker] else None
            if best:
                gain, back, offer = best
                giver, taken = int(offers[1][offer]), offers[2][offer]
                bins[taker] = [i for i in bins[taker] if i not in back] + list(taken)
                bins[giver] = [i for i in bins[giver] if i not in taken] + list(back)
                fill[taker] += gain
                fill[giver] -= gain
                free[[taker, giver]] = False
                changed = True
    return [b for b in bins if b]


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece."""
    full = sizes == capacity
    rest = np.flatnonzero(~full)
    bins = improve(best_fit(sizes[rest], capacity), sizes[rest], capacity) if len(rest) else []
    number, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    number[full] = len(bins) + np.arange(full.sum())
    for k, members in enumerate(bins):
        places = rest[members]
        number[places] = k
        offset[places] = np.cumsum(sizes[places]) - sizes[places]
    return number, offset


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(tokenizer)
    for part in chunks(batches, "text"):
        ids, first = encoder.encode(part.column("text"), end)
        pieces = -(-np.diff(first) // length)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        low = first[owner] + piece * length
        high = np.minimum(low + length, first[owner + 1])
        checks = [ids_crc32(ids[a:b]) for a, b in zip(low, high, strict=True)]
        yield pa.record_batch([part.column("id").take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                               pa.array(piece * length), pa.array(high - low), pa.array(checks, pa.int64())],
                              ["id", "piece", "start", "length", "ids_crc32"])


def pack_sequences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Lay out all documents, ``end_id`` after each, in few sequences of at most ``length`` tokens.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (the place in that sequence; there are no
    gaps).  Null and empty texts have the end id alone.  Rows may repeat or lack an id: each is packed.
    Other columns are not read.
    """
    path = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = [T.StructField("id", rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
              *(T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32"))]
    pieces = written(rows.mapInArrow(lambda batches: _cut(batches, path, length, end_id), T.StructType(fields)),
                     "pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def pack_group(frame: pd.DataFrame) -> pd.DataFrame:
        number, offset = pack(frame["length"].to_numpy(), length)
        return frame.assign(sequence_id=frame["packing_group"].astype("int64") * (1 << 32) + number,
                            offset=offset).drop(columns="packing_group")

    schema = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return (pieces.withColumn("packing_group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("packing_group").applyInPandas(pack_group, schema).withColumnRenamed("id", id_column))
