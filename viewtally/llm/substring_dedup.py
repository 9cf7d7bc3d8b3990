"""Removal of long passages that occur more than once in a corpus.

Windows are grouped by their halves in one shuffle: every passage of ``window`` words contains passages of half that
length, so a passage can only repeat where one of half its length does.  Each document
names, for each of its windows, the half-length window inside it with the least hash
(neighbouring windows mostly share it).  Spark groups the windows by that half; halves that
occur once end there, and only where a half repeats are the windows of full length compared.
Windows longer than ``window`` need no further step: any longer repeated
passage is made of repeated windows of this length.

Windows that repeat inside one Arrow chunk are settled before the shuffle, and one of them
stands for all, so a passage shared by very many documents reaches the shuffle a few times
per task only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.words import chunks, split_words, whole_windows, window_hashes

WINDOW_WORDS = 35
CHUNK_BYTES = 8 << 20


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs, where ``breaks`` marks places that begin a new one."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.append(starts, len(breaks)))


def _repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and one place for each distinct value."""
    order = np.argsort(values)
    ranked = values[order]
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    repeated, chosen = np.zeros(len(values), bool), np.zeros(len(values), bool)
    repeated[order[same[1:] | same[:-1]]] = True
    chosen[order[~same[:-1]]] = True
    return repeated, chosen


def _list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one half in common; runs without hashes are settled already."""
    half = (window + 1) // 2
    for part in chunks(batches, "text", CHUNK_BYTES):
        words = split_words(part.column("text"))
        hashes = words.hashes()
        full = window_hashes(hashes, window)
        places = np.flatnonzero(whole_windows(words.first, window))
        if not len(places):
            continue
        halves = sliding(np.minimum, window_hashes(hashes, half), window - half + 1)[places]
        del hashes
        full = full[places]
        text = np.searchsorted(words.first, places, "right") - 1
        repeated, chosen = _repeats(full)

        def columns(picked: np.ndarray, by_half: bool):
            at, owner = places[picked], text[picked]
            breaks = np.ones(len(at), bool)
            breaks[1:] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
            if by_half:
                group = halves[picked]
                breaks[1:] |= group[1:] != group[:-1]
            starts, lengths = runs(breaks)
            owner = owner[starts]
            rows = pa.array(owner)
            return starts, lengths, [part.column("id").take(rows), part.column("text_hash").take(rows),
                                     pa.array((at[starts] - words.first[owner]).astype(np.int32)),
                                     pa.array(lengths.astype(np.int32))]

        picked = np.flatnonzero(chosen)
        starts, lengths, shared = columns(picked, True)
        yield pa.record_batch([pa.array(halves[picked][starts].view(np.int64)), *shared,
                               _list_column(full[picked], lengths)],
                              ["half", "id", "text_hash", "start", "length", "windows"])
        picked = np.flatnonzero(repeated)
        if len(picked):
            starts, lengths, shared = columns(picked, False)
            yield pa.record_batch([pa.array(full[picked][starts].view(np.int64)), *shared,
                                   pa.nulls(len(starts), pa.list_(pa.int64()))],
                                  ["half", "id", "text_hash", "start", "length", "windows"])


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Of complete groups of equal halves, the runs of windows that occur more than once."""
    rows = rows.combine_chunks()
    settled = rows.filter(pc.is_null(rows["windows"]))
    rows = rows.filter(pc.is_valid(rows["windows"]))
    half = rows["half"].to_numpy()
    same = np.zeros(len(half) + 1, bool)
    same[1:-1] = half[1:] == half[:-1]
    rows = rows.filter(pa.array(same[1:] | same[:-1])).combine_chunks()
    found = settled.select(["id", "text_hash", "start", "length"])
    if len(rows):
        lengths = rows["length"].to_numpy()
        owner = np.repeat(np.arange(len(rows)), lengths)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        picked = np.flatnonzero(_repeats(pc.list_flatten(rows["windows"]).to_numpy())[0])
        if len(picked):
            owner, place = owner[picked], place[picked]
            breaks = np.ones(len(owner), bool)
            breaks[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
            starts, lengths = runs(breaks)
            rows = rows.take(pa.array(owner[starts]))
            begin = rows["start"].to_numpy() + place[starts]
            found = pa.concat_tables([found, pa.table(
                [rows["id"], rows["text_hash"], pa.array(begin.astype(np.int32)),
                 pa.array(lengths.astype(np.int32))], found.column_names)])
    return found


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by half; a group may go on in the next batch."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        half = batch.column("half").to_numpy()
        last = int(np.searchsorted(half, half[-1]))
        table = pa.Table.from_batches([batch])
        if last or (waiting and waiting[-1]["half"][-1].as_py() != half[0]):
            yield from _compare(pa.concat_tables([*waiting, table.slice(0, last)])).to_batches()
            waiting = []
        waiting.append(table.slice(last))
    if waiting:
        yield from _compare(pa.concat_tables(waiting)).to_batches()


def _strip(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        kept, counts, removed = [], [], []
        for text, found in zip(part.column("text").cast(pa.binary()).to_pylist(),
                               part.column("found").to_pylist(), strict=True):
            words = (text or b"").split()
            counts.append(len(words))
            if found:
                edge = np.zeros(len(words) + 1, np.int32)
                for run in found:
                    edge[run["start"]] += 1
                    edge[run["start"] + run["length"] + window - 1] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch([part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept, pa.binary()).cast(pa.string())],
                              ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that lies in a passage of ``window`` words found more than once.

    Passages are compared on the input, all occurrences go, and both may lie in one document.
    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text``
    (the words left, joined by one blank).  Null, empty and blank texts have no words and
    an empty ``kept_text``.  Rows may repeat or lack an id: each is treated as a document of its
    own.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.hash(text_column).alias("text_hash"))
    kind = rows.schema["id"].dataType
    run = [T.StructField("id", kind), T.StructField("text_hash", T.IntegerType()),
           T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]
    windows = rows.mapInArrow(lambda batches: _windows(batches, window), T.StructType(
        [T.StructField("half", T.LongType()), *run, T.StructField("windows", T.ArrayType(T.LongType()))]))
    found = (windows.repartition("half").sortWithinPartitions("half")
             .mapInArrow(_repeated_runs, T.StructType(run))
             .groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "length")).alias("found")))
    found = found.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "found")
    return (rows.join(found, F.col("id").eqNullSafe(F.col("found_id"))
                      & (F.col("text_hash") == F.col("found_hash")), "left")
            .select("id", "text", "found")
            .mapInArrow(lambda batches: _strip(batches, window), T.StructType([
                T.StructField("id", kind), T.StructField("n_words", T.LongType()),
                T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]))
            .withColumnRenamed("id", id_column))
