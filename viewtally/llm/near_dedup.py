"""Near-duplicate documents by circulant MinHash.

A document is its set of distinct shingles of five lower-cased words.  Two permutations give all
coordinates of its signature: one scatters the shingles, the other ranks them, circularly
shifted by k places for coordinate k.  Runs of coordinates form bands; documents that agree in a band are
candidates, and their similarity is confirmed on the full sets.

Documents with equal sets count once.  Each remaining document is first compared with the middle of every band it
shares: the document with the most company in its bands.  In a group of edited copies that is the least
edited one, and the same in most bands, so most copies are linked by then.  After that, only candidates in
different components are compared, and of these only the pairs that can be similar enough: because of what both
share with the middle, or because they share one of their rarest shingles that it lacks (prefix filtering).
So a large group of copies isn't expanded into its pairs, and no link between components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.components import connected_components, with_more_links
from viewtally.llm.tables import written
from viewtally.llm.words import CHUNK_BYTES, chunks, mix, split_words, whole_windows, window_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: At a similarity of 0.75, a pair shares none of 32 bands of 4 once in 190,000 times.
BANDS, BAND_ROWS = 32, 4
BLOCK = 1 << 15


def shingle_sets(texts: pa.Array, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts one after the other, and the size of each set.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts()
    sizes = np.where(counts >= words_each, counts - words_each + 1, np.minimum(counts, 1))
    first = np.append(0, np.cumsum(sizes))
    values = np.empty(first[-1], np.uint64)
    long = np.repeat(counts >= words_each, sizes)
    values[long] = window_hashes(hashes, words_each)[whole_windows(words.first, words_each)]
    for i in np.flatnonzero((counts > 0) & (counts < words_each)):
        values[first[i]] = window_hashes(hashes[words.first[i]:words.first[i + 1]], int(counts[i]))[0]
    for low, high in zip(first[:-1], first[1:], strict=True):
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][sizes > 0]] = True
    total = np.append(0, np.cumsum(new))
    return values[new], total[first[1:]] - total[first[:-1]]


def _rank(values: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers, applied in place."""
    values ^= values >> np.uint32(16)
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> np.uint32(13)
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> np.uint32(16)
    return values


def signatures(shingles: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of minima per set that isn't empty."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.full((len(starts), coordinates), 0xFFFFFFFF, np.uint32)
    for low in range(0, len(scattered), BLOCK):
        part = scattered[low:low + BLOCK]
        head = np.searchsorted(starts, low, "right") - 1
        tail = np.searchsorted(starts, low + len(part))
        cuts = np.maximum(starts[head:tail] - low, 0)
        for k in range(coordinates):
            least = np.minimum.reduceat(_rank(part + np.uint32(k)), cuts)
            np.minimum(out[head:tail, k], least, out=out[head:tail, k])
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        shingles, sizes = shingle_sets(part.column("text"))
        full = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[full]
        keys = np.zeros((2, len(sizes)), np.uint64)
        if len(starts):
            for k in range(2):
                keys[k, full] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), starts)
        rows = signatures(shingles, sizes, BANDS * BAND_ROWS).astype(np.uint64)
        bands = np.zeros((len(rows), BANDS), np.uint64)
        for j in range(BAND_ROWS):
            bands = mix(bands + rows[:, j::BAND_ROWS] + np.uint64(j + 1))
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        offsets = np.append(0, np.cumsum(np.where(full, BANDS, 0))).astype(np.int32)
        yield pa.record_batch([part.column("id"), pa.array(sizes.astype(np.int64)),
                               *(pa.array(k.view(np.int64)) for k in keys),
                               pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))],
                              ["id", "n_shingles", "set_key", "set_check", "bands"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each pair has in common, those of b that a lacks, and a key of each set."""
    for part in chunks(batches, "text_b", CHUNK_BYTES // 2):
        a, size_a = shingle_sets(part.column("text_a"))
        b, size_b = shingle_sets(part.column("text_b"))
        at_a, at_b = np.append(0, np.cumsum(size_a)), np.append(0, np.cumsum(size_b))
        own = [np.setdiff1d(b[at_b[i]:at_b[i + 1]], a[at_a[i]:at_a[i + 1]], True) for i in range(len(size_a))]
        extra = np.array([len(x) for x in own], np.int64)
        keys = [pa.array([mix(values[low:high]).sum() for low, high in pairwise(at)], pa.uint64()).view(pa.int64())
                for values, at in ((a, at_a), (b, at_b))]
        offsets = np.append(0, np.cumsum(extra)).astype(np.int32)
        yield pa.record_batch([part.column("a"), part.column("b"), pa.array(size_a), pa.array(size_b),
                               pa.array(size_b - extra), *keys, pa.ListArray.from_arrays(
                                   pa.array(offsets), pa.array(np.concatenate([a[:0], *own]).view(np.int64)))],
                              ["a", "b", "n_a", "n_b", "common", "set_a", "set_b", "own"])


def _compared(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare the full shingle sets of pairs."""
    texts = rows.where("id IS NOT NULL").select("id", "text")
    kind = rows.schema["id"].dataType
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_compare, T.StructType([
                T.StructField("a", kind), T.StructField("b", kind),
                *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "common", "set_a", "set_b")),
                T.StructField("own", T.ArrayType(T.LongType()))])))


def _alike(percent: int, common: str, n_a: str, n_b: str) -> str:
    return f"100 * ({common}) >= {percent} * ({n_a} + {n_b} - ({common}))"


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have ``percent`` or more of their union in common.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links, its own included) and ``kept`` (it is that smallest one).  Null, empty and blank
    texts have no shingles and no links.  Rows without an id are never linked: their component is
    null and they are kept.  Rows that share an id count as one document, linked by any of their
    texts.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType
    sketches = written(rows.mapInArrow(_sketches, T.StructType([
        T.StructField("id", kind), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.LongType()), T.StructField("set_check", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])), "near-sketches")
    named = sketches.where("id IS NOT NULL AND n_shingles > 0")
    first = named.groupBy("set_key", "set_check").agg(F.min("id").alias("first"))
    equal = (named.select("id", "set_key", "set_check").join(first, ["set_key", "set_check"])
             .where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")))
    members = written(
        named.join(first, ["set_key", "set_check"]).where("id = first").dropDuplicates(["id", "set_key"])
        .select("id", "n_shingles", F.explode("bands").alias("band")), "near-bands")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(members.join(shared, "band"), "near-shared")
    known = shared.groupBy("id").agg(F.sum("n").alias("company"))
    middle = (shared.join(known, "id").groupBy("band").agg(F.max(F.struct("company", "id")).alias("most"))
              .select("band", F.col("most.id").alias("middle")))
    placed = written(shared.select("band", "id").join(middle, "band"), "near-middles")
    heads = placed.select(F.col("middle").alias("a"), F.col("id").alias("b")).where("a <> b").distinct()
    compared = written(_compared(heads, rows), "near-compared")
    alike = _alike(percent, "common", "n_a", "n_b")
    links = written(compared.where(alike).select("a", "b").union(equal), "near-links")
    groups = written(connected_components(links), "near-groups")

    # Of documents in one band, what each has in common with its middle limits what two of them can share.
    against = (compared.selectExpr("a as middle", "b as id", "set_a as middle_set", "n_b as n", "common")
               .union(compared.selectExpr("a", "a", "set_a", "n_a", "n_a").distinct()))
    placed = (placed.join(groups.toDF("id", "component"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    several = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = written(placed.join(several.where("low <> high").select("band"), "band")
                     .join(against, ["middle", "id"]), "near-mixed")
    first, second = (placed.toDF(*(f"{c}_{side}" for c in placed.columns)) for side in "ab")
    apart = "component_a < component_b"
    # Two documents that share nothing else have at most this much in common.
    by_band = first.join(second, F.expr(f"band_a = band_b AND middle_set_a = middle_set_b AND {apart} "
                                        f"AND {_alike(percent, 'least(common_a, common_b)', 'n_a', 'n_b')}"))
    # Others must share shingles that the middle lacks.  With these in order of rarity and the middle's last, from
    # the first shared one on both documents have at least as many shingles left as a link takes.
    own = (compared.selectExpr("a as middle", "b as id", "set_b", "n_b as n", "set_a as middle_set", "common",
                               "explode(own) as shingle")
           .join(placed.select("middle", "id", "component").distinct(), ["middle", "id"]))
    rarity = own.groupBy("middle_set", "shingle").agg(F.count("*").alias("times"))
    own = written(own.join(rarity, ["middle_set", "shingle"])
                  .groupBy("id", "set_b", "n", "middle_set", "common", "component")
                  .agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("own"))
                  .select("id", "n", "middle_set", "common", "component",
                          F.posexplode("own.shingle").alias("place", "shingle"), F.col("own.times").alias("times"))
                  .where(f"times[place] > 1 AND 100 * (n - place) >= {percent} * n").drop("times"), "near-own")
    first, second = (own.toDF(*(f"{c}_{side}" for c in own.columns)) for side in "ab")
    by_own = first.join(second, F.expr(
        f"shingle_a = shingle_b AND middle_set_a = middle_set_b AND {apart} "
        f"AND {_alike(percent, 'least(n_a - place_a, n_b - place_b)', 'n_a', 'n_b')} "
        f"AND {_alike(percent, 'least(common_a, common_b) + least(n_a - common_a, n_b - common_b)', 'n_a', 'n_b')}"))
    rest = (by_band.select("id_a", "id_b").distinct().union(by_own.select("id_a", "id_b").distinct()).distinct()
            .toDF("a", "b"))
    more = written(_compared(rest, rows).where(alike).select("a", "b"), "near-links")
    if not more.isEmpty():
        groups = with_more_links(groups, more)
    return (sketches.select("id", "n_shingles").join(groups.toDF("id", "component_id"), "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))
