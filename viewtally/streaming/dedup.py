"""Streaming de-duplication with state kept in the checkpoint.

Exact: the first row of a key in stream order (earliest micro-batch, then
least order value within it) passes, and nothing expires.

Bloom: per filter shard, a packed bitset and a flag for the null key; each
micro-batch is first reduced to one row per key, bit positions are computed in
the JVM, and the test-and-set runs on numpy arrays, one call per shard and
micro-batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from viewtally.functions.bloom import bit_positions, bloom_size, shard_of

# The group-state functions below are shipped to Python workers by value, so
# workers need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that a task takes in before it reduces them.
HELD_ROWS = 300_000


def _least_rows(table: pa.Table, keys: list[str], order: list[str]) -> pa.Table:
    by_order = pc.sort_indices(table, [(c, "ascending") for c in order]).to_numpy()
    rank = np.empty(len(by_order), np.int64)
    rank[by_order] = np.arange(len(by_order))
    least = (table.select(keys).append_column("_rank", pa.array(rank))
             .group_by(keys, use_threads=False).aggregate([("_rank", "min")]))
    return table.take(pa.array(by_order[least.column("_rank_min").to_numpy()]))


def reduced_rows(batches: Iterator[pa.RecordBatch], keys: list[str], order: list[str]) -> Iterator[pa.RecordBatch]:
    """The row least in ``order`` for every key, reduced whenever many rows have come."""
    held, waiting = [], []

    def reduced() -> list[pa.Table]:
        return [_least_rows(pa.concat_tables([*held, pa.Table.from_batches(waiting)]), keys, order)]

    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) >= max(HELD_ROWS, *map(len, held), 1):
            held, waiting = reduced(), []
    for table in reduced() if waiting else held:
        yield from table.to_batches(max_chunksize=10_000)


def least_per_key(stream: DataFrame, keys: list[str], order: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Within each micro-batch, the row least in ``order`` for every key (nulls equal).

    Each input partition first keeps its least row per key, so a hot key sends
    at most one row per input partition through the shuffle; after the shuffle
    by key, each partition keeps the least of those.  Rows are reduced as they
    come, so a partition holds little more than one row per key.
    """
    keys, order_cols = list(keys), list(order)
    n = partitions or int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def reduce(batches):
        return reduced_rows(batches, keys, order_cols)

    local = stream.mapInArrow(reduce, stream.schema)
    return local.repartition(n, *keys).mapInArrow(reduce, stream.schema)


def exact_dedup_stream(stream: DataFrame, keys: list[str], order: list[str],
                       columns: list[str], partitions: int | None = None) -> DataFrame:
    """Each distinct ``keys`` value once, the first time it appears; nulls are one key.

    Within a micro-batch the row least in ``order`` is the one that passes
    (``least_per_key``); the built-in streaming de-duplication then passes a
    key only in the first micro-batch holding it, with the seen keys in the
    state store of the checkpoint.
    """
    keys, order_cols, columns = list(keys), list(order), list(columns)
    staged = stream.select(*dict.fromkeys(keys + order_cols + columns))
    reduced = least_per_key(staged, keys, order_cols, partitions)
    return reduced.dropDuplicates(keys).select(*columns)


def bloom_keep_batch(bits: np.ndarray, rows_bits: np.ndarray) -> np.ndarray:
    """Rows kept by a filter holding ``bits`` when ``rows_bits`` arrive in order.

    A row is kept when it is the first to touch a bit that is still unset;
    afterwards every touched bit is set (``bits`` is updated in place).
    """
    n_rows, k = rows_bits.shape
    keep = np.zeros(n_rows, dtype=bool)
    if n_rows == 0:
        return keep
    flat = rows_bits.reshape(-1)
    row_of = np.repeat(np.arange(n_rows), k)
    fresh = ~bits[flat]
    if fresh.any():
        _, first = np.unique(flat[fresh], return_index=True)
        keep[row_of[fresh][first]] = True
    bits[flat] = True
    return keep


def first_touches(frames: Iterator[pd.DataFrame], order: list[str], n_bits: int) -> pd.DataFrame | None:
    """The rows that are the first in ``order`` to touch a bit of a filter, and those with a null key.

    They set the same bits as all rows, and a filter keeps none of the others whatever it holds.  At most one row per
    bit is held at a time, besides those that came last.
    """
    def reduced(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True).sort_values(order, kind="stable")
        touched = np.stack([rows[c] for c in rows.columns if c.startswith("_bit")], axis=1)
        keep = rows["_null"].to_numpy(dtype=bool).copy()
        keep[~keep] = bloom_keep_batch(np.zeros(n_bits, dtype=bool), touched[~keep])
        return rows[keep]

    held, waiting = [], 0
    for frame in frames:
        held.append(frame)
        waiting += len(frame)
        if waiting >= HELD_ROWS:
            held, waiting = [reduced(held)], 0
    return reduced(held) if held else None


def bloom_dedup_stream(stream: DataFrame, expected_items: int, fpp: float = 0.01,
                       shards: int = 1, key: str = "user_id", order: list[str] = ("seq",),
                       columns: list[str] = ("seq", "ts", "platform", "user_id"),
                       partitions: int | None = None) -> DataFrame:
    """Rows a Bloom filter per shard keeps, with its bits in checkpointed state.

    Each micro-batch's rows are taken in ``order``; of the null keys only the
    first row passes.  Memory per shard is fixed by ``expected_items``, however
    many keys a micro-batch has: tasks pass on only rows that touch a bit first.
    """
    n_bits, n_hashes = bloom_size(expected_items, fpp)
    columns = list(columns)
    order_cols = list(order)
    out_schema = stream.select(*columns).schema
    # Only a key's first row in a micro-batch can be kept, so each shard
    # receives at most one row per key and micro-batch.
    firsts = least_per_key(stream.select(*dict.fromkeys(columns + order_cols + [key])),
                           [key], order_cols, partitions)
    shard = shard_of(key, shards) if shards > 1 else F.lit(0)
    bit_columns = [f"_bit{i}" for i in range(n_hashes)]
    prepared = (firsts.select(*dict.fromkeys(columns + order_cols), F.coalesce(shard, F.lit(0)).alias("_shard"), F.col(key).isNull().alias("_null"), bit_positions(key, n_bits, n_hashes).alias("_positions"))
                .withColumns({c: F.coalesce(F.col("_positions")[i], F.lit(0)) for i, c in enumerate(bit_columns)})
                .drop("_positions"))

    def moved(pdf, filters):
        """Bits of each row's filter, placed ``filters`` filters further on for each shard before it."""
        places = pdf[bit_columns].add(filters * n_bits * pdf["_shard"].astype("int64"), axis=0)
        return pdf.assign(**{c: places[c] for c in bit_columns})

    def thin(batches):
        # A task has rows of all shards, so their filters lie side by side here.
        kept = first_touches((moved(pdf, 1) for pdf in batches if len(pdf)), order_cols, shards * n_bits)
        if kept is not None:
            yield moved(kept, -1)

    def keep_new(shard_key, batches, state):
        if state.exists:
            packed, null_seen = state.get
            bits = np.unpackbits(np.frombuffer(packed, dtype=np.uint8))[:n_bits].astype(bool)
        else:
            bits, null_seen = np.zeros(n_bits, dtype=bool), False
        pdf = first_touches(batches, order_cols, n_bits).reset_index(drop=True)
        nulls = pdf["_null"].to_numpy(dtype=bool)
        keep = np.zeros(len(pdf), dtype=bool)
        keyed = np.flatnonzero(~nulls)
        if len(keyed):
            keep[keyed] = bloom_keep_batch(bits, pdf[bit_columns].to_numpy()[keyed])
        if nulls.any() and not null_seen:
            keep[np.flatnonzero(nulls)[0]] = True
            null_seen = True
        state.update((np.packbits(bits).tobytes(), bool(null_seen)))
        yield pdf.loc[keep, columns]

    return (prepared.mapInPandas(thin, prepared.schema).groupBy("_shard")
            .applyInPandasWithState(keep_new, out_schema, "bits binary, null_seen boolean",
                                    "append", GroupStateTimeout.NoTimeout))
