"""Bloom filter sizing and bit positions as column expressions.

Sizing follows the standard optimum: m0 = floor(-n ln p / (ln 2)^2) bits and
k = max(1, round(m0 / n * ln 2)) hashes, with m0 rounded up to a multiple of 64.
Bit i of a key u is the first 15 hex digits of md5 of the UTF-8 text
'i:u', read as a base-16 number, modulo m.  Computing positions in the JVM
keeps Python out of the hot path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def bloom_size(expected_items: int, fpp: float = 0.01) -> tuple[int, int]:
    """(bits, hashes) for ``expected_items`` at false-positive rate ``fpp``."""
    if expected_items < 1:
        raise ValueError("expected_items must be at least 1")
    ln2 = math.log(2.0)
    m0 = math.floor(-expected_items * math.log(fpp) / (ln2 * ln2))
    k = max(1, math.floor(m0 / expected_items * ln2 + 0.5))
    m = -(-m0 // 64) * 64
    return m, k


def bit_position(key: Column, index: int | Column, bits: int) -> Column:
    """Bit ``index`` of ``key`` in a filter of ``bits`` bits."""
    index = F.lit(index) if isinstance(index, int) else index
    digest = F.md5(F.concat(index.cast("string"), F.lit(":"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), F.lit(bits))


def bit_positions(key: Column | str, bits: int, hashes: int) -> Column:
    """Array of the ``hashes`` bit positions of ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                       lambda i: bit_position(key, i, bits))


def shard_of(key: Column | str, shards: int) -> Column:
    """Filter a key belongs to; derived from its text, so repeats meet the same filter.

    Uses a hash independent of the bit positions (xxhash64 against md5) so a
    shard's users still spread over all of its bits.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")
