"""Hard negatives against a brute-force search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewtally.llm.hard_negatives import bit_planes, hard_negatives, integers, scores


def brute_force(rows, anchors, percent=80):
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, vector in (r for r in good if r[0] in anchors):
        ranked = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, label) for i, label, v in good if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == own][:5]:
            hard = [r for r in ranked if r[2] != own and percent * -minus <= 100 * -r[0] <= 100 * -minus][:5]
            out += [(anchor, positive, k + 1, i, -minus, -score) for k, (score, i, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 10**3, 10**7])
@pytest.mark.parametrize("size", [1, 8, 13])
def test_lookups_equal_inner_products(spread, size):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-spread, spread + 1, (7, size)), rng.integers(-spread, spread + 1, (50, size))
    as_ints = lambda x: integers(pa.array(x.tolist(), pa.list_(pa.float64())), 1)
    assert (scores(as_ints(anchors), bit_planes(as_ints(rows))) == rows @ anchors.T).all()


def test_equals_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 4)), np.round(rng.normal(0.1, 0.2, 12), 2).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(0, 60, 3)]  # equal scores
    rows += [(2000, 1, None), (2001, None, [0.5] * 12), (None, 1, [0.5] * 12), (2010, 1, [0.5, None] * 6),
             (2020, 1, [math.nan] * 12), (2030, 1, [math.inf] * 12), (2040, 2, [0.5] * 5), (2050, 9, [9.0] * 12)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, place int")
    got = hard_negatives(table.repartition(7), F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert len(expected) > 500
    assert sorted(map(tuple, got.collect())) == expected


def test_tables_without_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, 1, [0.5]), (2, 1, [0.5]), (3, 2, [0.5])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 3).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 1).count() == 1
