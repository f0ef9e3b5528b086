"""Hard negatives against a full scan of all rows; the vectors are made up for the test."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartonwise.llm import hard_negatives as module
from cartonwise.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows: list[tuple]) -> Counter:
    rows = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in rows]
    out = Counter()
    for a, anchor in enumerate(rows):
        if anchor[0] % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(whole[a], v)), r[0], r[2]) for i, (r, v) in enumerate(zip(rows, whole)) if i != a)
        for score, positive, _ in [s for s in scored if s[2] == anchor[2]][:5]:
            fits = [s for s in scored if s[2] != anchor[2] and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out.update((anchor[0], positive, k + 1, s[1], -score, -s[0]) for k, s in enumerate(fits[:3]))
    return out


@pytest.mark.parametrize("scale", [1, 1e6])
def test_results_equal_a_full_scan(spark, monkeypatch, scale):
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    rows = [(i, [float(x * scale) for x in centres[i % 4] + rng.normal(size=8) * 0.7], int(rng.integers(3)), "r") for i in range(300)]
    rows += [(1000 + i, rows[0][1], i % 3, "r") for i in range(60)]  # ties, many of them
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert Counter(tuple(r) for r in got.collect()) == expected(rows) != Counter()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0], 0, "r"), (1, [1.0, 1.0], 0, "r"), (2, [1.0], 1, "r"), (2, [1.0], 1, "r"), (3, [nan, 9.0], 1, "r"),
            (4, [inf, 9.0], 1, "r"), (5, None, 1, "r"), (6, [None, 9.0], 1, "r"), (7, [9.0, 9.0], None, "r"), (8, [], 1, "r"), (None, [1.0, 1.0], 0, "r")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(df, F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 1, 2, 131072, 65536), (0, 1, 2, 2, 131072, 65536)]
    assert hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(df, F.lit(False)).count() == 0
