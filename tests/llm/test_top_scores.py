"""Inner-product search against brute force; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import top_scores


@pytest.mark.parametrize("shard, block", [(16_384, 4096), (90, 7)])
def test_equals_all_scores(spark, monkeypatch, shard, block):
    monkeypatch.setattr(top_scores, "SHARD_ROWS", shard)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] * (i % 3) + rng.normal(size=12) * 0.2).tolist()) for i in range(600)]
    rows += [(600 + i, rows[10][1]) for i in range(60)] + [(700 + i, [0.0] * 12) for i in range(30)]
    rows += [(800, None), (801, [1.0, None] * 6), (802, [math.nan] * 12), (810, [math.inf] * 12), (820, []),
             (830, [5.0, 1.0]), (831, [-2.0, 1.0]), (840, [-7.5] * 12), (850, [1e18] * 12), (851, [-1e18] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    whole = {i: [math.floor(1024 * c) for c in v] for i, v in rows
             if v and all(c is not None and math.isfinite(c) for c in v)}
    whole = {i: [max(-2**63, min(2**63 - 1, c)) for c in v] for i, v in whole.items()}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))), i)
                        for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    found = top_scores.highest_scores(table.repartition(2), F.col("vec_id") % 10 == 0, 5, block_queries=block)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert top_scores.highest_scores(table.limit(0), F.lit(True)).count() == 0
