"""Exact quantiles and global row numbers against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vitrine.functions import stats


def test_exact_quantiles(spark):
    rng = random.Random(7)
    values = [rng.choice([0.0, 1.5, 2.25]) if rng.random() < 0.3 else rng.uniform(-50, 500) for _ in range(3001)]
    values += [None] * 17
    df = spark.createDataFrame([(v,) for v in values], "v double").withColumnRenamed("v", "x")
    got = stats.exact_quantiles(df, "x", [0.5, 0.25, 0.9])
    clean = np.array([v for v in values if v is not None])
    want = [float(np.quantile(clean, q)) for q in (0.5, 0.25, 0.9)]
    assert got == pytest.approx(want, rel=1e-12)


def test_exact_median_even_count_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert stats.exact_quantiles(df, "x", [0.5]) == [3.0]
    empty = spark.createDataFrame([(None,)], "x double")
    assert stats.exact_quantiles(empty, "x", [0.5]) == [None]


def test_global_row_number(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(13)
    got = {r["id"]: r["n"] for r in stats.global_row_number(df, "id", "n").collect()}
    assert got == {v: k + 1 for k, v in enumerate(sorted(ids))}
