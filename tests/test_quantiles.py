"""Exact quantiles against a brute-force computation."""

from __future__ import annotations

import random

import numpy as np

from segmint.operators.numbering import number_within_groups, with_global_position
from segmint.operators.quantiles import exact_quantiles


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, a double, b long")


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # a third of the rows share one hot value, the rest are spread out
        a = 5.0 if i % 3 == 0 else round(rng.uniform(-100, 100), 2)
        rows.append((f"c{i:05d}", a, rng.randint(1, 40)))
    return rows


def test_exact_quantiles_match_numpy(spark):
    rows = _rows()
    got = exact_quantiles(_frame(spark, rows), ["a", "b"], "k")
    for j, m in enumerate(["a", "b"], start=1):
        vals = np.array([r[j] for r in rows], dtype=float)
        want = np.quantile(vals, [0.25, 0.5, 0.75], method="linear")
        assert np.allclose(got[m], want, rtol=0, atol=1e-9), (m, got[m], want)


def test_single_value_and_nulls(spark):
    rows = [("x", 3.0, 1), ("y", None, 1), ("z", 3.0, None)]
    got = exact_quantiles(_frame(spark, rows), ["a", "b"], "k")
    assert got["a"] == [3.0, 3.0, 3.0]
    assert got["b"] == [1.0, 1.0, 1.0]
    assert exact_quantiles(_frame(spark, []), ["a"], "k") == {"a": [None, None, None]}


def test_global_position_is_dense_and_ordered(spark):
    rows = _rows()
    df = _frame(spark, rows)
    got = with_global_position(df, ["a", "k"], "pos", num_partitions=7).select("k", "pos").collect()
    order = [r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))]
    assert sorted(r["pos"] for r in got) == list(range(len(rows)))
    assert [r["k"] for r in sorted(got, key=lambda r: r["pos"])] == order


def test_number_within_groups_restarts(spark):
    rows = [(g, f"k{i:03d}", i % 5) for g in ("b", "a", "c") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    numbered, sizes = number_within_groups(df, "g", ["v", "k"], num_partitions=4)
    got = numbered.collect()
    assert sizes == {"a": 50, "b": 50, "c": 50}
    for g in ("a", "b", "c"):
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["sno"])
        assert [r["sno"] for r in mine] == list(range(50))
        assert [(r["v"], r["k"]) for r in mine] == sorted((r["v"], r["k"]) for r in mine)
