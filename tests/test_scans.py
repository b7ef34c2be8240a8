"""Chunked running scans against the same scans over whole keys."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from slotcast.operators import scans


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # A hot key with most rows, a few small keys, NULL values and NULL chunk inputs.
    for key, n in [("hot", 400), ("b", 30), ("c", 1)]:
        for i in range(n):
            pos = None if rng.random() < 0.03 else rng.randrange(0, 5000)
            val = None if rng.random() < 0.05 else rng.randrange(-50, 1000)
            rows.append((key, pos, i, val))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, pos int, tie int, v int")


def _order():
    return [F.col("pos").asc_nulls_first(), F.col("tie")]


def _chunk():
    return F.floor(F.col("pos") / 97)


def test_running_number_equals_row_number(spark):
    df = _frame(spark, _rows(1))
    got = {(r.k, r.tie): r.n for r in scans.running_number(df, ["k"], _chunk(), _order(), "n").collect()}
    w = Window.partitionBy("k").orderBy(*_order())
    want = {(r.k, r.tie): r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert got == want


def test_running_sum_and_max_before_equal_whole_key_windows(spark):
    df = _frame(spark, _rows(2))
    w = Window.partitionBy("k").orderBy(*_order())
    want = {
        (r.k, r.tie): (r.s, r.m)
        for r in df.withColumns({
            "s": F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)),
            "m": F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        }).collect()
    }
    summed = scans.running_sum(df, ["k"], _chunk(), _order(), F.col("v"), "s")
    both = scans.max_before(summed, ["k"], _chunk(), _order(), F.col("v"), "m")
    got = {(r.k, r.tie): (r.s, r.m) for r in both.collect()}
    assert got == want
    assert both.count() == df.count()
