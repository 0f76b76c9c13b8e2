"""Chunked running totals equal a plain per-key window, hot key included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakecensus.operators.scans import chunk_of, previous_by_key, running_by_key, seq_boundaries


def test_chunked_running_totals_match_window(spark):
    rng = random.Random(7)
    rows = []
    for seq in rng.sample(range(1, 100_000), 3_000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(30)}"
        label = rng.choice([None, None, "a", "b", ""])
        rows.append((key, seq, rng.randrange(-5, 9), label))
    rows.append(("solo", 5, None, None))  # a key whose only row has no values
    df = spark.createDataFrame(rows, "key string, seq long, v long, label string")
    bounds = seq_boundaries(df, rows_per_chunk=100)
    assert len(bounds) >= 10
    got = running_by_key(df, "key", bounds, ["v"], ["label"])
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select(
        "*", F.sum("v").over(w).alias("run_v"), F.last("label", ignorenulls=True).over(w).alias("last_label")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_boundaries_follow_the_row_count(spark):
    seqs = spark.range(1, 50_001).withColumnRenamed("id", "seq")
    assert seq_boundaries(seqs, rows_per_chunk=50_000) == []
    bounds = seq_boundaries(seqs, rows_per_chunk=10)
    assert len(bounds) > 4_500
    sizes = [r["count"] for r in seqs.groupBy(chunk_of(F.col("seq"), bounds).alias("c")).count().collect()]
    assert len(sizes) == len(bounds) + 1 and max(sizes) <= 60


def test_chunks_keep_null_keys(spark):
    rows = [(k, seq, seq % 7, None) for k in (None, "a") for seq in range(1 if k else 2, 200, 2)]
    df = spark.createDataFrame(rows, "key string, seq long, v long, label string")
    bounds = seq_boundaries(df, rows_per_chunk=20)
    w = Window.partitionBy("key").orderBy("seq")
    got = running_by_key(df, "key", bounds, ["v"]).select("key", "seq", "run_v")
    assert sorted(map(str, got.collect())) == sorted(map(str, df.select("key", "seq", F.sum("v").over(w).alias("run_v")).collect()))
    got = previous_by_key(df, ["key"], bounds, ["v"]).select("key", "seq", "prev_v")
    assert sorted(map(str, got.collect())) == sorted(map(str, df.select("key", "seq", F.lag("v").over(w).alias("prev_v")).collect()))
