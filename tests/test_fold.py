"""The partition fold: chunked scan against the plain window and a step-by-step fold."""

from __future__ import annotations

import random

import pytest

from lakecensus.operators.partitions import compaction_history, partition_assets_history
from lakecensus.operators.scans import seq_boundaries


def step_fold(rows):
    state, out = {}, []
    for key, seq, kind, n, s in sorted(rows, key=lambda r: r[1]):
        f, b, bf, bs = state.get(key, (0, 0, 0, 0))
        if kind == "retract":
            f, b = f - n, b - s
            if f == 0:
                bf, bs = 0, 0
        elif kind == "compact":
            f, b = max(0, f + n), max(0, b + s)
            bf, bs = n, max(0, s)
        else:
            f, b = max(0, f + n), max(0, b + s)
            if f == 0:
                bf, bs = 0, 0
            else:
                bf, bs = bf + n, max(0, bs + s)
        state[key] = (f, b, bf, bs)
        out.append((key[0], key[1], seq, f, b, bf, bs))
    return out


def random_log(seed: int, n: int, max_files: int = 4):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(1, 1_000_000), n):
        # One hot partition takes a third of the changes.
        key = ("t0", "") if rng.random() < 0.34 else (f"t{rng.randrange(5)}", f"p={rng.randrange(4)}")
        kind = rng.choices(["append", "compact", "retract"], [6, 1, 3])[0]
        rows.append((key, seq, kind, rng.randrange(0, max_files), rng.randrange(-20, 300)))
    return rows


@pytest.mark.parametrize("seed,max_files", [(11, 4), (5, 2), (8, 1)])
def test_chunked_fold_matches_step_fold(spark, seed, max_files):
    rows = random_log(seed, 3_000, max_files)
    df = spark.createDataFrame(
        [(k[0], k[1], seq, kind, n, s) for k, seq, kind, n, s in rows],
        "table_id string, partition_desc string, seq long, kind string, n_files long, n_bytes long",
    )
    expected = sorted(step_fold(rows))
    plain = sorted(tuple(r) for r in partition_assets_history(df).collect())
    assert plain == expected
    for size in (1_000, 190, 10):
        bounds = seq_boundaries(df, rows_per_chunk=size)
        got = sorted(tuple(r) for r in partition_assets_history(df, bounds).collect())
        assert got == expected


def test_partition_without_description_is_kept(spark):
    rows = [("t", None if i % 2 else "p", i, "compact" if i % 5 == 0 else "append", 1, 10) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "table_id string, partition_desc string, seq long, kind string, n_files long, n_bytes long")
    plain = sorted(map(str, partition_assets_history(df).collect()))
    assert len(plain) == 40
    assert sorted(map(str, partition_assets_history(df, [7, 15, 30]).collect())) == plain
    assert {(r["partition_desc"], r["n_compactions"], r["changes_since"]) for r in compaction_history(df).collect()} == {
        (None, 4, 2), ("p", 4, 0)}
