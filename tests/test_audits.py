"""Audit reports against brute-force versions over the step-by-step model."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from lakecensus.plans import jobs
from tests.model import LEVELS, Model, decode_entry


@pytest.fixture(scope="module")
def model(location) -> Model:
    return Model(location)


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_compaction_history(spark, location, model):
    per = defaultdict(list)
    for e in model.effective:
        per[(e["table_id"], e["partition_desc"])].append(e)
    expected = Counter()
    for key, es in per.items():
        compacts = [e["seq"] for e in es if e["kind"] == "compact"]
        if compacts:
            last = max(compacts)
            expected[(*key, len(compacts), last, sum(1 for e in es if e["seq"] > last))] += 1
    assert rows(jobs.compaction_history(spark, location)) == expected


def test_late_changes(spark, location, model):
    feed = []
    for source, seq, relation, op, before, after, reason, checked, in_log in model.candidates:
        image = after if after else before
        if source == "feed" and in_log and image.get("table_id") is not None:
            feed.append((seq, image["table_id"], relation, model.distinct[seq]["landed_at"]))
    by_table = defaultdict(list)
    for f in feed:
        by_table[f[1]].append(f)
    expected = Counter()
    for table_id, fs in by_table.items():
        for seq, t, rel, landed in fs:
            ahead = [s for s, _, _, l in fs if s > seq and l < landed]
            if ahead:
                expected[(seq, t, rel, landed.replace(tzinfo=None), len(ahead), max(ahead))] += 1
    got = Counter((r["seq"], r["table_id"], r["relation"], r["landed_at"].replace(tzinfo=None), r["n_ahead"], r["ahead_seq"])
                  for r in jobs.late_change_report(spark, location).collect())
    assert got == expected


def test_top_partitions(spark, location, model):
    ranked = sorted(model.partitions.values(), key=lambda p: (-p["file_base_count"], p["table_id"], p["partition_desc"]))
    expected = [(i + 1, p["table_id"], p["partition_desc"], p["file_base_count"], p["file_base_size"], p["file_counts"])
                for i, p in enumerate(ranked[:100])]
    got = sorted(tuple(r) for r in jobs.top_partitions_by_base_files(spark, location).collect())
    assert got == expected


def test_table_moves(spark, location, model):
    per = defaultdict(list)
    for a in sorted(model.table_changes, key=lambda a: a["seq"]):
        per[a["table_id"]].append(a)
    expected = Counter()
    for t, attrs in per.items():
        for prev, cur in zip(attrs, attrs[1:]):
            for lv in LEVELS:
                if prev[lv] != cur[lv]:
                    expected[(t, cur["seq"], lv, prev[lv], cur[lv])] += 1
    assert rows(jobs.table_moves(spark, location)) == expected


def test_current_owner_rollup(spark, location, model):
    expected = Counter()
    acc = {}
    for t in model.table_assets.values():
        if t["namespace"] is None:
            continue
        a = acc.setdefault(t["namespace"], [0, 0, 0, 0, 0, 0])
        a[0] += 1 if t["file_counts"] > 0 and t["file_total_size"] > 0 else 0
        for i, k in enumerate(["partition_counts", "file_counts", "file_total_size", "file_base_count", "file_base_size"]):
            a[i + 1] += t[k]
    expected = Counter((ns, *v) for ns, v in acc.items())
    assert rows(jobs.namespace_assets_current_owner(spark, location)) == expected


def _additions(model):
    kinds = {e["seq"]: e["kind"] for e in model.effective}
    out = []
    for c in model.commit_changes:
        if kinds.get(c["seq"]) in ("append", "compact"):
            for e in c["file_ops"]:
                out.append((c["table_id"], decode_entry(e)))
    return out


def test_distinct_paths_within_bounds(spark, location, model):
    paths, entries = defaultdict(set), Counter()
    for table_id, (path, _action, _size) in _additions(model):
        paths[table_id].add(path)
        entries[table_id] += 1
    got = {r["table_id"]: (r["n_entries"], r["approx_paths"])
           for r in jobs.approx_distinct_files_per_table(spark, location).collect()}
    assert set(got) == set(paths)
    for t, exact in paths.items():
        assert got[t][0] == entries[t]
        if len(exact) < 100:
            assert got[t][1] == len(exact)
        else:
            assert abs(got[t][1] - len(exact)) <= 0.05 * len(exact)


def test_size_quantiles_within_rank_error(spark, location, model):
    sizes = defaultdict(list)
    for table_id, (_path, _action, size) in _additions(model):
        owner = model.table_assets.get(table_id)
        if owner is not None and owner["namespace"] is not None:
            sizes[owner["namespace"]].append(size)
    got = {r["namespace"]: r for r in jobs.approx_file_size_quantiles(spark, location).collect()}
    assert set(got) == set(sizes)
    for ns, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[ns]["n_files"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[ns][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_registration_audits(spark, location, model):
    registered = {a["table_id"] for a in model.table_changes}
    with_commits = defaultdict(list)
    for e in model.effective:
        with_commits[e["table_id"]].append(e)
    expected = Counter()
    for t, es in with_commits.items():
        if t not in registered:
            n = model.table_numbers[t]
            expected[(t, len({e["partition_desc"] for e in es if e["partition_desc"] is not None}), len(es),
                      n["file_counts"], n["file_total_size"])] += 1
    assert rows(jobs.unregistered_table_commits(spark, location)) == expected
    expected = Counter()
    for t, a in model.last_attr.items():
        if t not in with_commits:
            expected[(t, a["table_name"], a["namespace"], a["op"] == "delete")] += 1
    assert rows(jobs.tables_without_commits(spark, location)) == expected


def test_commit_kinds_by_table(spark, location, model):
    kinds = {e["seq"]: e["kind"] for e in model.effective}
    per = defaultdict(lambda: [0, 0, 0, 0, 0])
    for c in model.commit_changes:
        if c["table_id"] is None:
            continue
        slot = per[c["table_id"]]
        if c["reason"] is not None:
            slot[4] += 1
        elif not c["committed"]:
            slot[3] += 1
        else:
            slot[("append", "compact", "retract").index(kinds[c["seq"]])] += 1
    expected = Counter((t, *v) for t, v in per.items())
    assert rows(jobs.commit_change_kinds_by_table(spark, location)) == expected
