"""The Spark jobs against the step-by-step model on the test tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys); every row of every report must match.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

from lakecensus.operators import groups
from lakecensus.operators.scans import seq_boundaries
from lakecensus.plans import jobs
from lakecensus.plans.pipeline import AssetPipeline, load_inputs
from tests.model import LEVELS, NUMBERS, Model, decode_entry

_models: dict[str, Model] = {}


@pytest.fixture(scope="module")
def model(location) -> Model:
    if location not in _models:
        _models[location] = Model(location)
    return _models[location]


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def same(actual, expected):
    assert Counter(actual) == Counter(expected)


def test_change_log(spark, location, model):
    log = jobs.merge_snapshot_and_feed(spark, location).collect()
    got = {r["seq"]: (r["relation"], r["op"], json.loads(r["before"]), json.loads(r["after"])) for r in log}
    assert len(got) == len(log)
    assert set(got) == {x[0] for x in model.log}
    for seq, rel, op, before, after in model.log:
        g = got[seq]
        assert (g[0], g[1]) == (rel, op)
        assert g[2] == json.loads(json.dumps(before, default=str))
        expected_after = {k: v for k, v in after.items() if k != "commit_ts"}
        assert {k: v for k, v in g[3].items() if k != "commit_ts"} == json.loads(json.dumps(expected_after, default=str))


def test_normalize_and_route(spark, location, model):
    norm = jobs.normalize_change_envelope(spark, location).collect()
    assert {r["seq"] for r in norm} == set(model.normalized)
    for r in norm:
        rel, op, before, after = model.normalized[r["seq"]]
        assert (r["relation"], r["op"]) == (rel, op)
        assert json.loads(r["before"]) == before and json.loads(r["after"]) == after
    routes = {r["seq"]: r["route"] for r in jobs.route_changes(spark, location).collect()}
    for seq, (rel, *_rest) in model.normalized.items():
        assert routes[seq] == {"table_info": "table", "data_commit_info": "commit"}.get(rel, "reject")
    images = {r["seq"]: json.loads(r["image"]) for r in jobs.select_row_image(spark, location).collect()}
    for seq, (_, _, before, after) in model.normalized.items():
        assert images[seq] == (after if after else before)


def test_dedupe(spark, location, model):
    got = rows(jobs.dedupe_change_feed(spark, location), ["seq", "topic", "value", "landed_at"])
    same(got, [(s, r["topic"], r["value"], r["landed_at"].replace(tzinfo=None)) for s, r in model.distinct.items()])


def test_rejects(spark, location, model):
    got = rows(jobs.reject_changes(spark, location), ["source", "seq", "relation", "reason"])
    same(got, [(s, q, rel, why) for (s, q), (rel, why) in model.rejects.items()])


def test_projections(spark, location, model):
    got = rows(jobs.project_table_changes(spark, location),
               ["seq", "op", "table_id", "table_name", "namespace", "domain", "creator"])
    same(got, [tuple(a[c] for c in ["seq", "op", "table_id", "table_name", "namespace", "domain", "creator"])
               for a in model.table_changes])
    cols = ["seq", "op", "table_id", "partition_desc", "commit_op", "committed", "before_committed"]
    got = [(*r[:-1], tuple(r[-1]) if r[-1] is not None else None)
           for r in rows(jobs.project_commit_changes(spark, location), cols + ["file_ops"])]
    same(got, [(*[c[k] for k in cols], tuple(c["file_ops"]) if c["file_ops"] is not None else None)
               for c in model.commit_changes])
    stats = rows(jobs.commit_file_stats(spark, location), ["seq", "n_files", "n_bytes"])
    same(stats, [(c["seq"], c["n_files"], c["n_bytes"]) for c in model.commit_changes])


def test_classify(spark, location, model):
    cols = ["seq", "table_id", "partition_desc", "kind", "n_files", "n_bytes"]
    same(rows(jobs.classify_commit_changes(spark, location), cols), [tuple(e[c] for c in cols) for e in model.effective])


def test_manifest(spark, location, model):
    expected, invalid = [], []
    for c in model.commit_changes:
        if c["file_ops"] is None:
            continue
        for pos, e in enumerate(c["file_ops"]):
            d = decode_entry(e)
            if isinstance(d, str):
                invalid.append((c["seq"], c["table_id"], pos, d, e))
            elif c["reason"] is None and c["table_id"] is not None:
                expected.append((c["seq"], c["table_id"], c["partition_desc"], pos, *d))
    cols = ["seq", "table_id", "partition_desc", "pos", "path", "action", "size"]
    same(rows(jobs.decode_file_manifest(spark, location), cols), expected)
    same(rows(jobs.invalid_file_entries(spark, location), ["seq", "table_id", "pos", "reason", "entry"]), invalid)


def test_partition_fold(spark, location, model):
    cols = ["table_id", "partition_desc", "seq", "file_counts", "file_total_size", "file_base_count", "file_base_size"]
    same(rows(jobs.partition_assets_history(spark, location), cols),
         [tuple(h[c] for c in cols) for h in model.partition_history])
    cols = ["table_id", "partition_desc", "file_counts", "file_total_size", "file_base_count", "file_base_size", "last_seq"]
    same(rows(jobs.partition_assets(spark, location), cols), [tuple(p[c] for c in cols) for p in model.partitions.values()])


def test_table_history_and_join(spark, location, model):
    cols = ["table_id", "seq", *NUMBERS]
    same(rows(jobs.table_counts_history(spark, location), cols), [tuple(t[c] for c in cols) for t in model.table_counts_history])
    cols = ["table_id", "seq", "table_name", "namespace", "domain", "creator", *NUMBERS]
    same(rows(jobs.table_assets_history(spark, location), cols), [tuple(t[c] for c in cols) for t in model.described])
    cols = ["table_id", "table_name", "domain", "creator", "namespace", *NUMBERS, "seq"]
    same(rows(jobs.table_assets(spark, location), cols), [tuple(t[c] for c in cols) for t in model.table_assets.values()])


def test_rollups(spark, location, model):
    got = rows(jobs.group_assets_all_levels(spark, location))
    same(got, [(lv, g, *v) for (lv, g), v in model.rollups.items()])
    ns = rows(jobs.namespace_assets(spark, location))
    same(ns, [(g, *v) for (lv, g), v in model.rollups.items() if lv == "namespace"])
    active = rows(jobs.active_table_membership(spark, location), ["level", "group_value", "table_id", "active"])
    same(active, [(*k, v) for k, v in model.active.items()])


def test_group_history_ends_at_rollup(spark, location, model):
    hist = jobs.group_assets_history(spark, location).collect()
    last = {}
    for r in hist:
        key = (r["level"], r["group_value"])
        if key not in last or r["seq"] > last[key]["seq"]:
            last[key] = r
    assert {k: tuple(v[c] for c in ["table_counts", "partition_counts", "file_counts", "file_total_size",
                                     "file_base_counts", "file_base_size"]) for k, v in last.items()} == \
        {k: tuple(v) for k, v in model.rollups.items()}
    expected = sum(1 for r in model.described for lv in LEVELS if r[lv] is not None)
    assert len(hist) == expected


def test_group_history_matches_plain_window(spark, location):
    p = AssetPipeline(load_inputs(spark, location))
    bounds = seq_boundaries(p.changes.select("seq"), rows_per_chunk=50)
    assert len(bounds) >= 4
    plain = rows(groups.group_assets_history(p.table_assets_history))
    chunked = rows(groups.group_assets_history(p.table_assets_history, bounds))
    same(chunked, plain)
