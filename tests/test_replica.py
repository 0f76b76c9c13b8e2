"""The catalog as it stands, and the reports on it, against walks through the change log."""

from __future__ import annotations

import base64
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from lakecensus.operators import charges, replica
from lakecensus.plans import jobs
from lakecensus.plans.pipeline import AssetPipeline, load_inputs
from tests.model import B64, INT, Model, decode_entry, flag, parse_object, read, split_fields

TABLE_FIELDS = ["table_name", "table_namespace", "table_path", "table_schema", "properties", "partitions", "domain", "creator"]
_models: dict[str, Model] = {}


@pytest.fixture(scope="module")
def model(location) -> Model:
    if location not in _models:
        _models[location] = Model(location)
    return _models[location]


def image_of(before, after):
    return after or before


def living(model, relation, key):
    """The image, seq and own time of each catalog row that still exists."""
    last = {}
    for seq, rel, op, before, after in model.log:
        image = image_of(before, after)
        if rel == relation and image.get(key) is not None:
            last[image[key]] = (op, seq, image)
    return {k: (seq, image) for k, (op, seq, image) in last.items() if op != "delete"}


def when(image):
    if "commit_ts" in image:
        return image["commit_ts"]
    ms = image.get("timestamp")
    return None if ms is None else datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def test_catalog_replica(spark, location, model):
    expected = {}
    for k, (seq, i) in living(model, "data_commit_info", "commit_id").items():
        files = None if i.get("file_ops") is None else tuple(i["file_ops"])
        expected["data_commit_info", k] = (seq, i.get("table_id"), i.get("partition_desc"), i.get("commit_op"), flag(i.get("committed")), files, when(i), *[None] * 8)
    for k, (seq, i) in living(model, "table_info", "table_id").items():
        expected["table_info", k] = (seq, k, None, None, None, None, None, *[i.get(c) for c in TABLE_FIELDS])
    found = {}
    rows = jobs.catalog_replica(spark, location).collect()
    for r in rows:
        stamp = r["commit_ts"] and r["commit_ts"].astimezone(UTC).replace(tzinfo=None)
        files = None if r["file_ops"] is None else tuple(r["file_ops"])
        found[r["relation"], r["row_id"]] = (*[r[c] for c in ("seq", "table_id", "partition_desc", "commit_op", "committed")], files, stamp, *[r[c] for c in TABLE_FIELDS])
    strip = lambda row: (*row[:6], row[6] and row[6].replace(tzinfo=None), *row[7:])
    assert len(found) == len(rows) and found == {k: strip(v) for k, v in expected.items()}


def test_removable_files(spark, location, model):
    alive = living(model, "data_commit_info", "commit_id")
    deletes, named = defaultdict(int), defaultdict(list)
    for seq, rel, op, before, after in model.log:
        if rel != "data_commit_info":
            continue
        image = image_of(before, after)
        if op == "delete":
            deletes[image.get("commit_id")] = max(seq, deletes[image.get("commit_id")])
        for entry in image.get("file_ops") or []:
            parts = split_entry(entry)
            if parts and parts[0]:
                named[parts[0]].append((image.get("commit_id"), parts[1]))
    expected = set()
    for path, names in named.items():
        if all(c is not None and c not in alive for c, _ in names):
            expected.add((path, max((s for _, s in names if s is not None), default=None), max(deletes[c] for c, _ in names)))
    rows = [tuple(r[c] for c in ("path", "bytes", "released_seq")) for r in jobs.removable_files(spark, location).collect()]
    assert len(rows) == len(expected) > 0 and set(rows) == expected


def split_entry(entry):
    """Path and size of an entry, the size None where it is no number; None if it is not Base64."""
    if entry is None or not B64.fullmatch(entry):
        return None
    text = base64.b64decode(entry + "=" * (-len(entry) % 4)).decode("utf-8", "replace")
    start, end = text.find("("), text.rfind(")")
    fields = split_fields(text[start + 1:end] if start >= 0 and end > start else text)
    number = fields[2] if len(fields) > 2 and INT.fullmatch(fields[2]) else None
    return fields[0], number and int(number)


def test_live_commit_recount(spark, location, model):
    files, size = Counter(), Counter()
    reason = {seq: r for (source, seq), (_, r) in model.rejects.items()}
    for seq, image in living(model, "data_commit_info", "commit_id").values():
        if flag(image.get("committed")) and seq not in reason:
            n, b = model._file_stats(image["file_ops"])
            files[image["table_id"]] += n
            size[image["table_id"]] += b
    expected = {
        t: (n["file_counts"], files[t], n["file_counts"] - files[t], n["file_total_size"], size[t], n["file_total_size"] - size[t])
        for t, n in model.table_numbers.items()
    }
    assert {r["table_id"]: tuple(r)[1:] for r in jobs.live_commit_recount(spark, location).collect()} == expected


def expected_small_files(model, limit):
    files = defaultdict(list)
    for _, image in living(model, "data_commit_info", "commit_id").values():
        for entry in (image.get("file_ops") or []) if flag(image.get("committed")) else []:
            decoded = decode_entry(entry)
            if not isinstance(decoded, str):
                files[image.get("table_id"), image.get("partition_desc"), decoded[0]].append(decoded[1:])
    small = defaultdict(dict)
    for (table, part, path), entries in files.items():
        actions, size = {a for a, _ in entries}, max(s for _, s in entries)
        if "add" in actions and "del" not in actions and 0 <= size < limit:
            small[table, part][path] = size
    return {k: v for k, v in small.items() if len(v) > 1}


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 50])
@pytest.mark.parametrize("task_bytes", [replica.TASK_BYTES, 1 << 20])
def test_compaction_plan(spark, location, model, task_bytes, rows_per_chunk, tmp_path):
    commits, _ = jobs.replica_tables(spark, location, str(tmp_path))
    plan = defaultdict(dict)
    rows = replica.compaction_plan(commits, task_bytes, rows_per_chunk).collect()
    for r in rows:
        plan[r["table_id"], r["partition_desc"]][r["path"]] = (r["size"], r["task"])
    assert {k: {p: s for p, (s, _) in v.items()} for k, v in plan.items()} == expected_small_files(model, task_bytes)
    assert len(rows) == sum(map(len, plan.values()))
    for files in plan.values():
        tasks = Counter()
        for size, task in files.values():
            tasks[task] += size
        assert max(tasks.values()) < 2 * task_bytes
        assert len(tasks) <= sum(tasks.values()) / task_bytes + 1


def expected_charges(model):
    since = max(r["taken_at"] for r in read(model.location, "snapshot_marks")).timestamp() * 1_000_000
    in_log = {c[1] for c in model.candidates if c[0] == "feed" and c[8]}
    own = {}
    for seq in in_log:
        ms = parse_object(model.distinct[seq]["value"]).get("ts_ms")
        own[seq] = since if ms is None else ms * 1000
    tables = defaultdict(list)
    for r in model.described:
        tables[r["table_id"]].append(r)
    starts = {}
    for table, rows in tables.items():
        latest = since
        starts[table] = []
        for r in rows:
            latest = max(latest, own.get(r["seq"], since))
            starts[table].append(latest)
    end = max(s[-1] for s in starts.values())
    used, held, day = Counter(), defaultdict(set), 86_400_000_000
    for table, rows in tables.items():
        for r, a, b in zip(rows, starts[table], [*starts[table][1:], end]):
            while a < b:
                stop = min(b, (a // day + 1) * day)
                used[a // day, r["domain"]] += r["file_total_size"] * (stop - a) / 3_600_000_000
                held[a // day, r["domain"]].add(table)
                a = stop
    return {k: (used[k], len(v)) for k, v in held.items()}


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 300])
def test_storage_chargeback(spark, location, model, rows_per_chunk):
    if rows_per_chunk == 2_000_000:
        rows = jobs.storage_chargeback(spark, location).collect()
    else:
        p = AssetPipeline(load_inputs(spark, location), keep=("ts_ms",), rows_per_chunk=rows_per_chunk)
        since = int(max(r["taken_at"] for r in read(location, "snapshot_marks")).timestamp() * 1_000_000)
        times = p.changes.where("source = 'feed' and in_log").select("seq", "ts_ms")
        rows = charges.storage_chargeback(p.table_assets_history, times, since, p.seq_boundaries).collect()
    found = {((r["day"] - datetime(1970, 1, 1).date()).days, r["domain"]): (r["byte_hours"], r["n_tables"]) for r in rows}
    expected = expected_charges(model)
    assert found.keys() == expected.keys() and len(rows) == len(found)
    for k, (hours, n) in expected.items():
        assert found[k][1] == n and math.isclose(found[k][0], hours, rel_tol=1e-9, abs_tol=1e-3)
