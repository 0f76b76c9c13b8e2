"""Clean-up reports, column history and forecast, against walks through the change log."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from lakecensus.operators import columns
from lakecensus.plans import jobs
from tests.model import Model, decode_entry, flag, parse_object, read
from tests.test_replica import TABLE_FIELDS, image_of, living, when

KEYS = {"data_commit_info": "commit_id", "table_info": "table_id"}
DAY = 86_400_000_000
_models: dict[str, Model] = {}


@pytest.fixture(scope="module")
def model(location) -> Model:
    if location not in _models:
        _models[location] = Model(location)
    return _models[location]


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def snapshot_time(model):
    return int(max(r["taken_at"] for r in read(model.location, "snapshot_marks")).timestamp() * 1_000_000)


def own_times(model):
    """Microseconds of each change of the feed that belongs to the log, where it has a time."""
    in_log = [c[1] for c in model.candidates if c[0] == "feed" and c[8]]
    times = {seq: parse_object(model.distinct[seq]["value"]).get("ts_ms") for seq in in_log}
    return {seq: ms * 1000 for seq, ms in times.items() if ms is not None}


def test_commit_cleanup_plan(spark, location, model):
    rejected = {seq for _, seq in model.rejects}
    now = max([snapshot_time(model), *own_times(model).values()])
    day_before = datetime(1970, 1, 1) + timedelta(microseconds=now - DAY)
    commits = living(model, "data_commit_info", "commit_id")
    first = {}
    for seq, rel, _, before, after in model.log:
        image = image_of(before, after)
        if rel == "data_commit_info" and flag(image.get("committed")):
            first.setdefault(image.get("commit_id"), seq)
    compacted = defaultdict(list)
    for c, (seq, i) in commits.items():
        if flag(i.get("committed")) and i.get("commit_op") == "CompactionCommit" and seq not in rejected:
            compacted[i.get("table_id"), i.get("partition_desc")].append((first[c], c))
    expected = set()
    for c, (seq, i) in commits.items():
        table, part, committed, stamp = i.get("table_id"), i.get("partition_desc"), flag(i.get("committed")), when(i)
        if table in model.last_attr and model.last_attr[table]["op"] == "delete":
            reason = "dropped_table"
        elif not committed and stamp is not None and stamp.replace(tzinfo=None) < day_before:
            reason = "abandoned"
        elif committed and any(s > seq and other != c for s, other in compacted[table, part]):
            reason = "superseded"
        else:
            continue
        expected.add((c, table, part, reason, *model._file_stats(i.get("file_ops"))))
    assert {e[3] for e in expected} >= {"dropped_table", "superseded"}
    assert rows_of(jobs.commit_cleanup_plan(spark, location)) == expected


def test_misplaced_files(spark, location, model):
    folders = {t: i["table_path"].rstrip("/") for t, (_, i) in living(model, "table_info", "table_id").items() if (i.get("table_path") or "").rstrip("/")}
    files = defaultdict(list)
    for _, i in living(model, "data_commit_info", "commit_id").values():
        for entry in (i.get("file_ops") or []) if flag(i.get("committed")) else []:
            decoded = decode_entry(entry)
            if not isinstance(decoded, str) and decoded[0]:
                files[i.get("table_id"), decoded[0]].append(decoded[1:])
    expected = set()
    for (table, path), entries in files.items():
        actions = {a for a, _ in entries}
        if "add" not in actions or "del" in actions or table not in folders or path.startswith(folders[table] + "/"):
            continue
        inside = sorted((-len(f), t) for t, f in folders.items() if path.startswith(f + "/"))
        raw = living_path(model, table)
        expected.add((table, path, max(s for _, s in entries), raw, inside[0][1] if inside else None))
    assert expected and rows_of(jobs.misplaced_files(spark, location)) == expected


def living_path(model, table):
    return model.__dict__.setdefault("_paths", {t: i.get("table_path") for t, (_, i) in living(model, "table_info", "table_id").items()})[table]


def test_a_file_lies_in_the_longest_folder_around_it(spark):
    from base64 import b64encode

    from lakecensus.operators.cleanup import misplaced_files

    def entry(path):
        return b64encode(f'({path},add,5,"a,b")'.encode()).decode()

    commits = [("t1", True, [entry(p) for p in ("/w/t1/a", "/w/t10/a", "/w/t2/sub/x/a", "/w/t2/b", "loose", "/else/where")])]
    tables = [("t1", "/w/t1//"), ("t2", "/w/t2"), ("t4", "/w/t2/sub/"), ("t3", "/w/t2/sub"), ("t5", "/"), ("t6", None)]
    found = misplaced_files(
        spark.createDataFrame(commits, "table_id string, committed boolean, file_ops array<string>"),
        spark.createDataFrame(tables, "table_id string, table_path string"),
    )
    assert {r["path"]: r["inside_table_id"] for r in found.collect()} == {
        "/w/t10/a": None, "/w/t2/sub/x/a": "t3", "/w/t2/b": "t2", "loose": None, "/else/where": None,
    }


def values(relation, image):
    if relation == "table_info":
        return [image.get(c) for c in ("table_id", *TABLE_FIELDS)]
    return [image.get("table_id"), image.get("partition_desc"), image.get("commit_op"), flag(image.get("committed")), image.get("file_ops")]


def test_lost_change_audit(spark, location, model):
    last, expected = {}, set()
    for seq, rel, op, before, after in model.log:
        image = image_of(before, after)
        row = rel, image.get(KEYS[rel])
        if row[1] is None:
            continue
        previous = last.get(row)
        exists = previous is not None and previous[1] != "delete"
        finding = None
        if op in ("update", "delete") and not exists:
            finding = "row_missing"
        elif op == "create" and exists:
            finding = "row_exists"
        elif op in ("update", "delete") and before and values(rel, before) != values(rel, previous[2]):
            finding = "values_differ"
        if finding:
            expected.add((*row, seq, op, finding, previous and previous[0]))
        last[row] = seq, op, image
    assert expected and rows_of(jobs.lost_change_audit(spark, location)) == expected


def columns_of(op, text):
    """Type and nullability by column name; None where the schema can't be read."""
    if op == "delete":
        return {}
    fields = (parse_object(text) or {}).get("fields")
    if not isinstance(fields, list):
        return None
    found = {}
    for f in fields:
        if isinstance(f, dict) and isinstance(f.get("name"), str):
            kind, nullable = f.get("type"), f.get("nullable")
            if kind is not None and not isinstance(kind, str):
                kind = json.dumps(kind, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
            found.setdefault(f["name"], (kind, nullable if isinstance(nullable, bool) else None))
    return found


def expected_runs(versions):
    """Runs of equal columns from ``(table, seq, op, schema)`` in seq order."""
    open_runs, runs = defaultdict(dict), set()
    for table, seq, op, text in sorted(versions, key=lambda v: v[1]):
        now, running = columns_of(op, text), open_runs[table]
        if now is None:
            continue
        for name in [n for n, (_, c) in running.items() if now.get(n) != c]:
            start, column = running.pop(name)
            runs.add((table, name, start, seq, *column))
        for name, column in now.items():
            running.setdefault(name, (seq, column))
    return runs | {(t, n, start, None, *c) for t, running in open_runs.items() for n, (start, c) in running.items()}


def test_column_history(spark, location, model):
    versions = []
    for seq, rel, op, before, after in model.log:
        image = image_of(before, after)
        if rel == "table_info" and image.get("table_id") is not None:
            versions.append((image["table_id"], seq, op, image.get("table_schema")))
    assert rows_of(jobs.column_history(spark, location)) == expected_runs(versions)


@pytest.mark.parametrize("boundaries", [[], [3, 5, 8]])
def test_column_history_of_odd_schemas(spark, boundaries):
    def schema(*fields):
        return json.dumps({"type": "struct", "fields": fields})

    a, b = {"name": "a", "type": "int", "nullable": True}, {"name": "b", "type": {"type": "array", "of": "int"}}
    texts = [
        schema(a, b), schema(b, a), "not json", schema(a, {"type": {"of": "int", "type": "array"}, "name": "b", "nullable": "yes"}),
        schema({"name": "a", "type": "int", "nullable": False}, {"name": "a", "type": "text"}, {"name": 7, "type": "int"}, {"type": "int"}, 5, None),
        None, '{"fields": {"name": "a"}}', schema(a), schema({"name": "a"}), schema({"name": "a", "type": None, "nullable": None}), schema(),
    ]
    versions = [("t", i, "update", text) for i, text in enumerate(texts)] + [("u", 20, "create", schema(a)), ("u", 21, "delete", schema(a)), ("u", 22, "create", schema(a))]
    given = spark.createDataFrame(versions, "table_id string, seq bigint, op string, table_schema string")
    assert rows_of(columns.column_history(given, boundaries)) == expected_runs(versions)


def test_storage_forecast(spark, location, model):
    since, own = snapshot_time(model), own_times(model)
    tables = defaultdict(list)
    latest = defaultdict(lambda: since)
    for r in model.described:
        latest[r["table_id"]] = max(latest[r["table_id"]], own.get(r["seq"], since))
        tables[r["table_id"]].append((latest[r["table_id"]] // DAY, r["file_total_size"], r["domain"]))
    today = max(latest.values()) // DAY
    found = {r["table_id"]: r for r in jobs.storage_forecast(spark, location).collect()}
    assert found.keys() == tables.keys()
    for table, rows in tables.items():
        days = range(rows[0][0], today + 1)
        sizes = [[size for day, size, _ in rows if day <= d][-1] for d in days]
        slope, level = np.polyfit(np.arange(len(sizes)), sizes, 1) if len(sizes) > 1 else (0.0, sizes[0])
        r, error = found[table], max(map(abs, sizes)) / 1e6
        assert (r["domain"], r["n_days"], r["last_bytes"]) == (rows[-1][2], len(sizes), sizes[-1])
        assert math.isclose(r["daily_growth"], slope, abs_tol=error)
        assert math.isclose(r["forecast_bytes"], max(0.0, level + slope * (len(sizes) + 29)), abs_tol=error)
