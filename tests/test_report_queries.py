"""Reports derived from the inventory, against the step-by-step model."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from lakecensus.plans import jobs
from tests.model import LEVELS, NUMBERS, Model, decode_entry, read

_models: dict[str, Model] = {}
GROUP = ("partition_counts", "file_counts", "file_total_size", "file_base_counts", "file_base_size")


@pytest.fixture(scope="module")
def model(location) -> Model:
    if location not in _models:
        _models[location] = Model(location)
    return _models[location]


def found(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_as_of_the_snapshot(spark, location, model):
    position = max(model.marks.values())
    then = Model(location, up_to=position)
    columns = ("table_id", "table_name", "domain", "creator", "namespace", *NUMBERS)
    assert found(jobs.table_assets_as_of_seq(spark, location), *columns, "as_of") == Counter(
        (*[t[c] for c in columns], position) for t in then.table_assets.values())
    groups = found(jobs.group_assets_as_of_seq(spark, location), "level", "group_value", "table_counts", *GROUP)
    assert groups == Counter((*k, *v) for k, v in then.rollups.items())

    def numbers(m, table):
        row = m.table_numbers.get(table)
        return [row[c] if row else 0 for c in NUMBERS]

    moved = Counter()
    for table in model.table_numbers:
        diff = [b - a for a, b in zip(numbers(then, table), numbers(model, table))]
        if any(diff):
            moved[table, *diff] += 1
    assert found(jobs.table_assets_delta(spark, location), "table_id", *[f"d_{c}" for c in NUMBERS]) == moved


def test_rankings_and_owners(spark, location, model):
    by_namespace = defaultdict(list)
    for t in model.table_assets.values():
        if t["namespace"] is not None:
            by_namespace[t["namespace"]].append((-t["file_total_size"], t["table_id"]))
    top = Counter((n, i, table, -size) for n, rows in by_namespace.items() for i, (size, table) in enumerate(sorted(rows)[:10], 1))
    assert found(jobs.top_tables_by_bytes(spark, location), "namespace", "rank", "table_id", "file_total_size") == top
    for level, job in (("domain", jobs.domain_assets_current_owner), ("creator", jobs.user_assets_current_owner)):
        sums = defaultdict(lambda: [0] * 6)
        for t in model.table_assets.values():
            if t[level] is not None:
                row = [t["file_counts"] > 0 and t["file_total_size"] > 0, *[t[c] for c in NUMBERS]]
                sums[t[level]] = [a + b for a, b in zip(sums[t[level]], row)]
        assert found(job(spark, location), level, "table_counts", *GROUP) == Counter((k, *v) for k, v in sums.items())


def test_audits(spark, location, model):
    missing = Counter((r["table_id"], lv) for r in model.described for lv in LEVELS if r[lv] is None)
    assert found(jobs.null_group_tables(spark, location), "table_id", "level", "n_rows") == Counter((*k, n) for k, n in missing.items())

    odd = Counter()
    for (table, part), p in model.partitions.items():
        negative = p["file_counts"] < 0 or p["file_total_size"] < 0
        above = p["file_base_count"] > p["file_counts"] or p["file_base_size"] > p["file_total_size"]
        odd[table, part, negative, above] += negative or above
    assert found(jobs.partition_anomaly_audit(spark, location), "table_id", "partition_desc", "negative", "base_above_total") == +odd

    sums = {}
    for lv in LEVELS:
        rolled = [v for (level, _), v in model.rollups.items() if level == lv]
        own = [t for t in model.table_assets.values() if t[lv] is not None]
        files, size = sum(v[2] for v in rolled), sum(v[3] for v in rolled)
        own_files, own_size = sum(t["file_counts"] for t in own), sum(t["file_total_size"] for t in own)
        sums[lv] = (files, own_files, files - own_files, size, own_size, size - own_size)
    columns = ("rollup_files", "table_files", "extra_files", "rollup_bytes", "table_bytes", "extra_bytes")
    assert found(jobs.rollup_reconciliation(spark, location), "level", *columns) == Counter((k, *v) for k, v in sums.items())


def test_file_actions(spark, location, model):
    files = defaultdict(lambda: [0, 0])
    for c in model.commit_changes:
        if c["reason"] is None and c["committed"] and not (c["op"] == "delete" and c["before_committed"]):
            for _, action, size in map(decode_entry, c["file_ops"]):
                total = files[c["table_id"], c["partition_desc"], action]
                total[0], total[1] = total[0] + 1, total[1] + size
    assert found(jobs.file_actions_by_partition(spark, location), "table_id", "partition_desc", "action", "n_entries", "bytes") == Counter(
        (*k, *v) for k, v in files.items())


def test_changed_report_rows(spark, location, model):
    prior = {r["table_id"]: tuple(r[c] for c in NUMBERS) for r in read(location, "prior_table_assets")}
    latest = {r["table_id"]: tuple(r[c] for c in NUMBERS) for r in model.described}
    expected = Counter((t, "update" if t in prior else "insert", *n) for t, n in latest.items() if prior.get(t) != n)
    assert found(jobs.changed_report_rows(spark, location), "table_id", "change", *NUMBERS) == expected
