"""Whole jobs against the step-by-step model: batch, snapshot load, incremental refresh."""

from __future__ import annotations

import pytest

from lakecensus.plans import batch, jobs
from lakecensus.plans.pipeline import load_inputs
from lakecensus.session import new_work_dir
from tests.model import Model, expected_reports


def long_rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def model(location) -> Model:
    return Model(location)


def test_batch_job_matches_model(spark, location, model):
    got = batch.catalog_asset_reports_batch(spark, location).collect()
    assert len(got) == len({(r["level"], r["key"]) for r in got})
    assert {tuple(r) for r in got} == expected_reports(model)


def test_snapshot_load_matches_model(spark, location):
    got = long_rows(batch.snapshot_asset_reports(spark, location))
    assert got == expected_reports(Model(location, with_feed=False), with_priors=False)


@pytest.mark.parametrize("where", ["snapshot", "lowest", "middle"])
def test_incremental_refresh_matches_full_run(spark, location, model, where):
    inputs = load_inputs(spark, location)
    seqs = sorted(r["seq"] for r in inputs.feed.select("seq").collect())
    position = {"snapshot": max(inputs.marks.values()), "lowest": -1, "middle": seqs[len(seqs) // 2]}[where]
    got = long_rows(batch.incremental_refresh(spark, location, position, new_work_dir(spark, "refresh-test")))
    assert got == expected_reports(model)


def test_rerun_is_idempotent(spark, location):
    first = long_rows(batch.catalog_asset_reports_batch(spark, location))
    assert long_rows(batch.catalog_asset_reports_batch(spark, location)) == first


def test_upserted_reports_match_model(spark, location, model):
    expected = expected_reports(model)
    table = {("table", r[0], r[1], r[4], r[2], r[3], None, *r[5:]) for r in
             (tuple(x) for x in jobs.upsert_table_assets(spark, location).collect())}
    assert table == {r for r in expected if r[0] == "table"}
    for level, job in (("namespace", jobs.upsert_namespace_assets), ("domain", jobs.upsert_domain_assets),
                       ("creator", jobs.upsert_user_assets)):
        got = {(level, r[0], None, None, None, None, *r[1:]) for r in (tuple(x) for x in job(spark, location).collect())}
        assert got == {r for r in expected if r[0] == level}
