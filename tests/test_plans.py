"""Plan checks: the jobs stay in the JVM and shuffle a bounded number of times."""

from __future__ import annotations

import pytest

from lakecensus.plans import jobs
from lakecensus.plans.pipeline import AssetPipeline, load_inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.partition_assets, jobs.table_assets_history, jobs.namespace_assets, jobs.group_assets_all_levels,
     jobs.decode_file_manifest, jobs.reject_changes, jobs.late_change_report],
)
def test_no_python_evaluation(spark, location, job):
    plan = physical(job(spark, location))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, location):
    plan = physical(jobs.dedupe_change_feed(spark, location))
    assert "ReadSchema: struct<seq:bigint,topic:string,value:string,landed_at:timestamp>" in plan


def test_as_of_filter_reaches_the_scans(spark, location):
    plan = physical(AssetPipeline(load_inputs(spark, location).up_to(1)).checked)
    assert plan.count("PushedFilters: [IsNotNull(seq), LessThanOrEqual(seq,1)]") == 3


def test_partition_fold_has_no_single_partition_window(spark, location):
    plan = physical(jobs.partition_assets_history(spark, location))
    assert "SinglePartition" not in plan
