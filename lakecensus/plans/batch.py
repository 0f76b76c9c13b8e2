"""The whole batch jobs: the four asset reports from the catalog, written out.

``run_asset_reports`` is the job a scheduler runs: snapshot plus feed into
the four reports, upserted onto the reports a previous run left, with the
rejected changes quarantined beside them. The described-table history is
written once as an intermediate table, so the four reports read it instead
of recomputing the plan, and a lost executor recomputes from that table, not
from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.operators import changes, groups, upserts
from lakecensus.plans.pipeline import AssetPipeline, CatalogInputs, load_inputs, load_snapshots
from lakecensus.plans.state import StateStore
from lakecensus.session import new_work_dir
from lakecensus.sinks import reports as sink
from lakecensus.sources import catalog

PRIOR_TABLES = {
    "table": "prior_table_assets",
    "namespace": "prior_namespace_assets",
    "domain": "prior_domain_assets",
    "creator": "prior_user_assets",
}


def read_priors(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The reports a previous run left, keyed by level."""
    out = {}
    for level, name in PRIOR_TABLES.items():
        schema = schemas.TABLE_REPORT if level == "table" else schemas.group_report(level)
        out[level] = catalog.read_table(spark, location, name, schema)
    return out


def run_asset_reports(
    spark: SparkSession,
    inputs: CatalogInputs,
    priors: dict[str, DataFrame] | None,
    target: str,
    work: str,
) -> dict[str, DataFrame]:
    """Computes, upserts and writes the four reports and the quarantine.

    Returns the reports as read back from ``target``.
    """
    pipeline = AssetPipeline(inputs, keep=changes.REJECTED_RECORD)
    history_path = f"{work}/table_assets_history"
    pipeline.table_assets_history.write.mode("overwrite").parquet(history_path)
    history = spark.read.parquet(history_path)
    rolled = groups.rollup(groups.group_contributions(history))
    new = {"table": upserts.new_table_rows(history)}
    for level in schemas.LEVELS:
        new[level] = rolled.filter(F.col("level") == level).select(
            F.col("group_value").alias(level), *schemas.GROUP_NUMBERS
        )
    if priors:
        new["table"] = upserts.upsert_table_assets(priors["table"], new["table"])
        for level in schemas.LEVELS:
            new[level] = upserts.upsert_group_assets(priors[level], new[level], level)
    sink.write_reports(new, target)
    sink.write_quarantine(changes.rejected_changes(pipeline.changes), f"{target}/quarantine")
    return sink.read_reports(spark, target)


def catalog_asset_reports_batch(spark: SparkSession, location: str) -> DataFrame:
    """The batch job over the catalog under ``location``, in long form."""
    work = new_work_dir(spark, "catalog_asset_reports")
    written = run_asset_reports(
        spark, load_inputs(spark, location), read_priors(spark, location), f"{work}/reports", f"{work}/tmp"
    )
    return sink.long_form(written)


def snapshot_asset_reports(spark: SparkSession, location: str) -> DataFrame:
    """Initial load from the snapshot alone, into empty reports; state saved."""
    work = new_work_dir(spark, "snapshot_asset_reports")
    inputs = load_snapshots(spark, location)
    store = StateStore(spark, f"{work}/state")
    state = store.apply(AssetPipeline(inputs).changes, version=0)
    reports = state.reports()
    sink.write_reports(reports, f"{work}/reports")
    return sink.long_form(sink.read_reports(spark, f"{work}/reports"))


def incremental_refresh(spark: SparkSession, location: str, position: int, work: str) -> DataFrame:
    """Two runs: the log up to ``position``, then only the changes after it.

    The second run reads only changes with seq above ``position`` (the
    filter reaches the scans) and applies them to the state the first run
    saved; its reports equal a full run's.
    """
    inputs = load_inputs(spark, location)
    priors = read_priors(spark, location)
    store = StateStore(spark, f"{work}/state")
    first = store.apply(AssetPipeline(inputs.up_to(position)).changes, version=0)
    sink.write_reports(first.reports(priors), f"{work}/reports/v=0")
    second = store.apply(AssetPipeline(inputs.after(position)).changes, version=1)
    sink.write_reports(second.reports(priors), f"{work}/reports/v=1")
    return sink.long_form(sink.read_reports(spark, f"{work}/reports/v=1"))


def incremental_asset_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Incremental refresh split at the snapshot position."""
    inputs = load_inputs(spark, location)
    position = max(inputs.marks.values()) if inputs.marks else 0
    return incremental_refresh(spark, location, position, new_work_dir(spark, "incremental_asset_refresh"))
