"""Batch jobs over a catalog location, one function per report.

Each job takes a session and the folder holding the catalog tables
(``change_feed``, ``commit_snapshot``, ``table_info_snapshot``,
``snapshot_marks`` and the ``prior_*`` reports, one Parquet table each) and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.operators import changes, charges, cleanup, columns, groups, partitions, replica, reports, scans, tables, upserts
from lakecensus.plans.pipeline import AssetPipeline, CatalogInputs, load_inputs, load_snapshots
from lakecensus.session import new_work_dir
from lakecensus.sinks import reports as sink
from lakecensus.sources import catalog


def _pipeline(spark: SparkSession, location: str) -> AssetPipeline:
    return AssetPipeline(load_inputs(spark, location))


def _prior(spark: SparkSession, location: str, level: str) -> DataFrame:
    name = {"table": "prior_table_assets", "namespace": "prior_namespace_assets",
            "domain": "prior_domain_assets", "creator": "prior_user_assets"}[level]
    schema = schemas.TABLE_REPORT if level == "table" else schemas.group_report(level)
    return catalog.read_table(spark, location, name, schema)


def snapshot_position(inputs: CatalogInputs) -> int:
    """The later of the two snapshot positions: the state the snapshot describes."""
    return max(inputs.marks.values()) if inputs.marks else 0


# -- the change log -------------------------------------------------------

def dedupe_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Each landed change once, with its first landing time."""
    feed = catalog.read_table(spark, location, "change_feed", schemas.CHANGE_FEED)
    return changes.dedupe_change_feed(feed)


def normalize_change_envelope(spark: SparkSession, location: str) -> DataFrame:
    """Relation, operation name and both images of every readable change."""
    return changes.normalize_change_envelope(dedupe_change_feed(spark, location))


def route_changes(spark: SparkSession, location: str) -> DataFrame:
    """Each normalized change routed to 'table', 'commit' or 'reject'."""
    return changes.route_changes(normalize_change_envelope(spark, location))


def select_row_image(spark: SparkSession, location: str) -> DataFrame:
    """The row image each normalized change describes."""
    return changes.select_row_image(normalize_change_envelope(spark, location))


def catalog_snapshot_scan(spark: SparkSession, location: str) -> DataFrame:
    """Both snapshot relations as 'read' changes, one per distinct row."""
    inputs = load_snapshots(spark, location)
    return catalog.catalog_snapshot_scan(inputs.commit_snapshot, inputs.table_info_snapshot)


def merge_snapshot_and_feed(spark: SparkSession, location: str) -> DataFrame:
    """The change log: snapshot rows, then feed changes after the snapshot position."""
    p = _pipeline(spark, location)
    snapshot = catalog.catalog_snapshot_scan(p.inputs.commit_snapshot, p.inputs.table_info_snapshot)
    return snapshot.unionByName(changes.feed_log_changes(p.typed_feed))


def reject_changes(spark: SparkSession, location: str) -> DataFrame:
    """Every change the jobs cannot apply, with the first reason that applies.

    The rejected changes are written with their original record to a
    quarantine folder under the checkpoint root; the result is read back
    from it.
    """
    folder = f"{new_work_dir(spark, 'quarantine')}/rejected_changes"
    sink.write_quarantine(changes.reject_changes(_pipeline(spark, location).checked), folder)
    return spark.read.parquet(folder).select("source", "seq", "relation", "reason")


def project_table_changes(spark: SparkSession, location: str) -> DataFrame:
    """Typed table attributes of every table_info change of the log."""
    return _pipeline(spark, location).table_changes


def project_commit_changes(spark: SparkSession, location: str) -> DataFrame:
    """Typed commit fields and committed flags of every commit change of the log."""
    return _pipeline(spark, location).commits_with_files.select(
        "seq", "op", "table_id", "partition_desc", "commit_op", "committed", "before_committed", "file_ops"
    )


def commit_file_stats(spark: SparkSession, location: str) -> DataFrame:
    """Number of file entries and their total size for every commit change."""
    p = _pipeline(spark, location)
    return p.commit_changes.select("seq", "n_files", "n_bytes")


def classify_commit_changes(spark: SparkSession, location: str) -> DataFrame:
    """Effective commit changes labelled retract, compact or append."""
    return _pipeline(spark, location).effective


def decode_file_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Every file entry of every valid commit change."""
    return _pipeline(spark, location).manifest


def invalid_file_entries(spark: SparkSession, location: str) -> DataFrame:
    """Every file entry that cannot be decoded, with the reason."""
    return changes.invalid_file_entries(_pipeline(spark, location).checked)


# -- partitions -----------------------------------------------------------

def partition_assets_history(spark: SparkSession, location: str) -> DataFrame:
    """A partition's four measures after each effective commit change."""
    return _pipeline(spark, location).partition_history


def partition_assets(spark: SparkSession, location: str) -> DataFrame:
    """Current four measures of every partition, with its last seq."""
    return _pipeline(spark, location).partition_assets


def partition_total_assets(spark: SparkSession, location: str) -> DataFrame:
    """Current total files and bytes per partition."""
    return partitions.partition_total_assets(partition_assets(spark, location))


def partition_base_assets(spark: SparkSession, location: str) -> DataFrame:
    """Current files and bytes since the last compaction, per partition."""
    return partitions.partition_base_assets(partition_assets(spark, location))


def compaction_history(spark: SparkSession, location: str) -> DataFrame:
    """Compactions per partition, the last one, and changes since."""
    return partitions.compaction_history(_pipeline(spark, location).effective)


def partition_anomaly_audit(spark: SparkSession, location: str) -> DataFrame:
    """Partitions with negative totals or base above total."""
    return partitions.partition_anomaly_audit(partition_assets(spark, location))


def file_actions_by_partition(spark: SparkSession, location: str) -> DataFrame:
    """Entries and bytes per partition and file action over committed additions."""
    return partitions.file_actions_by_partition(_pipeline(spark, location).added_files("action", "size"))


def top_partitions_by_base_files(spark: SparkSession, location: str) -> DataFrame:
    """The hundred partitions with the most files since their last compaction."""
    return partitions.top_partitions_by_base_files(partition_assets(spark, location))


# -- tables ---------------------------------------------------------------

def table_counts_history(spark: SparkSession, location: str) -> DataFrame:
    """A table's five numbers after each partition change."""
    return _pipeline(spark, location).table_counts_history


def table_file_assets(spark: SparkSession, location: str) -> DataFrame:
    """Current total and base files and bytes per table."""
    return tables.table_file_assets(_pipeline(spark, location).table_numbers)


def table_partition_counts(spark: SparkSession, location: str) -> DataFrame:
    """Current number of partitions with a non-zero file count, per table."""
    return tables.table_partition_counts(_pipeline(spark, location).table_numbers)


def table_assets(spark: SparkSession, location: str) -> DataFrame:
    """Each registered table's latest attributes and numbers."""
    return _pipeline(spark, location).table_assets


def table_assets_history(spark: SparkSession, location: str) -> DataFrame:
    """The attribute/number join as emitted over time."""
    return _pipeline(spark, location).table_assets_history


def unregistered_table_commits(spark: SparkSession, location: str) -> DataFrame:
    """Tables with committed files but no table_info row."""
    p = _pipeline(spark, location)
    return reports.unregistered_table_commits(p.effective, p.table_changes, p.table_numbers)


def tables_without_commits(spark: SparkSession, location: str) -> DataFrame:
    """Registered tables with no effective commit change."""
    p = _pipeline(spark, location)
    return reports.tables_without_commits(tables.latest_attributes(p.table_changes), p.effective)


def commit_change_kinds_by_table(spark: SparkSession, location: str) -> DataFrame:
    """Commit changes per table by outcome."""
    return reports.commit_change_kinds_by_table(_pipeline(spark, location).commit_changes)


def top_tables_by_bytes(spark: SparkSession, location: str) -> DataFrame:
    """The ten largest tables by total bytes in each namespace."""
    return reports.top_tables_by_bytes(table_assets(spark, location))


def table_moves(spark: SparkSession, location: str) -> DataFrame:
    """Every change of a table's namespace, domain or creator."""
    return reports.table_moves(_pipeline(spark, location).table_changes)


def null_group_tables(spark: SparkSession, location: str) -> DataFrame:
    """Tables left out of a rollup because the group value is null."""
    return reports.null_group_tables(_pipeline(spark, location).table_assets_history)


def late_change_report(spark: SparkSession, location: str) -> DataFrame:
    """Feed changes that landed after a higher-seq change of their table."""
    p = _pipeline(spark, location)
    landed = p.changes.filter(
        (F.col("source") == "feed") & F.col("in_log") & F.col("table_id").isNotNull()
    ).select("seq", "table_id", "relation", "landed_at")
    return reports.late_change_report(landed, p.rows_per_chunk)


def approx_file_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate p50, p90, p99 of added file sizes per namespace."""
    p = _pipeline(spark, location)
    return reports.approx_file_size_quantiles(p.added_files("size"), p.table_assets)


def approx_distinct_files_per_table(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct file paths each table has committed."""
    return reports.approx_distinct_files_per_table(_pipeline(spark, location).added_files("path"))


# -- groups ---------------------------------------------------------------

def active_table_membership(spark: SparkSession, location: str) -> DataFrame:
    """Whether each table counts toward each group it was seen under."""
    return groups.active_table_membership(_pipeline(spark, location).contributions)


def namespace_assets(spark: SparkSession, location: str) -> DataFrame:
    """Active tables, partitions, files and bytes per namespace."""
    return _pipeline(spark, location).group_assets("namespace")


def domain_assets(spark: SparkSession, location: str) -> DataFrame:
    """Active tables, partitions, files and bytes per domain."""
    return _pipeline(spark, location).group_assets("domain")


def user_assets(spark: SparkSession, location: str) -> DataFrame:
    """Active tables, partitions, files and bytes per creator."""
    return _pipeline(spark, location).group_assets("creator")


def group_assets_all_levels(spark: SparkSession, location: str) -> DataFrame:
    """The three group rollups in one pass, with a level column."""
    return _pipeline(spark, location).group_assets_all_levels


def group_assets_history(spark: SparkSession, location: str) -> DataFrame:
    """A group's six numbers after each described-table update under it."""
    p = _pipeline(spark, location)
    return groups.group_assets_history(p.table_assets_history, p.seq_boundaries)


def namespace_assets_current_owner(spark: SparkSession, location: str) -> DataFrame:
    """Namespace totals with each table once, under its current namespace."""
    return groups.group_assets_current_owner(table_assets(spark, location), "namespace")


def domain_assets_current_owner(spark: SparkSession, location: str) -> DataFrame:
    """Domain totals with each table once, under its current domain."""
    return groups.group_assets_current_owner(table_assets(spark, location), "domain")


def user_assets_current_owner(spark: SparkSession, location: str) -> DataFrame:
    """Creator totals with each table once, under its current creator."""
    return groups.group_assets_current_owner(table_assets(spark, location), "creator")


def rollup_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Rollup sums against table report sums, per level."""
    p = _pipeline(spark, location)
    return reports.rollup_reconciliation(p.group_assets_all_levels, p.table_assets)


# -- the catalog as it stands ----------------------------------------------

def _written_contested(p: AssetPipeline, folder: str) -> DataFrame:
    """The changes whose deliveries differ, written so that Spark knows how few they are."""
    contested = replica.contested_changes(p.typed)
    contested.write.parquet(f"{folder}/contested")
    return contested.sparkSession.read.schema(contested.schema).parquet(f"{folder}/contested")


def replica_tables(spark: SparkSession, location: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both catalog relations after the whole change log, written below ``folder`` as one table each."""
    p = _pipeline(spark, location)
    feed = replica.log_changes(p.typed_feed, _written_contested(p, folder))
    relations = {
        schemas.COMMIT_RELATION: replica.living_commits(feed, p.inputs.commit_snapshot),
        schemas.TABLE_RELATION: replica.living_tables(feed, p.inputs.table_info_snapshot),
    }
    for name, rows in relations.items():
        rows.write.parquet(f"{folder}/{name}")
    commits, tables_now = [spark.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in relations.items()]
    return commits, tables_now


def catalog_replica(spark: SparkSession, location: str) -> DataFrame:
    """Every row of both catalog relations as it stands at the end of the change log."""
    commits, tables_now = replica_tables(spark, location, new_work_dir(spark, "replica"))
    named = [
        rows.select(F.lit(relation).alias("relation"), F.col(key).alias("row_id"), *[c for c in rows.columns if c != "commit_id"])
        for rows, relation, key in ((commits, schemas.COMMIT_RELATION, "commit_id"), (tables_now, schemas.TABLE_RELATION, "table_id"))
    ]
    return named[0].unionByName(named[1], allowMissingColumns=True)


def removable_files(spark: SparkSession, location: str) -> DataFrame:
    """Data files that only deleted commits name, for a clean-up of the storage."""
    p = _pipeline(spark, location)
    log = replica.log_changes(p.typed, _written_contested(p, new_work_dir(spark, "removable-files")))
    commits = log.where(F.col("relation") == schemas.COMMIT_RELATION)
    return replica.removable_files(commits.select("seq", "op", "row_id", F.col("img.file_ops").alias("file_ops")))


def live_commit_recount(spark: SparkSession, location: str) -> DataFrame:
    """How far each table's reported files and bytes have drifted from the commits that still exist."""
    p = AssetPipeline(load_inputs(spark, location), keep=("row_id",))
    return replica.live_commit_recount(p.changes, tables.table_file_assets(p.table_numbers))


def compaction_plan(spark: SparkSession, location: str) -> DataFrame:
    """Small files of every partition, grouped into compaction tasks of about 128 MiB."""
    commits, _ = replica_tables(spark, location, new_work_dir(spark, "compaction-plan"))
    return replica.compaction_plan(commits)


def _snapshot_time(spark: SparkSession, location: str) -> int:
    """When the later of the two snapshots was taken, in microseconds."""
    marks = catalog.read_table(spark, location, "snapshot_marks", schemas.SNAPSHOT_MARKS)
    return marks.agg(F.max(F.unix_micros("taken_at"))).first()[0] or 0


def _timed_history(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, int, list[int]]:
    """The table history, the time of each change of the feed, the snapshot's time, and where to cut long scans."""
    p = AssetPipeline(load_inputs(spark, location), keep=("ts_ms",))
    times = p.changes.where((F.col("source") == "feed") & F.col("in_log")).select("seq", "ts_ms")
    return p.table_assets_history, times, _snapshot_time(spark, location), p.seq_boundaries


def storage_chargeback(spark: SparkSession, location: str) -> DataFrame:
    """Byte-hours and tables per day and domain since the snapshot."""
    return charges.storage_chargeback(*_timed_history(spark, location))


def storage_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Each table's daily growth so far and its expected size in thirty days."""
    return charges.storage_forecast(*_timed_history(spark, location))


def commit_cleanup_plan(spark: SparkSession, location: str) -> DataFrame:
    """Commits that can be deleted: of dropped tables, abandoned ones, and those that a compaction replaced."""
    p = AssetPipeline(load_inputs(spark, location), keep=("row_id", "ts_ms", "commit_ts"))
    own = F.when(F.col("source") == "snapshot", F.lit(_snapshot_time(spark, location))).otherwise(F.col("ts_ms") * 1000)
    now = p.changes.where("in_log").agg(F.max(own)).first()[0] or 0
    return cleanup.commit_cleanup_plan(p.changes, p.table_changes, now)


def misplaced_files(spark: SparkSession, location: str) -> DataFrame:
    """Live data files that lie outside their table's folder."""
    return cleanup.misplaced_files(*replica_tables(spark, location, new_work_dir(spark, "misplaced-files")))


def lost_change_audit(spark: SparkSession, location: str) -> DataFrame:
    """Changes that don't fit what the log showed of their catalog row before."""
    p = _pipeline(spark, location)
    feed = replica.log_changes(p.typed_feed, _written_contested(p, new_work_dir(spark, "lost-changes")))
    snapshot = cleanup.snapshot_row_states(p.inputs.commit_snapshot, p.inputs.table_info_snapshot)
    states = cleanup.feed_row_states(feed).union(snapshot).checkpoint()
    return cleanup.lost_change_audit(states, scans.seq_boundaries(states.select("seq")))


def column_history(spark: SparkSession, location: str) -> DataFrame:
    """Which columns each table had, of which type, and between which log positions."""
    p = _pipeline(spark, location)
    feed = replica.log_changes(p.typed_feed, _written_contested(p, new_work_dir(spark, "columns")))
    versions = replica.table_versions(feed, p.inputs.table_info_snapshot).where("table_id is not null")
    versions = versions.select("table_id", "seq", "op", "table_schema").dropDuplicates(["table_id", "seq"]).checkpoint()
    return columns.column_history(versions, scans.seq_boundaries(versions.select("seq")))


# -- as of a log position -------------------------------------------------

def table_assets_as_of(spark: SparkSession, location: str, position: int) -> DataFrame:
    """table_assets over the changes with seq at or below ``position``."""
    inputs = load_inputs(spark, location)
    return AssetPipeline(inputs.up_to(position)).table_assets.drop("seq").withColumn("as_of", F.lit(position))


def group_assets_as_of(spark: SparkSession, location: str, position: int) -> DataFrame:
    """The three group reports over the changes with seq at or below ``position``."""
    inputs = load_inputs(spark, location)
    return AssetPipeline(inputs.up_to(position)).group_assets_all_levels


def table_assets_as_of_seq(spark: SparkSession, location: str) -> DataFrame:
    """The table inventory as it stood at the snapshot position."""
    return table_assets_as_of(spark, location, snapshot_position(load_inputs(spark, location)))


def group_assets_as_of_seq(spark: SparkSession, location: str) -> DataFrame:
    """The group reports as they stood at the snapshot position."""
    return group_assets_as_of(spark, location, snapshot_position(load_inputs(spark, location)))


def table_assets_delta_between(spark: SparkSession, location: str, p1: int, p2: int) -> DataFrame:
    """How each table's five numbers changed from position ``p1`` to ``p2``."""
    return reports.table_assets_delta(_pipeline(spark, location).table_counts_history, p1, p2)


def table_assets_delta(spark: SparkSession, location: str) -> DataFrame:
    """How each table's numbers changed between the snapshot and the end of the log."""
    p = _pipeline(spark, location)
    end = p.typed.agg(F.max("seq")).first()[0] or 0
    start = snapshot_position(p.inputs)
    return reports.table_assets_delta(p.table_counts_history, start, max(start, end))


# -- upserted reports -----------------------------------------------------

def _written(spark: SparkSession, level: str, report: DataFrame) -> DataFrame:
    """Writes one upserted report under its table name and reads it back."""
    path = f"{new_work_dir(spark, 'reports')}/{schemas.REPORT_TABLES[level]}"
    sink.write_report(report, path)
    return spark.read.parquet(path)


def upserted_table_assets(spark: SparkSession, location: str) -> DataFrame:
    """The table report upserted onto the prior one, not yet written."""
    p = _pipeline(spark, location)
    return upserts.upsert_table_assets(_prior(spark, location, "table"), upserts.new_table_rows(p.table_assets_history))


def upsert_table_assets(spark: SparkSession, location: str) -> DataFrame:
    """The table report upserted onto the prior one, written as table_level_assets."""
    return _written(spark, "table", upserted_table_assets(spark, location))


def _upsert_group(spark: SparkSession, location: str, level: str) -> DataFrame:
    new = _pipeline(spark, location).group_assets(level)
    return _written(spark, level, upserts.upsert_group_assets(_prior(spark, location, level), new, level))


def upsert_namespace_assets(spark: SparkSession, location: str) -> DataFrame:
    """The namespace report upserted onto the prior one."""
    return _upsert_group(spark, location, "namespace")


def upsert_domain_assets(spark: SparkSession, location: str) -> DataFrame:
    """The domain report upserted onto the prior one."""
    return _upsert_group(spark, location, "domain")


def upsert_user_assets(spark: SparkSession, location: str) -> DataFrame:
    """The creator report upserted onto the prior one."""
    return _upsert_group(spark, location, "creator")


def changed_report_rows(spark: SparkSession, location: str) -> DataFrame:
    """Table report rows a delivery must send: new or changed numbers."""
    return reports.changed_report_rows(upserted_table_assets(spark, location), _prior(spark, location, "table"))
