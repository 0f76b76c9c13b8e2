"""The batch plan from catalog inputs to every intermediate and report.

``AssetPipeline`` wires the operators together lazily: each property is a
DataFrame built on first use, and nothing runs until an action. One query
uses only the part of the plan it needs; Catalyst prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.operators import changes, groups, partitions, scans, tables
from lakecensus.session import checkpoint_root
from lakecensus.sources import catalog


@dataclass(frozen=True)
class CatalogInputs:
    """The captured catalog: landed feed, both snapshots, snapshot positions."""

    feed: DataFrame | None
    commit_snapshot: DataFrame | None
    table_info_snapshot: DataFrame | None
    marks: dict[str, int]

    def up_to(self, position: int) -> CatalogInputs:
        """Only changes with seq at or below ``position``; pushed into the scans."""
        keep = F.col("seq") <= F.lit(position)
        return CatalogInputs(
            None if self.feed is None else self.feed.filter(keep),
            None if self.commit_snapshot is None else self.commit_snapshot.filter(keep),
            None if self.table_info_snapshot is None else self.table_info_snapshot.filter(keep),
            self.marks,
        )

    def after(self, position: int) -> CatalogInputs:
        """Only changes with seq above ``position``; pushed into the scans."""
        keep = F.col("seq") > F.lit(position)
        return CatalogInputs(
            None if self.feed is None else self.feed.filter(keep),
            None if self.commit_snapshot is None else self.commit_snapshot.filter(keep),
            None if self.table_info_snapshot is None else self.table_info_snapshot.filter(keep),
            self.marks,
        )

    def snapshot_only(self) -> CatalogInputs:
        return CatalogInputs(None, self.commit_snapshot, self.table_info_snapshot, self.marks)


def load_inputs(spark: SparkSession, location: str) -> CatalogInputs:
    """Reads the catalog tables under ``location`` with their declared schemas."""
    return CatalogInputs(
        feed=catalog.spread(catalog.read_table(spark, location, "change_feed", schemas.CHANGE_FEED)),
        commit_snapshot=catalog.spread(
            catalog.read_table(spark, location, "commit_snapshot", schemas.COMMIT_SNAPSHOT), by="seq"
        ),
        table_info_snapshot=catalog.read_table(spark, location, "table_info_snapshot", schemas.TABLE_INFO_SNAPSHOT),
        marks=catalog.snapshot_marks(spark, location),
    )


def load_snapshots(spark: SparkSession, location: str) -> CatalogInputs:
    """Only the snapshots under ``location``, for jobs that run before there is a feed."""
    commits = catalog.read_table(spark, location, "commit_snapshot", schemas.COMMIT_SNAPSHOT)
    tables = catalog.read_table(spark, location, "table_info_snapshot", schemas.TABLE_INFO_SNAPSHOT)
    return CatalogInputs(None, catalog.spread(commits, by="seq"), tables, marks={})


class AssetPipeline:
    """Every stage of the asset computation over one set of inputs.

    Built from catalog inputs, or from already typed changes (one narrow row
    per change, as :func:`changes.distinct_changes` makes them) when the
    caller keeps its own change history, as the incremental jobs do. ``keep``
    names columns that ``changes`` holds beside the usual ones: ``row_id``, ``ts_ms``, ``commit_ts``, ``rejected_topic``, ``rejected_value``.
    """

    def __init__(
        self,
        inputs: CatalogInputs | None = None,
        typed_changes: DataFrame | None = None,
        rows_per_chunk: int = scans.ROWS_PER_CHUNK,
        keep: tuple[str, ...] = (),
    ):
        self.inputs = inputs
        self.keep = keep
        self.rows_per_chunk = rows_per_chunk
        if typed_changes is not None:
            self.__dict__["changes"] = typed_changes

    def with_saved_histories(self) -> AssetPipeline:
        """This pipeline with its two histories computed once, for callers that write several results of them."""
        for name in ("partition_history", "table_assets_history"):
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return self

    # -- changes ---------------------------------------------------------
    @cached_property
    def typed_feed(self) -> DataFrame | None:
        if self.inputs.feed is None:
            return None
        return changes.typed_feed_changes(self.inputs.feed, self.inputs.marks)

    @cached_property
    def typed_snapshot(self) -> DataFrame | None:
        if self.inputs.commit_snapshot is None:
            return None
        return changes.typed_snapshot_changes(self.inputs.commit_snapshot, self.inputs.table_info_snapshot)

    @cached_property
    def typed(self) -> DataFrame:
        parts = [p for p in (self.typed_snapshot, self.typed_feed) if p is not None]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def checked(self) -> DataFrame:
        return changes.with_content_checks(self.typed)

    @cached_property
    def changes(self) -> DataFrame:
        """One narrow typed row per change, repeated deliveries resolved.

        Written once to the checkpoint folder: every later stage reads these
        narrow rows, so the raw records are parsed and decoded once however
        many branches the plan has, and a lost executor recomputes from the
        written rows rather than from the feed.
        """
        spark = self.checked.sparkSession
        checkpoint_root(spark)
        return changes.distinct_changes(self.checked, self.keep).checkpoint(eager=True)

    @cached_property
    def table_changes(self) -> DataFrame:
        """Attribute rows of the change log."""
        return changes.project_table_changes(self.changes)

    @cached_property
    def commit_changes(self) -> DataFrame:
        """Typed commit rows of the change log with reason and file stats."""
        return changes.project_commit_changes(self.changes)

    @cached_property
    def commits_with_files(self) -> DataFrame:
        """Commit rows of the change log with their file lists, each once."""
        return changes.commit_changes_with_files(self.checked)

    @cached_property
    def effective(self) -> DataFrame:
        """Effective commit changes."""
        return changes.classify_commit_changes(self.commit_changes)

    # -- partitions ------------------------------------------------------
    @cached_property
    def partition_history(self) -> DataFrame:
        return partitions.partition_assets_history(self.effective, self.seq_boundaries)

    @cached_property
    def partition_assets(self) -> DataFrame:
        return partitions.partition_assets(self.partition_history)

    # -- tables ----------------------------------------------------------
    @cached_property
    def table_numbers(self) -> DataFrame:
        return tables.table_numbers(self.partition_assets)

    @cached_property
    def seq_boundaries(self) -> list[int]:
        """Quantiles of seq over the change log, to cut per-key scans into chunks."""
        return scans.seq_boundaries(self.changes.select("seq"), self.rows_per_chunk)

    @cached_property
    def timeline(self) -> DataFrame:
        return tables.table_timeline(self.partition_history, self.table_changes, self.seq_boundaries)

    @cached_property
    def table_counts_history(self) -> DataFrame:
        return tables.table_counts_history(self.timeline)

    @cached_property
    def table_assets_history(self) -> DataFrame:
        return tables.table_assets_history(self.timeline)

    @cached_property
    def table_assets(self) -> DataFrame:
        return tables.table_assets(self.table_changes, self.table_numbers)

    # -- groups ----------------------------------------------------------
    @cached_property
    def contributions(self) -> DataFrame:
        return groups.group_contributions(self.table_assets_history)

    @cached_property
    def group_assets_all_levels(self) -> DataFrame:
        return groups.group_assets_all_levels(self.table_assets_history)

    def group_assets(self, level: str) -> DataFrame:
        return groups.group_assets(self.table_assets_history, level)

    # -- manifest --------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return changes.decode_file_manifest(self.checked)

    def added_files(self, *fields: str) -> DataFrame:
        """Manifest rows of committed appends and compactions, with only ``fields`` of each file entry."""
        return changes.decode_file_manifest(self.checked, fields, additions=True)
