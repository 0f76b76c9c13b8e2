"""Saved state and incremental application of new changes.

State is a set of tables under one root, each stored by buckets of tables
(:class:`BucketStore`):

* ``changes``: the narrow typed changes of the log, one row per change;
* ``partitions``: per-partition measures;
* ``tables``: per table, in one write, its described table, the table report's
  new row and its per-(level, group) contributions.

Applying a batch of changes recomputes only the tables they touch, from the
full history of those tables, so a change that arrives late is placed at its
``seq`` exactly as a full run would place it. A version reads and writes the
buckets of its own tables only, so its cost follows the batch and its tables,
not the age of the job. It reads what earlier versions wrote and adds parts named
after itself; a replayed batch writes the same parts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.operators import groups, upserts
from lakecensus.operators.partitions import PARTITION_KEY
from lakecensus.plans.buckets import BucketStore
from lakecensus.plans.pipeline import AssetPipeline
from lakecensus.session import checkpoint_root, path_exists

BUCKETS = 16

CHANGES = (
    "source string, seq bigint, relation string, op string, reason string, in_log boolean, has_image boolean, "
    "before_committed boolean, table_id string, partition_desc string, commit_op string, committed boolean, "
    "n_files bigint, n_bytes bigint, table_name string, namespace string, domain string, creator string, "
    "landed_at timestamp"
)
PARTITIONS = (
    "table_id string, partition_desc string, file_counts bigint, file_total_size bigint, file_base_count bigint, "
    "file_base_size bigint, last_seq bigint"
)
TABLES = (
    "table_id string, table_name string, domain string, creator string, namespace string, "
    "partition_counts bigint, file_counts bigint, file_total_size bigint, file_base_count bigint, "
    "file_base_size bigint, seq bigint"
)
TABLE_ROWS = (
    "table_id string, table_name string, domain string, creator string, namespace string, "
    "partition_counts bigint, file_counts bigint, file_total_size bigint, file_base_count bigint, "
    "file_base_size bigint"
)
CONTRIBUTIONS = (
    "level string, group_value string, table_id string, active boolean, partition_counts bigint, "
    "file_counts bigint, file_total_size bigint, file_base_count bigint, file_base_size bigint"
)


# Rows of one table, of which each fills one of the structs. A row without any stands
# for a table that was recomputed, so that a table without results loses its earlier ones.
TABLE_RESULTS = {"described": TABLES, "table_row": TABLE_ROWS, "contribution": CONTRIBUTIONS}


@dataclass(frozen=True)
class AssetState:
    """The state of the asset jobs after one version, as DataFrames."""

    partitions: DataFrame
    tables: DataFrame
    table_rows: DataFrame
    contributions: DataFrame

    def reports(self, priors: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """The four reports, upserted onto ``priors`` when given."""
        rolled = groups.rollup(self.contributions)
        out = {"table": self.table_rows.select(*schemas.TABLE_REPORT.fieldNames())}
        for level in schemas.LEVELS:
            out[level] = rolled.filter(F.col("level") == level).select(
                F.col("group_value").alias(level), *schemas.GROUP_NUMBERS
            )
        if priors:
            out["table"] = upserts.upsert_table_assets(priors["table"], out["table"])
            for level in schemas.LEVELS:
                out[level] = upserts.upsert_group_assets(priors[level], out[level], level)
        return out


class StateStore:
    """Versioned asset state under one root folder.

    ``buckets`` is how many parts the tables are dealt to; more of them make
    small batches cheaper. It must stay the same as long as the state is used.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        bucket = F.pmod(F.xxhash64("table_id"), F.lit(buckets))

        def store(name: str, schema: str, keys: list[str]) -> BucketStore:
            return BucketStore(spark, f"{self.root}/{name}", schema, keys, bucket)

        self.changes = store("changes", CHANGES, ["source", "seq"])
        self.partitions = store("partitions", PARTITIONS, PARTITION_KEY)
        results = ", ".join(f"{name} struct<{fields.replace(' ', ': ').replace(',: ', ', ')}>" for name, fields in TABLE_RESULTS.items())
        self.tables = store("tables", f"table_id string, {results}", ["table_id"])

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/version={version}"

    def complete(self, version: int) -> bool:
        """Whether all tables of ``version`` were written in full."""
        return path_exists(self.spark, f"{self._version_path(version)}/_SUCCESS")

    def load(self, version: int) -> AssetState | None:
        """The state after ``version``, if it is complete."""
        if not self.complete(version):
            return None
        saved = self.tables.latest(version + 1)
        described, table_rows, contributions = (saved.filter(F.col(name).isNotNull()).select(f"{name}.*") for name in TABLE_RESULTS)
        return AssetState(self.partitions.latest(version + 1), described, table_rows, contributions)

    def apply(self, new_changes: DataFrame, version: int) -> AssetState:
        """Adds typed changes of the log as ``version`` and saves the new state.

        ``new_changes`` holds one narrow row per change, saved by the caller, as it is
        read more than once (repeats of changes already saved for the table are
        dropped). Only tables with a new change are recomputed; the others keep their saved rows.
        """
        checkpoint_root(self.spark)
        keyed = new_changes.filter(F.col("in_log") & F.col("table_id").isNotNull())
        known = self.changes.all_rows(version, self.changes.buckets_of(keyed)).select("source", "seq")
        fresh = keyed.join(known, ["source", "seq"], "left_anti").checkpoint(eager=True)
        buckets = self.changes.buckets_of(fresh)
        if buckets:
            self._recompute(fresh, version, buckets)
        given = keyed.agg(F.count(F.lit(1)).alias("n_changes"), F.count_distinct("table_id").alias("n_tables"))
        given.write.mode("overwrite").parquet(self._version_path(version))
        return self.load(version)

    def _recompute(self, fresh: DataFrame, version: int, buckets: list[int]) -> None:
        """Saves changes not saved before, and the new results of their tables."""
        self.changes.save(fresh, version, buckets)
        touched = fresh.select("table_id").distinct()
        history = self.changes.all_rows(version + 1, buckets).join(touched, "table_id", "left_semi")
        pipeline = AssetPipeline(typed_changes=history.checkpoint(eager=True)).with_saved_histories()
        self.partitions.save(pipeline.partition_assets, version, buckets)
        recomputed = {
            "described": pipeline.table_assets,
            "table_row": upserts.new_table_rows(pipeline.table_assets_history),
            "contribution": pipeline.contributions,
        }
        rows = touched
        for name, df in recomputed.items():
            fields = [c.split()[0] for c in TABLE_RESULTS[name].split(", ")]
            rows = rows.unionByName(df.select("table_id", F.struct(*fields).alias(name)), allowMissingColumns=True)
        self.tables.save(rows, version, buckets)
