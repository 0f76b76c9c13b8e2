"""Readers of the catalog inputs: snapshots, the landed change feed, the marks.

Each input is read with its declared schema. Parquet folders are split by
file and row group; a JDBC source is read in parallel ranges of ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.functions.images import EMPTY_OBJECT


@dataclass(frozen=True)
class JdbcSplits:
    """Parallel ranged read of one relation over JDBC, split on ``seq``."""

    url: str
    table: str
    lower_seq: int
    upper_seq: int
    num_splits: int = 8
    properties: dict | None = None


def read_table(spark: SparkSession, location: str, name: str, schema) -> DataFrame:
    """One Parquet table ``<location>/<name>.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{location}/{name}.parquet")


def spread(df: DataFrame, by: str | None = None) -> DataFrame:
    """Spreads a scan over all cores when its files give fewer splits than that.

    A table stored as a few large row groups scans in a few tasks, and the
    per-record parsing that follows would run in those tasks alone. Many
    files or row groups already split finely and are left as they are.
    With ``by``, the splits are ranges of that column (as a partitioned
    database read would make them), else rows are dealt round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartitionByRange(cores, by) if by else df.repartition(cores)


def read_jdbc_snapshot(spark: SparkSession, splits: JdbcSplits, schema) -> DataFrame:
    """A snapshot relation read over JDBC in ``num_splits`` ranges of ``seq``."""
    df = spark.read.jdbc(
        splits.url,
        splits.table,
        column="seq",
        lowerBound=splits.lower_seq,
        upperBound=splits.upper_seq,
        numPartitions=splits.num_splits,
        properties=splits.properties or {},
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot_marks(spark: SparkSession, location: str) -> dict[str, int]:
    """Snapshot position of each captured relation.

    The marks table has one row per relation (its first column is unique),
    and only the two captured relations are kept, so at most two rows reach
    the driver.
    """
    rows = (
        read_table(spark, location, "snapshot_marks", schemas.SNAPSHOT_MARKS)
        .filter(F.col("relation").isin(*schemas.RELATIONS))
        .select("relation", "snapshot_seq")
        .collect()
    )
    return {r["relation"]: r["snapshot_seq"] for r in rows if r["snapshot_seq"] is not None}


def catalog_snapshot_scan(commit_snapshot: DataFrame, table_info_snapshot: DataFrame) -> DataFrame:
    """Both snapshot relations as ``read`` changes, one per distinct row.

    ``after`` holds every column but ``seq`` as a JSON object, nulls written
    out. Identical repeated commit rows (a split read twice) count once; the
    de-duplication aggregates map-side before it shuffles.
    """
    keep_nulls = {"ignoreNullFields": "false"}
    commits = commit_snapshot.dropDuplicates(["seq", "commit_id"]).select(
        "seq",
        F.lit(schemas.COMMIT_RELATION).alias("relation"),
        F.lit("read").alias("op"),
        F.lit(EMPTY_OBJECT).alias("before"),
        F.to_json(
            F.struct("commit_id", "table_id", "partition_desc", "commit_op", "committed", "file_ops", "commit_ts"),
            keep_nulls,
        ).alias("after"),
    )
    # table_id is unique in the table snapshot, so its rows are distinct as read.
    tables = table_info_snapshot.select(
        "seq",
        F.lit(schemas.TABLE_RELATION).alias("relation"),
        F.lit("read").alias("op"),
        F.lit(EMPTY_OBJECT).alias("before"),
        F.to_json(
            F.struct(
                "table_id",
                "table_name",
                "table_namespace",
                "table_path",
                "table_schema",
                "properties",
                "partitions",
                "domain",
                "creator",
            ),
            keep_nulls,
        ).alias("after"),
    )
    return commits.unionByName(tables)


def read_change_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed change feed as a stream of Parquet files, declared schema."""
    reader = spark.readStream.schema(schemas.CHANGE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
