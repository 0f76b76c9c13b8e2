"""The catalog's two relations as they stand now, and what follows from them.

A catalog row is known by its id: ``commit_id`` or ``table_id``. It exists while its
last change in the log is not a delete. Data files are named by commits only,
so the living commits tell which files can go, what the reported totals should
be, and which small files are worth putting together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.functions import file_entries as fe
from lakecensus.functions.images import flag_true, row_image
from lakecensus.operators.scans import ROWS_PER_CHUNK, running_by_key

# Row images in full; committed and timestamp are read as text, as both come in several forms.
COMMIT_IMAGE = "commit_id string, table_id string, partition_desc string, commit_op string, committed string, file_ops array<string>, timestamp string"
TABLE_FIELDS = ["table_name", "table_namespace", "table_path", "table_schema", "properties", "partitions", "domain", "creator"]
TABLE_IMAGE = "table_id string, " + ", ".join(f"{c} string" for c in TABLE_FIELDS)

# Bytes of data files that one compaction task should read.
TASK_BYTES = 128 << 20


def contested_changes(typed: DataFrame) -> DataFrame:
    """``(source, seq, record)`` of the changes whose deliveries differ, with the rank of the one that counts. Normally none."""
    ranks = typed.groupBy("source", "seq").agg(F.min("rank").alias("least"), F.max("rank").alias("record"))
    return ranks.where(~F.col("least").eqNullSafe(F.col("record"))).select("source", "seq", "record")


def log_changes(typed: DataFrame, contested: DataFrame) -> DataFrame:
    """The deliveries in ``typed`` that belong to the change log; deliveries of one change are alike.

    ``contested`` should be a written table: it is next to empty, and Spark then
    joins it without moving the records.
    """
    judged = typed.join(contested, ["source", "seq"], "left")
    return judged.where((F.col("record").isNull() | F.col("rank").eqNullSafe(F.col("record"))) & F.col("in_log")).drop("record")


def _latest(changes: DataFrame, row_id: str, fields: list[str]) -> DataFrame:
    """The last change of each catalog row, unless it is a delete.

    Changes combine before the shuffle, so that an old version of a row leaves its task only if no newer one is there.
    """
    last = F.max_by(F.struct("op", *fields), "seq").alias("r")
    rows = changes.where(F.col(row_id).isNotNull()).groupBy(row_id).agg(last, F.max("seq").alias("seq"))
    return rows.where("r.op != 'delete'").select(row_id, "seq", *[f"r.{c}" for c in fields])


def living_commits(feed_changes: DataFrame, commit_snapshot: DataFrame) -> DataFrame:
    """The ``data_commit_info`` rows that exist after the whole change log.

    ``feed_changes`` are the feed's deliveries in the log, ``commit_snapshot`` the snapshot as read.
    """
    image = F.from_json(row_image(F.col("before"), F.col("after")), COMMIT_IMAGE).alias("i")
    fed = feed_changes.where(F.col("relation") == schemas.COMMIT_RELATION).select("seq", "op", image).select(
        "seq", "op", "i.commit_id", "i.table_id", "i.partition_desc", "i.commit_op",
        flag_true(F.col("i.committed")).alias("committed"), "i.file_ops",
        F.timestamp_millis(F.col("i.timestamp").try_cast("bigint")).alias("commit_ts"),
    )
    read = commit_snapshot.select(
        "seq", F.lit("read").alias("op"), "commit_id", "table_id", "partition_desc", "commit_op",
        F.coalesce("committed", F.lit(False)).alias("committed"), "file_ops", "commit_ts",
    )
    return _latest(fed.unionByName(read), "commit_id", ["table_id", "partition_desc", "commit_op", "committed", "file_ops", "commit_ts"])


def table_versions(feed_changes: DataFrame, table_info_snapshot: DataFrame) -> DataFrame:
    """``seq``, ``op`` and all fields of every ``table_info`` change of the log; repeated deliveries stay."""
    image = F.from_json(row_image(F.col("before"), F.col("after")), TABLE_IMAGE).alias("i")
    fed = feed_changes.where(F.col("relation") == schemas.TABLE_RELATION).select("seq", "op", image).select("seq", "op", "i.*")
    read = table_info_snapshot.select("seq", F.lit("read").alias("op"), "table_id", *TABLE_FIELDS)
    return fed.unionByName(read)


def living_tables(feed_changes: DataFrame, table_info_snapshot: DataFrame) -> DataFrame:
    """The ``table_info`` rows that exist after the whole change log."""
    return _latest(table_versions(feed_changes, table_info_snapshot), "table_id", TABLE_FIELDS)


def file_entries(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per Base64 entry of ``file_ops``: path, action and size, the size null where it is no number."""
    return rows.select(*keep, F.explode(fe.entries(F.col("file_ops"))).alias("e")).select(*keep, "e.*").where("path is not null")


def removable_files(commit_changes: DataFrame) -> DataFrame:
    """Data files named by deleted commits and by nothing else: path, largest known size, seq of the last delete.

    Input: the log's commit changes ``(seq, op, row_id, file_ops)``. A change without
    a commit_id keeps its files for good. Lists are decoded before the shuffle, so
    only paths move; a file is counted per commit first, then per path.
    """
    last = commit_changes.where("row_id is not null").groupBy("row_id").agg(
        F.max_by("op", "seq").alias("last_op"), F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("deleted_seq")
    )
    gone = last.where("last_op = 'delete'").select("row_id", "deleted_seq")
    named = file_entries(commit_changes, ["row_id"]).where("path != ''").groupBy("row_id", "path").agg(F.max("size").alias("size"))
    return (
        named.join(gone, "row_id", "left")
        .groupBy("path")
        .agg(F.max("size").alias("bytes"), F.max("deleted_seq").alias("released_seq"), F.count_if(F.col("deleted_seq").isNull()).alias("holders"))
        .where("holders = 0")
        .drop("holders")
    )


def live_commit_recount(changes: DataFrame, reported: DataFrame) -> DataFrame:
    """Reported files and bytes per table beside those of the commits that still exist.

    ``changes`` are typed changes with their ``row_id``; ``reported`` has one row per table.
    """
    last = F.max_by(F.struct("op", "reason", "committed", "table_id", "n_files", "n_bytes"), "seq").alias("c")
    commits = changes.where(F.col("in_log") & (F.col("relation") == schemas.COMMIT_RELATION) & F.col("row_id").isNotNull())
    living = commits.groupBy("row_id").agg(last).select("c.*").where("op != 'delete' and committed and reason is null")
    counted = living.groupBy("table_id").agg(F.sum("n_files").alias("live_files"), F.sum("n_bytes").alias("live_bytes"))
    files, size = F.coalesce("live_files", F.lit(0)), F.coalesce("live_bytes", F.lit(0))
    return reported.join(counted, "table_id", "left").select(
        "table_id",
        "file_counts", files.alias("live_files"), (F.col("file_counts") - files).alias("extra_files"),
        "file_total_size", size.alias("live_bytes"), (F.col("file_total_size") - size).alias("extra_bytes"),
    )


def compaction_plan(commits: DataFrame, task_bytes: int = TASK_BYTES, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """The small files of every partition with at least two, dealt to tasks of about ``task_bytes``.

    Input: living commits. A file's task is the number of whole ``task_bytes`` in
    front of it, so a task holds less than twice that, and a partition of X bytes has at
    most X / task_bytes + 1 tasks. Files are added up in the order of a hash of
    their path, whose range is cut into equal chunks, so a huge partition spreads over many tasks.
    """
    key = ["table_id", "partition_desc"]
    entries = file_entries(commits.where("committed"), key).where("size is not null")
    files = entries.groupBy(*key, "path").agg(
        F.max("size").alias("size"), F.count_if(F.col("action") == "add").alias("added"), F.count_if(F.col("action") == "del").alias("deleted")
    )
    small = files.where((F.col("added") > 0) & (F.col("deleted") == 0) & F.col("size").between(0, task_bytes - 1))
    # One struct for the partition: it also joins where the description is null.
    placed = small.select(F.struct(*key).alias("partition"), "path", "size", F.shiftright(F.xxhash64("path"), 2).alias("seq"))
    placed = placed.checkpoint()
    several = placed.groupBy("partition").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("partition")
    placed = placed.join(several, "partition")
    chunks = -(-placed.count() // rows_per_chunk)
    if chunks > 1:
        cuts = [(1 << 62) * i // chunks - (1 << 61) for i in range(1, chunks)]
        summed = running_by_key(placed, "partition", cuts, ["size"])
    else:
        running = Window.partitionBy("partition").orderBy("seq", "path").rowsBetween(Window.unboundedPreceding, 0)
        summed = placed.withColumn("run_size", F.sum("size").over(running))
    before = F.col("run_size") - F.col("size")
    return summed.select("partition.*", "path", "size", ((before - before % task_bytes) / task_bytes).cast("bigint").alias("task"))
