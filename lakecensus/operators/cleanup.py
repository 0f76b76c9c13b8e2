"""What can go, what lies in the wrong place, and what the capture of changes has lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.functions.images import flag_true, has_fields, row_image
from lakecensus.operators.replica import COMMIT_IMAGE, TABLE_FIELDS, TABLE_IMAGE, file_entries
from lakecensus.operators.scans import previous_by_key

COMMIT_FIELDS = ["table_id", "partition_desc", "commit_op", "committed", "file_ops"]


def commit_cleanup_plan(changes: DataFrame, table_changes: DataFrame, now: int) -> DataFrame:
    """Commits that the catalog no longer needs, with the first reason that applies.

    ``dropped_table``: the table's last change is a delete. ``abandoned``: never
    committed, and over a day older than ``now`` (microseconds). ``superseded``: a
    compaction that was first committed after the commit's last change replaced its partition.

    ``changes`` are typed changes with ``row_id`` and ``commit_ts``, ``table_changes`` the log's changes of tables.
    """
    commits = changes.where(F.col("in_log") & (F.col("relation") == schemas.COMMIT_RELATION) & F.col("row_id").isNotNull())
    fields = ["op", "seq", "reason", "table_id", "partition_desc", "commit_op", "committed", "commit_ts", "n_files", "n_bytes"]
    last = F.max_by(F.struct(*fields), "seq").alias("c")
    living = commits.groupBy(F.col("row_id").alias("commit_id")).agg(last, F.min(F.when(F.col("committed"), F.col("seq"))).alias("committed_seq"))
    living = living.select("commit_id", "committed_seq", "c.*").where("op != 'delete'").checkpoint()

    dropped = table_changes.groupBy("table_id").agg(F.max_by("op", "seq").alias("last_op")).where("last_op = 'delete'")
    compactions = living.where("committed and commit_op = 'CompactionCommit' and reason is null")
    # One struct for the partition: it also joins where a part of it is null.
    partition = F.struct("table_id", "partition_desc").alias("partition")
    compacted = compactions.groupBy(partition).agg(F.max("committed_seq").alias("compacted_seq"))
    judged = living.withColumn("partition", partition).join(compacted, "partition", "left").join(dropped, "table_id", "left")
    day_before = F.timestamp_micros(F.lit(now - 24 * 3_600_000_000))
    reason = (
        F.when(F.col("last_op").isNotNull(), "dropped_table")
        .when(~F.col("committed") & (F.col("commit_ts") < day_before), "abandoned")
        .when(F.col("committed") & (F.col("compacted_seq") > F.col("seq")), "superseded")
    )
    return judged.select("commit_id", "table_id", "partition_desc", reason.alias("reason"), "n_files", "n_bytes").where("reason is not null")


def misplaced_files(commits: DataFrame, tables: DataFrame) -> DataFrame:
    """Live data files outside their table's folder, and the table whose folder holds them instead.

    Input: both catalog relations as they stand. Folders are found by joining
    each parent of a file's directory with the tables' folders, once per
    directory, so no path is compared with all tables.
    """
    placed = tables.select("table_id", "table_path", F.rtrim("table_path", F.lit("/")).alias("folder")).where("folder != ''")
    entries = file_entries(commits.where("committed"), ["table_id"]).where("path != '' and size is not null")
    files = entries.groupBy("table_id", "path").agg(
        F.max("size").alias("size"), F.count_if(F.col("action") == "add").alias("added"), F.count_if(F.col("action") == "del").alias("deleted")
    )
    outside = files.where("added > 0 and deleted = 0").join(placed, "table_id").where(~F.startswith("path", F.concat("folder", F.lit("/"))))
    outside = outside.withColumn("directory", F.regexp_extract("path", r"(?s)^(.*)/", 1)).drop("added", "deleted", "folder").checkpoint()

    owners = placed.groupBy("folder").agg(F.min("table_id").alias("owner"))
    steps = F.split("directory", "/")
    parents = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    directories = outside.select("directory").distinct().select("directory", F.explode(parents).alias("folder"))
    holders = directories.join(owners, "folder").groupBy("directory").agg(F.max_by("owner", F.length("folder")).alias("inside_table_id"))
    return outside.join(holders, "directory", "left").select("table_id", "path", "size", "table_path", "inside_table_id")


def _digest(fields: list[Column | str]) -> Column:
    """A short stand-in for the values of ``fields``; JSON text tells null from empty."""
    return F.unhex(F.md5(F.to_json(F.struct(*fields))))


def feed_row_states(feed_changes: DataFrame) -> DataFrame:
    """``(relation, row_id, seq, op, before, image)`` of the feed's changes; both images as digests.

    ``before`` is null where the change has no earlier image.
    """
    def digest(image: Column) -> Column:
        commit, table = F.from_json(image, COMMIT_IMAGE), F.from_json(image, TABLE_IMAGE)
        flag = {"committed": flag_true(commit["committed"])}
        of_commit = _digest([flag.get(c, commit[c]).alias(c) for c in COMMIT_FIELDS])
        of_table = _digest([table[c].alias(c) for c in ("table_id", *TABLE_FIELDS)])
        return F.when(F.col("relation") == schemas.COMMIT_RELATION, of_commit).otherwise(of_table)

    before = F.when(has_fields(F.col("before")), digest(F.col("before")))
    image = digest(row_image(F.col("before"), F.col("after")))
    return feed_changes.select("relation", "row_id", "seq", "op", before.alias("before"), image.alias("image"))


def snapshot_row_states(commit_snapshot: DataFrame, table_info_snapshot: DataFrame) -> DataFrame:
    """The snapshot's rows in the form of :func:`feed_row_states`."""
    def states(rows: DataFrame, relation: str, row_id: str, fields: list[Column | str]) -> DataFrame:
        none = F.lit(None).cast("binary")
        return rows.select(F.lit(relation).alias("relation"), F.col(row_id).alias("row_id"), "seq", F.lit("read").alias("op"), none.alias("before"), _digest(fields).alias("image"))

    flag = {"committed": F.coalesce("committed", F.lit(False)).alias("committed")}
    commits = states(commit_snapshot, schemas.COMMIT_RELATION, "commit_id", [flag.get(c, c) for c in COMMIT_FIELDS])
    return commits.union(states(table_info_snapshot, schemas.TABLE_RELATION, "table_id", ["table_id", *TABLE_FIELDS]))


def lost_change_audit(states: DataFrame, boundaries: list[int] | None = None) -> DataFrame:
    """Changes that don't fit the change before them, where the capture must have lost one.

    ``row_missing``: an update or delete of a row that doesn't exist;
    ``row_exists``: a create of one that does; ``values_differ``: the change's
    earlier image isn't what the log showed last. Rows without an id are
    skipped. ``states`` are row states, repeated deliveries included.
    """
    once = states.where("row_id is not null").dropDuplicates(["relation", "row_id", "seq"])
    latest = once.withColumn("state", F.struct("seq", "op", "image"))
    compared = previous_by_key(latest, ["relation", "row_id"], boundaries or [], ["state"])
    exists = F.coalesce(F.col("prev_state.op") != "delete", F.lit(False))
    changes_row = F.col("op").isin("update", "delete")
    finding = (
        F.when(changes_row & ~exists, "row_missing")
        .when((F.col("op") == "create") & exists, "row_exists")
        .when(changes_row & (F.col("before") != F.col("prev_state.image")), "values_differ")
    )
    return compared.select(
        "relation", "row_id", "seq", "op", finding.alias("finding"), F.col("prev_state.seq").alias("previous_seq")
    ).where("finding is not null")
