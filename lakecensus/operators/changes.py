"""From landed change records to the typed changes every report is built from.

The feed is normalized, routed by relation, checked, and projected to narrow
typed rows on the map side: the raw JSON never crosses a shuffle on the way
to the reports. Redelivered records (same ``seq``) are dropped where the
narrow rows are already partitioned by their key, so de-duplication costs no
extra exchange.

Change log ``L``: the snapshot rows as ``read`` changes, then the feed's
``create``, ``update`` and ``delete`` changes of ``table_info`` and
``data_commit_info`` whose ``seq`` lies above that relation's snapshot
position (earlier ones are already in the snapshot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.functions import file_entries as fe
from lakecensus.functions.images import (
    EMPTY_OBJECT,
    OP_NAMES,
    delivery_rank,
    flag_true,
    image_has_fields,
    image_or_empty,
    is_json_object,
    op_name,
    relation_of,
    row_image,
)

# Fields of either relation's row image that the jobs read, parsed in one pass.
IMAGE_FIELDS = (
    "table_id string, table_name string, table_namespace string, domain string, creator string, "
    "commit_id string, partition_desc string, commit_op string, committed string, file_ops array<string>"
)

# Ops a feed change of the log may carry, and the ops a record may carry at all.
LOG_OPS = ("c", "u", "d")

# The record of a rejected change, null for others.
REJECTED_RECORD = ("rejected_topic", "rejected_value")

# Each landed change once with its first landing time, stated in SQL over a
# view named change_feed (deliveries of one seq are identical).
DISTINCT_FEED_SQL = """
SELECT seq, any_value(topic) AS topic, any_value(value) AS value, min(landed_at) AS landed_at
FROM change_feed
GROUP BY seq
"""

# The route of every distinct change whose value is a JSON object, stated in
# SQL over a view named change_feed.
ROUTED_CHANGES_SQL = """
WITH d AS (SELECT seq, any_value(topic) AS topic, any_value(value) AS value FROM change_feed GROUP BY seq)
SELECT seq,
       CASE WHEN len(string_split(topic, '.')) >= 3 THEN string_split(topic, '.')[3] END AS relation,
       CASE WHEN len(string_split(topic, '.')) >= 3 AND string_split(topic, '.')[3] = 'table_info' THEN 'table'
            WHEN len(string_split(topic, '.')) >= 3 AND string_split(topic, '.')[3] = 'data_commit_info' THEN 'commit'
            ELSE 'reject' END AS route
FROM d
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
"""


def dedupe_change_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct ``seq``, with its first landing time.

    Every delivery of a change carries the same topic and value; should
    they differ, :func:`delivery_rank` picks the record. The aggregate combines
    map-side before the shuffle, so a change delivered many times costs one
    row per task.
    """
    record = F.max_by(F.struct("topic", "value"), delivery_rank(F.col("topic"), F.col("value")))
    return feed.groupBy("seq").agg(record.alias("r"), F.min("landed_at").alias("landed_at")).select(
        "seq", "r.topic", "r.value", "landed_at"
    )


def _envelope(value: Column) -> Column:
    return F.from_json(value, schemas.ENVELOPE)


def normalize_change_envelope(distinct_feed: DataFrame) -> DataFrame:
    """Relation, operation name and both images of every JSON-object record."""
    env = _envelope(F.col("value"))
    return distinct_feed.filter(F.col("value").isNotNull() & is_json_object(F.col("value"))).select(
        "seq",
        relation_of(F.col("topic")).alias("relation"),
        op_name(env["op"]).alias("op"),
        image_or_empty(env["before"]).alias("before"),
        image_or_empty(env["after"]).alias("after"),
    )


def route_changes(normalized: DataFrame) -> DataFrame:
    """'table', 'commit' or 'reject' for every normalized change."""
    rel = F.col("relation")
    return normalized.select(
        "seq",
        "relation",
        F.when(rel == schemas.TABLE_RELATION, "table")
        .when(rel == schemas.COMMIT_RELATION, "commit")
        .otherwise("reject")
        .alias("route"),
    )


def select_row_image(normalized: DataFrame) -> DataFrame:
    """The image each change describes: after if it has a field, else before."""
    return normalized.select("seq", row_image(F.col("before"), F.col("after")).alias("image"))


def _above_mark(relation: Column, seq: Column, marks: dict[str, int]) -> Column:
    """True when ``seq`` lies after the relation's snapshot position."""
    result = F.lit(True)
    for rel, mark in marks.items():
        result = F.when(relation == rel, seq > F.lit(mark)).otherwise(result)
    return result


def typed_feed_changes(feed: DataFrame, marks: dict[str, int]) -> DataFrame:
    """Every landed record, parsed and typed; repeats are not yet removed.

    Columns: source, seq, relation, op, front_reason (bad_json,
    unknown_relation, unknown_op), checked (the record is subject to the
    content checks), in_log (the change belongs to ``L``), has_image,
    before_committed, img (parsed image), before, after, topic, value,
    landed_at, ts_ms (when the change was made), row_id (the catalog row it
    changes), commit_ts (a commit's own timestamp), rank (which delivery of a
    ``seq`` stands for the change).
    """
    value = F.col("value")
    ok_json = value.isNotNull() & is_json_object(value)
    env = _envelope(value)
    relation = relation_of(F.col("topic"))
    parsed = feed.select(
        "seq",
        "topic",
        "value",
        "landed_at",
        relation.alias("relation"),
        ok_json.alias("ok_json"),
        F.when(ok_json, env).alias("env"),
    )
    images = parsed.select(
        "seq", "topic", "value", "landed_at", "relation", "ok_json",
        F.col("env.op").alias("op_letter"),
        F.col("env.ts_ms").try_cast("bigint").alias("ts_ms"),
        F.when(F.col("ok_json"), image_or_empty(F.col("env.before"))).alias("before"),
        F.when(F.col("ok_json"), image_or_empty(F.col("env.after"))).alias("after"),
    )
    staged = images.select(
        "*",
        image_has_fields(F.col("before"), value).alias("has_before"),
        image_has_fields(F.col("after"), value).alias("has_after"),
    )
    rel, letter = F.col("relation"), F.col("op_letter")
    front = (
        F.when(~F.col("ok_json"), F.lit("bad_json"))
        .when(rel.isNull() | ~rel.isin(*schemas.RELATIONS), F.lit("unknown_relation"))
        .when(letter.isNull() | ~letter.isin(*OP_NAMES), F.lit("unknown_op"))
    )
    above = _above_mark(rel, F.col("seq"), marks)
    image = (
        F.when(F.col("has_after"), F.col("after"))
        .when(F.col("has_before"), F.col("before"))
        .otherwise(F.lit(EMPTY_OBJECT))
    )
    typed = staged.select(
        F.lit("feed").alias("source"),
        "seq",
        "relation",
        op_name(letter).alias("op"),
        front.alias("front_reason"),
        (front.isNull() & above).alias("checked"),
        (front.isNull() & above & letter.isin(*LOG_OPS)).alias("in_log"),
        (F.col("has_before") | F.col("has_after")).alias("has_image"),
        F.when(F.col("has_before"), flag_true(F.get_json_object(F.col("before"), "$.committed")))
        .otherwise(F.lit(True))
        .alias("before_committed"),
        F.from_json(image, IMAGE_FIELDS).alias("img"),
        "before",
        "after",
        "topic",
        "value",
        "landed_at",
        "ts_ms",
        F.timestamp_millis(F.get_json_object(image, "$.timestamp").try_cast("bigint")).alias("commit_ts"),
        delivery_rank(F.col("topic"), F.col("value")).alias("rank"),
    )
    return typed.withColumn("row_id", _row_id())


def _row_id() -> Column:
    """The id of the catalog row that a change describes: its commit_id or table_id."""
    return F.when(F.col("relation") == schemas.COMMIT_RELATION, F.col("img.commit_id")).otherwise(F.col("img.table_id"))


def typed_snapshot_changes(commit_snapshot: DataFrame, table_info_snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as typed ``read`` changes, built from their columns.

    The same shape as :func:`typed_feed_changes`, without a JSON round trip.
    Repeated rows are not yet removed.
    """
    null_s = F.lit(None).cast("string")

    def img(table_id, name, ns, domain, creator, commit, part, op, committed, files) -> Column:
        return F.struct(
            table_id.alias("table_id"),
            name.alias("table_name"),
            ns.alias("table_namespace"),
            domain.alias("domain"),
            creator.alias("creator"),
            commit.alias("commit_id"),
            part.alias("partition_desc"),
            op.alias("commit_op"),
            committed.alias("committed"),
            files.alias("file_ops"),
        )

    def common(relation: str, image: Column, commit_ts: Column) -> list[Column]:
        return [
            F.lit("snapshot").alias("source"),
            F.col("seq"),
            F.lit(relation).alias("relation"),
            F.lit("read").alias("op"),
            null_s.alias("front_reason"),
            F.lit(True).alias("checked"),
            F.lit(True).alias("in_log"),
            F.lit(True).alias("has_image"),
            F.lit(True).alias("before_committed"),
            image.alias("img"),
            F.lit(EMPTY_OBJECT).alias("before"),
            null_s.alias("after"),
            null_s.alias("topic"),
            F.to_json(F.struct("*")).alias("value"),
            F.lit(None).cast("timestamp").alias("landed_at"),
            F.lit(None).cast("bigint").alias("ts_ms"),
            commit_ts.cast("timestamp").alias("commit_ts"),
            delivery_rank(null_s, null_s).alias("rank"),
        ]

    commits = commit_snapshot.select(
        *common(
            schemas.COMMIT_RELATION,
            img(
                F.col("table_id"), null_s, null_s, null_s, null_s,
                F.col("commit_id"), F.col("partition_desc"), F.col("commit_op"),
                F.lower(F.col("committed").cast("string")), F.col("file_ops"),
            ),
            F.col("commit_ts"),
        )
    )
    tables = table_info_snapshot.select(
        *common(
            schemas.TABLE_RELATION,
            img(
                F.col("table_id"), F.col("table_name"), F.col("table_namespace"), F.col("domain"),
                F.col("creator"), null_s, null_s, null_s, null_s, F.lit(None).cast("array<string>"),
            ),
            F.lit(None),
        )
    )
    return commits.unionByName(tables).withColumn("row_id", _row_id())


def with_content_checks(typed: DataFrame) -> DataFrame:
    """Adds n_files, n_bytes and ``reason``, the first rule a change breaks.

    Content rules apply to snapshot rows and to feed changes above the
    snapshot position: no_image, no_table_id, and for commits null_file_ops,
    bad_entry, null_commit_op. Earlier rules (bad_json, unknown_relation,
    unknown_op) come from the record itself. A rejected change also has its
    record as rejected_topic and rejected_value.
    """
    img = F.col("img")
    is_commit = F.col("relation") == schemas.COMMIT_RELATION
    files = img["file_ops"]
    staged = typed.withColumn(
        "n_bytes", F.when(is_commit & F.col("checked"), fe.files_bytes(files))
    ).withColumn("n_files", F.when(F.col("n_bytes").isNotNull(), F.size(files).cast("bigint")))
    content = (
        F.when(~F.col("has_image"), F.lit("no_image"))
        .when(img["table_id"].isNull(), F.lit("no_table_id"))
        .when(is_commit & files.isNull(), F.lit("null_file_ops"))
        .when(is_commit & F.col("n_bytes").isNull(), F.lit("bad_entry"))
        .when(is_commit & (F.col("op") != "delete") & img["commit_op"].isNull(), F.lit("null_commit_op"))
    )
    judged = staged.withColumn("reason", F.coalesce(F.col("front_reason"), F.when(F.col("checked"), content)))
    rejected = F.col("reason").isNotNull()
    return judged.withColumns({f"rejected_{c}": F.when(rejected, F.col(c)) for c in ("topic", "value")})


def feed_log_changes(typed_feed: DataFrame) -> DataFrame:
    """The feed's part of ``L`` as text: seq, relation, op, before, after."""
    record = F.struct("in_log", "relation", "op", "before", "after")
    return (
        typed_feed.groupBy("seq")
        .agg(F.max_by(record, "rank").alias("c"))
        .filter("c.in_log")
        .select("seq", "c.relation", "c.op", "c.before", "c.after")
    )


# Narrow typed fields of a change: all the reports need once the file list
# has been reduced to its count and size.
def _narrow_fields() -> list[Column]:
    img = F.col("img")
    return [
        F.col("relation"),
        F.col("op"),
        F.col("reason"),
        F.col("in_log"),
        F.col("has_image"),
        F.col("before_committed"),
        img["table_id"].alias("table_id"),
        img["partition_desc"].alias("partition_desc"),
        img["commit_op"].alias("commit_op"),
        flag_true(img["committed"]).alias("committed"),
        F.col("n_files"),
        F.col("n_bytes"),
        img["table_name"].alias("table_name"),
        img["table_namespace"].alias("namespace"),
        img["domain"].alias("domain"),
        img["creator"].alias("creator"),
    ]


def distinct_changes(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One narrow typed row per change (source, seq), repeats resolved.

    ``keep`` names further columns of ``checked`` that the caller needs.

    Each record is parsed, checked and reduced map-side, so the shuffle that
    groups deliveries by ``seq`` moves ~100-byte rows, never the JSON text
    or the file lists; repeated deliveries also combine before it.
    """
    return (
        checked.groupBy("source", "seq")
        .agg(F.max_by(F.struct(*_narrow_fields(), *keep), "rank").alias("c"), F.min("landed_at").alias("landed_at"))
        .select("source", "seq", "c.*", "landed_at")
    )


def project_table_changes(changes: DataFrame) -> DataFrame:
    """Typed attributes of every ``table_info`` change of ``L`` with a table_id."""
    return changes.filter(
        F.col("in_log") & (F.col("relation") == schemas.TABLE_RELATION) & F.col("table_id").isNotNull()
    ).select("seq", "op", "table_id", "table_name", "namespace", "domain", "creator")


def project_commit_changes(changes: DataFrame) -> DataFrame:
    """Typed fields of every ``data_commit_info`` change of ``L`` with an image.

    Input is :func:`distinct_changes` output; the result keeps ``reason``,
    ``n_files`` and ``n_bytes`` so later steps need no second decode.
    """
    return changes.filter(
        F.col("in_log") & (F.col("relation") == schemas.COMMIT_RELATION) & F.col("has_image")
    ).select(
        "seq", "op", "table_id", "partition_desc", "commit_op", "committed", "before_committed",
        "reason", "n_files", "n_bytes",
    )


def commit_changes_with_files(checked: DataFrame, files: Column | None = None) -> DataFrame:
    """As :func:`project_commit_changes`, each change once, with its file list as ``file_ops``.

    The record standing for a change is chosen among all its deliveries
    first; only then are commit changes of the log kept. ``files`` replaces
    the list by what a caller needs of it, before the shuffle.
    """
    img = F.col("img")
    is_commit = F.col("in_log") & (F.col("relation") == schemas.COMMIT_RELATION) & F.col("has_image")
    record = F.struct(
        is_commit.alias("is_commit"),
        F.col("op"),
        img["table_id"].alias("table_id"),
        img["partition_desc"].alias("partition_desc"),
        img["commit_op"].alias("commit_op"),
        flag_true(img["committed"]).alias("committed"),
        F.col("before_committed"),
        F.when(is_commit, img["file_ops"] if files is None else files).alias("file_ops"),
        F.col("reason"),
        F.col("n_files"),
        F.col("n_bytes"),
    )
    return (
        checked.groupBy("source", "seq")
        .agg(F.max_by(record, "rank").alias("c"))
        .filter("c.is_commit")
        .select("seq", "c.*")
        .drop("is_commit")
    )


def commit_kind() -> Column:
    """retract: a delete of a committed row; compact: a CompactionCommit;
    append: any other committed change."""
    return (
        F.when((F.col("op") == "delete") & F.col("before_committed"), F.lit("retract"))
        .when(F.col("commit_op") == "CompactionCommit", F.lit("compact"))
        .otherwise(F.lit("append"))
    )


def is_effective() -> Column:
    """A commit change that counts: committed and not rejected."""
    return F.col("reason").isNull() & F.col("committed")


def classify_commit_changes(commits: DataFrame) -> DataFrame:
    """Effective commit changes, labelled retract, compact or append."""
    return commits.filter(is_effective()).select(
        "seq", "table_id", "partition_desc", commit_kind().alias("kind"), "n_files", "n_bytes"
    )


def committed_additions(commits: DataFrame) -> DataFrame:
    """Effective appends and compactions, with their file lists."""
    return commits.filter(is_effective() & (commit_kind() != "retract"))


def reject_changes(checked: DataFrame) -> DataFrame:
    """One row per rejected change: source, seq, relation, reason, and the record.

    The record standing for a change is chosen as everywhere else; only
    rejected records carry their text through the shuffle.
    """
    verdict = F.struct("reason", "relation", *REJECTED_RECORD)
    return rejected_changes(checked.groupBy("source", "seq").agg(F.max_by(verdict, "rank").alias("v")).select("source", "seq", "v.*"))


def rejected_changes(distinct: DataFrame) -> DataFrame:
    """As :func:`reject_changes`, from :func:`distinct_changes` that kept ``REJECTED_RECORD``: no record is parsed again."""
    return distinct.filter(F.col("reason").isNotNull()).select(
        "source", "seq", "relation", "reason", F.col("rejected_topic").alias("topic"), F.col("rejected_value").alias("value")
    )


def decode_file_manifest(
    checked: DataFrame, fields: tuple[str, ...] = ("path", "action", "size"), additions: bool = False
) -> DataFrame:
    """One row per file entry of every valid commit change, or only of committed ``additions``.

    Entries are decoded where the records are read, so that the shuffle which
    picks one delivery per change moves the wanted ``fields``, not encoded lists.
    """
    entries = F.when(F.col("reason").isNull(), fe.entries(F.col("img.file_ops"), fields))
    commits = commit_changes_with_files(checked, entries)
    valid = committed_additions(commits) if additions else commits.filter(F.col("reason").isNull())
    return (
        valid.filter(F.col("table_id").isNotNull())
        .select("seq", "table_id", "partition_desc", F.posexplode("file_ops").alias("pos", "e"))
        .select("seq", "table_id", "partition_desc", "pos", "e.*")
    )


def invalid_file_entries(checked: DataFrame) -> DataFrame:
    """Every file entry of the log's commit changes that cannot be decoded, with the reason."""
    commits = commit_changes_with_files(checked, fe.bad_entries(F.col("img.file_ops")))
    return commits.select("seq", "table_id", F.explode("file_ops").alias("e")).select(
        "seq", "table_id", "e.pos", "e.reason", "e.entry"
    )
