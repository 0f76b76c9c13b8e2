"""Declared schemas of the catalog inputs, the parsed row images and the reports.

Every read names its schema; nothing is inferred. Row images arrive as JSON
text, so the image schemas list only the fields the jobs read: extra fields
are ignored and missing ones come back as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed change records, in landing order.
CHANGE_FEED = _struct(("seq", L), ("topic", S), ("value", S), ("landed_at", TS))

# data_commit_info rows alive when the snapshot was taken.
COMMIT_SNAPSHOT = _struct(
    ("commit_id", S),
    ("table_id", S),
    ("partition_desc", S),
    ("commit_op", S),
    ("committed", B),
    ("file_ops", T.ArrayType(S)),
    ("commit_ts", TS),
    ("seq", L),
)

# table_info rows alive when the snapshot was taken.
TABLE_INFO_SNAPSHOT = _struct(
    ("table_id", S),
    ("table_name", S),
    ("table_namespace", S),
    ("table_path", S),
    ("table_schema", S),
    ("properties", S),
    ("partitions", S),
    ("domain", S),
    ("creator", S),
    ("seq", L),
)

# Log position at which each relation's snapshot was taken.
SNAPSHOT_MARKS = _struct(("relation", S), ("snapshot_seq", L), ("taken_at", TS))

TABLE_NUMBERS = ["partition_counts", "file_counts", "file_total_size", "file_base_count", "file_base_size"]
TABLE_ATTRIBUTES = ["table_name", "domain", "creator", "namespace"]

# table_level_assets: key, four attributes, five numbers.
TABLE_REPORT = _struct(("table_id", S), *[(c, S) for c in TABLE_ATTRIBUTES], *[(c, L) for c in TABLE_NUMBERS])

# The group reports name their base file count with a plural.
GROUP_NUMBERS = ["table_counts", "partition_counts", "file_counts", "file_total_size", "file_base_counts", "file_base_size"]


def group_report(key: str) -> T.StructType:
    """namespace_level_assets, domain_level_assets or user_level_assets."""
    return _struct((key, S), *[(c, L) for c in GROUP_NUMBERS])


# The change envelope: the operation letter, the time of the change, and both row images as raw JSON text.
ENVELOPE = "op string, before string, after string, ts_ms string"

# The two relations a change may describe.
TABLE_RELATION = "table_info"
COMMIT_RELATION = "data_commit_info"
RELATIONS = (TABLE_RELATION, COMMIT_RELATION)

# Group levels of the rollups and the table_assets column that holds each.
LEVELS = ("namespace", "domain", "creator")

# Report names as the database tables call them.
REPORT_TABLES = {
    "table": "table_level_assets",
    "namespace": "namespace_level_assets",
    "domain": "domain_level_assets",
    "creator": "user_level_assets",
}
