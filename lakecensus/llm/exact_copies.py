"""Exact duplicates by Grace hashing.

Records are dealt by a hash of their text into buckets, which Spark spills to
its shuffle files. One task reads a bucket into a hash table of bounded size
whose keys are the complete texts: a Python ``dict`` is an open-addressing table,
and it compares keys in full where their hashes agree. Texts that find the table
full are written out and dealt again by another hash, until nothing is left over.

Before the first deal each task puts its own records through such a table, so that a
text with very many copies is shuffled once per task and not once per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.session import new_work_dir

TABLE_BYTES = 64 << 20  # texts that one table may hold
ENTRY_BYTES = 200  # what an entry takes beside its text
ROWS_AT_ONCE = 1000


class TextTable:
    """Numbers for texts, equal ones for equal texts, while there is room."""

    def __init__(self, room: int):
        self.room = room
        self.numbers: dict[bytes, int] = {}

    def find(self, text: bytes, number: int) -> int | None:
        """The number of the text, which is ``number`` if the text is new; None if it is new and the table is full."""
        found = self.numbers.get(text)
        if found is not None:
            return found
        if self.room <= 0:
            return None
        self.room -= len(text) + ENTRY_BYTES
        self.numbers[text] = number
        return number


def _local_groups(room: int):
    """Numbers the texts of a task's own records; ``content`` comes with the first record of each text only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, number = TextTable(room), TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            groups, contents = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                content = (text or b"").lower()  # of bytes, this changes A-Z only
                found = table.find(content, number)
                if found is None:  # full: go on with an empty one, later tables bring the copies together
                    table = TextTable(room)
                    found = table.find(content, number)
                contents.append(content if found == number else None)
                groups.append(found)
                number += 1
            sizes = [None if c is None else len(c) for c in contents]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(groups, pa.int64()), pa.array(contents, pa.binary()), pa.array(sizes, pa.int64())],
                names=["doc_id", "part", "content", "size"],
            )

    return run


def _bucket(room: int):
    """Brings the parts of a bucket together by text; those that find the table full keep their content and have no text number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, digests = TextTable(room), {}
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            parts, contents, found = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for i, (part, content) in enumerate(zip(parts, contents)):
                text = table.find(content, part)
                if text == part:
                    digests[part] = hashlib.sha256(content).hexdigest()
                if text is not None:
                    contents[i] = None
                found.append(text)
            sizes = [None if c is None else len(c) for c in contents]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(contents, pa.binary()), pa.array(sizes, pa.int64()), pa.array(found, pa.int64()),
                 pa.array(map(digests.get, found), pa.string())],
                names=["part", "content", "size", "text", "text_sha256"],
            )

    return run


def find_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs (doc_id, text)``.

    Texts are equal when they are identical but for the case of A-Z; a null
    text is an empty one. Of equal texts the row with the largest doc_id stays,
    and ``keep_id`` names it. Rows that repeat a doc_id and text all count in
    ``group_size`` and share their mark. A row without doc_id stays only where no copy has one.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-copies")
    own = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_local_groups(table_bytes), "doc_id long, part long, content binary, size long")
    own.write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")

    left, level, resolved = own.where("content is not null").select("part", "content", "size"), 0, None
    while size := left.agg(F.sum(F.col("size") + ENTRY_BYTES)).first()[0]:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // table_bytes + 1)
        # Another hash at each level, so that texts of one bucket part at the next.
        dealt = left.select("part", "content").repartition(buckets, F.xxhash64("content", F.lit(level)))
        dealt.mapInArrow(_bucket(table_bytes), "part long, content binary, size long, text long, text_sha256 string").write.parquet(f"{folder}/{level}")
        done = spark.read.parquet(f"{folder}/{level}")
        found = done.where("text is not null").select("part", "text", "text_sha256")
        resolved = found if resolved is None else resolved.union(found)
        left, level = done.where("text is null").select("part", "content", "size"), level + 1
    if resolved is None:
        resolved = spark.createDataFrame([], "part long, text long, text_sha256 string")

    # Counts go from parts to texts and back: a part is some of one task's rows, so no key is hot.
    parts = own.groupBy("part").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("rows")).join(resolved, "part")
    texts = parts.groupBy("text").agg(F.max("keep_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    named = parts.select("part", "text", "text_sha256").join(texts, "text").drop("text")
    return own.select("doc_id", "part").join(named, "part").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
