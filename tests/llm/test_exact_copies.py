"""Exact copies against a plain grouping, with tables too small for a bucket."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from lakecensus.llm import exact_copies, queries


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out.update((i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids)
    return out


# Made-up texts: copies that differ in case, an umlaut that keeps its case, blanks, nulls, a long text, repeated rows.
TEXTS = ["One", "one", "ONE", "Ärger", "ärger", "", None, " ", "a\nb", "a b"]


def check(spark, rows, table_bytes):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "'extra' as part", "doc_id", "1 as content").repartition(3)
    assert Counter(map(tuple, exact_copies.find_copies(docs, table_bytes).collect())) == expected(rows)


def test_odd_texts(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)] + [(3, "Ärger"), (None, "one"), (None, "alone")]
    check(spark, rows + [(80, "x" * 3_000_000), (81, "X" * 3_000_000)], exact_copies.TABLE_BYTES)


def test_full_tables_are_dealt_again(spark):
    check(spark, [(i, f"text {i % 70}") for i in range(200)], 4 * exact_copies.ENTRY_BYTES)


def test_empty_table(spark):
    assert exact_copies.find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_table(spark, location):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{location}/documents.parquet").collect()]
    assert Counter(map(tuple, queries.exact_copy_groups(spark, location).collect())) == expected(rows)
