"""Removal of repeated strings from whole tables, against a count of all strings."""

from __future__ import annotations

import hashlib
from collections import Counter

from lakecensus.llm import queries


def test_whole_table(spark, location):
    docs = [(r["doc_id"], (r["text"] or "").encode()) for r in spark.read.parquet(f"{location}/documents.parquet").collect()]
    seen = Counter(hash(text[i:i + 400]) for _, text in docs for i in range(len(text) - 399))
    expected = Counter()
    for doc_id, text in docs:
        kept, covered, spans = bytearray(), 0, 0
        for i in range(len(text)):
            if i + 400 <= len(text) and seen[hash(text[i:i + 400])] > 1:
                spans += i > covered or not covered
                covered = i + 400
            if i >= covered:
                kept.append(text[i])
        expected[doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, queries.repeated_strings_removed(spark, location).collect())) == expected
