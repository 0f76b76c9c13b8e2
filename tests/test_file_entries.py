"""File entries: what is read from them, and how often their texts are searched."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from lakecensus.functions import file_entries as fe

# Made-up entry texts: path, action and size expected of each.
ENTRIES = {
    "(a/b.parquet,add,12,id)": ("a/b.parquet", "add", 12),
    "(a/b.parquet,add,12)": ("a/b.parquet", "add", 12),
    '("a,b",add,"7",id)': ("a,b", "add", 7),
    "(a(1),add,-5)": ("a(1)", "add", -5),
    "(a,add,5)x)": ("a", "add", None),
    "a,add,+9": ("a", "add", 9),
    "(a,add,9223372036854775808)": ("a", "add", None),
    "(a,add)": ("a", "add", None),
}


def test_fields_and_sizes(spark):
    encoded = [base64.b64encode(t.encode()).decode() for t in ENTRIES]
    row = spark.createDataFrame([(encoded,)], "f array<string>").select(fe.entries(F.col("f")), fe.entry_sizes(F.col("f"))).first()
    assert [tuple(e) for e in row[0]] == list(ENTRIES.values())
    assert row[1] == [size for _, _, size in ENTRIES.values()]


def test_each_field_is_searched_once(spark):
    files = spark.createDataFrame([], "f array<string>").select(fe.entries(F.col("f")).alias("e"))
    assert files._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 3


def test_only_whole_base64_is_decoded(spark):
    """Entries made up for the test; white space, wrong padding and single characters left over are refused."""
    good = ["", "QQ", "QQ==", "QUI", "QUI=", "QUJD", "QUJDRA", "+/+/", "QR=="]
    bad = ["Q", "QQ=", "QUI==", "QUJDR", "QUJD====", "QUJD=", "Q=Q=", "QUI\n", "QQ\n==", "QUJD\n", " QUJD", "QU JD", "QUJDR\n", "QUJD    ", "QUI=\n", "QÜJD", "QU-_", "=", "==", "====", None]
    texts = spark.createDataFrame([(good + bad,)], "f array<string>").select(fe.decoded_texts(F.col("f"))).first()[0]
    assert [t is not None for t in texts] == [True] * len(good) + [False] * len(bad)


def test_no_entry_is_searched_for_its_alphabet(spark):
    """The decoder checks it, several times faster than a pattern over whole entries."""
    sizes = spark.createDataFrame([], "f array<string>").select(fe.files_bytes(F.col("f")))
    assert "[A-Za-z0-9+/]" not in sizes._jdf.queryExecution().optimizedPlan().toString()
