"""From raw documents to token ids: five stages, each written as Parquet and read again by the next.

Low-quality texts go, one document of each group of near copies stays,
documents that contain benchmark items go, secrets are masked, and what is
left is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus.llm import blob_ledger, leaks, near_copies, quality, queries
from lakecensus.session import new_work_dir

MASK = "[secret]"


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores one half or more."""
    machine = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, machine).where("score >= 0.5").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id."""
    kept = near_copies.find_components(docs).where("kept").select("doc_id", F.col("text_hash").alias("_text")).distinct()
    # Repeated rows are one document; rows without doc_id can't be named as copies and stay.
    known = docs.withColumn("_text", F.xxhash64("text")).join(kept, ["doc_id", "_text"], "left_semi").dropDuplicates(["doc_id", "_text"])
    return known.select(docs.columns).union(docs.where("doc_id is null"))


def unleaked_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = leaks.with_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def masked_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mask."""
    found = blob_ledger.scan(docs, "text", new_work_dir(spark, "ledger"))
    masked = F.when(F.size("secrets") > 0, _mask(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    return found.withColumn("text", masked).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _mask(text: Column, spans: Column) -> Column:
    """``text`` with ``spans``, sorted by start, replaced; spans of several rules may overlap."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = span["end"] > state["at"]
        apart = (span["start"] >= state["at"]) & new
        return F.struct(
            F.greatest(span["end"], state["at"]).alias("at"),
            F.when(apart, F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number of tokens and checksums of the ids and the decoded text of each document."""
    return queries.token_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", unleaked_texts),
    ("secret scans", masked_texts),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table below ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
