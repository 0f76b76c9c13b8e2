"""One job per text operator: each reads its whole table below ``location`` and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus.llm import blob_ledger, exact_copies, leaks, near_copies, quality, repeats, token_files, trie_bpe, warc, whitening, winnowing, wrappers
from lakecensus.session import new_work_dir

# The id that ends each document in the token files.
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Which record of the WARC archives holds each page's html? One row per page, read back from the archives."""
    folder = new_work_dir(spark, "warc")
    pages = _table(spark, location, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)
    captures = warc.assemble_captures(warc.read_archives(spark, folder))
    fields = F.col("metadata")[0]["fields"]
    return captures.select(
        fields["capture-key"].cast("long").alias("page_id"),
        F.col("capture.http_headers")["content-length"].cast("long").alias("payload_bytes"),
        F.substring_index("capture.payload_digest", ":", -1).alias("payload_digest"),
        F.col("capture.record_type").alias("record_type"),
        fields["payload-stored-by"].cast("long").alias("refers_to"),
        F.col("capture.target_uri").alias("url"),
    )


def document_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Where does each document lie in the corpus's token files? One row per document, read back from the files."""
    folder = new_work_dir(spark, "tokens")
    tokenizer = _tokenizer("word_bpe_49k.json")
    manifest = token_files.write_token_files(_table(spark, location, "documents"), folder, tokenizer, END_OF_DOCUMENT)
    shards = [shard for shard, _, _ in manifest]
    return token_files.read_document_index(spark, folder, shards, token_files.id_type(tokenizer))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """How many byte-level BPE tokens has each document, and does it decode to the same text? One row per document."""
    return token_digests(_table(spark, location, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encodes and decodes the texts; checksums of both stand for them."""
    return trie_bpe.encode_and_decode(docs.select("doc_id", "text"), _tokenizer("byte_bpe_50k.json")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Which secrets does each document hold, and where? One row per document, from a ledger begun for this run."""
    found = blob_ledger.scan(_table(spark, location, "documents").select("doc_id", "text"), "text", new_work_dir(spark, "ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(r.kind) for r in blob_ledger.RULES],
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """How alike are the fingerprints of each document, an edited copy of it, and the next document?

    The copy's last third is replaced by as much of the beginning of the next
    document, by descending doc_id.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = _table(spark, location, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = winnowing.with_next(winnowing.with_fingerprint(docs, "text", "own"), "doc_id", ["text", "own"], buckets)
    length = F.char_length("text")
    tail = F.floor(length / 3).cast("int")
    edited = pairs.withColumn("edited", F.concat(F.substring("text", F.lit(1), length - tail), F.substring("next_text", F.lit(1), tail)))
    edited = winnowing.with_fingerprint(edited, "edited", "edited_own")
    spelled = lambda c: F.array_join(F.transform(c, lambda v: F.hex(v)), " ")
    return edited.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        spelled("own").alias("fingerprint"),
        spelled("edited_own").alias("edited_fingerprint"),
        winnowing.likeness("own", "edited_own").alias("near_edited"),
        winnowing.likeness("own", "next_own").alias("near_next"),
    )


def near_copy_components(spark: SparkSession, location: str) -> DataFrame:
    """Which documents are near copies of each other, by 3-word shingles of which 85 % are shared? One row per document."""
    return near_copies.find_components(_table(spark, location, "documents"), near_copies.Likeness(words=3, percent=85)).drop("text_hash")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Which documents contain which benchmark items, and where? One row per document and item."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    found = leaks.with_leaks(docs, _table(spark, location, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """How good is each document's text, by a model of the labelled ones? One row per document."""
    docs, labels = _table(spark, location, "documents").select("doc_id", "text"), _table(spark, location, "labels")
    machine = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.with_quality(docs, machine).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_strings_removed(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur elsewhere too? One row per document."""
    cut = repeats.without_repeats(_table(spark, location, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """What is the main text of each web page, without menus, adverts and comments? One row per page."""
    found = wrappers.with_main_text(_table(spark, location, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def exact_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Which documents have the same text, and which of them stays? One row per document."""
    return exact_copies.find_copies(_table(spark, location, "documents"))


# Embeddings are whitened on a grid, on which their sums are exact: steps per unit, and the place of zero.
GRID_STEPS, GRID_ZERO = 64, 1_000_000
COMPONENTS = 16


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """What are the strongest independent components of each embedding? One row per embedding and component.

    Embeddings that are null or hold null or non-finite entries have no row.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    places = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID_STEPS).cast("long") + GRID_ZERO)
    vectors = _table(spark, location, "embeddings").where(finite).select("vec_id", places.alias("x"))
    found, error = whitening.fit(vectors.select("x"), COMPONENTS)
    if found is None:
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*map(F.lit, found.explained))
    parts = whitening.with_whitened(vectors, "x", found).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
