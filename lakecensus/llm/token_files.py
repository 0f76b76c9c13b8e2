"""Documents as flat files of token ids that training jobs can memory-map.

A data set is a folder of shards in ascending document order. Shard ``i`` has

* ``tokens-i.bin``: the token ids of its documents, little-endian unsigned integers of
  16 bits, or of 32 bits for vocabularies of more than 65,536 tokens;
* ``offsets-i.bin``: where each document starts in it and where the last ends, unsigned 64-bit;
* ``keys-i.bin``: the documents' ids, signed 64-bit (the smallest value stands for null);

and ``bases.bin`` holds the number of ids before each shard, the prefix sum
of the shards' lengths, so a document's place in the whole corpus is its
shard's base plus its offset.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecensus.llm.word_ids import WordIds

NULL_KEY = np.iinfo(np.int64).min
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def id_type(tokenizer_file: str) -> str:
    """The narrowest type that holds every id of the tokenizer."""
    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> list[tuple[int, int, int]]:
    """Encodes ``docs (doc_id, text)`` into ``folder`` and returns ``(shard, documents, ids)`` per shard.

    Each document's ids are followed by ``end_id``; a null or empty text has
    that id alone. Repeated doc_ids stay separate documents, ordered by
    text. ``folder`` must be storage that all executors reach. A task writes
    its files under temporary names and renames them when complete, so a
    repeated attempt replaces them as a whole.
    """
    spark = docs.sparkSession
    definition, width = Path(tokenizer_file).read_text(encoding="utf-8"), id_type(tokenizer_file)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds.for_task(definition)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, root = fs.FileSystem.from_uri(folder)
        keys, lengths, end = [], [np.zeros(1, np.uint64)], np.array([end_id], "<u4").tobytes()
        with store.open_output_stream(f"{root}/{attempt}.tmp") as out:
            for batch in batches:
                keys.append(batch["doc_id"].fillna(NULL_KEY).to_numpy(np.int64))
                sizes = np.empty(len(batch), np.uint64)
                for i, text in enumerate(batch["text"]):
                    ids = words.encode(text or "") + end
                    sizes[i] = len(ids) // 4
                    out.write(np.frombuffer(ids, "<u4").astype(width).tobytes())
                lengths.append(sizes)
        offsets = np.cumsum(np.concatenate(lengths), dtype=np.uint64)
        if len(offsets) == 1:
            store.delete_file(f"{root}/{attempt}.tmp")
            return
        _put(store, f"{root}/offsets-{shard:06d}.bin", offsets.astype("<u8"))
        _put(store, f"{root}/keys-{shard:06d}.bin", np.concatenate(keys).astype("<i8"))
        store.move(f"{root}/{attempt}.tmp", f"{root}/tokens-{shard:06d}.bin")
        yield pd.DataFrame({"shard": [shard], "documents": [len(offsets) - 1], "ids": [int(offsets[-1])]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    # One small row per shard comes back, however many documents there are.
    manifest = sorted(tuple(r) for r in ordered.mapInPandas(encode, "shard int, documents long, ids long").collect())
    bases = np.zeros(max([s for s, _, _ in manifest], default=-1) + 2, "<u8")
    for shard, _, ids in manifest:
        bases[shard + 1] = ids
    _put(store, f"{root}/bases.bin", np.cumsum(bases, dtype="<u8"))
    return manifest


def _put(store: fs.FileSystem, path: str, values: np.ndarray) -> None:
    with store.open_output_stream(name := f"{path}.{uuid.uuid4().hex}") as out:
        out.write(values.tobytes())
    store.move(name, path)


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's numbers, memory-mapped where the storage is a mounted folder."""
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if store.get_file_info(path).size else np.empty(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_document_index(spark: SparkSession, folder: str, shards: list[int], width: str) -> DataFrame:
    """Per document of the files: its id, place in the corpus, length and a checksum of its ids.

    ``width`` is the files' ``id_type``; the checksum is that of the ids as 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bases = map_file(folder, "bases.bin", "<u8")
        for batch in batches:
            for shard in batch["shard"]:
                offsets = map_file(folder, f"offsets-{shard:06d}.bin", "<u8").astype(np.int64)
                tokens = map_file(folder, f"tokens-{shard:06d}.bin", width)
                keys = pd.Series(np.array(map_file(folder, f"keys-{shard:06d}.bin", "<i8")), dtype="Int64")
                yield pd.DataFrame({
                    "doc_id": keys.mask(keys == NULL_KEY),
                    "start": offsets[:-1] + int(bases[shard]),
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])],
                })

    listed = spark.createDataFrame([(s,) for s in shards], "shard int")
    return listed.repartition(max(1, len(shards)), "shard").mapInPandas(read, DOCUMENT_SCHEMA)
