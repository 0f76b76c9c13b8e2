"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is named by its rarest part: of its short grams,
the one with the least hash. Strings that are equal name the same gram, at the
same place, so only runs of strings whose gram occurs again can hold a
repeat. A run whose whole text occurs again is repeated throughout. In the
others, each string holds the gram and half of the remaining length on its
left or on its right. Where that half occurs again too, at the borders of
repeated passages, blocks of neighbouring strings are compared, and one by one those
strings whose blocks have much in common but not all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.llm.batches import with_computed
from lakecensus.llm.prefilter import maybe_in
from lakecensus.session import new_work_dir

LENGTH = 400
GRAM = 64
BLOCK = 24  # neighbouring strings that are looked at together first; divides half of what a string has beside its gram
PIECE = 1 << 22  # strings of a text that are worked on at once
BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64
# Hashes that only sort out what can't match have 32 bits; those that decide have 64.
RUNS = "node long, whole long, gram int, left int, right int, place int, first int, last int"
SPANS = "array<struct<start:int,end:int>>"


class Hasher:
    """Hashes of all substrings of one text from running sums over its bytes."""

    _powers = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(Hasher._powers) < n:
            size = max(n, 1 << 18)
            steps = np.full(size, BASE, np.uint64)
            steps[0] = 1
            Hasher._powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(BASE, -1, 1 << 64)
            Hasher._inverse = np.cumprod(steps, dtype=np.uint64)
        rng = np.random.default_rng(400)
        values = rng.integers(1, 1 << 63, 256, np.uint64)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values[np.frombuffer(data, np.uint8)] * self._powers[:n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self._inverse[starts]
        raw ^= raw >> np.uint64(31)
        raw *= np.uint64(0x9FB21C651E98DF25)
        return raw ^ (raw >> np.uint64(28))


def runs(data: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Successive strings that share their least gram: the columns of ``RUNS`` after the first."""
    strings = len(data) - length + 1
    if strings <= 0:
        return np.empty(0, np.int64), *[np.empty(0, np.int32)] * 6
    half = (length - gram) // 2
    hasher, found = Hasher(data), []
    for first in range(0, strings, PIECE):
        last = min(strings, first + PIECE)
        at = np.arange(first, last + length - gram)
        hashed = hasher.of(at, at + gram)
        # 40 bits of hash above a place that counts down: the least value is the rightmost least gram.
        place = np.uint64((1 << 24) - 1) - np.arange(len(at), dtype=np.uint64)
        least = (hashed & ~np.uint64((1 << 24) - 1)) | place
        width, span = length - gram + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        ends = np.append(starts[1:], len(least)) - 1
        chosen = (1 << 24) - 1 - (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
        whole = hasher.of(first + starts, first + ends + length) + (chosen - starts).astype(np.uint64)
        place = first + chosen
        left = hasher.of(np.maximum(place - half, 0), place + gram)
        right = hasher.of(place, np.minimum(place + gram + half, len(data)))
        sieves = [(h >> np.uint64(32)).astype(np.uint32).view(np.int32) for h in (hashed[chosen], left, right)]
        found.append((whole.view(np.int64), *sieves, *[p.astype(np.int32) for p in (place, first + starts, first + ends)]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _runs_of(length: int, gram: int):
    names = [c.split()[0] for c in RUNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [runs(t.encode(), length, gram) for t in part.column(1).to_pylist()]
                nodes = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), *[pa.array(np.concatenate(c)) for c in zip(*found)]], names=names)

    return run


def _blocks_of(length: int, block: int):
    """The strings in the given stretches of starts, in blocks of neighbours.

    A block is set by its distance from the gram, so equal strings lie in
    like blocks. ``core`` hashes what all strings of a full block have in common,
    ``whole`` all of its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text, stretches in zip(*[c.to_pylist() for c in batch.columns]):
                hasher = Hasher(text.encode())
                starts = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in stretches])
                places = np.repeat([s["place"] for s in stretches], [s["last"] + 1 - s["first"] for s in stretches])
                highest = places - (places - starts) // block * block
                new = np.flatnonzero(np.append(True, (highest[1:] != highest[:-1]) | (starts[1:] != starts[:-1] + 1)))
                ends = np.append(new[1:], len(starts))
                first, last, highest = starts[new], starts[ends - 1], highest[new]
                core = hasher.of(highest, highest - block + 1 + length).view(np.int64)
                whole = (hasher.of(first, last + length) + (highest - first).astype(np.uint64)).view(np.int64)
                strings = pa.ListArray.from_arrays(np.append(new, len(starts)).astype(np.int32), pa.array(hasher.of(starts, starts + length).view(np.int64)))
                places = [pa.array(p.astype(np.int32)) for p in (first, last)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(new), node)), pa.array(core), pa.array(whole), *places, strings], names=["node", "core", "whole", "first", "last", "strings"])

    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(node, spans)``: where texts are covered by strings of ``length`` bytes that start elsewhere too.

    ``texts`` has a row ``(node, text)`` per document; equal texts have equal
    nodes. Spans are byte places, end exclusive, and may overlap.
    """
    spark = texts.sparkSession
    folder = new_work_dir(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    all_runs = stored(texts.mapInArrow(_runs_of(length, gram), RUNS), "runs")
    columns = ["node", "gram", "left", "right", "place", "first", "last"]
    kinds = stored(all_runs.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in columns]), "kinds")
    again = all_runs.join(kinds.where("n > 1").select("whole"), "whole", "left_semi")
    throughout = again.select("node", "first", (F.col("last") + length).alias("end")).distinct()

    # One run of each kind stands for its kind where a gram has several.
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("gram")
    middle = F.col("place") - (length - gram) // 2
    halves = kinds.join(several, "gram", "left_semi").select("node", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("left").alias("half"), F.col("first"), F.least("last", middle).alias("last"), F.col("place")),
        F.struct(F.lit(1).alias("side"), F.col("right").alias("half"), F.greatest("first", middle + 1).alias("first"), F.col("last"), F.col("place")),
    )).alias("s")).select("node", "s.*").where("first <= last")
    shared = halves.groupBy("side", "half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("side", "half")
    unsure = halves.join(shared, ["side", "half"], "left_semi").groupBy("node").agg(F.collect_list(F.struct("first", "last", "place")).alias("stretches"))
    # Copies of a text are repeated throughout already; one of them stands for the others.
    once = texts.join(unsure, "node").groupBy("node").agg(F.any_value("text").alias("text"), F.any_value("stretches").alias("stretches"))
    block = max(1, min(BLOCK, (length - gram) // 2))
    blocks = stored(once.mapInArrow(_blocks_of(length, block), "node long, core long, whole long, first int, last int, strings array<long>"), "blocks")
    alike = blocks.groupBy("whole").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("whole")
    covered = blocks.select("node", "whole", "first", (F.col("last") + length).alias("end")).join(alike, "whole", "left_semi").drop("whole")
    # Strings are compared only where blocks share a core and differ beside it; of equal blocks, one stands for all.
    mixed = blocks.groupBy("core").agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least != most").select("core")
    mixed = stored(mixed, "mixed")
    kinds = maybe_in(blocks, F.col("core"), mixed).join(mixed, "core", "left_semi").dropDuplicates(["whole"])
    strings = kinds.select("node", "first", F.posexplode("strings").alias("n", "string")).select("node", "string", (F.col("first") + F.col("n")).alias("first"))
    strings = stored(strings, "strings")
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    single = strings.join(twice, "string", "left_semi").select("node", "first", (F.col("first") + length).alias("end"))
    spans = F.struct(F.col("first").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    return throughout.union(covered).union(single).groupBy("node").agg(F.collect_list(spans).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``removed``, the merged byte spans of repeated strings, and ``kept``, the bytes outside them.

    Strings never cross documents; null texts count as empty, and texts
    shorter than ``length`` stay whole. Rows that repeat a text repeat its
    strings.
    """
    text = F.coalesce("text", F.lit(""))
    spans = repeated_spans(docs.select(F.xxhash64(text).alias("node"), text.alias("text")), length)

    def cut():
        def one(text: str | None, spans: list[dict] | None) -> tuple[list, bytes]:
            data, merged, kept, at = (text or "").encode(), [], [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            for span in merged:
                kept.append(data[at:span["start"]])
                at = span["end"]
            return merged, b"".join([*kept, data[at:]])

        return lambda texts, spans: tuple(zip(*map(one, texts, spans)))

    joined = docs.withColumn("_node", F.xxhash64(text)).join(spans.withColumnsRenamed({"node": "_node", "spans": "_spans"}), "_node", "left")
    return with_computed(joined, ["text", "_spans"], f"removed {SPANS}, kept binary", cut).drop("_node", "_spans")
