"""Benchmark items that documents contain, also with their passages in another order.

Greedy string tiling: runs of words that an item and a document share are
found by their hashes (running Karp-Rabin), extended as far as both agree, and
marked from the longest to the shortest so that no word counts twice. The
share of an item's words under such tiles is its coverage.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.llm.batches import with_computed

MIN_MATCH = 5  # words in the shortest tile
MIN_COVERAGE = 0.5
BLOCK_BYTES = 32 << 20  # benchmark text that a task holds at once
WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "array<struct<item_id:bigint,coverage:double,tiles:array<struct<item_start:int,doc_start:int,length:int>>>>"


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The rolling hash of each run of ``length`` word numbers."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        out = out * BASE + words[i:i + len(out)]
    return out


class Items:
    """Word numbers and shared-run index of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], min_match: int, min_coverage: float):
        self.min_coverage = min_coverage
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        # By run length: where each run's hash occurs. Items shorter than min_match are one run.
        self.runs: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.lower())], np.uint64)
            if len(words):
                length = min(min_match, len(words))
                for at, h in enumerate(run_hashes(words, length).tolist()):
                    self.runs[length][h].append((len(self.items), at))
                self.items.append((item_id, words))
        self.known = {length: np.sort(np.fromiter(runs, np.uint64, len(runs))) for length, runs in self.runs.items()}

    def leaks(self, text: str | None) -> list[dict]:
        number = self.numbers.get
        words = np.array([number(w, 0) for w in WORD.findall((text or "").lower())], np.uint64)
        seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        shortest: dict[int, int] = {}
        for length, known in self.known.items():
            unknown = np.concatenate([[0], np.cumsum(words == 0)])
            starts = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(words) >= length else np.empty(0, int)
            if not len(starts):
                continue
            hashed = run_hashes(words, length)[starts]
            place = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
            for at, h in zip(starts[known[place] == hashed].tolist(), hashed[known[place] == hashed].tolist()):
                for item, item_at in self.runs[length][h]:
                    seeds[item].append((item_at, at))
                    shortest[item] = length
        found = []
        for item, pairs in sorted(seeds.items()):
            item_id, own = self.items[item]
            tiles = tile(own, words, pairs, shortest[item])
            coverage = sum(t[2] for t in tiles) / len(own)
            if coverage >= self.min_coverage:
                found.append({"item_id": item_id, "coverage": coverage,
                              "tiles": [dict(zip(("item_start", "doc_start", "length"), t)) for t in tiles]})
        return found


def tile(item: np.ndarray, doc: np.ndarray, seeds: list[tuple[int, int]], shortest: int) -> list[tuple[int, int, int]]:
    """Non-overlapping shared runs ``(item start, document start, length)``, the longest marked first; ties by place."""
    matches, reached = [], {}
    for a, b in sorted(seeds):
        if reached.get(b - a, -1) > a:  # inside the match before it on the same diagonal
            continue
        most = min(len(item) - a, len(doc) - b)
        differ = np.flatnonzero(item[a:a + most] != doc[b:b + most])
        length = int(differ[0]) if len(differ) else most
        reached[b - a] = a + length
        if length >= shortest:
            matches.append((-length, a, b))
    heapq.heapify(matches)
    in_item, in_doc, tiles = np.zeros(len(item), bool), set(), []
    while matches:
        size, a, b = heapq.heappop(matches)
        length = -size
        free = [not in_item[a + i] and b + i not in in_doc for i in range(length)]
        if all(free):
            in_item[a:a + length] = True
            in_doc.update(range(b, b + length))
            tiles.append((a, b, length))
            continue
        start = None  # what earlier tiles left of the match goes back in line
        for i, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = i
            elif not is_free and start is not None:
                if i - start >= shortest:
                    heapq.heappush(matches, (start - i, a + start, b + start))
                start = None
    return sorted(tiles)


def with_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items of which ``min_coverage`` or more is tiled by the text.

    The benchmark ``(item_id, text)`` is sent to the tasks in blocks of about
    ``BLOCK_BYTES``, one pass over ``docs`` each, so it may be of any size.
    Null texts and texts without words have no leaks; such items, and those
    without text, are found nowhere. Repeated rows and items stay.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out = docs.withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        held = spark.sparkContext.broadcast(rows)

        def start(held=held):
            index = Items(held.value, min_match, min_coverage)
            return lambda texts: (list(map(index.leaks, texts)),)

        out = with_computed(out, ["text"], f"_more {LEAKS}", start).withColumn("leaks", F.concat("leaks", "_more")).drop("_more")
    return out
