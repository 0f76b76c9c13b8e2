"""Text quality by a factorisation machine over hashed words and structure statistics.

The score adds a weight per feature and one per pair of features; a pair's
weight is the product of two short vectors, so that all pairs together cost
no more than the features: half of (sum of vectors) squared less the sum of
squared vectors.
"""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.llm.batches import with_computed

BUCKETS = 1 << 18
SHAPE = 13  # buckets that hold structure statistics; words have the others
FACTORS = 8
MAX_ROWS = 8_000  # labelled texts that a model is fitted on
EPOCHS = 12
BATCH = 64
TOKEN = re.compile(r"\w+|[^\w\s]+")


class WordFacts(dict):
    """What is known of a word, packed: bucket of its lower case, length, and whether it is a mark, several marks, upper case, digits."""

    MAX_WORDS, MAX_LENGTH = 200_000, 40  # of those kept for the next text

    def __missing__(self, word: str) -> bytes:
        long, mark = len(word) > 1, not (word[0].isalnum() or word[0] == "_")
        place = zlib.crc32(word.lower().encode()) % (BUCKETS - SHAPE) + SHAPE
        facts = struct.pack("=6i", place, len(word), mark, mark and long, long and word.isupper(), word.isdigit())
        if len(word) <= self.MAX_LENGTH:
            if len(self) >= self.MAX_WORDS:
                self.clear()
            self[word] = facts
        return facts


def features(text: str | None, known: WordFacts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: what the text looks like, each figure from 0 to about 1, then its words' buckets, scaled to length one."""
    text = text or ""
    tokens = TOKEN.findall(text)
    words = Counter(tokens)
    facts = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32).reshape(-1, 6)
    counts = np.fromiter(words.values(), np.int64, len(words))
    letters, marks, long_marks, upper, digits = (counts @ facts[:, 1:]).tolist()
    n, chars, lines = max(1, len(tokens)), max(1, len(text)), text.split("\n")
    shape = [
        1.0,
        math.log1p(chars) / 12,
        marks / n,
        long_marks / n,
        upper / n,
        digits / n,
        len(words) / n,
        len(set(lines)) / len(lines),
        min(1.0, letters / n / 12),
        max(words.values(), default=0) / n,
        text.count(" ") / chars,
        sum(map(eq, tokens, tokens[1:])) / n,
        float(not text.strip()),
    ]
    places, owners = np.unique(facts[:, 0], return_inverse=True)
    values = np.log1p(np.bincount(owners, counts, len(places))).astype(np.float32)
    values /= max(1e-6, float(np.sqrt((values ** 2).sum())))
    return np.concatenate([np.arange(SHAPE), places]), np.concatenate([np.array(shape, np.float32), values])


@dataclass
class Machine:
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self._sums(rows)[0], -30, 30)))

    def _sums(self, rows):
        places = np.concatenate([p for p, _ in rows])
        values = np.concatenate([v for _, v in rows])[:, None]
        starts = np.cumsum([0] + [len(p) for p, _ in rows[:-1]])
        scaled = self.vectors[places] * values
        total = np.add.reduceat(scaled, starts)
        pairs = (total ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        linear = np.add.reduceat(self.weights[places] * values[:, 0], starts)
        return linear + pairs, places, values, starts, scaled, total

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> "Machine":
        """Stochastic gradients of the logistic loss, with steps that shrink per feature; both labels weigh the same."""
        rng = np.random.default_rng(seed)
        own = cls(np.zeros(BUCKETS, np.float32), rng.normal(0, 0.01, (BUCKETS, FACTORS)).astype(np.float32))
        seen_w, seen_v = np.full(BUCKETS, 1e-6, np.float32), np.full((BUCKETS, FACTORS), 1e-6, np.float32)
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for part in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
                batch = [rows[i] for i in part]
                raw, places, values, starts, scaled, total = own._sums(batch)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) * weight[part] / len(part)
                sizes = np.diff(np.append(starts, len(places)))
                slope = np.repeat(error, sizes)[:, None] * values
                unique, inverse = np.unique(places, return_inverse=True)
                grad_w = np.bincount(inverse, slope[:, 0], len(unique))
                by_factor = slope * (np.repeat(total, sizes, axis=0) - scaled)
                grad_v = np.stack([np.bincount(inverse, by_factor[:, f], len(unique)) for f in range(FACTORS)], axis=1)
                seen_w[unique] += grad_w ** 2
                seen_v[unique] += grad_v ** 2
                own.weights[unique] -= 0.1 * grad_w / np.sqrt(seen_w[unique])
                own.vectors[unique] -= 0.02 * grad_v / np.sqrt(seen_v[unique])
        return own


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Machine:
    """A machine fitted on ``labels (doc_id, quality)``; ``docs`` has their texts.

    At most ``max_rows`` labelled documents are used, picked by a hash of
    their id: the model's size is fixed, and more rows would not change it
    much. Without labels every text scores one half.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start():
        known = WordFacts()
        return lambda rows: tuple(zip(*((p.tolist(), v.tolist()) for p, v in (features(text, known) for text in rows))))

    found = with_computed(texts, ["text"], "places array<int>, amounts array<float>", start, keep_inputs=False)
    found = found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).toArrow()
    # Numbers stay in Arrow's flat buffers: as Python objects they would take ten times the memory.
    rows = [
        (p.values.to_numpy().astype(np.int32), a.values.to_numpy())
        for p, a in zip(found["places"], found["amounts"])
    ]
    return Machine.fit(rows, found["quality"].to_numpy().astype(np.float32))


def with_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; null texts score as empty ones."""
    held = docs.sparkSession.sparkContext.broadcast(machine)

    def start():
        known = WordFacts()
        return lambda texts: (held.value.score([features(text, known) for text in texts]).astype(float).tolist(),)

    return with_computed(docs, ["text"], "score double", start)
