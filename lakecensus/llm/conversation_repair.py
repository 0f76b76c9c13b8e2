"""Cheapest repair of damaged conversations, worked out on a grammar of their faults.

A sound conversation is empty, or an optional system turn and then user and assistant
in alternation. Rows can be kept, given another role or deleted, and empty
turns inserted. What a row allows depends on its role and its fault only, so a
conversation is a short word over few symbols. For each symbol a matrix holds the
cheapest edits that lead from one state of the dialogue to another. The matrix of
a longer stretch is the min-plus product of its parts' matrices.

Stretches repeat all the time. Re-Pair replaces the most frequent pair of
symbols by a new symbol, again and again. Each such rule gets its matrix once,
from the matrices of its two parts, and all conversations share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.session import new_work_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# A row's symbol is the number of its role's initial here, times four, plus the number of its fault, plus one.
INITIALS = "sua"
FAULTS = ["", "blank", "duplicate", "truncated"]
TERMINALS = 4 * (len(INITIALS) + 1)

# States of a dialogue: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
TURNS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}

LEAF = 1 << 10  # audits up to this length are plain text, longer ones a rope of their parts
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _leaves(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack.extend((top[1], top[0]))


def spelled(rope: Rope) -> str:
    return "".join(_leaves(rope))


def _joined(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= LEAF else (a, b)


def _keep_best(best: Matrix, way: tuple[int, int], cost: int, audit: Rope) -> None:
    """Of two ways that cost the same, the one whose audit comes first in ASCII order.

    Neither audit can be the beginning of the other: it would have inserted more
    for the same rows, at a higher cost. So the choice holds whatever follows.
    """
    known = best.get(way)
    if known is None or cost < known[0] or cost == known[0] and spelled(audit) < spelled(known[1]):
        best[way] = cost, audit


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a``, then ``b``."""
    best: Matrix = {}
    for (start, middle), (cost_a, audit_a) in a.items():
        for (other, end), (cost_b, audit_b) in b.items():
            if middle == other:
                _keep_best(best, (start, end), cost_a + cost_b, _joined(audit_a, audit_b))
    return best


def _insertions() -> Matrix:
    """The cheapest ways between two rows: nothing, or up to two inserted turns."""
    stay: Matrix = {(s, s): (0, "") for s in range(4)}
    one = {way: (INSERT_COST, INSERT) for role in "ua" for way in TURNS[role]}
    best = dict(stay)
    for way, (cost, audit) in [*one.items(), *product(one, one).items()]:
        _keep_best(best, way, cost, audit)
    return best


def _row(symbol: int) -> Matrix:
    """What can be done with one row, with the insertions before it."""
    initial, fault = (INITIALS + " ")[(symbol - 1) // 4], FAULTS[(symbol - 1) % 4]
    best: Matrix = {(s, s): (DELETE_COST, DELETE) for s in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for way in TURNS.get(initial, []):
            _keep_best(best, way, extra, KEEP)
        for way in TURNS["u"] + TURNS["a"]:
            _keep_best(best, way, REROLE_COST + extra, REROLE)
    return product(_insertions(), best)


class Grammar:
    """Re-Pair rules over fault symbols, each with its matrix."""

    def __init__(self):
        self.matrices = {s: _row(s) for s in range(1, TERMINALS + 1)}
        self.rules: list[tuple[bytes, bytes]] = []
        self.last = _insertions()

    def shorten(self, words: list[bytes]) -> list[bytes]:
        """The words in the grammar's symbols; pairs that are frequent in them become rules while there are symbols left."""
        text = b"\0".join(words)
        for pair, symbol in self.rules:
            text = text.replace(pair, symbol)
        for new in range(len(self.matrices) + 1, 256):
            codes = np.frombuffer(text, np.uint8).astype(np.int32)
            pairs = codes[:-1] * 256 + codes[1:]
            counts = np.bincount(pairs[(codes[:-1] > 0) & (codes[1:] > 0)], minlength=1)
            pair = int(counts.argmax())
            if counts[pair] < 2:
                break
            self.matrices[new] = product(self.matrices[pair >> 8], self.matrices[pair & 255])
            self.rules.append((bytes(divmod(pair, 256)), bytes([new])))
            text = text.replace(*self.rules[-1])
        return text.split(b"\0")

    def repairs(self, words: list[bytes]) -> list[tuple[int, str]]:
        """Cost and audit of the cheapest repair of each word."""
        kinds = sorted(set(words))
        best = {}
        for word, short in zip(kinds, self.shorten(kinds) if kinds else []):
            ways = product(self._matrix(short), self.last)
            best[word] = min((cost, spelled(audit)) for (start, end), (cost, audit) in ways.items() if start == START and end in (START, ASSISTANT))
        return [best[w] for w in words]

    def _matrix(self, word: bytes) -> Matrix:
        if len(word) == 1:
            return self.matrices[word[0]]
        half = len(word) // 2
        return product(self._matrix(word[:half]), self._matrix(word[half:]))


def _order(text: Column) -> list[Column]:
    """Rows of one turn follow each other by role and the beginning of their text, then its hash."""
    return [F.col("turn"), F.col("role"), F.substring(text, 1, 64).alias("_begin"), F.xxhash64(text).alias("_hash")]


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
WORDS_AT_ONCE, SYMBOLS_AT_ONCE = 20_000, 1 << 22
LEGAL = {(b"sua".index(a), b"sua".index(b)) for a, b in (b"su", b"ua", b"au")}


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its rows ``(conv_id, turn, symbol)``, which come in order."""
    grammar, keys, words, gaps = Grammar(), [], [], []

    def flush() -> pa.RecordBatch:
        counts = []
        for word in words:
            codes = np.frombuffer(word, np.uint8) - 1
            faults, roles = np.bincount(codes % 4, minlength=4), codes // 4
            ways = np.bincount(roles[:-1] * 4 + roles[1:], minlength=16)
            counts.append([*faults[1:].tolist(), len(word) - 1 - sum(int(ways[a * 4 + b]) for a, b in LEGAL)])
        best = grammar.repairs(words)
        columns = [gaps, *map(list, zip(*counts)), [c for c, _ in best]]
        out = pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), *[pa.array(c, pa.int64()) for c in columns], pa.array([a for _, a in best], pa.string())],
            names=["conv_id", *[c.split()[0] for c in PLAN.split(", ")]],
        )
        keys.clear(), words.clear(), gaps.clear()
        return out

    current, word, turns, waiting = None, bytearray(), [None, None, 0], 0
    for batch in batches:
        for key, turn, symbol in zip(*[c.to_pylist() for c in batch.columns]):
            if word and key != current:
                keys.append(current), words.append(bytes(word)), gaps.append(turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0)
                waiting += len(word)
                word, turns = bytearray(), [None, None, 0]
                if len(words) >= WORDS_AT_ONCE or waiting >= SYMBOLS_AT_ONCE:
                    yield flush()
                    waiting = 0
            current = key
            word.append(symbol)
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
    if word:
        keys.append(current), words.append(bytes(word)), gaps.append(turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0)
        yield flush()


def _columns(rows: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))


def repair_plans(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows (conv_id, turn, role, text)``: its faults and its cheapest repair.

    ``gaps`` counts the turns missing between the first and the last. Each row
    has one fault at most: ``blank``, ``duplicate`` (of an earlier row's role and
    text) or ``truncated`` (no full stop, exclamation or question mark at its end).
    ``illegal`` counts neighbours whose roles may not follow each other, and
    ``audit`` names the edits in order: K(eep), R(erole), D(elete), I(nsert).

    Null roles and texts count as empty, rows without turn come first, rows of one
    turn by role and text, and rows without conv_id are one conversation. Extra columns are left out.
    """
    text = F.col("text")
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    narrow = _columns(rows).select("conv_id", *_order(text), last.alias("last"))
    # Where copies of a row are, it doesn't matter which of equal turns comes first.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "_hash").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", 1).when(earlier, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marked = narrow.withColumn("symbol", (role * 4 + fault + 1).cast("int"))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "_begin", "_hash")
    return ordered.select("conv_id", "turn", "symbol").mapInArrow(_plans, f"conv_id long, {PLAN}")


def stored_plans(rows: DataFrame) -> DataFrame:
    """:func:`repair_plans`, written once for the steps that need them."""
    folder = new_work_dir(rows.sparkSession, "repair-plans")
    repair_plans(rows).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


REPAIRED = "conv_id long, place long, role string, text string"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies audits: each conversation's first row has its audit as text, the others follow in order."""
    key, audit, at, place, first, out = None, "", 0, 0, 0, []

    def add(role: str | None, text: str) -> None:
        nonlocal place
        out.append((key, place, role or ("user", "assistant")[(place - first) % 2], text))
        place += 1

    def add_inserted() -> None:
        nonlocal at
        while at < len(audit) and audit[at] == INSERT:
            add(None, "")
            at += 1

    def taken() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 4
        out.clear()
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "place", "role", "text"])

    for batch in batches:
        for conv_id, body, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            add_inserted()
            if not body:
                # Only a kept system turn makes the number of turns odd.
                key, audit, at, place, first = conv_id, text, 0, 0, (len(text) - text.count(DELETE)) % 2
                continue
            if audit[at] != DELETE:
                add(role if audit[at] == KEEP else None, text)
            at += 1
        yield taken()
    add_inserted()
    yield taken()


def repaired_rows(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the conversations of ``rows`` after the edits of ``plans``.

    Each conversation lies in one partition, in order. It is read as a stream, so a
    very long one needs no more memory than others.
    """
    heads = plans.select("conv_id", F.lit(False).alias("body"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = heads.union(_columns(rows).select("conv_id", F.lit(True), "turn", "role", "text"))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "body", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"))
    return ordered.select("conv_id", "body", "role", "text").mapInArrow(_repaired, REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` over the lines ``role:text`` of each conversation of :func:`repaired_rows`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for key, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if digest:
                        keys.append(current), digests.append(digest.hexdigest())
                    current, digest = key, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")
