"""Byte-level BPE encoding that works out the shared beginnings of words once, and its decoding.

In a BPE encoding the tokens of a text's beginning are the encoding of that
beginning, except for the last few. So it is enough to know, for each prefix
of a word, the last token of the prefix's own encoding: following these from
the end of the word gives all its tokens. The last token of a prefix is the
one token that ends it and that may follow the last token of what remains.

New words are walked in sorted order, which is a depth-first traversal of
their trie: the states of the prefix that a word shares with the one before
it are still on the stack and are not computed again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from copy import copy
from os.path import commonprefix
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame

from lakecensus.llm.batches import with_computed

# How byte-level BPE cuts a text into words: contractions, letters, digits and
# other marks, each with the blank before it, and runs of white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable bytes
    stand for themselves, the others for the letters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieBpe:
    """Encoder and decoder for one vocabulary; the ids of up to ``max_words`` words are kept."""

    _shared: dict[str, "TrieBpe"] = {}

    def __init__(self, definition: str, max_words: int = 400_000):
        rules = json.loads(definition)
        letters = byte_letters()
        spelled = {t: bytes(map(letters.__getitem__, t)) for t in rules["model"]["vocab"]}
        self.ids = {spelled[t]: i for t, i in rules["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.longest = max(map(len, self.ids))
        # By token id: when its merge comes in the order of merges, and its two halves.
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(rules["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = self.ids[spelled[left]], self.ids[spelled[right]]
            made = self.ids[spelled[left] + spelled[right]]
            self.merged[a, b] = rank
            self.rank.setdefault(made, rank)
            self.halves.setdefault(made, (a, b))
        self.follows: dict[tuple[int, int], bool] = {}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @classmethod
    def for_task(cls, definition: str) -> "TrieBpe":
        """An instance with the vocabulary that this process keeps between tasks, and stores of its own, which go when the task ends."""
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls._shared:
            cls._shared[key] = cls(definition)
        own = copy(cls._shared[key])
        own.words, own.pieces, own.follows = {}, {}, {}
        return own

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            if self.cut and self.cut.search(text):
                parts = self.cut.split(text)
                out.append(b"".join(
                    np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._encode(p) for p in parts
                ))
            else:
                out.append(self._encode(text))
        return out

    def _encode(self, text: str) -> bytes:
        # A blank or line break between two words always starts a new one, so most
        # texts are cut at these alone and the pattern only sees pieces that are new.
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        found = list(map(self.pieces.get, pieces))
        if None not in found:
            return b"".join(found)
        new = {p: WORDS.findall(p) for p, ids in zip(pieces, found) if ids is None}
        if "\0" in text or not all(map(_stands_alone, new)):
            new = {text: WORDS.findall(text)}
            pieces = [text]
        if len(self.words) > self.max_words or len(self.pieces) > self.max_words:
            self.words, self.pieces, self.follows = {}, {}, {}
            return self._encode(text)
        self._learn({w for words in new.values() for w in words if w not in self.words})
        own = {p: b"".join(map(self.words.__getitem__, words)) for p, words in new.items()}
        if pieces[0] is text:
            return own[text]
        self.pieces.update(own)
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _learn(self, words: set[str]) -> None:
        """Encodes new words in one walk through their trie."""
        ids, longest, may_follow = self.ids, self.longest, self.follows
        before = b""
        last, size = [-1], [0]  # of each prefix on the path: its last token, and that token's length
        for spelled, word in sorted((w.encode(), w) for w in words):
            shared = len(commonprefix((before, spelled)))
            del last[shared + 1:], size[shared + 1:]
            for end in range(shared + 1, len(spelled) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(spelled[start:end])
                    if token is None:
                        continue
                    pair = (last[start], token)
                    fits = may_follow.get(pair)
                    if fits is None:
                        fits = may_follow[pair] = start == 0 or self._stays_apart(*pair)
                    if fits:
                        break
                last.append(token)
                size.append(end - start)
            tokens, at = [], len(spelled)
            while at:
                tokens.append(last[at])
                at -= size[at]
            self.words[word] = np.array(tokens[::-1], "<u4").tobytes()
            before = spelled

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens in order ends with these two tokens.

        Undoes the merges at their border from the last to the first. The
        border falls if the parts on both sides of it could have merged
        before either was used up. Among equal merges the leftmost comes
        first, so one across the border wins over one to its right.
        """
        used_up = len(self.merged)
        while True:
            if self.merged.get((left, right), used_up) < used_up:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                used_up, left = a, self.halves[left][1]
            else:
                used_up, right = b + 1, self.halves[right][0]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _stands_alone(piece: str) -> bool:
    """Whether a piece's words don't depend on its neighbours: it is a line break,
    or has no white space at its ends but for the blank before it."""
    core = piece.removeprefix(" ")
    return piece == "\n" or core != "" and not core[0].isspace() and not core[-1].isspace()


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the binary column ``ids``: the text's token ids, unsigned 32-bit little-endian.

    Null and empty texts have no ids. Special tokens spelled out in a text
    are read as such. Repeated rows stay.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def start():
        encoder = TrieBpe.for_task(definition)
        return lambda texts: (encoder.encode(t or "" for t in texts),)

    return with_computed(docs, [text], f"{ids} binary", start)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the column ``text`` decoded from the ids; null ids give an empty text."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def start():
        decoder = TrieBpe.for_task(definition)
        return lambda rows: ([decoder.decode(r or b"") for r in rows],)

    return with_computed(df, [ids], f"{text} string", start)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``decode_ids(encode_texts(docs))`` in one pass, so that a task needs one copy of the vocabulary."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def start():
        coder = TrieBpe.for_task(definition)

        def both(texts: list[str | None]) -> tuple[list[bytes], list[str]]:
            encoded = coder.encode(t or "" for t in texts)
            return encoded, list(map(coder.decode, encoded))

        return both

    return with_computed(docs, [text], f"{ids} binary, {decoded} string", start)
