"""Token ids of texts through a word-level tokenizer, each distinct word encoded once."""

from __future__ import annotations

import hashlib
import re
from array import array
from copy import copy

import numpy as np
from tokenizers import Tokenizer

from lakecensus.llm.trie_bpe import byte_letters

LETTERS = {byte: letter for letter, byte in byte_letters().items()}
# Latin letters and the marks behind them: two pieces that no normalisation but lower case changes.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordIds:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    For tokenizers that drop white space, so that a text's ids are those of
    its blank-separated words in turn. Words not seen before are encoded
    together in one call, parted by a special token, and those of Latin
    letters straight by the tokenizer's model. The ids of up to
    ``max_words`` words are kept; the store starts anew beyond that.
    """

    _shared: dict[str, "WordIds"] = {}

    def __init__(self, definition: str, separator: str = "<|startoftext|>", max_words: int = 500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}

    @classmethod
    def for_task(cls, definition: str) -> "WordIds":
        """An instance with the tokenizer that this process keeps between tasks, and a store of its own, which goes when the task ends."""
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls._shared:
            cls._shared[key] = cls(definition)
        own = copy(cls._shared[key])
        own.known = {"": b""}
        return own

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > self.max_words:
                self.known = {"": b""}
                found = [None]
            self._learn({w for w in words if w not in self.known})
            found = map(self.known.__getitem__, words)
        return b"".join(found)

    def _learn(self, words: set[str]) -> None:
        known, others = self.known, []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            stem, marks = plain[1].lower(), plain[2]
            if stem not in known:
                known[stem] = self._model_ids(stem)
            if marks and marks not in known:
                known[marks] = self._model_ids(marks)
            known[word] = known[stem] + known[marks]
        joined = [w for w in others if self.separator not in w]
        for word in set(others).difference(joined):
            known[word] = self._ids(word).tobytes()
        if joined:
            ids = self._ids(self.separator.join(joined))
            ends = np.append(np.flatnonzero(ids == self.separator_id), len(ids)).tolist()
            packed, start = ids.tobytes(), 0
            for word, end in zip(joined, ends):
                known[word] = packed[4 * start:4 * end]
                start = end + 1

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _model_ids(self, piece: str) -> bytes:
        """The ids of one piece in lower case; its bytes are spelled as the vocabulary spells them."""
        spelled = piece if piece.isascii() else "".join(map(LETTERS.__getitem__, piece.encode()))
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
