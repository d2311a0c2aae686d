"""Fast encoding of whole texts by a tokenizer file, word by word.

Both supported kinds of tokenizer start a new piece at a space between two other
characters, so a text's ids are the ids of its space-separated words in a row.
Each distinct word is encoded once and kept; texts in which spaces stand
together with other white space are encoded whole if that matters.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Distinct words remembered since the last turnover; twice as many are kept at most, about 80 MB.
KEPT_WORDS = 250_000
#: Longer words, in characters, are never remembered, so the memory stays small whatever the texts hold.
KEPT_LENGTH = 64
#: Letters that neither normalising nor splitting treats specially.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SPACES_TOGETHER = re.compile(r" [^\S\n]|[^\S\n] |\n ?\n| \n|\n |[^\S \n]|[\x1c-\x1f\x85]")


def _byte_letters() -> dict[int, str]:
    """The printable characters by which byte-level vocabularies write bytes: Latin-1's
    own where it prints, else the next ones from U+0100 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Little-endian unsigned 32-bit ids of words, encoded when first asked for.

    ``spaced`` words follow a space, which a byte-level vocabulary puts into them.
    When full, the memory becomes the older half and a new one begins; words still
    in use move on from the older half, the others are forgotten at the next turnover.
    """

    def __init__(self, tokenizer: Tokenizer, spaced: bool, folded: bool) -> None:
        super().__init__()
        self.tokenizer, self.spaced, self.folded = tokenizer, spaced, folded
        self.older: dict[str, bytes] = {}
        self.bytes = _byte_letters()
        self.tokenize = tokenizer.model.tokenize
        self.lead = self.bytes[32] if spaced else ""

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encode(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            end = len(word)
        else:
            run = _LETTERS.match(word)
            end = run.end() if run else 0
        if end and (end == len(word) or word[end].isascii()):
            written = word[:end].lower() if self.folded else word[:end]
            if not written.isascii():
                written = "".join(map(self.bytes.__getitem__, written.encode()))
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(self.lead + written)])
            if end < len(word):
                ids += self.rest[word[end:]]
        else:
            ids = self.whole(f" {word}" if self.spaced else word)
        return ids


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``.

    For byte-level BPE without normalising, and for BPE that drops white space
    and folds the case; other tokenizer files are run over whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        self.tokenizer = Tokenizer.from_file(path)
        probe = self._whole("a b\nc")
        drops_space = probe == self._whole("a  \n b \t c")
        folded = probe == self._whole("A B\nC")
        self.first = WordIds(self.tokenizer, False, folded)
        self.first.rest = self.first
        self.later = self.first if drops_space else WordIds(self.tokenizer, True, folded)
        self.later.rest = self.first
        self.drops_space = drops_space
        self.by_word = type(self.tokenizer.model).__name__ == "BPE" and all(
            self.words(t) == self._whole(t) for t in ("a b", "It's Ünder 12 one-two", "Été, a\nB c!! d")
        )

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def words(self, text: str) -> bytes:
        first, *later = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_word or not self.drops_space and _SPACES_TOGETHER.search(text):
            return self._whole(text)
        return self.words(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder for a tokenizer file; a Python worker keeps it and its words between tasks."""
    return Encoder(path)
