"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until a piece is short, the pieces are encoded, and
neighbours are joined again. A join encodes a window around the cut anew
and lets it grow until the tokens outside can no longer change:

* between words, a cut in front of white space that follows a visible
  character is final, whatever stands on either side: no match of the split
  pattern crosses it and none looks back;
* inside one very long match, a token sequence is the encoding of its bytes
  exactly when every two neighbours encode to themselves, so the window is
  wide enough as soon as its two seams pass that test.

Words recur, so each worker remembers the tokens of those it met lately.
"""

from __future__ import annotations

import array
import base64
import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken

#: How byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to this many characters are encoded without halving.
LEAF_CHARS = 1 << 14
#: Matches up to this many bytes are merged directly.
LEAF_BYTES = 1 << 10
#: Words remembered by one worker before it starts afresh.
REMEMBERED_WORDS = 300_000

_SAFE_CUT = re.compile(r"\S(?=\s)")
# A space that would cut a longer run of white space in two.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")


def read_vocabulary(path: str) -> bytes:
    """The content of a vocabulary file (``.tiktoken`` ranks or a tokenizer
    ``.json``), to be sent to the executors."""
    with open(path, "rb") as f:
        return f.read()


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer JSON
    files: printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(shifted)}


def ranks_of(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their ids. In a JSON vocabulary, special tokens are
    left out: their strings are ordinary text here."""
    if not vocabulary.lstrip().startswith(b"{"):
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in vocabulary.splitlines() if line)}
    parsed = json.loads(vocabulary)
    special = {t["content"] for t in parsed.get("added_tokens", [])}
    to_byte = _byte_alphabet()
    return {bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}


class _Words(dict):
    """Tokens (packed 32-bit ids) of words that follow a space."""

    def __init__(self, codec: "Codec"):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.codec.encode_word(" " + word)
        return ids


class Codec:
    """Encodes text to packed little-endian unsigned 32-bit ids, and back."""

    def __init__(self, vocabulary: bytes):
        ranks = ranks_of(vocabulary)
        self._bpe = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile(SPLIT_PATTERN)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.widths = np.array([len(t) for t in self.tokens])
        self._words = _Words(self)

    def forget(self) -> None:
        """Free the table of words, which otherwise stays with an idle worker."""
        self._words.clear()

    # Text level -------------------------------------------------------

    def encode(self, text: str) -> bytes:
        """The ids of a whole text of any length, four bytes each."""
        if len(text) <= LEAF_CHARS:
            return self._leaf(text)
        middle = len(text) // 2
        start, end = self._window(text, middle)
        if start == 0 and end == len(text):
            return self._matches(text)  # nowhere to cut between words
        left, right = self.encode(text[:middle]), self.encode(text[middle:])
        kept_left = self._without_bytes(left, len(text[start:middle].encode()), last=True)
        kept_right = self._without_bytes(right, len(text[middle:end].encode()), last=False)
        return kept_left + self._leaf(text[start:end]) + kept_right

    @staticmethod
    def _window(text: str, middle: int) -> tuple[int, int]:
        """The nearest cuts on both sides of ``middle`` that no match crosses."""
        start, reach = 0, 64
        while reach < 2 * middle:
            cuts = [m.end() for m in _SAFE_CUT.finditer(text, max(0, middle - reach), middle)]
            if cuts:
                start = cuts[-1]
                break
            reach *= 2
        after = _SAFE_CUT.search(text, middle)
        return start, after.end() if after else len(text)

    def _without_bytes(self, ids: bytes, n: int, last: bool) -> bytes:
        """``ids`` less those that hold the first or last ``n`` bytes."""
        if not n:
            return ids
        widths = self.widths[np.frombuffer(ids, "<u4")]
        count = int(np.searchsorted(np.cumsum(widths[::-1] if last else widths), n)) + 1
        return ids[: len(ids) - 4 * count] if last else ids[4 * count :]

    def _leaf(self, text: str) -> bytes:
        if _SPACE_IN_RUN.search(text):
            return self._matches(text)
        first, *rest = text.split(" ")
        return b"".join([self.encode_word(first), *map(self._words.__getitem__, rest)])

    def encode_word(self, word: str) -> bytes:
        if len(word) > LEAF_BYTES:
            return self._matches(word)
        return array.array("I", self._bpe.encode_ordinary(word)).tobytes()

    # Inside one match of the split pattern ----------------------------

    def _matches(self, text: str) -> bytes:
        ids: list[int] = []
        for match in self._split.finditer(text):
            ids += self.merge(match[0].encode())
        return array.array("I", ids).tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one match, given as bytes."""
        if len(piece) <= LEAF_BYTES:
            return self._merge_directly(piece)
        middle = len(piece) // 2
        left, right = self.merge(piece[:middle]), self.merge(piece[middle:])
        reach = 4
        while True:
            outer_left, outer_right = left[:-reach], right[reach:]
            window = b"".join(self.tokens[t] for t in left[-reach:] + right[:reach])
            inner = self.merge(window) if len(window) < len(piece) else self._merge_directly(piece)
            if not outer_left and not outer_right:
                return inner
            if (not outer_left or self._settled(outer_left[-1], inner[0])) and (
                not outer_right or self._settled(inner[-1], outer_right[0])
            ):
                return outer_left + inner + outer_right
            reach *= 2

    def _merge_directly(self, piece: bytes) -> list[int]:
        return self._bpe._encode_single_piece(piece) if piece else []

    def _settled(self, a: int, b: int) -> bool:
        return self._merge_directly(self.tokens[a] + self.tokens[b]) == [a, b]

    # Back -------------------------------------------------------------

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        if len(ids) <= 4 * LEAF_CHARS:
            return b"".join(map(self.tokens.__getitem__, array.array("I", ids)))
        middle = len(ids) // 8 * 4
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec for each vocabulary and Python worker."""
    return Codec(vocabulary)


def texts(batch, column: int = 0) -> Iterator[str]:
    """The texts of an Arrow column one by one; null reads as empty."""
    for value in batch.column(column):
        yield value.as_py() or ""
