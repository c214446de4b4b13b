"""Byte-level vocabulary files, and encoding whole texts piece by piece.

A byte-level tokenizer never joins characters across the edge between a
non-space and the white space after it, so the ids of a text are the ids of
its pieces in order. Corpora repeat their pieces, so each worker keeps the ids
of the pieces it has met and encodes new ones only.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable

import regex

# The split pattern of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character, all Unicode versions agree on letters and numbers.
_SETTLED = "԰"
# White space of the split pattern; \x1c-\x1f count as white space for Python only.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*(?:\S|[\x1c-\x1f])+|[^\S\x1c-\x1f]+")
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# Parts of a text without runs of white space that start with a space. The split pattern always cuts after a whole
# run of letters, and before letters that follow other characters; but an apostrophe may belong to what comes after
# it, and of several white space characters the last one stands alone.
_PART = re.compile(rf" ?[{_LATIN}]+(?![^\W\d_])| ?(?:[^\w ']*[^\w\s'])?[^\w '](?=[{_LATIN}])| ?[^ ]+")
# A space after which more white space (or nothing) follows belongs to a longer run.
_RUN = re.compile(r" (?:\s|\Z)")
_LONGEST_KEPT = 64


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Known(dict):
    """Ids of the pieces met so far.

    When `limit` pieces are held, they become the older generation; pieces met
    again return from it, and the others are forgotten with the next change.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) <= _LONGEST_KEPT:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts, given a function that encodes one word.

    vocabulary: the JSON text of a byte-level vocabulary file. encode_word:
    from the UTF-8 bytes of a word to its ids. Strings of the vocabulary's
    added tokens become those tokens. `limit` bounds the words held in memory
    (about 200 bytes each, twice over); it changes speed only, never ids.
    """

    def __init__(self, vocabulary: str, encode_word: Callable[[bytes], Iterable[int]], typecode: str = "I", limit: int = 250_000):
        from tokenizers import pre_tokenizers

        self.encode_word, self.typecode = encode_word, typecode
        self.added = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens") or []}
        names = sorted(map(re.escape, self.added), key=len, reverse=True)
        self._added = re.compile("(" + "|".join(names) + ")") if names else None
        self._presplit = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._words = _Known(self._encode_word, limit // 4)
        self._pieces = _Known(self._encode_piece, limit // 8)
        self._parts = _Known(self._encode_part, limit)

    def __call__(self, text: str | None) -> bytes:
        """The ids of `text`, packed as `typecode`; a null text counts as empty."""
        if not text:
            return b""
        if _RUN.search(text) or (self._added and self._added.search(text)):
            return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))
        return b"".join(map(self._parts.__getitem__, _PART.findall(text)))

    def words(self, text: str) -> list[str]:
        """The words that the split pattern cuts `text` into."""
        if max(text) < _SETTLED:
            return WORDS.findall(text)
        return [text[start:end] for _, (start, end) in self._presplit(text)]

    def forget(self) -> None:
        """Free the words and pieces held in memory; workers outlive their tasks."""
        for known in (self._words, self._pieces, self._parts):
            known.clear()
            known.older = {}

    def _encode_part(self, part: str) -> bytes:
        if part.removeprefix(" ").isalpha() and max(part) < _SETTLED:
            return self._encode_word(part)
        return b"".join(map(self._words.__getitem__, self.words(part)))

    def _encode_piece(self, piece: str) -> bytes:
        if not (self._added and self._added.search(piece)):
            return b"".join(map(self._words.__getitem__, self.words(piece)))
        ids = b""
        for part in self._added.split(piece):
            if part in self.added:
                ids += array(self.typecode, [self.added[part]]).tobytes()
            elif part:
                ids += b"".join(map(self._words.__getitem__, self.words(part)))
        return ids

    def _encode_word(self, word: str) -> bytes:
        return array(self.typecode, self.encode_word(word.encode())).tobytes()
