"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that applying the merges in
order would produce. It starts with one state that loops over all single
bytes. Each merge (a, b) -> ab then adds a gadget:

* wherever an arc a is followed by an arc b, an arc ab leads to a new state,
  which starts with the arcs of the state after b at that time;
* the state after a loses its arc b.

A state is thus named by the token that leads to it. A gadget is stored as its
difference from the automaton before it (where its state was copied from, and
which arc was cut); `BpeAutomaton.has_arc` reads one entry of the transition
table from these differences and keeps it.

A byte string has one accepted path, found left to right by table look-ups: a
position that proved to be a dead end is never entered twice, so the work is
linear in the length of the string. Decoding emits the byte labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

from tandem.llm.pieces import TextEncoder, byte_characters

_MAX_ARCS_HELD = 1_000_000

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class BpeAutomaton:
    """Compiled from (left, right) merges of byte strings, in order, and the id of each byte string."""

    def __init__(self, merges: list[tuple[bytes, bytes]], ids: dict[bytes, int]):
        self.labels = {i: label for label, i in ids.items()}
        self._born: dict[int, int] = {}
        self._copied: dict[int, tuple[int, int]] = {}
        self._cut: dict[tuple[int, int], int] = {}
        self._arcs: dict[int, bool] = {}
        for time, (left, right) in enumerate(merges):
            self._add_gadget(time, ids[left], ids[right], ids[left + right])
        self._index_labels([i for label, i in ids.items() if len(label) == 1 or i in self._born])

    def _add_gadget(self, time: int, left: int, right: int, merged: int) -> None:
        if self._trace(left, right, time):  # else no arc `right` follows an arc `left`
            if merged not in self._born:
                self._born[merged] = time
                self._copied[merged] = (left, right)
            self._cut[left, right] = time

    def _index_labels(self, tokens: list[int]) -> None:
        """Byte-wise steps from the start of a label, and the longest token that ends on the way."""
        self._step: dict[int, int] = {}
        self._longest = [-1]
        self._shorter: dict[int, int] = {}
        for token in sorted(tokens, key=lambda t: self.labels[t]):  # a prefix comes before its extensions
            node, best = 0, -1
            for byte in self.labels[token]:
                best = self._longest[node]
                following = self._step.get(node << 8 | byte)
                if following is None:
                    following = self._step[node << 8 | byte] = len(self._longest)
                    self._longest.append(best)
                node = following
            self._longest[node] = token
            self._shorter[token] = best

    def has_arc(self, state: int, token: int) -> bool:
        """Whether `token` may follow the token that names `state`."""
        key = state << 32 | token
        known = self._arcs.get(key)
        if known is None:
            if len(self._arcs) >= _MAX_ARCS_HELD:
                self._arcs.clear()
            known = self._arcs[key] = self._trace(state, token, len(self.labels) + len(self._cut))
        return known

    def _trace(self, state: int, token: int, now: int) -> bool:
        """Follow the arc back in time through the gadgets that copied it, to a cut or to single bytes."""
        while True:
            if self._cut.get((state, token), now) < now:
                return False
            s, t = self._born.get(state, -1), self._born.get(token, -1)
            if s < 0 and t < 0:
                return True
            now = max(s, t)
            if t >= s:
                first, second = self._copied[token]
                if first == second == state:
                    return False  # of three equal tokens, the first two merge
                if s == t:
                    state = second
                token = first
            else:
                state = self._copied[state][1]

    def forget(self) -> None:
        """Free the entries of the transition table that were looked up so far."""
        self._arcs.clear()

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of the accepted path through `word`."""
        step, longest, arcs = self._step, self._longest, self._arcs
        path: list[int] = []
        at, end, last = 0, len(word), -1
        dead: set[int] = set()
        while at < end:
            node = 0
            for byte in word[at : at + 1] if end - at == 1 else memoryview(word)[at:]:
                following = step.get(node << 8 | byte)
                if following is None:
                    break
                node = following
            token = longest[node]
            while True:
                if token < 0:
                    if not path:
                        raise ValueError(f"the vocabulary has no token for byte {word[at]}")
                    dead.add(at)
                    token = path.pop()
                    at -= len(self.labels[token])
                    last = path[-1] if path else -1
                elif (last < 0 or arcs.get(last << 32 | token) or self.has_arc(last, token)) and not (
                    dead and at + len(self.labels[token]) in dead
                ):
                    break
                token = self._shorter[token]
            path.append(token)
            at += len(self.labels[token])
            last = token
        return path

    def decode(self, ids) -> str:
        """The text whose bytes the arcs are labelled with; broken sequences become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class BpeCodec:
    """Encodes and decodes whole texts by a vocabulary file (JSON text) of a byte-level tokenizer."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte = byte_characters()

        def plain(label: str) -> bytes:
            return bytes(map(byte.__getitem__, label))

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ids = {
            plain(label): i for label, i in spec["model"]["vocab"].items() if all(c in byte for c in label)
        }
        self.automaton = BpeAutomaton([(plain(a), plain(b)) for a, b in merges], ids)
        self.encode = TextEncoder(vocabulary, self.automaton.encode_word)
        self.automaton.labels |= {i: content.encode() for content, i in self.encode.added.items()}

    def forget(self) -> None:
        """Free what was kept for speed only."""
        self.encode.forget()
        self.automaton.forget()

    def decode(self, packed: bytes) -> str:
        return self.automaton.decode(memoryview(packed).cast("I"))


@lru_cache(maxsize=1)
def _codec(vocabulary: str) -> BpeCodec:
    """Compiled once for each Python worker, which serves many tasks."""
    return BpeCodec(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    docs: doc_id and text; other columns are ignored. vocabulary: the JSON text
    of the vocabulary file. Returns one row per row of `docs`: doc_id, n_tokens,
    ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8). A null text counts as empty:
    no tokens, and the hashes of nothing. Repeated rows give repeated results.
    With keep_ids, the packed ids follow as the column `ids`.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text)
                decoded = codec.decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(), ids if keep_ids else None))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out if keep_ids else out.drop(columns="ids")
        codec.forget()

    return docs.select("doc_id", "text").mapInPandas(run, ENCODED + ", ids binary" * keep_ids)
