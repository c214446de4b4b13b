"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i characters is kept for every i, as a sum of
character * base^position modulo a prime. Two look-ups then give the hash of
any span, wherever it stands, so spans compare in constant time and the longest
common extension of two places is found by binary search.

A fingerprint holds the length, the hash of the whole text by two bases, and
the smallest hashes of its short spans. The share of small hashes that two
fingerprints have in common estimates how many spans the texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
SPAN = 12  # characters in a span of the sketch
SKETCH = 64

PRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, same_start_edited long, same_start_next long"
)


class _Powers:
    """Powers of a base and of its inverse modulo PRIME, as many as have been needed."""

    def __init__(self, base: int):
        self.steps = (base, pow(base, -1, PRIME))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0]) < n:
            for i, t in enumerate(self.tables):
                self.tables[i] = np.concatenate([t, t * np.uint64(pow(self.steps[i], len(t), PRIME)) % PRIME])
        return self.tables[0][:n], self.tables[1][:n]


_POWERS = [_Powers(b) for b in BASES]


class PrefixHashes:
    """Prefix hashes of a text, by the first base; `whole` is its hash by both."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        power, self.inverse = _POWERS[0].upto(self.n + 1)
        # Terms are below 2^31, so the sum of 2^32 of them fits.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:-1] % PRIME)])
        second = int((codes * _POWERS[1].upto(self.n + 1)[0][:-1] % PRIME).sum()) % PRIME
        self.whole = f"{int(self.sums[-1]) % PRIME:08x}{second:08x}"

    def span(self, start: int, end: int) -> int:
        """The hash of a span; equal spans have equal hashes at any place."""
        return (int(self.sums[end]) - int(self.sums[start])) % PRIME * int(self.inverse[start]) % PRIME

    def spans(self, size: int) -> np.ndarray:
        """The hashes of all spans of `size` characters; of the whole text, if it is shorter."""
        size = min(size, self.n)
        if not size:
            return np.zeros(0, np.uint64)
        return (self.sums[size:] - self.sums[:-size]) % PRIME * self.inverse[: self.n - size + 1] % PRIME

    def common_extension(self, at: int, other: PrefixHashes, there: int) -> int:
        """How many characters from `at` equal those of `other` from `there`, by binary search."""
        low, high = 0, min(self.n - at, other.n - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(at, at + middle) == other.span(there, there + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The SKETCH smallest distinct values of the mixed hashes, in order."""
    mixed = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    if len(mixed) > 4 * SKETCH:
        few = np.unique(np.partition(mixed, 4 * SKETCH)[: 4 * SKETCH])
        if len(few) > SKETCH:  # else repeated spans have crowded out others
            return few[:SKETCH]
    return np.unique(mixed)[:SKETCH]


class Fingerprint:
    def __init__(self, text: str):
        self.hashes = PrefixHashes(text)
        self.sketch = _smallest(self.hashes.spans(SPAN))

    def __str__(self) -> str:
        return f"{self.hashes.n:x}.{self.hashes.whole}.{self.sketch.astype('>u4').tobytes().hex()}"

    def likeness(self, other: Fingerprint) -> float:
        return _likeness(self.sketch, other.sketch)


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:SKETCH]
    return float(np.isin(union, a[np.isin(a, b)]).mean())


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two fingerprinted texts have in common, 0 to 1; 1 for two empty texts."""
    return _likeness(*(np.frombuffer(bytes.fromhex(x.rpartition(".")[2]), ">u4").astype(np.uint64) for x in (a, b)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited copy of it.

    docs: doc_id and text; other columns are ignored. The edited copy has the
    last half of its characters (rounded down) replaced by as many first ones
    of the next document by doc_id; the last document is followed by the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited copy and to the next
    document), same_start_edited and same_start_next (equal characters from
    the start). A null text counts as empty. Rows without doc_id come first;
    rows that share one follow each other by text.

    The documents are cut into blocks of neighbours, and the first document of
    a block is also sent, as a guest, to the block before it.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.select(F.min("key"), F.percentile_approx("key", [i / blocks for i in range(1, blocks)], 100 * blocks)).first()
    edges = np.unique(np.array([edges[0], *(edges[1] or [])], dtype=np.int64)) if edges[0] is not None else np.zeros(1, np.int64)

    @F.pandas_udf("block int, opens boolean")
    def place(keys: pd.Series) -> pd.DataFrame:
        block = np.searchsorted(edges, keys, side="right") - 1
        return pd.DataFrame({"block": block.astype(np.int32), "opens": edges[block] == keys.to_numpy()})

    own = F.struct(F.col("place.block").alias("block"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("place.block") - 1, F.lit(len(edges))).alias("block"), F.lit(True).alias("guest"))
    placed = docs.withColumn("place", place("key")).select(
        "doc_id", "key", "text", F.explode(F.when(F.col("place.opens"), F.array(own, before)).otherwise(F.array(own))).alias("to")
    )
    ordered = placed.select("to.block", "to.guest", "key", "doc_id", "text").repartition("block")
    return ordered.sortWithinPartitions("block", "guest", "key", "text").mapInPandas(_print_neighbours, PRINTS)


def _print_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None  # the last document, until the next is known
    for batch in batches:
        rows = []
        for guest, doc_id, text in zip(batch["guest"], batch["doc_id"], batch["text"]):
            if guest and held is None:
                continue  # a further row with the guest's doc_id
            new = Fingerprint(text)
            if held is not None:
                rows.append(_compare(*held, text, new))
            held = None if guest else (doc_id, text, new)
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PRINTS.split(", ")])
        yield out.astype({"doc_id": "Int64"})


def _compare(doc_id, text: str, own: Fingerprint, following: str, after: Fingerprint) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    copy = Fingerprint(edited)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited.encode()).hexdigest(),
        str(own),
        str(copy),
        own.likeness(copy),
        own.likeness(after),
        own.hashes.common_extension(0, copy.hashes, 0),
        own.hashes.common_extension(0, after.hashes, 0),
    )
