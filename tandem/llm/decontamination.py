"""Finding benchmark passages in a corpus with suffix arrays.

Each task cuts its documents into shards and sorts the suffixes of a shard's
words. Every suffix of every benchmark item is then looked up by binary search:
the suffixes that agree with it so far are neighbours in the array, and each
further word narrows them down. What is left in the end is the longest
verbatim match and all places where it stands.

The benchmark is stored once in a shared folder. Tasks read it in blocks of
bounded size, so neither side has to fit in memory whole. A word that is in no
item of a block cannot be part of a match with it; suffixes that start with one
are left out of the array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 6 << 20
BLOCK_BYTES = 6 << 20

# ASCII letters, digits and all bytes from 128 on make up words; A-Z count as a-z.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
_CLOSE = b"|"  # is in no word, so it can stand for the end of a text

FOUND = "n_words long, n_hit long, n_items long, items_sha256 string"


class _Ids(dict):
    """Numbers of the words of a benchmark block, from 1; any other word has 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


def _split(texts: list[str | None]) -> list[bytes]:
    """The words of all texts in order, each text closed by _CLOSE."""
    spaced = ((t or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES) for t in texts)
    return b"".join(t + b" " + _CLOSE + b" " for t in spaced).split()


def _numbers(words: list[bytes], ids: _Ids) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the words, 0 at the end of each text, and where the texts end."""
    ids[_CLOSE] = -1
    found = np.fromiter(map(ids.__getitem__, words), np.int32, len(words))
    ends = np.flatnonzero(found < 0)
    found[ends] = 0
    return found, ends


class SuffixArray:
    """The suffixes of `words` that start with a number above 0, sorted by their first `depth` words or up to a 0."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = words
        places = np.flatnonzero(words)
        self.places = places = places[np.argsort(words[places], kind="stable")]
        n = len(places)
        first = words[places]
        slots, starts = np.arange(n), np.concatenate([[True], first[1:] != first[:-1]])[:n]
        rank = np.zeros(len(words) + 1, np.int64)  # by the words compared so far, from 1
        rank[places] = (slots[starts] + 1)[np.cumsum(starts) - 1]
        done = 1
        while done < depth and len(slots):
            # Of each run of equal suffixes, sort by what follows the words compared so far.
            alone = starts & np.concatenate([starts[1:], [True]])
            slots = slots[~alone]
            at = places[slots]
            following = rank[np.minimum(at + done, len(words))]
            key = rank[at] * (n + 1) + following
            order = np.argsort(key)
            at, key, following = at[order], key[order], following[order]
            starts = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
            places[slots] = at
            rank[at] = (slots[starts] + 1)[np.cumsum(starts) - 1]
            # Suffixes that reached a 0 are equal as far as any match can go.
            slots, starts = slots[following > 0], starts[following > 0]
            done *= 2

    def _first(self, low: np.ndarray, high: np.ndarray, ahead: int, word: np.ndarray) -> np.ndarray:
        """The first slot from `low` to `high` whose suffix has at least `word` after `ahead` words."""
        low, high = low.copy(), high.copy()
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            middle = (low[open_] + high[open_]) // 2
            less = self.words[self.places[middle] + ahead] < word[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)

    def search(self, tests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the suffixes of `tests` at `starts`, up to `lengths` words each.

        Returns how many words of each match at most, and from which slot to which such matches are.
        """
        matched = np.zeros(len(starts), np.int64)
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.places))
        open_, ahead = np.arange(len(starts)), 0
        while True:
            open_ = open_[lengths[open_] > ahead]
            if not len(open_):
                return matched, low, high
            word = tests[starts[open_] + ahead]
            a = self._first(low[open_], high[open_], ahead, word)
            b = self._first(a, high[open_], ahead, word + 1)
            going_on = a < b
            open_, ahead = open_[going_on], ahead + 1
            low[open_], high[open_], matched[open_] = a[going_on], b[going_on], ahead


@dataclass
class Block:
    """Some benchmark items: their word numbers, each item closed by 0."""

    ids: _Ids
    items: np.ndarray  # the item_id of each
    words: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1] + 1])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and item of each run of `size` words within an item; a shorter item is one window."""
        n = self.ends - self.starts
        count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
        item = np.repeat(np.arange(len(n)), count)
        start = self.starts[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        return start, np.minimum(n, size)[item], item


class Benchmark:
    """Benchmark items in a shared folder, read block by block."""

    def __init__(self, path: str):
        self.path = path
        self._only: list[Block] | None = None

    def __getstate__(self) -> str:
        return self.path

    def __setstate__(self, path: str) -> None:
        self.__init__(path)

    def blocks(self) -> Iterator[Block]:
        if self._only is not None:
            yield from self._only
            return
        seen = 0
        for block in self._read():
            seen += 1
            yield block
        if seen <= 1:  # small enough to keep for the next shard
            self._only = [block] if seen else []

    def _read(self) -> Iterator[Block]:
        from pyarrow import dataset, fs

        store, root = fs.FileSystem.from_uri(self.path if ":/" in self.path else f"file://{self.path}")
        items, texts, size = [], [], 0
        for batch in dataset.dataset(root, filesystem=store, format="parquet").to_batches(columns=["item_id", "text"], batch_size=1024):
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                if items and size >= BLOCK_BYTES:
                    yield self._block(items, texts)
                    items, texts, size = [], [], 0
                items.append(item)
                texts.append(text)
                size += len(text or "")
        if items:
            yield self._block(items, texts)

    @staticmethod
    def _block(items: list, texts: list[str | None]) -> Block:
        words = _split(texts)
        ids = _Ids((word, i) for i, word in enumerate(sorted(set(words) - {_CLOSE}), 1))
        return Block(ids, np.array(items, object), *_numbers(words, ids))


def store_benchmark(benchmark: DataFrame, folder: str) -> Benchmark:
    """Write the items (item_id, text) to `folder`, a new folder that all executors share."""
    benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").write.parquet(f"{folder}/benchmark")
    return Benchmark(f"{folder}/benchmark")


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each low to its high, and which pair each is of."""
    size = high - low
    of = np.repeat(np.arange(len(low)), size)
    return np.arange(len(of)) - np.repeat(np.cumsum(size) - size - low, size), of


def find_windows(texts: list[str | None], benchmark: Benchmark, window: int) -> list[tuple[int, int, int, str]]:
    """For each text its words, how many of them lie in benchmark windows, and the items these are of: number and hash."""
    words = _split(texts)
    hit, ends, items = np.zeros(len(words), bool), None, [[] for _ in texts]
    for block in benchmark.blocks():
        numbers, ends = _numbers(words, block.ids)
        array = SuffixArray(numbers, window)
        start, length, item = block.windows(window)
        matched, low, high = array.search(block.words, start, length)
        found = np.flatnonzero(matched == length)
        # Equal windows have the same slots; look at these once.
        _, first, same = np.unique(low[found] * (len(words) + 1) + high[found], return_index=True, return_inverse=True)
        longest = np.zeros(len(first), np.int64)
        np.maximum.at(longest, same, length[found])
        slots, of = _ranges(low[found][first], high[found][first])
        places = array.places[slots]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + longest[of], -1)
        hit |= np.cumsum(change[:-1]) > 0
        by_window = np.argsort(same, kind="stable")
        edges = np.searchsorted(same[by_window], np.arange(len(first) + 1))
        named = block.items[item[found][by_window]]
        text_windows = np.unique(np.searchsorted(ends, places) * max(len(first), 1) + of)
        for pair in text_windows.tolist():
            text, w = divmod(pair, len(first))
            items[text].append(named[edges[w] : edges[w + 1]])
    if ends is None:  # no items
        _, ends = _numbers(words, _Ids())
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = np.concatenate([[0], np.cumsum(hit)])
    out = []
    for n, n_hit, lists in zip((ends - starts).tolist(), (sums[ends] - sums[starts]).tolist(), items):
        names = sorted({name for part in lists for name in part if name is not None})
        out.append((n, n_hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest()))
    return out


def _shards(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= SHARD_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def contamination(benchmark: Benchmark, window: int = 10):
    """A function from a text column to what the benchmark shares with each text.

    Words are runs of ASCII letters and digits and of characters from U+0080
    on, A-Z as a-z. A window is `window` neighbouring words of an item; an item
    with fewer words is one window, one without words is none. The fields:
    n_words; n_hit, the words that lie in an occurrence of a window; n_items,
    the items of such windows; items_sha256, of their ids in order as text,
    joined by commas. A null text counts as empty. Items that share an id count
    once, and those without one hit words but are not counted.
    """

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Copies of a text have the same result.
            distinct = batch.fillna("").drop_duplicates()
            rows = [row for shard in _shards(distinct) for row in find_windows(shard, benchmark, window)]
            at = pd.Series(range(len(distinct)), distinct.to_numpy(object)).reindex(batch.fillna("")).to_numpy()
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "n_items", "items_sha256"]).iloc[at].reset_index(drop=True)

    return find


def find_contamination(docs: DataFrame, benchmark: DataFrame, folder: str, window: int = 10) -> DataFrame:
    """What every whole text shares with a benchmark (item_id, text): the fields of `contamination`, and contaminated.

    docs: doc_id and text; other columns are ignored. folder: a new shared
    folder. Returns one row per row of `docs`, which is contaminated if any of
    its words is hit.
    """
    found = contamination(store_benchmark(benchmark, folder), window)("text")
    rows = docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
    return rows.withColumn("contaminated", F.col("n_hit") > 0)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, folder: str, window: int = 10) -> DataFrame:
    """The rows of `docs`, with all their columns, that share no window with the benchmark."""
    return docs.where(contamination(store_benchmark(benchmark, folder), window)("text")["n_hit"] == 0)


def longest_matches(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """Each item's longest verbatim match in the corpus, and one place where it stands.

    Returns, for each item_id (as text) that shares a word with a text: words,
    the length of the match; item_at and doc_at, the words before it in the
    item and in the text; doc_id. Of equally long matches the one with the
    smallest doc_id counts, then the first. Items without id are left out.
    """
    stored = store_benchmark(benchmark, folder)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id", kind="stable")
            at = 0
            for texts in _shards(batch["text"]):
                ids = batch["doc_id"].iloc[at : at + len(texts)].tolist()
                at += len(texts)
                words = _split(texts)
                for block in stored.blocks():
                    numbers, ends = _numbers(words, block.ids)
                    sizes = block.ends - block.starts
                    item = np.repeat(np.arange(len(sizes)), sizes)
                    start = np.flatnonzero(block.words)
                    length = block.ends[item] - start
                    array = SuffixArray(numbers, int(sizes.max(initial=1)))
                    matched, low, high = array.search(block.words, start, length)
                    best = np.lexsort([start, -matched, item])
                    best = best[np.unique(item[best], return_index=True)[1]]
                    best = best[matched[best] > 0]
                    rows = []
                    for i in best:
                        place = int(array.places[low[i] : high[i]].min())
                        text = int(np.searchsorted(ends, place))
                        begin = int(ends[text - 1]) + 1 if text else 0
                        rows.append((block.items[item[i]], int(matched[i]), int(start[i] - block.starts[item[i]]), ids[text], place - begin))
                    yield pd.DataFrame(rows, columns=["item_id", "words", "item_at", "doc_id", "doc_at"])

    usable = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = usable.mapInPandas(find, "item_id string, words long, item_at long, doc_id long, doc_at long").where("item_id is not null")
    order = F.struct(-F.col("words"), "doc_id", "doc_at", "item_at")
    best = found.groupBy("item_id").agg(F.min_by(F.struct("words", "item_at", "doc_id", "doc_at"), order).alias("b"))
    return best.select("item_id", "b.*")
