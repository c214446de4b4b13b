"""Scoring texts with a Katz backoff model of word sequences.

A word is predicted from the words before it, up to `order` - 1 of them.
Sequences that occur in the training texts have their relative frequency,
discounted by Good-Turing; what the discounts free is spread over all other
words in proportion to their probability after one word less, with a weight for
each context that makes its probabilities add up to exactly one. Single words
are discounted likewise, and what that frees is the probability of an unknown
word.

Blocks follow the splits of the files, which Spark cuts by the cores it has at
the moment; `_steady` holds the cut for all rounds, so that a cluster may grow
or shrink between them.

Counts live in tables partitioned by the hash of what they count, so no word,
however frequent, is gathered in one task. Texts stay where they are: they are
read in blocks, the same ones each time. A block asks a table once for each
distinct key and stores the answers in a folder of its own. The rounds are:

1. counts of the sequences of every length; one block is named the owner of each;
2. for each length from two, the contexts: how often each occurs and, over the
   words that occur after it, their discounted counts and their probabilities
   after one word less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import SparkNoSuchElementException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.word_hashes import mix, word_hashes

BLOCK_WORDS = 1 << 20
CUTOFF = 5  # counts above it are not discounted
END = np.uint64(0x9AE16A3B2F90404F)  # stands for the end of a text, and for what comes before its first word
_OWNER = np.uint32(1 << 31)

SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def distinct(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values, ascending, the first place of each, and for each place the index of its value.

    The sort may order equal values differently on other processors; the result does not depend on that.
    """
    order = np.argsort(x)
    ordered = x[order]
    new = np.ones(len(x), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    at = np.empty(len(x), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[starts], np.minimum.reduceat(order, starts) if len(x) else order, at


@dataclass
class Level:
    """Sequences of one length: what comes before the last word at each place, as a hash, and the distinct sequences."""

    before: np.ndarray
    keys: np.ndarray
    place: np.ndarray  # one of each sequence
    at: np.ndarray  # the sequence at each place

    @cached_property
    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct contexts, and the context at each place."""
        keys, _, at = distinct(self.before)
        return keys, at


@dataclass
class Block:
    """Some neighbouring texts of one file: their words' hashes, each text closed by END."""

    name: str
    doc_ids: list
    train: np.ndarray  # for each text
    starts: np.ndarray  # of each text, and the end
    words: np.ndarray

    def __post_init__(self):
        self.learn = np.repeat(self.train, np.diff(self.starts))

    def levels(self, order: int) -> list[Level]:
        """The sequences of each length up to `order` that end at each place; none reaches beyond the start of its text."""
        found, out = self.words, [Level(np.zeros(0, np.uint64), *distinct(self.words))]
        for length in range(2, order + 1):
            before = np.concatenate([[END], found[:-1]])
            before[self.starts[:-1]] = END
            found = mix(before * np.uint64(0x9FB21C651E98DF25) + self.words)
            out.append(Level(before, *distinct(found)))
        return out


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """Cut the rows of a task into blocks of about BLOCK_WORDS words; a file's blocks are the same each time."""
    held, size, origin, number = [], 0, None, 0

    def close() -> Block:
        ids, train, words = zip(*held)
        starts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        return Block(xxhash.xxh3_128_hexdigest(f"{origin} {number}"), list(ids), np.array(train, bool), starts, np.concatenate(words))

    for batch in batches:
        for doc_id, text, train, file, start in zip(*(batch[c] for c in ("doc_id", "text", "train", "file", "start"))):
            if held and (origin != (file, start) or size >= BLOCK_WORDS):
                yield close()
                held, size = [], 0
                number += 1
            if origin != (file, start):
                origin, number = (file, start), 0
            held.append((doc_id, train, np.append(word_hashes(text), END)))
            size += len(held[-1][2])
    if held:
        yield close()


def _pack(x: np.ndarray) -> bytes:
    """Numbers by their first bytes, then their second ones, and so on; small numbers compress well so."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _splits(spark: SparkSession) -> dict[str, str]:
    """The settings that decide where files are split, with the number of cores of this moment."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    least = spark.conf.get("spark.sql.files.minPartitionNum", None) or str(spark.sparkContext.defaultParallelism)
    return {**{name: spark.conf.get(name) for name in names}, "spark.sql.files.minPartitionNum": least}


@contextmanager
def _steady(spark: SparkSession, splits: dict[str, str]) -> Iterator[None]:
    """Run a round with these splits, and free its shuffle files when it ends."""
    wanted = {**splits, "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {}
    for name in wanted:
        try:
            before[name] = spark.conf.get(name)
        except SparkNoSuchElementException:
            before[name] = None
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


Ask = Callable[[Block], list[tuple[np.ndarray, list[np.ndarray]]]]


def exchange(docs: DataFrame, ask: Ask, kinds: list[str], path: str, tables: int = 1) -> list[list[int]]:
    """Add up numbers by key over all blocks, and store every block's totals under `path`.

    ask: for each of `tables`, the distinct keys of a block, ascending, and for
    each of `kinds` (numpy types) a number for each key. Keys travel as their
    differences, whose upper bytes are mostly zero and compress. Returns statistics of
    the first totals of each table: their sum, how many are above zero, and how
    many are 1, 2 and so on.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = [f"v{i}" for i in range(len(kinds))]
    columns = ", ".join(f"{v} binary" for v in values)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            rows = []
            for table, (keys, numbers) in enumerate(ask(block)):
                part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(int)
                edges = np.searchsorted(part, np.arange(parts + 1))
                rows += [
                    (table * parts + p, block.name, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), *(_pack(n[a:b]) for n in numbers))
                    for p, (a, b) in enumerate(zip(edges, edges[1:]))
                    if a < b
                ]
            yield pd.DataFrame(rows, columns=["part", "block", "keys", *values])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        keys = [np.cumsum(_unpack(k, "u8"), dtype=np.uint64) for k in rows["keys"]]
        edges = np.cumsum([0, *map(len, keys)])
        _, first, at = distinct(np.concatenate(keys))
        out, stats = rows[["part", "block"]].copy(), None
        for v, kind in zip(values, kinds):
            total = np.bincount(at, np.concatenate([_unpack(x, kind) for x in rows[v]]))
            if stats is None:
                stats = [int(total.sum()), int((total > 0).sum()), *(int((total == r).sum()) for r in range(1, CUTOFF + 2))]
            answer = total.astype(kind)[at]
            if v == "v0":
                answer[first] |= _OWNER
            out[v] = [_pack(answer[a:b]) for a, b in zip(edges, edges[1:])]
        out["stats"] = [stats if i == 0 else None for i in range(len(out))]
        return out

    sent = docs.mapInPandas(send, f"part int, block string, keys binary, {columns}")
    totals = sent.groupBy("part").applyInPandas(add_up, f"part int, block string, {columns}, stats array<long>")
    totals.repartition("block").sortWithinPartitions("block", "part").write.partitionBy("block").parquet(path)
    stats = spark.read.schema("part int, stats array<long>").parquet(path).select(F.expr(f"part div {parts}").alias("table"), F.posexplode("stats"))
    out = [[0] * (CUTOFF + 3) for _ in range(tables)]
    for r in stats.groupBy("table", "pos").agg(F.sum("col").alias("n")).collect():
        out[r["table"]][r["pos"]] = r["n"]
    return out


def answers(path: str, block: Block, kinds: list[str]) -> list[np.ndarray]:
    """The totals stored for a block, in the order of the keys it asked for, table by table."""
    from pyarrow import fs
    from pyarrow import parquet as pq

    store, root = fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")
    rows = pq.read_table(f"{root}/block={block.name}", filesystem=store, partitioning=None).sort_by("part")
    return [np.concatenate([_unpack(x, k) for x in rows[f"v{i}"].to_pylist()]) for i, k in enumerate(kinds)]


def discounts(counts: list[int]) -> np.ndarray:
    """What remains of a count of 0, 1, 2 and so on up to CUTOFF, and of any above it, as a share.

    counts: how many keys occur once, twice and so on, up to CUTOFF + 1. Where
    they are too few for Good-Turing, half an occurrence is taken off instead.
    """
    n = np.array([0, *counts], float)
    keep = np.ones(CUTOFF + 2)
    for r in range(1, CUTOFF + 1):
        keep[r] = (r - 0.5) / r
        if n[1] and n[r]:
            beyond = (CUTOFF + 1) * n[CUTOFF + 1] / n[1]
            share = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond < 1 else 0
            keep[r] = share if 0 < share < 1 else keep[r]
    return keep


def _kept(counts: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return counts * keep[np.minimum(counts, CUTOFF + 1).astype(int)]


def score_documents(docs: DataFrame, learn: Column, folder: str, order: int = 3) -> DataFrame:
    """Score every whole text by a model learnt from the rows where `learn` holds.

    docs: doc_id and text, read straight from files, for every round reads it
    again; other columns are ignored. folder: a new shared folder for the
    tables. order: the most words in a sequence that is counted. Words are
    runs of characters other than ASCII white space, A-Z as a-z; the end of a text is one more token. Returns one row per row of
    `docs`: doc_id, held_out (not learnt from), n_tokens, n_known (tokens that
    occur in the training texts), train_tokens, base_score (log10 probability
    by single words with half a count added) and score (by the model). A null
    text counts as empty. Without training texts every token is unknown, and
    the score is 0.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce(learn, F.lit(False)).alias("train"), F.input_file_name().alias("file"), F.input_file_block_start().alias("start")
    )

    def ask_counts(block: Block):
        return [(x.keys, [np.bincount(x.at, block.learn, len(x.keys)).astype(np.uint32)]) for x in block.levels(order)]

    spark = docs.sparkSession
    splits = _splits(spark)
    with _steady(spark, splits):
        stats = exchange(docs, ask_counts, ["u4"], f"{folder}/counts", order)
    keep = [discounts(by_count) for _, _, *by_count in stats]
    n, v, *by_count = stats[0]
    # What the discounts leave for an unknown word.
    freed = sum((1 - keep[0][r]) * r * by_count[r - 1] for r in range(1, CUTOFF + 1)) / n if n else 1.0

    def counted(block: Block, levels: list[Level]) -> list[np.ndarray]:
        """For each length, how often each sequence occurs, with _OWNER."""
        edges = np.cumsum([0, *(len(x.keys) for x in levels)])
        answer = answers(f"{folder}/counts", block, ["u4"])[0]
        return [answer[a:b] for a, b in zip(edges, edges[1:])]

    def chances(block: Block, levels: list[Level], answer: list[np.ndarray]) -> np.ndarray:
        """The probability of the word at each place, by sequences as long as those of the last level."""
        counts = answer[0] & ~_OWNER
        p = np.where(counts > 0, _kept(counts, keep[0]) / max(n, 1), freed or 1 / (n + 1))[levels[0].at]
        for i, level in enumerate(levels[1:], 1):
            total, taken, likely = answers(f"{folder}/contexts-{i}", block, ["u4", "f8", "f8"])
            total = total & ~_OWNER
            # Where no word after a context is rare enough for a discount, one more occurrence is left to all other words.
            size = np.maximum(total + (total - taken < 1e-6), 1)
            weight = np.where(total > 0, (1 - taken / size) / np.maximum(1 - likely, 1e-12), 1.0)
            context_at = level.contexts[1]
            kept = _kept(answer[i] & ~_OWNER, keep[i])[level.at]
            p = np.where(kept > 0, kept / size[context_at], weight[context_at] * p)
        return p

    def ask_contexts(i: int) -> Ask:
        def ask(block: Block):
            """For each context: over the sequences this block owns, their counts, discounted counts and probabilities after one word less."""
            levels = block.levels(i + 1)
            answer = counted(block, levels)
            counts = answer[i] & ~_OWNER
            mine = (answer[i] >= _OWNER) & (counts > 0)
            place, counts = levels[i].place[mine], counts[mine]
            contexts, at = levels[i].contexts
            add = lambda x: np.bincount(at[place], x, len(contexts))
            shorter = chances(block, levels[:i], answer)[place]
            return [(contexts, [add(counts).astype(np.uint32), add(_kept(counts, keep[i])), add(shorter)])]

        return ask

    for i in range(1, order):
        with _steady(spark, splits):
            exchange(docs, ask_contexts(i), ["u4", "f8", "f8"], f"{folder}/contexts-{i}")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            levels = block.levels(order)
            answer = counted(block, levels)
            p = np.log10(chances(block, levels, answer))
            counts = (answer[0] & ~_OWNER).astype(float)
            base = np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))[levels[0].at]
            total = lambda x: np.add.reduceat(x, block.starts[:-1])
            out = pd.DataFrame({"doc_id": pd.Series(block.doc_ids, dtype="Int64"), "held_out": ~block.train, "n_tokens": np.diff(block.starts)})
            yield out.assign(n_known=total((counts > 0).astype(int)[levels[0].at]), train_tokens=n, base_score=total(base), score=total(p))

    with _steady(spark, splits):
        docs.mapInPandas(score, SCORED).write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")
