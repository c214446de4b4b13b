"""A prefix trie of conversations: which of them begin with the same turns.

A turn has an id of fixed width, so a conversation is a string of bytes, its
path, and the first d turns are the first d widths of it. Paths are sorted and
cut into parts of bounded size. Each task builds an adaptive radix tree of its
part: a node's layout grows with the number of its children, and runs of bytes
without a branch are kept as one step. Only depths that are whole turns become
nodes of the result.

A prefix can go on from one part to the next only along the last path of the
one and the first of the other, so few nodes are shared between parts. Their
figures are such that they can be added up; every other node is complete.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.session import require_checkpoint_dir, shuffle_partitions

HASH_BYTES, SIZE_BYTES = 12, 4
WIDTH = HASH_BYTES + SIZE_BYTES
PART_PATHS = 100_000
_CHUNK_IDS = 512  # conversation ids in one piece of text

NODES = (
    "path binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, shared boolean, part int, place int, ends string"
)
TRIE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn: the start of a hash of role and text, then the text's number of characters, big-endian. Null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    return F.concat(F.substring(digest, 1, HASH_BYTES), F.unhex(F.lpad(F.hex(F.length(text)), 2 * SIZE_BYTES, "0")))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and path, the ids of its turns in order.

    turns: conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by `turn`, null first; those with the same number follow each other
    by id, each of them counting. Rows without conv_id are left out.
    """
    ids = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id")).alias("t"))
    ordered = ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join(F.transform("t.id", F.hex), "")).alias("path"))


class _Few:
    """Up to 4, then up to 16 children: their bytes in order, and the children beside them."""

    def __init__(self):
        self.room, self.keys, self.nodes = 4, bytearray(), []

    def get(self, byte: int):
        at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node) -> _Few | _Indexed:
        at = bisect_left(self.keys, byte)
        if at < len(self.keys) and self.keys[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.keys) == self.room:
            if self.room == 16:
                return _Indexed(self).put(byte, node)
            self.room = 16
        self.keys.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def all(self) -> list:
        return self.nodes


class _Indexed:
    """Up to 48 children: for each byte, the place of its child."""

    def __init__(self, few: _Few):
        self.places, self.nodes = bytearray(256), list(few.nodes)
        for place, byte in enumerate(few.keys, 1):
            self.places[byte] = place

    def get(self, byte: int):
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node) -> _Indexed | _Full:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            return _Full(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def all(self) -> list:
        return self.nodes


class _Full:
    """A place for each byte."""

    def __init__(self, indexed: _Indexed):
        self.nodes = [indexed.get(byte) for byte in range(256)]

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node) -> _Full:
        self.nodes[byte] = node
        return self

    def all(self) -> list:
        return [node for node in self.nodes if node]


class Node:
    """The place after the first `end` bytes of `key`; `ends` are the conversations that stop there."""

    __slots__ = ("key", "end", "children", "ends")

    def __init__(self, key: bytes, end: int):
        self.key, self.end, self.children, self.ends = key, end, _Few(), []


def _common(a: bytes, b: bytes, start: int, end: int) -> int:
    """Up to where a and b agree, given that they do up to `start`; at most `end`."""
    end = min(end, len(a), len(b))
    while start < end:
        middle = (start + end + 1) // 2
        start, end = (middle, end) if a[start:middle] == b[start:middle] else (start, middle - 1)
    return start


def insert(root: Node, key: bytes, conv_id: int) -> None:
    node = root
    while node.end < len(key):
        start = node.end
        child = node.children.get(key[start])
        if child is None:
            child = Node(key, len(key))
            node.children = node.children.put(key[start], child)
        else:
            same = _common(key, child.key, start, child.end)
            if same < child.end:  # the step down to the child is split
                between = Node(child.key, same)
                between.children = between.children.put(child.key[same], child)
                node.children = node.children.put(key[start], between)
                child = between
        node = child
    node.ends.append(conv_id)


def _hash(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def part_nodes(root: Node, before: bytes | None, after: bytes | None, part: int) -> Iterator[tuple | list]:
    """The rows of NODES for a part's tree.

    before: the last path of the part before it, after: the first path of the
    next one, or None. Nodes along them are shared with other parts; their
    figures leave out what the part before has counted. A shared node has a
    path, and so have the nodes right below it, as `parent`. Conversations that
    stop at a node in several parts follow as pieces of text.
    """
    order = [(root, 0, -1)]
    for i, (node, _, _) in enumerate(order):  # grows on the way, so parents come before their children
        order.extend((child, node.end, i) for child in node.children.all())
    # For what lies at or below each place: conversations, the smallest of them, childless nodes, saved tokens.
    convs, leaves, saved = ([0] * len(order) for _ in range(3))
    least: list = [None] * len(order)
    top: list[list] = [[] for _ in order]  # the uppermost nodes, whose parent is still to come
    new = [0] * len(order)  # how many of these the part before does not have
    for i in range(len(order) - 1, -1, -1):
        node, start, above = order[i]
        convs[i] += len(node.ends)
        least[i] = min([*node.ends, *([] if least[i] is None else [least[i]])])
        known = -1 if before is None else _common(node.key, before, 0, node.end)
        going_on = -1 if after is None else _common(node.key, after, 0, node.end)
        for end in range(node.end // WIDTH * WIDTH, start if i else -1, -WIDTH):
            old, shared = end <= known, end <= max(known, going_on)
            if not top[i] and end > going_on:
                leaves[i] += 1
            saved[i] += (convs[i] - (not old)) * int.from_bytes(node.key[max(end - SIZE_BYTES, 0) : end], "big")
            ends = sorted(node.ends) if end == node.end else []
            path = node.key[:end] if shared else None
            cut = bool(ends) and shared and path in (before, after)
            for below in top[i]:
                below[1], below[4] = path, None if shared else least[i]
                yield below
            if cut:
                for place in range(0, len(ends), _CHUNK_IDS):
                    yield (path, *[None] * 9, True, part, place, ",".join(map(str, ends[place : place + _CHUNK_IDS])))
            digest = None if cut or shared and not ends else _hash(ends)
            top[i] = [[path, None, end // WIDTH, least[i], None, convs[i], new[i], leaves[i], saved[i], digest, shared, part, None, None]]
            new[i] = int(not old)
        if above >= 0:
            least[above] = least[i] if least[above] is None else min(least[above], least[i])
            for figure in (convs, leaves, saved, new):
                figure[above] += figure[i]
            top[above].extend(top[i])
            top[i] = []
    yield from top[0]


def _edges(folder: str, part: int) -> tuple[bytes | None, bytes | None]:
    """The last path of the part before and the first path of the next one."""
    from pyarrow import dataset, fs

    store, root = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
    found = dataset.dataset(root, filesystem=store, format="parquet").to_table(filter=dataset.field("part") == part).to_pylist()[0]
    return found["before"], found["after"]


def build_trie(paths: DataFrame, folder: str) -> DataFrame:
    """Every distinct beginning of the conversations as a node.

    paths: conv_id (distinct) and path, as `conversation_paths` gives them; an
    empty path is a conversation without turns, a null one counts as empty.
    folder: a new shared folder. Returns, per node:

    * depth, its number of turns; the root has none;
    * conv_id, the smallest of the conversations that begin with it, n_convs their number;
    * parent_conv_id, the conv_id of the node a turn shorter, null for the root;
    * n_children, nodes a turn longer; n_leaves, nodes without children from it down;
    * saved_tokens: what keeping shared turns once saves from it down, in characters;
    * ends_sha256, of the ids of the conversations that stop there, ascending, joined by commas.

    An empty table has no nodes. A conversation's path must fit into one row.
    """
    spark = paths.sparkSession
    require_checkpoint_dir(spark)
    paths.select("conv_id", F.coalesce("path", F.lit(b"")).alias("path")).write.parquet(f"{folder}/paths")
    stored = spark.read.parquet(f"{folder}/paths")
    parts = max(shuffle_partitions(spark), -(-stored.count() // PART_PATHS))
    # Pinned, because a second evaluation could cut the parts elsewhere.
    ranged = stored.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranged = ranged.withColumn("part", F.spark_partition_id()).checkpoint()
    by_part = Window.orderBy("part")  # one row for each part
    edges = ranged.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after"))
    edges.write.parquet(f"{folder}/edges")

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root, part = Node(b"", 0), None
        for batch in batches:
            for part, path, conv_id in zip(batch["part"], batch["path"], batch["conv_id"]):
                insert(root, bytes(path), int(conv_id))
        if part is None:
            return
        rows = []
        for row in part_nodes(root, *_edges(f"{folder}/edges", int(part)), int(part)):
            rows.append(row)
            if len(rows) == 50_000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    ranged.mapInPandas(grow, NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    own = nodes.where("shared and place is null").groupBy("path").agg(
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.first("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    cut = nodes.where("place is not null").select("path", "part", "place", "ends")
    pieces = cut.repartition(shuffle_partitions(spark), "path").sortWithinPartitions("path", "part", "place")
    digests = pieces.mapInPandas(_join_pieces, "path binary, pieces_sha256 string")
    digest = F.coalesce("ends_sha256", "pieces_sha256", F.lit(_hash([])))
    own.join(digests, "path", "left").withColumn("ends_sha256", digest).drop("pieces_sha256").write.parquet(f"{folder}/shared")

    shared = spark.read.parquet(f"{folder}/shared")
    parents = shared.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("not shared and parent is not null").drop("parent_conv_id").join(parents, "parent")
    return (
        nodes.where("not shared and parent is null")
        .select(TRIE)
        .unionByName(below.select(TRIE))
        .unionByName(shared.join(parents, "parent", "left").select(TRIE))
    )


def _frame(rows: list) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in NODES.split(", ")])
    longs = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "part", "place"]
    return frame.astype(dict.fromkeys(longs, "Int64"))


def _join_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash for each path over its pieces of text, which come in order."""
    path, digest = None, None
    for batch in batches:
        for found, ends in zip(batch["path"], batch["ends"]):
            if path is not None and found == path:
                digest.update(b"," + ends.encode())
                continue
            if path is not None:
                yield pd.DataFrame({"path": [path], "pieces_sha256": [digest.hexdigest()]})
            path, digest = found, hashlib.sha256(ends.encode())
    if path is not None:
        yield pd.DataFrame({"path": [path], "pieces_sha256": [digest.hexdigest()]})


def conversation_trie(turns: DataFrame, folder: str) -> DataFrame:
    """The trie of a table of turns (conv_id, turn, role, text); see `conversation_paths` and `build_trie`."""
    return build_trie(conversation_paths(turns), folder)
