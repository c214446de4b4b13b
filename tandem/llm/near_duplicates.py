"""Near-duplicate documents by an inverted join of MinHash signatures.

Each distinct set of word shingles gets a signature of COORDINATES numbers.
Two sets agree in a coordinate with the probability of their likeness, so sets
that are to be linked agree in at least `Settings.matches` coordinates, but for
a chance of about one in a million at the limit itself.

Sets are posted under their coordinate values. Two signatures with m matches
among c coordinates must share one of any c - m + 1 of them, so only so many
are posted: the rarest, in one order for all sets, so that passages which many
documents share are skipped. Collisions lead to candidates, their matches are
counted over the whole signatures, and those with enough are confirmed on the
full sets. Each set also has a parity map: a bit for each of PARITY_BITS hash
values, set if an odd number of members have it. Two maps never differ in more
bits than the sets differ in members, so pairs whose maps differ too much
cannot be linked and need no confirmation. This spares most of the pairs in
large families of texts that are nearly, but not quite, alike enough.

Large groups of copies would give pairs by the square of their size. Equal sets
are therefore one node. In every posting list, all members are first compared
with one of them; those that are linked so are one component, and pairs within
a component need no comparison. What is left are pairs across components, which
are all compared, so no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.components import connected_components
from tandem.llm.word_hashes import mix, word_hashes

COORDINATES = 64
PARITY_BITS = 2048
_ORDER_BITS = 20
_BLOCK = 4096
_FILTER_BITS = 23
_CELLS = 1 << 22
_CELL_TEXTS = 256
_COLUMNS = 4096
_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RNG.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Settings:
    """words: in a shingle. percent: sets are linked if 100 * common >= percent * all. matches: see above."""

    words: int = 5
    percent: int = 80
    matches: int = 36


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct hashed shingles of a text, in order; its whole word sequence, if that is shorter."""
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total += h[i : len(h) - size + 1 + i] * _PLACES[i]
    return np.unique(mix(total))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of COORDINATES hash functions over a set."""
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint64)
    for i in range(0, len(found), 8192):
        low = np.minimum(low, (np.multiply.outer(_FACTORS, found[i : i + 8192]) >> np.uint64(32)).min(axis=1))
    return low.astype(np.uint32)


def parity_map(found: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS hash values, whether an odd number of a set's members have it, as 64-bit integers."""
    place = (found >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=PARITY_BITS) & 1).view(np.int64)


def sign_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), the signature and the parity map, null without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, words)
                if len(found):
                    rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signature(found).view(np.int32), parity_map(found)))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature", "parity"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    schema = "doc_id long, n_shingles long, set_id binary, signature array<int>, parity array<long>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def _keys(signatures: pd.Series) -> np.ndarray:
    """A 64-bit key for each coordinate-value pair, a row for each signature."""
    values = np.stack(signatures.to_numpy()).astype(np.int32).view(np.uint32).astype(np.uint64)
    return mix(values | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))


def post_signatures(sets: DataFrame, matches: int) -> DataFrame:
    """The postings (key, id) of each set's rarest coordinates, as many as `matches` makes necessary.

    Each also has its coordinate and, as bits, all coordinates that its set has posted.

    How common a key is, is counted in 2^20 bins, so the counts have a fixed size.
    """

    slices = 1 << (_ORDER_BITS - 12)

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << _ORDER_BITS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount((_keys(batch["signature"]) >> np.uint64(64 - _ORDER_BITS)).ravel().astype(np.int64), minlength=len(total))
        yield pd.DataFrame({"slice": range(slices), "n": [x.tobytes() for x in np.split(total, slices)]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["n"])
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "n": [total.tobytes()]})

    counted = sets.select("signature").mapInPandas(bins, "slice int, n binary").groupBy("slice").applyInPandas(add_up, "slice int, n binary").collect()
    common = np.frombuffer(b"".join(r["n"] for r in sorted(counted)), np.int64) if counted else np.zeros(1 << _ORDER_BITS, np.int64)
    common = np.minimum(common, (1 << 24) - 1).astype(np.uint32)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = _keys(batch["signature"])
                order = common[(keys >> np.uint64(64 - _ORDER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24)
                rarest = np.argsort(order, axis=1)[:, : COORDINATES - matches + 1]
                posted = np.bitwise_or.reduce(np.uint64(1) << rarest.astype(np.uint64), axis=1)
                repeat = lambda x: np.repeat(x, rarest.shape[1])
                yield pd.DataFrame(
                    {
                        "key": np.take_along_axis(keys, rarest, axis=1).ravel().view(np.int64),
                        "id": repeat(batch["id"].to_numpy()),
                        "coordinate": rarest.ravel().astype(np.int8),
                        "posted": repeat(posted.view(np.int64)),
                    }
                )

    return sets.select("id", "signature").mapInPandas(post, "key long, id long, coordinate byte, posted long")


def _whole_cells(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows sorted by `keys`, cut between cells only, with the row numbers of each cell."""
    held = None  # the last cell of a batch may go on in the next
    for batch in chain(batches, [None]):
        rows = held if batch is None else batch if held is None else pd.concat([held, batch])
        if rows is None or not len(rows):
            continue
        cell = rows[keys].to_numpy()
        edges = np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1
        whole = len(rows) if batch is None else edges[-1] if len(edges) else 0
        held = rows.iloc[whole:]
        if whole:
            yield rows.iloc[:whole], np.split(np.arange(whole), edges[edges < whole])


def _hub_pairs(postings: DataFrame, signatures: DataFrame, settings: Settings) -> DataFrame:
    """Each member of a posting list with the smallest member."""
    hubs = postings.groupBy("key").agg(F.min("id").alias("a"))
    pairs = postings.join(hubs, "key").where("id > a").select("a", F.col("id").alias("b")).distinct()
    left = signatures.toDF("a", "sa", "pa", "na")
    right = signatures.toDF("b", "sb", "pb", "nb")
    equal = F.size(F.filter(F.zip_with("sa", "sb", lambda x, y: x == y), lambda same: same))
    differ = F.aggregate(F.zip_with("pa", "pb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = (equal >= settings.matches) & _may_link(differ, F.col("na") + F.col("nb"), settings.percent)
    return pairs.join(right, "b").join(left, "a").where(near).select("a", "b")


def _may_link(differ, sizes, percent: int):
    """Whether sets that differ in at least `differ` members, with `sizes` members in all, can be linked."""
    return differ * (100 + percent) <= sizes * (100 - percent)


def _pairs_across(postings: DataFrame, signatures: DataFrame, roots: DataFrame, settings: Settings) -> DataFrame:
    """Pairs of a posting list in different components that match often enough.

    In each list, the members outside the largest component are compared with
    all members, in cells of at most _BLOCK by _BLOCK.
    """
    rows = postings.join(roots.withColumnRenamed("node", "id"), "id", "left")
    rows = rows.select("key", "id", "coordinate", "posted", F.coalesce("root", "id").alias("root"))
    parts = rows.groupBy("key", "root").agg(F.count("*").alias("n"))
    lists = parts.groupBy("key").agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("top"))
    lists = lists.where("parts > 1").select(
        "key",
        F.col("top.root").alias("top"),
        F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("top.n")) / _BLOCK).cast("int").alias("asking_blocks"),
    )
    rows = rows.join(lists, "key")
    block = lambda of: F.pmod(F.xxhash64("id"), F.col(of)).cast("int")
    each = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    kept = ["key", "id", "coordinate", "posted", "root"]
    asking = rows.where("root != top").select(*kept, block("asking_blocks").alias("x"), each("blocks").alias("y"), F.lit(True).alias("asks"))
    asked = rows.select(*kept, each("asking_blocks").alias("x"), block("blocks").alias("y"), F.lit(False).alias("asks"))
    cells = asking.unionByName(asked).join(signatures, "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cells in _whole_cells(batches, ["key", "x", "y"]):
            ids, root, asks, at = (rows[c].to_numpy() for c in ("id", "root", "asks", "coordinate"))
            posted = rows["posted"].to_numpy().view(np.uint64)
            values, parity = (np.stack(rows[c].to_numpy()) for c in ("signature", "parity"))
            sizes = rows["n_shingles"].to_numpy()
            found = []
            for c in cells:
                x, y = _match(root[c], asks[c].astype(bool), values[c], at[c[0]], posted[c], settings.matches)
                near = _may_link(_differing(parity[c], x, y), sizes[c][x] + sizes[c][y], settings.percent)
                found.append(np.sort(np.stack([ids[c][x[near]], ids[c][y[near]]]), axis=0))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    cells = cells.select("x", "y", "asks", "signature", "parity", "n_shingles", *kept).repartition("key", "x", "y")
    return cells.sortWithinPartitions("key", "x", "y").mapInPandas(run, "a long, b long").distinct()


def _differing(parity: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bits the parity maps of each pair of rows differ."""
    out = np.zeros(len(x), np.int64)
    for i in range(0, len(x), 1 << 16):
        part = slice(i, i + (1 << 16))
        out[part] = np.bitwise_count(parity.view(np.uint64)[x[part]] ^ parity.view(np.uint64)[y[part]]).sum(axis=1)
    return out


def _match(root: np.ndarray, asks: np.ndarray, values: np.ndarray, at: int, posted: np.ndarray, matches: int) -> np.ndarray:
    """Pairs of an asking and another member of a cell, by their row numbers, as two rows.

    Sets can meet in many posting lists. A pair is given only in that of the
    first coordinate they share and have both posted.
    """
    a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
    found = [np.zeros((2, 0), np.int64)]
    step = max(1, _CELLS // max(1, len(b) * (COORDINATES if len(b) < 64 else 1)))
    for i in range(0, len(a) if len(b) else 0, step):
        some = a[i : i + step]
        if len(b) < 64:
            equal = (values[some][:, None] == values[b]).sum(axis=2)
        else:
            equal = np.zeros((len(some), len(b)), np.uint8)
            for c in range(COORDINATES):
                equal += values[some, c][:, None] == values[b, c]
        equal[root[some][:, None] == root[b]] = 0
        x, y = np.nonzero(equal >= matches)
        first = np.zeros(len(x), bool)
        for j in range(0, len(x), 1 << 16):
            u, w = some[x[j : j + (1 << 16)]], b[y[j : j + (1 << 16)]]
            both = (posted[u] & posted[w])[:, None] >> np.arange(COORDINATES, dtype=np.uint64) & np.uint64(1)
            first[j : j + (1 << 16)] = ((values[u] == values[w]) & (both == 1)).argmax(axis=1) == at
        x, y = x[first], y[first]
        found.append(np.stack([some[x], b[y]]))
    return np.concatenate(found, axis=1)


def _seen(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds the hash of every id; others are in it by chance only."""
    slices = 1 << (_FILTER_BITS - 17)

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 << _FILTER_BITS, bool)
        for batch in batches:
            found[_place(batch["id"])] = True
        parts = np.split(np.packbits(found), slices)
        yield pd.DataFrame({"slice": range(slices), "bits": [x.tobytes() for x in parts]})

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in rows["bits"]])
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [found.tobytes()]})

    parts = ids.mapInPandas(bits, "slice int, bits binary").groupBy("slice").applyInPandas(unite, "slice int, bits binary").collect()
    return np.frombuffer(b"".join(r["bits"] for r in sorted(parts)) or bytes(1 << (_FILTER_BITS - 3)), np.uint8)


def _place(ids: pd.Series) -> np.ndarray:
    return (mix(ids.to_numpy(np.int64).view(np.uint64)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _cells(pairs: DataFrame) -> DataFrame:
    """The pairs with a cell for each, so that pairs of one family meet in few cells.

    A document is placed under the smallest of its partners, where large
    families are split into blocks. A cell holds the pairs of two blocks, so a
    text moves once for each block that it has partners in, not for each
    partner, and a cell never has more than about 2 * _CELL_TEXTS texts.
    """
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    family = ends.groupBy("id").agg(F.min(F.least("a", "b")).alias("family"))
    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / _CELL_TEXTS).alias("blocks"))
    place = family.join(blocks, "family").select("id", F.xxhash64("family", F.pmod(F.xxhash64("id"), "blocks")).alias("place"))
    placed = pairs.join(place.toDF("a", "pa"), "a").join(place.toDF("b", "pb"), "b")
    return placed.select(F.xxhash64(F.least("pa", "pb"), F.greatest("pa", "pb")).alias("cell"), "a", "b")


def confirm(pairs: DataFrame, docs: DataFrame, settings: Settings, folder: str) -> DataFrame:
    """The pairs (a, b) whose full sets have enough of their union in common; pairs must be stored.

    Only texts of documents in a pair are moved. folder: a new shared folder for the cells.
    """
    seen = _seen(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    @F.pandas_udf("boolean")
    def wanted(ids: pd.Series) -> pd.Series:
        place = _place(ids)
        return pd.Series(seen[place >> 3] >> (7 - (place & 7)) & 1 == 1)

    _cells(pairs).write.parquet(folder)
    cells = docs.sparkSession.read.schema("cell long, a long, b long").parquet(folder)
    members = cells.select("cell", F.explode(F.array("a", "b")).alias("a")).distinct()
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("a"), "text").where(wanted("a"))
    texts = members.join(texts, "a").select("cell", F.lit(False).alias("is_pair"), "a", F.col("a").alias("b"), "text")
    rows = texts.unionByName(cells.select("cell", F.lit(True).alias("is_pair"), "a", "b", F.lit(None).cast("string").alias("text")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cells in _whole_cells(batches, ["cell"]):
            is_pair, a, b, text = (rows[c].to_numpy() for c in ("is_pair", "a", "b", "text"))
            found = [np.zeros((2, 0), np.int64)]
            for cell in cells:
                pairs, texts = cell[is_pair[cell].astype(bool)], cell[~is_pair[cell].astype(bool)]
                linked = _alike([shingles(t, settings.words) for t in text[texts]], settings.percent)
                # Rows can share an id: a pair is linked if any of their texts are.
                ids, row = np.unique(a[texts], return_inverse=True)
                by_id = np.zeros((len(ids), len(ids)), bool)
                x, y = np.nonzero(linked)
                by_id[row[x], row[y]] = True
                keep = pairs[by_id[np.searchsorted(ids, a[pairs]), np.searchsorted(ids, b[pairs])]]
                found.append(np.stack([a[keep], b[keep]]))
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"])

    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a long, b long")


def _alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each two of the sets, whether they have at least `percent` of their union in common.

    Common members are counted for all sets at once, as a product of 0-1 matrices with a column for each
    member that several sets have, some columns at a time.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        has = np.zeros((len(sets), min(_COLUMNS, column[-1] + 1 - low)), np.float32)
        has[owner[part], column[part] - low] = 1
        common += (has @ has.T).astype(np.int64)
    return (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes - common))


def find_near_duplicates(docs: DataFrame, folder: str, settings: Settings = Settings()) -> DataFrame:
    """Components of near-duplicate documents.

    docs: doc_id and text; other columns are ignored. folder: a new shared
    folder for intermediate tables. Returns one row per row of `docs`: doc_id,
    n_shingles, component_id (the smallest doc_id that can be reached by links,
    its own included) and kept (whether it is that document). Documents without
    words are linked with nothing. Rows without doc_id are linked with nothing,
    have no component and are kept; rows that share a doc_id with the same text
    are one document.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(sign_documents(docs, settings.words), "signed")
    linked = signed.where("doc_id is not null and set_id is not null")
    distinct = linked.groupBy("set_id").agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("signature", "parity", "n_shingles")])
    signatures = stored(distinct, "signatures")

    postings = post_signatures(signatures, settings.matches)
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    postings = stored(postings.join(shared, "key", "left_semi"), "postings")
    signatures = signatures.select("id", "signature", "parity", "n_shingles")

    def link(name: str, pairs: DataFrame) -> DataFrame:
        return stored(confirm(stored(pairs, f"pairs-{name}"), docs, settings, f"{folder}/cells-{name}"), f"links-{name}")

    links = link("hub", _hub_pairs(postings, signatures, settings))
    roots = connected_components(links, f"{folder}/roots-hub")
    links = roots.toDF("a", "b").unionByName(link("rest", _pairs_across(postings, signatures, roots, settings)))
    roots = connected_components(links, f"{folder}/roots")

    member = stored(distinct.select("set_id", "id").join(roots, F.col("id") == F.col("node"), "left").select("set_id", F.coalesce("root", "id").alias("root")), "members")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(member, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
