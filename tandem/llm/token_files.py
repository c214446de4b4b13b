"""Token ids of a corpus as flat binary files, and reading them back.

A corpus is written as shards. Shard n holds the documents of one range of
doc_id, in order:

* `<shard>.bin`: the ids of all its documents as little-endian unsigned 16-bit
  integers (32-bit if the vocabulary needs them), each document followed by
  the end id;
* `<shard>.idx`: 64-bit little-endian integers, the doc_id of each document and
  then the end of each document, counted in ids from the start of the shard.

The table `shards` beside them has a row for each shard with its number of ids
and its base: the ids of all shards before it, a prefix sum. A document's place
in the corpus is its shard's base plus its offset.

Every attempt at a task writes files of its own name, and only the files named
in `shards` belong to the corpus, so lost or repeated tasks do no harm. Paths go
through pyarrow's file systems, so that local, HDFS and object stores work;
local files are memory-mapped when read.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandem.llm.pieces import TextEncoder, byte_characters

SHARD = "shard int, path string, n_docs long, n_tokens long, width int"
_NO_ID = -(1 << 63)  # stands for a missing doc_id in an index file
PLACES = "doc_id long, start long, n_tokens long, ids_crc32 long"


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, typecode: str) -> TextEncoder:
    """The tokenizers library's model behind the cache of known words; one for each Python worker."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(vocabulary).model
    characters = {byte: character for character, byte in byte_characters().items()}

    def encode_word(word: bytes) -> list[int]:
        return [token.id for token in model.tokenize(word.decode("latin-1").translate(characters))]

    return TextEncoder(vocabulary, encode_word, typecode)


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _width(vocabulary: str, end_id: int) -> int:
    spec = json.loads(vocabulary)
    ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens") or []), end_id]
    return 2 if max(ids) < 1 << 16 else 4


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Encode every whole text and write the corpus under `folder`, a new folder that all executors share.

    docs: doc_id and text; other columns are ignored. A null text counts as
    empty: the end id alone. Rows without doc_id come first; repeated ids stay
    beside each other. An empty table gives no shards. Returns the table of
    shards: shard, path, n_docs, n_tokens, width (bytes of an id), base.
    """
    spark = docs.sparkSession
    width = _width(vocabulary, end_id)
    typecode = {2: "H", 4: "I"}[width]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = (batch for batch in batches if len(batch))
        first = next(full, None)
        if first is None:
            return
        encode, end = _encoder(vocabulary, typecode), end_id.to_bytes(width, "little")
        shard, name = int(first["part"].iloc[0]), uuid.uuid4().hex
        doc_ids, ends, at = [], [], 0
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in chain([first], full):
                doc_ids += batch["doc_id"].astype("Int64").fillna(_NO_ID).tolist()
                for text in batch["text"]:
                    ids = encode(text)
                    out.write(ids + end)
                    at += len(ids) // width + 1
                    ends.append(at)
        encode.forget()
        with store.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(np.array([doc_ids, ends], dtype="<i8").tobytes())
        yield pd.DataFrame({"shard": [shard], "path": [f"{folder}/{name}"], "n_docs": [len(ends)], "n_tokens": [at], "width": [width]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    shards = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(write, SHARD)
    shards.write.parquet(f"{folder}/written")
    # One row for each shard, so one task can sum them.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = spark.read.schema(SHARD).parquet(f"{folder}/written").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    based.write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def document_ids(path: str, width: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a shard: its doc_id, its start within the shard and its ids, read as they are needed."""
    from pyarrow import fs

    store, root = _open(path)
    with store.open_input_file(f"{root}.idx") as f:
        doc_ids, ends = np.frombuffer(f.read(), dtype="<i8").reshape(2, -1)
    if isinstance(store, fs.LocalFileSystem):
        ids = np.memmap(f"{root}.bin", dtype=f"<u{width}", mode="r")
        read = lambda start, end: ids[start:end]
    else:
        file = store.open_input_file(f"{root}.bin")
        read = lambda start, end: np.frombuffer(file.read_at((end - start) * width, start * width), dtype=f"<u{width}")
    start = 0
    for doc_id, end in zip(doc_ids.tolist(), ends.tolist()):
        yield None if doc_id == _NO_ID else doc_id, start, read(start, end)
        start = end


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written corpus: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ids_crc32 is the checksum of the document's ids, the end id included, as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                rows = [
                    (doc_id, shard.base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in document_ids(shard.path, shard.width)
                ]
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    shards = spark.read.parquet(f"{folder}/shards")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(parts, "shard").mapInPandas(read, PLACES)
