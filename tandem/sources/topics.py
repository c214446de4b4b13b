"""Topic records: read with the fixed wire schema, from Kafka or from folders.

A folder holds records with the Kafka source schema, so every job runs the same
on a broker's topics and on a landed copy of them. The schema is always given,
never inferred.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
WIRE_COLUMNS = [f.name for f in WIRE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]


def read_records(
    spark: SparkSession,
    path: str | None = None,
    topics: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Raw records, repeats included, restricted to `topics` when given.

    fmt 'kafka' reads the broker named in options (bootstrap servers etc.);
    any other format reads files at `path` with the wire schema. The topic
    filter reaches the file scan as a pushed filter.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load().select(*WIRE_COLUMNS)
    df = spark.read.schema(WIRE_SCHEMA).format(fmt).options(**(options or {})).load(path)
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def read_record_stream(
    spark: SparkSession,
    path: str | None = None,
    topics: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The same records as an unbounded stream."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {}))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load().select(*WIRE_COLUMNS)
    df = spark.readStream.schema(WIRE_SCHEMA).format(fmt).options(**(options or {})).load(path)
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): rows repeating a position are copies."""
    return records.dropDuplicates(POSITION)


def topic_scan(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """The wire records of `topics`, each record once, columns unchanged."""
    return distinct_records(records.filter(F.col("topic").isin(list(topics)))).select(*WIRE_COLUMNS)


def read_mirror_stream(
    spark: SparkSession,
    starting: dict[str, dict[str, int]],
    options: dict[str, str],
) -> DataFrame:
    """Consume the mirrored topics on the standby cluster from translated offsets.

    `starting` comes from tandem.operators.offsets.starting_offsets; options
    name the standby cluster (kafka.bootstrap.servers and so on). Kafka's
    reader expects every partition of the subscribed topics in the map: add
    -1 (latest, as the join's consumer group starts) for partitions that
    have no checkpoint.
    """
    return (
        spark.readStream.format("kafka")
        .options(**options)
        .option("subscribe", ",".join(sorted(starting)))
        .option("startingOffsets", json.dumps(starting))
        .load()
        .select(*WIRE_COLUMNS)
    )
