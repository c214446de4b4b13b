"""Keyed update records generated by Spark, for load and skew tests of the jobs.

Left record i has key `test-<i mod ids>:random-<k>` and value i; right record
i has key `random-<k>` and value i; k is drawn from 1..fks by integer hashing
of i and the seed, so every run and every engine can reproduce the rows. With
hot_share > 0 that share of left records carries one hot key instead. Records
are spread over `partitions` partitions per topic, with dense offsets and
timestamps rising one millisecond per record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.config import FLEET, FleetTopics
from tandem.functions.codec import int32_to_bytes, utf8_bytes

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _draw(seed: int, choices: int):
    """A reproducible integer in [0, choices) per row id."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(choices))


def _records(ids: DataFrame, topic: str, key, partitions: int, start_ms: int) -> DataFrame:
    return ids.select(
        utf8_bytes(key).alias("key"),
        int32_to_bytes(F.col("id").cast("int")).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.col("id"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("id") / partitions).cast("bigint").alias("offset"),
        F.timestamp_millis(F.lit(start_ms) + F.col("id")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def generate_updates(
    spark: SparkSession,
    left_rows: int,
    right_rows: int,
    fks: int = 6,
    ids: int | None = None,
    seed: int = 42,
    hot_share: float = 0.0,
    partitions: int = 8,
    topics: FleetTopics = FLEET,
) -> DataFrame:
    """Wire records of both join topics: `left_rows` left and `right_rows` right updates."""
    ids = ids or max(left_rows, 1)
    start_ms = int(START.timestamp() * 1000)
    fk = F.concat(F.lit("random-"), (_draw(seed, fks) + 1).cast("string"))
    left_key = F.concat(F.lit("test-"), F.pmod(F.col("id"), F.lit(ids)).cast("string"), F.lit(":"), fk)
    if hot_share > 0:
        hot = F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(1_000_000)) < int(hot_share * 1_000_000)
        left_key = F.when(hot, F.lit("test-hot:random-1")).otherwise(left_key)
    left = _records(spark.range(left_rows), topics.left, left_key, partitions, start_ms)
    right = _records(spark.range(right_rows), topics.right, fk, partitions, start_ms)
    return left.unionByName(right)
