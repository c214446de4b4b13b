"""Readers for the offset logs and the lookup requests, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("leader_epoch", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
    ]
)

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("source_cluster", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("upstream_offset", T.LongType()),
        T.StructField("downstream_offset", T.LongType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("ckpt_partition", T.IntegerType()),
        T.StructField("ckpt_offset", T.LongType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("key", T.StringType()),
    ]
)


def read_commits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The consumer-group commit log (one row per commit, copies possible)."""
    return spark.read.schema(COMMIT_SCHEMA).format(fmt).load(path)


def read_checkpoints(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Decoded offset-translation checkpoints emitted by the mirror."""
    return spark.read.schema(CHECKPOINT_SCHEMA).format(fmt).load(path)


def read_checkpoint_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return spark.readStream.schema(CHECKPOINT_SCHEMA).format(fmt).options(**options).load(path)


def read_lookups(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Client lookup requests for the latest joined result of a key."""
    return spark.read.schema(LOOKUP_SCHEMA).format(fmt).load(path)
