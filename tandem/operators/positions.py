"""Source positions: where a run stopped reading, and how to continue from there.

A run ends by storing, per topic partition, the last offset it read and the
largest timestamp seen (the running maximum that arrival times continue), and
how many valid join records and counter records it numbered. The next run
reads only records after those offsets, continues arrival times and numbers
from there, so splitting a history into runs changes no result. Both the
resumable batch jobs and the stream sequencer use these helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.operators.history import arrived_records, drop_scan_columns
from tandem.streaming.files import committed, write_once


def unread_records(records: DataFrame, partitions: DataFrame | None) -> DataFrame:
    """Records after each partition's last read offset, once each, with arrival_time.

    partitions: (topic, partition, last_offset, arrival_max), one row per
    topic partition, or None for a first run. Arrival times continue the
    stored running maximum.
    """
    if partitions is None:
        return drop_scan_columns(arrived_records(records))
    pos = partitions.select("topic", "partition", "last_offset", "arrival_max")
    fresh = records.join(pos, on=["topic", "partition"], how="left").filter(
        F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))
    )
    arrived = drop_scan_columns(arrived_records(fresh))
    return arrived.withColumn("arrival_time", F.greatest("arrival_time", "arrival_max")).drop("arrival_max", "last_offset")


def read_positions(spark: SparkSession, folder: str) -> tuple[DataFrame | None, int, int]:
    """Stored positions at `folder`: (partitions, seq_count, pos_count); (None, 0, 0) when absent."""
    if not committed(spark, f"{folder}/counts"):
        return None, 0, 0
    counts = spark.read.parquet(f"{folder}/counts").first()
    return spark.read.parquet(f"{folder}/partitions"), int(counts.seq_count), int(counts.pos_count)


def start_offsets(records: DataFrame, committed: DataFrame, reset: str = "latest") -> DataFrame:
    """The offset at which a consumer group starts, for every topic partition.

    committed: (topic, partition, committed_offset), the group's positions. A
    partition without one starts at its end with reset 'latest', so none of its
    present records is read, and at its first record with 'earliest'. A
    position on a partition without records counts as well. Returns topic,
    partition, start_offset and has_position.
    """
    if reset not in ("latest", "earliest"):
        raise ValueError("reset must be 'latest' or 'earliest'")
    edge = F.max("offset") + 1 if reset == "latest" else F.min("offset")
    edges = records.groupBy("topic", "partition").agg(edge.alias("_edge"))
    joined = edges.join(committed.select("topic", "partition", "committed_offset"), ["topic", "partition"], "full")
    return joined.select(
        "topic",
        "partition",
        F.coalesce("committed_offset", "_edge").alias("start_offset"),
        F.col("committed_offset").isNotNull().alias("has_position"),
    )


def positions_at(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Source positions just before `starts`: arrival times go on from the records that are left out."""
    joined = records.select("topic", "partition", "offset", "timestamp").join(starts, ["topic", "partition"], "right")
    skipped = F.when(F.col("offset") < F.col("start_offset"), F.col("timestamp"))
    return joined.groupBy("topic", "partition", (F.col("start_offset") - 1).alias("last_offset")).agg(F.max(skipped).alias("arrival_max"))


def store_positions(spark: SparkSession, folder: str, partitions: DataFrame, seq_count: int = 0, pos_count: int = 0) -> None:
    """Store (topic, partition, last_offset, arrival_max) and the counts, for a run to go on from."""
    attempts = f"{folder.rstrip('/')}-attempts"
    write_once(partitions.select("topic", "partition", "last_offset", "arrival_max"), f"{folder}/partitions", attempts)
    counts = spark.range(1).select(F.lit(seq_count).cast("long").alias("seq_count"), F.lit(pos_count).cast("long").alias("pos_count"))
    write_once(counts, f"{folder}/counts", attempts)


def write_positions(
    spark: SparkSession,
    folder: str,
    arrived: DataFrame,
    previous: DataFrame | None,
    seq_count: int,
    pos_count: int,
) -> None:
    """Store positions after reading `arrived` on top of `previous` (counts are totals so far)."""
    seen = arrived.groupBy("topic", "partition").agg(
        F.max("offset").alias("last_offset"), F.max("arrival_time").alias("arrival_max")
    )
    if previous is not None:
        kept = previous.select("topic", "partition", "last_offset", "arrival_max").join(
            seen.select("topic", "partition"), on=["topic", "partition"], how="left_anti"
        )
        seen = seen.unionByName(kept)
    store_positions(spark, folder, seen, seq_count, pos_count)
