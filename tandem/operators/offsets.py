"""Consumer positions, mirror checkpoints and failover offsets.

Commit logs and checkpoint logs are append-only: the latest entry of a
(group, topic, partition) is the one with the highest log position, never the
largest offset and never the newest wall-clock time. "Latest" is a max_by
aggregate, computed map-side, so a busy partition costs no single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.operators.scan import cut_long_keys, neighbour, running_aggregates, with_block
from tandem.session import block_rows, partition_block_rows

COMMIT_TUPLE = ["group_id", "topic", "partition"]
CHECKPOINT_TUPLE = ["source_cluster", "group_id", "topic", "partition"]


def committed_positions(commits: DataFrame) -> DataFrame:
    """Current committed position per (group, topic, partition); a tombstone means none."""
    latest = commits.groupBy(*COMMIT_TUPLE).agg(
        F.max_by(F.struct("committed_offset", "commit_ts"), "log_offset").alias("_latest")
    )
    return latest.filter(F.col("_latest.committed_offset").isNotNull()).select(
        *COMMIT_TUPLE, F.col("_latest.committed_offset").alias("committed_offset"), F.col("_latest.commit_ts").alias("commit_ts")
    )


def consumer_lag(positions: DataFrame, partitions: DataFrame) -> DataFrame:
    """How far each position is behind its partition's end offset (NULL when the partition is empty)."""
    ends = partitions.select("topic", "partition", "end_offset")
    joined = positions.join(ends, on=["topic", "partition"], how="left")
    return joined.select(
        *COMMIT_TUPLE, "committed_offset", "end_offset", (F.col("end_offset") - F.col("committed_offset")).alias("lag")
    )


def records_below(points: DataFrame, offset: str, records: DataFrame, out: str) -> DataFrame:
    """Add `out` to `points`: how many records of the point's topic partition lie below its `offset`.

    records: topic, partition and offset, each position once. Points are laid
    into the order of the records, and one ordered scan counts what is before
    each, so no point meets the records of its partition. NULL without an offset.
    """
    marks = points.select("topic", "partition", (F.col(offset) * 2).alias("_order"), F.struct(*points.columns).alias("_point"))
    nothing = F.lit(None).cast(marks.schema["_point"].dataType).alias("_point")
    both = marks.filter(F.col("_order").isNotNull()).unionByName(records.select("topic", "partition", (F.col("offset") * 2 + 1).alias("_order"), nothing))
    counted = running_aggregates(
        with_block(both, "_order", 2 * partition_block_rows(records.sparkSession)),
        ["topic", "partition"],
        "_order",
        {out: ("sum", F.col("_point").isNull().cast("bigint"))},
        block_rows(records.sparkSession),
    )
    without = marks.filter(F.col("_order").isNull()).select("_point.*", F.lit(None).cast("bigint").alias(out))
    return counted.filter(F.col("_point").isNotNull()).select("_point.*", out).unionByName(without)


def lag_history(commits: DataFrame, arrived: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """How far each commit left its group behind, in records and in milliseconds.

    arrived: topic, partition, offset and arrival_time, each position once.
    Waiting at a commit are the records from its offset on that had arrived by
    then. Arrival times never fall along a partition, so these are the records
    from the offset on less those that arrived later, and the first of them
    arrived first. Two scans from the end of the partition, along offsets and
    along time, give all of it. lag_ms is how long that record had waited, NULL
    if none did. counted: rows like those of `arrived` that take less work to
    read, to see how many there are in each stretch of time.
    """
    spark = commits.sparkSession
    by, commit = ["topic", "partition"], ["log_partition", "log_offset"]
    live = commits.filter(F.col("committed_offset").isNotNull()).dropDuplicates(commit)
    none, at, one = F.lit(None).cast("bigint"), F.unix_micros("arrival_time"), F.col("log_offset").isNull().cast("bigint")

    def scanned(mark: Column, place: Column, since: Column, aggs: dict, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The aggregates over all records that lie before each commit's `mark` in the order of `place`."""
        records = arrived.select(*by, place.alias("_order"), since.alias("_at"), F.lit(None).cast("int").alias("log_partition"), none.alias("log_offset"))
        rows = records.unionByName(live.select(*by, mark.alias("_order"), none.alias("_at"), *commit))
        found = running_aggregates(cut(rows), by, "_order", aggs, block_rows(spark))
        return found.filter(F.col("log_offset").isNotNull()).select(*commit, *aggs)

    by_offset = lambda rows: with_block(rows, "_order", 2 * partition_block_rows(spark))
    sizes = (arrived if counted is None else counted).select(*by, (at * -2).alias("_order"))
    by_time = lambda rows: cut_long_keys(rows, by, "_order", block_rows(spark), sizes)
    from_offset = scanned(F.col("committed_offset") * -2, F.col("offset") * -2 - 1, -at, {"_from": ("sum", one), "_since": ("max", "_at")}, by_offset)
    later = scanned(F.unix_micros("commit_ts") * -2 - 1, at * -2, none, {"_later": ("sum", one)}, by_time)
    lag = F.greatest(F.col("_from") - F.col("_later"), F.lit(0))
    waited = F.expr("(unix_micros(commit_ts) + _since) div 1000")
    return live.join(from_offset, commit).join(later, commit).select(
        *commit, "group_id", *by, "commit_ts", lag.alias("lag"), F.when(lag > 0, waited).alias("lag_ms")
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that moved a group backwards, compared with the previous non-tombstone commit."""
    rows = block_rows(commits.sparkSession)
    live = commits.dropDuplicates(["log_partition", "log_offset"]).filter(F.col("committed_offset").isNotNull())
    prev = neighbour(live, COMMIT_TUPLE, "log_offset", ["committed_offset"], "_prev", rows, "previous")
    return prev.filter(F.col("committed_offset") < F.col("_prev.committed_offset")).select(
        *COMMIT_TUPLE, "log_offset", F.col("_prev.committed_offset").alias("previous_offset"), "committed_offset"
    )


def translated_offsets(checkpoints: DataFrame) -> DataFrame:
    """Resume offset on the mirror per (cluster, group, topic, partition): the latest checkpoint wins."""
    latest = checkpoints.groupBy(*CHECKPOINT_TUPLE).agg(F.max_by("downstream_offset", "ckpt_offset").alias("resume_offset"))
    return latest.select(*CHECKPOINT_TUPLE, "resume_offset")


def translate_offsets(checkpoints: DataFrame, source_cluster: str, group_id: str) -> DataFrame:
    """One group's positions on the failed cluster, translated to the mirror, per topic partition."""
    scoped = checkpoints.filter((F.col("source_cluster") == source_cluster) & (F.col("group_id") == group_id))
    return translated_offsets(scoped).select("topic", "partition", "resume_offset")


def with_topic_minimum(translated: DataFrame) -> DataFrame:
    """Add topic_min_offset, the smallest resume offset among the topic's partitions."""
    minima = translated.groupBy("topic").agg(F.min("resume_offset").alias("topic_min_offset"))
    return translated.join(minima, on="topic", how="inner")


def min_offset_per_topic(translated: DataFrame) -> DataFrame:
    return translated.groupBy("topic").agg(F.min("resume_offset").alias("min_offset"))


def replay_cost(translated: DataFrame) -> DataFrame:
    """Records each partition replays if every partition restarts from its topic's minimum."""
    return with_topic_minimum(translated).select(
        "topic",
        "partition",
        "resume_offset",
        "topic_min_offset",
        (F.col("resume_offset") - F.col("topic_min_offset")).alias("replayed"),
    )


def checkpoint_regressions(checkpoints: DataFrame) -> DataFrame:
    """Checkpoints whose downstream offset is lower than that of the previous checkpoint."""
    rows = block_rows(checkpoints.sparkSession)
    distinct = checkpoints.dropDuplicates(["source_cluster", "ckpt_partition", "ckpt_offset"])
    prev = neighbour(distinct, CHECKPOINT_TUPLE, "ckpt_offset", ["downstream_offset"], "_prev", rows, "previous")
    return prev.filter(F.col("downstream_offset") < F.col("_prev.downstream_offset")).select(
        *CHECKPOINT_TUPLE,
        "ckpt_offset",
        F.col("_prev.downstream_offset").alias("previous_downstream_offset"),
        "downstream_offset",
    )


def failover_exposure(commits: DataFrame, checkpoints: DataFrame, group_id: str, source_cluster: str) -> DataFrame:
    """Per partition, records the group would read again after failover:
    its committed position minus the upstream offset of its latest checkpoint."""
    positions = committed_positions(commits.filter(F.col("group_id") == group_id)).select(
        "topic", "partition", "committed_offset"
    )
    scoped = checkpoints.filter((F.col("source_cluster") == source_cluster) & (F.col("group_id") == group_id))
    latest = scoped.groupBy("topic", "partition").agg(F.max_by("upstream_offset", "ckpt_offset").alias("checkpointed_offset"))
    prefix = f"{source_cluster}."
    upstream = latest.filter(F.col("topic").startswith(prefix)).select(
        F.expr(f"substring(topic, {len(prefix) + 1})").alias("topic"), "partition", "checkpointed_offset"
    )
    joined = positions.join(upstream, on=["topic", "partition"], how="inner")
    return joined.select(
        "topic",
        "partition",
        "committed_offset",
        "checkpointed_offset",
        (F.col("committed_offset") - F.col("checkpointed_offset")).alias("reread"),
    )


__all__ = [
    "checkpoint_regressions",
    "commit_regressions",
    "committed_positions",
    "consumer_lag",
    "failover_exposure",
    "lag_history",
    "min_offset_per_topic",
    "records_below",
    "replay_cost",
    "starting_offsets",
    "translate_offsets",
    "translated_offsets",
    "with_topic_minimum",
]


def starting_offsets(translated: DataFrame) -> dict[str, dict[str, int]]:
    """Translated offsets as Kafka's per-partition `startingOffsets` map.

    The map has one entry per topic partition, so it is as small
    as the topics' list of partitions. Serialise it with json.dumps for the `startingOffsets` option of the mirror's reader.
    """
    rows = translated.select("topic", "partition", "resume_offset").collect()
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        offsets.setdefault(r.topic, {})[str(r.partition)] = int(r.resume_offset)
    return offsets
