"""Record-level operators: decoding, quarantine, encoding, sinks and audits."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.codec import foreign_key, int32_to_bytes, result_text, utf8_bytes
from tandem.operators.history import decoded_records, distinct_positions, drop_scan_columns
from tandem.operators.scan import neighbour
from tandem.session import partition_block_rows, shuffle_partitions

SINK_COLUMNS = ["key", "value", "topic"]


def record_decode(records: DataFrame, left_topic: str) -> DataFrame:
    """Every record once, with its key as text, its value as INT and the first decode error."""
    d = decoded_records(drop_scan_columns(distinct_positions(records)), left_topic)
    return d.select(
        "topic", "partition", "offset", F.col("key_text").alias("key"), F.col("int_value").alias("value"), "error"
    )


def bad_records(records: DataFrame, left_topic: str) -> DataFrame:
    """Records that cannot be decoded, with their raw bytes and the reason."""
    d = decoded_records(drop_scan_columns(distinct_positions(records)), left_topic)
    return d.filter(F.col("error").isNotNull()).select("topic", "partition", "offset", "key", "value", "error")


def bad_record_counts(records: DataFrame, left_topic: str) -> DataFrame:
    """Undecodable records per topic and reason."""
    return (
        bad_records(records, left_topic)
        .groupBy("topic", "error")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def encode_text_records(changelog: DataFrame) -> DataFrame:
    """Joined rows as output records: UTF-8 key and UTF-8 result bytes."""
    return changelog.select(
        "trigger_side",
        "trigger_partition",
        "trigger_offset",
        "key",
        utf8_bytes("key").alias("out_key"),
        utf8_bytes("result").alias("out_value"),
    )


def encode_int_records(totals: DataFrame, value: str = "total") -> DataFrame:
    """Per-key integers as output records: UTF-8 key and 4-byte big-endian value."""
    return totals.select("key", utf8_bytes("key").alias("out_key"), int32_to_bytes(value).alias("out_value"))


def sink_records(changelog: DataFrame, topic: str) -> DataFrame:
    """The changelog as wire records (key, value, topic), with seq kept for ordering."""
    return changelog.select(
        utf8_bytes("key").alias("key"), utf8_bytes("result").alias("value"), F.lit(topic).alias("topic"), "seq"
    )


def in_output_order(records: DataFrame, partitions: int) -> DataFrame:
    """Place records by key into output partitions (`out_partition`), each key's in order of `seq`.

    Files follow each other in order; several tasks write a partition, so a hot key has no single writer.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    order = ["out_partition", "key", "seq"]
    return records.withColumn("out_partition", place).repartitionByRange(*order).sortWithinPartitions(*order).drop("seq")


def write_records(
    out: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    encode: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Write wire records to a Kafka topic or a folder, at least once.

    Records with a `seq` stay in that order for each key. In a folder, a key
    belongs to one output partition (`out_partition=<n>`, by its hash), whose
    files follow each other in order; several tasks write them, so a hot key
    has no single writer. For Kafka one task sends all records of a key, for
    tasks that send at the same time would mix them up. `encode` makes wire
    records of rows that are in order already, so that only the rows are moved.
    """
    if fmt == "kafka":
        if "seq" in out.columns:
            out = out.repartition("key").sortWithinPartitions("seq").drop("seq")
        encode(out).write.format("kafka").options(**(options or {})).save()
        return
    if "seq" in out.columns:
        writer = encode(in_output_order(out, shuffle_partitions(out.sparkSession))).write.partitionBy("out_partition")
    else:
        writer = encode(out).write
    writer.mode("errorifexists").format(fmt).options(**(options or {})).save(path)


def write_joined(changelog: DataFrame, topic: str, path: str) -> None:
    """Write every joined row to the output topic's folder, with the wire records of `sink_records`.

    Key and values are put in order first and the result is put together where
    it is written, so its text is not moved.
    """
    result = result_text("key", "left_value", foreign_key("key"), "right_value")

    def encode(rows: DataFrame) -> DataFrame:
        return rows.select(utf8_bytes("key").alias("key"), utf8_bytes(result).alias("value"), F.lit(topic).alias("topic"), "out_partition")

    write_records(changelog.select("key", "left_value", "right_value", "seq"), path, options={"compression": "zstd"}, encode=encode)


def publish_records(table: DataFrame, topic: str) -> DataFrame:
    """Rows (key, value) as seed-topic records: UTF-8 key and 4-byte value."""
    return table.select(F.lit(topic).alias("topic"), utf8_bytes("key").alias("key"), int32_to_bytes("value").alias("value"))


def late_records(arrived: DataFrame) -> DataFrame:
    """Records whose timestamp is older than one written before them in the partition."""
    late = arrived.filter(F.col("timestamp") < F.col("arrival_time"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "arrival_time",
        F.expr("(unix_micros(arrival_time) - unix_micros(timestamp)) div 1000").alias("lateness_ms"),
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Producer retries: records repeating key, value and timestamp of the record just before them."""
    rows = partition_block_rows(records.sparkSession)
    d = distinct_positions(records)
    prev = neighbour(d, ["topic", "partition"], "offset", ["offset", "key", "value", "timestamp"], "_prev", rows, "previous")
    same = (
        F.col("key").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("key") == F.col("_prev.key"))
        & (F.col("value") == F.col("_prev.value"))
        & (F.col("timestamp") == F.col("_prev.timestamp"))
    )
    return prev.filter(same).select("topic", "partition", "offset", F.col("_prev.offset").alias("previous_offset"))


def hot_keys(records: DataFrame, k: int = 10, shards: int = 64) -> DataFrame:
    """The k most frequent key byte strings per topic (ties by key bytes ascending).

    Counts are aggregated map-side. Ranking runs in two rounds: the top k of
    each hash shard of the keys, then the top k among those per topic, so no
    task ranks all keys of a topic.
    """
    d = drop_scan_columns(distinct_positions(records)).filter(F.col("key").isNotNull())
    counts = d.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("key").asc()]
    sharded = counts.withColumn("_shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    local = sharded.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_shard").orderBy(*order)))
    finalists = local.filter(F.col("_r") <= k).drop("_r", "_shard")
    ranked = finalists.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("topic", "rank", "key", "records")


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct key byte strings per topic (HyperLogLog++); 0 where all keys are null."""
    return (
        records.groupBy("topic")
        .agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))
    )


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: first and end offset, distinct records and time range.

    Copies change only the count, so a caller that needs the offsets alone
    moves one row per partition and task.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def resume_records(records: DataFrame, positions: DataFrame, topics: Sequence[str], reset: str = "latest") -> DataFrame:
    """Records a consumer still has to read from its positions (topic, partition, committed_offset).

    A partition without a position is skipped with reset 'latest' and read
    from its start with 'earliest'.
    """
    if reset not in ("latest", "earliest"):
        raise ValueError("reset must be 'latest' or 'earliest'")
    scoped = drop_scan_columns(distinct_positions(records.filter(F.col("topic").isin(list(topics)))))
    pos = positions.select("topic", "partition", "committed_offset")
    how = "inner" if reset == "latest" else "left"
    joined = scoped.join(pos, on=["topic", "partition"], how=how)
    keep = F.col("offset") >= F.col("committed_offset")
    if reset == "earliest":
        keep = F.col("committed_offset").isNull() | keep
    return joined.filter(keep).select("topic", "partition", "offset", "key", "value", "timestamp")


__all__ = [
    "SINK_COLUMNS",
    "approx_distinct_keys",
    "bad_record_counts",
    "bad_records",
    "encode_int_records",
    "encode_text_records",
    "hot_keys",
    "in_output_order",
    "late_records",
    "partition_offsets",
    "publish_records",
    "record_decode",
    "resume_records",
    "retry_duplicates",
    "sink_records",
    "write_joined",
    "write_records",
]
