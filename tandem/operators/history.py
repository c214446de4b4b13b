"""From raw topic records to the ordered history the join consumes.

Arrival order decides every result: a record's arrival time is the largest
producer timestamp among the records of its topic partition up to its offset,
and the history is ordered by (arrival time, right before left, partition,
offset). Producer timestamps run backwards at times, so the running maximum,
not the timestamp, is what orders records across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.config import FLEET, FleetTopics
from tandem.functions.codec import decode_error, foreign_key, int32_from_bytes, utf8_text
from tandem.operators.scan import BLOCK, dense_position, neighbour, running_aggregates, with_block
from tandem.session import block_rows, partition_block_rows

# Position of a side in history order at equal arrival times: right first.
RIGHT_FIRST = {"R": 0, "L": 1}

HISTORY_COLUMNS = ["seq", "side", "partition", "offset", "key", "fk", "value"]


def side_rank() -> Column:
    return F.when(F.col("side") == "R", F.lit(RIGHT_FIRST["R"])).otherwise(F.lit(RIGHT_FIRST["L"]))


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), partitioned by (topic, partition, block).

    Copies of a position sit next to each other once a block is sorted by
    offset, so dropping them takes the same shuffle that later ordered scans
    of the partition reuse. Keeps the block column (see `drop_scan_columns`).
    """
    rows = partition_block_rows(records.sparkSession)
    d = with_block(records, "offset", rows)
    within = Window.partitionBy("topic", "partition", BLOCK).orderBy("offset")
    d = d.withColumn("_copy", F.lag("offset").over(within) == F.col("offset"))
    return d.filter(F.col("_copy").isNull() | ~F.col("_copy")).drop("_copy")


def arrived_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), with its `arrival_time`.

    Copies are dropped inside the same partitioned scan that computes the
    running maximum, so the records shuffle once. Copies do not change a
    block's maximum, so these are taken before the shuffle.
    """
    by, rows = ["topic", "partition"], partition_block_rows(records.sparkSession)
    so_far = Window.partitionBy(*by, BLOCK).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrived = distinct_positions(records).withColumn("arrival_time", F.max("timestamp").over(so_far))
    before = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    ends = with_block(records, "offset", rows).groupBy(*by, BLOCK).agg(F.max("timestamp").alias("_end"))
    carry = ends.select(*by, BLOCK, F.max("_end").over(before).alias("_carry"))
    joined = arrived.join(carry, [*by, BLOCK], "left")
    return joined.withColumn("arrival_time", F.greatest("arrival_time", "_carry")).drop("_carry")


def drop_scan_columns(df: DataFrame) -> DataFrame:
    return df.drop(BLOCK)


def decoded_records(records: DataFrame, left_topic: str = FLEET.left) -> DataFrame:
    """Add key_text, int_value and error (NULL for a good record)."""
    return records.select(
        "*",
        utf8_text("key").alias("key_text"),
        int32_from_bytes("value").alias("int_value"),
        decode_error("key", "value", "topic", left_topic).alias("error"),
    )


def fail_on_bad_records(decoded: DataFrame) -> DataFrame:
    """Stop the job at the first undecodable record, naming its position and reason.

    This is the fail-fast alternative to skipping (and quarantining) bad
    records; use it where a bad record means a broken producer.
    """
    message = F.concat_ws(
        " ", F.lit("undecodable record"), F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"), F.col("error")
    )
    checked = decoded.withColumn("_ok", F.when(F.col("error").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.filter(F.col("_ok")).drop("_ok")


def join_updates(decoded: DataFrame, topics: FleetTopics, keep: Sequence[str] = ()) -> DataFrame:
    """The good records of both sides with their side, key, fk and value, and the columns in `keep`."""
    side = F.when(F.col("topic") == topics.right, F.lit("R")).otherwise(F.lit("L"))
    fk = F.when(F.col("topic") == topics.right, F.col("key_text")).otherwise(foreign_key("key_text"))
    return decoded.filter(F.col("error").isNull()).select(
        side.alias("side"),
        "partition",
        "offset",
        "arrival_time",
        F.col("key_text").alias("key"),
        fk.alias("fk"),
        F.col("int_value").alias("value"),
        *keep,
    )


def valid_updates(records: DataFrame, topics: FleetTopics = FLEET, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Valid left and right records with side, key, fk, value, arrival_time and the columns in `keep`.

    Also `order_key`, a struct that sorts in history order; "latest" per key
    is the max by this struct, which needs no global numbering. Bad records
    are skipped, or with strict=True stop the job.
    """
    scoped = records.filter(F.col("topic").isin(topics.left, topics.right))
    decoded = decoded_records(drop_scan_columns(arrived_records(scoped)), topics.left)
    if strict:
        decoded = fail_on_bad_records(decoded)
    updates = join_updates(decoded, topics, keep)
    return updates.withColumn("order_key", F.struct("arrival_time", side_rank().alias("side_rank"), "partition", "offset"))


def update_history(records: DataFrame, topics: FleetTopics = FLEET, strict: bool = False) -> DataFrame:
    """The merged, ordered history of valid left and right updates.

    seq is a record's 1-based position among valid records in history order.
    Columns: seq, side, partition, offset, key, fk, value, arrival_time.
    """
    return ordered_history(valid_updates(records, topics, strict))


def ordered_history(updates: DataFrame) -> DataFrame:
    """Valid updates numbered in history order; they are stored once, so reading the history again takes no new sort."""
    updates = updates.select("side", "partition", "offset", "key", "value", F.unix_micros("arrival_time").alias("_at"))
    # The fk follows from the key, so it is not sorted and stored with the rows.
    numbered = dense_position(updates, ["_at", side_rank(), "partition", "offset"], "seq")
    fk = F.when(F.col("side") == "R", F.col("key")).otherwise(foreign_key("key"))
    return numbered.withColumn("fk", fk).withColumn("arrival_time", F.timestamp_micros("_at")).select(*HISTORY_COLUMNS, "arrival_time")


def left_versions(history: DataFrame) -> DataFrame:
    """Validity interval [from_seq, to_seq) of every left value; to_seq NULL for the latest."""
    rows = block_rows(history.sparkSession)
    left = history.filter(F.col("side") == "L").select("key", "fk", "value", "seq")
    nxt = neighbour(left, ["key"], "seq", ["seq"], "_next", rows, "next")
    return nxt.select("key", "fk", "value", F.col("seq").alias("from_seq"), F.col("_next.seq").alias("to_seq"))


def right_versions(history: DataFrame) -> DataFrame:
    """Numbered validity intervals of every right value per foreign key."""
    rows = block_rows(history.sparkSession)
    right = history.filter(F.col("side") == "R").select("fk", "value", "seq")
    counted = running_aggregates(right, ["fk"], "seq", {"version": ("sum", F.lit(1).cast("bigint"))}, rows)
    nxt = neighbour(counted, ["fk"], "seq", ["seq"], "_next", rows, "next")
    return nxt.select("fk", "version", "value", F.col("seq").alias("from_seq"), F.col("_next.seq").alias("to_seq"))
