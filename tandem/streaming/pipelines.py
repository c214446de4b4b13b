"""Structured Streaming pipelines: the join, running totals and offset translation.

The join runs as two chained queries:
  1. the sequencer (foreachBatch, see tandem.streaming.sequencer) orders raw
     records into the join history and the counter history;
  2. a stateful query reads a history as a file stream and joins each
     micro-batch to the state that earlier ones left (see tandem.streaming.joining).

Every query has its own checkpoint, so a restart resumes with its state and
source positions. Running totals, first arrivals and the view that lookups read
keep their keys in bucketed tables (see tandem.streaming.keyed_table). Totals and
translated offsets are written as one folder of changed rows per micro-batch;
`latest_rows` reads the current table back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tandem.config import FLEET, FleetTopics
from tandem.functions.codec import wrap_int32
from tandem.operators.offsets import CHECKPOINT_TUPLE
from tandem.streaming.files import batch_folder, keep_setting, write_once
from tandem.streaming.joining import DEFAULT_PARTITIONS, DEFAULT_SALTS, FkJoin, JoinState, salted_history
from tandem.streaming.processors import (
    CHANGELOG_SCHEMA,
    FIRST_SEEN_SCHEMA,
    RUNNING_SUM_SCHEMA,
)
from tandem.streaming.running import FirstArrivals, LatestResults, RunningTotals, result_table
from tandem.streaming.sequencer import COUNTER_SCHEMA, HISTORY_SCHEMA, Sequencer

AVAILABLE_NOW = {"availableNow": True}


def _file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/*")


# ------------------------------------------------------------------ stage 1


def start_sequencer(
    records: DataFrame,
    root: str,
    checkpoint: str,
    topics: FleetTopics = FLEET,
    buckets: int = 8,
    trigger: dict | None = None,
    joins: bool = True,
) -> StreamingQuery:
    """Start ordering a stream of wire records into root/history and root/counters, and with `joins` into the join's input."""
    return (
        records.writeStream.foreachBatch(Sequencer(root, topics, buckets, joins))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


# ------------------------------------------------------------------ the join


def salt_hints(fanout_stats: DataFrame, keys_per_salt: int = 100_000) -> DataFrame:
    """Per-fk salt counts from fk_fanout_stats: one salt per `keys_per_salt` left keys.

    Only fks that need more than one salt are listed; the table has one row
    per such fk. Salt counts must stay fixed for the life of a checkpoint.
    """
    n = F.ceil(F.col("left_keys") / F.lit(keys_per_salt)).cast("int")
    return fanout_stats.select("fk", n.alias("salts")).filter(F.col("salts") > 1)


def initial_join_state(left_table: DataFrame, right_table: DataFrame, salts: int | DataFrame = DEFAULT_SALTS) -> DataFrame:
    """Join state built in batch (left_table, right_table) as the join takes it to start with."""
    left = left_table.select("fk", "key", "value", F.lit("L").alias("side"))
    right = right_table.select("fk", F.lit(None).cast("string").alias("key"), "value", F.lit("R").alias("side"))
    return salted_history(left.unionByName(right), salts).select("fk", "salt", "side", "key", "value")


def start_fk_join(
    spark: SparkSession,
    history: str,
    out: str,
    checkpoint: str,
    salts: int | DataFrame = DEFAULT_SALTS,
    files_per_batch: int | None = None,
    initial_state: DataFrame | None = None,
    trigger: dict | None = None,
    lookups: bool = True,
    partitions: int = DEFAULT_PARTITIONS,
) -> StreamingQuery:
    """Start the join over a history folder, adding its joined rows to the folder `out` (see `joined_rows`).

    Over a full history (root/history) it emits lookups and fan-outs; over
    the sequencer's compacted input (root/join_input) pass lookups=False, as
    the sequencer has emitted the lookups (root/lookups).

    partitions: in how many parts the state is stored. They and the salts are
    stored beside the checkpoint; a restart with others is refused, because it
    would look for keys in the wrong place.
    """
    checkpoint = checkpoint.rstrip("/")
    fixed = spark.createDataFrame([(None, salts)], "fk string, salts int") if isinstance(salts, int) else salts.select("fk", F.col("salts").cast("int"))
    keep_setting(fixed, f"{checkpoint}-salts", f"{checkpoint}-attempts")
    if not isinstance(salts, int):
        salts = spark.read.schema("fk string, salts int").parquet(f"{checkpoint}-salts")
    state = JoinState(checkpoint, partitions)
    state.start(spark, initial_state)
    return _start_sink(_file_stream(spark, history, HISTORY_SCHEMA, files_per_batch), FkJoin(out, state, salts, lookups), checkpoint, trigger)


def read_join_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The join's stored state as a table: (side, fk, key, value)."""
    state = JoinState(checkpoint)
    left = state.left.read(spark).select(F.lit("L").alias("side"), "fk", "key", "value")
    return left.unionByName(state.right.read(spark).select(F.lit("R").alias("side"), "fk", F.lit(None).cast("string").alias("key"), "value"))


def join_state_size(spark: SparkSession, checkpoint: str) -> DataFrame:
    """How many left keys the join holds per fk and salt, and the bytes of their stored keys and values.

    Read from the stored state. One row per fk: fk, left_keys, and salts, an
    entry (salt, left_keys, bytes) for each salt that holds any of them. Bytes
    are those of the texts and integers; the store's own format may take less or more.
    """
    size = F.octet_length("fk") + F.octet_length("key") + 8  # salt and value take 4 bytes each
    held = JoinState(checkpoint).left.read(spark)
    per_salt = held.groupBy("fk", "salt").agg(F.count("*").alias("left_keys"), F.sum(size).cast("long").alias("bytes"))
    entry = F.struct("salt", "left_keys", "bytes")
    return per_salt.groupBy("fk").agg(F.sum("left_keys").alias("left_keys"), F.sort_array(F.collect_list(entry)).alias("salts"))


def run_seconds(first: StreamingQuery, last: StreamingQuery) -> float:
    """Seconds from the start of one finished query to the last commit of another, by their own progress reports."""
    began = dt.datetime.fromisoformat(first.recentProgress[0]["timestamp"])
    report = last.recentProgress[-1]
    ended = dt.datetime.fromisoformat(report["timestamp"]) + dt.timedelta(milliseconds=report["durationMs"]["triggerExecution"])
    return (ended - began).total_seconds()


# ------------------------------------------------------------------ totals and first arrivals


def _start_sink(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_running_sum(
    spark: SparkSession,
    counters: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the keyed running total: one output row per counter record (see `running_sums`)."""
    return _start_sink(_file_stream(spark, counters, COUNTER_SCHEMA, files_per_batch), RunningTotals(out), checkpoint, trigger)


def running_sums(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(RUNNING_SUM_SCHEMA).parquet(f"{out.rstrip('/')}/*")


def start_first_seen(
    spark: SparkSession,
    history: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start reporting each left key on its first arrival (see `first_arrivals`)."""
    rows = _file_stream(spark, history, HISTORY_SCHEMA, files_per_batch).filter(F.col("side") == "L")
    return _start_sink(rows, FirstArrivals(out), checkpoint, trigger)


def first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FIRST_SEEN_SCHEMA).parquet(f"{out.rstrip('/')}/*")


class ChangedRows:
    """foreachBatch sink writing each micro-batch's changed rows to table/b<batch id>.

    Each batch's folder is written once (see `write_once`), so a batch that
    runs again after a failure changes nothing; readers take the latest row
    per key (see `latest_rows`).
    """

    def __init__(self, table: str, attempts: str | None = None):
        self.table = table.rstrip("/")
        self.attempts = attempts or f"{self.table}-attempts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(self.table, batch_id)
        write_once(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), folder, self.attempts)


def latest_rows(spark: SparkSession, table: str, keys: list[str], order: str) -> DataFrame:
    """Current table kept by a `ChangedRows` sink: per key, the row with the highest `order`."""
    rows = spark.read.parquet(f"{table.rstrip('/')}/*")
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _start_update_stream(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(ChangedRows(table))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_keyed_totals(
    spark: SparkSession,
    counters: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-key totals current with a streaming aggregation; emits changed keys per micro-batch."""
    rows = _file_stream(spark, counters, COUNTER_SCHEMA, files_per_batch)
    totals = rows.groupBy("key").agg(
        F.sum(F.col("value").cast("bigint")).alias("exact_total"), F.count(F.lit(1)).alias("records")
    )
    return _start_update_stream(totals, table, checkpoint, trigger)


def keyed_totals_table(spark: SparkSession, table: str) -> DataFrame:
    latest = latest_rows(spark, table, ["key"], "batch_id")
    return latest.select("key", wrap_int32("exact_total").alias("total"), "records")


def joined_rows(spark: SparkSession, joined: str, lookups: str | None = None) -> DataFrame:
    """Everything the streaming join emitted: the rows in the stateful join's output folder
    and, when the sequencer emitted the lookups, its lookups folder."""
    rows = spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{joined.rstrip('/')}/rows/*")
    if lookups is not None:
        rows = rows.unionByName(spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{lookups.rstrip('/')}/*"))
    return rows


def start_result_view(
    spark: SparkSession,
    joined: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    lookups: str | None = None,
) -> StreamingQuery:
    """Keep the latest result per key current, chained after the join's output folders."""
    rows = _file_stream(spark, f"{joined.rstrip('/')}/rows", CHANGELOG_SCHEMA, files_per_batch)
    if lookups is not None:
        rows = rows.unionByName(_file_stream(spark, lookups, CHANGELOG_SCHEMA, files_per_batch))
    return _start_sink(rows, LatestResults(table), checkpoint, trigger)


def result_view_table(spark: SparkSession, table: str) -> DataFrame:
    return result_table(table).read(spark).select("key", "result")


def start_translate_offsets(
    checkpoints: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep every group's translated mirror offsets current as checkpoints arrive in any order."""
    latest = checkpoints.groupBy(*CHECKPOINT_TUPLE).agg(
        F.max_by("downstream_offset", "ckpt_offset").alias("resume_offset"), F.max("ckpt_offset").alias("ckpt_offset")
    )
    return _start_update_stream(latest, table, checkpoint, trigger)


def translated_offsets_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, CHECKPOINT_TUPLE, "ckpt_offset").select(*CHECKPOINT_TUPLE, "resume_offset")
