"""End-to-end batch jobs: read, compute once, write every output, return the main one.

Each job writes its outputs under one fresh folder of the shared checkpoint
root (spark.checkpoint.dir), or under `out` when given. The join's changelog
is stored once and every other output (topic records, the latest-result view)
is derived from the stored table, so the join runs once per job and a lost
executor re-reads stored files instead of recomputing the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.config import FLEET, JOIN_GROUP, PRIMARY_CLUSTER, TOTALS_GROUP, FleetTopics
from tandem.functions.codec import int32_to_bytes, result_text, utf8_bytes
from tandem.operators import failover as X
from tandem.operators import fkjoin as J
from tandem.operators import history as H
from tandem.operators import lookups as L
from tandem.operators import offsets as O
from tandem.operators import positions as P
from tandem.operators import records as R
from tandem.operators import totals as S
from tandem.plans import fleet
from tandem.session import run_folder
from tandem.sources.tables import read_checkpoints, read_commits, read_lookups
from tandem.sources.topics import WIRE_SCHEMA, read_records
from tandem.streaming.files import write_once


# History positions per page when rows are given the day of their position.
DAY_PAGE = 1 << 16


def _folder(spark: SparkSession, name: str, out: str | None) -> str:
    return out.rstrip("/") if out else run_folder(spark, name)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as parquet at `path` (which must not exist) and read it back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def view_from_changelog(changelog: DataFrame, *by: str) -> DataFrame:
    """Latest result per key, or per key and `by`: that of the changelog row with the highest seq.

    Only numbers are compared and kept for each key, so rows are aggregated
    where they are, without a sort; the result is put together at the end.
    """
    at_last = lambda value: F.max_by(value, "seq").alias(value)
    latest = changelog.groupBy(*by, "key", "fk").agg(at_last("left_value"), at_last("right_value"), F.max("seq").alias("last_seq"))
    return latest.select(*by, "key", result_text("key", "left_value", "fk", "right_value").alias("result"), "last_seq")


# ------------------------------------------------------------------ the join


def _join_seeds(spark: SparkSession, state: str) -> DataFrame:
    """A stored join state as history rows that join with later records but emit nothing.

    Right values enter at seq -1 and left values at seq 0, before every new
    record (whose seq is at least 1); rows they trigger are dropped.
    """
    left = spark.read.parquet(f"{state}/left").select(
        F.lit(0).cast("bigint").alias("seq"), F.lit("L").alias("side"), "key", "fk", "value"
    )
    right = spark.read.parquet(f"{state}/right").select(
        F.lit(-1).cast("bigint").alias("seq"), F.lit("R").alias("side"), F.col("fk").alias("key"), "fk", "value"
    )
    seeds = left.unionByName(right)
    return seeds.select(
        "seq", "side", F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"), "key", "fk", "value"
    )


def fk_join_job(
    spark: SparkSession,
    folder: str,
    topics: FleetTopics = FLEET,
    out: str | None = None,
    resume_from: str | None = None,
    before: dt.datetime | None = None,
) -> DataFrame:
    """The foreign-key join over the recorded topics, with all of its outputs.

    Writes under the job folder: `quarantine` (undecodable records with the
    reason), `changelog` (every joined row), `records` (the output topic's
    wire records, key and result as UTF-8), `view` (the latest result per
    key, the table lookups read) and `state` (left and right tables and the
    source positions). Returns the changelog.

    resume_from names an earlier run's folder: only records after its
    positions are read, its state joins with them, and its view is carried
    forward, so a run stopped at any point continues without losing or
    repeating a row. before limits a run to records arriving before it.
    """
    base = _folder(spark, "fk-join", out)
    recs = read_records(spark, fleet.table_path(folder, "topic_records"), [topics.left, topics.right])
    parts, seq_count, _ = P.read_positions(spark, f"{resume_from}/state/positions") if resume_from else (None, 0, 0)
    arrived = P.unread_records(recs, parts)
    if before is not None:
        arrived = arrived.filter(F.col("arrival_time") < F.lit(before))
    arrived = arrived.persist()
    decoded = H.decoded_records(arrived, topics.left)
    store(decoded.filter(F.col("error").isNotNull()).select("topic", "partition", "offset", "key", "value", "error"), f"{base}/quarantine")

    new = H.ordered_history(H.join_updates(decoded, topics)).withColumn("seq", F.col("seq") + F.lit(seq_count))
    hist = new.select(*H.HISTORY_COLUMNS)
    if resume_from:
        hist = hist.unionByName(_join_seeds(spark, f"{resume_from}/state"))
    changelog = store(J.fk_join_changelog(hist).filter(F.col("seq") > 0), f"{base}/changelog")

    R.write_joined(changelog, topics.output, f"{base}/records")
    view = view_from_changelog(changelog)
    if resume_from:
        previous = spark.read.parquet(f"{resume_from}/view")
        view = previous.unionByName(view).groupBy("key").agg(
            F.max_by("result", "last_seq").alias("result"), F.max("last_seq").alias("last_seq")
        )
    store(view, f"{base}/view")

    store(J.left_table(hist, order="seq").select("key", "fk", "value"), f"{base}/state/left")
    store(J.right_table(hist, order="seq").select("fk", "value"), f"{base}/state/right")
    P.write_positions(spark, f"{base}/state/positions", arrived, parts, seq_count + new.count(), 0)
    arrived.unpersist()
    return changelog


def late_overwrite_job(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, out: str | None = None) -> DataFrame:
    """Correct joined results in which a late record replaced a newer value.

    Writes `corrections` (current and newest values, and the right result) and
    `records` (the output topic's wire records, key and corrected result as
    UTF-8); returns the corrections.
    """
    base = _folder(spark, "late-overwrite", out)
    updates = H.valid_updates(fleet.join_records(spark, folder, topics), topics, keep=["timestamp"])
    corrections = store(J.overwritten_by_late(updates), f"{base}/corrections")
    wire = corrections.select(utf8_bytes("key").alias("key"), utf8_bytes("corrected").alias("value"), F.lit(topics.output).alias("topic"))
    R.write_records(wire, f"{base}/records")
    return corrections


def bad_records(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, out: str | None = None) -> DataFrame:
    """Write the records that cannot be decoded to a table of their own; return that table."""
    base = _folder(spark, "bad-records", out)
    return store(fleet.bad_records(spark, folder, topics), f"{base}/quarantine")


def topic_sink(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, out: str | None = None) -> DataFrame:
    """Write the join's output records to the output topic's folder; return what it holds."""
    base = _folder(spark, "topic-sink", out)
    changelog = fleet.fk_join_changelog(spark, folder, topics)
    R.write_joined(changelog, topics.output, f"{base}/records")
    return spark.read.schema(WIRE_SCHEMA).parquet(f"{base}/records").select(*R.SINK_COLUMNS)


def publish_table(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, out: str | None = None) -> DataFrame:
    """Bulk-load the join's left state into the seed topic's folder; return what it holds."""
    base = _folder(spark, "publish", out)
    seed = R.publish_records(fleet.left_table(spark, folder, topics), topics.seed)
    R.write_records(seed, f"{base}/records")
    return spark.read.parquet(f"{base}/records").select("topic", "key", "value")


# ------------------------------------------------------------------ totals


def running_sum_job(
    spark: SparkSession,
    folder: str,
    topics: FleetTopics = FLEET,
    out: str | None = None,
    resume_from: str | None = None,
    before: dt.datetime | None = None,
) -> DataFrame:
    """Keyed running totals of the counter topic, written as output records.

    Writes `skipped` (undecodable counter records, counted per reason),
    `totals` (one row per record), `records` (key as UTF-8, total as 4
    bytes big-endian) and `state` (exact total per key and the source
    positions). Returns the per-record totals. resume_from continues an
    earlier run from its totals and positions; before limits a run to
    records arriving before it.
    """
    base = _folder(spark, "running-sum", out)
    recs = read_records(spark, fleet.table_path(folder, "topic_records"), [topics.counter])
    parts, _, pos_count = P.read_positions(spark, f"{resume_from}/state/positions") if resume_from else (None, 0, 0)
    arrived = P.unread_records(recs, parts)
    if before is not None:
        arrived = arrived.filter(F.col("arrival_time") < F.lit(before))
    arrived = arrived.persist()
    decoded = H.decoded_records(arrived, topics.left)
    store(
        decoded.filter(F.col("error").isNotNull()).groupBy("topic", "error").agg(F.count(F.lit(1)).alias("records")),
        f"{base}/skipped",
    )
    counters = decoded.filter(F.col("error").isNull()).select(
        "partition", "offset", F.col("key_text").alias("key"), F.col("int_value").alias("value"), "arrival_time"
    )
    carried = spark.read.parquet(f"{resume_from}/state/totals") if resume_from else None
    totals = store(S.running_sum(counters, carried), f"{base}/totals")
    out_records = totals.select(
        F.encode("key", "UTF-8").alias("key"),
        int32_to_bytes("total").alias("value"),
        F.lit(topics.counter + ".totals").alias("topic"),
    )
    out_records.write.mode("errorifexists").parquet(f"{base}/records")

    latest = totals.groupBy("key").agg(F.max_by("exact_total", F.struct("arrival_time", "partition", "offset")).alias("exact_total"))
    if carried is not None:
        latest = latest.unionByName(carried.join(latest.select("key"), on="key", how="left_anti"))
    store(latest, f"{base}/state/totals")
    P.write_positions(spark, f"{base}/state/positions", arrived, parts, 0, pos_count + totals.count())
    arrived.unpersist()
    return totals.select("partition", "offset", "key", "value", "total")


# ------------------------------------------------------------------ failover


def failover_offsets_job(
    spark: SparkSession,
    folder: str,
    source_cluster: str = PRIMARY_CLUSTER,
    group_id: str = JOIN_GROUP,
    out: str | None = None,
) -> DataFrame:
    """Where the group resumes on the mirror: per partition, and per topic.

    Writes `partitions` (topic, partition, resume_offset) and `topics`
    (topic, min_offset); returns the partitions with their topic minimum.
    Resume from the per-partition offsets: the per-topic minimum replays
    records on every other partition (see replay_cost_of_topic_min).
    """
    base = _folder(spark, "failover", out)
    checkpoints = read_checkpoints(spark, fleet.table_path(folder, "mirror_checkpoints"))
    translated = store(O.translate_offsets(checkpoints, source_cluster, group_id), f"{base}/partitions")
    store(O.min_offset_per_topic(translated), f"{base}/topics")
    return O.with_topic_minimum(translated).select("topic", "partition", "resume_offset", "topic_min_offset")


def failover_loss_job(spark: SparkSession, folder: str, source_cluster: str = PRIMARY_CLUSTER, out: str | None = None) -> DataFrame:
    """What each consumer group would lose by resuming on the mirror, per partition.

    Writes `positions` (each group's latest checkpoint) and `lost` (the
    records to send again, with their raw bytes); returns the counts.
    """
    base = _folder(spark, "failover-loss", out)
    checkpoints = read_checkpoints(spark, fleet.table_path(folder, "mirror_checkpoints"))
    latest = store(X.latest_checkpoints(checkpoints, source_cluster), f"{base}/positions")
    unread = X.unread_records(read_records(spark, fleet.table_path(folder, "topic_records")), latest, source_cluster)
    readable = X.readable_records(read_records(spark, fleet.table_path(folder, "mirror_records")), latest)
    lost = store(X.lost_records(unread, readable), f"{base}/lost")
    return X.failover_loss(latest, unread, readable, lost)


def failover_exact_job(spark: SparkSession, folder: str, source_cluster: str = PRIMARY_CLUSTER, out: str | None = None) -> DataFrame:
    """Where every consumer group can resume on the mirror without skipping a record, found from the records themselves.

    Writes `offsets`, the resume offset per group and partition; returns them
    with what going on at the latest checkpoints would repeat or skip.
    """
    base = _folder(spark, "failover-exact", out)
    positions = O.committed_positions(read_commits(spark, fleet.table_path(folder, "committed_offsets")))
    records = read_records(spark, fleet.table_path(folder, "topic_records"))
    mirror = read_records(spark, fleet.table_path(folder, "mirror_records"))
    exact = store(X.exact_offsets(positions, records, mirror, source_cluster), f"{base}/offsets")
    latest = X.latest_checkpoints(read_checkpoints(spark, fleet.table_path(folder, "mirror_checkpoints")), source_cluster)
    return X.compare_with_checkpoints(exact, latest, mirror, source_cluster)


def failover_totals_job(
    spark: SparkSession,
    folder: str,
    topics: FleetTopics = FLEET,
    source_cluster: str = PRIMARY_CLUSTER,
    group_id: str = TOTALS_GROUP,
    out: str | None = None,
) -> DataFrame:
    """Continue the running totals on the mirror, and show how far they are off for each key.

    Writes `carried` (exact totals up to the group's checkpoints) and `totals`
    (the carried totals with the mirror's records added); returns each key's
    right total beside the continued one. Records read twice or lost cause the
    drift.
    """
    base = _folder(spark, "failover-totals", out)
    mirrored = f"{source_cluster}.{topics.counter}"
    checkpoints = read_checkpoints(spark, fleet.table_path(folder, "mirror_checkpoints"))
    latest = X.latest_checkpoints(checkpoints, source_cluster).filter((F.col("group_id") == group_id) & (F.col("topic") == mirrored))
    counters = fleet.counters(spark, folder, topics, ordered=False)
    carried = store(X.totals_before(counters, latest), f"{base}/carried")
    again = S.counter_records(read_records(spark, fleet.table_path(folder, "mirror_records"), [mirrored]), mirrored, ordered=False)
    continued = store(X.continued_totals(carried, again, latest), f"{base}/totals")
    return X.total_drift(S.keyed_total(counters, exact=True), continued)


# ------------------------------------------------------------------ lookups


def key_lookup_job(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, out: str | None = None) -> DataFrame:
    """Answer client lookups from the stored latest-result view.

    The view is built from the join's changelog and stored; requests are
    answered from the stored table, the last committed state of the view.
    """
    base = _folder(spark, "key-lookup", out)
    view = store(view_from_changelog(fleet.fk_join_changelog(spark, folder, topics)), f"{base}/view")
    requests = read_lookups(spark, fleet.table_path(folder, "lookup_requests"))
    return L.answer_lookups(requests, view)


def utc_day(ts: str):
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(unix_micros(`{ts}`) DIV 86400000000 AS INT))")


def merge_view(table: str, changes: DataFrame, version: int) -> DataFrame:
    """Upsert one batch of changelog rows into the stored view at `table`.

    The view is kept as numbered versions (`<table>/v<N>`); version N is
    version N-1 merged with the batch: per key, the row with the highest seq
    wins. A version that is already complete is left as it is, so a day can be
    run again. Returns version N.
    """
    spark = changes.sparkSession
    batch = changes.groupBy("key").agg(F.max_by("result", "seq").alias("result"), F.max("seq").alias("last_seq"))
    if version > 1:
        current = spark.read.parquet(f"{table}/v{version - 1:05d}")
        both = current.unionByName(batch)
        merged = both.groupBy("key").agg(
            F.max_by("result", "last_seq").alias("result"), F.max("last_seq").alias("last_seq")
        )
    else:
        merged = batch
    write_once(merged, f"{table}/v{version:05d}", f"{table}/_attempts")
    return spark.read.parquet(f"{table}/v{version:05d}")


def dated_changes(changelog: DataFrame, history: DataFrame) -> DataFrame:
    """The latest result of each key on each UTC day: day, key, result and last_seq.

    A day is a stretch of the history. Its bounds are looked up by pages of
    positions, a table with about one row per DAY_PAGE records.
    """
    page = F.expr(f"seq div {DAY_PAGE}").alias("_page")
    days = history.groupBy(page, utc_day("arrival_time").alias("day")).agg(F.min("seq").alias("_from"), F.max("seq").alias("_to"))
    dated = changelog.withColumn("_page", page).join(F.broadcast(days), "_page").filter(F.col("seq").between(F.col("_from"), F.col("_to")))
    return view_from_changelog(dated, "day")


def result_view_merge(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, out: str | None = None) -> DataFrame:
    """Keep the latest-result view as a stored table, upserting each day's changes by key.

    Changes are the changelog rows, split by the UTC day of the trigger
    record's arrival time and merged day by day in order. Of a day's rows only
    each key's last one can change the view, so only these are stored. The day
    list is one row per calendar day of the history.
    """
    base = _folder(spark, "view-merge", out)
    hist = fleet.history(spark, folder, topics)
    dated = store(dated_changes(J.fk_join_changelog(hist), hist), f"{base}/dated").withColumnRenamed("last_seq", "seq")
    days: list[dt.date] = sorted(r.day for r in dated.select("day").distinct().collect())
    view = None
    for n, day in enumerate(days, start=1):
        view = merge_view(f"{base}/view", dated.filter(F.col("day") == F.lit(day)), n)
    if view is None:
        return spark.createDataFrame([], "key STRING, result STRING, last_seq BIGINT")
    return view.select("key", "result", "last_seq")
