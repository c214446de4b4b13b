"""The fleet queries, each a function of (spark, folder of tables).

`folder` holds one parquet dataset per table: topic_records, committed_offsets,
mirror_checkpoints and lookup_requests. Each function reads what it needs with
the fixed schema and returns a DataFrame. Queries in history order sort and pin
the history, and count long keys, when they are built; the rest runs on an action.
Deployment parameters (topics, groups, clusters, cut times) are keyword
arguments with the fleet's values as defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.config import FLEET, JOIN_GROUP, PRIMARY_CLUSTER, FleetTopics
from tandem.functions.codec import foreign_key
from tandem.operators import fkjoin as J
from tandem.operators import history as H
from tandem.operators import lookups as L
from tandem.operators import offsets as O
from tandem.operators import records as R
from tandem.operators import totals as S
from tandem.sources.tables import read_checkpoints, read_commits, read_lookups
from tandem.sources.topics import read_records
from tandem.sources.topics import topic_scan as topic_scan_records

# Cut time of the as-of snapshot, restart and bootstrap jobs: 2026-03-05 00:00 UTC.
CUT_TIME = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def join_records(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    """Raw records of the join's two input topics."""
    return read_records(spark, table_path(folder, "topic_records"), [topics.left, topics.right])


def history(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return H.update_history(join_records(spark, folder, topics), topics)


def updates(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return H.valid_updates(join_records(spark, folder, topics), topics)


def _left_keys(spark: SparkSession, folder: str, topics: FleetTopics) -> DataFrame:
    """Distinct valid left keys with their fk; needs no ordering or de-duplication."""
    recs = read_records(spark, table_path(folder, "topic_records"), [topics.left])
    decoded = H.decoded_records(recs, topics.left).filter(F.col("error").isNull())
    return decoded.select(F.col("key_text").alias("key"), foreign_key("key_text").alias("fk"))


# ------------------------------------------------------------------ the join


def connect_streams(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return history(spark, folder, topics).select(*H.HISTORY_COLUMNS)


def left_lookup(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.left_lookup(J.join_scan(history(spark, folder, topics)))


def right_fanout(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.right_fanout(history(spark, folder, topics))


def fk_join_changelog(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.fk_join_changelog(history(spark, folder, topics))


def left_table(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.left_table(updates(spark, folder, topics))


def right_table(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.right_table(updates(spark, folder, topics))


def fk_join_snapshot(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    u = updates(spark, folder, topics)
    return J.fk_join_snapshot(J.left_table(u), J.right_table(u))


def result_view(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.result_view(fk_join_snapshot(spark, folder, topics))


def unmatched_left(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    u = updates(spark, folder, topics)
    return J.unmatched_left(J.left_table(u), J.right_table(u))


def unmatched_right(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    u = updates(spark, folder, topics)
    return J.unmatched_right(u, J.right_table(u))


def left_versions(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return H.left_versions(history(spark, folder, topics))


def right_versions(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return H.right_versions(history(spark, folder, topics))


def first_seen(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.first_seen(history(spark, folder, topics)).select("key", "first_seq", "first_partition", "first_offset")


def emissions_per_hour(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.emissions_per_hour(history(spark, folder, topics))


def left_state_growth(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.left_state_growth(history(spark, folder, topics))


def fk_fanout_stats(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.fk_fanout_stats(history(spark, folder, topics))


def never_joined_updates(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.never_joined_updates(updates(spark, folder, topics))


def state_ttl_choice(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, longest: int = 7) -> DataFrame:
    return J.state_by_lifetime(history(spark, folder, topics), longest)


def near_miss_fks(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    rights = H.decoded_records(read_records(spark, table_path(folder, "topic_records"), [topics.right]), topics.left)
    right_keys = rights.filter(F.col("error").isNull()).select(F.col("key_text").alias("fk"))
    return J.near_miss_fks(_left_keys(spark, folder, topics), right_keys)


def multi_fk_ids(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.multi_fk_ids(updates(spark, folder, topics))


def snapshot_as_of(
    spark: SparkSession, folder: str, topics: FleetTopics = FLEET, as_of: dt.datetime = CUT_TIME
) -> DataFrame:
    """The joined table as it stood at `as_of`: only records arriving before it count."""
    u = updates(spark, folder, topics).filter(F.col("arrival_time") < F.lit(as_of))
    return J.fk_join_snapshot(J.left_table(u), J.right_table(u))


def extract_fk(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    """Each distinct readable left key and its fk (NULL when it has none)."""
    recs = read_records(spark, table_path(folder, "topic_records"), [topics.left])
    keys = H.decoded_records(recs, topics.left).select(F.col("key_text").alias("key")).filter(F.col("key").isNotNull())
    return keys.distinct().select("key", foreign_key("key").alias("fk"))


def compose_key(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.compose_keys(_left_keys(spark, folder, topics).distinct())


def approx_fanout_per_fk(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return J.approx_fanout_per_fk(_left_keys(spark, folder, topics))


# ------------------------------------------------------------------ records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, table_path(folder, "topic_records"))


def topic_scan(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    """The three fleet topics' records with the wire schema, each position once."""
    return topic_scan_records(_records(spark, folder), [topics.left, topics.right, topics.counter])


def record_decode(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return R.record_decode(_records(spark, folder), topics.left)


def bad_records(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return R.bad_records(_records(spark, folder), topics.left)


def bad_record_counts(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return R.bad_record_counts(_records(spark, folder), topics.left)


def record_encode_text(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return R.encode_text_records(fk_join_changelog(spark, folder, topics))


def record_encode_int(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return R.encode_int_records(keyed_total(spark, folder, topics))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_records(H.drop_scan_columns(H.arrived_records(_records(spark, folder))))


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return R.retry_duplicates(_records(spark, folder))


def hot_keys_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.hot_keys(_records(spark, folder), k)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_keys(_records(spark, folder))


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return R.partition_offsets(_records(spark, folder))


def topic_resume(
    spark: SparkSession,
    folder: str,
    topics: FleetTopics = FLEET,
    group_id: str = JOIN_GROUP,
    reset: str = "latest",
) -> DataFrame:
    """Records of the join's topics that the group still has to read from its committed positions."""
    positions = O.committed_positions(read_commits(spark, table_path(folder, "committed_offsets")))
    positions = positions.filter(F.col("group_id") == group_id)
    return R.resume_records(_records(spark, folder), positions, [topics.left, topics.right], reset)


# ------------------------------------------------------------------ totals


def counters(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, ordered: bool = True) -> DataFrame:
    recs = read_records(spark, table_path(folder, "topic_records"), [topics.counter])
    return S.counter_records(recs, topics.counter, ordered)


def running_sum(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return S.running_sum(counters(spark, folder, topics)).drop("exact_total", "arrival_time")


def keyed_total(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return S.keyed_total(counters(spark, folder, topics, ordered=False))


def keyed_total_exact(spark: SparkSession, folder: str, topics: FleetTopics = FLEET) -> DataFrame:
    return S.keyed_total(counters(spark, folder, topics, ordered=False), exact=True)


# ------------------------------------------------------------------ offsets


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_commits(spark, table_path(folder, "committed_offsets"))


def _checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return read_checkpoints(spark, table_path(folder, "mirror_checkpoints"))


def committed_positions(spark: SparkSession, folder: str) -> DataFrame:
    return O.committed_positions(_commits(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumer_lag(committed_positions(spark, folder), partition_offsets(spark, folder))


def lag_history(spark: SparkSession, folder: str) -> DataFrame:
    arrived = H.drop_scan_columns(H.arrived_records(_records(spark, folder)))
    timed = _records(spark, folder).select("topic", "partition", F.col("timestamp").alias("arrival_time"))
    return O.lag_history(_commits(spark, folder), arrived.select("topic", "partition", "offset", "arrival_time"), timed)


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return O.commit_regressions(_commits(spark, folder))


def translate_offsets(
    spark: SparkSession, folder: str, source_cluster: str = PRIMARY_CLUSTER, group_id: str = JOIN_GROUP
) -> DataFrame:
    return O.translate_offsets(_checkpoints(spark, folder), source_cluster, group_id)


def translate_offsets_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    return O.translated_offsets(_checkpoints(spark, folder))


def min_offset_per_topic(
    spark: SparkSession, folder: str, source_cluster: str = PRIMARY_CLUSTER, group_id: str = JOIN_GROUP
) -> DataFrame:
    return O.min_offset_per_topic(translate_offsets(spark, folder, source_cluster, group_id))


def replay_cost_of_topic_min(
    spark: SparkSession, folder: str, source_cluster: str = PRIMARY_CLUSTER, group_id: str = JOIN_GROUP
) -> DataFrame:
    return O.replay_cost(translate_offsets(spark, folder, source_cluster, group_id))


def checkpoint_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return O.checkpoint_regressions(_checkpoints(spark, folder))


def failover_exposure(
    spark: SparkSession, folder: str, group_id: str = JOIN_GROUP, source_cluster: str = PRIMARY_CLUSTER
) -> DataFrame:
    return O.failover_exposure(_commits(spark, folder), _checkpoints(spark, folder), group_id, source_cluster)


# ------------------------------------------------------------------ lookups


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_lookups(spark, table_path(folder, "lookup_requests"))


def lookup_one_key(spark: SparkSession, folder: str, key: str = "veh-00000042:dp-0000001") -> DataFrame:
    return L.lookup_one_key(result_view(spark, folder), key)


def lookup_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return L.lookup_hit_rate(_requests(spark, folder), result_view(spark, folder))


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    return L.lookup_misses(_requests(spark, folder), result_view(spark, folder))


def lookup_latency_view(spark: SparkSession, folder: str, topics: FleetTopics = FLEET, period_s: int = 60) -> DataFrame:
    """How stale the published view was for each request. Only the requested keys' joined rows are built."""
    requests = _requests(spark, folder)
    merged = history(spark, folder, topics)
    left = merged.filter(F.col("side") == "L").join(requests.select("key").distinct(), "key", "left_semi")
    changes = J.fk_join_changelog(left.unionByName(merged.filter(F.col("side") == "R")))
    dated = changes.select("key", "seq").join(merged.select("seq", "arrival_time"), "seq")
    return L.lookup_staleness(requests, dated, period_s)
