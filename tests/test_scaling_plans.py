"""Steps whose memory or data moved must not grow with one key or with repeated rows, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tandem.operators import fkjoin as J
from tandem.operators import records as R
from tandem.operators.history import arrived_records
from tandem.operators.offsets import consumer_lag


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()


def _history(spark):
    """Depot `d` has 40 right records and three left keys, one of them updated between any two right records."""
    rights = spark.range(40).select((F.col("id") * 10 + 1).alias("seq"), F.lit("R").alias("side"), F.lit("d").alias("key"), F.col("id").cast("int").alias("value"))
    hot = spark.range(40).select((F.col("id") * 10 + 5).alias("seq"), F.lit("L").alias("side"), F.lit("a:d").alias("key"), F.col("id").cast("int").alias("value"))
    rare = spark.createDataFrame([(0, "L", "b:d", 7), (168, "L", "c:d", 8)], "seq long, side string, key string, value int")
    rows = rights.unionByName(hot).unionByName(rare)
    return rows.select("seq", "side", F.lit(0).alias("partition"), F.col("seq").alias("offset"), "key", F.lit("d").alias("fk"), "value")


def test_left_versions_meet_right_records_by_the_page(spark):
    joined = J.fk_join_changelog(_history(spark))
    pairs = {(r.seq, r.key, r.left_value, r.right_value) for r in joined.collect()}
    want = {(i * 10 + 5, "a:d", i, i) for i in range(40)} | {(i * 10 + 1, "a:d", i - 1, i) for i in range(1, 40)}
    want |= {(i * 10 + 1, "b:d", 7, i) for i in range(40)} | {(168, "c:d", 8, 16)} | {(i * 10 + 1, "c:d", 8, i) for i in range(17, 40)}
    assert pairs == want and joined.count() == len(want)
    assert "page" in _plan(joined)


def _moves(df) -> int:
    """How often rows are placed by hash."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _small_history(spark):
    rows = [(1, "R", "d", 5), (2, "L", "a:d", 1), (3, "L", "a:d", 2), (4, "R", "d", 6), (5, "L", "b:d", 3), (6, "R", "d", 7)]
    found = spark.createDataFrame(rows, "seq long, side string, key string, value int")
    at = F.timestamp_seconds(F.col("seq")).alias("arrival_time")
    return found.select("seq", "side", F.lit(0).alias("partition"), F.col("seq").alias("offset"), "key", F.lit("d").alias("fk"), "value", at)


def test_records_of_an_ordinary_fk_are_joined_where_they_are(spark):
    joined = J.fk_join_changelog(_small_history(spark))
    pairs = sorted((r.seq, r.key, r.left_value, r.right_value) for r in joined.collect())
    assert pairs == [(2, "a:d", 1, 5), (3, "a:d", 2, 5), (4, "a:d", 2, 6), (5, "b:d", 3, 6), (6, "a:d", 2, 7), (6, "b:d", 3, 7)]
    assert _moves(joined) <= 2  # all records by fk, and the right ones to be listed


def test_emissions_are_counted_with_one_move(spark):
    hours = J.emissions_per_hour(_small_history(spark))
    assert sorted((r.trigger_side, r.records, r.emitted) for r in hours.collect()) == [("L", 3, 3), ("R", 2, 3)]
    assert _moves(hours) <= 2  # the records by fk, and the counts by hour


def test_arrival_times_take_one_move_of_the_records(spark):
    at = lambda s: dt.datetime(2026, 3, 2, 0, 0, s)
    rows = [(b"k", b"v", "t", 0, o, at(s), 0) for o, s in ((1, 5), (2, 3), (2, 3), (70, 4), (200, 9), (201, 1))]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    arrived = arrived_records(records)
    assert sorted((r.offset, r.arrival_time.second) for r in arrived.collect()) == [(1, 5), (2, 5), (70, 5), (200, 9), (201, 9)]
    assert _plan(arrived).count("lag(") <= 2  # copies are looked for once, in each of the two plans


def test_lag_moves_no_records(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [(b"k", b"v", "t", 0, o, at, 0) for o in (3, 4, 4, 9)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    offsets = R.partition_offsets(records)
    assert offsets.select("start_offset", "end_offset", "records").collect() == [(3, 10, 3)]
    lag = consumer_lag(spark.createDataFrame([("g", "t", 0, 4)], "group_id string, topic string, partition int, committed_offset long"), offsets)
    assert lag.first()["lag"] == 6
    assert "Window" not in _plan(lag) and "distinct" not in _plan(lag)


def test_each_fk_has_one_sketch(spark):
    keys = spark.range(300).select(F.concat("id", F.lit(":f"), F.col("id") % 3).alias("key"), F.concat(F.lit("f"), F.col("id") % 3).alias("fk"))
    found = J.approx_fanout_per_fk(keys.unionByName(keys))
    assert all(abs(r.approx_left_keys - 100) <= 5 for r in found.collect()) and found.count() == 3
    assert "RepartitionByExpression" in _plan(found)


def test_updates_of_one_fk_are_spread(spark):
    at = lambda s: dt.datetime(2026, 3, 2, 0, 0, s)
    rows = [("L", "a:d", "d", at(s), 1, 0, s) for s in range(5)] + [("R", "d", "d", at(9), 0, 0, 0), ("L", "x:e", "e", at(1), 1, 0, 7)]
    updates = spark.createDataFrame(rows, "side string, key string, fk string, arrival_time timestamp, side_rank int, partition int, offset long")
    updates = updates.withColumn("order_key", F.struct("arrival_time", "side_rank", "partition", "offset"))
    found = J.never_joined_updates(updates)
    assert sorted(found.collect()) == [("d", 5, 4, 9000), ("e", 1, 1, None)]
    assert "_salt" in _plan(found)
