"""Invariants of the join on generated updates, including one hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tandem.operators import fkjoin as J
from tandem.operators import history as H
from tandem.sources.generate import generate_updates


@pytest.fixture(scope="module")
def generated(spark):
    records = generate_updates(spark, left_rows=3000, right_rows=300, fks=6, ids=200, hot_share=0.3)
    hist = H.update_history(records).persist()
    yield records, hist
    hist.unpersist()


def test_generator_is_reproducible(spark):
    a = generate_updates(spark, 500, 50, hot_share=0.3).collect()
    b = generate_updates(spark, 500, 50, hot_share=0.3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_hot_key_holds_its_share(generated):
    records, _ = generated
    left = records.filter(F.col("topic") == "fleet.vehicle-status")
    hot = left.filter(F.col("key") == F.lit(b"test-hot:random-1")).count()
    assert 0.25 < hot / left.count() < 0.35


def test_changelog_size_equals_counted_emissions(generated):
    _, hist = generated
    emitted = J.fk_fanout_stats(hist).agg(F.sum("emitted")).first()[0]
    assert J.fk_join_changelog(hist).count() == emitted


def test_latest_changelog_row_per_key_is_the_snapshot(generated):
    records, hist = generated
    latest = J.fk_join_changelog(hist).groupBy("key").agg(F.max_by("result", "seq").alias("result"))
    updates = H.valid_updates(records)
    snapshot = J.result_view(J.fk_join_snapshot(J.left_table(updates), J.right_table(updates)))
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, snapshot.collect()))


def test_matched_and_unmatched_cover_the_left_table(generated):
    records, _ = generated
    updates = H.valid_updates(records)
    left, right = J.left_table(updates), J.right_table(updates)
    keys = J.fk_join_snapshot(left, right).select("key").unionByName(J.unmatched_left(left, right).select("key"))
    assert keys.count() == left.count() == keys.distinct().count()


def test_strict_mode_stops_on_a_bad_record(spark):
    # Made-up records: one left key without a foreign key.
    rows = [(b"a:x", b"\x00\x00\x00\x01", "fleet.vehicle-status", 0, 0), (b"a:", b"\x00\x00\x00\x02", "fleet.vehicle-status", 0, 1)]
    records = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT").withColumn(
        "timestamp", F.current_timestamp()
    ).withColumn("timestampType", F.lit(0))
    assert H.valid_updates(records).count() == 1
    with pytest.raises(Exception, match="undecodable record"):
        H.valid_updates(records, strict=True).count()
