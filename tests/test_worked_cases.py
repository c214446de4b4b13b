"""Small histories worked out by hand; all keys, values and times are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from tandem.operators import fkjoin as J
from tandem.operators import history as H
from tandem.operators import lookups as L
from tandem.operators import offsets as O
from tandem.sources.topics import WIRE_SCHEMA

LEFT, RIGHT = "fleet.vehicle-status", "fleet.depot-tariff"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def record(topic, offset, key, value, seconds, partition=0):
    value = value if value is None or isinstance(value, bytes) else value.to_bytes(4, "big", signed=True)
    return (key if key is None else key.encode(), value, topic, partition, offset, at(seconds), 0)


def test_updates_that_are_never_joined(spark):
    rows = [
        # d1: a's first two values are replaced before the tariff comes, its third waits for it; b's only value does too.
        record(LEFT, 0, "a:d1", 1, 10),
        record(LEFT, 1, "a:d1", 1, 20),
        record(LEFT, 2, "b:d1", 5, 21),
        record(LEFT, 3, "a:d1", 2, 30),
        record(RIGHT, 0, "d1", 7, 40.0015),
        record(LEFT, 4, "a:d1", 3, 50),
        # d2 never gets a tariff; its name differs from a tariff's by case.
        record(LEFT, 5, "a:d2", 1, 60),
        record(LEFT, 6, "a:d2", 1, 61),
        record(RIGHT, 1, "D2 ", 7, 70),
        # d3 has its tariff first, so nothing is dropped.
        record(RIGHT, 2, "d3", 7, 80),
        record(LEFT, 7, "c:d3", 1, 90),
    ]
    updates = H.valid_updates(spark.createDataFrame(rows, WIRE_SCHEMA))
    assert sorted(map(tuple, J.never_joined_updates(updates).collect())) == [("d1", 5, 2, 30_001), ("d2", 2, 2, None)]
    left = updates.where("side = 'L'").select("key", "fk")
    near = J.near_miss_fks(left, updates.where("side = 'R'").select("fk"))
    assert list(map(tuple, near.collect())) == [("d2", "D2 ", 1)]


CHECKPOINTS = "group_id string, topic string, partition int, upstream_offset long, downstream_offset long"


def test_lag_at_each_commit(spark):
    """A record that arrives with the commit is waiting; after a reset to an earlier offset, the records from there on wait again."""
    arrived = spark.createDataFrame([("t", 0, 3, at(1)), ("t", 0, 5, at(2)), ("t", 0, 6, at(2)), ("t", 0, 9, at(4.0005))], "topic string, partition int, offset long, arrival_time timestamp")
    log = [(0, 4, 3), (5, 4, 2), (6, 4, 5), (3, 4, 5), (7, 4, 3), (20, 4, 9), (None, 4, 9), (0, 0, 9)]
    commits = [(0, i, "g", "t", 0 if partition == 4 else 1, offset, at(seconds)) for i, (offset, partition, seconds) in enumerate(log)]
    columns = "log_partition int, log_offset long, group_id string, topic string, partition int, committed_offset long, commit_ts timestamp"
    found = {r["log_offset"]: (r["lag"], r["lag_ms"]) for r in O.lag_history(spark.createDataFrame([*commits, commits[0]], columns), arrived).collect()}
    assert found == {0: (3, 2000), 1: (2, 0), 2: (2, 3000), 3: (4, 4000), 4: (0, None), 5: (0, None), 7: (0, None)}


def test_late_records_that_replace_newer_values(spark):
    rows = [
        record(RIGHT, 0, "d1", 7, 1),
        record(RIGHT, 1, "d2", 7, 1),
        record(LEFT, 0, "a:d1", 1, 50),
        record(LEFT, 1, "a:d1", 2, 40),  # late, with another value
        record(LEFT, 2, "b:d1", 3, 60),
        record(LEFT, 3, "b:d1", 3, 55),  # late, with the same value
        record(LEFT, 4, "c:d2", 4, 70),
        record(RIGHT, 2, "d2", 8, 80),
        record(RIGHT, 3, "d2", 9, 75),  # late, for every key of the depot
        record(LEFT, 5, "e:d3", 5, 90),
        record(LEFT, 6, "e:d3", 6, 85),  # late, but never joined
    ]
    found = J.overwritten_by_late(H.valid_updates(spark.createDataFrame(rows, WIRE_SCHEMA), keep=["timestamp"]))
    want = [("a:d1", "d1", 2, 7, 1, 7, "lhs: (a:d1,1), rhs: (d1,7)"), ("c:d2", "d2", 4, 9, 4, 8, "lhs: (c:d2,4), rhs: (d2,8)")]
    assert sorted(map(tuple, found.collect())) == want


def test_state_that_expires(spark):
    """Exactly 24 hours after it was written, a value kept for one day is gone."""
    day = 86_400
    rows = [
        record(RIGHT, 0, "d", 1, 0),
        record(LEFT, 0, "a:d", 1, day - 0.001),
        record(LEFT, 1, "a:d", 1, day),
        record(RIGHT, 1, "d", 2, 3.5 * day),
    ]
    found = J.state_by_lifetime(H.update_history(spark.createDataFrame(rows, WIRE_SCHEMA)), 3)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1, 1, 2), (2, 0, 1, 2, 1), (3, 1, 1, 3, 0)]
    nothing = J.state_by_lifetime(H.update_history(spark.createDataFrame([], WIRE_SCHEMA)), 2)
    assert sorted(map(tuple, nothing.collect())) == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]


def test_answers_from_the_last_full_minute(spark):
    changes = [("k", 1, at(10)), ("k", 4, at(59.999)), ("k", 5, at(60)), ("k", 9, at(70)), ("K", 6, at(61)), ("late", 7, at(62))]
    asked = [(1, "k", 59.5), (2, "k", 60), (3, "k", 70), (4, "k", 70.001), (5, "k", 130), (6, "late", 65), (7, "k ", 130), (8, None, 130), (9, "k", 5), (10, "k", 130)]
    requests = spark.createDataFrame([(i, k, at(t)) for i, k, t in asked], "request_id long, key string, requested_at timestamp")
    found = L.lookup_staleness(requests, spark.createDataFrame(changes, "key string, seq long, arrival_time timestamp"))
    want = {1: (None, 1), 2: (4, 0), 3: (4, 1), 4: (4, 2), 5: (9, 0), 6: (None, 1), 7: (None, 0), 8: (None, 0), 9: (None, 0), 10: (9, 0)}
    assert {r["request_id"]: (r["answered_seq"], r["newer_rows"]) for r in found.collect()} == want


def joined(side, seq, key):
    return (side, 0, seq, seq, key, "d", seq, 1, f"{key} {seq}")
