"""Record, total, offset and lookup queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tandem.operators.reference_sql import reference_sql
from tandem.plans import fleet
from tests.compare import duck_connection

QUERIES = [
    "topic_scan",
    "record_decode",
    "bad_records",
    "bad_record_counts",
    "record_encode_text",
    "record_encode_int",
    "late_records",
    "retry_duplicates",
    "hot_keys_top_k",
    "partition_offsets",
    "topic_resume",
    "running_sum",
    "keyed_total",
    "keyed_total_exact",
    "committed_positions",
    "consumer_lag",
    "commit_regressions",
    "lag_history",
    "translate_offsets",
    "translate_offsets_all_groups",
    "min_offset_per_topic",
    "replay_cost_of_topic_min",
    "checkpoint_regressions",
    "failover_exposure",
    "lookup_one_key",
    "lookup_hit_rate",
    "lookup_misses",
    "lookup_latency_view",
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_keys_within_five_percent(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    got = {r.topic: r.approx_keys for r in fleet.approx_distinct_keys(spark, folder).collect()}
    con = duck_connection(folder)
    exact = dict(con.sql("SELECT topic, count(DISTINCT key) FROM topic_records WHERE key IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for topic, n in exact.items():
        assert abs(got[topic] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_fanout_within_five_percent(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    got = {r.fk: r.approx_left_keys for r in fleet.approx_fanout_per_fk(spark, folder).collect()}
    con = duck_connection(folder)
    exact = dict(
        con.sql(reference_sql("left_table").replace("SELECT key, fk, value, versions FROM left_state",
                                                    "SELECT fk, count(DISTINCT key) FROM left_state GROUP BY fk")).fetchall()
    )
    assert set(got) == set(exact)
    for fk, n in exact.items():
        assert abs(got[fk] - n) <= 0.05 * n
