"""Plan checks: batch queries stay JVM-side and never compare all pairs.

Every batch query's physical plan is free of Python evaluation, nested-loop
joins and cartesian products, and scans of topic_records push the topic filter
down to the files.
"""

from __future__ import annotations

import os

import pytest

from tandem.plans import fleet

BATCH_QUERIES = [
    "connect_streams",
    "extract_fk",
    "left_lookup",
    "right_fanout",
    "fk_join_changelog",
    "fk_join_snapshot",
    "unmatched_left",
    "unmatched_right",
    "left_table",
    "right_table",
    "left_versions",
    "right_versions",
    "result_view",
    "first_seen",
    "compose_key",
    "multi_fk_ids",
    "fk_fanout_stats",
    "approx_fanout_per_fk",
    "snapshot_as_of",
    "emissions_per_hour",
    "left_state_growth",
    "topic_scan",
    "record_decode",
    "bad_records",
    "bad_record_counts",
    "late_records",
    "retry_duplicates",
    "hot_keys_top_k",
    "approx_distinct_keys",
    "partition_offsets",
    "topic_resume",
    "running_sum",
    "keyed_total",
    "keyed_total_exact",
    "committed_positions",
    "consumer_lag",
    "commit_regressions",
    "translate_offsets",
    "translate_offsets_all_groups",
    "min_offset_per_topic",
    "replay_cost_of_topic_min",
    "checkpoint_regressions",
    "failover_exposure",
    "lookup_one_key",
    "lookup_hit_rate",
    "lookup_misses",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "NestedLoopJoin", "CartesianProduct"]

# Queries that read only some topics push that choice into the scan. (Queries
# numbered in history order read the pinned history instead of the files.)
TOPIC_SCOPED = {
    "left_table",
    "fk_join_snapshot",
    "multi_fk_ids",
    "snapshot_as_of",
    "keyed_total",
    "extract_fk",
    "compose_key",
}


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_is_jvm_side_without_pairwise_joins(spark, data_dir, name):
    df = getattr(fleet, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"
    if name in TOPIC_SCOPED:
        assert "EqualTo(topic," in plan or "In(topic," in plan, f"{name} scan reads every topic"
