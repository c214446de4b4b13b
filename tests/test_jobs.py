"""End-to-end jobs: their returned rows against reference SQL, and their written outputs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tandem.config import FLEET
from tandem.functions.codec import int32_from_bytes
from tandem.operators.records import approx_distinct_keys, write_records
from tandem.operators.reference_sql import reference_sql
from tandem.plans import fleet, jobs
from tandem.sources.topics import WIRE_SCHEMA
from tests.compare import assert_same_rows, duck_connection

JOBS = [
    "fk_join_job",
    "topic_sink",
    "publish_table",
    "running_sum_job",
    "failover_offsets_job",
    "failover_loss_job",
    "failover_exact_job",
    "failover_totals_job",
    "late_overwrite_job",
    "key_lookup_job",
    "result_view_merge",
]


def test_fk_join_job_writes_every_output(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="job-outputs-") + "/out"
    changelog = jobs.fk_join_job(spark, folder, out=out)
    con = duck_connection(folder)
    assert_same_rows(spark.read.parquet(f"{out}/view").select("key", "result"), con, reference_sql("result_view"))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.filter(F.col("error").isNull()).count() == 0
    assert quarantine.count() > 0
    records = spark.read.parquet(f"{out}/records")
    assert records.count() == changelog.count()


def test_fk_join_job_keeps_nothing_beside_its_outputs(spark):
    folder = tempfile.mkdtemp(prefix="job-input-")
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    record = lambda topic, key, value, offset: (key.encode(), value.to_bytes(4, "big"), topic, 0, offset, at, 0)
    rows = [record(FLEET.right, "d1", 7, 0), record(FLEET.left, "v1:d1", 1, 0), record(FLEET.left, "v1:d1", 2, 1)]
    spark.createDataFrame(rows, WIRE_SCHEMA).write.parquet(f"{folder}/topic_records.parquet")
    jobs.fk_join_job(spark, folder, out=f"{folder}/out")
    assert sorted(os.listdir(f"{folder}/out")) == ["changelog", "quarantine", "records", "state", "view"]
    sent = spark.read.parquet(f"{folder}/out/records").collect()
    assert sorted((bytes(r.key), bytes(r.value), r.topic) for r in sent) == [
        (b"v1:d1", b"lhs: (v1:d1,1), rhs: (d1,7)", FLEET.output),
        (b"v1:d1", b"lhs: (v1:d1,2), rhs: (d1,7)", FLEET.output),
    ]


JOINED = "key STRING, fk STRING, left_value INT, right_value INT, result STRING, seq BIGINT"


def test_the_latest_results_are_found_without_a_sort(spark):
    rows = spark.createDataFrame([("k:a", "a", 1, 9, "lhs: (k:a,1), rhs: (a,9)", 2), ("k:a", "a", 3, 8, "lhs: (k:a,3), rhs: (a,8)", 1)], JOINED)
    view = jobs.view_from_changelog(rows)
    assert [tuple(r) for r in view.collect()] == [("k:a", "lhs: (k:a,1), rhs: (a,9)", 2)]
    assert "Sort" not in view._jdf.queryExecution().executedPlan().toString()


def test_each_day_keeps_the_last_result_of_a_key(spark, monkeypatch):
    """Days begin inside a page of positions and at its edge."""
    monkeypatch.setattr(jobs, "DAY_PAGE", 2)
    days = [1, 1, 2, 2, 2, 3]
    history = spark.createDataFrame([(n, dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc)) for n, d in enumerate(days, 1)], "seq BIGINT, arrival_time TIMESTAMP")
    changelog = spark.createDataFrame([("k:a", "a", n, 0, None, n) for n in range(1, 7)], JOINED)
    found = jobs.dated_changes(changelog, history).collect()
    assert sorted((r.day.day, r.key, r.result, r.last_seq) for r in found) == [
        (d, "k:a", f"lhs: (k:a,{n}), rhs: (a,0)", n) for d, n in ((1, 2), (2, 5), (3, 6))
    ]


def test_merging_a_day_twice_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = tempfile.mkdtemp(prefix="view-") + "/view"
    changes = fleet.fk_join_changelog(spark, folder)
    first = jobs.merge_view(table, changes, 1)
    again = jobs.merge_view(table, changes, 2)
    assert sorted(first.collect()) == sorted(again.collect())


def test_merging_a_day_again_at_its_own_version(spark):
    table = tempfile.mkdtemp(prefix="view-") + "/view"
    changes = spark.createDataFrame([("k", "old", 1), ("k", "new", 2)], "key STRING, result STRING, seq BIGINT")
    for _ in range(2):
        assert [tuple(r) for r in jobs.merge_view(table, changes, 1).collect()] == [("k", "new", 2)]


def test_sink_keeps_each_key_in_order_within_one_partition(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/records"
    rows = spark.range(4000).selectExpr("CAST(IF(id % 3 = 0, id % 50, 7) AS STRING) AS k", "id AS seq")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        write_records(rows.selectExpr("CAST(k AS BINARY) AS key", "CAST(CAST(seq AS STRING) AS BINARY) AS value", "'t' AS topic", "seq"), path)
    finally:
        spark.conf.unset(coalesce)
    places, seen = {}, {}
    for folder in sorted(os.listdir(path)):
        for file in sorted(f for f in glob.glob(f"{path}/{folder}/part-*")):
            for key, value in zip(*pq.ParquetFile(file).read(["key", "value"]).to_pydict().values()):
                places.setdefault(key, set()).add(folder)
                seen.setdefault(key, []).append(int(value))
    assert sum(map(len, seen.values())) == 4000
    assert all(len(p) == 1 for p in places.values())
    assert all(s == sorted(s) for s in seen.values())


def test_topics_with_null_keys_only_are_counted(spark):
    records = spark.createDataFrame([("a", bytearray(b"x")), ("b", None)], "topic STRING, key BINARY")
    assert {tuple(r) for r in approx_distinct_keys(records).collect()} == {("a", 1.0), ("b", 0.0)}


def test_bad_records_are_stored(spark, data_dir):
    out = tempfile.mkdtemp(prefix="bad-") + "/out"
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(jobs.bad_records(spark, folder, out=out), duck_connection(folder), reference_sql("bad_records"))
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_published_seed_reads_back_as_left_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="seed-") + "/out"
    seed = jobs.publish_table(spark, folder, out=out)
    decoded = seed.select(F.col("key").cast("string").alias("key"), int32_from_bytes("value").alias("value"))
    expected = fleet.left_table(spark, folder).select("key", "value")
    assert sorted(decoded.collect()) == sorted(expected.collect())


CUT = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_fk_join_job_resumes_without_loss_or_repeat(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    runs = tempfile.mkdtemp(prefix="job-resume-")
    first = jobs.fk_join_job(spark, folder, out=f"{runs}/first", before=CUT)
    second = jobs.fk_join_job(spark, folder, out=f"{runs}/second", resume_from=f"{runs}/first")
    assert first.count() > 0 and second.count() > 0
    con = duck_connection(folder)
    assert_same_rows(first.unionByName(second), con, reference_sql("fk_join_changelog"))
    view = spark.read.parquet(f"{runs}/second/view").select("key", "result")
    assert_same_rows(view, con, reference_sql("result_view"))
    nothing_new = jobs.fk_join_job(spark, folder, out=f"{runs}/third", resume_from=f"{runs}/second")
    assert nothing_new.count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_running_sum_job_resumes_with_totals_intact(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    runs = tempfile.mkdtemp(prefix="sum-resume-")
    first = jobs.running_sum_job(spark, folder, out=f"{runs}/first", before=CUT)
    second = jobs.running_sum_job(spark, folder, out=f"{runs}/second", resume_from=f"{runs}/first")
    assert first.count() > 0 and second.count() > 0
    assert_same_rows(first.unionByName(second), duck_connection(folder), reference_sql("running_sum"))
