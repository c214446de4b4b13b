"""Write-once commits of per-batch outputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from tandem.streaming import files
from tandem.streaming.files import committed, write_once


def test_a_batch_written_twice_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="once-")
    df = spark.range(10)
    write_once(df, f"{root}/table/b1", f"{root}/attempts")
    write_once(spark.range(99), f"{root}/table/b1", f"{root}/attempts")
    assert committed(spark, f"{root}/table/b1")
    assert sorted(r.id for r in spark.read.parquet(f"{root}/table/b1").collect()) == list(range(10))


def test_a_failed_attempt_does_not_block_the_retry(spark):
    root = tempfile.mkdtemp(prefix="once-")
    os.makedirs(f"{root}/attempts/b1-deadbeef/_temporary")
    write_once(spark.range(3), f"{root}/table/b1", f"{root}/attempts")
    assert spark.read.parquet(f"{root}/table/*").count() == 3


def test_a_half_moved_folder_is_written_anew(spark):
    root = tempfile.mkdtemp(prefix="once-")
    spark.range(25).write.parquet(f"{root}/table/b1")  # what an interrupted copy left behind
    write_once(spark.range(100), f"{root}/table/b1", f"{root}/attempts")
    assert spark.read.parquet(f"{root}/table/b1").count() == 100


@pytest.mark.parametrize("stop_after", [0, 1, 3, 4])
def test_a_follower_reads_each_row_once_after_a_stop(spark, monkeypatch, stop_after):
    """The driver stops after some files have moved; a stream has read these when the batch runs again."""
    root = tempfile.mkdtemp(prefix="once-")

    def follow():
        rows = spark.readStream.schema("id long").parquet(f"{root}/table/*")
        query = rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start(f"{root}/read")
        query.awaitTermination()

    write_once(spark.range(5), f"{root}/table/b0", f"{root}/attempts")
    follow()

    class Stopped(Exception):
        pass

    def move_some(spark, source, target):
        """As the real one, but it stops after some files."""
        fs, path = files._fs_and_path(spark, source)
        names = sorted(f.getPath().getName() for f in fs.listStatus(path) if f.getPath().getName().startswith("part-"))
        for name in names[:stop_after]:
            fs.mkdirs(files._fs_and_path(spark, target)[1])
            assert fs.rename(files._fs_and_path(spark, f"{source}/{name}")[1], files._fs_and_path(spark, f"{target}/{name}")[1])
        raise Stopped

    batch = spark.range(100, 200, numPartitions=4)
    with monkeypatch.context() as patch:
        patch.setattr(files, "_move_files", move_some)
        with pytest.raises(Stopped):
            write_once(batch, f"{root}/table/b1", f"{root}/attempts")
    follow()
    write_once(batch, f"{root}/table/b1", f"{root}/attempts")
    follow()
    assert sorted(r.id for r in spark.read.parquet(f"{root}/read").collect()) == [*range(5), *range(100, 200)]
