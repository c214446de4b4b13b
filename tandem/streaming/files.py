"""File-system checks through Hadoop's FileSystem, so they work on any shared store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when `write_once` has completed `folder`."""
    return exists(spark, f"{folder.rstrip('/')}/_COMMITTED")


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders right below `root` that `write_once` has completed."""
    fs, pattern = _fs_and_path(spark, f"{root.rstrip('/')}/*/_COMMITTED")
    return [str(found.getPath().getParent()) for found in fs.globStatus(pattern) or []]


def write_once(df: DataFrame, folder: str, attempts: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` to `folder` exactly once, even when a micro-batch runs again.

    An attempt writes to a fresh folder under `attempts`, outside every path
    that readers list, and is then chosen by an empty file beside it. Only now
    its files move to `folder`, one by one and under the same names, followed
    by the marker `_COMMITTED`. After a stop at any point, a chosen attempt is
    moved to its end and nothing is written anew, so a stream that follows the
    folder meets each file once. What lies in `folder` without a chosen attempt
    is set aside.
    """
    spark = df.sparkSession
    if committed(spark, folder):
        return
    name = "-".join(folder.rstrip("/").split("/")[-3:])
    attempts = attempts.rstrip("/")
    fs, target = _fs_and_path(spark, folder)
    path = lambda text: _fs_and_path(spark, text)[1]
    chosen = fs.globStatus(path(f"{attempts}/{name}.*.chosen")) or []
    if len(chosen):
        attempt = f"{attempts}/{chosen[0].getPath().getName().removesuffix('.chosen')}"
    else:
        attempt = f"{attempts}/{name}.{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(attempt)
        if fs.exists(target) and not fs.rename(target, path(f"{attempt}-unfinished")):
            raise OSError(f"could not set the unfinished {folder} aside")
        fs.create(path(f"{attempt}.chosen")).close()
    _move_files(spark, attempt, folder)
    fs.create(path(f"{folder.rstrip('/')}/_COMMITTED")).close()


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files below `source` to the same places below `target`, but for those that are there already."""
    fs, root = _fs_and_path(spark, source)
    base = fs.getFileStatus(root).getPath().toString()
    found, files = fs.listFiles(root, True), []
    while found.hasNext():
        files.append(found.next().getPath())
    for file in sorted(files, key=lambda f: f.toString()):
        if file.getName().startswith(("_", ".")):
            continue
        place = _fs_and_path(spark, f"{target.rstrip('/')}{file.toString()[len(base):]}")[1]
        if not fs.exists(place):
            fs.mkdirs(place.getParent())
            if not fs.rename(file, place):
                raise OSError(f"could not move {file.toString()} to {place.toString()}")


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Give the folder `source` the new name `target`; False if there is no such folder."""
    fs, old = _fs_and_path(spark, source)
    new = _fs_and_path(spark, target)[1]
    if not fs.exists(old):
        return False
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")
    return True


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/b{batch_id:012d}"


def keep_setting(wanted: DataFrame, folder: str, attempts: str) -> None:
    """Store a small table that must stay the same for as long as a stream's state lives; refuse another one."""
    write_once(wanted, folder, attempts)
    stored = wanted.sparkSession.read.schema(wanted.schema).parquet(folder)
    if not stored.exceptAll(wanted).isEmpty() or not wanted.exceptAll(stored).isEmpty():
        raise ValueError(f"{folder} holds other settings than those given; start with a new checkpoint to change them")
