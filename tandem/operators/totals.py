"""Keyed running totals of counter records.

Totals follow 32-bit two's-complement arithmetic that wraps on overflow, as
the producing application's integers do; the exact 64-bit total is offered
beside it. The running total per key is an ordered scan in arrival order,
blocked so that a hot key is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.functions.codec import wrap_int32
from tandem.operators.history import arrived_records, decoded_records, distinct_positions, drop_scan_columns
from tandem.operators.scan import BLOCK, dense_position, running_aggregates
from tandem.session import block_rows


def counter_records(records: DataFrame, topic: str, ordered: bool = True) -> DataFrame:
    """Valid counter records once each: partition, offset, key, value (and arrival_time).

    With ordered=False the arrival time is not derived, for totals whose
    result does not depend on order.
    """
    scoped = records.filter(F.col("topic") == topic)
    base = arrived_records(scoped) if ordered else distinct_positions(scoped)
    d = decoded_records(drop_scan_columns(base), left_topic="")
    cols = ["partition", "offset", F.col("key_text").alias("key"), F.col("int_value").alias("value")]
    if ordered:
        cols.append("arrival_time")
    return d.filter(F.col("error").isNull()).select(*cols)


def running_sum(counters: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """One row per counter record with its key's total so far, in arrival order.

    Order: arrival time, then partition, then offset. `total` wraps as a
    32-bit integer; `exact_total` is the 64-bit sum. `carried` (key,
    exact_total) holds totals of records summed before, by an earlier run.
    """
    rows = block_rows(counters.sparkSession)
    numbered = dense_position(counters, [F.struct("arrival_time", "partition", "offset")], "_pos")
    summed = running_aggregates(
        numbered, ["key"], "_pos", {"exact_total": ("sum", F.col("value").cast("bigint"))}, rows
    ).drop(BLOCK)
    if carried is not None:
        base = carried.select("key", F.col("exact_total").alias("_carried"))
        summed = summed.join(base, on="key", how="left").withColumn(
            "exact_total", F.col("exact_total") + F.coalesce(F.col("_carried"), F.lit(0))
        )
    return summed.select(
        "partition", "offset", "key", "value", wrap_int32("exact_total").alias("total"), "exact_total", "arrival_time"
    )


def keyed_total(counters: DataFrame, exact: bool = False) -> DataFrame:
    """Current total per key and its number of records (aggregated map-side)."""
    agg = counters.groupBy("key").agg(
        F.sum(F.col("value").cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("records")
    )
    total = F.col("_sum") if exact else wrap_int32("_sum")
    return agg.select("key", total.alias("total"), "records")
