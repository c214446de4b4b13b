"""Ordered scans that stay parallel under skew.

A running total, a running maximum or "the previous row" per key is a window
ordered within the key. Spark runs each key in one task, so a key holding a
third of the rows would put a third of the data in one task. These helpers
first count the rows of each key. Keys of ordinary size get a plain window. A
longer one is cut into blocks of consecutive order values; the window runs per
block, and a carry from the key's earlier blocks is added, computed over a table
with one row per block of a long key. That table has at most
`2 * rows / block_rows` rows, however many keys there are.

Rows that already have a block column (see `with_block`) keep their blocks.

The order column must be unique within a key and integral (a position such as
an offset or a history sequence number), and key columns must not be NULL.

`dense_position` numbers rows 1..n in a global order with a range-partitioned
sort and a table of partition sizes, so it never gathers the data in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandem.session import require_checkpoint_dir, run_folder, shuffle_partitions

BLOCK = "_block"
# Beyond this number of long keys, their table is joined like any other instead of being sent to every task.
_MOST_SENT = 200_000

_COMBINE = {
    "sum": lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    "max": lambda local, carry: F.greatest(local, carry),
}
_COMBINE["whole"] = _COMBINE["sum"]
_AGG = {"sum": F.sum, "max": F.max, "whole": F.sum}


def with_block(df: DataFrame, order: str, block_rows: int) -> DataFrame:
    """Add the block column (`order div block_rows`) unless it is already there."""
    if BLOCK in df.columns:
        return df
    return df.withColumn(BLOCK, F.expr(f"`{order}` div {int(block_rows)}"))


def cut_long_keys(df: DataFrame, by: Sequence[str], order: str, block_rows: int, counted: DataFrame | None = None) -> DataFrame:
    """Add the block column for keys with more than `block_rows` rows; it is NULL for all others.

    A key's blocks are equally wide and hold `block_rows` rows on average. If
    no key is that long, `df` is returned as it is. Counts the rows at once, or
    those of `counted`, which has the same keys and order values and takes less
    work to read.
    """
    if BLOCK in df.columns:
        return df
    require_checkpoint_dir(df.sparkSession)
    sizes = (df if counted is None else counted).groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_from"), F.max(order).alias("_to"))
    width = F.ceil((F.col("_to") - F.col("_from") + 1) * F.lit(float(block_rows)) / F.col("_n")).alias("_width")
    long = sizes.filter(F.col("_n") > block_rows).select(*by, "_from", width).checkpoint()
    n = long.count()
    if not n:
        return df
    tagged = df.join(F.broadcast(long) if n <= _MOST_SENT else long, on=list(by), how="left")
    return tagged.withColumn(BLOCK, F.expr(f"(`{order}` - _from) div _width")).drop("_from", "_width")


def running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    aggs: Mapping[str, tuple[str, object]],
    block_rows: int,
) -> DataFrame:
    """Inclusive running aggregates per `by` in `order` order.

    aggs maps an output column to (kind, input column or expression), kind
    being 'sum', 'max', or 'whole' for the sum over all of the key's rows. 'max'
    over a struct whose first field is the order column gives "the latest such
    row so far".
    """
    by = list(by)
    d = cut_long_keys(df, by, order, block_rows)
    blocks = [BLOCK] if BLOCK in d.columns else []
    inside = Window.partitionBy(*by, *blocks)
    so_far = inside.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An input column is used as it is, so that it is not moved twice.
    source = {out: expr if isinstance(expr, str) else f"_in_{out}" for out, (_, expr) in aggs.items()}
    for out, (_, expr) in aggs.items():
        if not isinstance(expr, str):
            d = d.withColumn(f"_in_{out}", expr)
    for out, (kind, _) in aggs.items():
        d = d.withColumn(f"_loc_{out}", _AGG[kind](source[out]).over(inside if kind == "whole" else so_far))
    if blocks:
        each = [_AGG[kind](source[out]).alias(f"_blk_{out}") for out, (kind, _) in aggs.items()]
        before = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        others = lambda out: F.sum(f"_blk_{out}").over(Window.partitionBy(*by)) - F.col(f"_blk_{out}")
        carry = d.filter(F.col(BLOCK).isNotNull()).groupBy(*by, BLOCK).agg(*each)
        carry = carry.select(
            *by,
            BLOCK,
            *[
                (others(out) if kind == "whole" else _AGG[kind](f"_blk_{out}").over(before)).alias(f"_carry_{out}")
                for out, (kind, _) in aggs.items()
            ],
        )
        d = d.join(carry, on=[*by, BLOCK], how="left")
    for out, (kind, _) in aggs.items():
        local = F.col(f"_loc_{out}")
        d = d.withColumn(out, _COMBINE[kind](local, F.col(f"_carry_{out}")) if blocks else local)
    return d.drop(*[f"{part}{out}" for out in aggs for part in ("_in_", "_loc_", "_carry_")])


def neighbour(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    cols: Sequence[str],
    out: str,
    block_rows: int,
    direction: str = "next",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add `out`, a struct of `cols` from the next (or previous) row of the same key.

    NULL for the key's last (or first) row. Inside a block this is lead/lag;
    a block's edge row takes the first (or last) row of the key's nearest
    non-empty block after (or before) it. For `counted` see `cut_long_keys`.
    """
    if direction not in ("next", "previous"):
        raise ValueError(f"direction must be 'next' or 'previous', not {direction!r}")
    beside, edge = (F.lead, F.min_by) if direction == "next" else (F.lag, F.max_by)
    by = list(by)
    d = cut_long_keys(df, by, order, block_rows, counted)
    row = F.struct(*[F.col(c) for c in cols])
    if BLOCK not in d.columns:
        return d.withColumn(out, beside(row).over(Window.partitionBy(*by).orderBy(order)))
    d = d.withColumn("_local", beside(row).over(Window.partitionBy(*by, BLOCK).orderBy(order)))
    edges = d.filter(F.col(BLOCK).isNotNull()).groupBy(*by, BLOCK).agg(edge(row, F.col(order)).alias("_edge"))
    carry = edges.select(*by, BLOCK, beside("_edge").over(Window.partitionBy(*by).orderBy(BLOCK)).alias("_carry"))
    joined = d.join(carry, on=[*by, BLOCK], how="left")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_local", "_carry")


def dense_position(df: DataFrame, order: Sequence[str | Column], out: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in the global order of `order` (which must be unique).

    The rows are range-partitioned on the order and sorted inside each
    partition; a row's number is its index inside the partition plus the sizes
    of all earlier partitions. The size table has one row per partition, so
    broadcasting it is bounded by the partition count.

    Range bounds come from sampling, so two evaluations of the same range
    shuffle may cut the order differently. The partitioned rows are therefore
    stored under spark.checkpoint.dir before both the size table and the
    numbering read them; a lost executor reads the stored rows again. They are
    stored in columns, so a later step reads only those that it needs.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions or shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    stored = run_folder(spark, "ordered")
    ranged.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("_row", T.LongType())])).parquet(stored)
    part = F.shiftright("_row", 33)  # the upper bits of the id hold the partition
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = rows.withColumn("_part", part).join(F.broadcast(starts), on="_part", how="inner")
    return numbered.withColumn(out, F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")
