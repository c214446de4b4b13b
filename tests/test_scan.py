"""The blocked ordered scans and the global numbering against plain pandas."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tandem.operators.scan import BLOCK, cut_long_keys, dense_position, neighbour, running_aggregates

_SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Rows of (key, value); the order column is a shuffled permutation of positions.
_ROWS = st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "c"]), st.integers(-50, 50)), min_size=1, max_size=60)


def _frame(rows, data):
    order = data.draw(st.permutations(list(range(len(rows)))))
    return pd.DataFrame({"key": [k for k, _ in rows], "value": [v for _, v in rows], "ord": order})


@_SETTINGS
@given(rows=_ROWS, block=st.integers(1, 8), data=st.data())
def test_running_aggregates_match_cumulative_pandas(spark, rows, block, data):
    pdf = _frame(rows, data)
    got = running_aggregates(
        spark.createDataFrame(pdf),
        ["key"],
        "ord",
        {"total": ("sum", "value"), "peak": ("max", "value"), "all": ("whole", "value")},
        block,
    ).toPandas()
    want = pdf.sort_values("ord").assign(
        total=lambda d: d.groupby("key")["value"].cumsum(), peak=lambda d: d.groupby("key")["value"].cummax(), all=lambda d: d.groupby("key")["value"].transform("sum")
    )
    merged = want.merge(got, on="ord", suffixes=("", "_got"))
    assert len(merged) == len(pdf)
    assert (merged["total"] == merged["total_got"]).all()
    assert (merged["peak"] == merged["peak_got"]).all()
    assert (merged["all"] == merged["all_got"]).all()


@_SETTINGS
@given(rows=_ROWS, block=st.integers(1, 8), data=st.data())
def test_neighbours_match_shifted_pandas(spark, rows, block, data):
    pdf = _frame(rows, data)
    df = spark.createDataFrame(pdf)
    nxt = neighbour(df, ["key"], "ord", ["ord"], "n", block, "next").select("ord", "n.ord").toPandas()
    prev = neighbour(df, ["key"], "ord", ["ord"], "p", block, "previous").select("ord", "p.ord").toPandas()
    ordered = pdf.sort_values("ord")
    want_next = dict(zip(ordered["ord"], ordered.groupby("key")["ord"].shift(-1)))
    want_prev = dict(zip(ordered["ord"], ordered.groupby("key")["ord"].shift(1)))
    got_next = dict(zip(nxt.iloc[:, 0], nxt.iloc[:, 1]))
    got_prev = dict(zip(prev.iloc[:, 0], prev.iloc[:, 1]))
    for o in pdf["ord"]:
        assert (pd.isna(want_next[o]) and pd.isna(got_next[o])) or want_next[o] == got_next[o]
        assert (pd.isna(want_prev[o]) and pd.isna(got_prev[o])) or want_prev[o] == got_prev[o]


@_SETTINGS
@given(rows=_ROWS, parts=st.integers(1, 9), data=st.data())
def test_dense_position_numbers_in_order(spark, rows, parts, data):
    pdf = _frame(rows, data)
    got = dense_position(spark.createDataFrame(pdf), ["ord"], "pos", partitions=parts).toPandas()
    assert sorted(got["pos"]) == list(range(1, len(pdf) + 1))
    assert (got.sort_values("ord")["pos"].to_numpy() == range(1, len(pdf) + 1)).all()


def test_only_blocks_of_long_keys_are_carried(spark):
    """One key holds a third of the rows, one comes in a burst, and the others have a few rows each, all over the order."""
    n, block = 60_000, 500
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id").between(30_000, 33_000), "burst").otherwise(F.concat(F.lit("k"), F.col("id") % 1000))
    cut = cut_long_keys(spark.range(n).select(key.alias("key"), F.col("id").alias("ord")), ["key"], "ord", block)
    blocks = cut.where(f"{BLOCK} is not null").groupBy("key", BLOCK).count().collect()
    assert {r["key"] for r in blocks} == {"hot", "burst"}
    assert len(blocks) <= 2 * n / block
    assert max(r["count"] for r in blocks) <= 2 * block
    assert BLOCK not in cut_long_keys(cut.drop(BLOCK), ["key"], "ord", n).columns
