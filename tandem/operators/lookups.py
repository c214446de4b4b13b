"""Lookups against the latest-result view, and their audits.

A lookup is an equi-join of requests with the view on the exact key text. The
view has one row per key, and a popular key repeats on the request side only,
which adaptive execution splits (skew join) or broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.scan import dense_position, running_aggregates
from tandem.session import block_rows

# Leading or trailing Unicode white space (Java regex with Unicode classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalised_key(key) -> F.Column:
    """Key with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(key) if isinstance(key, str) else key, _EDGE_SPACE, ""))


def lookup_one_key(view: DataFrame, key: str) -> DataFrame:
    """The view's row for exactly `key`; an unknown key gives no row."""
    return view.filter(F.col("key") == F.lit(key)).select("key", "result")


def answer_lookups(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Each request whose key equals a view key exactly, with the latest result."""
    return requests.select("request_id", "key").join(view.select("key", "result"), on="key", how="inner").select(
        "request_id", "key", "result"
    )


def lookup_hit_rate(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Requests, hits and hit rate per calling client (NULL clients form one group)."""
    hits = view.select("key", F.lit(1).alias("_hit"))
    joined = requests.select("client", "key").join(hits, on="key", how="left")
    agg = joined.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"), F.count("_hit").alias("hits")
    )
    return agg.select("client", "requests", "hits", (F.col("hits") / F.col("requests")).cast("double").alias("hit_rate"))


def lookup_misses(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Requests that found no result, with the reason: 'null', 'near' or 'unknown'."""
    misses = requests.select("request_id", "key").join(view.select("key"), on="key", how="left_anti")
    near_keys = view.select(normalised_key("key").alias("_norm")).distinct().withColumn("_near", F.lit(True))
    tagged = misses.withColumn("_norm", normalised_key("key")).join(near_keys, on="_norm", how="left")
    reason = F.when(F.col("key").isNull(), F.lit("null")).when(F.col("_near"), F.lit("near")).otherwise(F.lit("unknown"))
    return tagged.select("request_id", "key", reason.alias("reason"))


def lookup_staleness(requests: DataFrame, changes: DataFrame, period_s: int = 60) -> DataFrame:
    """How old the answer to each request was, when the view is published every `period_s` seconds from the epoch.

    changes: joined rows with key, seq and arrival_time, for all requested keys
    at least; a publication holds those that arrived before it. Returns, per
    request: request_id, key, answered_seq, the highest seq under exactly that
    key in the latest publication (NULL if none), and newer_rows, the key's
    rows that had arrived by the time of the request but were not in it.

    Each request is laid into its key's rows twice, at the publication and at
    its own time. One ordered scan then gives the number of rows and the
    highest seq up to both places, so no request meets the rows of its key.
    """
    asked = requests.filter(F.col("key").isNotNull() & F.col("requested_at").isNotNull())
    micros = F.unix_micros("requested_at")
    published = micros - F.pmod(micros, F.lit(period_s * 1_000_000))
    places = F.explode(F.array(F.struct(F.lit(True).alias("view"), published.alias("time")), F.struct(F.lit(False).alias("view"), micros.alias("time"))))
    probes = asked.select("key", "request_id", places.alias("p")).select("key", "p.time", "request_id", "p.view", F.lit(None).cast("bigint").alias("seq"))
    rows = changes.select(
        "key", F.unix_micros("arrival_time").alias("time"), F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("boolean").alias("view"), "seq"
    )
    # NULL comes first: at equal times, requests stand before rows.
    order = F.struct("key", "time", "seq", "request_id", "view")
    placed = dense_position(probes.unionByName(rows), [order], "_at")
    counted = running_aggregates(
        placed, ["key"], "_at", {"rows": ("sum", F.col("seq").isNotNull().cast("bigint")), "last_seq": ("max", "seq")}, block_rows(changes.sparkSession)
    )
    answers = counted.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.max(F.when(F.col("view"), F.col("last_seq"))).alias("answered_seq"), (F.max("rows") - F.min("rows")).alias("newer_rows")
    )
    found = requests.select("request_id", "key").join(answers, "request_id", "left")
    return found.select("request_id", "key", "answered_seq", F.coalesce("newer_rows", F.lit(0)).alias("newer_rows"))
