"""The many-to-one foreign-key join of two keyed update streams, in batch.

Rules, per foreign key (fk), in history order:
  * a left record replaces its key's value, then emits one row if the fk has
    a right value (a backward as-of lookup);
  * a right record replaces the fk's value, then emits one row per left key
    held under the fk, at that key's latest value (a fan-out);
  * nothing is deleted; an unchanged value still emits.

The changelog is built without comparing versions pairwise. One ordered scan
per fk counts the right records seen so far (`rc`) and keeps the latest right
value. A left version then spans right versions rc+1 .. rc of its successor
(or the fk's last version), and an equi-join on the fk and pages of right
versions yields exactly the fan-out rows.
Work is proportional to input plus output. The records of an ordinary fk are
moved once, and one task does all of this for them. A busy fk is split across
tasks: its windows are blocked (see tandem.operators.scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.codec import compose_left_key, key_id, result_text
from tandem.operators.history import HISTORY_COLUMNS
from tandem.operators.lookups import normalised_key
from tandem.operators.scan import BLOCK, neighbour, running_aggregates
from tandem.session import block_rows, require_checkpoint_dir, run_folder, shuffle_partitions

# How many right records of an fk travel together to the left versions that they meet.
PAGE = 16
# An fk is busy if its left records times its right ones are more than this, or if it has more records than a block.
MOST_PAIRS = 1 << 24
# Over how many tasks the left records of one fk are spread where they meet a single right record.
SPREAD = 32

CHANGELOG_COLUMNS = [
    "trigger_side",
    "trigger_partition",
    "trigger_offset",
    "seq",
    "key",
    "fk",
    "left_value",
    "right_value",
    "result",
]
LOOKUP_COLUMNS = CHANGELOG_COLUMNS[1:]


def _with_result(df: DataFrame) -> DataFrame:
    return df.withColumn("result", result_text("key", "left_value", "fk", "right_value"))


# ---------------------------------------------------------------- state tables


def left_table(updates: DataFrame, order: str = "order_key") -> DataFrame:
    """Latest value per left key, under its fk, and its number of versions."""
    left = updates.filter(F.col("side") == "L")
    return left.groupBy("key", "fk").agg(
        F.max_by("value", order).alias("value"), F.count(F.lit(1)).alias("versions")
    )


def right_table(updates: DataFrame, order: str = "order_key") -> DataFrame:
    """Latest value per fk and its number of versions. Keys are exact text."""
    right = updates.filter(F.col("side") == "R")
    return right.groupBy("fk").agg(F.max_by("value", order).alias("value"), F.count(F.lit(1)).alias("versions"))


def fk_join_snapshot(left: DataFrame, right: DataFrame) -> DataFrame:
    """The table the join converges to: latest left values joined to their fk's latest right value."""
    joined = left.select("key", "fk", F.col("value").alias("left_value")).join(
        right.select("fk", F.col("value").alias("right_value")), on="fk", how="inner"
    )
    return _with_result(joined).select("key", "fk", "left_value", "right_value", "result")


def unmatched_left(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left keys whose fk has never had a right value."""
    return left.join(right.select("fk"), on="fk", how="left_anti").select(
        "key", "fk", F.col("value").alias("left_value")
    )


def unmatched_right(updates: DataFrame, right: DataFrame) -> DataFrame:
    """Fks with a right value and no left key under them."""
    left_fks = updates.filter(F.col("side") == "L").select("fk").distinct()
    return right.join(left_fks, on="fk", how="left_anti").select("fk", F.col("value").alias("right_value"))


def result_view(snapshot: DataFrame) -> DataFrame:
    """Latest joined result per left key: the published lookup view."""
    return snapshot.select("key", "result")


# ---------------------------------------------------------------- changelog


def join_scan(history: DataFrame, with_last_right: bool = True) -> DataFrame:
    """History rows with, per fk and up to each row: `rc`, the number of right
    records, and (unless with_last_right is False) `last_right`, the latest
    right record as struct(seq, value). `rights` is the number of all right
    records of the fk."""
    flagged = history.select(
        "seq",
        "side",
        "partition",
        "offset",
        "key",
        "fk",
        "value",
        (F.col("side") == "R").cast("bigint").alias("_is_right"),
        F.when(F.col("side") == "R", F.struct("seq", "value")).alias("_right"),
    )
    aggs = {"rc": ("sum", "_is_right"), "rights": ("whole", "_is_right")}
    if with_last_right:
        aggs["last_right"] = ("max", "_right")
    scanned = running_aggregates(flagged, ["fk"], "seq", aggs, block_rows(history.sparkSession))
    return scanned.drop("_is_right", "_right", BLOCK)


def left_lookup(scanned: DataFrame) -> DataFrame:
    """Each left update joined to the right value current at its arrival (as-of, inner)."""
    rows = scanned.filter((F.col("side") == "L") & F.col("last_right").isNotNull()).select(
        F.col("partition").alias("trigger_partition"),
        F.col("offset").alias("trigger_offset"),
        "seq",
        "key",
        "fk",
        F.col("value").alias("left_value"),
        F.col("last_right.value").alias("right_value"),
    )
    return _with_result(rows).select(*LOOKUP_COLUMNS)


def _left_spans(scanned: DataFrame, history: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Per left version: `lo`, the right versions before it, and `hi`, the right
    versions before its successor (or the fk's last version). Version lo is the
    version its own arrival looks up; versions lo+1 .. hi fan out to it. For
    `held` see `right_fanout`; its values are versions from before the history."""
    left = scanned.filter(F.col("side") == "L").select("key", "fk", "value", "seq", "partition", "offset", F.col("rc").alias("lo"), "rights")
    counted = history.filter(F.col("side") == "L")
    if held is not None:
        met = history.filter(F.col("side") == "R").groupBy("fk").agg(F.count(F.lit(1)).alias("rights"))
        before = held.join(met, "fk").withColumn("seq", F.lit(0).cast("long")).withColumn("lo", F.lit(0).cast("long"))
        left, counted = left.unionByName(before, allowMissingColumns=True), None
    following = neighbour(left, ["key"], "seq", ["lo"], "_next", block_rows(scanned.sparkSession), "next", counted)
    return following.withColumn("hi", F.coalesce("_next.lo", "rights")).drop(BLOCK, "rights", "_next")


def _right_pages(history: DataFrame) -> DataFrame:
    """The right records of each fk in pages of PAGE versions: fk, page and `_rights`, the page's records in order."""
    right = history.filter(F.col("side") == "R").select("fk", "seq", "partition", "offset", "value")
    numbered = running_aggregates(right, ["fk"], "seq", {"version": ("sum", F.lit(1).cast("bigint"))}, block_rows(history.sparkSession))
    record = F.struct("seq", "partition", "offset", "value")
    return numbered.groupBy("fk", F.expr(f"version div {PAGE}").alias("page")).agg(F.sort_array(F.collect_list(record)).alias("_rights"))


def _busy_fks(history: DataFrame, held: DataFrame | None) -> DataFrame | None:
    """The fks whose joined rows are too many for one task, or None."""
    rows = history.select("fk", "side")
    if held is not None:
        rows = rows.unionByName(held.select("fk", F.lit("L").alias("side")))
    lefts, rights = F.count_if(F.col("side") == "L"), F.count_if(F.col("side") == "R")
    busy = (lefts + rights > block_rows(history.sparkSession)) | (lefts * rights > MOST_PAIRS)
    require_checkpoint_dir(history.sparkSession)
    found = rows.groupBy("fk").agg(busy.alias("_busy")).filter("_busy").select("fk").checkpoint()
    return None if found.isEmpty() else found


def _emissions(history: DataFrame, lookups: bool = True, held: DataFrame | None = None) -> DataFrame:
    """Changelog rows: every (left version, right version) pair the join emits.

    A left version pairs with right versions max(lo, 1) .. hi; the pair is a
    lookup (triggered by the left record) when the version is lo, and a
    fan-out (triggered by the right record) otherwise. For `held` see `right_fanout`.
    """
    busy = _busy_fks(history, held)
    if busy is None:
        return _with_result(_pairs_by_fk(history, lookups, held)).select(*CHANGELOG_COLUMNS)
    few, many = _apart(history.select(*HISTORY_COLUMNS), busy)
    part = lambda how: None if held is None else held.join(F.broadcast(busy), "fk", how)
    pairs = _pairs_by_fk(few, lookups, part("left_anti")).unionByName(_pairs_by_page(many, lookups, part("left_semi")))
    return _with_result(pairs).select(*CHANGELOG_COLUMNS)


def _apart(history: DataFrame, busy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of all other fks, and those of the busy ones, which are stored because several steps read them."""
    spark, stored = history.sparkSession, run_folder(history.sparkSession, "busy")
    history.join(F.broadcast(busy), "fk", "left_semi").select(*history.columns).write.parquet(stored)
    return history.join(F.broadcast(busy), "fk", "left_anti"), spark.read.schema(history.schema).parquet(stored)


def _pairs_by_fk(history: DataFrame, lookups: bool, held: DataFrame | None) -> DataFrame:
    """The pairs of fks that are not busy. All steps find an fk's records in the same task, so they are moved once."""
    rows, rights = history.select(*HISTORY_COLUMNS), history.filter(F.col("side") == "R")
    if held is not None:
        before = held.join(rights.select("fk").distinct(), "fk", "left_semi")
        before = before.withColumn("seq", F.lit(0).cast("long")).withColumn("side", F.lit("L"))
        rows = rows.unionByName(before.select("seq", "side", "key", "fk", "value"), allowMissingColumns=True)
    so_far = Window.partitionBy("fk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = rows.withColumn("lo", F.count_if(F.col("side") == "R").over(so_far)).filter(F.col("side") == "L").drop("side")
    left = left.withColumn("_next", F.lead("lo").over(Window.partitionBy("fk", "key").orderBy("seq")))
    record = F.struct("seq", "partition", "offset", "value")
    joined = left.join(rights.groupBy("fk").agg(F.sort_array(F.collect_list(record)).alias("_rights")), "fk")
    first = F.greatest(F.col("lo"), F.lit(1)) if lookups else F.col("lo") + 1
    spans = joined.withColumn("_begin", first).withColumn("hi", F.coalesce("_next", F.size("_rights"))).filter(F.col("hi") >= F.col("_begin"))
    return _paired(spans, F.slice("_rights", F.col("_begin").cast("int"), (F.col("hi") - F.col("_begin") + 1).cast("int")))


def _pairs_by_page(history: DataFrame, lookups: bool, held: DataFrame | None) -> DataFrame:
    """The pairs of busy fks.

    One equi-join on (fk, page) brings the right records a page at a time, and a
    left version takes its own from each page. So a left version is moved once
    per page, not once per joined row.
    """
    spans = _left_spans(join_scan(history, with_last_right=False), history, held)
    first = F.greatest(F.col("lo"), F.lit(1)) if lookups else F.col("lo") + 1
    spans = spans.withColumn("_first", first).filter(F.col("hi") >= F.col("_first"))
    paged = spans.withColumn("page", F.explode(F.sequence(F.expr(f"_first div {PAGE}"), F.expr(f"hi div {PAGE}"))))
    joined = paged.join(_right_pages(history), on=["fk", "page"], how="inner")
    # Page 0 starts with version 1, all others with a multiple of PAGE.
    start = F.greatest(F.col("page") * PAGE, F.lit(1))
    begin = F.greatest(F.col("_first"), start)
    length = F.least(F.col("hi"), F.col("page") * PAGE + (PAGE - 1)) - begin + 1
    return _paired(joined.withColumn("_begin", begin), F.slice("_rights", (begin - start + 1).cast("int"), length.cast("int")))


def _paired(spans: DataFrame, own: Column) -> DataFrame:
    """One row for each left version and each of its `own` right records, the first of which is version `_begin`."""
    pairs = spans.select("key", "fk", "lo", "seq", "partition", "offset", "value", "_begin", F.posexplode(own).alias("_place", "_right"))
    is_lookup = F.col("_begin") + F.col("_place") == F.col("lo")
    trigger = lambda name: F.when(is_lookup, F.col(name)).otherwise(F.col(f"_right.{name}"))
    return pairs.select(
        F.when(is_lookup, F.lit("L")).otherwise(F.lit("R")).alias("trigger_side"),
        trigger("partition").alias("trigger_partition"),
        trigger("offset").alias("trigger_offset"),
        trigger("seq").alias("seq"),
        "key",
        "fk",
        F.col("value").alias("left_value"),
        F.col("_right.value").alias("right_value"),
    )


def right_fanout(history: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Each right update joined to every left key held under its fk, at the key's latest value.

    held: key, fk and value of the left keys from before the history, once each.
    """
    return _emissions(history, lookups=False, held=held).select(*LOOKUP_COLUMNS)


def fk_join_changelog(history: DataFrame) -> DataFrame:
    """Every row the continuous join emits over the history, with its trigger."""
    return _emissions(history)


# ---------------------------------------------------------------- audits


def first_seen(history: DataFrame) -> DataFrame:
    """First valid record of each left key, matched or not."""
    first = (
        history.filter(F.col("side") == "L")
        .groupBy("key")
        .agg(F.min(F.struct("seq", "partition", "offset", "fk", "arrival_time")).alias("_first"))
    )
    return first.select(
        "key",
        F.col("_first.seq").alias("first_seq"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.fk").alias("fk"),
        F.col("_first.arrival_time").alias("first_arrival"),
    )


def _emission_scan(history: DataFrame) -> DataFrame:
    """History rows with `rc` (right records so far) and `keys_before` (left keys
    first seen so far) per fk. A left row emits one row when rc >= 1; a right
    row emits keys_before rows. Counting needs no changelog."""
    history = history.select("seq", "side", "partition", "offset", "key", "fk", "arrival_time")
    busy = _busy_fks(history, None)
    few, many = (history, None) if busy is None else _apart(history, busy)
    scanned = _counted_by_fk(few)
    if many is not None:
        scanned = scanned.unionByName(_counted_by_block(many).select(*scanned.columns))
    emitted = (
        F.when((F.col("side") == "L") & (F.col("rc") >= 1), F.lit(1).cast("bigint"))
        .when(F.col("side") == "R", F.col("keys_before"))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return scanned.withColumn("emitted", emitted)


def _counted_by_fk(history: DataFrame) -> DataFrame:
    """The counts of fks that are not busy. Their records are placed by fk first, so both scans find them in the same task."""
    before = F.lag("seq").over(Window.partitionBy("fk", "key", "side").orderBy("seq"))
    so_far = Window.partitionBy("fk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = history.select("fk", "key", "seq", "side", "arrival_time").repartition("fk")
    rows = rows.withColumn("_is_first", ((F.col("side") == "L") & before.isNull()).cast("bigint")).withColumn("_is_right", (F.col("side") == "R").cast("bigint"))
    counted = rows.withColumn("rc", F.sum("_is_right").over(so_far)).withColumn("keys_before", F.sum("_is_first").over(so_far))
    return counted.select("fk", "side", "arrival_time", "_is_right", "_is_first", "rc", "keys_before")


def _counted_by_block(history: DataFrame) -> DataFrame:
    """The counts of busy fks. Each key's first arrival enters the scan as a row of its own, of side F."""
    firsts = first_seen(history)
    events = history.select(
        "fk",
        "seq",
        "side",
        "arrival_time",
        (F.col("side") == "R").cast("bigint").alias("_is_right"),
        F.lit(0).cast("bigint").alias("_is_first"),
    ).unionByName(
        firsts.select(
            "fk",
            F.col("first_seq").alias("seq"),
            F.lit("F").alias("side"),
            F.col("first_arrival").alias("arrival_time"),
            F.lit(0).cast("bigint").alias("_is_right"),
            F.lit(1).cast("bigint").alias("_is_first"),
        )
    )
    return running_aggregates(
        events,
        ["fk"],
        "seq",
        {"rc": ("sum", "_is_right"), "keys_before": ("sum", "_is_first")},
        block_rows(history.sparkSession),
    )


def fk_fanout_stats(history: DataFrame) -> DataFrame:
    """Per fk: left keys held, right updates, rows emitted and the largest single fan-out.

    A right record emits one row per left key first seen before it, so one
    ordered scan per fk over the history plus each key's first arrival gives
    every count without building the changelog.
    """
    scanned = _emission_scan(history)
    fanout = F.when(F.col("side") == "R", F.col("keys_before"))
    return scanned.groupBy("fk").agg(
        F.sum("_is_first").alias("left_keys"),
        F.sum("_is_right").alias("right_updates"),
        F.sum("emitted").alias("emitted"),
        F.coalesce(F.max(fanout), F.lit(0)).cast("bigint").alias("max_fanout"),
    )


def emissions_per_hour(history: DataFrame) -> DataFrame:
    """Joined rows the join emits per UTC hour of the triggering record's arrival, by trigger side.

    records: triggering records that emitted at least one row; emitted: the
    rows. Sizes the output topic and its consumers; computed from counts, so
    the cost does not grow with the fan-out.
    """
    scanned = _emission_scan(history).filter(F.col("side").isin("L", "R") & (F.col("emitted") > 0))
    hour = F.expr("timestamp_micros(unix_micros(arrival_time) DIV 3600000000 * 3600000000)")
    return scanned.groupBy(hour.alias("hour"), F.col("side").alias("trigger_side")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("emitted").alias("emitted")
    )


def left_state_growth(history: DataFrame) -> DataFrame:
    """Per UTC day: left keys first seen that day and left keys held by the end of it.

    Nothing is ever deleted from the join's left state, so the keys held grow
    by each day's new keys; the per-day table is one row per day.
    """
    days = first_seen(history).groupBy(
        F.expr("date_from_unix_date(CAST(unix_micros(first_arrival) DIV 86400000000 AS INT))").alias("day")
    ).agg(F.count(F.lit(1)).alias("new_keys"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("held_keys", F.sum("new_keys").over(so_far))


def never_joined_updates(updates: DataFrame) -> DataFrame:
    """Per fk, left updates that no joined row carries, because the next update of their key came before any right record.

    Once an fk has a right record, every later update finds one, and so does
    the last value that each key had at that moment. What is never joined are
    thus a key's updates before the fk's first right record, but for the last;
    or all of them, if there is no right record. wait_ms runs from the fk's
    first left record to its first right one, and is negative if that came
    first; NULL if there is none. Fks without such updates are left out.
    """
    # An fk's records are spread over several tasks, each with a copy of its first right record.
    spread = F.pmod(F.xxhash64("order_key"), F.lit(SPREAD)).cast("int")
    first_right = updates.filter(F.col("side") == "R").groupBy("fk").agg(F.min("order_key").alias("_first_right"))
    copies = first_right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    left = updates.filter(F.col("side") == "L").select("key", "fk", "order_key", spread.alias("_salt")).join(copies, ["fk", "_salt"], "left")
    # Times as numbers are aggregated in place, without sorting the rows.
    per_key = left.groupBy("fk", "key").agg(
        F.count("*").alias("updates"),
        F.count_if(F.col("order_key") < F.col("_first_right")).alias("before"),
        F.min(F.unix_micros("order_key.arrival_time")).alias("_first"),
        F.min(F.unix_micros("_first_right.arrival_time")).alias("_first_right"),
    )
    dropped = F.when(F.col("_first_right").isNull(), F.col("updates")).otherwise(F.greatest(F.col("before") - 1, F.lit(0)))
    per_fk = per_key.groupBy("fk").agg(
        F.sum("updates").alias("left_updates"),
        F.sum(dropped).alias("never_joined"),
        (F.min("_first_right") - F.min("_first")).alias("_wait"),
    )
    wait = F.expr("(_wait - pmod(_wait, 1000)) div 1000")
    return per_fk.filter(F.col("never_joined") > 0).select("fk", "left_updates", "never_joined", wait.alias("wait_ms"))


def near_miss_fks(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Fks without a right record whose text is a right key's but for case or surrounding white space.

    left_keys: key and fk, right_keys: fk; repeats change nothing. left_keys
    of the result counts the distinct left keys that wait under the fk.
    """
    rights = right_keys.select("fk").distinct()
    held = left_keys.distinct().groupBy("fk").agg(F.count("*").alias("left_keys"))
    unmatched = held.join(rights, "fk", "left_anti").withColumn("_alike", normalised_key("fk"))
    alike = rights.select(F.col("fk").alias("right_key"), normalised_key("fk").alias("_alike"))
    return unmatched.join(alike, "_alike").select("fk", "right_key", "left_keys")


def multi_fk_ids(updates: DataFrame) -> DataFrame:
    """Ids (first key field) whose left keys carry two or more fks; each stays a live join row."""
    per_fk = (
        updates.filter(F.col("side") == "L")
        .withColumn("id", key_id("key"))
        .groupBy("id", "fk")
        .agg(F.max("order_key").alias("_last"))
    )
    return (
        per_fk.groupBy("id")
        .agg(F.count(F.lit(1)).alias("fks"), F.max_by("fk", "_last").alias("latest_fk"))
        .filter(F.col("fks") >= 2)
    )


def compose_keys(left_keys: DataFrame) -> DataFrame:
    """Rebuild each left key from its id and fk, as the producer composes keys."""
    return left_keys.select(
        "key", key_id("key").alias("id"), "fk", compose_left_key(key_id("key"), F.col("fk")).alias("composed")
    )


def approx_fanout_per_fk(left_keys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct left keys per fk (HyperLogLog++, relative error `rsd`).

    A sketch takes about 13 KB, however few keys it has seen. Repeats are
    dropped and the keys of an fk brought together first, so each sketch exists
    once and a task holds those of its own fks only.
    """
    keys = left_keys.select("fk", "key").distinct().repartition(shuffle_partitions(left_keys.sparkSession), "fk")
    return keys.groupBy("fk").agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_left_keys"))


def overwritten_by_late(updates: DataFrame) -> DataFrame:
    """Joined keys whose current result is out of date, because a late record replaced a newer value.

    updates: valid updates with `timestamp`. The current value of a key is the
    one that arrived last, the newest the one with the latest timestamp (of
    several, the last to arrive). One row per left key whose fk has a right
    value and where the two differ on either side, with the corrected result.
    """
    newest = F.max_by("value", F.struct("timestamp", "order_key"))
    each = lambda side, keys: updates.filter(F.col("side") == side).groupBy(*keys).agg(
        F.max_by("value", "order_key").alias("_now"), newest.alias("_newest")
    )
    left = each("L", ["key", "fk"]).withColumnsRenamed({"_now": "left_value", "_newest": "newest_left"})
    right = each("R", ["fk"]).withColumnsRenamed({"_now": "right_value", "_newest": "newest_right"})
    stale = (F.col("left_value") != F.col("newest_left")) | (F.col("right_value") != F.col("newest_right"))
    return left.join(right, "fk").filter(stale).select(
        "key",
        "fk",
        "left_value",
        "right_value",
        "newest_left",
        "newest_right",
        result_text("key", "newest_left", "fk", "newest_right").alias("corrected"),
    )


def state_by_lifetime(history: DataFrame, longest: int = 7) -> DataFrame:
    """What the join would hold and lose if its state expired after 1 to `longest` days.

    A value counts as absent for records that arrive ttl_days times 24 hours or
    more after it was last written. Per ttl_days: left_keys and right_keys that
    would still count when the last record arrives, and how many joined rows
    would be emitted and lost.

    Joining the times at which values were written, in place of the values,
    gives each joined row the age of the side it met. Rows are then counted by
    whole days of age, so the join runs once for all lifetimes.
    """
    written = history.withColumn("value", F.unix_micros("arrival_time"))
    days = lambda micros: F.floor(micros / F.lit(86_400_000_000)).cast("int")
    joined = fk_join_changelog(written).select(days(F.abs(F.col("left_value") - F.col("right_value"))).alias("age"), F.lit("rows").alias("kind"))
    end = written.agg(F.max("value")).first()[0]
    held = written.groupBy("side", "key").agg(F.max("value").alias("_at"))
    kept = held.select(days(F.lit(end) - F.col("_at")).alias("age"), F.when(F.col("side") == "L", "left").otherwise("right").alias("kind"))
    ages = joined.unionByName(kept).groupBy("kind", "age").agg(F.count(F.lit(1)).alias("n"))
    # Without records, each lifetime still has its row.
    ages = ages.unionByName(history.sparkSession.range(1).select(F.lit("none").alias("kind"), F.lit(0).alias("age"), F.lit(0).cast("bigint").alias("n")))

    alive = F.col("age") < F.col("ttl_days")
    counted = lambda kind, within: F.sum(F.when((F.col("kind") == kind) & within, F.col("n")).otherwise(0))
    return ages.withColumn("ttl_days", F.explode(F.sequence(F.lit(1), F.lit(longest)))).groupBy("ttl_days").agg(
        counted("left", alive).alias("left_keys"),
        counted("right", alive).alias("right_keys"),
        counted("rows", alive).alias("joined_rows"),
        counted("rows", ~alive).alias("lost_rows"),
    )
