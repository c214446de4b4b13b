"""Choosing documents so that a corpus meets target weights.

Sources stand under languages, and languages under domains. A token budget is
shared out from the top by weight. What a branch cannot supply goes to its
siblings by their weights; only what all of them together lack is passed on by
the level above, to the siblings there.

A source with a budget of b tokens and a supply of n is read in epochs: whole
ones while b lasts, then the first documents of one more, up to the tokens
left. The document that crosses the budget is read if that brings the source
nearer to it than stopping before. Each epoch has its own order, a seeded hash
of the documents, so the first documents are those up to a cut. The cut is found from sums over ranges
of the hash, each time within the range before; no source is sorted as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ["domain", "language", "origin"]
_STEPS, _STEP_BITS = 2, 8  # ranges are split in so many steps, into 2^bits each


@dataclass(frozen=True)
class Targets:
    """Target weights; names that are not listed weigh `other`.

    domains: (pattern of the source's name, domain); the first that matches
    counts, and sources that match none are in the domain `other`. Children of
    a node share its budget by their weights, which need not add up to one.
    """

    domains: tuple[tuple[str, str], ...] = ()
    domain_weights: dict[str, float] = field(default_factory=dict)
    language_weights: dict[str, float] = field(default_factory=dict)
    source_weights: dict[str, float] = field(default_factory=dict)
    other: float = 1.0

    def domain(self, source: Column) -> Column:
        return F.coalesce(*[F.when(source.rlike(p), F.lit(d)) for p, d in self.domains], F.lit("other"))

    def weight(self, level: str) -> Column:
        listed = {"domain": self.domain_weights, "language": self.language_weights, "origin": self.source_weights}[level]
        return F.coalesce(*[F.when(F.col(level) == n, F.lit(float(w))) for n, w in listed.items()], F.lit(self.other))


def share_out(nodes: DataFrame, parents: list[str], budget: Column) -> DataFrame:
    """Add `budget`: what each row gets of its parent's budget, by `weight`, and never more than its `supply`.

    Rows are taken in the order in which they would run dry as the budget grows.
    All rows up to the last that runs dry get their supply, the others the rest by weight.
    """
    nodes = nodes.withColumn("_dry", F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")))
    group = Window.partitionBy(*parents)
    upto = group.orderBy(F.col("_dry").asc_nulls_last(), *[c for c in LEVELS if c in nodes.columns]).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumn("_of", budget).withColumn("_used", F.sum("supply").over(upto))
    nodes = nodes.withColumn("_left", F.sum("weight").over(group) - F.sum("weight").over(upto))
    nodes = nodes.withColumn("_full", F.col("_used") + F.col("_dry") * F.col("_left") <= F.col("_of"))
    rest = F.col("_of") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("supply"))).over(group), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(group)
    part = F.least(F.col("supply"), rest * F.col("weight") / open_weight)
    share = F.when(F.col("weight") <= 0, 0.0).when(F.col("_full"), F.col("supply")).otherwise(part)
    return nodes.withColumn("budget", share).drop("_dry", "_of", "_used", "_left", "_full")


def leaf_budgets(sizes: DataFrame, targets: Targets, tokens: float | None, share: float, epochs: int) -> DataFrame:
    """Budgets of the leaves from their sizes (domain, language, origin, tokens).

    The whole budget is `tokens`, or `share` of all tokens where that is None.
    """
    supply = sizes.withColumn("supply", F.col("tokens") * float(epochs))
    total = F.lit(float(tokens)) if tokens is not None else F.sum("supply").over(Window.partitionBy()) * share / epochs
    above = None
    for depth in range(1, len(LEVELS) + 1):
        keys, parents = LEVELS[:depth], LEVELS[: depth - 1]
        nodes = supply.groupBy(*keys).agg(F.sum("supply").alias("supply")).withColumn("weight", targets.weight(keys[-1]))
        if above is None:
            above = share_out(nodes, parents, total)
        else:
            nodes = nodes.join(above.select(*parents, F.col("budget").alias("_parent")), parents)
            above = share_out(nodes, parents, F.col("_parent")).drop("_parent")
    return above.select(*LEVELS, "budget").join(sizes, LEVELS)


def mix(docs: DataFrame, targets: Targets, folder: str, tokens: float | None = None, share: float = 1.0, epochs: int = 4, seed: int = 1) -> DataFrame:
    """Choose documents by target weights.

    docs: doc_id, text, lang and source; other columns are ignored. folder: a
    new shared folder for small tables (no text). Tokens are words between
    white space. Returns the chosen documents: doc_id, domain, language,
    origin (the source), n_tokens, and copies, the number of epochs that a
    document is in, 1 to `epochs`. A null language or source counts as `und` or
    `unknown`; documents without words are never chosen, for they use up no
    budget. Rows that share a doc_id are chosen together.
    """
    spark = docs.sparkSession
    leaves = docs.select(
        "doc_id",
        targets.domain(F.coalesce("source", F.lit("unknown"))).alias("domain"),
        F.coalesce("lang", F.lit("und")).alias("language"),
        F.coalesce("source", F.lit("unknown")).alias("origin"),
        F.size(F.split(F.trim(F.regexp_replace("text", r"[^\S ]", " ")), " +")).alias("n_tokens"),
        F.col("text").rlike(r"\S").alias("_words"),
    )
    leaves.where("_words").drop("_words").write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    sizes = rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    budgets = leaf_budgets(sizes, targets, tokens, share, epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    budgets.select(*LEVELS, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")).write.parquet(f"{folder}/budgets")
    budgets = spark.read.parquet(f"{folder}/budgets")

    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), "whole"), 1)
    placed = rows.join(budgets, LEVELS).withColumn("place", place)
    # Narrow down the place where a leaf's rest runs out, so that no task sorts all rows of a leaf.
    found = budgets.select(*LEVELS, F.lit(0).cast("long").alias("range"), F.lit(0).cast("long").alias("before"))
    for step in range(1, _STEPS + 1):
        shift = 63 - step * _STEP_BITS
        inside = placed.withColumn("range", F.shiftright("place", shift + _STEP_BITS)).join(found, [*LEVELS, "range"])
        parts = inside.groupBy(*LEVELS, "rest", "before", F.shiftright("place", shift).alias("range")).agg(F.sum("n_tokens").alias("n"))
        upto = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
        parts = parts.withColumn("upto", F.col("before") + F.sum("n").over(upto))
        last = parts.where("upto - n <= rest and upto > rest").select(*LEVELS, "range", (F.col("upto") - F.col("n")).alias("before"))
        last.write.parquet(f"{folder}/range-{step}")
        found = spark.read.parquet(f"{folder}/range-{step}")
    within = Window.partitionBy(*LEVELS).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    over = placed.withColumn("range", F.shiftright("place", shift)).join(found, [*LEVELS, "range"])
    over = over.groupBy(*LEVELS, "rest", "before", "place").agg(F.sum("n_tokens").alias("n"))
    over = over.withColumn("sum", F.col("before") + F.sum("n").over(within))
    # The last place to read: that of the crossing document, or the one before it.
    last = F.when(F.col("sum") - F.col("rest") < F.col("rest") - (F.col("sum") - F.col("n")), F.col("place")).otherwise(F.col("place") - 1)
    cuts = over.where("sum > rest").groupBy(*LEVELS).agg(F.min_by(last, "place").alias("cut"))
    budgets.join(cuts, LEVELS, "left").write.parquet(f"{folder}/cuts")

    chosen = rows.join(spark.read.parquet(f"{folder}/cuts"), LEVELS)
    copies = F.col("whole") + F.when((F.col("rest") > 0) & (place <= F.coalesce("cut", F.lit((1 << 63) - 1))), 1).otherwise(0)
    copies = F.least(copies, F.lit(epochs))
    return chosen.select("doc_id", *LEVELS, "n_tokens", copies.alias("copies")).where("copies > 0")
