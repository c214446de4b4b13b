"""From raw documents to token ids, in stages.

Each stage takes the documents that the stage before it kept and returns a
DataFrame, which is written as Parquet and read again. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm import bpe_automaton, mixing, near_duplicates, quality, queries, secret_scan
from tandem.session import run_folder

# Share of the tokens to keep when sources are mixed: what is left out makes room for the target weights.
MIXED_SHARE = 0.9


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are junk, insult, or hold no word."""
    model = quality.train(docs, queries.table(spark, folder, "labels"))
    return quality.select_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Rows that share a doc_id, or have none, are told apart by their texts; of rows equal in both, one is kept.
    """
    work = run_folder(spark, "near-duplicates")
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    shared.select(F.col("doc_id").alias("_id"), F.lit(True).alias("_shared")).write.parquet(f"{work}/shared-ids")
    columns = docs.columns
    docs = docs.join(spark.read.parquet(f"{work}/shared-ids"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # Above 2^62, so that a document with an id of its own is kept rather than one without.
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    docs = docs.withColumn("_key", F.when(F.col("_shared"), hashed).otherwise(F.col("doc_id")))
    found = near_duplicates.find_near_duplicates(docs.select(F.col("_key").alias("doc_id"), "text"), work)
    found.where("not kept").select(F.col("doc_id").alias("_key")).write.parquet(f"{work}/dropped")
    once = docs.where("_shared is null").unionByName(docs.where("_shared").dropDuplicates(["_key"]))
    return once.join(spark.read.parquet(f"{work}/dropped"), "_key", "left_anti").select(columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every character of a secret by `*`; texts keep their length."""
    found = secret_scan.find_secrets(docs, queries.SECRET_RULES, run_folder(spark, "secrets"), "_secrets")
    return found.withColumn("text", secret_scan.mask(F.col("text"), F.col("_secrets"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out sources above their target weight; no document is repeated."""
    work = run_folder(spark, "mix")
    chosen = mixing.mix(docs, queries.MIX, work, share=MIXED_SHARE, epochs=1)
    chosen = chosen.select(F.col("doc_id").alias("_id"), "language", "origin").distinct()
    # Rows without doc_id, or with the same one, can be in several sources, of which not all are chosen.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.coalesce("lang", F.lit("und")) == F.col("language"))
    return docs.join(chosen, same & (F.coalesce("source", F.lit("unknown")) == F.col("origin")), "left_semi")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left, with their checksums."""
    return bpe_automaton.encode_documents(docs, queries.vocabulary(), keep_ids=True)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; their results lie in a new shared folder."""
    work = run_folder(spark, "pipeline")
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
