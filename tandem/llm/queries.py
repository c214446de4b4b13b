"""The operators of this package over a folder of tables, with production settings.

Each function takes a session and the folder that holds documents.parquet and
the tables beside it, and returns a DataFrame. Vocabulary files are read from
the folder that TOKENIZER_DIR names unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm import (
    bpe_automaton,
    decontamination,
    fingerprints,
    katz,
    language_id,
    mixing,
    nearest,
    quality,
    secret_scan,
    token_files,
)
from tandem.llm import near_duplicates as near_duplicate
from tandem.session import run_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SECRET_RULES = secret_scan.BASE_RULES + secret_scan.MORE_RULES
MIX = mixing.Targets(
    domains=(("^src0$", "crawl"), ("^src[1-9]$", "reference")),
    domain_weights={"crawl": 0.3, "reference": 0.4, "other": 0.3},
    language_weights={"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    other=0.1,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _fold(folds: int) -> Column:
    """A document's fold, from 0: the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as checksums."""
    return bpe_automaton.encode_documents(table(spark, folder, "documents"), vocabulary())


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs, _fold(4) != 2)
    predicted = language_id.identify_languages(docs, model)
    return predicted.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth training on, with their ratings."""
    docs = table(spark, folder, "documents").where(F.col("text").rlike(r"\S"))
    model = quality.train(docs, table(spark, folder, "labels"))
    return quality.rate_documents(docs, model).where("p_top >= 0.5")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary files and read each document's place from them."""
    files = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), vocabulary(), files, END_ID)
    return token_files.read_token_files(spark, files)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a backoff model learnt from four fifths of them."""
    return katz.score_documents(table(spark, folder, "documents"), _fold(5) != 1, run_folder(spark, "katz"))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, SECRET_RULES, run_folder(spark, "secrets"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.describe(base), 256).alias("base_sha256"),
        secret_scan.describe(F.col("secrets")).alias("spans"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents for a training run as long as the corpus that meets the target weights, with repeats."""
    return mixing.mix(table(spark, folder, "documents"), MIX, run_folder(spark, "mix"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_documents(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    settings = near_duplicate.Settings(words=3, percent=85, matches=40)
    return near_duplicate.find_near_duplicates(table(spark, folder, "documents"), run_folder(spark, "near-duplicates"), settings)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, ten words at a time."""
    docs, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark, run_folder(spark, "decontamination"))
