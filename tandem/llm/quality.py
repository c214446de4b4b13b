"""Quality ratings by ordinal regression.

Grades are ordered: 0 for junk, 1 for sound prose that insults, 2 for
documents to train on. A cumulative-link model has one weight for each hashed
feature of the text, shared by all grades, and an ordered threshold between
neighbouring grades: P(grade <= k) = sigmoid(threshold[k] - score). It gives
every document an expected grade and the probability of reaching a grade,
which is what documents are selected by.

Features are the first letters of the document's words, and how large a share
of its words is in capitals, repeats the word before, or ends in a given
character, in steps. All words of the text count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq, itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.sampling import sample_by_value

BUCKET_BITS = 18
GRADES = 3
_START, _END = itemgetter(slice(0, 4)), itemgetter(-1)


def features(text: str | None) -> set[str]:
    """Names of the features of a text; a null or blank text has the one feature `blank`."""
    words = (text or "").split()
    if not words:
        return {"blank"}
    shares = Counter(map(_END, words))
    shares = {f"ends {c}": n for c, n in shares.items() if not c.isalnum()}
    shares["capitals"] = sum(map(str.isupper, words))
    shares["again"] = sum(map(eq, words, words[1:]))
    found = set(map(_START, text.lower().split()))
    for name, n in shares.items():
        found.update(f"{name} {step}" for step in range(1, int(10 * n / len(words)) + 1))
    return found


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) >> (32 - BUCKET_BITS)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def rate(self, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and probability of the top grade."""
        above = 1 - _sigmoid(self.thresholds[None] - np.asarray(score, float)[:, None])
        return above.sum(axis=1), above[:, -1]


def fit(texts: list[np.ndarray], grades: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> GradeModel:
    """Train on documents given as their distinct buckets, by gradient steps scaled for each weight."""
    rng = np.random.default_rng(seed)
    weights, seen = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1.0)
    cuts = np.linspace(-3, -1, GRADES - 1)
    for epoch in range(epochs):
        for i in rng.permutation(len(texts)):
            x, y = texts[i], grades[i]
            s = weights[x].sum()
            f = np.concatenate([[0.0], _sigmoid(cuts - s), [1.0]])
            low, high = f[y], f[y + 1]
            slope = 1 - low - high
            seen[x] += slope * slope
            weights[x] -= rate * (slope / np.sqrt(seen[x]) + decay * weights[x])
            inside = max(high - low, 1e-9)
            step = 0.05 / (1 + epoch)
            if y < GRADES - 1:
                cuts[y] += step * min(high * (1 - high) / inside, 1)
            if y:
                cuts[y - 1] -= step * min(low * (1 - low) / inside, 1)
            cuts.sort()
    return GradeModel(weights, cuts)


def train(docs: DataFrame, labels: DataFrame, per_grade: int = 5000) -> GradeModel:
    """Fit on about `per_grade` labelled documents of each grade.

    labels: doc_id, quality and toxic (0 or 1 each); rows with a null in them are left out.
    Without any, the model knows no difference and gives every text the top grade.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.array(sorted({bucket(f) for f in features(t)}), "i4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "buckets": found})

    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, GRADES - 1)
    graded = labels.select("doc_id", grade.alias("grade")).where("grade is not null and doc_id is not null")
    chosen = sample_by_value(graded.dropDuplicates(["doc_id"]), "grade", per_grade)
    # A few ids for each grade, whatever the size of the corpus.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.mapInPandas(read, "grade int, buckets binary").toPandas()
    return fit([np.frombuffer(b, "i4") for b in rows["buckets"]], rows["grade"].to_numpy(int))


def rating(model: GradeModel):
    """A function from a text column to its expected grade (0 to 2) and the probability of the top grade."""
    weights = model.weights

    class Weight(dict):
        def __missing__(self, feature: str) -> float:
            w = float(weights[bucket(feature)])
            if len(self) < 500_000:
                self[feature] = w
            return w

    @F.pandas_udf("expected_grade double, p_top double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = Weight()
        for texts in batches:
            grade, top = model.rate([sum(map(weight.__getitem__, features(t))) for t in texts])
            yield pd.DataFrame({"expected_grade": grade, "p_top": top})

    return rate


def rate_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Rate every whole text.

    docs: doc_id and text; other columns are ignored. Returns one row per row
    of `docs`: doc_id, expected_grade (0 to 2) and p_top, the probability of
    the top grade. Null, empty and blank texts are rated by one feature of their own.
    """
    return docs.select("doc_id", rating(model)("text").alias("r")).select("doc_id", "r.expected_grade", "r.p_top")


def select_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, that reach the top grade with a probability of at least `least`.

    Null, empty and blank texts go.
    """
    return docs.where(F.col("text").rlike(r"\S") & (rating(model)("text")["p_top"] >= least))
