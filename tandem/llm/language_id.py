"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords: the runs of
three and four bytes within a lower-case word and its edges. A linear softmax
over that average gives the language. Both are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled documents.

A tenth of the sample is held back to calibrate: a temperature makes the
score a probability, and `threshold` is the lowest score at which accepted
predictions are still right as often as asked.

Because a softmax over an average is an average of scores, a trained model is
one table of scores for each subword; predicting is a look-up and a mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.llm.sampling import sample_by_value

UNDETERMINED = "und"
BUCKET_BITS = 17
_AT_ONCE = 1 << 18  # subwords of a text whose scores are looked up together
_LETTER = regex.compile(r"\p{L}")
# Bytes outside a-z and below 128 separate words.
_WORD_BYTES = np.full(256, 32, np.uint32)
_WORD_BYTES[97:123] = np.arange(97, 123)
_WORD_BYTES[128:] = np.arange(128, 256)

PREDICTED = "doc_id long, lang_pred string, score double, accepted boolean"


def subwords(text: str) -> np.ndarray:
    """Buckets of the subwords of `text`, repeats included."""
    b = _WORD_BYTES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
    within = b[1:-1] != 32
    four = three[:-1] | b[3:] << 24
    grams = np.concatenate([three[within], four[within[:-1] & within[1:]]])
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # a row for each bucket, a column for each language
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        found = subwords(text)
        parts = (self.scores[found[i : i + _AT_ONCE]].sum(axis=0, dtype=np.float64) for i in range(0, len(found), _AT_ONCE))
        p = _softmax((sum(parts, np.zeros(len(self.languages))) / max(1, len(found)))[None])[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dim: int = 16, epochs: int = 4, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on documents given as (distinct buckets, their shares) and their languages."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels], dtype=int)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim)).astype(np.float32)
    out = np.zeros((dim, len(languages)), np.float32)
    order = rng.permutation(len(texts))
    held, order = order[: len(order) // 10], order[len(order) // 10 :]
    steps, done = epochs * len(order), 0
    for _ in range(epochs):
        for i in rng.permutation(order):
            rate = 0.2 * (1 - done / steps)
            done += 1
            buckets, shares = texts[i]
            if not len(buckets):
                continue
            rows = embed[buckets]
            mean = shares @ rows
            error = _softmax((mean @ out)[None])[0]
            error[y[i]] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            # Each subword's step is scaled by its share of the text, times the number of subwords.
            embed[buckets] = rows - rate * np.outer(np.minimum(shares * len(shares), 2), back)
    scores = embed @ out
    if not len(held):
        return LanguageModel(languages, scores, 0.0)
    logits = np.array([texts[i][1] @ scores[texts[i][0]] for i in held])
    likelihood = lambda t: np.log(_softmax(logits * t)[np.arange(len(held)), y[held]] + 1e-12).mean()
    scale = max(np.geomspace(0.05, 20, 60), key=likelihood)
    p = _softmax(logits * scale)
    best, right = p.max(axis=1), p.argmax(axis=1) == y[held]
    down = np.argsort(-best)
    good = np.cumsum(right[down]) / np.arange(1, len(down) + 1) >= precision
    threshold = float(best[down][good][-1]) if good.any() else 1.0
    return LanguageModel(languages, scores * np.float32(scale), threshold)


def train(docs: DataFrame, learn: Column, per_language: int = 1500) -> LanguageModel:
    """Fit on about `per_language` documents of each language among the rows where `learn` holds.

    Subwords are counted where the documents are; the driver gets the sample's counts only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(subwords(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "buckets": [b.astype("i4").tobytes() for b, _ in found], "counts": [c.astype("f4").tobytes() for _, c in found]})

    labelled = docs.select("doc_id", "text", "lang").where(learn & F.col("text").isNotNull())
    sample = sample_by_value(labelled, "lang", per_language).mapInPandas(count, "lang string, buckets binary, counts binary").toPandas()
    found = [(np.frombuffer(b, "i4"), np.frombuffer(c, "f4")) for b, c in zip(sample["buckets"], sample["counts"])]
    texts = [(b, c / max(1, c.sum())) for b, c in found]
    return fit(texts, sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    docs: doc_id and text; other columns are ignored. Returns one row per row
    of `docs`: doc_id, lang_pred (a language of the model, or `und` where the
    text is null or has no letter), score (the probability, 0 for `und`) and
    accepted (whether the score reaches the model's threshold).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(text) for text in batch["text"]]
            out = pd.DataFrame(found, columns=["lang_pred", "score"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out.assign(accepted=(out["score"] >= model.threshold) & (out["lang_pred"] != UNDETERMINED))

    return docs.select("doc_id", "text").mapInPandas(run, PREDICTED)
