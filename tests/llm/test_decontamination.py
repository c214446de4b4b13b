"""Benchmark passages found by suffix arrays, against looking at every place of every text. All rows are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tandem.llm import decontamination as D
from tandem.session import run_folder

DOCS = "doc_id long, text string, n_words string, found string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items, window):
    found = words(text)
    hit, names = [False] * len(found), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for start in range(max(1, len(item) - window + 1) if item else 0):
            for at in range(len(found) - size + 1):
                if found[at : at + size] == item[start : start + size]:
                    hit[at : at + size] = [True] * size
                    names |= {name} - {None}
    return len(found), sum(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


class Held(D.Benchmark):
    """Items held in memory, `size` in a block."""

    def __init__(self, items, size):
        self.held = [D.Benchmark._block(*map(list, zip(*items[i : i + size]))) for i in range(0, len(items), size)]

    def blocks(self):
        yield from self.held


@pytest.mark.parametrize("seed", range(60))
def test_windows_are_those_of_a_plain_search(seed):
    rnd = random.Random(seed)
    pool = ["a", "B", "é1", "c", "rare"][: rnd.randrange(1, 6)]
    text = lambda n: "".join(rnd.choice(pool) + rnd.choice([" ", "-", ", "]) for _ in range(rnd.randrange(n)))
    items = [(rnd.choice([str(i), "0", None]), rnd.choice([text(12), text(4), None, ""])) for i in range(rnd.randrange(1, 7))]
    texts = [rnd.choice([text(40), None, "", text(8)]) for _ in range(rnd.randrange(1, 8))]
    window = rnd.choice([1, 2, 3, 7])
    want = [plain(t, items, window) for t in texts]
    assert D.find_windows(texts, Held(items, 1), window) == want
    assert D.find_windows(texts, Held(items, 100), window) == want


ITEM = " ".join(f"q{i}" for i in range(12))


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    texts = [None, "", "...", "clean words only", f"Before. {ITEM.upper()}! After", ITEM[: len("q0 q1 q2 q3 q4 q5 q6 q7 q8")], long, f"{long} {ITEM}"]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, ITEM, None, None)]


def test_contaminated_rows(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, ITEM, 1), (8, None, 2), (None, "clean words", 3), (7, "no such", 4)], "item_id long, text string, doc_id long")
    found = D.find_contamination(docs, benchmark, run_folder(spark, "leaks")).collect()
    items = [("7", ITEM), (None, "clean words"), ("7", "no such")]
    want = sorted(((i, *plain(t, items, 10)) for i, t, *_ in rows), key=str)
    assert sorted((tuple(r)[:5] for r in found), key=str) == want
    assert all(r["contaminated"] == (r["n_hit"] > 0) for r in found)
    kept = D.remove_contaminated(docs, benchmark, run_folder(spark, "leaks"))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 5, 6]


def test_longest_match_and_its_place(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(1, f"x {ITEM} y"), (2, "nothing of it"), (3, "z w5 w6 w7 w9")], "item_id long, text string")
    found = {r["item_id"]: tuple(r)[1:] for r in D.longest_matches(docs, benchmark, run_folder(spark, "leaks")).collect()}
    assert found == {"1": (12, 1, 4, 1), "3": (3, 1, 6, 5)}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in D.find_contamination(docs, none, run_folder(spark, "leaks")).collect()] == [(1, 2, 0, 0)]
    assert D.find_contamination(docs.limit(0), none, run_folder(spark, "leaks")).count() == 0
