"""Finding secrets in texts through an inverted index of trigrams.

A rule is a regular expression. From each, `trigram_query` derives the letter
triples that every match must hold, as an AND of ORs of sets. The index posts
each document under the triples that occur in it and that some rule asks for;
intersecting the postings leaves the candidates of a rule, and the expression
runs on those alone. A rule that has no mandatory triples runs on every text.

Everything is built from DataFrame functions, so no row leaves the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MOST_STRINGS = 200


@dataclass(frozen=True)
class Rule:
    """What a secret of one kind looks like.

    pattern: a regular expression that reads the same in Java and Python.
    group, least: a match counts only if this group has so many characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# What follows the heading of a private key. Possessive repeats keep Java from recursing on long keys.
_TO_END = r"(?:[^-]|-(?!----(?:BEGIN|END)))*+-----END [A-Z ]*PRIVATE KEY-----"
# Without an END line: the headers of an encrypted key, then long runs of base64, and shorter ones that start a line
# (whose end may be written as \n) and are no word of a sentence.
_HEADERS = r"(?:[ \t\r\n\\]++(?:r\\)?+n?+(?:Proc-Type|DEK-Info):[ ]?[^ \t\r\n\\]++)*+"
_LONG_RUN = r"[ \t\r\n\\\"'>#]++(?:r\\)?+[A-Za-z0-9+/=]{20,}+"
_SHORT_LINE = r"[ \t\"']*+(?:\\r)?+(?:\\(?=n)|\r?\n)[ \t\"'>#]*+(?![A-Za-z]++[,.:;!?]?[ \t]++[^ \t\r\n])[A-Za-z0-9+/=]++"

MORE_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_TO_END}|{_HEADERS}(?:{_LONG_RUN}|{_SHORT_LINE})*+)"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case triples that a text with a match of `pattern` must hold.

    Returns clauses that all hold; a clause holds if all triples of one of its
    sets occur. Without clauses, the pattern says nothing about triples.
    """
    clauses, run = [], {""}
    for part in [*_flat(re._parser.parse(pattern)), None]:
        found = None if part is None else _strings(part)
        if found is not None and len(run) * len(found) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, found)}
            continue
        if min(map(len, run)) >= 3:
            sets = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in run}
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
        run = found or {""}
    return clauses


def _flat(parts) -> list:
    """The parts of a sequence, with those of its groups in place."""
    out = []
    for op, value in parts:
        out += _flat(value[-1]) if str(op) == "SUBPATTERN" else [(op, value)]
    return out


def _strings(part) -> set[str] | None:
    """All strings that a part of an expression matches, or None if they are many or unknown."""
    op, value = str(part[0]), part[1]
    if op == "LITERAL":
        return {chr(value)}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v) for _, v in value}
    if op == "BRANCH":
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op == "MAX_REPEAT" and value[1] == 1:
        found = _sequence(value[2])
        return found and (found | {""} if value[0] == 0 else found)
    return None


def _sequence(parts) -> set[str] | None:
    run = {""}
    for part in _flat(parts):
        found = _strings(part)
        if found is None or len(run) * len(found) > _MOST_STRINGS:
            return None
        run = {a + b for a, b in product(run, found)}
    return run


def post_trigrams(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, doc_id) for each of `trigrams` that occurs in a document, in any case."""
    # A look-ahead matches without consuming, so overlapping triples are all found.
    anywhere = "(?i)(?=(" + "|".join(map(re.escape, sorted(trigrams))) + "))"
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(anywhere), F.lit(1)), F.lower))
    return docs.select("doc_id", F.explode(found).alias("trigram")).select("trigram", "doc_id").distinct()


def find_candidates(postings: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """Intersect the postings for each rule: doc_id and the array `kinds` of rules that may match there."""
    held = F.col("held")
    holds = lambda s: F.size(F.array_intersect(held, F.array(*map(F.lit, sorted(s))))) == len(s)
    any_of = lambda conditions: _fold(conditions, Column.__or__)
    kinds = [
        F.when(_fold([any_of([holds(s) for s in clause]) for clause in clauses], Column.__and__), F.lit(kind))
        for kind, clauses in queries.items()
    ]
    by_document = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    return by_document.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _fold(conditions: list[Column], join) -> Column:
    first, *rest = conditions
    for c in rest:
        first = join(first, c)
    return first


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """All matches of a rule, leftmost first, as an array of (start, rank, end, kind) in code points.

    Splitting by the pattern gives the text between matches, so the places
    follow from the lengths.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
    )
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state, m):
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(m["part"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(found, begin, step, lambda s: s["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...], folder: str, name: str = "secrets") -> DataFrame:
    """Find the secrets of every whole text.

    docs: doc_id, text and any other columns. folder: a new shared folder, for
    the index. Returns the rows of `docs` with one more column, `name` (a new
    name): an array of (start, rank, end, kind) by start and then by the order
    of `rules`; places count code points, ends are exclusive. A null or empty
    text has none. Rows that share a doc_id are each searched.
    """
    spark = docs.sparkSession
    columns = [F.col(f"`{c}`") for c in docs.columns]
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for s in clause for t in s})
    kinds = f"{name}_kinds"
    if trigrams:
        post_trigrams(docs, trigrams).write.parquet(f"{folder}/postings")
        find_candidates(spark.read.parquet(f"{folder}/postings"), queries).write.parquet(f"{folder}/candidates")
        candidates = spark.read.parquet(f"{folder}/candidates").toDF(f"{name}_doc_id", kinds)
        docs = docs.join(candidates, docs["doc_id"].eqNullSafe(candidates[f"{name}_doc_id"]), "left")
    found = []
    for rank, rule in enumerate(rules):
        spans = matches(F.col("text"), rule, rank)
        found.append(F.when(F.array_contains(kinds, rule.kind), spans) if rule.kind in queries else spans)
    return docs.select(*columns, F.array_sort(F.flatten(F.array_compact(F.array(*found)))).alias(name))


def describe(secrets: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, secrets: Column) -> Column:
    """`text` with every character of a secret replaced by `*`; overlapping spans do no harm."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state, s):
        start = F.greatest(state["at"], s["start"])
        end = F.greatest(state["at"], s["end"])
        out = F.concat(state["out"], F.substring(text, state["at"] + 1, start - state["at"]), F.repeat(F.lit("*"), end - start))
        return F.struct(end.alias("at"), out.alias("out"))

    masked = F.aggregate(secrets, begin, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)
