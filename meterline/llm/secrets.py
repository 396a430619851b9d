"""Secret scans with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams that any match must
contain. Postings tell which texts hold those trigrams; a rule's expression runs only on texts whose
postings satisfy its query. Rules without mandatory trigrams run on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table, stored
from meterline.operators.sizing import bounded_broadcast

parser = re._parser


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Listed in the order that decides between spans with the same start.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams, in lower case, of which at least one set must be in a text for ``pattern`` to match.

    An empty list means that the pattern has a match without any mandatory trigram.
    """
    def follow(items, states: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                states = {add(s, chr(value)) for s in states}
            elif name == "SUBPATTERN":
                states = follow(value[3], states)
            elif name == "BRANCH":
                states = {s for branch in value[1] for s in follow(branch, states)}
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                states = states | follow(value[2], states)
            elif name != "AT":  # a class or an open repetition: nothing certain follows on
                states = {(grams, "") for grams, _ in states}
        return states

    def add(state: tuple[frozenset[str], str], char: str) -> tuple[frozenset[str], str]:
        grams, tail = state
        tail = (tail + char.lower())[-3:]
        return (grams | {tail} if len(tail) == 3 else grams), tail

    options = {grams for grams, _ in follow(parser.parse(pattern), {(frozenset(), "")})}
    if frozenset() in options:
        return []
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def trigram_postings(texts: DataFrame, grams: list[str]) -> DataFrame:
    """One row per trigram of ``grams`` and text (``_key``) that holds it in any letter case."""
    held = [F.when(F.contains("_lower", F.lit(g)), F.lit(i)) for i, g in enumerate(grams)]
    return (texts.select("_key", F.lower("_text").alias("_lower"))
            .select("_key", F.explode(F.array_compact(F.array(*held))).alias("gram")))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]], grams: list[str]) -> DataFrame:
    """Intersect the postings: per text, the kinds of rule whose trigram query it satisfies."""
    wanted = [(kind, n, grams.index(g), len(option)) for kind, options in queries.items()
              for n, option in enumerate(options) for g in sorted(option)]
    # One row per trigram of the rules: as small as the rules are.
    query = F.broadcast(postings.sparkSession.createDataFrame(wanted, "kind string, option int, gram int, need int"))
    return (postings.join(query, "gram").groupBy("_key", "kind", "option")
            .agg(F.count_distinct("gram").alias("have"), F.first("need").alias("need")).where("have = need")
            .groupBy("_key").agg(F.collect_set("kind").alias("_kinds")))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end) of a rule's matches, leftmost first, in code points."""
    # What lies between the matches gives their places.
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"))
    span = "struct<start: int, order: int, end: int, long_enough: boolean>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["0"])
        end = begin + F.coalesce(F.length(p["1"]), F.lit(0))
        found = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                         (F.length(p["2"]) >= rule.least).alias("long_enough"))
        return F.struct(end.alias("at"), F.when(p["1"].isNull(), state["spans"])
                        .otherwise(F.array_append(state["spans"], found)).alias("spans"))

    parts = F.transform(parts, lambda p: F.struct(p["gap"].alias("0"), p["hit"].alias("1"), p["part"].alias("2")))
    spans = F.filter(F.aggregate(parts, start, step)["spans"], lambda s: s["long_enough"])
    return F.transform(spans, lambda s: F.struct(s["start"], s["order"], s["end"]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in every row of ``docs``: ``doc_id`` and ``spans``, (start, order, end) by start.

    ``order`` is the rule's place in ``rules``. A null text is empty and has no spans; other columns are
    ignored. Only built-in functions run, so no text leaves the executors' JVMs.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    grams = sorted({g for options in queries.values() for option in options for g in option})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).withColumn("_key", F.xxhash64("_text"))
    picked = stored(candidates(trigram_postings(texts, grams), queries, grams), "secret-candidates")
    joined = texts.join(bounded_broadcast(picked, picked.count()), "_key", "left")
    nothing = F.array().cast("array<struct<start: int, order: int, end: int>>")
    spans = [F.when(F.array_contains("_kinds", r.kind) if queries[r.kind] else F.col("_text").rlike(r.pattern),
                    rule_spans(F.col("_text"), r, i)).otherwise(nothing) for i, r in enumerate(rules)]
    return joined.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    rules = BASE_RULES + MORE_RULES
    found = find_secrets(read_table(spark, data_dir, "documents"), rules)
    kinds = F.array(*[F.lit(r.kind) for r in rules])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    orders = F.transform("spans", lambda s: s["order"])
    counts = [(F.size(orders) - F.size(F.array_remove(orders, i))).cast("long").alias(f"n_{r.kind}")
              for i, r in enumerate(BASE_RULES)]
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
