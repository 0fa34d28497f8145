"""Keep or reject documents by rules learned from labelled examples.

Every document gets statistics computed in Spark SQL. Sequential covering
learns an ordered list of rules from the statistics of labelled documents: a
rule grows condition by condition on one part of the examples, is pruned on
the other, and the examples it covers leave before the next rule is learned.
The list becomes one conditional expression that a person can read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm.texts import let, share, words
from orderwatch.sources.tables import read_table

WINDOW = 8  # words in a passage that counts as repeated; a power of two
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
TRAINING_ROWS = 20_000  # labelled documents that rules are learned from, chosen by a hash of their id
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9  # of a rule on the examples that it was not grown on
THRESHOLDS = 64  # candidate thresholds per statistic

#: Statistics that rules may test.
FEATURES = ("word_length", "symbol_share", "duplicate_line_share", "repeated_share",
            "capital_share", "n_words")


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in an 8-word passage found at least twice."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        """Starts of passages whose neighbour in hash order is the same passage."""
        same = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"])
                        | ((i > 0) & (x["hash"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"])))
        return F.sort_array(F.transform(same, lambda x: x["start"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(pairs, repeats), covered))

    def joined(step: int) -> Callable[[Column], Column]:
        """Hashes of passages twice as long, from those that start ``step`` words apart."""
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    passages = F.transform(tokens, lambda word: F.xxhash64(word))
    for step in (2**i for i in range(WINDOW.bit_length() - 1)):
        passages = let(passages, joined(step))
    passages = F.slice(passages, F.lit(1), F.size(tokens) - WINDOW + 1)
    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(let(passages, count)).cast("long")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``STATISTICS`` and the shares of ``FEATURES``.

    A null text counts as empty and has zeros throughout.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    filled = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)).cast("long")

    measured = F.struct(
        let(words(whole), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("words"),
        let(filled, lambda lines: F.struct(
            F.size(lines).alias("all"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("again"))).alias("lines"))
    s = docs.withColumn("_measured", measured).withColumns({
        "n_symbols": count(r"[#*$%&|<>]"), "_capitals": count("[A-Z]")})
    s = s.withColumns({
        "n_words": F.col("_measured.words.n_words"), "word_chars": F.col("_measured.words.word_chars"),
        "n_dup_lines": F.col("_measured.lines.again"), "n_repeat_words": F.col("_measured.words.n_repeat_words")})
    return s.withColumns({
        "word_length": share(F.col("word_chars"), F.col("n_words")),
        "symbol_share": share(F.col("n_symbols"), F.col("n_words")),
        "duplicate_line_share": share(F.col("n_dup_lines"), F.col("_measured.lines.all")),
        "repeated_share": share(F.col("n_repeat_words"), F.col("n_words")),
        "capital_share": share(F.col("_capitals"), F.col("word_chars")),
    }).drop("_measured", "_capitals")


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, FEATURES.index(self.feature)]
        return column >= self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: np.ndarray) -> np.ndarray:
    covered = np.ones(len(values), dtype=bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _grow(values: np.ndarray, bad: np.ndarray) -> Rule:
    """Conditions added one by one, each with the greatest information gain for
    the bad examples it keeps, until only bad ones are covered."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and len(bad) and not bad.all():
        before, best, gain = np.log2(max(bad.mean(), 1e-9)), None, 1e-6
        for feature in FEATURES:
            column = values[:, FEATURES.index(feature)]
            for threshold in np.unique(np.quantile(column[bad], np.linspace(0, 1, THRESHOLDS), method="lower")) if bad.any() else ():
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    kept = condition.holds(values)
                    hits = int((kept & bad).sum())
                    new = hits * (np.log2(hits / kept.sum()) - before) if hits else 0.0
                    if new > gain:
                        best, gain = condition, new
        if best is None:
            break
        kept = best.holds(values)
        rule, values, bad = (*rule, best), values[kept], bad[kept]
    return rule


def learn_rules(values: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules, each covering mostly bad examples.

    Every third example judges what the others grew. Learning ends when a rule
    is not precise enough there. No bad examples give no rules.
    """
    rules: list[Rule] = []
    judge = np.arange(len(bad)) % 3 == 2
    while len(rules) < MAX_RULES and bad.any():
        rule = _grow(values[~judge], bad[~judge])

        def worth(rule: Rule) -> float:
            hit = bad[judge & _covers(rule, values)]
            return (2 * hit.sum() - len(hit)) / (len(hit) + 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = bad[judge & _covers(rule, values)]
        if not rule or len(hit) < 3 or hit.mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left = ~_covers(rule, values)
        values, bad, judge = values[left], bad[left], judge[left]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for a document that no rule rejects."""
    rejected = F.lit(False)
    for rule in reversed(rules):
        matches = F.lit(True)
        for condition in rule:
            matches = matches & condition.column()
        rejected = F.when(matches, True).otherwise(rejected)
    return ~rejected


def train(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules learned from at most ``TRAINING_ROWS`` labelled documents.

    ``labels`` has doc_id and quality (0 for bad, others good; null labels are
    ignored). Without labels there are no rules and everything is kept.
    """
    some = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    examples = with_statistics(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"))
    rows = examples.select("doc_id", "quality", *FEATURES).orderBy(F.xxhash64("doc_id"), *FEATURES).collect()
    values = np.array([r[2:] for r in rows], dtype=float).reshape(len(rows), len(FEATURES))
    return learn_rules(values, np.array([r.quality == 0 for r in rows], dtype=bool))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` (too short or mostly
    repetition) and ``kept`` (passes that test and every learned rule)."""
    rules = train(docs, labels)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return with_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_documents(docs, read_table(spark, folder, "labels")).select(
        "doc_id", *STATISTICS, "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns unchanged."""
    return judge_documents(docs, labels).where("kept").select(*docs.columns)
