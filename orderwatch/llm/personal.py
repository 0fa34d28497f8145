"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find candidate spans. Those that pass the strict test of their kind
always count. The others are judged by weak supervision: a format, a gazetteer
and a context labeler vote on every span, expectation-maximisation estimates
from all votes how reliable each labeler is, and a logistic classifier trained
on the resulting probabilities decides. Only tables of vote counts reach the
driver; texts are read by Spark SQL functions alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm.storage import settled
from orderwatch.llm.texts import let, running_sums
from orderwatch.sources.tables import read_table

LABELERS = ("format", "gazetteer", "context")
CONTEXT = 40  # characters before a span that the context labeler reads
ACCEPT = 0.9  # least probability of a span that fails its strict test


def _in_octets(span: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return span.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z")


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    pattern: finds the spans; possessive, and it starts only where a run of its
      characters starts, so it takes linear time on any text
    sign: what every match contains, to pass over texts without it
    known: what the gazetteer labeler looks for in the span
    cue: words before a span that speak for this kind
    other: words before a span that speak against it
    """
    name: str
    pattern: str
    sign: str
    known: str
    cue: str
    other: str

    def strict(self, span: Column) -> Column:
        """The test that a span must pass to count whatever the labelers say."""
        if self.name == "ip":
            return _in_octets(span)
        if self.name == "card":
            return F.length(_digits(span)).between(16, 19) & F.call_function("luhn_check", _digits(span))
        if self.name == "phone":
            return F.length(_digits(span)).between(8, 15)
        return span.isNotNull()

    def plausible(self, span: Column) -> Column:
        """Format labeler: could a reader take the span for this kind at all?"""
        if self.name == "card":  # cards of 13 to 15 digits exist too
            return F.length(_digits(span)).between(13, 19) & F.call_function("luhn_check", _digits(span))
        if self.name == "phone":
            return F.length(_digits(span)).between(7, 15)
        return self.strict(span)


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", r"(?i)\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|nl|ch|at)\z",
         "mail|contact|write to|reach", "example|package|version"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         ".", r"\A(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
         r"\bip\b|address|host|server|login", "version|section|release|chapter"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         "", r"\A(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
         "card|visa|credit|payment|pay with", "order|isbn|invoice|serial|part|article"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         "+", r"\A\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
         r"phone|\btel\b|\bcall\b|mobile|fax|whatsapp", "score|total|sum|points"),
)


def votes(kind: Kind, span: Column, before: Column) -> Column:
    """What each labeler says: 1 for, -1 against, 0 nothing."""
    def vote(yes: Column, no: Column | None = None) -> Column:
        against = F.lit(-1) if no is None else F.when(no, -1).otherwise(0)
        return F.when(yes, 1).otherwise(against).cast("int")

    return F.struct(vote(kind.strict(span)).alias("format"), vote(span.rlike(kind.known)).alias("gazetteer"),
                    vote(before.rlike(kind.cue), before.rlike(kind.other)).alias("context"))


def _matches(kind: Kind, text: Column, use: Callable[[Column], Column], none: Column) -> Column:
    """``use`` of the matches of a kind, each with the text since the match
    before it (``gap``), and of the text after the last as a match without a
    span; ``none`` if there are no matches.

    Splitting a text at a pattern gives what lies between the matches.
    """
    def gaps(found: Column) -> Column:
        pieces = F.transform(F.split(text, kind.pattern), lambda gap, i: F.struct(
            gap.alias("gap"), F.get(found, i).alias("span"), F.lower(F.right(gap, F.lit(CONTEXT))).alias("before")))
        return F.when(F.size(found) == 0, none).otherwise(use(pieces))

    found = F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(1))
    return F.when(text.contains(kind.sign), let(found, gaps)).otherwise(none)


SPANS = f"array<struct<kind:int,start:int,end:int,votes:struct<{','.join(f'{x}:int' for x in LABELERS)}>>>"


def _candidates_of(number: int, text: Column) -> Column:
    kind = KINDS[number]

    def placed(pieces: Column) -> Column:
        def spans(ends: Column) -> Column:
            def span(piece: Column, i: Column) -> Column:
                end = F.get(ends, i)
                return F.when(kind.plausible(piece["span"]), F.struct(
                    F.lit(number).alias("kind"), (end - F.length(piece["span"])).alias("start"), end.alias("end"),
                    votes(kind, piece["span"], piece["before"]).alias("votes")))

            return F.array_compact(F.transform(pieces, span))

        lengths = F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["span"]), F.lit(0)))
        return let(running_sums(lengths), spans)

    return _matches(kind, text, placed, F.array().cast(SPANS))


def candidates(text: Column) -> Column:
    """All plausible spans of a text: kind (its place in ``KINDS``), start and
    end (exclusive) in characters, and the votes."""
    return F.concat(*[_candidates_of(number, text) for number in range(len(KINDS))])


def estimate(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """How likely a span with each pattern of votes is real, by
    expectation-maximisation over (kind, votes...) and their counts.

    It starts from the majority vote. Each labeler has one chance for every vote
    on real spans and one on false ones, smoothed by one count; each kind has
    its own share of real spans.
    """
    real = [0.9 if sum(votes[1:]) > 0 else 0.1 for votes, _ in counts]
    for _ in range(rounds):
        weights = [(n * p, n * (1 - p)) for (_, n), p in zip(counts, real, strict=True)]

        def chance(place: int, value: int, side: int, smooth: float, weights=weights) -> float:
            hit = sum(w[side] for (v, _), w in zip(counts, weights, strict=True) if v[place] == value)
            return (hit + 1) / (sum(w[side] for w in weights) + smooth)

        new = []
        for votes_, _ in counts:
            logs = [math.log(chance(0, votes_[0], side, len(KINDS)) * (sum(w[side] for w in weights) + 1))
                    + sum(math.log(chance(i, votes_[i], side, 3)) for i in range(1, len(votes_))) for side in (0, 1)]
            new.append(1 / (1 + math.exp(min(700.0, logs[1] - logs[0]))))
        real = new
    return real


def fit(counts: list[tuple[tuple[int, ...], int]], steps: int = 500) -> list[float]:
    """Weights of a logistic classifier, an intercept and one for each labeler,
    trained on the estimated probabilities. Without spans it accepts nothing."""
    weights = [0.0] * (1 + len(LABELERS))
    total = sum(n for _, n in counts)
    if not total:
        return [-10.0, *weights[1:]]
    wanted = estimate(counts)
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for (votes_, n), p in zip(counts, wanted, strict=True):
            features = (1, *votes_[1:])
            error = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, features, strict=True)))) - p
            slope = [s + error * x * n / total for s, x in zip(slope, features, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def accepted(vote: Column, weights: list[float]) -> Column:
    """True for a span that passes its strict test or convinces the classifier."""
    score = F.lit(weights[0])
    for name, weight in zip(LABELERS, weights[1:], strict=True):
        score = score + vote[name] * F.lit(weight)
    return (vote["format"] == 1) | (score >= math.log(ACCEPT / (1 - ACCEPT)))


def train(spans: DataFrame) -> list[float]:
    """Classifier weights from the votes on all spans of a corpus (``spans``: an
    array column of candidates). At most 108 rows of counts reach the driver."""
    each = spans.select(F.explode("spans").alias("s")).select("s.kind", "s.votes.*")
    rows = each.groupBy("kind", *LABELERS).count().orderBy("kind", *LABELERS).collect()
    return fit([(tuple(r)[:-1], r["count"]) for r in rows])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and ``spans``, an array of kind, start, end and strict,
    ordered by kind and start. A null text counts as empty and has none."""
    found = settled(docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("spans")))
    weights = train(found)
    kept = F.filter("spans", lambda s: accepted(s["votes"], weights))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        (s["votes"]["format"] == 1).alias("strict"))).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def listed(spans: Column) -> Column:
        name = F.array(*[F.lit(k.name) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k.name}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _masked_kind(kind: Kind, text: Column, weights: list[float]) -> Column:
    def shown(piece: Column) -> Column:
        hide = kind.plausible(piece["span"]) & accepted(votes(kind, piece["span"], piece["before"]), weights)
        span = F.when(hide, f"[{kind.name.upper()}]").otherwise(piece["span"])
        return F.concat(piece["gap"], F.coalesce(span, F.lit("")))

    return let(text, lambda t: _matches(kind, t, lambda pieces: F.array_join(F.transform(pieces, shown), ""), t))


def masked(text: Column, weights: list[float]) -> Column:
    """A text with each accepted span replaced by its kind in brackets."""
    for kind in KINDS:
        text = _masked_kind(kind, text, weights)
    return text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` brought up
    to date. Null texts stay null."""
    weights = train(docs.select(candidates(F.coalesce("text", F.lit(""))).alias("spans")))
    hidden = docs.withColumn("text", masked(F.col("text"), weights))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
