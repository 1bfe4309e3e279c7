"""Finds personal data in texts: contact and payment data by their patterns, secrets by labelers that vote.

Emails, addresses, card and phone numbers have patterns and checks that settle them.  Secrets such as passwords and keys
have no pattern of their own.  Every string that could be one gets the votes of simple labelers: its shape, the word before
it, and how it is written there.  Expectation maximisation over the vote counts of the whole corpus estimates how reliable
each labeler is, and its estimates train the classifier that decides about every span.
"""

from __future__ import annotations

from math import exp, log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.expressions import in_parts, let, running

LOCAL = r"A-Za-z0-9._%+-"
#: A pattern for each kind of personal data, in the order in which spans with one start are listed.  Each begins where a run of
#: its characters does or the last match ended and never steps back within a run, so long runs take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Words that name a secret right before it.
SECRET_WORDS = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "key", "credential", "auth"]
#: The same, where more may be a part of the word; words like monkey don't name a key.
NAMES = rf"""(?:(?i:{"|".join(w for w in SECRET_WORDS if w not in ("key", "auth"))})|(?<![A-Za-z])(?i:key|auth)|Key|Auth)["']?\s{{0,8}}"""
#: Where a text names a secret.  Only texts that do are searched for named secrets.
NAMING = rf"[=:](?<={NAMES}[=:])"
#: What stands there: all up to the closing quote, or up to the next blank without the punctuation that ends a clause.  The
#: short looks back come first: they fail almost everywhere.
NAMED = rf"""(?<=[\s=:"'])(?<![^\s=:][\s"'])(?!["'\s])(?<={NAMES}[=:]\s{{0,8}}["']?)(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|\S*[^\s.,;)\]}}"'])"""
#: A string that could be a secret without being named: long, and with a digit.
LONG = r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
#: How the keys of well-known services begin.
KEY_STARTS = ["AKIA", "ghp_", "sk_live_", "xoxb-", "AIza"]


class Classifier(NamedTuple):
    """Decides by a weighted sum of a candidate's features whether it is a secret."""

    weights: list[float]
    bias: float


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def summand(i: Column, text: Column) -> Column:
        digit = F.substr(text, F.length(text) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return let(number, lambda n: F.aggregate(F.sequence(F.lit(0), F.length(n) - 1), F.lit(0), lambda s, i: s + summand(i, n)) % 10 == 0)


def valid(kind: str, match: Column) -> Column:
    """What a match must pass beyond its pattern."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(F.split(match, r"\."), lambda part: F.coalesce(F.right(part, F.lit(4)).try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return passes_luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """The pattern's matches with the places of their code points, `end` exclusive, and up to 24 characters before each."""
    gaps_and_finds = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["match"])), lambda a, b: a + b)
        found = lambda p, end: F.struct((end - F.length(p["match"])).alias("start"), end.alias("end"), p["match"].alias("match"), F.right(p["gap"], F.lit(24)).alias("before"))
        return F.zip_with(parts, ends, found)

    return let(F.filter(gaps_and_finds, lambda p: p["match"].isNotNull()), placed)


def spans_of(kind: str, order: int) -> Column:
    """The text's spans of one kind; texts without a character that all of its matches have are passed over."""
    sign = {"email": "@", "phone": "+"}.get(kind)
    possible = F.contains("text", F.lit(sign)) if sign else F.col("has_digit")
    found = F.transform(F.filter(matches(F.col("text"), PATTERNS[kind]), lambda m: valid(kind, m["match"])), lambda m: span(m, order, kind))
    return F.when(possible, found).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def span(match: Column, order: int, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(order).alias("kind_order"), match["end"].alias("end"), F.lit(kind).alias("kind"))


def candidates(text: Column) -> Column:
    """The strings of a text that could be secrets; null if there can be none."""
    return F.when(text.rlike(NAMING), matches(text, f"{NAMED}|{LONG}")).when(text.rlike("[0-9]"), matches(text, LONG))


def votes(candidate: Column) -> Column:
    """Each labeler's vote: 1 for a secret, 0 against one."""
    text, before = candidate["match"], F.lower(candidate["before"])
    regex = text.rlike(f"^(?:{'|'.join(KEY_STARTS)})|^[0-9a-f]{{16,}}$") | text.rlike("(?=.*[A-Z])(?=.*[a-z]).{20}")
    gazetteer = before.rlike(rf"(?:{'|'.join(SECRET_WORDS)})\W*$") | text.rlike(f"^(?:{'|'.join(KEY_STARTS)})")
    context = before.rlike(r"[=:]\s*[\"']?$") | text.rlike("^[A-Z0-9]{16,}$")
    return F.array(*(vote.cast("int") for vote in (regex, gazetteer, context)))


def features(candidate: Column) -> Column:
    """What the classifier sees of a candidate: the votes, and traits that no labeler looks at."""
    text = candidate["match"]
    traits = [F.length(text) >= 16, F.length(digits(text)) * 5 >= F.length(text), ~text.rlike("^[0-9/+_-]+$"), F.size(F.array_distinct(F.split(text, ""))) >= 8]
    return F.concat(votes(candidate), F.array(*(trait.cast("int") for trait in traits)))


def estimate(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """The chance that a candidate with each combination of votes is a secret (two-class expectation maximisation).

    Starts at the majority's verdict.  There are at most 2 ** labelers combinations, whatever the corpus.
    """
    chance = {v: 0.9 if 2 * sum(v) > len(v) else 0.1 for v in counts}
    for _ in range(steps):
        total = {c: sum(n * (chance[v] if c else 1 - chance[v]) for v, n in counts.items()) for c in (0, 1)}
        rate = {c: [(1 + sum(n * x * (chance[v] if c else 1 - chance[v]) for (v, n) in counts.items() for x in [v[i]])) / (2 + total[c]) for i in range(len(next(iter(counts))))] for c in (0, 1)}
        share = (1 + total[1]) / (2 + total[0] + total[1])
        odds = {v: log(share / (1 - share)) + sum(log((r1 if x else 1 - r1) / (r0 if x else 1 - r0)) for x, r1, r0 in zip(v, rate[1], rate[0])) for v in counts}
        chance = {v: 1 / (1 + exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return chance


def train(documents: DataFrame) -> Classifier | None:
    """The classifier for the candidates in all documents; None if there are none.

    Candidates are counted by their features, of which there are at most 2 ** 7 combinations.  Each combination is an example
    for both classes, weighted by the estimated chance of its votes.
    """
    found = documents.select(F.explode(candidates(F.col("text"))).alias("candidate")).groupBy(features(F.col("candidate")).alias("features")).count().collect()
    if not found:
        return None
    counts: dict[tuple[int, ...], int] = {}
    for row in found:
        counts[tuple(row.features[:3])] = counts.get(tuple(row.features[:3]), 0) + row["count"]
    chance = estimate(counts)
    examples = [([float(x) for x in row.features], float(label), row["count"] * weight) for row in found for p in [chance[tuple(row.features[:3])]] for label, weight in ((1, p), (0, 1 - p))]
    frame = documents.sparkSession.createDataFrame(examples, "features array<double>, label double, weight double").withColumn("features", array_to_vector("features"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(frame)
    return Classifier([float(w) for w in model.coefficients], float(model.intercept))


def secrets(classifier: Classifier | None, order: int) -> Column:
    """The text's candidates that the classifier takes for secrets."""
    if classifier is None:
        return F.array().cast(SPANS)
    score = lambda c: F.aggregate(F.zip_with(features(c), F.lit(classifier.weights), lambda x, w: x * w), F.lit(classifier.bias), lambda s, x: s + x)
    found = F.transform(F.filter(candidates(F.col("text")), lambda c: score(c) > 0), lambda c: span(c, order, "secret"))
    return F.coalesce(found, F.array().cast(SPANS))


def with_spans(documents: DataFrame) -> DataFrame:
    """The documents with `base_spans`, those that patterns settle, and `spans`, which also has secrets that overlap none of them.

    Both are ordered by start and kind.  A null or empty text has none.  All columns and repeated rows stay; there must be no
    column of those names yet.
    """
    classifier = train(documents)
    read = documents.withColumn("has_digit", F.coalesce(F.col("text").rlike("[0-9]"), F.lit(False)))
    base = F.sort_array(F.concat(*(F.coalesce(spans_of(kind, order), F.array().cast(SPANS)) for order, kind in enumerate(PATTERNS))))
    apart = lambda s, b: ~F.exists(b, lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"]))
    read = read.withColumn("base_spans", base).withColumn("added", secrets(classifier, len(PATTERNS)))
    added = let(F.col("base_spans"), lambda b: F.filter("added", lambda s: apart(s, b)))
    return read.withColumn("spans", F.sort_array(F.concat("base_spans", added))).drop("has_digit", "added")


def listed(spans: Column) -> Column:
    """The spans as kind:start:end, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that overlap, the first stands for both."""
    def pieces(ends: Column) -> Column:
        """What stands before each span that no earlier one reaches, as places in the text, and the span's kind."""
        reached = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        return F.filter(F.transform(spans, lambda s, i: F.struct(reached(i).alias("from"), s["start"].alias("to"), s["kind"].alias("kind"))), lambda p: p["from"] <= p["to"])

    def joined(some: Column) -> Column:
        """A few pieces in a row.  Finding a place takes as long as the text before it, so they are taken from a part of the text."""
        first = F.get(some, F.lit(0))["from"]
        part = F.substr(text, first + 1, F.element_at(some, -1)["to"] - first)
        return let(part, lambda near: F.array_join(F.transform(some, lambda p: F.concat(F.substr(near, p["from"] - first + 1, p["to"] - p["from"]), F.lit("["), p["kind"], F.lit("]"))), ""))

    def replaced(ends: Column) -> Column:
        rest = F.substr(text, F.element_at(ends, -1) + 1, F.length(text))
        return F.concat(let(pieces(ends), lambda all_pieces: F.array_join(F.transform(in_parts(all_pieces), joined), "")), rest)

    return F.when(F.size(spans) == 0, text).otherwise(let(running(F.transform(spans, lambda s: s["end"]), F.greatest), replaced))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many emails, addresses, card and phone numbers it has, a digest of where, and all spans."""
    found = with_spans(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
