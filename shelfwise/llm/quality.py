"""Keeps documents whose letters and words are spread like those of a language.

Counts that need no model come first: a text that is too short or repeats itself fails.  For the others, the shares of
character classes and of common words are compared with those of each reference language by the Jensen-Shannon
distance.  The references are the mean shares over all documents of a language that pass the counts.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.expressions import BLANK, let, words_of
from shelfwise.session import scratch_path

#: The most common words of each reference language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words})
#: Character classes besides lower-case letters and white space; what is in none of these is a class of its own.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r".,;:!?", "mark": r"'\"()\[\]/_-", "symbol": r"#*$%&|<>{}=+~^@\\"}


def count_in(text: str, characters: str) -> Column:
    """How many characters of a class the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def character_counts() -> Column:
    """The text's characters by class, then its lower-case letters, white space and all others."""
    known = F.array(*(count_in("marked", characters) for characters in CLASSES.values()))
    others = lambda c: F.regexp_count("marked", F.lit(r"\S")) - F.aggregate(c, F.lit(0), add)
    return let(known, lambda c: F.concat(c, F.array(F.length("text") - F.length("marked"), F.length("text") - F.col("word_chars").cast("int"), others(c))))


def common_word_counts() -> Column:
    """How often the text has each word of VOCABULARY, and last how many other words it has."""
    common = F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(VOCABULARY)), "  "), F.lit(" "))
    count = lambda text, word: ((F.length(text) - F.length(F.replace(text, F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)).cast("int")
    counts = let(common, lambda text: F.array(*(count(text, word) for word in VOCABULARY)))
    return let(counts, lambda c: F.concat(c, F.array(F.size("words") - F.aggregate(c, F.lit(0), add))))


def window_hashes(size: int) -> Column:
    """A hash of each window of `size` words, a power of two: windows of twice the length are hashed from pairs of hashes."""

    def longer(hashes: Column, length: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, length + 1, F.size(h)), lambda x, y: F.xxhash64(x, y)))

    hashes, length = F.transform("words", lambda w: F.xxhash64(w)), 1
    while length < size:
        hashes, length = longer(hashes, length), 2 * length
    return F.slice(hashes, 1, F.greatest(F.size("words") - size + 1, F.lit(0)))


def repeated_words(size: int = 8) -> Column:
    """How many words stand in a window of `size` words that the text has at least twice."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, j: F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        reach = let(starts, lambda s: F.transform(s, lambda at, j: F.least(F.lit(size), F.coalesce(F.get(s, j + 1) - at, F.lit(size)))))
        return F.aggregate(reach, F.lit(0), add)

    return let(window_hashes(size), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def with_counts(documents: DataFrame) -> DataFrame:
    """The documents with the counts that need no reference and those to compare; a null text counts as an empty one."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        documents.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", words_of(F.col("text")))
        .withColumn("marked", F.regexp_replace("text", r"[\p{Ll} ]+", ""))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", count_in("marked", "#*$%&|<>").cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", repeated_words().cast("long"))
        .withColumn("base_failed", base_failed)
        .withColumn("characters", character_counts())
        .withColumn("common", common_word_counts())
        .drop("words", "marked")
    )


def references(counted: DataFrame, least_words: int) -> dict[str, list[list[float]]]:
    """For each reference language, the mean shares of character classes and of common words over all documents that pass the counts.

    Every document counts alike, so a few long ones can't move a reference.
    """
    passed = counted.where(F.col("lang").isin(list(COMMON_WORDS)) & ~F.col("base_failed") & (F.col("n_words") >= least_words))
    passed = passed.select("lang", *(shares(F.col(name)).alias(name) for name in ("characters", "common")))
    means = [F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(size))) for name, size in (("characters", len(CLASSES) + 3), ("common", len(VOCABULARY) + 1))]
    return {row[0]: list(row[1:]) for row in passed.groupBy("lang").agg(*means).collect()}


def shares(counts: Column) -> Column:
    """Counts as parts of their sum."""
    return let(F.greatest(F.aggregate(counts, F.lit(0), add), F.lit(1)), lambda total: F.transform(counts, lambda n: n / total))


def distance(counts: Column, reference: list[float]) -> Column:
    """The Jensen-Shannon distance between counts and reference shares: 0 for equal shares, 1 for disjoint ones."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(shares(counts), F.lit(reference), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), add), F.lit(0.0)))


def judged(documents: DataFrame, carried: list[str], far: float = 0.25, both: tuple[float, float] = (0.1, 0.22), least_words: int = 50, far_short: float = 0.3, least_chars: int = 100) -> DataFrame:
    """The columns of `documents` named in `carried`, with counts, `character_distance`, `word_distance` and `kept`.

    `documents` has `text` and `lang`; columns that aren't carried are left out.  Both distances are those of the nearest
    reference language.  A text is not kept if it fails the counts, if its characters are `far` from a language's, or if
    characters and words both exceed the distances in `both`.  One of fewer than `least_words` words says too little about
    its words; its characters alone are compared, by `far_short` as they vary more, if there are `least_chars`.  All that pass
    the counts are kept if no language has documents.  Repeated rows are judged alike.

    The counts are written to the shared folder, so texts are taken apart once for both the references and the verdicts.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "characters", "common"]
    own = F.struct(*carried).alias("own")
    folder = scratch_path(documents.sparkSession, "quality")
    with_counts(documents.select(own, "text", "lang")).select("own", "lang", *counts).write.parquet(folder)
    counted = documents.sparkSession.read.parquet(folder)
    languages = [*references(counted, least_words).values()]

    def nearest(name: str, k: int) -> Column:
        distances = [distance(F.col(name), reference[k]) for reference in languages]
        return F.array_min(F.array(*distances)) if distances else F.lit(0.0)

    strange = (F.col("character_distance") > far) | (F.col("character_distance") > both[0]) & (F.col("word_distance") > both[1])
    judged = counted.withColumn("character_distance", nearest("characters", 0)).withColumn("word_distance", nearest("common", 1))
    strange_short = (F.aggregate("characters", F.lit(0), add) >= least_chars) & (F.col("character_distance") > far_short)
    kept = ~F.col("base_failed") & ~F.when(F.col("n_words") < least_words, strange_short).otherwise(strange)
    return judged.select("own.*", *counts[:-2], "character_distance", "word_distance", kept.alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its word, symbol and repetition counts, whether they fail it, and whether it is kept."""
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
