"""Finds licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and comment signs.  The canonical form drops all of
these.  Wherever a document has the first words of a known text, the digest of as many characters as that text has is compared
with the known one.  So a notice within a sentence is found as well as a full licence amid other text, however it is wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.expressions import let, running

#: Licence notices by SPDX identifier, as their publishers word them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: Spellings that licence matching guidelines treat as equal, and the one used here.
SPELLINGS = [("licence", "license"), ("licenced", "licensed"), ("organisation", "organization"), ("whilst", "while"), ("noncommercial", "non commercial"), ("ver", "version"), ("v", "version"), ("copyright  owner", "copyright  holder")]
#: Longer texts: SPDX identifier, and the first words, length and digest of the canonical form.  Each text is the part that all
#: copies share, without names, addresses and appendices.
TEXTS = [
    ("MIT", "permission is hereby granted free", 988, "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c"),
    ("BSD-2-Clause", "redistributions of source code must", 1055, "23d2e94fb2b9a6b7642bc9e7b06bb9bf0232a8465e4f77f4e44f57a5f04e3c8b"),
    ("BSD-2-Clause", "redistributions of source code must", 1053, "2f211ef99fd2805c0bdee535418547548074288dbcd51269bd53b33dbb181cfa"),
    ("BSD-3-Clause", "nor the names of its", 875, "6699c432fdd783246c7e7f7a010d041395e8569aec39557394d795fb96e4297c"),
    ("Apache-2.0", "terms and conditions for use", 8802, "fb388936c12fba660a278043424b3f9a17c6b2e536674e390813ac3d06e7e73a"),
    ("GPL-2.0", "terms and conditions for copying", 11794, "404d0fa7f4182a1ff4dc62e3d60300708a2c69f97bdd7ecf6f6dbef608da7a09"),
    ("GPL-3.0", "terms and conditions 0 definitions", 27605, "04262fba2959e57aa1f32dd635b7cd2b84b6e83a6fa26338f8ef193b2d0d2b60"),
    ("LGPL-2.1", "terms and conditions for copying", 17641, "46af65af0466e127606dfbe8082be71cd79886105c96974f9282e4b3ded9f227"),
    ("LGPL-3.0", "this version of the gnu", 6930, "3c109b32fc12cedb18f514c338498353cbbafbc7ad3aa3aed8c864396943f25a"),
    ("MPL-2.0", "1 definitions 1 1 contributor", 13626, "8f27174c93cb7f68399e5e71af858fdef9c2151b9de96b0dd9bab40a165711b3"),
    ("ISC", "permission to use copy modify", 679, "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a"),
]


def canonical(text: Column) -> Column:
    """Lower case, without punctuation, with single spaces and one spelling of each word."""
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "  ")), F.lit(" "))
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(text, " +", " "))


def without_copyright_lines(text: Column) -> Column:
    return F.regexp_replace(text, r"(?im)^[^\p{L}\n]*(?:copyright|\(c\)|©).*$", " ")


def digests(texts: DataFrame) -> DataFrame:
    """(license, start, size, digest) of `texts` (license, text): the canonical form's first five words, length and digest."""
    forms = texts.select("license", canonical(F.col("text")).alias("form")).where("form != ''")
    return forms.select("license", F.regexp_extract("form", r"^\S+(?: \S+){0,4}", 0).alias("start"), F.length("form").alias("size"), F.sha2("form", 256).alias("digest"))


def places(form: Column, starts: list[str]) -> Column:
    """Where one of the `starts` follows a space: how many characters stand before it, and the text from there to the next place."""
    marked = F.split(form, f"(?= (?:{'|'.join(starts)}) )")
    later = lambda pieces: F.slice(pieces, 2, F.greatest(F.lit(0), F.size(pieces) - 1))
    ends = lambda pieces: running(F.transform(pieces, F.length), lambda a, b: a + b)
    return let(marked, lambda pieces: F.filter(F.zip_with(ends(pieces), later(pieces), lambda at, piece: F.struct(at.alias("at"), piece.alias("piece"))), lambda p: p["piece"].isNotNull()))


def possible_copies(form: Column, place: Column, lengths: list[tuple[str, int]]) -> Column:
    """(size, digest) of the stretch that each known text, given by its start and length, would take up from a place on."""
    known = F.array(*[F.struct(F.lit(f" {start} ").alias("start"), F.lit(size).alias("size")) for start, size in lengths])
    stretch = lambda text: let(F.substr(form, place["at"] + 2, text["size"] + 1), lambda unit: F.struct(
        text["size"].alias("size"), F.when(unit.endswith(" "), F.sha2(F.rtrim(unit), 256)).alias("digest")))
    return F.transform(F.filter(known, lambda text: F.startswith(F.concat(place["piece"], F.lit(" ")), text["start"])), stretch)


def license_matches(documents: DataFrame, notices: DataFrame, texts: list[tuple[str, str, int, str]] = TEXTS) -> DataFrame:
    """(doc_id, license, n_lines, whole_text): the licences found in each document.

    `notices` has `license` and `text`; `texts` are digests of longer texts.  Both are lists that people keep, so they fit a
    broadcast at any size of the corpus.  `n_lines` counts the lines in which a copy begins, one for each copy; `whole_text`
    says that the document is nothing else but copyright lines.  Null and empty texts match nothing.  Rows that repeat a doc_id
    count together.
    """
    more = documents.sparkSession.createDataFrame(texts, "license string, start string, size int, digest string")
    known = digests(notices).unionByName(more).distinct()
    lengths = sorted((row.start, row["size"]) for row in known.select("start", "size").distinct().collect())
    read = documents.select("doc_id", "text", F.concat(F.lit("| "), canonical(F.col("text")), F.lit(" ")).alias("form"))
    begun = read.withColumn("places", places(F.col("form"), sorted({start for start, _ in lengths})))
    # The form is made once for each document, not for each place.
    copies = let(F.col("form"), lambda form: F.flatten(F.transform("places", lambda place: possible_copies(form, place, lengths))))
    # Only digests are joined; neither texts nor their canonical forms are copied for each.
    rest = F.when(F.size("places") > 0, F.length(canonical(without_copyright_lines(F.col("text")))))
    each = begun.withColumn("rest", rest).select("doc_id", "rest", F.inline(copies))
    found = each.join(F.broadcast(known.drop("start")), ["size", "digest"])
    whole = F.col("rest") <= F.col("size")
    return found.groupBy("doc_id", "license").agg(F.count(F.lit(1)).alias("n_lines"), F.max(whole).alias("whole_text"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licences that stand in each document."""
    return license_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.createDataFrame(NOTICES, "license string, text string"))
