"""A manifest of a data set: one digest for all of it, and for each record a proof that it belongs to it.

Records are the leaves of a tree in which every two neighbours become the digest of both.  Each part of the data set, such as a
language, has a tree of its own, and the parts' roots are the leaves of a last tree.

Trees are cut into blocks of some levels.  On the way up, a task reduces a block of nodes to one.  On the way down, each block's
nodes meet what stands outside the block on the path to the root, and one task then finishes the block: it reduces the nodes again,
joins the path within the block to that outside, and folds the received records along it.  No task has more than a block's nodes.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import number_rows
from shelfwise.session import scratch_path

#: What a document's digest is made of.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Levels of a tree that one task reduces at once, by default.
LEVELS = 12
#: Marks the place on a path at which a part's tree ends.
PART = "^"


def record_digest(*values: Column) -> Column:
    """The digest of a record: of each value the number of bytes, a colon and the value as text, or `-` for a missing one."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def layers(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """A block's nodes, and what they are reduced to level by level.  `size` counts the nodes of the whole tree on the first level."""
    found = [nodes]
    for _ in range(min(levels, (size - 1).bit_length())):
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        found.append(nodes)
    return found


def neighbour(layer: list[str], place: int) -> str:
    """The node that is reduced together with the one at `place`, after the side on which it stands; `=` if there is none."""
    if place % 2:
        return "<" + layer[place - 1]
    return ">" + layer[place + 1] if place + 1 < len(layer) else "="


def folded(node: str, path: list[str]) -> str:
    """The digest to which a node is reduced along a path."""
    for step in path:
        if step != PART:
            node = digest(step[1:], node) if step[0] == "<" else digest(node, step[1:])
    return node


def in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes with their `block`, by which they are dealt out: a large tree is spread over many tasks."""
    return nodes.withColumn("block", F.shiftright("place", levels)).repartition("tree", "block")


def reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """Each block as one node of the next level that is cut."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        tree, size, place = (int(block[c].iloc[0]) for c in ("tree", "size", "place"))
        (root,) = layers(block.sort_values("place")["digest"].tolist(), size, levels)[-1]
        return pd.DataFrame({"tree": [tree], "size": [-(-size >> levels)], "place": [place >> levels], "digest": [root]})

    up = in_blocks(nodes.select("tree", "size", "place", "digest"), levels).groupBy("tree", "block").applyInPandas(reduce, "tree long, size long, place long, digest string")
    return up.checkpoint()


def with_paths(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Nodes with their `path` to the root, and the digests that it leads to: `subroot`, `root`, and `folded_root` from `received`.

    `outer` (tree, place, path) has the paths of the nodes to which the blocks are reduced.
    """
    nodes = in_blocks(nodes if "received" in nodes.columns else nodes.withColumn("received", F.col("digest")), levels)
    outer = outer.select("tree", F.col("place").alias("block"), "path").repartition("tree", "block")

    def finish(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        found, above = layers(block["digest"].tolist(), int(block["size"].iloc[0]), levels), list(outside["path"].iloc[0])
        paths = [[neighbour(layer, i >> level) for level, layer in enumerate(found[:-1])] + above for i in range(len(block))]
        (top,) = found[-1]
        subroot = folded(top, above[: above.index(PART)]) if PART in above else None
        roots = [folded(received, path) for received, path in zip(block["received"], paths)]
        return block.assign(path=paths, subroot=subroot, root=folded(top, above), folded_root=roots)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes) + ", path array<string>, subroot string, root string, folded_root string"
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)


def manifest(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The place of each record in the manifest, and where what was received in its place leads.

    `records` has `part` and `key` of any type, `digest` of the record and `received`, that of the record as it was received.
    Returns part, key, digest, received, `path` (the proof: neighbours from the record to the root, each after `<` or `>`, the side on
    which it stands; `=` stands for none and `^` for the end of the part), `subroot`, `root` and `folded_root`.  Records of a part are ordered by key,
    missing ones last, and equal keys by digest; parts by name, a missing one first.  No records give no rows.
    A task takes a block of `levels` levels, 4096 records by default.
    """
    spark, folder = records.sparkSession, scratch_path(records.sparkSession, "manifest")
    # Texts are turned into digests once, before anything is sorted.
    records.select("part", "key", "digest", "received").write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    parts = digests.groupBy("part").agg(F.count(F.lit(1)).alias("size")).withColumn("named", F.col("part").isNotNull())
    parts = number_rows(parts, ["named", "part"], "tree", 0).drop("named").checkpoint()
    sized = digests.join(parts.withColumnRenamed("part", "name"), F.col("part").eqNullSafe(F.col("name"))).drop("name")
    numbered = number_rows(sized, ["tree", "key", "digest", "received"], "number", 0)
    firsts = numbered.groupBy("tree").agg(F.min("number").alias("first"))
    # As text, neither a missing value nor a large number changes on its way through a task.
    place = (F.col("number") - F.col("first")).alias("place")
    leaves = numbered.join(firsts, "tree").select("tree", "size", place, "digest", "received", *[F.col(c).cast("string").alias(c) for c in ("part", "key")])

    size, count = parts.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    # Each step up has the nodes of all trees that the step below was reduced to.
    steps = [leaves, reduced(leaves, levels)]
    while (size := -(-size >> levels)) > 1:
        steps.append(reduced(steps[-1], levels))
    tops = [steps.pop().select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("place"), "digest")]
    while count > 1:
        tops.append(reduced(tops[-1], levels))
        count = -(-count >> levels)

    paths = tops.pop().select("tree", "place", F.array().cast("array<string>").alias("path"))
    for nodes in reversed(tops):
        paths = with_paths(nodes, paths, levels)
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.array_prepend("path", F.lit(PART)).alias("path"))
    for nodes in reversed(steps[1:]):
        paths = with_paths(nodes, paths, levels)
    named = [F.col(c).cast(digests.schema[c].dataType).alias(c) for c in ("part", "key")]
    return with_paths(leaves, paths, levels).select(*named, "digest", "received", "path", "subroot", "root", "folded_root")


def document_proofs(documents: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Whether each document, as it was received, belongs to the manifest of all documents, whose parts are languages.

    `documents` has FIELDS, and `received`, a struct of the same fields with what was received.  Any of them may be missing; other
    columns are left out.  Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified, path): `leaf` is the document's digest,
    `proof_sha256` that of the neighbours on its path, and a document is verified if what was received leads to the root.
    """
    whole, received = ([F.col(prefix + name) for name in FIELDS] for prefix in ("", "received."))
    records = documents.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), record_digest(*whole).alias("digest"), record_digest(*received).alias("received"))
    neighbours = F.filter("path", lambda step: F.length(step) > 1)
    proof = F.sha2(F.array_join(F.transform(neighbours, lambda step: F.substr(step, F.lit(2))), ""), 256)
    return manifest(records, levels).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "path")
