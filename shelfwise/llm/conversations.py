"""Repairs the order of roles in conversations: an optional system turn, then user and assistant in turn, any number of times.

Each turn is kept, given the role that is due, or deleted; turns may be inserted.  The cheapest edits are a shortest path.
A path's weight is one integer: its high digits are the cost, and below them each edit has a digit at its own place, in the
order D, I, K, R, with zeros after the last.  The least integer is then the cheapest path, and the first in alphabetical order
among equally cheap ones.

A conversation is read twice in one sorted stream: first its roles and faults, which decide the edits, then its texts, to which
they are applied.  So a conversation of any length is repaired without holding its texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: The roles of a repaired conversation that may follow each role's initial, and the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: What each edit costs: delete, insert, keep, give another role.  A truncated turn that stays costs more.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5
#: A path that costs so much more than another can't win: the other could delete one turn and insert two, and go on like it.
SLACK = COSTS["D"] + 2 * COSTS["I"]
#: Places for edits in a weight, of three bits each.  When they are full, edits that all paths have passed become a rank.
PLACES, RANK = 256, 16
COST = 1 << 3 * PLACES + RANK
BLANKS = " \t\n\v\f\r"


class Turn(NamedTuple):
    """One edit of a conversation.  An inserted turn has no number, role or fault of its own; a deleted one has no new role."""

    edit: str
    turn: int | None
    old_role: str | None
    fault: str | None
    role: str | None
    text: str | None


@lru_cache(maxsize=4096)
def cheapest_edits(shape: str) -> str:
    """The edits of a conversation, given two characters a turn: its role's initial and its fault's (a blank if it has none)."""
    first = 0  # the place of the first edit that isn't part of the rank
    paths: dict[tuple[str, int], tuple[int, tuple | None]] = {("", 0): (0, None)}  # by last role and number of edits

    def extend(into: dict, role: str, length: int, path: tuple, edit: str, more: int = 0) -> None:
        weight = path[0] + (COSTS[edit] + more) * COST + (1 + "DIKR".index(edit) << 3 * (PLACES - 1 - length + first))
        if (role, length + 1) not in into or weight < into[role, length + 1][0]:
            into[role, length + 1] = weight, path[1]

    def insert() -> None:
        for _ in range(2):  # two turns lead from any role to any that can be inserted
            for (role, length), path in list(paths.items()):
                extend(paths, FOLLOWING[role][-1], length, path, "I")

    for initial, fault in zip(shape[::2], shape[1::2]):
        insert()
        after: dict = {}
        for (role, length), path in paths.items():
            extend(after, role, length, path, "D")
            if fault not in "bd":
                more = TRUNCATED * (fault == "t")
                extend(after, FOLLOWING[role][-1], length, path, "R", more)
                if initial in FOLLOWING[role]:
                    extend(after, initial, length, path, "K", more)
        most = (min(weight for weight, _ in after.values()) // COST + SLACK + 1) * COST
        paths = {at: path for at, path in after.items() if path[0] < most}
        if max(length for _, length in paths) - first > PLACES - 4:
            passed = min(length for _, length in paths) - first
            left = 3 * (PLACES - passed)
            ranks = {x: i for i, x in enumerate(sorted({weight % COST >> left for weight, _ in paths.values()}))}
            for at, (weight, past) in paths.items():
                edits = weight % COST >> left
                ranked = (ranks[edits] << 3 * PLACES) + (weight % (1 << left) << 3 * passed)
                paths[at] = weight // COST * COST + ranked, (past, edits % (1 << 3 * passed), passed)
            first += passed
    insert()
    weight, length, past = min((weight, length, past) for (role, length), (weight, past) in paths.items() if role in ("", "a"))
    found, part = [], (past, weight % (1 << 3 * PLACES) >> 3 * (PLACES - length + first), length - first)
    while part:
        part, edits, n = part
        found.append("".join("DIKR"[(edits >> 3 * place & 7) - 1] for place in reversed(range(n))))
    return "".join(reversed(found))


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, copy) of each turn, all turns of a conversation in one partition.

    A turn's fault is `blank`, else `duplicate` of an earlier turn's role and text, else `truncated` before the end of a sentence.
    """
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    written = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(written == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    return known.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def edited(rows: Iterable[tuple]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conversation with its edits in order, from rows (conv_id, reading, turn, role, text, fault) sorted by conversation and reading."""

    def apply(readings: Iterator) -> Iterator[Turn]:
        for reading, turns in readings:
            if reading == 0:
                edits = cheapest_edits("".join((role[:1] or " ") + (fault or " ")[0] for *_, role, _, fault in turns))
            elif reading == 1:
                last = ""
                for edit in edits:
                    _, _, turn, old, text, fault = (None,) * 4 + ("", None) if edit == "I" else next(turns)
                    role = None if edit == "D" else old if edit == "K" else ROLES[FOLLOWING[last][-1]]
                    last = role[0] if role else last
                    yield Turn(edit, turn, old, fault, role, text)

    for conversation, some in groupby(rows, itemgetter(0)):
        yield conversation, apply(groupby(some, itemgetter(1)))


def streamed(turns: DataFrame, result: Callable[[object, Iterator[Turn]], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that `result` makes of each conversation and its edits; `columns` says what follows the conversation's id."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}"
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        made = chain.from_iterable(result(conversation, edits) for conversation, edits in edited(rows))
        while some := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds.types)], schema=kinds)

    # Turns of equal number stand in the order of their roles and texts.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy"))
    rows = with_faults(turns).withColumn("place", place).withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1))))
    text = F.when(F.col("reading") == 1, F.col("text")).alias("text")
    return rows.sortWithinPartitions("conv_id", "reading", "place").select("conv_id", "reading", "turn", "role", text, "fault").mapInArrow(repair, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of `turns` (conv_id, turn, role, text and any other columns, which are left out).

    Returns (conv_id, place, edit, turn, old_role, fault, role, text); rows with a role are, by place, the repaired conversation.
    Turns are taken by number, those without one first.  A missing role or text is empty, a missing conv_id one more conversation.
    Repeated turns, and those without text, are deleted.  A role that isn't system, user or assistant stays if it begins like one that is due.
    """
    numbered = lambda conversation, edits: ((conversation, place, *edit) for place, edit in enumerate(edits))
    return streamed(turns, numbered, "place long, edit string, turn long, old_role string, fault string, role string, text string")


def summary(conversation: object, edits: Iterator[Turn]) -> Iterator[tuple]:
    """One row on a conversation's faults and edits; `repair_summaries` says what is in it."""
    faults, letters, digest, between = Counter(), [], sha256(), ""
    illegal = cost = distinct = 0
    first = last = before = None
    for edit, turn, old_role, fault, role, text in edits:
        letters.append(edit)
        cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if role is not None:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        if edit != "I":
            faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = last - first + 1 - distinct if distinct else 0
    yield conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(letters), digest.hexdigest()


def repair_summaries(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of each conversation that `repaired_turns` repairs.

    `gaps` counts the numbers missing between the first and the last turn, `illegal` the neighbouring turns whose roles don't
    follow each other.  `audit` has the initial of each edit, and the digest is that of the repaired turns as lines `role:text`.
    Conversations of `listed` (conv_id) that have no turns are reported as empty ones.
    """
    found = streamed(turns, summary, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    if listed is None:
        return found
    empty = {c: F.coalesce(c, F.lit(0)) for c in found.columns[1:-2]} | {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))}
    known = listed.select(F.col("conv_id").alias("known")).distinct()
    return known.join(found, F.col("known").eqNullSafe(F.col("conv_id")), "left").withColumns(empty).select(F.col("known").alias("conv_id"), *found.columns[1:])
