"""Repaired conversations against a search over all edits.  All turns here are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from shelfwise.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def all_edits(turns):
    """Every way to edit a few turns (role, fault) with up to two insertions, as (cost, letters, roles)."""

    @lru_cache(None)
    def from_turn(i, inserted):
        found = [(0, "", "")] if i == len(turns) else []
        if i < len(turns):
            role, fault = turns[i]
            options = [(2, "D", "")]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                options += [(more, "K", role[:1] or " ")] + [(1 + more, "R", r) for r in "ua"]
            found += [(a + b, x + y, r + s) for a, x, r in options for b, y, s in from_turn(i + 1, inserted)]
        if inserted < 2:
            found += [(5 + b, "I" + y, r + s) for r in "ua" for b, y, s in from_turn(i, inserted + 1)]
        return found

    return from_turn(0, 0)


def repaired_by_search(turns):
    """The summary of turns (turn, role, text) that are in order."""
    seen, marked = set(), []
    for _, role, text in turns:
        written = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not written else "duplicate" if (role, text) in seen else None if written[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, fault))
    cost, audit, _ = min(e for e in all_edits(tuple(marked)) if re.fullmatch("(s?(ua)+)?", e[2]))
    lines, rest = [], iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)[1:]
        if letter in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    numbers = [n for n, *_ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    count = [m[1] for m in marked].count
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_summaries_equal_a_search_over_all_edits(spark):
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why? ", "cut off", " \n", "", "é.", "ends in a wide space. ", "Well.\n\t"]
    talks = {}
    for talk in range(250):
        numbers = sorted(draw.sample(range(9), draw.randint(1, 4)))
        talks[talk] = [(None if n == 0 else n, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(texts)) for n in numbers]
    rows = [(talk, *turn) for talk, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    listed = spark.createDataFrame([(talk,) for talk in [*talks, 999, 999]], "conv_id long")
    got = {row[0]: tuple(row[1:]) for row in conversations.repair_summaries(spark.createDataFrame(rows, TURNS), listed).collect()}
    want = {talk: repaired_by_search(turns) for talk, turns in talks.items()} | {999: (0,) * 6 + ("", hashlib.sha256().hexdigest())}
    assert got == want


def test_insertions_are_weighed_like_any_edit(monkeypatch):
    monkeypatch.setattr(conversations, "COSTS", {"D": 7, "I": 2, "K": 0, "R": 9})
    monkeypatch.setattr(conversations, "SLACK", 40)
    conversations.cheapest_edits.cache_clear()
    try:
        assert conversations.cheapest_edits("u u ") == "KIKI"
        assert conversations.cheapest_edits("s a ") == "KIK"
        assert conversations.cheapest_edits("s ") == "KII"
    finally:
        conversations.cheapest_edits.cache_clear()


@pytest.mark.parametrize("shape", ["u a ", "u ", "a u ", "s s u a u ", "uta u a "])
def test_long_conversations_have_the_edits_of_full_width_weights(monkeypatch, shape):
    long = shape * 700
    settled = conversations.cheapest_edits(long)
    monkeypatch.setattr(conversations, "PLACES", 3 * len(long))
    monkeypatch.setattr(conversations, "COST", 1 << 9 * len(long) + conversations.RANK)
    conversations.cheapest_edits.cache_clear()
    assert settled == conversations.cheapest_edits(long)
    conversations.cheapest_edits.cache_clear()


def test_repaired_turns_are_in_order_and_whole(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, 2, "user", long, "x"), (1, 1, "system", "Be kind.", None), (1, 3, "user", "And?", "x"), (1, 3, "user", "And?", "x"), (2, None, None, None, None), (None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Hi.", "x")]
    found = conversations.repaired_turns(spark.createDataFrame(rows, TURNS + ", edit string")).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in found if r.role] == [
        (None, "K", "user", "Hi."), (None, "K", "assistant", "Hi."), (1, "K", "system", "Be kind."), (1, "K", "user", long), (1, "R", "assistant", "And?")]
    assert [(r.conv_id, r.fault) for r in found if r.edit == "D"] == [(1, "duplicate"), (2, "blank")]


def test_no_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversations.repaired_turns(nothing).count() == conversations.repair_summaries(nothing, nothing).count() == 0
