"""Repairs of small made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import re

import pytest

from tokomart.llm import turns

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The least cost and the first audit in ASCII, by trying partial edits in that order."""
    seen, faults = set(), []
    for role, text in rows:
        sign = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not sign else "duplicate" if (role, text) in seen else "truncated" if sign not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, initials, result = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in result)
        state = (i, initials[-1:], len(initials) > 0)
        if state in done or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        done.add(state)
        options = [("I", speaker, "") for speaker in ("user", "assistant")]
        if i < len(rows):
            role, text = rows[i]
            options.append(("D", None, ""))
            if faults[i] not in ("blank", "duplicate"):
                options += [("K", role, text), ("R", "user", text), ("R", "assistant", text)]
        for edit, speaker, text in options:
            extra = 3 * (edit in "KR" and faults[i] == "truncated")
            heapq.heappush(queue, (cost + COST[edit] + extra, audit + edit, i + (edit != "I"),
                                   initials + (speaker[:1] or "?" if speaker is not None else ""),
                                   result + (((speaker, text),) if speaker is not None else ())))


@pytest.fixture
def conversations(rng):
    # Invented turns: broken on purpose.
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", "Yes. \n", "So…", "Again."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return {n: [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.") for i in range(rng.randrange(1, 14))]
            for n in range(250)}


@pytest.mark.parametrize("block", [2, turns.BLOCK])
def test_edits_are_the_cheapest_and_first_in_ascii(conversations, block, monkeypatch):
    monkeypatch.setattr(turns, "BLOCK", block)
    for rows in conversations.values():
        seen, judged = set(), []
        for role, text in rows:
            sign = text.rstrip(" \t\n\v\f\r")[-1:]
            judged.append(turns.Turn(role, "blank" if not sign else "duplicate" if (role, text) in seen else
                                     "truncated" if sign not in ".!?" else None))
            seen.add((role, text))
        marks = [*turns.checkpoints(reversed(judged))][::-1]
        audit, place, start = "", turns.START, 0
        for i, after in enumerate(marks):
            if after:
                found, place = turns.walk(judged[start:i + 1], after, place, i + 1 == len(judged))
                audit += "".join(edit for own in found for edit, _ in own)
                start = i + 1
        assert audit == cheapest(rows)[1]


def test_conversations_are_repaired_and_summed(spark, conversations):
    rows = [(n, 2 * i if i else None, *row, "x") for n, turns_ in conversations.items() for i, row in enumerate(turns_)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, row string").repartition(7)
    found = {row.conv_id: row for row in turns.summarise(turns.repair(table)).collect()}
    assert found.keys() == conversations.keys()
    for n, expected in conversations.items():
        cost, audit, repaired = cheapest(expected)
        assert (found[n].cost, found[n].audit) == (cost, audit)
        assert found[n].repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest()
        assert found[n].gaps == max(0, len(expected) - 2)
        initials = [role[:1] for role, _ in expected]
        assert found[n].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_a_long_conversation_keeps_few_checkpoints(spark):
    n = 30_000
    marks = [after for after in turns.checkpoints(turns.Turn("user", None) for _ in range(n)) if after]
    assert len(marks) < 2 * n**0.5
    table = spark.range(n).selectExpr("'a' conv_id", "id turn", "'user' role", "concat('Turn ', id, '.') text")
    found = turns.summarise(turns.repair(table)).first()
    assert (found.cost, len(found.audit), found.illegal) == (3 * n // 2, n, n - 1)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, None), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = turns.summarise(turns.repair(table)).first()
    assert (found.blank, found.duplicate, found.gaps, found.audit) == (2, 1, 0, "DKDDI")
    assert found.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
    assert turns.summarise(turns.repair(table.limit(0))).count() == 0
