"""Repairs the turns of broken conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn. Blank and repeated turns are deleted; turns can also be
deleted, given another speaker or inserted, each at a price. The cheapest edits come
from dynamic programming over the turns, last turn first. Its costs are kept
only at checkpoints that lie further apart the more there are, about the square
root of all turns; the way forward then computes one block of turns at a time anew.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokomart.llm.staging import Stage

#: What a change costs: another speaker, a deleted turn, an inserted one, and a cut-off text that stays.
SPEAKER, DELETED, INSERTED, CUT_OFF = 3, 4, 3, 3
#: Places in a conversation: its start, after the system, after a user, after an assistant. It may end at the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place that an initial leads to.
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Who speaks next at each place when a turn is inserted or given another speaker.
NEXT = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: Costs to finish at each place once all turns are done.
END = (0, 2 * INSERTED, INSERTED, 0)
#: Turns before the first checkpoint.
BLOCK = 64
#: Rows that a task turns into Python objects at a time.
BATCH = 2_000
#: A character other than a blank.
SIGN = r"[^\x20\x09-\x0D]"


class Turn(NamedTuple):
    role: str
    fault: str | None


def choices(turn: Turn, place: int, after: tuple) -> list[tuple[str, int, int]]:
    """What can be done with a turn at a place: the edit's initial, the cost from there to the end, and the next place."""
    found = [("D", DELETED + after[place], place)]
    if turn.fault in (None, "truncated"):
        extra = CUT_OFF * (turn.fault is not None)
        kept = STEPS.get((place, turn.role[:1]))
        if kept is not None:
            found.append(("K", extra + after[kept], kept))
        spoken = STEPS[place, NEXT[place][0]]
        found.append(("R", SPEAKER + extra + after[spoken], spoken))
    return found


@functools.lru_cache(100_000)
def costs_before(turn: Turn, after: tuple) -> tuple:
    """The least cost to the end from each place before a turn, given those after it."""
    start, system, user, assistant = (min(cost for _, cost, _ in choices(turn, place, after)) for place in range(4))
    user, assistant = min(user, INSERTED + assistant), min(assistant, INSERTED + user)
    return min(start, INSERTED + user), min(system, INSERTED + user), user, assistant


def checkpoints(turns: Iterable[Turn]) -> Iterator[tuple | None]:
    """For turns from last to first: the costs after a turn where a block of turns ends, else None."""
    costs, passed, size = END, BLOCK, BLOCK
    for turn in turns:
        if passed == size:
            passed, size = 0, size + 1
            yield costs
        else:
            yield None
        passed += 1
        costs = costs_before(turn, costs)


def walk(block: list[Turn], after: tuple, place: int, last: bool) -> tuple[list[list[tuple[str, str | None]]], int]:
    """The cheapest edits of a block's turns that come first in ASCII, and the place behind them.

    ``after`` has the costs behind the block. Each edit is an initial and the
    speaker it gives. A turn's edits are the turns inserted before it and its own;
    those of the conversation's ``last`` turn also the ones inserted behind it.
    """
    costs = [after]
    for turn in reversed(block):
        costs.append(costs_before(turn, costs[-1]))
    found = []
    for turn in block:
        before, own, edit = costs.pop(), [], "I"
        while edit == "I":
            speaker = NEXT[place]
            following = STEPS[place, speaker[0]]
            possible = [*choices(turn, place, costs[-1]), ("I", INSERTED + before[following], following)]
            edit, _, place = min(choice for choice in possible if choice[1] == before[place])
            own.append((edit, {"D": None, "K": turn.role}.get(edit, speaker)))
        found.append(own)
    while last and END[place]:
        found[-1].append(("I", NEXT[place]))
        place = STEPS[place, NEXT[place][0]]
    return found, place


def _faults(stage: Stage, turns: DataFrame, key: str) -> DataFrame:
    """Each turn's first fault. Only the first of equal turns (role and text) of a conversation is no duplicate."""
    turns = stage.keep(turns.withColumn("row", F.monotonically_increasing_id())
                       .withColumn("same", F.sha2(F.to_json(F.struct("role", "text")), 256)))
    firsts = turns.groupBy(key, "same").agg(F.min(F.struct("turn", "row"))["row"].alias("row")).select("row", F.lit(True).alias("first"))
    trimmed = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    fault = (F.when(~F.col("text").rlike(SIGN), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return turns.join(firsts, "row", "left").withColumn("fault", fault).drop("first", "same")


def _by_conversation(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[Iterator[dict]]:
    rows = (row for batch in batches for part in range(0, len(batch), BATCH) for row in batch.slice(part, BATCH).to_pylist())
    for _, turns in itertools.groupby(rows, key=lambda row: row[key]):
        yield turns


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, BATCH)):
        yield pa.RecordBatch.from_pylist(part, schema)


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its fault and its edits.

    Columns: the key, turn, role, text, row (its number), fault (blank, duplicate,
    truncated or null) and edits, an array of (edit, role): an I for each turn
    inserted before this one, then K (kept), R (given to the speaker whose turn it
    is) or D (deleted, no role); a conversation's last turn may have further Is. Of
    equally cheap edits, those first in ASCII are taken. A conversation's turns come one
    after the other in one partition: null numbers first, equal ones by role, text
    and row. A null role or text becomes one space, and other columns are left out.
    However long a conversation is, a task holds only a block of about the square
    root of its turns.
    """
    stage = Stage(turns.sparkSession, "turns")
    filled = lambda name, column: F.coalesce(F.col(column), F.lit(" ")).alias(name)
    judged = stage.keep(_faults(stage, turns.select(F.col(key), F.col(turn).cast("bigint").alias("turn"), filled("role", role),
                                                    filled("text", text)), key))
    order = [F.col(c) for c in ("turn", "role", "text", "row")]
    after = pa.schema([("row", pa.int64()), ("after", pa.list_(pa.int64()))])

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked() -> Iterator[dict]:
            for rows in _by_conversation(batches, key):
                rows, again = itertools.tee(rows)
                for costs, row in zip(checkpoints(Turn(r["role"], r["fault"]) for r in again), rows):
                    if costs:
                        yield {"row": row["row"], "after": costs}

        yield from _batched(marked(), after)

    last_first = judged.repartition(key).sortWithinPartitions(key, *[c.desc() for c in order])
    kept = stage.keep(last_first.select(key, "role", "fault", "row").mapInArrow(backwards, "row bigint, after array<bigint>"))

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[dict]:
            for rows in _by_conversation(batches, key):
                block, place, row = [], START, next(rows)
                while row:
                    following = next(rows, None)
                    block.append(row)
                    if row["after"]:
                        found, place = walk([Turn(r["role"], r["fault"]) for r in block], tuple(row["after"]), place, not following)
                        yield from ({**r, "edits": [{"edit": e, "role": speaker} for e, speaker in own]} for r, own in zip(block, found))
                        block = []
                    row = following

        yield from _batched(edited(), result)

    columns = StructType([*judged.schema, *StructType.fromDDL("edits array<struct<edit:string,role:string>>")])
    result = to_arrow_schema(columns)
    marked = judged.join(kept, "row", "left").select(*judged.columns, "after")
    return marked.repartition(key).sortWithinPartitions(key, *order).mapInArrow(forwards, columns)


def summarise(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """The faults and the repair of each conversation, from the rows of ``repair`` as they come.

    Columns: the key; gaps (numbers missing between the least and the greatest
    turn); blank, duplicate, truncated (turns with that first fault); illegal
    (neighbours that don't follow each other in a sound conversation); cost; audit (the
    initials of all edits); repaired_sha256 (of the repaired turns as role:text, joined
    by line feeds).
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for rows in _by_conversation(batches, key):
                total = dict.fromkeys(counts, 0)
                audit, digest, previous, joint = [], hashlib.sha256(), None, ""
                for row in rows:
                    if row["fault"]:
                        total[row["fault"]] += 1
                    if previous:
                        total["illegal"] += previous["role"][:1] + row["role"][:1] not in ("su", "ua", "au")
                        if previous["turn"] is not None:
                            total["gaps"] += max(0, row["turn"] - previous["turn"] - 1)
                    for edit in row["edits"]:
                        audit.append(edit["edit"])
                        total["cost"] += {"I": INSERTED, "R": SPEAKER, "D": DELETED, "K": 0}[edit["edit"]]
                        total["cost"] += CUT_OFF * (edit["edit"] in "KR" and row["fault"] == "truncated")
                        if edit["edit"] != "D":
                            text = "" if edit["edit"] == "I" else row["text"]
                            digest.update(f"{joint}{edit['role']}:{text}".encode())
                            joint = "\n"
                    previous = row
                yield {key: previous[key], **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        yield from _batched(conversations(), result)

    columns = StructType([repaired.schema[key], *StructType.fromDDL(", ".join(f"{c} bigint" for c in counts)),
                          *StructType.fromDDL("audit string, repaired_sha256 string")])
    result = to_arrow_schema(columns)
    return repaired.mapInArrow(summed, columns)
