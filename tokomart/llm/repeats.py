"""Passages that documents share, byte for byte, found with suffix arrays.

Every string of the least length is assigned to a part of the job by the smallest
hash among its short substrings, so equal strings meet whatever surrounds them,
and neighbouring strings mostly travel together as one segment of text. Each part
sorts the suffixes of its segments, scans the lengths of their common prefixes
with a stack, which gives the tree of common-prefix intervals, and takes the
intervals that are preceded by different bytes: the maximal repeats, with all
their occurrences.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage
from tokomart.llm.words import ranges, slices

#: Bytes whose hashes decide where a string goes.
GRAM = 12
#: Bytes of text that one task cuts at a time, and that one part stands for about.
SLICE_BYTES, PART_BYTES = 4_000_000, 4_000_000
#: Windows that are hashed at a time, few enough to stay in a core's cache.
CACHED = 1 << 15
#: Eight-byte words by which suffixes are compared; a longer repeat comes out as overlapping ones.
SORTED_WORDS = 8


@functools.lru_cache(1)
def factors() -> tuple[np.ndarray, np.ndarray]:
    """Random values of the bytes and odd factors of the steps by which hashes grow."""
    random = np.random.default_rng(5)
    return random.integers(0, 2**64, 256, np.uint64), random.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def window_hashes(text: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all windows of each width, from narrow to wide; none for a text that is too short."""
    values, steps = factors()
    result = [np.empty(max(0, len(text) - width + 1), np.uint64) for width in widths]
    for first in range(0, len(text), CACHED):
        value, done, level = values[text[first:first + CACHED + widths[-1] - 1]], 1, 0
        for width, hashes in zip(widths, result):
            while done < width:
                step = min(done, width - done)
                value = value[:-step] * steps[level] + value[step:]
                done, level = done + step, level + 1
            own = value[:CACHED]
            hashes[first:first + len(own)] = (own ^ own >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return result


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once. A table of last places leaves few to sort."""
    slot = (hashes >> np.uint64(40)).astype(np.int64)
    last = np.zeros(1 << 24, np.int32)
    every = np.arange(len(hashes), dtype=np.int32)
    last[slot] = every
    shadowed = last[slot] != every
    maybe = shadowed.copy()
    maybe[last[slot[shadowed]]] = True
    places = np.flatnonzero(maybe)
    order = places[np.argsort(hashes[places])]
    equal = hashes[order[1:]] == hashes[order[:-1]]
    result = np.zeros(len(hashes), bool)
    result[order[1:][equal]] = result[order[:-1][equal]] = True
    return result


def shrunk(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: differences, their bytes by place, compressed."""
    steps = np.diff(numbers, prepend=0).astype("<i8")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def restored(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8")[:, 0])


def lowest_around(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Segments(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    document: np.ndarray
    #: The smallest hash of a substring, which decides the part.
    decides: np.ndarray
    #: Equal for equal segments.
    content: np.ndarray


def segments(text: np.ndarray, ends: np.ndarray, least: int) -> Segments:
    """Segments of texts that follow each other, the texts ending at ``ends``.

    Every string of ``least`` bytes within a text lies in exactly one segment.
    A segment is shorter than twice that, so its first and its last such string
    and its length stand for its whole content.
    """
    if len(text) < least:
        return Segments(*[np.zeros(0, np.int64)] * 5)
    gram, whole = window_hashes(text, (GRAM, least))
    lowest = lowest_around((gram >> np.uint64(32)).astype(np.uint32), least - GRAM + 1)
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(lowest)]
    place = np.flatnonzero(np.arange(least, len(text) + 1) <= ends[document])
    new = np.ones(len(place), bool)
    new[1:] = (lowest[place[1:]] != lowest[place[:-1]]) | (document[place[1:]] != document[place[:-1]])
    head = np.flatnonzero(new)
    new[head[0] if len(head) else 0:] |= (np.arange(len(place)) - np.repeat(head, np.diff(np.append(head, len(place))))) % least == 0
    head = np.flatnonzero(new)
    start, last = place[head], place[np.append(head[1:], len(place)) - 1] if len(head) else place
    length = last - start + least
    content = whole[start] * np.uint64(3) + whole[last] * np.uint64(0x94D049BB133111EB) + length.astype(np.uint64)
    return Segments(start, length, document[start], lowest[start].astype(np.int64), content)


def _cutting(parts: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals the segments of documents to parts; equal segments of a slice travel once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                ids = batch["id"].slice(done, len(texts)).to_numpy()
                done += len(texts)
                raw = [t.as_buffer() or b"" for t in texts]
                text, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw])
                found = segments(text, ends, least)
                part = found.decides % parts
                _, first, kind = np.unique(found.content, return_index=True, return_inverse=True)
                order = np.lexsort((first, part[first]))
                first, kind = first[order], np.argsort(order)[kind]
                uses = np.argsort(kind, kind="stable")
                own = np.searchsorted(part[first], np.arange(parts + 1))
                used = np.searchsorted(kind[uses], own)
                within = found.start - np.append(0, ends)[found.document]
                for p in np.flatnonzero(np.diff(own)).tolist():
                    kinds, occurring = first[own[p]:own[p + 1]], uses[used[p]:used[p + 1]]
                    body = text[ranges(found.start[kinds], found.length[kinds])].tobytes()
                    yield pa.record_batch([pa.array([p], pa.int32()), *(pa.array([data], pa.binary()) for data in (
                        zstandard.compress(body, 3), shrunk(found.length[kinds]), shrunk(kind[occurring] - own[p]),
                        shrunk(ids[found.document[occurring]]), shrunk(within[occurring])))],
                        ["part", "text", "length", "kind", "id", "start"])

    return cut


def common_prefixes(suffixes: np.ndarray) -> np.ndarray:
    """Equal leading bytes of each sorted suffix and the one before it (0 for the first)."""
    differs = suffixes[1:] != suffixes[:-1]
    return np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1]))


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """All common-prefix intervals (first, last, length) of at least ``least`` bytes, inner ones first."""
    stack: list[tuple[int, int]] = []  # (length, first)
    for i, length in enumerate([*common.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield first, i - 1, depth
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(text: np.ndarray, places: np.ndarray, ends: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of equal strings that cannot be longer on either side: their places, and their length.

    ``places`` are the starts that may take part, ``ends`` where the text of
    each ends and ``before`` the byte before it (-1: a text's or segment's edge,
    which differs from everything). Strings as long as the compared width may be
    longer still, so those are given from every start.
    """
    width = 8 * SORTED_WORDS
    padded = np.append(text, np.zeros(width, np.uint8))
    body = np.lib.stride_tricks.sliding_window_view(padded, width)[places].copy()
    left = ends - places
    body[np.arange(width) >= left[:, None]] = 0
    order = np.lexsort(body.view(">u8").astype(np.uint64).T[::-1])
    common = common_prefixes(body[order])
    common[1:] = np.minimum(common[1:], np.minimum(left[order[1:]], left[order[:-1]]))
    byte = before[order]
    changes = np.cumsum(np.append(0, (byte[1:] != byte[:-1]) | (byte[1:] < 0)))
    for first, last, length in prefix_intervals(common, least):
        if changes[last] > changes[first] or length == width:
            yield order[first:last + 1], length


def _finding(least: int) -> Callable[[pa.Table], pa.Table]:
    """Spans of one part that also start in a document with a smaller id."""
    def find(table: pa.Table) -> pa.Table:
        text = np.frombuffer(b"".join(map(zstandard.decompress, table["text"].to_pylist())), np.uint8)
        columns = {name: [restored(data) for data in table[name].to_pylist()] for name in ("length", "kind", "id", "start")}
        known = np.cumsum([0, *map(len, columns["length"])])
        columns["kind"] = [kind + before for kind, before in zip(columns["kind"], known)]
        flat = {name: np.concatenate(values) for name, values in columns.items()}
        stop = np.cumsum(flat["length"])
        whole, = window_hashes(text, (least,))
        content = whole[stop - flat["length"]] * np.uint64(3) + whole[stop - least] * np.uint64(5) + flat["length"].astype(np.uint64)
        _, first, same = np.unique(content, return_index=True, return_inverse=True)
        kind, length, begin = same[flat["kind"]], flat["length"][first], (stop - flat["length"])[first]
        order = np.lexsort((flat["id"], kind))
        kind, ids, start = kind[order], flat["id"][order], flat["start"][order]
        heads = np.searchsorted(kind, np.arange(len(first)))
        lowest = ids[heads]
        # Of equal segments all but those of the first document go.
        later = ids > lowest[kind]
        found = [(ids[later], start[later], start[later] + length[kind[later]])]
        # Segments that are equal in part only: the strings that two of them have.
        starts = length - least + 1
        owner = np.repeat(np.arange(len(first)), starts)
        place = ranges(begin, starts)
        shared = repeated(whole[place])
        owner, place = owner[shared], place[shared]
        if len(place):
            before = np.where(place > begin[owner], text[place - 1].astype(np.int64), -1)
            members, lengths = [], []
            for group, size in maximal_repeats(text, place, (begin + length)[owner], before, least):
                documents = lowest[owner[group]]
                least_id = documents.min()
                group = group[documents > least_id]
                members.append(group)
                lengths.append(np.full(len(group), size))
            members, lengths = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (members, lengths))
            # Their other documents are gone already; the first one may hold the segment several times.
            uses = np.searchsorted(kind * 2 + (ids > lowest[kind]), 2 * owner[members], side="right") - heads[owner[members]]
            at = ranges(heads[owner[members]], uses)
            offset = np.repeat(place[members] - begin[owner[members]], uses)
            found.append((ids[at], start[at] + offset, start[at] + offset + np.repeat(lengths, uses)))
        merged = [np.concatenate(x) for x in zip(*found)]
        return pa.table(_joined(*merged))

    return find


def _joined(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Spans of each document without overlaps."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    if len(ids):
        rank = np.cumsum(np.append(0, ids[1:] != ids[:-1])) << 40  # keeps documents apart in the running maximum
        reach = np.maximum.accumulate(rank + ends)
        new = np.append(True, rank[1:] + starts[1:] > reach[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(ids)) - 1
        ids, starts, ends = ids[heads], starts[heads], (reach - rank)[tails]
    return {"id": ids, "start": starts, "end": ends}


def repeated_spans(docs: DataFrame, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes of every document that are covered by strings of ``least`` bytes which a document with a smaller key holds too.

    Returns the bigint columns ``id``, ``start`` and ``end`` (in UTF-8 bytes,
    end exclusive); spans of a document may touch or overlap. Null and short
    texts have none, and matches never cross documents.
    """
    stage = Stage(docs.sparkSession, "repeats")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("text is not null")
    dealt = source.mapInArrow(_cutting(parts, least), "part int, text binary, length binary, kind binary, id binary, start binary")
    return stage.keep(dealt.groupBy("part").applyInArrow(_finding(least), "id bigint, start bigint, end bigint"))


def without_repeats(docs: DataFrame, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What remains of every document once repeated passages are cut out.

    Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes; binary, since a cut may fall within
    a character). A null text counts as empty. Rows that share a key are never
    repeats of each other.
    """
    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, spans):
            body = zstandard.decompress(value.as_buffer())
            kept, done, runs = [], 0, 0
            if found.is_valid:
                starts, ends = (found.values.field(name).to_numpy() for name in ("start", "end"))
                joined = _joined(np.zeros(len(starts), np.int64), starts, ends)
                runs = len(joined["start"])
                for a, b in zip(joined["start"].tolist(), joined["end"].tolist()):
                    kept.append(body[done:a])
                    done = b
            kept = b"".join([*kept, body[done:]])
            rows.append({"n_bytes": len(body), "n_removed": len(body) - len(kept), "n_spans": runs, "kept": kept})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(t.as_buffer() or b"" if t.is_valid else b"", 3) for t in texts], pa.binary())

    spans = repeated_spans(docs, least, key, text).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col(key), compressed(F.col(text)).alias("body"))
    return (rows.join(spans, rows[key] == spans.id, "left").select(rows[key], cut(F.col("body"), F.col("spans")).alias("c"))
            .select(key, "c.*"))
