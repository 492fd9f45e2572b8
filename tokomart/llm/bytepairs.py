"""Byte-level BPE of whole texts, long ones cut into chunks that are encoded in parallel.

The vocabulary's split pattern decides which characters are merged together, and
its matches depend on where the search began. Long texts are therefore cut into
overlapping chunks, each searched by itself; where the matches of two neighbours
begin to agree, they agree from there on, and the text can be cut. The pieces
between such places are encoded as if the text had never been cut.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokomart.llm.chat import PATTERN
from tokomart.llm.staging import Stage

#: Characters of a chunk before the overlap with the next, and of the overlap.
CHUNK, OVERLAP = 65_536, 1_024
#: Blanks of this number in a row go round the split pattern, whose look-ahead would exhaust the stack on them.
MANY_BLANKS = 1_000
#: A match that ends closer than this to a chunk's end could be another one in the whole text.
LONGEST_SUFFIX = 3


def _characters(kind: str) -> str:
    """All characters of a class of the split pattern, as the encoder's own tables have them, as ranges."""
    encoder = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    every = "".join(chr(c) for c in itertools.chain(range(0xD800), range(0xE000, 0x110000)))
    codes = np.array(list(map(ord, encoder.decode(encoder.encode_ordinary(every)))))
    cuts = np.flatnonzero(np.diff(codes) > 1)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[np.append(0, cuts + 1)], codes[np.append(cuts, -1)]))


class Encoder:
    """Encodes texts by a rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.many_blanks = re.compile(rf"[{_characters(r'\s')}]{{{MANY_BLANKS},}}")

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for blanks in self.many_blanks.finditer(text):
            # The last blank before a word may belong to that word.
            stop = blanks.end() - (blanks.end() < len(text))
            parts += [self.tokens.encode_to_numpy(text[start:blanks.start()], disallowed_special=()),
                      self.unsplit.encode_to_numpy(text[blanks.start():stop], disallowed_special=())]
            start = stop
        return np.concatenate([*parts, self.tokens.encode_to_numpy(text[start:], disallowed_special=())]).astype(np.int32)


@functools.lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


@functools.lru_cache(1)
def splitter() -> re.Pattern:
    """The split pattern over the same character classes as the encoder's."""
    letter, digit, blank = (_characters(kind) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{blank}{letter}{digit}]").replace(r"\p{L}", f"[{letter}]")
                      .replace(r"\p{N}", f"[{digit}]").replace(r"\S", f"[^{blank}]").replace(r"\s", f"[{blank}]"))


def is_blank(character: str) -> bool:
    """As the split pattern has it, for which the separators U+001C to U+001F aren't blanks."""
    return character.isspace() and not "\x1c" <= character <= "\x1f"


def matches(text: str, complete: bool) -> tuple[np.ndarray, int | None]:
    """Where a chunk's matches begin after a character other than a blank, and the first of them at a blank.

    That first place is a match's begin however the search started before it.
    """
    starts = [m.start() for m in splitter().finditer(text)
              if m.start() and (complete or m.end() <= len(text) - LONGEST_SUFFIX) and not is_blank(text[m.start() - 1])]
    return np.array(starts, np.int64), next((s for s in starts if is_blank(text[s])), None)


def _pieces(long: DataFrame, stage: Stage, chunk: int, overlap: int) -> DataFrame:
    """Texts (row, text) as pieces (row, piece, text) that can be encoded by themselves."""
    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([[text[i:i + chunk + overlap] for i in range(0, len(text), chunk)] for text in texts.to_pylist()],
                        pa.list_(pa.string()))

    @F.arrow_udf("struct<head:array<bigint>,tail:array<bigint>,anchored:boolean>")
    def searched(chunks: pa.Array) -> pa.Array:
        rows = []
        for text in chunks.to_pylist():
            starts, anchor = matches(text, complete=len(text) <= chunk)
            rows.append({"head": starts[starts < overlap], "tail": starts[starts >= chunk] - chunk,
                         "anchored": anchor is not None and anchor < chunk})
        places = pa.list_(pa.int64())
        return pa.array(rows, pa.struct([("head", places), ("tail", places), ("anchored", pa.bool_())]))

    chunks = stage.keep(long.select("row", F.posexplode(cut("text")).alias("chunk", "text")).repartition("row", "chunk"))
    found = chunks.select("row", "chunk", searched("text").alias("s")).select("row", "chunk", "s.*")
    order = Window.partitionBy("row").orderBy("chunk")
    meeting = found.withColumn("cut", F.array_min(F.array_intersect(F.lag("tail").over(order), "head")))
    # A chunk's matches are right at its end if they met those of a right neighbour, or passed a sure place since.
    failed = F.coalesce(F.max(F.when(F.col("cut").isNull() & (F.col("chunk") > 0), F.col("chunk"))).over(order), F.lit(0))
    sure = F.max(F.when(F.col("anchored") | (F.col("chunk") == 0), F.col("chunk"))).over(order)
    judged = meeting.withColumn("right", sure >= failed)
    proven = judged.select("row", "chunk", F.when(F.lag("right").over(order), F.col("cut")).alias("cut"))
    places = proven.select("row", "chunk", "cut", F.count("cut").over(order).alias("piece"), F.lead("cut").over(order).alias("next"))
    start = F.coalesce("cut", F.lit(0))
    part = F.substring("text", (start + 1).cast("int"), (chunk + F.coalesce("next", F.lit(0)) - start).cast("int"))
    parts = chunks.join(places, ["row", "chunk"]).select("row", "piece", F.struct("chunk", part.alias("text")).alias("part"))
    ordered = F.array_sort(F.collect_list("part"))
    return parts.groupBy("row", "piece").agg(F.array_join(ordered["text"], "").alias("text"))


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """The token ids of every text.

    ``tokenizer`` is the path of a byte-level rank file. Columns: the key,
    ``row`` (null for a text of one piece), piece (from 0) and ids. A text's ids are
    those of its pieces in order. A null or empty text has one piece without
    ids. Rows that share a key are encoded each by itself.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = [encoder(tokenizer).encode(t) for t in texts.to_pylist()]
        bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *found]))

    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = docs.where(~is_long).select(key, F.lit(None).cast("bigint").alias("row"), F.lit(0).cast("bigint").alias("piece"),
                                        ids(F.coalesce(text, F.lit(""))).alias("ids"))
    stage = Stage(docs.sparkSession, "byte-pairs")
    long = stage.keep(docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                                                 F.col(text).alias("text")))
    pieces = _pieces(long.select("row", "text"), stage, chunk, overlap)
    return short.union(pieces.select("row", "piece", ids("text").alias("ids")).join(long.select("row", "key"), "row")
                       .select("key", "row", "piece", "ids"))


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The raw bytes of an array of ids; those of a text's pieces, one after the other, are its UTF-8 bytes."""
    @F.arrow_udf("binary")
    def of(arrays: pa.Array) -> pa.Array:
        return pa.array([encoder(tokenizer).tokens.decode_bytes(a.values.to_numpy().tolist()) for a in arrays], pa.binary())

    return of(F.col(ids) if isinstance(ids, str) else ids)


class Digest:
    """Digests of a text's ids and of its decoded bytes, fed piece by piece."""

    def __init__(self):
        self.count, self.ids, self.decoded = 0, hashlib.sha256(), hashlib.sha256()

    def feed(self, ids: list[int], tokens: tiktoken.Encoding) -> None:
        if ids:
            self.ids.update((" " * bool(self.count) + " ".join(map(str, ids))).encode())
            self.decoded.update(tokens.decode_bytes(ids))
            self.count += len(ids)

    def result(self) -> dict:
        return {"n_tokens": self.count, "ids_sha256": self.ids.hexdigest(), "decoded_sha256": self.decoded.hexdigest()}


DIGEST = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def digests(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Per text the number of ids, the SHA-256 of the ids in decimal, joined by spaces, and that of the decoded bytes.

    The pieces of a long text pass through one task in order, a batch at a time.
    """
    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def whole(arrays: pa.Array) -> pa.Array:
        rows = []
        for ids in arrays:
            digest = Digest()
            digest.feed(ids.values.to_numpy().tolist(), encoder(tokenizer).tokens)
            rows.append(digest.result())
        return pa.array(rows, DIGEST)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(batch["row"].to_pylist(), batch["ids"])

        for row, found in itertools.groupby(pieces(), key=lambda piece: piece[0]):
            digest = Digest()
            for _, ids in found:
                digest.feed(ids.values.to_numpy().tolist(), encoder(tokenizer).tokens)
            yield pa.RecordBatch.from_pylist([{"row": row, **digest.result()}], pa.schema([("row", pa.int64()), *DIGEST]))

    short = encoded.where("row is null").select(key, whole("ids").alias("d")).select(key, "d.*")
    long = encoded.where("row is not null")
    ordered = long.select("row", "piece", "ids").repartition("row").sortWithinPartitions("row", "piece").select("row", "ids")
    summed = ordered.mapInArrow(joined, "row bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    keys = long.where("piece = 0").select("row", key)
    return short.union(summed.join(keys, "row").select(short.columns))
