"""Chat conversations as token ids with a loss mask.

Every segment (role, text) is encoded by itself and spliced between reserved
ids, so no text can produce a control token. In the written form, the control
strings that occur in a text are escaped reversibly.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Control strings in the order of their ids, which follow those of the vocabulary.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: Control strings begin so; one more backslash goes between the two characters of a text.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


@functools.lru_cache(1)
def encoding(path: str) -> tuple[tiktoken.Encoding, int]:
    """The vocabulary with the control tokens, and the first control id."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={c: first + i for i, c in enumerate(CONTROLS)}), first


def format_turns(turns: DataFrame, tokenizer: str, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Token ids and loss mask of each turn: start, role, separator, text, end.

    ``tokenizer`` is the path of a byte-level rank file. Returns the key, turn,
    ``tie`` (orders turns that share a number), ``ids``, ``loss`` (true on the
    ids of an assistant's text) and ``length``. A conversation is the ids of its
    turns in order. A null role or text counts as empty; equal turn numbers are
    ordered by role, then text, and repeated rows stay.
    """
    @F.arrow_udf("struct<ids:array<int>,loss:array<boolean>>")
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        tokens, first = encoding(tokenizer)
        names, bodies = roles.to_pylist(), texts.to_pylist()
        segments = tokens.encode_ordinary_batch([escape(s or "") for pair in zip(names, bodies) for s in pair], num_threads=1)
        ids, edges, learned = [], [0], []
        for i, name in enumerate(names):
            for control, segment in zip(range(first, first + 2), segments[2 * i:2 * i + 2]):
                ids += [control, *segment]
                edges += [edges[-1] + 1, edges[-1] + 1 + len(segment)]
                learned += [0, control > first and name == LEARNED]
            ids.append(first + 2)
            edges.append(edges[-1] + 1)
            learned.append(0)
        loss = np.repeat(np.array(learned, bool), np.diff(edges))
        bounds = pa.array(np.array(edges[::5], np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32())),
                                           pa.ListArray.from_arrays(bounds, pa.array(loss))], ["ids", "loss"])

    tie = F.struct(F.col(role).alias("role"), F.col(text).alias("text"))
    formatted = turns.select(key, F.col(turn).alias("turn"), F.xxhash64(tie).alias("tie"),
                             assemble(F.col(role), F.col(text)).alias("f"))
    return formatted.select(key, "turn", "tie", "f.*", F.size("f.ids").alias("length"))


def read_back(formatted: DataFrame, tokenizer: str, key: str = "conv_id") -> DataFrame:
    """Digests of each conversation, read from its token ids and loss mask alone.

    The turns of a conversation pass through one task in order, a batch at a
    time, and only the state of the digests is held, so length is no limit.
    Returns the key, n_turns, turns_sha256 (role and text of every turn, each
    followed by a line feed), loss_chars, loss_sha256 (all text under the mask,
    unescaped) and formatted_chars (characters of the written form).
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = encoding(tokenizer)
        done: list[dict] = []
        current = None
        for batch in batches:
            for row_key, ids, loss in zip(batch[key].to_pylist(), batch["ids"], batch["loss"]):
                if current is None or current[key] != row_key:
                    if current:
                        done.append(current)
                    current = {key: row_key, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                               "loss": hashlib.sha256(), "formatted_chars": 0}
                values = ids.values.to_numpy()
                middle = int(np.flatnonzero(values == first + 1)[0])
                role = tokens.decode(values[1:middle].tolist())
                text = tokens.decode(values[middle + 1:-1].tolist())
                learned = unescape(tokens.decode(values[loss.values.to_numpy(zero_copy_only=False)].tolist()))
                current["n_turns"] += 1
                current["turns"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                current["loss_chars"] += len(learned)
                current["loss"].update(learned.encode())
                current["formatted_chars"] += len(role) + len(text) + sum(map(len, CONTROLS))
            yield _digests(done, key)
            done = []
        if current:
            yield _digests([current], key)

    kind = dict(formatted.dtypes)[key]
    ordered = formatted.repartition(key).sortWithinPartitions(key, "turn", "tie")
    return ordered.select(key, "ids", "loss").mapInArrow(
        digest, f"{key} {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _digests(done: list[dict], key: str) -> pa.RecordBatch:
    column = lambda name, kind, of=lambda x: x: pa.array([of(d[name]) for d in done], kind)
    return pa.record_batch({key: column(key, pa.int64()), "n_turns": column("n_turns", pa.int64()),
                            "turns_sha256": column("turns", pa.string(), lambda h: h.hexdigest()),
                            "loss_chars": column("loss_chars", pa.int64()),
                            "loss_sha256": column("loss", pa.string(), lambda h: h.hexdigest()),
                            "formatted_chars": column("formatted_chars", pa.int64())})
