"""Best-fit packing of tokenised documents into sequences of a fixed length.

Every partition of pieces is packed by best-fit decreasing, and a lower bound
from dual-feasible functions says how few sequences its pieces need at least. A
partition that reaches its bound is finished. In the others only the exactly
full sequences stay; their remaining pieces are exchanged with those of other
such partitions and packed again. Only row numbers and lengths take part in this;
the ids are stored once and joined to their places at the end.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage
from tokomart.llm.tokens import token_ids

#: Pieces that one task packs at a time.
GROUP_PIECES = 40_000
#: Exchanges between partitions that miss their bound; the last packing stands as it is.
EXCHANGES = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The token ids of each document's pieces, one row per piece.

    A document's ids, closed by ``end_id``, are cut every ``capacity`` ids. A
    null text counts as empty and gives one piece with just ``end_id``; rows
    that share a key each give their own pieces. ``tokenizer`` is the path of a
    word-level BPE file. Columns: the key, piece, start, length, ids.
    """
    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:array<int>>>")
    def cut(texts: pa.Array) -> pa.Array:
        counts, starts, lengths, all_ids = [], [], [], [np.zeros(0, np.int32)]
        for ids in token_ids(texts, tokenizer, end_id):
            cuts = range(0, len(ids), capacity)
            counts.append(len(cuts))
            starts += cuts
            lengths += [min(capacity, len(ids) - c) for c in cuts]
            all_ids.append(ids.astype(np.int32))
        parts = pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), np.concatenate(all_ids))
        values = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), parts],
                                            ["start", "length", "ids"])
        return pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), values)

    pieces = docs.select(F.col(key), cut(F.col(text)).alias("pieces"))
    # Every text has a piece. Without "outer" Spark would first filter on the array's size, and so encode each text twice.
    return pieces.select(key, F.posexplode_outer("pieces").alias("piece", "p")).select(key, "piece", "p.*")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    The best of two families of dual-feasible functions. The first, for a
    threshold t, counts pieces above ``capacity - t`` as full and leaves out
    those below t. The second, for a whole k, rounds a length down to a multiple
    of ``capacity / k`` unless ``(k + 1) * length / capacity`` is whole.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    mass = np.concatenate([[0], np.cumsum(counts * sizes)])
    number = np.concatenate([[0], np.cumsum(counts)])
    t = np.arange(capacity // 2 + 1)
    first = (capacity * (number[-1] - number[capacity - t + 1]) + mass[capacity - t + 1] - mass[t]).max()
    best = -(-int(first) // capacity)
    for k in range(1, 21):
        whole = (k + 1) * sizes % capacity == 0
        scaled = np.where(whole, k * sizes, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int((counts * scaled).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; the longest go first, each where the least room is left."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some open sequence has room for exactly r ids
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        sequence[i], offset[i] = chosen, capacity - room
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset


def _placing(exchange: int, last: bool, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Packs one partition; ``stays`` marks the pieces that need no exchange."""
    def place(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        opened = int(sequence.max()) + 1
        used = np.bincount(sequence, lengths, opened)
        finished = last or opened == least_sequences(lengths, capacity)
        number = (exchange << 58) + (table["part"][0].as_py() << 28) + sequence
        return (table.drop_columns("part").append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset))
                .append_column("stays", pa.array(finished | (used[sequence] == capacity))))

    return place


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces into sequences of at most ``capacity`` ids, in as few as it can.

    ``pieces`` has the length (1 to ``capacity``) and any other columns, such as
    the ids. Returns its rows with ``sequence_id`` and ``offset``, the piece's
    place there; offsets leave no gap. Pieces of equal length are
    interchangeable; an empty table gives an empty one. Rows may repeat: each is
    placed by itself.
    """
    stage = Stage(pieces.sparkSession, "packing")
    columns = pieces.columns
    pieces = stage.keep(pieces.withColumn("_row", F.monotonically_increasing_id()))
    whole = F.col("length") == capacity
    result = pieces.where(whole).select(*columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    left = pieces.where(~whole).select("_row", "length")
    done = []
    for exchange in range(EXCHANGES + 1):
        groups = -(-left.count() // GROUP_PIECES)
        if not groups:
            break
        last = exchange == EXCHANGES or groups == 1
        dealt = left.withColumn("part", F.pmod(F.xxhash64("_row", F.lit(exchange)), F.lit(groups)).cast("int"))

        schema = left.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint,stays:boolean"
        placed = stage.keep(dealt.groupBy("part").applyInArrow(_placing(exchange, last, capacity), schema))
        done.append(placed.where("stays").select("_row", "sequence_id", "offset"))
        left = placed.where("not stays").select("_row", "length")
        if last:
            break
    if done:
        places = functools.reduce(DataFrame.union, done)
        result = result.union(pieces.where(~whole).join(places, "_row").select(*columns, "sequence_id", "offset"))
    return result
