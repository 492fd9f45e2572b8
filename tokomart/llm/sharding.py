"""Uniform shuffle of a table into shards of exact sizes.

How many rows each source partition sends to each part of a shard is drawn from
the distribution a uniform shuffle has (a communication matrix with
hypergeometric margins). A partition deals exactly those counts to its rows in
random order, the rows are exchanged, and each receiving part is put in random
order again. All draws follow from the seed, so a task that runs again gives the
same rows.

The matrix is never held as a whole: partitions are halved again and again, and
each half's counts are drawn from those of both. A task repeats the draws on the
way to its own partition.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokomart.llm.staging import Stage

#: Rows that one receiving part holds at most, and bytes of text that it holds on average at most.
PART_ROWS, PART_BYTES = 1_000_000, 128_000_000
#: The largest table numpy's own hypergeometric draw takes.
LARGEST_DRAW = 10**9


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator, largest: int = LARGEST_DRAW) -> int:
    """Good ones among ``drawn`` of ``good + bad``; any size.

    Beyond ``largest`` the distribution function is inverted over all counts
    within 12 standard deviations of the mean, which leave out less than 1e-30.
    """
    total = good + bad
    if not drawn or not good or not bad or drawn == total:
        return good if drawn == total else min(good, drawn) if not bad else 0
    if total < largest:
        return int(rng.hypergeometric(good, bad, drawn))
    mean = drawn * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * ((total - drawn) / (total - 1))) + 12
    low, high = max(0, drawn - bad, int(mean - spread)), min(good, drawn, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) / (k + 1)) + np.log((drawn - k) / (bad - drawn + k + 1))
    weight = np.concatenate([[0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def split_counts(places: np.ndarray, drawn: int, rng: np.random.Generator) -> np.ndarray:
    """How ``drawn`` rows, chosen without replacement, fall on places of the given sizes."""
    taken = np.zeros_like(places)
    rest = int(places.sum())
    for i, size in enumerate(places.tolist()):
        rest -= size
        taken[i] = hypergeometric(size, rest, drawn, rng)
        drawn -= int(taken[i])
    return taken


def sent_counts(partition: int, rows: np.ndarray, places: np.ndarray, seed: int) -> np.ndarray:
    """A partition's row of the communication matrix; ``rows`` has the size of every partition."""
    first, last = 0, len(rows)
    while last - first > 1:
        middle = (first + last) // 2
        left = split_counts(places, int(rows[first:middle].sum()), np.random.default_rng([seed, first, last]))
        if partition < middle:
            last, places = middle, left
        else:
            first, places = middle, places - left
    return places


def even_parts(total: int, parts: int) -> np.ndarray:
    """Whole sizes that add up to ``total`` and are at most one apart."""
    return total // parts + (np.arange(parts) < total % parts)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, part_rows: int = PART_ROWS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Deal all rows at random to shards whose row counts are at most one apart.

    Returns the columns of ``df`` with ``shard`` (from 0) and ``slot``, the
    row's place in its shard, gapless from 0. Every arrangement is equally
    likely. Values play no part, so nulls and repeated rows are rows like any
    others; an empty table gives an empty one. Columns of ``df`` that are
    called like the new ones are replaced. The names ``_row``, ``_bytes`` and ``_place``
    are taken.

    Each shard is received in parts, one per task. There are so many that a part
    has at most ``part_rows`` rows and on average at most ``part_bytes`` bytes of strings.
    """
    stage = Stage(df.sparkSession, "shards")
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    if taken := {"_row", "_bytes", "_place"} & set(columns):
        raise ValueError(f"rename these columns first: {sorted(taken)}")
    texts = [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.BinaryType)) and f.name in columns]
    held = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")).cast("bigint"), F.lit(0)) for c in texts), F.lit(0).cast("bigint"))
    source = stage.keep(df.select(*columns, F.monotonically_increasing_id().alias("_row"), held.alias("_bytes")))
    partition = F.shiftright("_row", 33)
    sizes = source.groupBy(partition.alias("p")).agg(F.count("*").alias("n"), F.sum("_bytes").alias("bytes")).sort("p").collect()
    numbers = np.array([row.p for row in sizes], np.int64)
    rows = np.array([row.n for row in sizes], np.int64)
    total = int(rows.sum())
    shard_rows = even_parts(total, shards)
    split = max(1, -(-int(shard_rows[0]) // part_rows), -(-sum(row.bytes for row in sizes) // (shards * part_bytes)))
    places = np.concatenate([even_parts(int(n), split) for n in shard_rows])

    @F.arrow_udf("int")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @functools.lru_cache(2)
        def order(p: int) -> np.ndarray:
            counts = sent_counts(p, rows, places, seed)
            return np.random.default_rng([seed, p]).permutation(np.repeat(np.arange(len(places), dtype=np.int32), counts))

        for batch in batches:
            row = batch.to_numpy()
            chosen = np.zeros(len(row), np.int32)
            of = np.searchsorted(numbers, row >> 33)
            for p in np.unique(of).tolist():
                own = of == p
                chosen[own] = order(p)[row[own] & ((1 << 33) - 1)]
            yield pa.array(chosen)

    # Only row numbers go through Python; long values stay in Spark's own rows. Each part is one task's.
    dealt = source.withColumn("_place", place("_row")).repartitionById(len(places), F.col("_place"))
    again = F.row_number().over(Window.partitionBy("_place").orderBy(F.xxhash64("_row", F.lit(seed)), "_row"))
    shard, part = F.expr(f"_place div {split}"), F.expr(f"_place % {split}")
    # Rows of the shard's parts before this one, by the same even division.
    own = F.lit(total // shards) + (shard < total % shards).cast("bigint")
    offset = part * F.floor(own / split) + F.least(part, own % split)
    return dealt.select(*columns, shard.cast("int").alias("shard"), (offset + again - 1).cast("bigint").alias("slot"))
