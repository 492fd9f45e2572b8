"""Near-duplicate documents by SimHash, found with multi-index hashing.

A fingerprint's 64 bits are cut into segments. Two fingerprints that differ in
few bits differ in at most a share of them in some segment, so looking up every
value within that share of a segment's own value finds all partners; each match
is then checked over all 64 bits.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage, connected_components

SEED = 42


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; zero for a text without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    size = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - size]]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[size - 1:])], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """A text's fingerprint as a signed long. A null text counts as empty."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                         for t in texts], pa.int64())

    return of(F.col(text) if isinstance(text, str) else text)


def close_pairs(prints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """All pairs of distinct fingerprints within ``max_distance`` bits.

    ``prints`` has the columns ``id`` and ``fingerprint``, each fingerprint once.
    Returns the ids of each pair once, as ``a`` and ``b``. The values looked up
    are many times the fingerprints, which Spark's size estimates leave out, so
    both sides are shuffled and never broadcast.
    """
    width = 64 // segments
    radius = max_distance // segments
    flips = [sum(1 << bit for bit in chosen) for n in range(radius + 1)
             for chosen in itertools.combinations(range(width), n)]
    value = [F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1) for i in range(segments)]
    table = prints.select("id", "fingerprint", F.posexplode(F.array(*value)).alias("segment", "value"))
    ball = table.select(F.col("id").alias("near_id"), F.col("fingerprint").alias("near"), "segment",
                        F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("value").bitwiseXOR(flip)))
                        .alias("value"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    found = table.hint("merge").join(ball, (table.segment == ball.segment) & (table.value == ball.value)
                       & (F.col("fingerprint") < F.col("near")) & (distance <= max_distance))
    return found.select(F.col("id").alias("a"), F.col("near_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Each document's fingerprint and group.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; a group is all that can be reached by links.
    Returns the bigint key, ``fingerprint`` and ``component_id``, the group's
    smallest key. Null and blank texts have fingerprint zero and are linked like
    any others. Rows that share a key and a text come out once each. Equal
    fingerprints are compared once, however many documents have them.
    """
    stage = Stage(docs.sparkSession, "near-duplicates")
    rows = stage.keep(docs.select(key, fingerprint(text, shingle_words).alias("fingerprint")))
    prints = stage.keep(rows.groupBy("fingerprint").agg(F.min(key).alias("id")))
    groups = connected_components(close_pairs(prints, max_distance), stage)
    grouped = prints.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(grouped, "fingerprint").select(key, "fingerprint", "component_id")
