"""Phrases whose words occur together more often than apart.

Every run of words gets a rolling fingerprint, from prefix sums of a polynomial
over its words' hashes. Counting fingerprints by a shuffle tells which runs may be
frequent; only these are written out as text and counted exactly, so that
colliding fingerprints cost a little work and never a wrong count. A run can only be
frequent if the two shorter runs inside it are, which keeps most long ones
from being exchanged at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage
from tokomart.llm.words import slices, split_words

#: Signs that no phrase crosses.
BREAKS = r"[.,;:!?\x0A-\x0D]+"
#: Bytes of text whose phrases are counted together before the exchange.
SLICE_BYTES = 1_500_000
#: Base of the polynomial, an odd number, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Frequent fingerprints are marked in a table of 2^27 bits (16 MB), whatever the size of the corpus.
FILTER_BITS = 27


class Runs:
    """The words of a slice of texts, and fingerprints of the runs of words that start at each of them."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        lower = pc.ascii_lower(pc.fill_null(texts, ""))
        marked = pc.binary_join_element_wise(pc.replace_substring_regex(lower, BREAKS, " . "), " .", "")
        words = split_words(marked)
        self.codes, self.distinct = words.codes, words.distinct
        named = pc.dictionary_encode(pc.fill_null(languages, "und"))
        self.languages = named.dictionary
        self.language = np.repeat(named.indices.to_numpy(), np.diff(words.bounds))
        names = self.distinct.to_pylist()
        spoken = np.array([name not in ("", ".") for name in names], bool)
        #: inside[n][i]: whether the n words from i on lie between two breaks.
        self.inside = {1: spoken[self.codes]}
        hashes = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
        seeds = np.array([xxhash.xxh64_intdigest(x, 1) for x in self.languages.to_pylist()], np.uint64)
        powers = np.cumprod(np.full(len(self.codes), BASE, np.uint64))
        self.prefix = np.concatenate([np.zeros(1, np.uint64),
                                      np.cumsum((hashes[self.codes] ^ seeds[self.language]) * powers)])
        self.scale = np.cumprod(np.full(len(self.codes), INVERSE, np.uint64))

    def starts(self, size: int, frequent: dict[int, np.ndarray]) -> np.ndarray:
        """Where runs of ``size`` words start whose shorter runs, and themselves where known, may be frequent."""
        for n in range(len(self.inside) + 1, size + 1):
            self.inside[n] = self.inside[n - 1][:-1] & self.inside[1][n - 1:]
        found = np.flatnonzero(self.inside[size])
        for n in (size - 1, size):
            if n in frequent:
                for shift in range(size - n + 1):
                    place = self.fingerprints(found + shift, n) >> np.uint64(64 - FILTER_BITS)
                    found = found[(frequent[n][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return found

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        return (self.prefix[starts + size] - self.prefix[starts]) * self.scale[starts]

    def texts(self, starts: np.ndarray, size: int) -> pa.Array:
        words = [self.distinct.take(pa.array(self.codes[starts + k])) for k in range(size)]
        return pc.binary_join_element_wise(*words, " ")


def _per_slice(count: Callable[[Runs], Iterator[pa.RecordBatch]]):
    """Applies ``count`` to the runs of each slice of the columns text and language."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch["text"], SLICE_BYTES):
                yield from count(Runs(part, batch["language"].slice(start, len(part))))
                start += len(part)

    return over


def _fingerprints(size: int, frequent: dict[int, np.ndarray]):
    def count(runs: Runs) -> Iterator[pa.RecordBatch]:
        found, times = np.unique(runs.fingerprints(runs.starts(size, frequent), size), return_counts=True)
        yield pa.record_batch({"fingerprint": pa.array(found.view(np.int64)), "times": pa.array(times)})

    return _per_slice(count)


def _phrases(longest: int, frequent: dict[int, np.ndarray]):
    """Counts every word and the runs that may be frequent, by their text.

    A fingerprint's text is read at its first occurrence in the slice; occurrences
    with other words are written out by themselves.
    """
    def count(runs: Runs) -> Iterator[pa.RecordBatch]:
        for size in range(1, longest + 1):
            starts = runs.starts(size, frequent)
            _, first, group, times = np.unique(runs.fingerprints(starts, size), return_index=True, return_inverse=True,
                                               return_counts=True)
            pointer = starts[first]
            other = runs.language[starts] != runs.language[pointer[group]]
            for k in range(size):
                other |= runs.codes[starts + k] != runs.codes[pointer[group] + k]
            times = times - np.bincount(group[other], minlength=len(first))
            pointer = np.concatenate([pointer, starts[other]])
            yield pa.record_batch({
                "language": runs.languages.take(pa.array(runs.language[pointer])),
                "phrase": runs.texts(pointer, size), "words": pa.array(np.full(len(pointer), size, np.int32)),
                "times": pa.array(np.concatenate([times, np.ones(int(other.sum()), np.int64)]))})

    return _per_slice(count)


def _marked(found: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every fingerprint; its size is fixed, however many there are."""
    place = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS) + 1  # Spark's bitmaps count from one
    rows = (found.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator())
    table = np.zeros(2**FILTER_BITS // 8, np.uint8)
    for row in rows:
        start = (row.bucket - 1) * len(row.bits)
        table[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", language: str = "lang") -> DataFrame:
    """Exact counts by language of all words, and of runs of 2 to ``longest`` words that occur ``least`` times or more.

    Columns: language, phrase (words joined by a space), words (their number),
    times. A-Z count as a-z. A null text has no words; a null language is
    called "und". Repeated rows count each.
    """
    texts = docs.select(F.col(text).alias("text"), F.col(language).alias("language"))
    frequent: dict[int, np.ndarray] = {}
    for size in range(2, longest + 1):
        seen = texts.mapInArrow(_fingerprints(size, dict(frequent)), "fingerprint bigint, times bigint")
        frequent[size] = _marked(seen.groupBy("fingerprint").agg(F.sum("times").alias("times")).where(F.col("times") >= least))
    counted = texts.mapInArrow(_phrases(longest, frequent), "language string, phrase string, words int, times bigint")
    return (counted.groupBy("language", "phrase", "words").agg(F.sum("times").alias("times"))
            .where((F.col("words") == 1) | (F.col("times") >= least)))


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, text: str = "text",
                 language: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts occur least without each other.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r``, scores
    a * a / (l * r) in millionths, rounded down; its weakest cut counts. A phrase
    is left out if a longer one that holds it has at least half of its
    occurrences. Ties go to the more frequent phrase, then by its bytes.
    Columns: language, rank, phrase, a, l, r, n (all words of the language),
    score. An empty table gives an empty one; see ``count_phrases`` for nulls.
    """
    counts = Stage(docs.sparkSession, "collocations").keep(count_phrases(docs, longest, least, text, language))
    totals = counts.where("words = 1").groupBy("language").agg(F.sum("times").alias("n"))
    known = counts.where(F.col("times") >= least).select("language", "phrase", "times")
    phrases = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))
    joined = lambda start, size: F.array_join(F.slice("parts", start, size), " ")

    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("language", "phrase", F.col("times").alias("a"), "k", joined(F.lit(1), F.col("k")).alias("left"),
                    joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(known.select("language", F.col("phrase").alias("left"), F.col("times").alias("l")), ["language", "left"])
              .join(known.select("language", F.col("phrase").alias("right"), F.col("times").alias("r")), ["language", "right"])
              .withColumn("above", exact("a") * exact("a") * 1_000_000).withColumn("below", exact("l") * exact("r"))
              .groupBy("language", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")))

    sizes = F.sequence(F.lit(2), F.col("words") - 1)
    held = (phrases.where("words > 2").select("*", F.explode(sizes).alias("size"))
            .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
            .groupBy("language", joined(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("times").alias("longer")))
    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = (scored.join(held, ["language", "phrase"], "left").where("longer is null or 2 * longer < a")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    return (ranked.join(F.broadcast(totals), "language")
            .select("language", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
