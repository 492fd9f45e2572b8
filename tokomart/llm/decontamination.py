"""Test items that occur in training documents.

The items form an inverted index with BM25 impacts in blocks. Every passage of
every document is a query: bounds from the block maxima of its rarer words leave
few blocks to open, whose items are scored in full. Items above the threshold are
then checked for the wording of both their question and their answer.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tokomart.llm.staging import Stage
from tokomart.llm.words import ranges, slices, split_words

K1, B = 1.2, 0.75
#: Share of the score an item has against itself that a passage must reach.
SCORE_SHARE = 0.5
#: Words of a shingle, and the least share of shingles found in the passage, for question and answer each.
SHINGLE, OVERLAP = 5, 0.8
#: Items with common bounds, and items that are searched for in one pass over the documents.
BLOCK, PASS_ITEMS = 8, 20_000
SLICE_BYTES = 4_000_000


def plain_words(text: str | None) -> list[str]:
    """Words in lower case without signs, as passages are compared."""
    words = split_words(pc.utf8_lower(pa.array([text], pa.string())))
    return [w for w in _letters(words.distinct).take(pa.array(words.codes)).to_pylist() if w]


def _letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(words, r"[^\pL\pN]+", "")


def _grouped(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's weights."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights, len(distinct))


class Index:
    """Postings of some items; an impact of 1 or more in sum reaches the threshold."""

    def __init__(self, items: list[tuple[list[str], list[str]]], frequency: Mapping[str, int], total: int, mean_length: float):
        self.items = items
        words = [question + answer for question, answer in items]
        self.span = max(map(len, words), default=1) or 1
        self.terms = sorted({w for item in words for w in item})
        number = {t: i for i, t in enumerate(self.terms)}
        postings = []
        for i, item in enumerate(words):
            counts = Counter(item)
            norm = K1 * (1 - B + B * len(item) / mean_length)
            own = {number[t]: np.log(1 + (total - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                   for t, n in counts.items()}
            whole = SCORE_SHARE * sum(own.values())
            postings += [(t, i, impact / whole) for t, impact in own.items()]
        table = np.array(sorted(postings), dtype=[("term", "i8"), ("item", "i8"), ("impact", "f8")])
        self.item, self.impact = table["item"], table["impact"]
        self.first = np.searchsorted(table["term"], np.arange(len(self.terms) + 1))
        self.blocks = -(-len(items) // BLOCK) or 1
        keys, place = np.unique(table["term"] * self.blocks + table["item"] // BLOCK, return_inverse=True)
        self.block, self.block_impact = keys % self.blocks, np.zeros(len(keys))
        np.maximum.at(self.block_impact, place, self.impact)
        self.block_first = np.searchsorted(keys // self.blocks, np.arange(len(self.terms) + 1))
        # The most frequent terms together stay below half the threshold of every item; the others lead the search.
        self.leads, rest = np.ones(len(self.terms), bool), np.zeros(len(items))
        for t in sorted(range(len(self.terms)), key=lambda t: -frequency[self.terms[t]]):
            own = slice(self.first[t], self.first[t + 1])
            if (rest[self.item[own]] + self.impact[own] < 0.5).all():
                rest[self.item[own]] += self.impact[own]
                self.leads[t] = False
        self.rest = np.zeros(self.blocks)
        np.maximum.at(self.rest, np.arange(len(items)) // BLOCK, rest)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score in relation to the threshold, question overlap, answer overlap) of every find."""
        words = split_words(pc.utf8_lower(texts))
        letters = _letters(words.distinct)
        term_of = pc.fill_null(pc.index_in(letters, pa.array(self.terms, pa.string())), -1).to_numpy()
        kept = pc.not_equal(letters, "").to_numpy(zero_copy_only=False)[words.codes]
        text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[kept]
        codes = words.codes[kept]
        first_word = np.searchsorted(text, np.arange(len(texts) + 1))
        first_window = np.concatenate([[0], np.cumsum(np.diff(first_word) // self.span + 1)])
        term = term_of[codes]
        hit = np.flatnonzero(term >= 0)
        window = first_window[text[hit]] + (hit - first_word[text[hit]]) // self.span
        # A window is two spans long and starts every span, so each passage of an item's length lies within one.
        before = window > first_window[text[hit]]
        window, term = np.concatenate([window, window[before] - 1]), np.concatenate([term[hit], term[hit][before]])
        pairs = np.unique(window * len(self.terms) + term)
        window, term = pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms))
        leads = self.leads[term]
        sizes = np.diff(self.block_first)[term[leads]]
        opened = ranges(self.block_first[term[leads]], sizes)
        bounds, bound = _grouped(np.repeat(window[leads], sizes) * self.blocks + self.block[opened], self.block_impact[opened])
        bounds = bounds[bound + self.rest[bounds % self.blocks] >= 1]
        open_window = np.isin(window, bounds // self.blocks)
        window, term = window[open_window], term[open_window]
        sizes = np.diff(self.first)[term]
        opened = ranges(self.first[term], sizes)
        window = np.repeat(window, sizes)
        inside = np.isin(window * self.blocks + self.item[opened] // BLOCK, bounds)
        found, score = _grouped(window[inside] * len(self.items) + self.item[opened][inside], self.impact[opened][inside])
        for key, value in zip(found[score >= 1].tolist(), score[score >= 1].tolist()):
            at, item = divmod(key, len(self.items))
            i = int(np.searchsorted(first_window, at, side="right")) - 1
            start = first_word[i] + (at - first_window[i]) * self.span
            passage = codes[start:min(start + 2 * self.span, first_word[i + 1])]
            joined = f" {' '.join(letters.take(pa.array(passage)).to_pylist())} "
            question, answer = (overlap(part, joined) for part in self.items[item])
            if min(question, answer) >= OVERLAP:
                yield i, item, value * SCORE_SHARE, question, answer


def overlap(words: list[str], passage: str) -> float:
    """Share of the shingles that the passage holds; of fewer words all form one, of none nothing is missing."""
    size = min(SHINGLE, len(words))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] if words else []
    return sum(f" {s} " in passage for s in shingles) / len(shingles) if shingles else 1.0


def find_test_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                    question: str = "question", answer: str = "answer") -> DataFrame:
    """All test items found in documents, one row per document and item.

    Columns: the document's key, the item's key, ``score`` (BM25 of the best
    passage in relation to the item's own), ``question_overlap`` and
    ``answer_overlap``. Texts are searched whole. Documents and items without
    words give no row; repeated items are found each by itself.

    Items are searched for in passes of a fixed number. Spark splits them into words
    and counts these over all items; the index of one pass at a time is built from
    its own items and their words' counts, and its finds are stored before the next.
    """
    spark, stage = docs.sparkSession, Stage(docs.sparkSession, "test-items")
    id_type, key_type = dict(items.dtypes)[item_key], dict(docs.dtypes)[key]
    schema = f"`{key}` {key_type}, `{item_key}` {id_type}, score double, question_overlap double, answer_overlap double"
    split = stage.keep(items.select(F.col(item_key).alias("id"), _plain(question).alias("q"), _plain(answer).alias("a"))
                       .where("size(q) + size(a) > 0"))
    total, length = split.agg(F.count("*"), F.sum(F.size("q") + F.size("a"))).first()
    frequency = stage.keep(split.select(F.explode(F.array_union("q", "a")).alias("word")).groupBy("word").agg(F.count("*").alias("items")))
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    result = spark.createDataFrame([], schema)
    rows = split.toLocalIterator()
    while part := list(itertools.islice(rows, PASS_ITEMS)):
        words = spark.createDataFrame([(w,) for w in {w for row in part for w in row.q + row.a}], "word string")
        counts = {row.word: row["items"] for row in frequency.join(words, "word").collect()}
        index = Index([(row.q, row.a) for row in part], counts, total, length / total)
        ids = pa.array([row.id for row in part], to_arrow_type(items.schema[item_key].dataType))
        result = result.union(stage.keep(found.mapInArrow(_searching(index, ids, key, item_key), schema)))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return result.groupBy(key, item_key).agg(best).select(key, item_key, "best.*")


def _plain(column: str) -> Column:
    @F.arrow_udf("array<string>")
    def plain(texts: pa.Array) -> pa.Array:
        return pa.array([plain_words(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    return plain(column)


def _searching(index: Index, ids: pa.Array, key: str, item_key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                found = list(index.search(texts))
                columns = [pa.array([f[k] for f in found], pa.float64()) for k in (2, 3, 4)]
                yield pa.record_batch([batch["key"].take(pa.array([done + f[0] for f in found], pa.int64())),
                                       ids.take(pa.array([f[1] for f in found], pa.int64())), *columns],
                                      [key, item_key, "score", "question_overlap", "answer_overlap"])
                done += len(texts)

    return search
