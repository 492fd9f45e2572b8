"""Language identification by unigram models over word pieces.

A fixed public vocabulary gives the pieces; each language has a probability for
every piece. A word's probability is the sum over all ways to cut it into pieces,
which a forward pass adds up position by position, and a text's is the product
over its words. The piece probabilities are estimated from the word counts of
all labelled documents by expectation-maximisation over the same cuts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage
from tokomart.llm.words import slices, split_words

#: A word is cut after so many characters, which also keeps products of probabilities above zero.
WIDTH = 24
#: Probability of a character that no piece covers, alike in all languages.
UNKNOWN = 1e-11
#: Words that share one pass of array operations.
BLOCK = 5_000
ITERATIONS = 3
#: Bytes of text whose words are looked at together.
SLICE_BYTES = 4_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Shown for texts without letters.
UNDETERMINED = "und"


class Vocabulary:
    """The pieces of a SentencePiece model, found by a polynomial hash of their characters."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.longest = max(map(len, pieces))
        hashes = []
        for piece in pieces:
            value = 0
            for c in piece:
                value = (value * int(BASE) + ord(c)) % 2**64
            hashes.append(value)
        self.hashes = np.unique(np.array(hashes, np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and of which number."""
        rows = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
        real = self.hashes[number] == hashes[rows]
        return rows[real], number[real]


@functools.lru_cache(1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def word_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words, begun by the vocabulary's space mark, in parts of WIDTH characters, and the word of each part."""
    marked = ["▁" + w for w in words]
    owner = np.arange(len(words))
    if max(map(len, marked), default=0) > WIDTH:
        counts = [-(-len(w) // WIDTH) for w in marked]
        marked = [w[i:i + WIDTH] for w in marked for i in range(0, len(w), WIDTH)]
        owner = np.repeat(owner, counts)
    return np.array(marked, f"U{WIDTH}"), owner


class Lattice:
    """All places of pieces in a block of word parts, longest part first."""

    def __init__(self, parts: np.ndarray, pieces: Vocabulary):
        lengths = np.char.str_len(parts)
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        characters = parts[self.order].view(np.uint32).reshape(-1, WIDTH)
        self.rows_at = [int(np.searchsorted(-self.lengths, -end, side="right")) for end in range(WIDTH + 1)]
        prefix = np.zeros((WIDTH + 1, len(parts)), np.uint64)
        for end in range(1, WIDTH + 1):
            prefix[end] = prefix[end - 1] * BASE + characters[:, end - 1]
        powers = np.array([pow(int(BASE), n, 2**64) for n in range(WIDTH + 1)], np.uint64)
        self.edges = []
        for end in range(1, int(self.lengths.max(initial=0)) + 1):
            n = self.rows_at[end]
            for start in range(max(0, end - pieces.longest), end):
                rows, numbers = pieces.find(prefix[end, :n] - prefix[start, :n] * powers[end - start])
                if len(rows):
                    self.edges.append((start, end, rows, numbers))

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of all cuts of each part's first characters, by length, part and language."""
        total = np.zeros((WIDTH + 1, len(self.order), probability.shape[1]))
        total[0] = 1
        reached = 0
        for start, end, rows, numbers in self.edges + [(0, WIDTH + 1, None, None)]:
            while reached < min(end, WIDTH):
                reached += 1
                total[reached] += total[reached - 1] * UNKNOWN
            if rows is not None:
                total[end, rows] += total[start, rows] * probability[numbers]
        return total

    def expected(self, probability: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in parts that occur ``weight`` times, for one language."""
        ahead = self.forward(probability[:, None])[:, :, 0]
        every = np.arange(len(self.order))
        scale = weight[self.order] / ahead[self.lengths, every]
        behind = np.zeros_like(ahead)
        behind[self.lengths, every] = 1
        uses = np.zeros(len(probability))
        left = WIDTH
        for start, end, rows, numbers in self.edges[::-1]:
            while left > end:
                left -= 1
                behind[left] += behind[left + 1] * UNKNOWN
            part = probability[numbers] * behind[end, rows]
            uses += np.bincount(numbers, ahead[start, rows] * part * scale[rows], len(uses))
            behind[start, rows] += part
        return uses


def fit(docs: DataFrame, model_path: str, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """Piece probabilities of each language, from all documents with a language and a text.

    Returns the languages in order and an array with a row for each piece. Only
    sums over the fixed vocabulary reach the driver, however many documents
    there are.
    """
    stage = Stage(docs.sparkSession, "language")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pc.dictionary_encode(batch["language"])
            done = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                words = split_words(pc.utf8_lower(texts))
                of_word = np.repeat(names.indices.to_numpy()[done:done + len(texts)], np.diff(words.bounds)).astype(np.int64)
                done += len(texts)
                pairs, counts = np.unique(of_word * len(words.distinct) + words.codes, return_counts=True)
                yield pa.record_batch({"language": names.dictionary.take(pa.array(pairs // max(1, len(words.distinct)))),
                                       "word": words.distinct.take(pa.array(pairs % max(1, len(words.distinct)))),
                                       "n": pa.array(counts, pa.int64())})

    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = stage.keep(labelled.mapInArrow(count_words, "language string, word string, n bigint")
                        .where(F.col("word").rlike(r"\p{L}")).groupBy("language", "word").agg(F.sum("n").alias("n")))
    languages = [row[0] for row in counts.select("language").distinct().sort("language").collect()]
    size = len(vocabulary(model_path).hashes)
    probability = np.full((size, len(languages)), 1 / size)
    for _ in range(ITERATIONS):
        def uses(batches: Iterator[pa.RecordBatch], known: np.ndarray = probability) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(known)
            for batch in batches:
                number = pc.index_in(batch["language"], pa.array(languages)).to_numpy()
                parts, owner = word_parts(batch["word"].to_pylist())
                weight = batch["n"].to_numpy()[owner].astype(float)
                for k in range(len(languages)):
                    own = np.flatnonzero(number[owner] == k)
                    for block in np.array_split(own, len(own) // BLOCK + 1):
                        total[:, k] += Lattice(parts[block], vocabulary(model_path)).expected(known[:, k], weight[block])
            piece, k = np.nonzero(total)
            yield pa.record_batch({"piece": pa.array(piece), "k": pa.array(k), "uses": pa.array(total[piece, k])})

        found = (counts.mapInArrow(uses, "piece bigint, k bigint, uses double").groupBy("piece", "k")
                 .agg(F.sum("uses").alias("uses")).toPandas())
        total = np.full_like(probability, 0.1)
        total[found.piece, found.k] += found.uses
        probability = total / total.sum(axis=0)
    return languages, probability


def predict(text: Column | str, languages: list[str], probability: np.ndarray, model_path: str) -> Column:
    """The likeliest language of a whole text and its posterior probability.

    A struct of ``language`` and ``score``. A text that is null or has no
    letters, or any text if no language is known, gives ``und`` and 0.
    """
    recent = {"words": pa.array([], pa.string()), "likelihood": np.zeros((0, len(languages)))}  # of the slice before

    def judged(texts: pa.Array) -> pa.Array:
        words = split_words(pc.utf8_lower(texts))
        lettered = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(zero_copy_only=False)
        likelihood = np.zeros((len(words.distinct), len(languages)))
        place = pc.fill_null(pc.index_in(words.distinct, recent["words"]), -1).to_numpy()
        repeated = np.flatnonzero(lettered & (place >= 0))
        likelihood[repeated] = recent["likelihood"][place[repeated]]
        numbers = np.flatnonzero(lettered & (place < 0))
        parts, owner = word_parts(words.distinct.take(pa.array(numbers)).to_pylist())
        for first in range(0, len(parts), BLOCK):
            lattice = Lattice(parts[first:first + BLOCK], vocabulary(model_path))
            value = np.log(lattice.forward(probability)[lattice.lengths, np.arange(len(lattice.order))])
            np.add.at(likelihood, numbers[owner[first + lattice.order]], value)
        recent.update(words=words.distinct, likelihood=likelihood)
        document = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        known = np.bincount(document, lettered[words.codes], len(texts)) > 0
        known &= bool(languages)
        sums = np.stack([np.bincount(document, likelihood[words.codes, k], len(texts)) for k in range(len(languages))]
                        or [np.zeros(len(texts))], axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        names = np.array(languages or [UNDETERMINED], object)[sums.argmax(axis=1)]
        return pa.StructArray.from_arrays([pa.array(np.where(known, names, UNDETERMINED), pa.string()),
                                           pa.array(np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0))],
                                          ["language", "score"])

    @F.arrow_udf("struct<language:string,score:double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([judged(part) for part in slices(texts, SLICE_BYTES)] or [judged(texts)])

    return of(F.col(text) if isinstance(text, str) else text)
