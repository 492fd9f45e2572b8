"""Toxicity by a weighted lexicon, matched after folding look-alike characters.

The lexicon holds beginnings of words, and whole short words, that surely occur in far
more contexts of toxic than of clean texts. Phrases in which such a word is common in clean texts are
exceptions. A text's score follows from the summed weights of its matches in
relation to its length.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage

#: Characters that are written in place of Latin letters: digits, signs, Cyrillic and Greek look-alikes.
LOOK_ALIKES = {"a": "4@аα", "b": "8в", "c": "сϲ", "e": "3еε", "h": "н", "i": "1!|lіι", "k": "кκ", "m": "м", "n": "η",
               "o": "0оο", "p": "рρ", "s": "5$ѕ", "t": "7тτ", "u": "υ", "x": "хχ", "y": "уγ"}
FOLD = {ord(odd): letter for letter, others in LOOK_ALIKES.items() for odd in others}
#: Other signs end a word.
FOLD |= {ord(c): " " for c in "\t\n\v\f\r\"#%&'()*+,-./:;<=>?[\\]^_`{}~«»„“”‘’…–— "}

#: Labelled texts that the lexicon is learnt from at most.
SAMPLE = 20_000
#: Shortest and longest beginning of a word; shorter words count whole.
SHORTEST, LONGEST = 4, 12
#: Different toxic texts that a term needs.
TEXTS = 3
#: A term must be this many times as frequent in toxic texts as in clean ones, even at the lower end of what its few
#: uses leave open: so many standard errors below the estimate.
RATIO, ERRORS = 7, 1.5
#: Clean texts that make a phrase an exception.
EXCEPTION_TEXTS = 3


class Lexicon(NamedTuple):
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    #: Of the logistic curve: constant, summed weight in relation to length, any match.
    curve: tuple[float, float, float]


def fold(text: str | None) -> str:
    """Lower case, look-alikes as one letter, words between single signs of space."""
    return f" {(text or '').lower().translate(FOLD)} "


@functools.lru_cache(1)
def automaton(entries: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    """Weights by word beginning; an exception has no weight and covers the word that it ends in."""
    built = ahocorasick.Automaton()
    for term, weight in entries:
        built.add_word(f" {term}", (len(term), weight))
    built.make_automaton()
    return built


def matched_weight(text: str, entries: tuple[tuple[str, float], ...]) -> float:
    """Summed weight of the words of a folded text that begin like an entry, the longest entry of each counting."""
    if not entries:
        return 0.0
    found: dict[int, float] = {}
    excepted = set()
    for end, (length, weight) in automaton(entries).iter(text):
        if weight:
            found[end - length] = weight
        else:
            excepted.add(text.rfind(" ", 0, end))
    return sum(weight for start, weight in found.items() if start not in excepted)


def _features(text: Column, weights: dict[str, float], exceptions: tuple[str, ...]) -> Column:
    entries = tuple(weights.items()) + tuple((f"{phrase} ", 0.0) for phrase in exceptions)

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            folded = fold(text)
            weight = matched_weight(folded, entries)
            rows.append([weight / np.sqrt(1 + folded.count(" ")), float(weight > 0)])
        return pa.array(rows, pa.list_(pa.float64()))

    return of(text)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        sample: int = SAMPLE) -> Lexicon:
    """Learn the lexicon, its exceptions and the curve from labelled documents.

    At most about ``sample`` labelled documents are used, drawn by a hash of the
    key. Evidence is counted by context (the word before), so that copies of a
    text count once. Without both labels the lexicon is empty and every score
    is below one half.
    """
    stage = Stage(docs.sparkSession, "toxicity")
    known = labels.where(F.col(toxic).isNotNull()).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    share = sample / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("string")
    def folded(texts: pa.Array) -> pa.Array:
        return pa.array([fold(text) for text in texts.to_pylist()], pa.string())

    texts = stage.keep(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key"))
    if texts.select("toxic").distinct().count() < 2:
        return Lexicon({}, (), (-5.0, 0.0, 0.0))
    words = F.filter(F.split(folded("text"), " "), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.when(i > 0, F.get(F.col("words"), i - 1)).alias("before")))
    read = texts.select("toxic", words.alias("words")).withColumn("text", F.xxhash64(F.slice("words", 1, 12)))
    spoken = read.select("toxic", "text", F.explode(pairs).alias("p")).select("toxic", "text", "p.*")
    uses = stage.keep(spoken.groupBy("word", "before").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    bad, good = F.sum((F.col("toxic") > 0).cast("int")), F.sum((F.col("clean") > 0).cast("int"))
    total = uses.agg(bad.alias("bad"), good.alias("good")).first()
    weight = F.log((F.col("bad") + 0.5) / total.bad) - F.log((F.col("good") + 0.5) / total.good)
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    beginnings = F.when(F.length("word") < SHORTEST, F.array(F.concat("word", F.lit(" ")))).otherwise(F.transform(
        F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.length("word")))),
        lambda n: F.substring("word", F.lit(1), n)))
    toxic_texts = spoken.where("toxic = 1").groupBy("word").agg(F.count_distinct("text").alias("texts"))
    terms = (uses.groupBy("word").agg(bad.alias("bad"), good.alias("good")).join(toxic_texts, "word", "left")
             .select(F.explode(beginnings).alias("term"), "bad", "good", "texts")
             .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("bad", "good", "texts")]).where(F.col("texts") >= TEXTS)
             .where(weight - ERRORS * error >= math.log(RATIO)).select("term", weight.alias("weight")))
    weights: dict[str, float] = {}
    for term, value in sorted(map(tuple, terms.collect())):
        if not any(term[:n] in weights for n in range(SHORTEST, len(term))):
            weights[term] = value
    listed = docs.sparkSession.createDataFrame([(t,) for t in weights], "term string")
    clean_phrases = uses.where(f"clean >= {EXCEPTION_TEXTS} and toxic = 0 and before is not null")
    exceptions = tuple(sorted(" ".join(row) for row in clean_phrases.join(
        F.broadcast(listed), F.expr("startswith(word || ' ', term)")).select("before", "word").distinct().collect()))
    shown = stage.keep(texts.select(F.col("toxic").alias("label"), array_to_vector(
        _features(F.col("text"), weights, exceptions)).alias("features")))
    curve = LogisticRegression(regParam=1e-3, standardization=False).fit(shown)
    return Lexicon(weights, exceptions, (float(curve.intercept), *map(float, curve.coefficients)))


def score(text: Column | str, lexicon: Lexicon) -> Column:
    """How likely a whole text is toxic, from 0 to 1. Null and empty texts score as texts without a match."""
    features = _features(F.col(text) if isinstance(text, str) else text, lexicon.weights, lexicon.exceptions)
    constant, density, match = lexicon.curve
    return 1 / (1 + F.exp(-(constant + density * F.get(features, F.lit(0)) + match * F.get(features, F.lit(1)))))
