"""Phrase counts and scores against a plain restatement."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tokomart.llm import collocations

from .conftest import ODD


def plainly(rows: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, language in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if language is None else language].update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for language, f in counts.items():
        n = sum(times for words, times in f.items() if len(words) == 1)
        candidates = {words: a for words, a in f.items() if len(words) > 1 and a >= least}
        found = []
        for words, a in candidates.items():
            score, k = min((10**6 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words)))
            inside = any(len(other) > len(words) and 100 * b >= 50 * a and words in (other[:2], other[1:])
                         for other, b in candidates.items())
            if not inside:
                found.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        result += [(language, rank, phrase.decode(), -a, left, right, n, -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.fixture
def rows(rng):
    words = ["New", "york", "is", "a", "city", "of", "été", "\0", "日本", "A", "é"]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "\x1f"]) for _ in range(60)),
              rng.choice(["en", "fr", None, "und", ""])) for _ in range(120)]
    return texts + [("new york city of dreams " * 12, "en")] * 3 + [(t, "odd") for t in ODD]


@pytest.mark.parametrize("least, top", [(10, 2000), (2, 7)])
def test_phrases_equal_a_plain_count(spark, rows, least, top):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, phrase string")
    found = collocations.collocations(docs.repartition(5), top=top, least=least)
    assert sorted(map(tuple, found.collect())) == plainly(rows, top, least)


@pytest.mark.parametrize("collide", [False, True])
def test_small_slices_and_colliding_fingerprints_change_no_count(spark, rows, monkeypatch, collide):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 700)
    if collide:
        monkeypatch.setattr(collocations.Runs, "fingerprints", lambda self, starts, size: self.codes[starts].astype("u8") % 3)
    texts = pa.table({"text": [text for text, _ in rows], "language": [language for _, language in rows]})
    counted = Counter()
    for batch in collocations._phrases(3, {})(iter(texts.to_batches())):
        for row in batch.to_pylist():
            counted[row["language"], row["phrase"]] += row["times"]
    expected = collocations.count_phrases(spark.createDataFrame(rows, "text string, lang string"), least=1).collect()
    assert counted == {(row.language, row.phrase): row.times for row in expected}


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
