"""Personal data in texts: candidate spans, boosted trees and calibrated thresholds.

Strict patterns give the spans that are always redacted. Loose generators
propose further spans, which may overlap: addresses and numbers written in other
ways. Boosted trees judge each by its format and its surroundings. They learn
from the corpus itself: strict spans rewritten in looser styles are examples to
find, broken ones examples to leave. The proposed spans themselves teach nothing,
since they may well be personal data; those whose digits rule out their kind are
never proposed.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage
from tokomart.llm.words import slices

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns of numbers. The digits before a match are never part of it, so none is tried inside a run of digits.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Loose generators: signs of an address in words or brackets; numbers in groups with any separators.
AT, DOT = r"(?:\s?[\[({]\s?at\s?[\])}]\s?|\sat\s|\s?@\s?)", r"(?:\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s|\s\.\s|\.)"
LOOSE_EMAIL = re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}{AT}[\w-]{{1,63}}(?:{DOT}[\w-]{{1,63}}){{1,4}}", re.ASCII)
LOOSE_NUMBER = re.compile(r"(?<![\w.])[+(]?[0-9](?:[\s().\[\]/_-]{0,3}[0-9]){6,24}(?!\w)", re.ASCII)
MARKS = re.compile(r"@|\bat\b", re.ASCII)

#: The least share of true examples among accepted ones.
PRECISION = 0.995
#: Bytes of text that are looked at together.
SLICE_BYTES = 4_000_000


class Detector(NamedTuple):
    model: GBTClassificationModel | None
    #: Least probability by kind.
    thresholds: dict[str, float]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def octet(digits: str) -> int | None:
    """The value of a part of an address, if it is at most 255; digits may be very many."""
    digits = digits.lstrip("0")
    return int(digits or 0) if len(digits) <= 3 and int(digits or 0) <= 255 else None


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Strict addresses, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[int, str, int]]:
    """All spans of the strict patterns as (start, kind, end), in order of start and kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(octet(part) is not None for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Candidates of every kind that their characters and digits allow; they may overlap."""
    if "@" in text or " at " in text or "at" in text and any(c in text for c in "[({"):
        for m in LOOSE_EMAIL.finditer(text):
            yield "email", m.start(), m.end()
    for m in LOOSE_NUMBER.finditer(text):
        digits = sum(c.isdigit() for c in m[0])
        for kind, least, most in (("ip", 7, 12), ("card", 14, 19), ("phone", 7, 15)):
            if least <= digits <= most and not is_refuted(kind, m[0]):
                yield kind, m.start(), m.end()


def features(kind: str, span: str, before: str, after: str) -> list[float]:
    """Format of a span and of the characters around it. An address may have any length, so that is left out."""
    digits = re.sub(r"\D", "", span, flags=re.ASCII)
    groups = re.findall(r"[0-9]+", span)
    separators = re.findall(r"[^\w]+", span, re.ASCII)
    sizes = [len(g) for g in groups] or [0]
    return [float(x) for x in (
        KINDS.index(kind), len(digits), len(groups), min(sizes), max(sizes), sizes[-1], 0 if kind == "email" else len(span),
        len(groups) == 4 and max(sizes) <= 3 and max(map(int, groups)) <= 255, passes_luhn(digits) if digits else False,
        len(set(separators)), max(map(len, separators), default=0), span[:1] in "+(", "(" in span[1:], "." in span,
        len(MARKS.findall(span)), "[" in span or "(at" in span or "{" in span, " dot " in span or " at " in span,
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "=#$€£%", sum(c.isdigit() for c in before + after))]


def examples(kind: str, span: str) -> Iterator[tuple[str, int]]:
    """A strict span in looser styles (1) and broken in ways that make it something else (0)."""
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    if kind == "email":
        name, _, domain = span.partition("@")
        for at, dot in ((" [at] ", " [dot] "), ("(at)", "."), (" at ", " dot "), (" @ ", ".")):
            yield name + at + domain.replace(".", dot), 1
        yield f"{name} at {domain.partition('.')[0]}. {name}", 0
        yield f"{name}. at {domain.partition('.')[0]} . the", 0
    elif kind == "ip":
        yield "[.]".join(groups), 1
        yield " . ".join(groups), 1
        yield "[.]".join([str(octet(groups[0]) + 256), *groups[1:]]), 0
        yield " ".join(groups), 0
        yield "-".join(groups), 0
    elif kind == "card":
        fours = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        for separator in (".", "  ", " - ", "_"):
            yield separator.join(fours), 1
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + len(span) % 8) % 10)
        yield wrong, 0
        yield ".".join(wrong[i:i + 4] for i in range(0, len(wrong), 4)), 0
    else:
        local = digits[-10:]
        for style in ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}"):
            yield style.format(local[:3], local[3:6], local[6:]), 1
        yield f"00{digits[:-10]} {local[:3]} {local[3:6]} {local[6:]}", 1
        yield local, 0
        yield f"{local[:4]}-{local[4:6]}-{local[6:8]}", 0
        yield f"{local[:5]}.{local[5:]}", 0
        yield f"{local[:2]}/{local[2:4]}/{local[4:8]}", 0
        # The formats of a span of years, a date with its hour, a time stamp, a book number, a range, thousands and a list of ranges.
        yield f"{local[:4]}-{local[4:8]}", 0
        yield f"{local[:4]}-{local[4:6]}-{local[6:8]} {local[8:]}", 0
        yield f"{local[:8]}_{local[:6]}", 0
        yield f"978-{local[0]}-{local[1:3]}-{local[3:9]}-{local[9]}", 0
        yield f"{local[:6]}-{local[4:]}", 0
        yield f"{local[0]} {local[1:4]} {local[4:7]} {local[7:]}", 0
        yield f"{local[:3]}-{local[3:5]} {local[5:8]}-{local[8:]}", 0


def is_refuted(kind: str, span: str) -> bool:
    """Whether a candidate's digits rule out its kind: a wrong check digit, or not four parts of at most 255."""
    groups = re.findall(r"[0-9]+", span)
    if kind == "card":
        return not passes_luhn("".join(groups))
    return kind == "ip" and (len(groups) != 4 or any(octet(g) is None for g in groups))


def free_of(spans: list[tuple[int, str, int]]) -> Callable[[int, int], bool]:
    """Tells whether a range of characters overlaps none of the spans, which are in order of their starts."""
    starts, ends = [], []
    for start, _, end in spans:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def free(start: int, end: int) -> bool:
        before = bisect.bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    return free


def _surroundings(text: str) -> Callable[[int, int], tuple[str, str]]:
    return lambda start, end: (text[max(0, start - 8):start], text[end:end + 8])


def scan(text: Column | str) -> Column:
    """One pass over a whole text; null counts as empty.

    Gives ``strict`` spans, further ``loose`` candidates with their features, and
    ``examples`` to learn from, each different one with its number ``n``.
    """
    span = "start:bigint,kind:string,end:bigint"

    @F.arrow_udf(f"struct<strict:array<struct<{span}>>,loose:array<struct<{span},features:array<double>>>,"
                 "examples:array<struct<kind:string,label:int,features:array<double>,n:bigint>>>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([scanned(part) for part in slices(texts, SLICE_BYTES)] or [scanned(texts)])

    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            text = value or ""
            strict = strict_spans(text)
            around = _surroundings(text)
            free = free_of(strict)
            loose = [{"start": a, "kind": kind, "end": b, "features": features(kind, text[a:b], *around(a, b))}
                     for kind, a, b in loose_spans(text) if free(a, b)]
            shown = Counter((kind, label, tuple(features(kind, made, *around(a, b))))
                            for a, kind, b in strict for made, label in examples(kind, text[a:b]))
            rows.append({"strict": [dict(zip(("start", "kind", "end"), s)) for s in strict], "loose": loose,
                         "examples": [{"kind": kind, "label": label, "features": found, "n": n}
                                      for (kind, label, found), n in shown.items()]})
        spans = [("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]
        numbers = ("features", pa.list_(pa.float64()))
        return pa.array(rows, pa.struct([("strict", pa.list_(pa.struct(spans))), ("loose", pa.list_(pa.struct([*spans, numbers]))),
                                         ("examples", pa.list_(pa.struct([("kind", pa.string()), ("label", pa.int32()), numbers, ("n", pa.int64())])))]))

    return of(F.col(text) if isinstance(text, str) else text)


def fit(shown: DataFrame) -> Detector:
    """Boost trees on the examples and set each kind's threshold on a held-out quarter.

    Each row of ``shown`` stands for ``n`` equal examples and weighs as much. A
    threshold lies halfway between the lowest score at which the accepted
    held-out examples reach the wanted precision and the next score below. A
    quarter of each row's examples is held out, so no common format is held out
    as a whole. Without examples of both labels nothing is ever added.
    """
    held_out = F.floor((F.col("n") + F.pmod(F.xxhash64("kind", "label", "features"), F.lit(4))) / 4)
    rows = shown.select("kind", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"),
                        held_out.alias("held_out"), (F.col("n") - held_out).cast("double").alias("weight"))
    train = rows.where("weight > 0")
    if train.select("label").distinct().count() < 2:
        return Detector(None, {})
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, weightCol="weight").fit(train)
    judged = (model.transform(rows.where("held_out > 0"))
              .groupBy("kind", F.round(F.get(vector_to_array("probability"), F.lit(1)), 3).alias("p"))
              .agg(F.sum(F.col("label") * F.col("held_out")).alias("right"), F.sum("held_out").alias("n")).toPandas())
    thresholds = {}
    for kind, found in judged.groupby("kind"):
        found = found.sort_values("p", ascending=False)
        good = found.right.cumsum() / found.n.cumsum() >= PRECISION
        if good.any():
            lowest = float(found.p[good].min())
            below = float(found.p[found.p < lowest].max()) if (found.p < lowest).any() else 0.0
            thresholds[kind] = max(0.5, (lowest + below) / 2)
    return Detector(model, thresholds)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The spans to redact in every text.

    Returns the key with ``strict`` and ``added``, arrays of (start, kind, end)
    in characters, end exclusive. Added spans never overlap strict ones. The
    trees learn from the strict spans of all documents. Null and empty texts
    have no spans; rows that share a key are searched each by itself.
    """
    return _find(docs, [key], text).select(f"row.{key}", "strict", "added")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every span of the text replaced by its kind in brackets.

    Of overlapping spans the first is replaced and takes the rest of the others
    with it. A null text stays null.
    """
    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done, parts = 0, []
        for part in slices(texts, SLICE_BYTES):
            parts.append(tagged(part, spans.slice(done, len(part))))
            done += len(part)
        return pa.concat_arrays(parts or [tagged(texts, spans)])

    def tagged(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for value, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for span in sorted(found, key=lambda s: (s["start"], s["end"])):
                if span["start"] >= done:
                    parts += [value[done:span["start"]], f"[{span['kind']}]"]
                done = max(done, span["end"])
            result.append("".join([*parts, value[done:]]) if parts else value)
        return pa.array(result, pa.string())

    found = _find(docs, docs.columns, text)
    clean = replaced(F.col("row")[text], F.concat("strict", "added")).alias(text)
    return found.select(*[clean if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def _find(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """Some columns of each document, as the struct ``row``, with the strict and the added spans."""
    stage = Stage(docs.sparkSession, "privacy")
    found = stage.keep(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*columns).alias("row"),
                                   scan(text).alias("spans")).select("number", "row", "spans.*"))
    shown = found.select(F.explode("examples").alias("e")).groupBy("e.kind", "e.label", "e.features").agg(F.sum("e.n").alias("n"))
    detector = fit(stage.keep(shown))
    if detector.model is None:
        return found.select("row", "strict", F.slice("strict", 1, 0).alias("added"))
    loose = found.select("number", F.explode("loose").alias("l")).select("number", "l.*").withColumn("features", array_to_vector("features"))
    least = F.lit(2.0)
    for kind, threshold in detector.thresholds.items():
        least = F.when(F.col("kind") == kind, threshold).otherwise(least)
    # Stored, so that Spark knows their size: where they are few enough to broadcast, the texts are not shuffled.
    accepted = stage.keep(detector.model.transform(loose).where(F.get(vector_to_array("probability"), F.lit(1)) >= least)
                .groupBy("number").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("added")))
    return found.join(accepted, "number", "left").select(
        "row", "strict", F.coalesce("added", F.slice("strict", 1, 0)).alias("added"))
