"""Text operators against plain restatements of what they compute."""

from __future__ import annotations

import math
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import ODD
from tokomart.llm import decontamination, language, packing, privacy, queries, repeats, simhash, toxicity
from tokomart.llm.tokens import token_ids


def words(rng, letters: str, count: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(count))


def test_token_ids_equal_the_tokenizer_library(tokenizers, rng):
    path = f"{tokenizers}/word_bpe_49k.json"
    texts = ODD + ["".join(rng.choice("aábcdeé'sßtlrve12½,.!-<|>ñ\n x") for _ in range(50)) for _ in range(500)]
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids.tolist() for ids in token_ids(pa.array(texts), path, 0)] == [e.ids + [0] for e in expected]


def test_packing_places_every_piece_once_without_gaps(documents, tokenizers, rng):
    path = f"{tokenizers}/word_bpe_49k.json"
    texts = ODD + [words(rng, "abcde", rng.randint(1, 400)) for _ in range(300)]
    rows = packing.pack(packing.token_pieces(documents(texts), path, capacity=256), capacity=256).toPandas()
    for i, ids in enumerate(token_ids(pa.array(texts), path, 0)):
        own = rows[rows.doc_id == i].sort_values("piece")
        cuts = range(0, len(ids), 256)
        assert own.start.tolist() == list(cuts)
        assert [list(part) for part in own.ids] == [ids[c:c + 256].tolist() for c in cuts]
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    totals = placed.groupby("sequence_id").length.sum()
    # Best-fit decreasing needs at most 11/9 of the fewest possible sequences and one more.
    assert totals.max() <= 256 and len(totals) <= 11 / 9 * packing.least_sequences(rows.length.to_numpy(), 256) + 1


def test_checksums_are_those_of_the_packed_ids(documents, spark, tokenizers, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    documents(ODD).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_documents(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "piece"])
    expected = [zlib.crc32(ids[c:c + 2048].tobytes()) for ids in token_ids(pa.array(ODD), f"{tokenizers}/word_bpe_49k.json", 0)
                for c in range(0, len(ids), 2048)]
    assert rows.ids_crc32.tolist() == expected


def test_pipeline_ends_with_the_ids_of_every_document(documents, spark, tokenizers, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    texts = ["a plain text", None, "word " * 5000]
    rows = corpus_pipeline.packed(spark, documents(texts), "").toPandas().sort_values(["doc_id", "piece"])
    for i, ids in enumerate(token_ids(pa.array(texts), f"{tokenizers}/word_bpe_49k.json", 0)):
        assert np.concatenate(rows[rows.doc_id == i].ids.tolist()).tolist() == ids.tolist()


def test_partitions_that_miss_their_bound_exchange_pieces(spark, monkeypatch, rng):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    lengths = [rng.randint(20, 70) for _ in range(400)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id bigint, piece int, length bigint")
    rows = packing.pack(pieces, capacity=100).toPandas()
    assert sorted(rows.doc_id) == list(range(400))
    assert rows.groupby("sequence_id").length.sum().max() <= 100
    assert rows.sequence_id.nunique() >= packing.least_sequences(np.array(lengths), 100)


@pytest.mark.parametrize(("lengths", "least"), [([60, 60, 60], 3), ([50, 50, 50], 2), ([34, 34, 34, 34, 34], 3), ([100], 1)])
def test_lower_bound_knows_what_does_not_fit_together(lengths, least):
    assert packing.least_sequences(np.array(lengths), 100) == least


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def test_near_duplicates_equal_all_pairs(documents, rng):
    texts = list(ODD)
    for _ in range(40):
        base = words(rng, "abcdefgh", 300).split()
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(base))
            base[rng.randrange(300)] = "changed"
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if ((p ^ q) % 2**64).bit_count() <= 3) for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == group


def test_fingerprints_are_looked_up_without_a_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(100).withColumn("fingerprint", F.xxhash64("id"))).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_language_of_held_out_texts(documents, tokenizers, rng):
    path = f"{tokenizers}/piece_bpe_32k.model"
    texts = [words(rng, letters, 30) for _ in range(60) for letters in ("theandor", "lequeaur", "dieichun")]
    labelled = documents(texts).withColumn("lang", F.element_at(F.array(*map(F.lit, ["en", "fr", "de"])), (F.col("doc_id") % 3 + 1).cast("int")))
    languages, probability = language.fit(labelled.where("doc_id < 120"), path)
    found = labelled.select("lang", "doc_id", language.predict("text", languages, probability, path).alias("p")).where("doc_id >= 120")
    assert found.where("p.language <> lang").count() <= 1
    odd = documents(ODD).select(language.predict("text", languages, probability, path).alias("p")).collect()
    assert [r.p.language for r in odd[:3]] == ["und"] * 3 and all(0 <= r.p.score <= 1 for r in odd)


def test_forward_pass_sums_all_cuts(tokenizers):
    pieces = language.vocabulary(f"{tokenizers}/piece_bpe_32k.model")
    probability = np.random.default_rng(1).random((len(pieces.hashes), 1))
    parts, _ = language.word_parts(["then", "é", "thethe"])
    lattice = language.Lattice(parts, pieces)
    total = lattice.forward(probability)[lattice.lengths, np.arange(3), 0]

    def piece(text: str) -> float:
        value = 0
        for c in text:
            value = (value * int(language.BASE) + ord(c)) % 2**64
        at = np.searchsorted(pieces.hashes, np.uint64(value))
        known = at < len(pieces.hashes) and pieces.hashes[at] == np.uint64(value)
        return (probability[at, 0] if known else 0) + (language.UNKNOWN if len(text) == 1 else 0)

    def summed(text: str) -> float:
        return sum(piece(text[:n]) * summed(text[n:]) for n in range(1, len(text) + 1)) if text else 1.0

    assert np.allclose(total, [summed(str(parts[i])) for i in lattice.order], rtol=1e-9)


def test_toxic_words_are_found_in_disguise_and_spared_in_exceptions(spark, documents, rng):
    texts, toxic = [], []
    for i in range(600):
        body = words(rng, "abcdeghij", 40).split()
        if i % 4 == 0:
            body.insert(rng.randrange(40), "zonkhead")  # stands for an insult, made up for the test
        if i % 4 == 1:
            body[5:5] = ["captain", "zonkhead"]
        texts.append(" ".join(body))
        toxic.append(int(i % 4 == 0))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id bigint, toxic int")
    lexicon = toxicity.fit(documents(texts), labels)
    shown = documents(["you Z0nkh3ad here", "the captain zonkhead here", "a fine day", None, ""])
    scores = [r[0] for r in shown.select(toxicity.score("text", lexicon)).collect()]
    assert scores[0] >= 0.5 > max(scores[1:])


STRICT = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))


def test_strict_spans_equal_the_plain_patterns(rng):
    def valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "card": 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15}[kind]

    for _ in range(4000):
        text = "".join(rng.choice(["1", "42", "0", ".", ".", "-", " ", "@", "a.b", "x", "+", "(", ")", "4111111111111111"]) for _ in range(25))
        expected = sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(STRICT) for m in re.finditer(pattern, text) if valid(kind, m[0]))
        assert privacy.strict_spans(text) == [(a, privacy.KINDS[k], b) for a, k, b in expected], text


def test_redaction_keeps_rows_and_other_columns(documents):
    # All personal data here is made up for the test.
    texts = ["write to jo.doe@mail.example.com or +1 (312) 555-0142", None, "nothing here"]
    rows = privacy.redact(documents(texts)).sort("doc_id").collect()
    assert [r.text for r in rows] == ["write to [email] or [phone]", None, "nothing here"]
    assert rows[0].part == "x"


def test_long_texts_keep_their_own_spans(documents):
    # Made-up addresses in texts that are not looked at all at once.
    texts = ["word " * 400_000 + f"jo{i}@mail.example.com" * (i % 2) for i in range(6)]
    rows = privacy.redact(documents(texts).coalesce(1)).sort("doc_id").collect()
    assert [r.text for r in rows] == ["word " * 400_000 + "[email]" * (i % 2) for i in range(6)]


def test_pipeline_stages_get_long_texts_in_small_batches(spark, documents):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes])})

    step = corpus_pipeline.in_small_batches(lambda spark, docs, folder: docs.select("text").mapInArrow(sizes, "size bigint"))
    found = [row["size"] for row in step(spark, documents(["word " * 100_000] * 40).coalesce(1), "").collect()]
    assert sum(found) > 20_000_000 and max(found) <= corpus_pipeline.BATCH_BYTES + 600_000
    assert all(step.__wrapped__ for _, step in corpus_pipeline.STAGES)


def test_common_loose_styles_are_redacted_too(documents, rng):
    # All names and numbers here are made up for the test.
    def number(style: str) -> str:
        return style.format(rng.randint(201, 989), rng.randint(200, 999), rng.randint(1000, 9999))

    texts = []
    for _ in range(300):
        name, host = words(rng, "abcdefgh", 2).split()
        texts += [f"{words(rng, 'klmno', 5)} {span} {words(rng, 'klmno', 5)}" for span in (
            number("+1 ({}) {}-{}"), f"{name}@{host}.example.com", number("({}) {}-{}"), number("{}-{}-{}"),
            f"{name} [at] {host} [dot] com")]
    harmless = ["open 2019-2020 only", "on 2024-05-12 10:30", "at 1700000000 sec", "sum 1 000 000 000 eur", "we met at home . Then we left"]
    rows = privacy.redact(documents(texts + harmless)).sort("doc_id").collect()
    assert [r.text for r in rows[len(texts):]] == harmless
    tags = ["[phone]", "[email]", "[phone]", "[phone]", "[email]"]
    missed = [texts[i] for i, r in enumerate(rows[:len(texts)]) if tags[i % 5] not in r.text]
    assert not missed, (len(missed), missed[:5])


def test_spans_of_every_text_are_learned_from(documents):
    # Made-up addresses.
    texts = [f"{'text ' * i}jo@mail.example.com" for i in range(20)] + ["jo@mail.example.com " * 50, "none"]
    shown = documents(texts).sort("doc_id").select(privacy.scan("text").alias("s")).select("s.examples").collect()
    one = len(list(privacy.examples("email", "jo@mail.example.com")))
    assert [sum(e.n for e in r.examples) for r in shown] == [one] * 20 + [50 * one, 0]


def test_numbers_and_lists_of_any_length_are_read(documents):
    # Made-up addresses and numbers.
    zeros, many = "0" * 5000 + ".1.1.1", " ".join(f"u{i}@mail.example.com 10.0.{i % 256}.1" for i in range(50_000))
    started = time.monotonic()
    found = {r.doc_id: r for r in privacy.find_personal_data(documents([zeros, many, "9" * 6000 + ".1.1.1"])).collect()}
    assert [len(found[i].strict) for i in range(3)] == [1, 100_000, 0]
    assert time.monotonic() - started < 60


def test_ranges_that_overlap_no_span():
    free = privacy.free_of([(2, "ip", 5), (4, "card", 9), (9, "ip", 10), (20, "ip", 30)])
    for start in range(35):
        for end in range(start + 1, 36):
            assert free(start, end) == all(end <= a or b <= start for a, b in ((2, 5), (4, 9), (9, 10), (20, 30)))


def test_digits_can_rule_out_a_kind():
    # Made-up numbers.
    assert privacy.is_refuted("card", "4111 1111 1111 1112") and not privacy.is_refuted("card", "4111.1111.1111.1111")
    assert privacy.is_refuted("ip", "300[.]1[.]2[.]30") and not privacy.is_refuted("ip", "10[.]1[.]20[.]30")
    assert not privacy.is_refuted("phone", "312-555-0142") and not privacy.is_refuted("email", "jo [at] mail [dot] com")


def test_leaks_are_found_in_any_case_and_clean_texts_left(spark, documents, rng):
    items = [(i, words(rng, "abcdefgh", 20), words(rng, "abcdefgh", 8)) for i in range(30)] + [(30, None, None), (31, "", "")]
    table = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    filler = [words(rng, "abcdefgh", 200) for _ in range(30)]
    texts = [f"{f[:300]} {(q + ' ' + a).upper()}! {f[300:]}" for f, (_, q, a) in zip(filler, items[:30])] + filler + ODD
    texts.append(items[0][1])  # a question without its answer
    found = {(r.doc_id, r.item_id) for r in decontamination.find_test_items(documents(texts), table).collect()}
    assert found == {(i, i) for i in range(30)}


def test_leaks_equal_scoring_every_passage_against_every_item(spark, documents, rng, monkeypatch):
    # Made-up test items, some of whose words are changed where documents quote them.
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 9)
    items = [(f"t{i}", words(rng, "abcdef", rng.randint(6, 25)), words(rng, "abcdef", rng.randint(1, 9))) for i in range(25)]
    texts = []
    for _ in range(150):
        quoted = [w if rng.random() < 0.97 else "zz" for w in " ".join(rng.choice(items)[1:]).split()]
        texts.append(" ".join([words(rng, "abcdef", rng.randint(1, 60)), *quoted, words(rng, "abcdef", rng.randint(1, 60))]))
    split = {i: (q.split(), a.split()) for i, q, a in items}
    holding = Counter(w for q, a in split.values() for w in {*q, *a})
    mean = sum(len(q + a) for q, a in split.values()) / len(items)

    def impacts(item):
        return {w: math.log(1 + (len(items) - holding[w] + 0.5) / (holding[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))
                for w, n in Counter(item).items()}

    expected = set()
    for start in range(0, len(items), 9):  # passages are as long as the longest item of a pass asks for
        part = [i for i, _, _ in items[start:start + 9]]
        span = max(len(q + a) for q, a in (split[i] for i in part))
        for doc, text in enumerate(texts):
            body = text.split()
            for at in range(0, len(body) + 1, span):
                passage = body[at:at + 2 * span]
                for i in part:
                    own = impacts(split[i][0] + split[i][1])
                    score = sum(v for w, v in own.items() if w in set(passage)) / sum(own.values())
                    if score >= 0.5 and all(decontamination.overlap(s, f" {' '.join(passage)} ") >= 0.8 for s in split[i]):
                        expected.add((doc, i))
    table = spark.createDataFrame(items, "item_id string, question string, answer string").coalesce(1)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_test_items(documents(texts), table).collect()}
    assert found == expected and 50 < len(expected) < 150


def test_repeated_passages_equal_a_table_of_all_strings(documents, rng):
    shared = [words(rng, "abcdé", 25) for _ in range(5)]
    texts = ODD[:-2] + [" ".join(rng.choice(shared)[rng.randrange(40):] if rng.random() < 0.5 else words(rng, "abcdé", 12)
                                 for _ in range(rng.randint(1, 8))) for _ in range(120)] + ["!" * 400, "?" + "!" * 300]
    rows = {r.doc_id: r for r in repeats.without_repeats(documents(texts)).collect()}
    seen: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for s in range(len(body) - 49):
            if seen.setdefault(body[s:s + 50], i) < i:
                gone[s:s + 50] = True
        kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
        runs = int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (len(body), int(gone.sum()), runs, kept)


def test_empty_tables_give_empty_results(spark, documents, tokenizers):
    none = documents(["a"]).where("false")
    items = spark.createDataFrame([], "item_id bigint, question string, answer string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    languages, probability = language.fit(none.withColumn("lang", F.lit("en")), f"{tokenizers}/piece_bpe_32k.model")
    results = [packing.pack(packing.token_pieces(none, f"{tokenizers}/word_bpe_49k.json")), simhash.near_duplicates(none),
               none.select(language.predict("text", languages, probability, f"{tokenizers}/piece_bpe_32k.model")),
               none.select(toxicity.score("text", toxicity.fit(none, labels))), privacy.find_personal_data(none), privacy.redact(none),
               decontamination.find_test_items(none, items), repeats.without_repeats(none)]
    assert [r.count() for r in results] == [0] * len(results)
