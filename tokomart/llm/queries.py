"""Corpus jobs over the tables of a data folder, each as a function of (spark, data_dir).

The folder of tokenizer files comes from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm import (bytepairs, collocations, decontamination, language, packing, privacy, repeats, sharding, simhash, toxicity,
                          vectors)

SHARDS = 24


def tokenizer(file: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random to 24 shards of equal row counts, with each text's size and checksum."""
    dealt = sharding.shuffle_into_shards(_read(spark, data_dir, "documents"), SHARDS)
    return dealt.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from training."""
    docs = _read(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model_path = tokenizer("piece_bpe_32k.model")
    languages, probability = language.fit(docs.where(~held_out), model_path)
    predicted = docs.select("doc_id", held_out.alias("held_out"),
                            language.predict("text", languages, probability, model_path).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 ids, with a checksum of each piece's ids."""
    @F.arrow_udf("bigint")
    def checksum(pieces: pa.Array) -> pa.Array:
        ids, bounds = pieces.values.to_numpy().astype("<i4", copy=False), pieces.offsets.to_numpy()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())

    packed = packing.pack(packing.token_pieces(_read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json")))
    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group within three bits."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the documents is held out from training."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    lexicon = toxicity.fit(docs, labels.where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.score("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and kind in the order of the kinds, joined by commas."""
    rank = {kind: i for i, kind in enumerate(privacy.KINDS)}
    order = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"),
                                                               s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and all spans."""
    found = privacy.find_personal_data(_read(spark, data_dir, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"),
                        _listed(F.concat("strict", "added")).alias("spans"))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark's items as question and answer: an item's last sentence is its answer."""
    sentences = r"(?s)^(.*[.!?])\s+(\S[^.!?]*[.!?]*)\s*$"
    answer = F.when(F.col("text").rlike(sentences), F.regexp_extract("text", sentences, 2)).otherwise(F.col("text"))
    return _read(spark, data_dir, "benchmark").select(
        "item_id", F.regexp_extract("text", sentences, 1).alias("question"), answer.alias("answer"))


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document."""
    return decontamination.find_test_items(_read(spark, data_dir, "documents"), benchmark_items(spark, data_dir))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more."""
    return vectors.similar_vectors(_read(spark, data_dir, "embeddings"), threshold=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier document has."""
    left = repeats.without_repeats(_read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words occur together most of the time."""
    return collocations.collocations(_read(spark, data_dir, "documents"), top=2000).withColumnRenamed("language", "lang")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level token ids, and the bytes that decoding them gives, both as digests."""
    path = tokenizer("byte_bpe_50k.tiktoken")
    return bytepairs.digests(bytepairs.encode(_read(spark, data_dir, "documents"), path), path)
