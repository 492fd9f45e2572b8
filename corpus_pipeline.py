"""Prepares a document table for training, stage by stage.

Texts without a recognised language go, one document of each group of near
copies stays, documents with benchmark items go, personal data is replaced by a
tag of its kind, and what remains is packed into token sequences. Each stage's
result is written to the cluster's shared folder and read by the next.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm import decontamination, language, packing, privacy, queries, simhash
from tokomart.llm.staging import Stage

#: Least posterior probability of a document's language.
LANGUAGE_SCORE = 0.5
#: Most bytes of a batch that Spark hands to Python. Its own limits let a batch of long texts take tens of megabytes,
#: several times over in each task.
BATCH_BYTES = 4_000_000


def in_small_batches(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage with texts handed to Python in batches of ``BATCH_BYTES``.

    The session keeps the setting, since the stage's result is computed only when it is written.
    """
    @functools.wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return step(spark, docs, sf_dir)

    return run_step


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected``.

    The ids are stored first, so that Spark knows their size: where they are few
    enough to broadcast, the texts are not shuffled.
    """
    ids = Stage(docs.sparkSession, "rejected").keep(rejected.select("doc_id").distinct())
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has letters and one likely language."""
    model_path = queries.tokenizer("piece_bpe_32k.model")
    languages, probability = language.fit(docs, model_path)
    found = docs.withColumn("_language", language.predict("text", languages, probability, model_path))
    kept = (F.col("_language.language") != language.UNDETERMINED) & (F.col("_language.score") >= LANGUAGE_SCORE)
    return found.where(kept).drop("_language")


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group within three fingerprint bits."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return without(docs, groups.where("doc_id <> component_id"))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_test_items(docs, queries.benchmark_items(spark, sf_dir))
    return without(docs, leaks)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by tags, and count the characters anew."""
    texts = privacy.redact(docs).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return texts.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 token ids; one row per piece, with its ids and its place."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer("word_bpe_49k.json")))


STAGES = [(name, in_small_batches(step)) for name, step in (
    ("language", identified), ("near duplicates", deduplicated), ("benchmark items", decontaminated),
    ("personal data", redacted), ("packing", packed))]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    stage = Stage(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stage.keep(step(spark, docs, sf_dir))
    return docs
