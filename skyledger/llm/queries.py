"""Predefined queries over a directory of corpus tables. Each takes `(spark, data_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    corpus,
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    token_files,
    toxicity,
    urls,
)
from skyledger.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def token_checksums(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token files, then read them back and return each document's position and CRC-32.

    `path` defaults to a scratch directory that lasts until the application ends.
    `tokenizer_dir` must contain `TOKENIZER` and defaults to the TOKENIZER_DIR environment variable.
    """
    path = path or create_scratch_folder(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    token_files.write_tokens(docs, path, tokenizer_path, END_ID, by_word=True)
    tokens_df = token_files.read_tokens(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def get_high_quality_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return corpus.read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the compressed token files and a checksum of its token ids."""
    return token_checksums(corpus.read(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination: overlap size, matched items and match positions."""
    matches_df = decontamination.find_matches(
        corpus.read(spark, data_dir, "documents"),
        corpus.read(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        F.to_json("matches").alias("matches"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability for rebalancing sources, languages and topics."""
    return mixing.mixture(corpus.read(spark, data_dir, "documents"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicates.duplicate_classes(corpus.read(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality and flag whether it is sampled."""
    return quality.resample(
        corpus.read(spark, data_dir, "documents"), get_high_quality_ids(spark, data_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its bytes. A quarter of the corpus is held out from training."""
    docs = corpus.read(spark, data_dir, "documents").withColumn(
        "held_out", corpus.in_fold("doc_id", 4, 2)
    )
    predictions_df = docs.withColumn(
        "found",
        language.predict_language("text", language.fit(docs.filter("not held_out"))),
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to trees trained on the rule-labelled pages."""
    return urls.classify_urls(corpus.read(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting examples. A third is held out from training."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.in_fold("doc_id", 3, 1)
    model = toxicity.fit(docs, corpus.read(spark, data_dir, "labels").filter(~held_out))
    return docs.withColumn("found", toxicity.predict_toxicity("text", model)).select(
        "doc_id",
        held_out.alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json("found.evidence").alias("evidence"),
    )
