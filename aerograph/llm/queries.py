"""Each operator over its whole table: functions of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm import bpe, collocations, infill, inner_product, jaccard, language_model, lines, mixing, neighbours, privacy, toxicity, urls
from aerograph.llm.tables import read


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id; the toxicity classifier never learns from their labels."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest neighbours by cosine of every 50th vector."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every 100th vector."""
    return inner_product.highest(read(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return jaccard.jaccard_groups(read(spark, data_dir, "documents"), words=3, percent=90)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of one and a half times the corpus takes, sources weighing 5, 2 and 1."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the spans as text with a digest of the patterns' ones."""
    found = privacy.personal_spans(read(spark, data_dir, "documents"))
    counts = [privacy.count_of(F.col("base"), k).alias(f"n_{name}") for k, name in enumerate(privacy.KINDS[:-1])]
    return found.select(
        "doc_id", *counts, F.sha2(F.encode(privacy.listed(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        privacy.listed(F.col("spans")).alias("spans"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the address of every page."""
    return urls.judge_urls(read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, up to small changes."""
    return lines.dedupe_lines(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and digests of the ids and of the text that they decode to."""
    tokens = bpe.encode_texts(read(spark, data_dir, "documents"), byte_vocabulary(), decode=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-the-middle, with digests of the result and of the text restored from it."""
    texts = infill.restore(infill.fill_in_middle(read(spark, data_dir, "documents")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words most exceed chance in standing together."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of word pairs learnt from nine tenths of them."""
    docs = read(spark, data_dir, "documents")
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = language_model.fit(docs, ~kept_back)
    return language_model.score(docs, model).select(
        "doc_id", kept_back.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
