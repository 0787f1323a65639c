"""From documents to training tokens, in five stages.

Toxic documents go, then lines that repeat earlier ones, then all but one document of each
group of near copies; what is left is mixed to the sources' weights and encoded. Each
stage works on all that the one before it kept. Its result is written to the shared folder and
read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm import bpe, jaccard, lines, mixing, toxicity
from aerograph.llm.queries import byte_vocabulary, held_out
from aerograph.llm.tables import read, small
from aerograph.operators.scans import fixed
from aerograph.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model, keep=COLUMNS).where("score < 0.5").select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each line kept where it comes first."""
    cleaned = lines.dedupe_lines(docs, keep=COLUMNS)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles, the one with the smallest id.

    Rows are told apart by id and text, so a text that shares its id with a copy stays. Of rows equal in both, one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows = fixed(jaccard.text_groups(docs, words=5, percent=80).where("group IS NOT NULL").select("group", place.alias("place")))
    firsts = fixed(rows.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = fixed(rows.join(small(firsts), "group").select(
        F.col("place.doc_id").alias("d"), F.col("place.text_key").alias("k"), (F.col("place") == F.col("first")).alias("stays")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.xxhash64("text") == F.col("k"))
    docs = docs.select(*COLUMNS)
    kept = docs.join(small(fixed(members.where("stays"))), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(small(members), same, "left_anti").union(kept)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each as a whole."""
    mix = mixing.mix_sources(docs, keep=COLUMNS)
    return mix.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it."""
    tokens = bpe.encode_texts(docs, byte_vocabulary(), keep=("doc_id", "text"), decode=True)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "n_tokens", "ids", same.alias("decodes"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_to_weights),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the last one's result."""
    docs, folder = read(spark, data_dir, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
