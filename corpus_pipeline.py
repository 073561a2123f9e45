"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

Every stage takes (spark, docs, location) and returns a DataFrame; all but the
last return the columns of ``documents``.  ``location`` holds the tables that a
stage may need besides the documents, such as the quality labels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.lineage import checkpoint_dir
from mostrador.llm import byte_pairs, near_duplicates, queries, repeated_lines, site_quality, source_mix
from mostrador.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents whose text and site speak for low quality."""
    labels = spark.read.parquet(table_path(location, "labels")).select("doc_id", F.col("quality").alias("label"))
    judged = site_quality.judge_quality(docs, site_quality.train(docs, labels))
    return judged.where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop lines that ten documents or more have."""
    cleaned = repeated_lines.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or thin out documents so that each source has its share of words."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document; ``intact`` says that they decode to its text."""
    keyed = docs.select("doc_id", "lang", "source", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    encoded = byte_pairs.encode(keyed, queries.vocabulary_path())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", (F.xxhash64("decoded") == F.col("text_key")).alias("intact"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", drop_shared_lines),
    ("near_duplicates", keep_one_copy),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents under ``location``.

    Each stage's result becomes a Parquet table in the shared checkpoint
    folder and is read from there by the next.
    """
    docs = queries.documents(spark, location)
    folder = f"{checkpoint_dir(docs)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
