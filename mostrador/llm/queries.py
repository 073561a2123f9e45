"""The document operators applied to whole tables.

Each function takes the session and the folder that holds ``documents.parquet``
(and ``labels.parquet``, where something is learned) and returns one row per
document, unless it says otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.lineage import checkpoint_dir
from mostrador.llm import (
    archives, byte_pairs, fingerprints, host_rules, infilling, languages, near_duplicates, personal_data, repeated_lines,
    site_quality, source_mix, source_terms, toxicity,
)
from mostrador.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"


def documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(table_path(location, "documents"))


def vocabulary_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's id puts it in the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def fingerprint_documents(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of all texts, before and after half of each is replaced."""
    return fingerprints.edit_robustness(documents(spark, location))


def judge_hosts(spark: SparkSession, location: str) -> DataFrame:
    """Counts of each text and the verdict of the document and host rules."""
    return host_rules.apply_host_rules(documents(spark, location))


def encode_documents(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    return byte_pairs.digests(byte_pairs.encode(documents(spark, location).select("doc_id", "text"), vocabulary_path()))


def locate_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Number and places of personal data in every text."""
    found = personal_data.find_personal_data(documents(spark, location))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"].isin(*personal_data.BASE))
    return found.select(
        "doc_id", *map(count, personal_data.BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def group_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_duplicates.near_duplicates(documents(spark, location), shingle_words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def remove_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """How many lines each text loses to lines of ten documents or more, and a digest of the rest."""
    kept = repeated_lines.drop_repeated_lines(documents(spark, location).select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judge_sites(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document from its text, host and section."""
    docs = documents(spark, location).select("doc_id", "source", "lang", "text")
    labels = spark.read.parquet(table_path(location, "labels")).select("doc_id", F.col("quality").alias("label"))
    return site_quality.judge_quality(docs, site_quality.train(docs, labels)).drop("text", "source", "lang")


def score_toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = documents(spark, location), _held_out(5, 0)
    labels = spark.read.parquet(table_path(location, "labels")).where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    return source_mix.mix_sources(documents(spark, location)).drop("text_key")


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs, held_out = documents(spark, location), _held_out(3, 1)
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    predicted = languages.predict_languages(docs, languages.train(docs, labels))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all web pages to archives without repeated payloads, and list the records read back from there."""
    pages = spark.read.parquet(table_path(location, "pages"))
    folder = f"{checkpoint_dir(pages)}/archives-{uuid.uuid4()}"
    archives.write_archives(pages, folder)
    found = archives.read_archives(spark, folder)
    intact = F.when(F.col("payload").isNotNull(), archives.sha1_base32(F.col("payload")) == F.col("payload_digest"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", intact.alias("intact"))


def rewrite_for_infilling(spark: SparkSession, location: str) -> DataFrame:
    """Half of all texts with their middle moved to the end: digests of the outputs and of what they restore to."""
    docs = documents(spark, location).select("doc_id", "text")
    rewritten = infilling.fill_in_middle(docs).withColumn("output_sha256", F.sha2("text", 256))
    restored = infilling.restore_texts(rewritten).withColumn("restored_sha256", F.sha2("text", 256))
    return restored.withColumnRenamed("n_units", "n").select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def compare_sources(spark: SparkSession, location: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart (several rows per source)."""
    return source_terms.audit_sources(documents(spark, location))
