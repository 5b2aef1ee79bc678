"""The text operators applied to the tables of a folder, with production settings.

Every job reads its whole table. Where a job returns digests, they are taken
from the operator's real output, so that results can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import (
    bpe, decontamination, language_model, licenses, pii, quality, repeats, resampling, search, simhash, sketches, toxicity,
)
from repolens.llm.tables import fold, read


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    ranks = bpe.default_ranks()
    decoded = bpe.decode(bpe.encode(read(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.ids_text().cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, also with other numbers or names."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the strict kinds, and all spans."""
    found = pii.personal_data(read(spark, tables_dir, "documents"))
    of_kind = lambda kind: lambda span: span["kind"] == kind
    counts = [F.size(F.filter("strict", of_kind(k))).cast("long").alias(f"n_{k}") for k in pii.STRICT]
    digest = F.sha2(pii.listed("strict").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, pii.listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw fold 0 of the labels."""
    docs, held_out = read(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id") == 0
    model = quality.fit(docs, read(spark, tables_dir, "labels"), ~held_out)
    scored = quality.score(docs, model, keep=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and the next document."""
    rows = sketches.edited_fingerprints(read(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketches.as_text("kept").alias("fingerprint"), sketches.as_text("edited_kept").alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence text, header or notice in the documents."""
    return licenses.license_notices(read(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a bigram model of all folds but one."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id") == 1).alias("held_out"))
    return language_model.score(docs)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that also start earlier in the corpus."""
    rows = repeats.without_repeats(read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resembling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document for its likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    rows = resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return rows.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))


def best_documents_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark text best by their words."""
    return search.search(search.build(read(spark, tables_dir, "documents")), read(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw fold 1 of the labels."""
    docs, held_out = read(spark, tables_dir, "documents"), fold("doc_id", 3) == 1
    scored = toxicity.score(docs, toxicity.fit(docs, read(spark, tables_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
