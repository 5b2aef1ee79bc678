"""From raw documents to token ids: the text operators as one pipeline.

Each stage works on all documents that the one before kept, and returns the
columns of ``documents``; the last returns token ids. Between stages the table
is written as Parquet, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import bpe, decontamination, pii, quality, simhash
from repolens.llm.tables import fold, read, stored

#: Documents that score lower are dropped.
LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model, fitted on the labelled ones, takes for good."""
    model = quality.fit(docs, read(spark, sf_dir, "labels"), fold("doc_id") != 0)
    return quality.score(docs, model).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row`` beside a number of its own, stored so that the numbers stay.

    Ids can repeat or be missing, so the stages below decide by these numbers.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that of the smallest id, a missing id being the largest."""
    rows = numbered(docs)
    texts = rows.select(F.col("number").alias("doc_id"), "row.text")
    groups = simhash.near_duplicate_groups(texts, shingle_words=3, max_bits=3).select(F.col("doc_id").alias("number"), "component_id")
    ids = rows.select("number", F.col("row.doc_id").isNull().alias("missing"), "row.doc_id")
    first = groups.join(ids, "number").groupBy("component_id").agg(F.min(F.struct("missing", "doc_id", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text contains a benchmark item, also with other numbers or names."""
    rows = numbered(docs)
    leaks = decontamination.contaminated(rows.select(F.col("number").alias("doc_id"), "row.text"), read(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.masked(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    ranks = bpe.default_ranks()
    tokens = bpe.decode(bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", mask_personal_data),
    ("byte-level BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
