"""Prepares a document table for language-model training, one stored stage after another.

Low-quality documents go, then all but one of each group of near copies.  Personal data is taken
out of the texts, sources are mixed to target weights, and the result is encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, mixing, personal_data, quality, queries, simhash
from ledgerloom.session import output_path, ship_package
from ledgerloom.sources.tables import read_table

# Part of the tokens that the mixture keeps, so that over-represented sources can give way.
MIXED_SHARE = 0.8
# Texts that travel to Python at once.  Whole documents are long, and memory is taken for each batch.
TEXTS_AT_ONCE = 500


def _prepare(spark: SparkSession) -> None:
    """Let Python workers import the package and read texts in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.  Null texts are scored as empty ones, and
    repeated rows alike.  Further columns of ``docs`` come along, here and in the next three stages."""
    _prepare(spark)
    weights = queries.quality_weights(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.score(F.col("text"), weights) >= queries.QUALITY_LIMIT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.  Null and texts without words form one group; rows that
    share an id but not their text are documents of their own."""
    _prepare(spark)
    return simhash.drop_near_copies(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, in every text, row by row.  Null texts stay null."""
    _prepare(spark)
    cleaned = personal_data.without_personal_data(docs, personal_data.revealing_terms(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their target weights, each once.
    A null language or source is a branch of its own; rows that repeat an id are taken or left together."""
    mixed = mixing.mixture(
        docs, queries.corpus_levels(), queries.TARGET_WEIGHTS, budget_share=MIXED_SHARE, max_epochs=1, epoch_column="_epoch"
    )
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every text, and whether they decode to it exactly.  A null text has no ids."""
    _prepare(spark)
    ranks = byte_bpe.read_ranks(spark, queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.withColumn("encoded", byte_bpe.encode_and_verify(F.col("text"), ranks))
    return encoded.select("doc_id", "lang", "source", F.size("encoded.ids").alias("n_tokens"), "encoded.*")


STAGES = [
    ("good_texts", keep_good_texts),
    ("distinct_texts", drop_near_copies),
    ("without_personal_data", remove_personal_data),
    ("mixed", mix_sources),
    ("encoded", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored in the shared folder and read again."""
    folder = output_path(spark, f"corpus/{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
