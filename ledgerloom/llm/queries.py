"""Jobs over a folder of corpus tables, each applying one operator to the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe,
    curve_search,
    mixing,
    near_vectors,
    personal_data,
    quality,
    secrets,
    simhash,
    spans,
    token_counts,
    vector_search,
)
from ledgerloom.session import ship_package
from ledgerloom.sources.tables import read_table


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids again, and report digests of both."""
    ship_package(spark)
    ranks = byte_bpe.read_ranks(spark, tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    ids = read_table(spark, tables_dir, "documents").select(
        "doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids")
    )
    return ids.withColumn("decoded", byte_bpe.decode_ids(F.col("ids"), ranks)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Count the tokens of every document and mark those over a context limit."""
    ship_package(spark)
    tokenizer = token_counts.read_tokenizer(spark, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", n_bytes, "text")
    counted = token_counts.token_counts(docs, tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies it belongs to."""
    ship_package(spark)
    found = simhash.simhash_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


LABELLED_FOR_TEST = 5
QUALITY_LIMIT = 0.3


def quality_weights(docs: DataFrame, labels: DataFrame) -> bytes:
    """A quality model learned from labelled documents, a fifth of which stay held out."""
    learned_from = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABELLED_FOR_TEST != 0)
    return quality.fit(quality.training_sample(docs, learned_from, "doc_id", "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality and predict its label."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    weights = quality_weights(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABELLED_FOR_TEST == 0).alias("held_out"),
        quality.score(F.col("text"), weights).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_LIMIT).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials and other secrets in every document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    return _span_report(found, ["assign", "access", "hex"])


def _span_report(found: DataFrame, shapes: list[str]) -> DataFrame:
    """Counts and a digest of the spans of known shape, and all spans listed."""
    known = F.filter("found", lambda span: span["kind"].isin(shapes))
    return found.select(
        "doc_id",
        *(spans.kind_count(F.col("found"), kind).alias(f"n_{kind}") for kind in shapes),
        _sha256(spans.listing(known)).alias("base_sha256"),
        spans.listing(F.col("found")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data, and words that reveal it, in every document."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_spans(docs, personal_data.revealing_terms(docs), name="found")
    return _span_report(found, ["email", "ip", "card", "phone"])


def corpus_levels() -> dict[str, Column]:
    """The tree that documents are mixed by: domain, language and source.  Sources are numbered by
    the domain they were collected from."""
    number = F.regexp_extract("source", "([0-9]+)$", 1).try_cast("int")
    domain = F.when(number < 10, "web").when(number < 15, "reference").otherwise("forum")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


TARGET_WEIGHTS = {
    "domain": {"web": 0.5, "reference": 0.3, "forum": 0.2},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their target weights."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.mixture(docs, corpus_levels(), TARGET_WEIGHTS)
    return mixed.select(
        "doc_id", corpus_levels()["domain"].alias("domain"), "lang", "source", mixing.word_count(F.col("text")).alias("n_tokens"), "epoch"
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the embeddings that are nearly the same and name each group's first."""
    ship_package(spark)
    return near_vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five embeddings most like each fiftieth one."""
    ship_package(spark)
    return vector_search.top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest embeddings of each hundredth one."""
    ship_package(spark)
    return curve_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
