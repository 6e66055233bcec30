"""Queries that run each operator with production settings on the tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import (
    byte_bpe,
    context_tree,
    language,
    neighbours,
    simhash,
    stages,
    surrogates,
    token_counts,
    toxicity,
    unigram,
)
from bidlens.llm.tables import held_out, read_table
from bidlens.llm.vocabulary import get_tokenizer_path
from bidlens.operators.skew import attach

QUERY_STRIDE = 20
TOKEN_LIMIT = 1024


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, fold=2)
    tagger = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = toxicity.score(docs, tagger, keep=["doc_id"])
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "spans"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with surrogates, returning the text and their spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, stages.get_surrogate_key(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hex SimHash and the minimum id in its near-duplicate group."""
    grouped = simhash.components(read_table(spark, data_dir, "documents"))
    return grouped.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 of all embeddings by inner product with every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding a third of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=3, fold=1)
    predictions = language.identify(
        docs, language.fit(docs.where(~is_held_out)), keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    round_tripped = byte_bpe.round_trip(
        docs, get_tokenizer_path("byte_bpe_50k.tiktoken"), keep=["doc_id"]
    )
    return round_tripped.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into as few training sequences as possible."""
    return stages.pack_sequences(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the packed sequences with their token ids and document offsets."""
    return stages.fill_sequences(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context tree and unigram models, holding a seventh out of both."""
    is_held_out = held_out(folds=7, fold=2)
    join_keys = ["doc_id", "text_hash"]
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    unigram_scores = unigram.score(
        docs, unigram.fit(docs.where(~is_held_out)), keep=join_keys
    )
    tree_scores = context_tree.score(
        docs, context_tree.fit(docs.where(~is_held_out)), keep=join_keys
    )
    scores = attach(unigram_scores, tree_scores.dropDuplicates(join_keys), join_keys)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop(*join_keys).columns
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those over the token limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, get_tokenizer_path("byte_bpe_50k.json"), keep=["doc_id"]
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
