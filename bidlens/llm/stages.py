"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the documents and the input directory. All but the last preserve
the columns of ``docs``, regardless of their names. Duplicate rows are treated identically until
deduplication keeps one, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import language, packing, simhash, surrogates, toxicity
from bidlens.llm.tables import read_table
from bidlens.llm.vocabulary import get_tokenizer_path

log = logging.getLogger(__name__)

# A text is dropped unless its dominant language covers at least this fraction of its words.
MIN_LANGUAGE_SHARE = 0.4
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
SURROGATE_KEY_CONF = "spark.bidlens.surrogates.secret"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key in :data:`SURROGATE_KEY_CONF`, or an insecure empty key if unset."""
    key = spark.conf.get(SURROGATE_KEY_CONF, "")
    if not key:
        log.warning(
            "%s is not set, so anyone can recompute the surrogates", SURROGATE_KEY_CONF
        )
    return key


def _apply_text_step(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``step`` with every column except ``text`` aliased, so that it cannot overwrite them."""
    aliases = [
        name if name == "text" else f"c{index}"
        for index, name in enumerate(docs.columns)
    ]
    return step(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger fitted on the ``labels`` table. Null texts are kept."""
    tagger = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return _apply_text_step(
        docs, lambda df: toxicity.score(df, tagger).where(F.col("predicted") == 0)
    )


def drop_unidentified_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no dominant language.

    The tagger is fitted on the rows that have a ``lang``. If there are none, language
    identification is skipped and every text containing a letter is kept.
    """
    tagger = language.fit(docs)
    if not tagger.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    has_dominant_language = F.col("score") >= MIN_LANGUAGE_SHARE
    return _apply_text_step(
        docs, lambda df: language.identify(df, tagger).where(has_dominant_language)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` if present."""
    replaced = _apply_text_step(
        docs, lambda df: surrogates.replace_entities(df, get_surrogate_key(spark))
    )
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def _pack_documents(docs: DataFrame, with_ids: bool) -> DataFrame:
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    chunks = packing.tokenize_and_chunk(
        docs,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        by_word=True,
        with_ids=with_ids,
    )
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return _pack_documents(docs, with_ids=False)


def fill_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per sequence, with its token ids. An alternative to :func:`pack_sequences`."""
    return packing.assemble_sequences(_pack_documents(docs, with_ids=True))
