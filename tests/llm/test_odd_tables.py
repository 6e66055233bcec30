"""Tests for every operator with null ids, duplicate rows, column name conflicts and empty input."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from bidlens.llm import (
    byte_bpe,
    context_tree,
    language,
    paragraph_sketch,
    simhash,
    stages,
    surrogates,
    token_counts,
    toxicity,
    unigram,
)
from bidlens.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import table
from tests.support import run_concurrently

# The email address is synthetic.
ROWS = [*[(1, "kaki al@example.com")] * 2, (1, "tana"), (None, "ro"), (2, None)]
CONFLICTING_COLUMNS = (
    "score SPANS predicted lang_pred segments fingerprint component_id token_ids decoded n_tokens "
    "n_bytes base_score key row kind length piece offset c0 text0 a.b`c"
).split()
ROW_PRESERVING_OPERATORS = [
    "toxicity",
    "language",
    "surrogates",
    "sketch",
    "encoding",
    "counts",
]
OTHER_OPERATORS = ["components", "packing", "context_tree", "unigram"]


@pytest.fixture(scope="module")
def results(spark, toxicity_tagger, language_tagger):
    ranks_path, tokenizer_path = (
        get_tokenizer_path(f"byte_bpe_50k.{ext}") for ext in ("tiktoken", "json")
    )
    operators = {
        "toxicity": partial(toxicity.score, tagger=toxicity_tagger),
        "language": partial(language.identify, tagger=language_tagger),
        "surrogates": partial(surrogates.replace_entities, key="test key"),
        "sketch": paragraph_sketch.fingerprint,
        "encoding": partial(byte_bpe.round_trip, ranks_path=ranks_path),
        "counts": partial(token_counts.count_tokens, tokenizer_path=tokenizer_path),
        "components": simhash.components,
        "packing": lambda df: stages.pack_sequences(spark, df, "unused"),
        "context_tree": lambda df: context_tree.score(df, context_tree.fit(df)),
        "unigram": lambda df: unigram.score(df, unigram.fit(df), keep=df.columns),
    }
    base_df = table(spark, ROWS, "doc_id long, text string")
    wide_df = base_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )

    def run_operator(name):
        return [
            operators[name](df).toArrow() for df in (base_df, wide_df, base_df.limit(0))
        ]

    return run_concurrently(run_operator, operators)


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS + OTHER_OPERATORS)
def test_preserves_duplicate_rows_and_null_ids(results, name):
    base, _, _ = results[name].result()
    assert base["doc_id"].sort().to_pylist() == [1, 1, 1, 2, None]


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS + OTHER_OPERATORS)
def test_extra_columns_do_not_affect_results(results, name):
    base, wide, _ = results[name].result()
    base_rows, wide_rows = (
        output.select(base.column_names).to_pylist() for output in (base, wide)
    )
    assert sorted(map(repr, base_rows)) == sorted(map(repr, wide_rows))
    assert len({column.lower() for column in wide.column_names}) == wide.num_columns
    assert name in OTHER_OPERATORS or set(wide["a.b`c"].to_pylist()) == {"extra"}


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS + OTHER_OPERATORS)
def test_empty_input_returns_empty_output_with_same_columns(results, name):
    base, _, empty = results[name].result()
    assert empty.num_rows == 0 and empty.column_names == base.column_names
