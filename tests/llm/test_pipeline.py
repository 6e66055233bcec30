"""Tests for each corpus pipeline stage, including edge cases. The email address is synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidlens.llm import stages
from bidlens.sources.scratch import materialize
from tests.llm.corpus import LONG_TEXT, insulting, generate_text, table
from tests.support import values

INJECTED_DOCUMENTS = {
    1001: insulting(generate_text(200, -1)),
    1002: None,
    1003: "12345 !!!",
    1004: " ".join(generate_text(40, -1, lang) for lang in ("ka", "st", "ру")),
    1005: LONG_TEXT,
    1006: LONG_TEXT + " kaki",
    1007: generate_text(40, -2) + " al@example.com",
    None: generate_text(40, -3),
}


@pytest.fixture(scope="module")
def data_dir(spark, labelled, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    injected_df = table(
        spark, [*INJECTED_DOCUMENTS.items()] * 2, "doc_id long, text string"
    )
    docs_df = labelled.drop("toxic").unionByName(injected_df, allowMissingColumns=True)
    extra_columns = {
        name: F.lit("extra") for name in ("source", "score", "spans", "key", "a.b")
    }
    docs_df = docs_df.withColumns(
        {**extra_columns, "n_chars": F.length("text").cast("long")}
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labelled.select("doc_id", "toxic").write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    stage_outputs = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, list(stage_outputs.values())[-1], data_dir)
        )
    return stage_outputs


def test_each_filter_drops_only_expected_documents(outputs):
    ids = {name: set(values(df, "doc_id")) for name, df in outputs.items()}
    assert ids["input"] - ids["toxicity"] == {*range(0, 300, 5), 1001}
    assert ids["toxicity"] - ids["language_id"] == {1002, 1003, 1004}
    assert ids["language_id"] - ids["near_duplicates"] == {1006}
    assert ids["near_duplicates"] == ids["personal_data"] == ids["packing"]
    assert outputs["near_duplicates"].count() == len(ids["near_duplicates"])


def test_cleaning_stages_preserve_schema_and_rewrite_only_pii(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
    (changed,) = outputs["personal_data"].exceptAll(outputs["input"]).collect()
    assert changed.doc_id == 1007 and changed.n_chars == len(changed.text)
    assert (
        "al@example.com" not in changed.text
        and changed.score == changed.spans == "extra"
    )


def test_run_applies_stages_in_order(spark, data_dir, outputs):
    assert sorted(map(repr, corpus_pipeline.run(spark, data_dir).collect())) == sorted(
        map(repr, outputs["packing"].collect())
    )


def test_packed_sequences_contain_token_ids_of_cleaned_texts(spark, data_dir, outputs):
    checksums = [
        zlib.crc32(row.token_ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)])
        for row in corpus_pipeline.run(spark, data_dir, with_ids=True).collect()
        for chunk in row.pieces
    ]
    assert sorted(checksums) == sorted(values(outputs["packing"], "ids_crc32"))


def test_every_stage_handles_empty_input(spark, data_dir, outputs):
    empty_df = materialize(outputs["input"].limit(0))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, data_dir)
        assert result_df.dtypes == outputs[name].dtypes and not result_df.collect()


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark):
    rows = [(1, "kaki", None), (2, "123", None), (3, None, None)]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    assert values(
        stages.drop_unidentified_language(spark, docs_df, "unused"), "doc_id"
    ) == [1]
