"""From raw documents to packed training sequences.

Filters out toxic documents and those with no dominant language, removes near duplicates, replaces
personal data with surrogates, then tokenizes and packs the remaining text. See
:mod:`bidlens.llm.stages` for each stage and its edge-case handling.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--with-ids]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm import stages
from bidlens.llm.tables import read_table
from bidlens.session import build_session
from bidlens.sources.scratch import iterate

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language_id", stages.drop_unidentified_language),
    ("near_duplicates", stages.drop_near_duplicates),
    ("personal_data", stages.replace_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, with_ids: bool = False) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Returns each chunk's placement or, if ``with_ids`` is set, each sequence with its token ids.
    """
    stage_fns = [stage_fn for _, stage_fn in STAGES]
    if with_ids:
        stage_fns[-1] = stages.fill_sequences
    steps = [
        lambda docs_df, stage=stage: stage(spark, docs_df, sf_dir)
        for stage in stage_fns
    ]
    return iterate(read_table(spark, sf_dir, "documents"), steps)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--with-ids", action="store_true", help="write the sequences themselves"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.with_ids).write.parquet(
        arguments.output_dir
    )
