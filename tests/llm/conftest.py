"""Tagger fixtures shared across test modules."""

import pytest

from bidlens.llm import language, toxicity
from tests.llm.corpus import SYLLABLES, insulting, generate_text, table


@pytest.fixture(scope="session")
def labelled(spark):
    """Return labelled documents in three languages, with every fifth document toxic."""
    rows = []
    for doc_id in range(300):
        lang = list(SYLLABLES)[doc_id % 3]
        is_toxic = doc_id % 5 == 0
        text = generate_text(20 + doc_id % 60, doc_id, lang)
        rows.append(
            (doc_id, insulting(text, doc_id) if is_toxic else text, lang, int(is_toxic))
        )
    return table(spark, rows, "doc_id long, text string, lang string, toxic int")


@pytest.fixture(scope="session")
def toxicity_tagger(labelled):
    return toxicity.fit(labelled, labelled)


@pytest.fixture(scope="session")
def language_tagger(labelled):
    return language.fit(labelled)
