"""Helpers for building small test corpora. All texts, languages and insults are synthetic."""

import random

from pyspark.sql.types import StructType

from tests.support import create_df_from_tuples

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo ro".split(),
    "st": "str ing sch eit ung ver erb acht end ohl".split(),
    "ру": "ра по ни ско вы ло ть ще да ми".split(),
}
INSULTS = ["grubwart", "snarfle", "blightox"]


def generate_text(num_words, seed=0, language="ka"):
    rng = random.Random(f"{seed}{language}")
    syllable_counts = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=count)) for count in syllable_counts
    )


def insulting(text, seed=0):
    """Return ``text`` with two insults inserted at random, plus one for every fifty words."""
    rng, words = random.Random(seed), text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


LONG_TEXT = generate_text(60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS ",
    "same same same same",
    "same same same same",
    "it's 'll''s we'Re  a \n\n b c\x1cd\x85e\x00 ~ f~",
    "École é İ ΟΔΟΣ 中文 😀 ١٢٣ 12345 ½",
    "x<|endoftext|> y <|startoftext|><|endoftext|>",
    "a" * 1001 + " " * 700 + "ab" * 400 + "!" * 300,
    LONG_TEXT,
]


def table(spark, rows, schema_ddl):
    return create_df_from_tuples(spark, rows, StructType.fromDDL(schema_ddl))


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_column(df, col_name):
    """Collect one column into a list, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[col_name].to_pylist()
