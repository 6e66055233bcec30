"""Tests that sketch peeling recovers the exact paragraph diff between two document versions."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from bidlens.llm import paragraph_sketch
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents, table
from tests.support import values


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def paragraph_hashes(text):
    counts = Counter(filter(None, map(bytes.strip, (text or "").encode().splitlines())))
    return {
        xxh64_intdigest(line, n) for line, count in counts.items() for n in range(count)
    }


def test_recovers_diffs_of_any_size(spark):
    rng = random.Random(0)
    texts = [
        make_paragraphs(rng.choices(range(40), k=rng.randrange(30))) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_paragraphs(range(20_000)),
        make_paragraphs(range(2, 20_001)),
        make_paragraphs(range(9_000)),
    ]
    versions_df = table(
        spark, zip(texts, texts[1:], texts[1:]), "text string, new string, raw string"
    )
    rows = paragraph_sketch.fingerprint(versions_df, ["new"]).collect()
    for row in rows:
        old = paragraph_hashes(row.text)
        new = paragraph_hashes(row.raw)
        assert sorted(value % 2**64 for value in row.new.removed) == sorted(old - new)
        assert sorted(value % 2**64 for value in row.new.added) == sorted(new - old)
        assert row.new.likeness == pytest.approx(
            1 - len(old ^ new) / max(len(old | new), 1)
        )
        assert (row.fingerprint == row.new.fingerprint) == (old == new)
    cell_counts = {row.text: row.new.cells for row in rows}
    assert (
        cell_counts[texts[-3]] == paragraph_sketch.NUM_CELLS
        and 11_000 < cell_counts[texts[-2]] < 44_000
    )


def test_fingerprint_ignores_only_paragraph_order_and_surrounding_whitespace(spark):
    texts = ["a\nb", " b \r\n\na\n", "a\nb\nb", "a b", None, ""]
    fingerprints = collect_column(
        paragraph_sketch.fingerprint(make_documents(spark, texts)), "fingerprint"
    )
    assert [fingerprints.index(value) for value in fingerprints] == [0, 0, 2, 3, 4, 4]


def test_diffs_stored_fingerprints_without_source_text(spark):
    texts = [
        make_paragraphs(range(500)),
        make_paragraphs(range(1, 502)),
        make_paragraphs(range(100)),
    ]
    base, similar, dissimilar = collect_column(
        paragraph_sketch.fingerprint(make_documents(spark, texts)), "fingerprint"
    )
    pairs = [
        (0, base, similar),
        (1, base, dissimilar),
        (2, base, None),
        (3, base[:64], base),
        (4, "?", "x"),
    ]
    pairs_df = table(spark, pairs, "doc_id long, old string, new string")
    diff_df = paragraph_sketch.diff_sketches(pairs_df, "old", "new").orderBy("doc_id")
    (similarity, removed, added), *undecodable = values(
        diff_df, "likeness", "removed", "added"
    )
    assert (similarity, len(removed), len(added)) == (pytest.approx(499 / 502), 1, 2)
    assert undecodable == [(None, None, None)] * 4
