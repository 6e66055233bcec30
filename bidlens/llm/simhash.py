"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents that share a fingerprint collapse into one graph node, so exact duplicates only add
hashing cost. :mod:`bidlens.llm.hamming` finds the edges, and connected components form the clusters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bidlens.llm import hamming
from bidlens.llm.batches import annotate, numbered
from bidlens.llm.ragged import RaggedArray
from bidlens.llm.words import split_on_whitespace
from bidlens.operators.company import connected_components
from bidlens.operators.skew import attach, first_row_per_key
from bidlens.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, text_offsets = split_on_whitespace(texts)
    word_counts = np.diff(text_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingles = RaggedArray.of_ranges(
        text_offsets[:-1], (word_counts - widths + 1) * (word_counts > 0)
    )
    starts = words.offsets[shingles.values].tolist()
    ends = (
        words.offsets[shingles.values + widths.repeat(shingles.lengths)] - 1
    ).tolist()
    content = words.values.tobytes()
    hashes = [
        xxh64_intdigest(content[start:end], _SEED) for start, end in zip(starts, ends)
    ]
    hashes = np.array(hashes, np.uint64)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = shingles.holding(hashes >> bit & np.uint64(1)).reduce()
        fingerprints |= (2 * bit_counts > shingles.lengths).astype(np.uint64) << bit
    return [fingerprints.view(np.int64)]


def fingerprint(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a long ``fingerprint`` column: the bitwise majority of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count every time,
    tied bits are 0, and a text shorter than a shingle is treated as a single shingle. Null texts
    and texts with no words get fingerprint 0.
    """
    batch_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return annotate(docs, batch_fn, "fingerprint long", text, keep)


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the minimum ``key`` in its cluster."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = hamming.links(nodes.select("fingerprint"), max_distance)
    members = connected_components(edges).toDF("fingerprint", "root")
    min_keys = (
        members.join(nodes, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("least"))
    )
    return nodes.join(
        attach(members, min_keys, ["root"]), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("least", "first").alias("first"))


def components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id) per row.

    Full-text fingerprints are connected if their Hamming distance is at most ``max_distance``. Null
    and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Rows with a null id are still clustered; ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    keyed = docs.select(F.col("doc_id").alias("key"), "text")
    fingerprints = materialize(fingerprint(keyed, shingle_words, keep=["key"]))
    return attach(
        fingerprints, _cluster_fingerprints(fingerprints, max_distance), ["fingerprint"]
    ).select(
        F.col("key").alias("doc_id"),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each of the :func:`components`, with all columns.

    Null ids sort last, and ties on id are broken by a hash of the text. If rows tie on both, exactly
    one is kept. ``docs`` is scanned twice, so it should be materialized.
    """
    doc_id = F.col("doc_id")
    key = F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    )
    keyed = docs.select(key.alias("key"), "text")
    fingerprints = fingerprint(keyed, shingle_words, keep=["key"])
    # Cast the join key to string on both sides so the join reuses the ``first_row_per_key`` shuffle.
    canonical_keys = _cluster_fingerprints(fingerprints, max_distance).select(
        F.col("first").cast("string").alias("key")
    )
    df = docs.select(*numbered(docs.columns), key.cast("string").alias("key"))
    tiebreak_cols = [
        alias for alias, name in zip(df.columns, docs.columns) if name != "text"
    ]
    deduplicated = first_row_per_key(
        df, ["key"], [F.struct(*tiebreak_cols).cast("string")]
    )
    return (
        deduplicated.join(canonical_keys.distinct(), "key", "semi")
        .drop("key")
        .toDF(*docs.columns)
    )
