"""Size-bounded sampling of training data for the taggers."""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Per-row overhead added to the text size, so that the row count is bounded as well.
_ROW_BYTES = 64


def sample_by_label(examples: DataFrame, max_bytes: int, max_labels: int) -> pa.Table:
    """Draw a stratified sample of distinct ``label``, ``text`` rows, up to ``max_bytes`` of text.

    The byte budget is split equally among the ``max_labels`` most frequent labels. Longer texts are
    less likely to be sampled, which spreads each budget over many texts. Sampling is based on a
    hash of the text, not on its id or position. Rows are filtered during the scan, so only about
    ``max_bytes`` are shuffled regardless of corpus size.
    """
    labelled = examples.where(F.col("label").isNotNull())
    label_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_labels)
    )
    if not label_counts:
        return labelled.select("label", "text").limit(0).toArrow()
    label_budget = max_bytes / len(label_counts)
    row_budgets = F.create_map(
        *chain(*((F.lit(label), F.lit(label_budget / n)) for label, n in label_counts))
    )
    row_bytes = F.octet_length("text") + _ROW_BYTES
    priority = (F.pmod(F.xxhash64("text"), 1 << 30) + 1) / (1 << 30) * row_bytes
    cumulative_bytes = F.sum(row_bytes).over(
        Window.partitionBy("label").orderBy(priority, "text")
    )
    sample = (
        labelled.select("label", F.make_valid_utf8("text").alias("text"))
        .where(priority <= F.try_element_at(row_budgets, F.col("label")))
        .distinct()
        .withColumn("spent", cumulative_bytes)
        .where(F.col("spent") <= label_budget)
        .toArrow()
    )
    return sample.sort_by(
        [("label", "ascending"), ("spent", "ascending")]
    ).drop_columns("spent")
