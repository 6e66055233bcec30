"""Count the words or byte n-grams in a corpus, and sum lookup table values over each text.

The table grows with the corpus, so it is never collected. Only a bounded set of the most frequent
keys (the head) is shipped with the tasks. This resolves most occurrences map-side, including the
hot keys that would skew a join; the remaining occurrences are joined to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.batches import annotate, map_slices, numbered, quoted
from bidlens.llm.ragged import RaggedArray
from bidlens.operators.skew import attach
from bidlens.sources.scratch import materialize

HEAD_KEYS = 500_000
_HEAD_KEY_BYTES = 64


@dataclass(frozen=True)
class KeyCounts:
    """``counts`` holds each ``key`` and its frequency ``n``; ``split`` tokenizes texts into keys."""

    counts: DataFrame
    split: Callable[[pa.Array], pa.Array]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        text_col: str,
        tokenize: Callable[[pa.Array], pa.Array],
        key_type: str,
    ) -> KeyCounts:
        """Count the keys in all texts, pre-aggregating within each slice and task."""

        def count_keys(texts: pa.Array) -> list[pa.Array]:
            return tokenize(texts).flatten().value_counts().flatten()

        partial_counts = map_slices(
            docs, text_col, [], count_keys, f"key {key_type}, n long"
        )
        return cls(
            materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n"))),
            tokenize,
        )

    def sum_over_texts(
        self,
        docs: DataFrame,
        text_col: str,
        keep_cols: Sequence[str],
        lookup_values: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return each row's ``keep_cols`` (as ``c0``, ``c1``, ...), ``n_keys`` and the sum of each value.

        ``lookup_values`` maps a DataFrame of distinct keys to ``key`` and its numeric value columns.
        Keys missing from its result contribute zero.
        """
        head = lookup_values(self._commonest()).toArrow().combine_chunks()
        value_cols = head.column_names[1:]
        tokenize = self.split

        def sum_head_values(texts: pa.Array) -> list:
            key_lists = tokenize(texts)
            encoded = key_lists.flatten().dictionary_encode()
            key_ids = RaggedArray(
                encoded.indices.to_numpy(), key_lists.offsets.to_numpy()
            )
            # Head keys that are absent from this slice map to a sentinel slot at the end.
            head_ids = (
                pc.index_in(head["key"], encoded.dictionary).fill_null(-1).to_numpy()
            )
            is_rare = np.ones(len(encoded.dictionary) + 1, bool)
            is_rare[head_ids] = False
            sums = []
            for name in value_cols:
                values = np.zeros(len(is_rare))
                values[head_ids] = head[name].to_numpy()
                sums.append(key_ids.holding(values[key_ids.values]).reduce())
            rare_ids = key_ids.where(is_rare[key_ids.values])
            rare_keys = pa.ListArray.from_arrays(
                rare_ids.offsets, encoded.dictionary.take(rare_ids.values)
            )
            return [key_ids.lengths, rare_keys, *sums]

        input_df = docs.select(*numbered(keep_cols), quoted(text_col).alias("text"))
        passthrough_cols = input_df.columns[:-1]
        key_type = dict(self.counts.dtypes)["key"]
        fields = [
            "n_keys long",
            f"rare array<{key_type}>",
            *(f"{name} double" for name in value_cols),
        ]
        head_sums = annotate(
            input_df, sum_head_values, ", ".join(fields), keep=passthrough_cols
        )
        head_sums = materialize(
            head_sums.withColumn("row", F.monotonically_increasing_id())
        )
        rare_occurrences = head_sums.select("row", F.explode("rare").alias("key"))
        rare_sums = (
            attach(
                rare_occurrences,
                lookup_values(rare_occurrences.select("key").distinct()),
                ["key"],
            )
            .groupBy("row")
            .agg(*(F.sum(name).alias(f"rare_{name}") for name in value_cols))
        )
        totals = [
            (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name)
            for name in value_cols
        ]
        return head_sums.join(rare_sums, "row", "left").select(
            *passthrough_cols, "n_keys", *totals
        )

    def _commonest(self) -> DataFrame:
        """Select up to :data:`HEAD_KEYS` frequent short keys using a histogram of at most 256 buckets."""
        short_keys = self.counts.where(F.length("key") <= _HEAD_KEY_BYTES)
        count_bucket = F.floor(4 * F.log2("n"))
        histogram = short_keys.groupBy(count_bucket).count().collect()
        total = 0
        for cutoff_bucket, num_keys in sorted(
            [*histogram, (-1, HEAD_KEYS + 1)], reverse=True
        ):
            total += num_keys
            if total > HEAD_KEYS:
                break
        return short_keys.where(count_bucket > cutoff_bucket).select("key")
