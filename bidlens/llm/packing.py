"""Pack tokenized documents into as few training sequences as possible.

Chunks of equal length are interchangeable, so sequences are planned from the histogram of lengths,
which has at most ``capacity`` entries regardless of corpus size. Planning uses the minimum bin
slack heuristic of Gupta and Ho (1999), seeded with the longest chunk as in Fleszar and Hindi
(2002). Spark then ranks the chunks of each length and joins them to their planned positions.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidlens.llm.batches import get_passthrough_columns, map_slices, numbered
from bidlens.llm.ragged import RaggedArray
from bidlens.sources.scratch import materialize

_WORD_CACHE_SIZE = 750_000
_WORDS_PER_CALL = 256
# Delimits words that are tokenized in one call, so their token ids can be split afterwards.
_WORD_SEPARATOR = "~"
_PROBE_TEXT = "It's  Time, e.g. for\n42 Words!"

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "copies",
    "first_sequence",
    "sequences",
    "first_offset",
)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,``, which leaves far fewer distinct words to encode."""
    text_bytes = RaggedArray.of_binary(texts)
    prev_byte = np.roll(text_bytes.values, 1)
    byte = text_bytes.values
    next_byte = np.roll(text_bytes.values, -1)
    is_initial_capital = (
        (prev_byte <= ord(" ")) & (byte - ord("A") < 26) & (next_byte < 0x80)
    )
    is_punctuation = (byte == ord(".")) | (byte == ord(",")) | (byte == ord("!"))
    split_positions = np.flatnonzero(
        is_punctuation & ((prev_byte | 0x20) - ord("a") < 26)
    )
    normalized = np.insert(
        np.where(is_initial_capital, byte | 0x20, byte), split_positions, ord(" ")
    )
    rows = RaggedArray(
        normalized,
        text_bytes.offsets + np.searchsorted(split_positions, text_bytes.offsets),
    )
    return rows.to_binary().view(pa.large_string())


class _Encoder:
    """Encode texts with ``tokenizers``. With ``by_word``, each task caches token ids per word."""

    def __init__(self, tokenizer_path: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._divider = self._ids([_WORD_SEPARATOR])[0]
        self._known: dict[str, bytes] = {}
        if not np.array_equal(
            self(pa.array([_PROBE_TEXT])).values, self._ids([_PROBE_TEXT])[0]
        ):
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            rows = self._ids(texts.to_pylist())
            return RaggedArray.of_lengths(
                np.concatenate(rows), [len(row) for row in rows]
            )
        word_lists = pc.ascii_split_whitespace(_normalize_texts(texts))
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        uncached = [word for word in words if word not in self._known]
        batches = (
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._known.update(
            zip(uncached, chain.from_iterable(map(self._word_ids, batches)))
        )
        ids = pa.array([self._known[word] for word in words], pa.large_binary())
        word_indices = RaggedArray.of_lengths(
            encoded.indices.to_numpy(), pc.list_value_length(word_lists)
        )
        return RaggedArray.of_binary(ids, "<u4").spell(word_indices)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encodings]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        (ids,) = self._ids([f" {_WORD_SEPARATOR} ".join(words)])
        split_positions = (
            np.flatnonzero(ids == self._divider) if len(self._divider) == 1 else None
        )
        if split_positions is None or len(split_positions) != len(words) - 1:
            return [row.tobytes() for row in self._ids(words)]
        id_bytes, item_size = ids.tobytes(), ids.itemsize
        bounds = [-item_size, *(split_positions * item_size).tolist(), len(id_bytes)]
        return [id_bytes[start + item_size : end] for start, end in pairwise(bounds)]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into chunks of up to ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``with_ids`` is set,
    ``token_ids`` as little-endian unsigned 32-bit integers. ``by_word`` is several times faster and
    gives the same ids for a tokenizer that lowercases, drops whitespace and splits letters from
    punctuation.

    A null or empty text produces one chunk containing only ``end_id``. Duplicate rows and rows with
    a null id get their own chunks. Other columns are ignored.
    """
    encoder = _Encoder(tokenizer_path, by_word)

    def chunk_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
        ids = encoder(texts)
        token_counts = ids.lengths + 1
        chunk_indices = RaggedArray.of_ranges(
            np.zeros_like(token_counts), -(-token_counts // capacity)
        )
        doc_indices = chunk_indices.owners()
        starts = chunk_indices.values * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        chunks = RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), lengths
        )
        checksums = [zlib.crc32(chunk) for chunk in chunks]
        columns = [
            doc_ids.take(doc_indices),
            chunk_indices.values,
            starts,
            lengths,
            checksums,
        ]
        return [*columns, chunks.to_binary()] if with_ids else columns

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_slices(
        docs, "text", ["doc_id"], chunk_batch, schema + ", token_ids binary" * with_ids
    )


def _solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the chunk lengths that best fill ``capacity``, preferring earlier entries.

    Bit ``s`` of ``reachable`` is set if some subset of the chunks seen so far sums to ``s``.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        remaining = min(count, capacity // length)
        group_size = 1
        # Binary decomposition: groups of 1, 2, 4, ... chunks can represent any count.
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable = (reachable | reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (chunk counts by length) and the number of sequences using it.

    A pattern takes the longest remaining chunk plus the fullest combination that still fits. It
    stays the best choice until its chunks run out, so all its sequences are allocated at once.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        pattern = Counter({max_length: 1}) + _solve_subset_sum(
            remaining, capacity - max_length
        )
        remaining[max_length] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def _build_placement_table(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the lookup table mapping each run of equal-length chunks to sequences and offsets.

    Every pattern at least halves the remaining count of one of its lengths, so the table size
    depends on ``capacity`` and grows only logarithmically with the corpus.
    """
    placed_counts: Counter[int] = Counter()
    rows, first_sequence = [], 0
    for pattern, num_sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, count in pattern.items():
            rows.append(
                (
                    length,
                    placed_counts[length],
                    count,
                    first_sequence,
                    num_sequences,
                    offset,
                )
            )
            placed_counts[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        list(_PLACEMENT_COLUMNS),
    )


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Each sequence is contiguous from offset 0 and holds at most ``capacity`` tokens. Every row,
    including duplicates, gets its own position; chunks of equal length are ordered by a hash of
    the id. Lengths must be between 1 and ``capacity``. Existing columns with the same name as an
    output column are replaced. Empty input produces an empty result.
    """
    spark = chunks.sparkSession
    passthrough_cols = get_passthrough_columns(chunks, None, ["sequence_id", "offset"])
    aliases = [f"c{i}" for i in range(len(passthrough_cols))]
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = materialize(
        chunks.select(
            *numbered(passthrough_cols),
            "length",
            F.pmod(F.xxhash64("doc_id", "piece"), num_buckets).alias("lane"),
        )
    )
    # Most chunks may have the same length, so rank within hash buckets to avoid skew.
    bucket_sizes = materialize(
        bucketed.groupBy("length", "lane").agg(F.count("*").alias("size"))
    )
    counts = dict(bucket_sizes.groupBy("length").agg(F.sum("size")).take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    preceding_count = F.sum("size").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("size")
    bucket_offsets = bucket_sizes.select(
        "length", "lane", preceding_count.alias("earlier")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(F.hash(*aliases))
    )
    ranked = bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket - 1
    )
    rank_in_run = F.col("rank") - F.col("first_rank")
    chunks_per_sequence = F.col("copies")
    return (
        ranked.join(
            F.broadcast(
                spark.createDataFrame(_build_placement_table(counts, capacity))
            ),
            "length",
        )
        .where(
            (rank_in_run >= 0)
            & (rank_in_run < chunks_per_sequence * F.col("sequences"))
        )
        .select(
            *aliases,
            F.col("first_sequence")
            + F.call_function("div", rank_in_run, chunks_per_sequence),
            F.col("first_offset") + rank_in_run % chunks_per_sequence * F.col("length"),
        )
        .toDF(*passthrough_cols, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks, which must be created ``with_ids``, into one row per sequence.

    Returns ``sequence_id``, ``length``, ``token_ids`` as little-endian unsigned 32-bit integers,
    and the ordered ``pieces``, whose ``offset`` and ``length`` mark the attention boundaries. Token
    ids are shuffled once, and no group is larger than one sequence. Duplicate chunks and chunks
    with a null id are preserved. Other columns are ignored. Empty input produces an empty result.
    """
    chunk = F.struct("offset", "length", "doc_id", "piece")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)").alias(
            "token_ids"
        ),
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
    )
