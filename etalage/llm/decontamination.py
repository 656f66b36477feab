"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A spaced seed is the hash of a word window in which a fixed mask ignores some positions. The masks are chosen so
that any allowed set of substitutions is ignored by at least one mask. Benchmark items and documents are joined on
their seeds, and each candidate match is then verified word by word.

The benchmark can be any size and is never collected to the driver. Document seeds are prefiltered with a Bloom
filter of the benchmark seeds (at most 16 MB), which keeps the vast majority of windows out of the shuffle.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    shiftright,
    size,
    struct,
    zip_with,
)

from etalage.llm.frames import readable, materialize_table, with_computed_columns
from etalage.llm.words import WordTokenizer, Words, letters_and_digits, splitmix64
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

# (window width in words, max substitutions). Each benchmark item uses the widest window that fits its text.
DEFAULT_TOLERANCES = ((13, 2), (8, 0))

_WINDOWS_SCHEMA = "windows array<struct<start: int, end: int, allowed: int, words: array<int>, seeds: array<long>>>"
_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 12, 24, 36)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerances: Sequence[tuple[int, int]] = DEFAULT_TOLERANCES,
) -> DataFrame:
    """Return one row per document passage that matches a ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, the passage's ``start`` and ``end``, ``n_windows`` (matching
    windows) and ``n_altered`` (matching windows with a substitution). Words are case-insensitive runs of letters
    and digits. There are no false negatives within ``tolerances``. A window shared by several items is attributed
    to the smallest ``item_id``.

    Texts that are null, empty or shorter than every window match nothing. Long texts are not truncated. Duplicate
    rows count once, and a null id is treated as a regular id. Other columns are ignored. If either input is empty,
    the result is empty.
    """
    families = [
        SeedFamily(*tolerance) for tolerance in sorted(tolerances, reverse=True)
    ]
    tokenizer = WordTokenizer(letters_and_digits)

    def extract_item_windows(text: str) -> tuple:
        words = tokenizer.words(text)
        eligible_families = [
            family for family in families if family.width <= len(words.hashes)
        ]
        return (eligible_families[0].windows(words) if eligible_families else [],)

    items = with_computed_columns(
        benchmark.select("item_id", "text"),
        extract_item_windows,
        [readable("text")],
        _WINDOWS_SCHEMA,
    )
    items = items.select("item_id", inline("windows"))
    items = items.groupBy("words", "seeds").agg(F.min("item_id").alias("item_id"))
    item_seeds = materialize_table(
        items.select(
            "item_id", col("words").alias("wanted"), explode("seeds").alias("seed")
        ),
        "seeds",
    )
    n_seeds, widths = item_seeds.agg(count("*"), collect_set(size("wanted"))).first()
    active_families = [family for family in families if family.width in widths]
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )

    def extract_candidate_windows(text: str) -> tuple:
        words = tokenizer.words(text)
        return (
            [
                window
                for family in active_families
                for window in family.windows(words, seed_filter.value)
            ],
        )

    candidates = with_computed_columns(
        docs.select("doc_id", "text"),
        extract_candidate_windows,
        [readable("text")],
        _WINDOWS_SCHEMA,
    )
    hits = (
        candidates.select("doc_id", inline("windows"))
        .withColumn("seed", explode("seeds"))
        .join(item_seeds, "seed")
    )
    n_replaced = size(
        array_remove(zip_with("words", "wanted", lambda x, y: x != y), False)
    )
    verified = hits.withColumn("n_replaced", n_replaced).filter(
        col("n_replaced") <= col("allowed")
    )
    return _merge_overlapping_windows(
        verified.groupBy("doc_id", "item_id", "start", "end").agg(
            F.min("n_replaced").alias("n_replaced")
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerances: Sequence[tuple[int, int]] = DEFAULT_TOLERANCES,
) -> DataFrame:
    """Drop every row whose ``doc_id`` is flagged by ``find_benchmark_overlaps``, preserving all columns."""
    contaminated_ids = (
        find_benchmark_overlaps(docs, benchmark, tolerances).select("doc_id").distinct()
    )
    packed = docs.select("doc_id", struct("*").alias("row"))
    return join_on(
        packed, broadcast_if_small(contaminated_ids), ["doc_id"], "left_anti"
    ).select("row.*")


class SeedFamily:
    """A set of masks over ``width`` words such that any ``max_substitutions`` positions are ignored by some mask.

    Positions are assigned round-robin to ``2 * max_substitutions`` groups, and each mask ignores a different half
    of the groups.
    """

    def __init__(self, width: int, max_substitutions: int):
        n_groups = max(2 * max_substitutions, 1)
        if max_substitutions < 0 or width < n_groups:
            raise ValueError("at most half of a window's words may be replaced")
        self.width = width
        self._n_replaced = max_substitutions
        groups = np.arange(width) % n_groups
        self.masks = np.array(
            [
                ~np.isin(groups, ignored)
                for ignored in combinations(range(n_groups), max_substitutions)
            ]
        )
        factors = splitmix64(
            np.arange(self.masks.size, dtype=np.uint64) + np.uint64(width << 32)
        ) | np.uint64(1)
        self._factors = (factors.reshape(self.masks.shape) * self.masks).T

    def windows(
        self, words: Words, bloom_filter: np.ndarray | None = None
    ) -> list[tuple]:
        """Return a text's windows and their seeds, keeping only seeds that pass ``bloom_filter`` if it is given."""
        if len(words.hashes) < self.width:
            return []
        windows = np.lib.stride_tricks.sliding_window_view(words.hashes, self.width)
        seeds = (windows @ self._factors).view(np.int64).ravel()
        seed_indices = (
            np.arange(len(seeds))
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        if not len(seed_indices):
            return []
        window_indices, offsets = np.unique(
            seed_indices // len(self.masks), return_index=True
        )
        starts = words.starts[window_indices].tolist()
        ends = words.ends[window_indices + self.width - 1].tolist()
        records = zip(
            starts,
            ends,
            windows[window_indices].astype(np.int32),
            np.split(seeds[seed_indices], offsets[1:]),
        )
        return [
            (start, end, self._n_replaced, hashes, window_seeds)
            for start, end, hashes, window_seeds in records
        ]


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of the seeds as a byte array. Executors aggregate the bits; only the filter is collected."""
    n_bits = min(
        1 << ((n_seeds + 1) * _FILTER_BITS_PER_SEED).bit_length(), _MAX_FILTER_BITS
    )
    probes = [
        shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS
    ]
    bits = item_seeds.select(explode(array(*probes)).alias("bit"))
    blocks = (
        bits.groupBy(shiftright("bit", 6))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bits = seeds >> shift & 8 * len(bloom_filter) - 1
        hits = np.flatnonzero(bloom_filter.take(bits >> 3) >> (bits & 7) & 1 == 1)
        seeds, indices = seeds[hits], indices[hits]
    return indices


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping windows into passages for each document and benchmark item."""
    window_spec = Window.partitionBy("doc_id", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("passage", count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "item_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count("*").alias("n_windows"),
            count_if(col("n_replaced") > 0).alias("n_altered"),
        )
        .drop("passage")
    )
