"""Local computations for the Jaccard join: shingle sets and blocking keys per text, and similar pairs per tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from hashlib import blake2b
from math import ceil, floor

import numpy as np

from etalage.llm.words import (
    WordTokenizer,
    ascii_lower_case,
    isin_sorted,
    splitmix64,
    window_hashes,
)
from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

PROFILE_SCHEMA = "n_shingles long, fingerprint binary, bands array<struct<band: int, n_spare: int, keys: array<long>>>"

_SIGNATURE_BITS_PER_SHINGLE = 4
# At this ratio of shingles to spare keys, over half of a text can be boilerplate without generating candidate pairs.
_SHINGLES_PER_SPARE_KEY = 25


class Shingles:
    """Builds sets of ``n_words``-word shingles and links those with Jaccard similarity of at least ``threshold``."""

    def __init__(self, n_words: int, threshold: float):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._n_words = n_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._reader = WordTokenizer(ascii_lower_case)

    def of(self, text: str) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. A text with fewer than ``n_words`` words is a single shingle."""
        word_hashes = self._reader.words(text).hashes
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            window_hashes(word_hashes, min(self._n_words, len(word_hashes)))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def profile(self, text: str) -> tuple:
        """Return the set's size, fingerprint and blocking keys for each size band that could hold a smaller match.

        Band b contains the sizes with bit length b.
        """
        shingles = self.of(text)
        size = len(shingles)
        bands = (
            range(ceil(size * self._threshold).bit_length(), size.bit_length() + 1)
            if size
            else ()
        )
        return (
            size,
            blake2b(shingles, digest_size=16).digest(),
            [self._keys(shingles, band) for band in bands],
        )

    def _keys(self, shingles: np.ndarray, band: int) -> tuple:
        """Compute blocking keys. A similar pair whose smaller set is in ``band`` shares more than ``n_spare`` keys.

        Shingles are hash-partitioned into buckets, and each bucket's contents are hashed to a key. Two sets that
        differ in d shingles differ in at most d buckets (Arasu et al., 2006). So if each emits keys for its
        d + 1 + ``n_spare`` largest buckets, more than ``n_spare`` keys match. Unrelated texts rarely share a key.
        """
        max_size = (1 << band) - 1
        n_spare = max_size // _SHINGLES_PER_SPARE_KEY + 2
        n_buckets, n_keys = (
            floor(size / self._threshold) - size + 1 + n_spare
            for size in (max_size, min(len(shingles), max_size))
        )
        bucket_ids = (shingles % np.uint64(n_buckets)).view(np.int64)
        bucket_hashes = splitmix64(
            np.arange(band << 40, (band << 40) + n_buckets, dtype=np.uint64)
        )
        np.add.at(bucket_hashes, bucket_ids, shingles)
        largest_buckets = np.argsort(
            -np.bincount(bucket_ids, minlength=n_buckets), kind="stable"
        )[:n_keys]
        return band, n_spare, bucket_hashes[largest_buckets].view(np.int64)

    def merged_roots(
        self, sets: Sequence[np.ndarray], roots: Sequence[int]
    ) -> list[int]:
        """Merge the components of similar ``sets`` and return the updated ``roots``. Each keeps its smallest root."""
        roots = np.array(roots)
        for left, right, _ in self.links(sets, roots):
            low, high = sorted((roots[left], roots[right]))
            roots[roots == high] = low
        return roots.tolist()

    def links(
        self, sets: Sequence[np.ndarray], roots: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield both indices and the overlap of each similar pair in ``sets``, which must be sorted by size.

        A pair is skipped if its ``roots`` are already equal, its sizes are too far apart, or its bitmap upper bound
        is below the required overlap. Exact intersections are computed only for the remaining pairs.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = _build_bitmap_signatures(
            sets, int(sizes[-1]) * _SIGNATURE_BITS_PER_SHINGLE
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        candidate_starts = (sizes * denominator).searchsorted(sizes * numerator)
        for current, start in enumerate(candidate_starts):
            candidates = start + np.flatnonzero(roots[start:current] != roots[current])
            if not len(candidates):
                continue
            size_sums = sizes[candidates] + sizes[current]
            min_overlaps = -(-size_sums * numerator // (numerator + denominator))
            upper_bounds = (
                size_sums
                - np.bitwise_count(bitmaps[candidates] ^ bitmaps[current]).sum(
                    axis=1, dtype=int
                )
            ) // 2
            keep_mask = upper_bounds >= min_overlaps
            for candidate, min_overlap in zip(
                candidates[keep_mask].tolist(), min_overlaps[keep_mask].tolist()
            ):
                if roots[candidate] != roots[current]:
                    n_shared = int(
                        np.count_nonzero(isin_sorted(sets[candidate], sets[current]))
                    )
                    if n_shared >= min_overlap:
                        yield candidate, current, n_shared


def _build_bitmap_signatures(sets: Sequence[np.ndarray], min_bits: int) -> np.ndarray:
    """Build one bitmap signature per set by toggling the bit that each shingle hashes to.

    Shared shingles toggle the same bits, so the Hamming distance between two signatures is a lower bound on the
    size of the sets' symmetric difference (Sandes et al., 2020).
    """
    n_bits = 64 * ceil(min_bits / 64)
    flip_counts = (
        np.bincount((shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits)
        for shingles in sets
    )
    return np.array(
        [np.packbits(counts.astype(np.uint8) & 1) for counts in flip_counts]
    ).view(np.uint64)
