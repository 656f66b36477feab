"""Remove passages that already occur in an earlier document, using level-wise window doubling.

A long window can only be a duplicate if the short windows inside it are. Short windows are therefore counted first,
and only those shared by several documents are doubled in length and counted again. A document drops out once all of
its candidates are pruned. Windows beyond the target length are skipped, as they would cover no additional words.

The first level does not need to count every short window. Each full window selects as its *anchor* (minimizer) the
short window with the lowest hash in its first half. Identical full windows select identical anchors, so no duplicate
is missed, while neighbouring windows mostly share an anchor, which leaves about one anchor for every 13 words.

Each level is one aggregation by window, with partial aggregation before the shuffle. Only the windows that a document
*owns* are joined back to it, so a passage found in a third of all documents causes no hot key and needs no join.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, explode, inline

from etalage.llm.frames import readable, with_computed_columns
from etalage.llm.words import (
    WordTokenizer,
    Words,
    as_written,
    isin_sorted,
    sliding_argmin,
    window_hashes,
)
from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CANDIDATES_SCHEMA = "window array<long>, anchor array<int>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, seed_words: int = 13
) -> DataFrame:
    """Remove every run of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Returns, for each row, ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed`` and the
    ``removed`` spans of the original text. Words are split on ASCII whitespace and compared verbatim, using a
    96-bit hash per window. Duplicates are detected in the input, not in the remaining text. ``seed_words`` is the
    minimum length at which doubling starts; it affects performance but never the result.

    Null text is treated as empty. Texts are never truncated, and repeats within a document are kept. Rows that share
    an id count as one document and are not deduplicated against each other. Rows with a null id neither lose words
    nor cause removals. Other columns are ignored, and empty input produces empty output.
    """
    extender = _WindowExtender(doubling_lengths(seed_words, window_words))
    state_df = docs.select("doc_id", "text")
    owned_cols = []
    for length in extender.lengths:
        candidates = with_computed_columns(
            state_df,
            extender.candidates,
            [readable("text"), *owned_cols],
            _CANDIDATES_SCHEMA,
        )
        owners = (
            _assign_window_owners(candidates)
            if length == window_words
            else _single_document_windows(candidates)
        )
        owned_cols.append(f"owned_{length}")
        # Every level joins on doc_id, so the texts are shuffled once and that shuffle is reused.
        state_df = state_df.join(
            owners.groupBy("doc_id").agg(collect_list("window").alias(owned_cols[-1])),
            "doc_id",
            "left",
        )
    deduped_df = with_computed_columns(
        state_df,
        extender.cut,
        [readable("text"), col("doc_id").isNotNull(), *owned_cols],
        _RESULT_SCHEMA,
    )
    return deduped_df.drop(*owned_cols)


def doubling_lengths(seed_words: int, window_words: int) -> list[int]:
    """Return each level's window length: twice the previous one, or one less when the halves must overlap."""
    if min(seed_words, window_words) < 1:
        raise ValueError("a window needs at least one word")
    lengths = [window_words]
    while seed_words <= (half := (lengths[0] + 1) // 2) < lengths[0]:
        lengths.insert(0, half)
    return lengths


def _single_document_windows(candidates: DataFrame) -> DataFrame:
    """Return the windows that occur in only one document and are therefore not extended."""
    windows = candidates.select("doc_id", explode("window").alias("window"))
    doc_id_ranges = windows.groupBy("window").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    return doc_id_ranges.filter(col("doc_id") == col("last"))


def _assign_window_owners(candidates: DataFrame) -> DataFrame:
    """Assign each window to the document that keeps it: the one with the smallest id."""
    windows = candidates.select("doc_id", inline(arrays_zip("window", "anchor")))
    return windows.groupBy("window", "anchor").agg(F.min("doc_id").alias("doc_id"))


class _WindowExtender:
    """Computes a text's windows for the next level from the windows it owns at each previous level."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths = lengths
        self._reader = WordTokenizer(as_written)

    def candidates(self, text: str, *owned_by_level: np.ndarray | None) -> tuple:
        """Return the hashes of the candidate windows, plus 32 extra hash bits from their anchors."""
        _, hashes, anchor_hashes = self._climb(self._reader.words(text), owned_by_level)
        return hashes, anchor_hashes.astype(np.int32)

    def cut(self, text: str, has_id: bool, *owned_by_level: np.ndarray | None) -> tuple:
        """Remove the full windows that reached the last level and are owned by another document."""
        words = self._reader.words(text)
        starts, hashes, _ = self._climb(words, owned_by_level[:-1])
        starts = starts[~_is_owned(hashes, owned_by_level[-1])]
        if not has_id or not len(starts):
            return text, len(words.hashes), 0, []
        width = self.lengths[-1]
        is_span_start = np.append(True, np.diff(starts) > width)
        first_words = starts[is_span_start]
        last_words = starts[np.roll(is_span_start, -1)] + width - 1
        span_starts = words.starts[first_words].tolist()
        span_ends = words.ends[last_words].tolist()
        remaining_text = "".join(
            text[start:end] for start, end in zip([0, *span_ends], [*span_starts, None])
        )
        return (
            remaining_text,
            len(words.hashes),
            int((last_words - first_words + 1).sum()),
            list(zip(span_starts, span_ends)),
        )

    def _climb(
        self, words: Words, owned_by_level: Sequence[np.ndarray | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, hash and anchor hash of each candidate at level ``len(owned_by_level)``."""
        *short_lengths, width = self.lengths
        seed_hashes = hashes = window_hashes(words.hashes, self.lengths[0])
        minimizers = sliding_argmin(
            seed_hashes, width - max(short_lengths, default=width) + 1
        )
        minimizers = minimizers[: max(len(words.hashes) - width + 1, 0)]
        starts = minimizers[np.diff(minimizers, prepend=-1) > 0]
        for length, next_length, owned_hashes in zip(
            self.lengths, self.lengths[1:], owned_by_level
        ):
            starts = starts[~_is_owned(hashes[starts].view(np.int64), owned_hashes)]
            if not len(starts):
                return starts, starts, starts
            hashes = window_hashes(hashes, next_length, length)
        anchor_starts = starts
        if len(owned_by_level) == len(short_lengths):
            starts = np.flatnonzero(isin_sorted(minimizers, starts))
            anchor_starts = minimizers[starts]
        return starts, hashes[starts].view(np.int64), seed_hashes[anchor_starts]


def _is_owned(hashes: np.ndarray, owned_hashes: np.ndarray | None) -> np.ndarray:
    return isin_sorted(hashes, np.sort([] if owned_hashes is None else owned_hashes))
