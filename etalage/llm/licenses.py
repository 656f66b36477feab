"""Detect license notices in text, including notices that were rewrapped, filled in or lightly edited.

Each template's word trigrams are winnowed to fingerprints (Schleimer et al., 2003) and stored in an inverted index.
Every trigram of a text is looked up in that index. When enough of a template's fingerprints match at roughly the
same offset, a banded alignment around that offset determines the template's coverage and span.
"""

import re
import tomllib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from etalage.llm.frames import readable, with_computed_columns
from etalage.llm.words import (
    WordTokenizer,
    isin_sorted,
    letters_and_digits,
    sliding_argmin,
    window_hashes,
)
from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The index is serialized with the tasks, so its size is capped. The limit fits several thousand full licenses.
MAX_TEMPLATE_CHARS = 16 << 20

_LICENSES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: int, end: int>>"
)
_GRAM_WORDS = 3
_WINNOWING_WINDOW = 3
_MIN_FINGERPRINT_SHARE = 0.2
_MAX_DRIFT = 24
_MATCH, _MISMATCH, _GAP = 3, -1, -1
_REQUIRED_WORDS_PATTERN = re.compile(r"\{\{.*?\}\}", re.DOTALL)


class Template(NamedTuple):
    """A license notice variant. Words in ``{{double braces}}`` distinguish it from similar ones and must all match."""

    license: str
    text: str


def standard_templates() -> list[Template]:
    """Load the bundled notice templates for the most common licenses."""
    notices = tomllib.loads(
        files(__package__).joinpath("license_notices.toml").read_text(encoding="utf-8")
    )
    return [Template(name, text) for name, texts in notices.items() for text in texts]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan the full ``text`` and add a ``licenses`` array of (``license``, ``coverage``, ``start``, ``end``).

    Coverage is the fraction of a template's words matched by the alignment, ignoring case and punctuation. When
    matches overlap, the best alignment is kept, with ties broken by template order. Matches are sorted by ``start``.

    Rows are processed independently with no shuffle, so null ids and duplicate rows need no special handling. Null
    or empty text has no licenses. An existing ``licenses`` column is replaced, and empty input produces empty output.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters; scan for them in parts"
        )
    return with_computed_columns(
        docs,
        _FingerprintIndex(templates, min_coverage).scan,
        [readable("text")],
        _LICENSES_SCHEMA,
    )


def banded_alignment(
    template: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> tuple[int, list[tuple[int, int]]]:
    """Compute the best banded Smith-Waterman local alignment of ``template`` and ``text``.

    Template word ``i`` can align with text words ``i + min_offset`` to ``i + max_offset``. Returns the alignment
    score and the (template position, text position) pairs of the matching words.
    """
    band = np.arange(max_offset - min_offset + 1)
    positions = np.arange(len(template))[:, None] + min_offset + band
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = band * _GAP
    scores = np.zeros((len(template) + 1, len(band) + 1), int)
    for row, prev_scores in enumerate(scores[:-1]):
        row_scores = np.maximum(
            np.maximum(prev_scores[:-1] + match_scores[row], prev_scores[1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(row_scores - gap_penalties) + gap_penalties
        )
    row, col = np.unravel_index(scores.argmax(), scores.shape)
    best_score, pairs = scores[row, col], []
    while score := scores[row, col]:
        if score == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                pairs.append((row, positions[row, col]))
        elif score == scores[row - 1, col + 1] + _GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return best_score, pairs[::-1]


class _IndexedTemplate(NamedTuple):
    license: str
    words: np.ndarray
    key_places: frozenset[int]
    n_fingerprints: int


class _FingerprintIndex:
    """An inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._reader = WordTokenizer(letters_and_digits)
        self._min_coverage = min_coverage
        self._entries: list[_IndexedTemplate] = []
        self._postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            words = self._reader.words(template.text)
            ngrams = window_hashes(words.hashes, _GRAM_WORDS)
            if not len(ngrams):
                raise ValueError(
                    f"a template of {template.license} has fewer than {_GRAM_WORDS} words"
                )
            fingerprint_positions = np.unique(
                sliding_argmin(ngrams, min(_WINNOWING_WINDOW, len(ngrams)))
            )
            for pos in fingerprint_positions.tolist():
                self._postings[int(ngrams[pos])].append((template_id, pos))
            required_ranges = (
                range(*words.starts.searchsorted(match.span()))
                for match in _REQUIRED_WORDS_PATTERN.finditer(template.text)
            )
            self._entries.append(
                _IndexedTemplate(
                    template.license,
                    words.hashes,
                    frozenset().union(*required_ranges),
                    len(fingerprint_positions),
                )
            )
        self._fingerprints = np.array(sorted(self._postings), np.uint64)

    def scan(self, text: str) -> tuple:
        """Return the non-overlapping license matches in ``text``."""
        words, matches = self._reader.words(text), []
        for template_id, min_offset, max_offset in self._candidates(
            window_hashes(words.hashes, _GRAM_WORDS)
        ):
            entry = self._entries[template_id]
            score, pairs = banded_alignment(
                entry.words, words.hashes, min_offset, max_offset
            )
            coverage = len(pairs) / len(entry.words)
            if coverage >= self._min_coverage and entry.key_places <= {
                pos for pos, _ in pairs
            }:
                matches.append(
                    (-score, -coverage, template_id, pairs[0][1], pairs[-1][1])
                )
        is_covered = np.zeros(len(words.hashes), bool)
        licenses = []
        for _, coverage, template_id, first, last in sorted(matches):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                licenses.append(
                    (
                        self._entries[template_id].license,
                        -coverage,
                        words.starts[first],
                        words.ends[last],
                    )
                )
        return (sorted(licenses, key=lambda match: match[2]),)

    def _candidates(self, ngrams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (template id, min offset, max offset) for each offset band with enough fingerprint matches."""
        offsets_by_template = defaultdict(list)
        for text_pos in np.flatnonzero(
            isin_sorted(ngrams, self._fingerprints)
        ).tolist():
            for template_id, template_pos in self._postings[int(ngrams[text_pos])]:
                offsets_by_template[template_id].append(text_pos - template_pos)
        for template_id, offsets in offsets_by_template.items():
            entry = self._entries[template_id]
            offsets = np.sort(offsets)
            start = 0
            drift = min(len(entry.words) // 3, _MAX_DRIFT)
            while start < len(offsets):
                end = offsets.searchsorted(offsets[start] + 2 * drift, "right")
                if end - start >= _MIN_FINGERPRINT_SHARE * entry.n_fingerprints:
                    yield template_id, offsets[start] - drift, offsets[end - 1] + drift
                start = end
