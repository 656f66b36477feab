"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Three regexes match well-known formats. Other secrets are detected with two first-order character-level Markov
models, one trained on random strings and one on ordinary identifiers. A long token is flagged if the log-likelihood
ratio classifies it, or a long substring of it, as random (for example, a key at the end of a URL path).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    element_at,
    explode,
    flatten,
    greatest,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from etalage.llm.arrays import bind_once, max_subarray_sum, prefix_scan, prefix_sums
from etalage.llm.frames import readable, sample_by_id, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"

# The union of the standard and URL-safe Base64 alphabets.
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
_CHARACTER = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128
_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class SecretModel:
    """Transition log-likelihood ratios (random vs. ordinary) for every ASCII character bigram.

    A token is a secret if the mean ratio reaches ``threshold`` over a substring of at least ``min_length`` characters.
    """

    log_ratios: Sequence[float]
    min_length: int = 20
    threshold: float = 0.5

    def best_margin(self, token: Column) -> Column:
        """Return the maximum sum of (ratio - threshold) over sufficiently long substrings of an ASCII ``token``."""
        # One string is much faster to send to the JVM than thousands of literals, and constant-folds to the same array.
        lookup_table = split(
            lit(" ".join(f"{ratio:.4g}" for ratio in self.log_ratios)), " "
        ).cast("array<double>")
        margins = transform(
            _bigram_indices(token), lambda bigram: lookup_table[bigram] - self.threshold
        )
        return bind_once(
            margins, lambda values: max_subarray_sum(values, self.min_length - 1)
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models to labeled ``samples`` (``token``, ``is_random``).

    Bigrams are counted in Spark, and at most 2 x 66 x 66 counts are collected to the driver. Rows with nulls and
    non-Base64 characters are ignored. Unless both labels are present, the model detects nothing.
    """
    runs = regexp_extract_all("token", lit(_CHARACTER + "{2,}"), 0)
    bigrams = samples.select(
        "is_random", explode(flatten(transform(runs, _bigram_indices))).alias("pair")
    ).dropna()
    counts = {
        (label, bigram): count
        for label, bigram, count in bigrams.groupBy("is_random", "pair")
        .count()
        .collect()
    }
    log_ratios = [0.0] * _ASCII_SIZE**2
    if len({label for label, _ in counts}) < 2:
        return SecretModel(log_ratios)
    for first in _ALPHABET:
        transitions = [ord(first) * _ASCII_SIZE + ord(second) for second in _ALPHABET]
        for is_random, sign in ((True, 1), (False, -1)):
            smoothed_counts = [
                counts.get((is_random, bigram), 0) + _PSEUDOCOUNT
                for bigram in transitions
            ]
            for bigram, count in zip(transitions, smoothed_counts):
                log_ratios[bigram] += sign * log(count / sum(smoothed_counts))
    return SecretModel(log_ratios)


def build_training_samples(docs: DataFrame, max_documents: int = 1_000) -> DataFrame:
    """Generate training samples for an unlabeled corpus from up to ``max_documents`` documents, sampled by id hash.

    Ordinary identifiers are three-word phrases from the documents, joined using common naming conventions, so the
    model learns the corpus's languages. Random strings are hashes of those phrases in common key encodings.
    """
    sampled_docs = sample_by_id(docs.select("doc_id", "text"), max_documents)
    trigrams = regexp_extract_all(
        readable("text"), lit(r"(?<!\S)[A-Za-z]?[a-z]+ [a-z]+ [a-z]+(?![^\s.,])"), 0
    )
    phrases = sampled_docs.select(explode(trigrams).alias("phrase")).distinct()
    phrase = col("phrase")
    digest = sha2("phrase", 256)
    camel_case = replace(initcap(phrase), lit(" "))
    base_64 = base64(unhex(digest))
    snake_case = translate(phrase, " ", "_")
    identifiers = [
        *(translate(phrase, " ", separator) for separator in ("", "-", "/")),
        snake_case,
        upper(snake_case),
        upper(camel_case),
        camel_case,
        concat_ws("_", snake_case, crc32(digest) % 2100),
    ]
    base_36 = concat(
        *[conv(substring(digest, start, 15), 16, 36) for start in (1, 16, 31)]
    )
    random_strings = [
        left(digest, lit(16)),
        base_64,
        translate(base_64, "+/", "-_"),
        base_36,
        lower(base_36),
    ]
    labeled_samples = [
        struct(
            array(*variants)[pmod(F.hash(phrase), len(variants))].alias("token"),
            lit(label).alias("is_random"),
        )
        for variants, label in ((identifiers, False), (random_strings, True))
    ]
    return phrases.select(inline(array(*labeled_samples)))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan each document's full ``text`` and add a ``secrets`` array of (``kind``, ``start``, ``end``) structs.

    Spans are sorted by start, then by kind: assign, access, hex, random. An ``assign`` span covers both the name and
    the value. Regex spans are kept even if they overlap; model spans are kept only if no earlier span covers them.

    Rows are scanned independently, so null ids and duplicates have no effect. Null or empty text has no secrets.
    An existing ``secrets`` column is overwritten, and empty input produces empty output.
    """
    return with_struct_fields(
        docs,
        struct(
            bind_once(
                readable("text"), lambda text: _detect_secret_spans(text, model)
            ).alias("secrets")
        ),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each region of ``text`` flagged by ``find_secrets`` with ``placeholder``.

    All rows and other columns are preserved. Text without secrets, including null, is unchanged.
    """

    def redact_text(text: Column) -> Column:
        def redact_spans(spans: Column) -> Column:
            redacted = bind_once(
                _running_max_end(spans),
                lambda max_ends: _replaced(text, spans, max_ends, placeholder),
            )
            return when(size(spans) == 0, col("text")).otherwise(redacted)

        return bind_once(_detect_secret_spans(text, model), redact_spans)

    return with_struct_fields(
        docs, struct(bind_once(readable("text"), redact_text).alias("text"))
    )


def _replaced(
    text: Column, spans: Column, max_ends: Column, placeholder: str
) -> Column:
    def build_segment(span: Column, idx: Column) -> Column:
        gap = span["start"] - max_ends[idx]
        return when(
            gap >= 0, concat(substr(text, max_ends[idx] + 1, gap), lit(placeholder))
        )

    return concat(
        array_join(transform(spans, build_segment), ""),
        substr(text, element_at(max_ends, -1) + 1),
    )


def _detect_secret_spans(text: Column, model: SecretModel) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return model.best_margin(match["text"]) >= 0

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
            ),
        )

    def drop_covered_model_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, idx: (span["rank"] < len(PATTERN_KINDS))
            | (span["end"] > max_ends[idx]),
        )

    def label_span(span: Column) -> Column:
        kind = lit([*PATTERN_KINDS, MODEL_KIND])[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    matches_by_kind = [
        F.filter(_matches(text, _ASSIGNMENT), has_long_value),
        _matches(text, _ACCESS_KEY),
        _matches(text, _HEX),
        F.filter(_matches(text, f"{_CHARACTER}{{{model.min_length},}}"), looks_random),
    ]
    sorted_spans = sort_array(
        concat(
            *[
                to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            ]
        )
    )
    filtered_spans = bind_once(
        sorted_spans,
        lambda spans: bind_once(
            _running_max_end(spans),
            lambda max_ends: drop_covered_model_spans(spans, max_ends),
        ),
    )
    return transform(filtered_spans, label_span)


def _matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end`` and ``text``. Offsets are prefix sums of match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            F.slice(ends, 2, size(matches)),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            ),
        )

    all_matches = regexp_extract_all(text, lit(pattern), 0)
    return bind_once(
        all_matches,
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            array()
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each of the sorted ``spans``, followed by the overall maximum."""
    return prefix_scan(spans["end"], greatest)


def _bigram_indices(token: Column) -> Column:
    def encode_bigrams(codes: Column) -> Column:
        n_bigrams = size(codes) - 1
        return zip_with(
            F.slice(codes, 1, n_bigrams),
            F.slice(codes, 2, n_bigrams),
            lambda first, second: first * _ASCII_SIZE + second,
        )

    return bind_once(
        transform(split(token, ""), lambda character: F.ascii(character)),
        encode_bigrams,
    )
