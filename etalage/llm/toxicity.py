"""Score toxicity with a weighted lexicon, either learned from labelled documents or written by hand.

Text is normalized first to undo homoglyph and leetspeak obfuscation. An Aho-Corasick automaton then finds all terms
and exception phrases in one pass. A term's density is its match count outside exceptions divided by the square root
of the text length, and the score is a logistic function of the weighted sum of densities.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    left,
    length,
    lit,
    log,
    max_by,
    split,
    sqrt,
    struct,
    when,
)

from etalage.llm.frames import readable, sample_by_id, with_computed_columns
from etalage.llm.regression import fit_nonnegative_logistic
from etalage.llm.words import WordTokenizer, letters_and_digits
from etalage.operators.keys import broadcast_if_small
from etalage.session import register_pickle_by_value
from etalage.workspace import materialize

register_pickle_by_value(__name__)

# Benign phrases that contain an abusive word.
DEFAULT_EXCEPTIONS = (
    "trash can",
    "trash bag",
    "pond scum",
    "soap scum",
    "clown fish",
    "idiot proof",
    "dumb waiter",
)

# Maps lowercase Cyrillic, Greek and phonetic letters to the Latin letters that they or their capitals resemble.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјһӏԁԛԝ" + "αβεικνορτυχ" + "ıɑɡ",
    "abekmhopctyxsijhldqw" + "abeikvoptux" + "iag",
)
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
_CAPITAL_HOMOGLYPHS = str.maketrans("ΖΗΜΝΥ", "ZHMNY")
# Zero-width characters, and combining overlay and underline marks.
_INVISIBLE_CHARS = "­̴̵̶̷̸̲̳​‌‍⁠﻿"
# Digits and symbols used in place of letters. A 1 can stand for an i or an l, so there are two tables.
_LEETSPEAK_TABLES = [
    str.maketrans("0134578@$!", f"o{letter}eastbasi", _INVISIBLE_CHARS)
    for letter in "il"
]
_OBFUSCATION_PATTERN = re.compile(f"[0-9@$!{_INVISIBLE_CHARS}]+")

_STEM_LENGTHS = range(3, 9)
# Added to every word count so that a single match in a very short text does not dominate the score.
_PADDING_WORDS = 50
# Caps a term's contribution at its weight times this value, however often the term is repeated.
_MAX_DENSITY = 0.5
# Thresholds for candidate terms: toxic document frequency, and lift (ratio of toxic to non-toxic density).
_MIN_TOXIC_DOCUMENTS = 3
_MIN_LIFT = 8
# Each example explodes into about a thousand terms, so tasks are sized by example count rather than input bytes.
_EXAMPLES_PER_TASK = 400


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in ``*`` matches every word with that prefix.

    ``bias`` is the log-odds of a text with no matches. Matches inside any of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched lexicon ``terms`` for each ``text`` in ``docs``.

    Each row is scored independently on its full text, without a shuffle, so null ids and duplicate rows have no
    effect. Null or empty text is scored as having no matches. Existing columns with the same names are replaced,
    and empty input produces empty output.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias
    matcher = _TermMatcher(terms, lexicon.exceptions)

    def score_text(text: str) -> tuple:
        term_ids, densities = matcher.densities(text)
        log_odds = bias + sum(
            weights[term_id] * density for term_id, density in zip(term_ids, densities)
        )
        return (1 + math.tanh(log_odds / 2)) / 2, [
            terms[term_id] for term_id in term_ids
        ]

    return with_computed_columns(
        docs, score_text, [readable("text")], "score double, terms array<string>"
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 5_000,
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS,
) -> Lexicon:
    """Learn the words and stems that predict toxicity from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of their id. Spark counts all
    their words and selects the ``max_terms`` most discriminative; only matches of those terms are collected to the
    driver to fit the weights.

    Null ids and labels are dropped, and null text is treated as empty. An id with conflicting labels is toxic, and
    an id with several texts uses the one that sorts first. Without toxic examples the lexicon is empty and rejects
    nothing.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
        .dropna()
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast_if_small(
        sample_by_id(materialize(doc_labels), max_training_rows)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = materialize(
        examples.groupBy("doc_id", "is_toxic").agg(
            F.min(readable("text")).alias("text")
        )
    )

    terms = _select_discriminative_terms(examples, max_terms)
    schema = "numbers array<int>, densities array<float>"
    matches = with_computed_columns(
        examples, _TermMatcher(terms, exceptions).densities, ["text"], schema
    )
    matches = matches.drop("text").toArrow().sort_by("doc_id")
    if not terms:
        n_toxic = pc.sum(matches["is_toxic"], min_count=0).as_py()
        return Lexicon(
            {},
            min(math.log((n_toxic + 1) / (len(matches) - n_toxic + 1)), -1.0),
            exceptions,
        )
    weights, bias = fit_nonnegative_logistic(
        rows=np.arange(len(matches)).repeat(
            pc.list_value_length(matches["numbers"]).to_numpy()
        ),
        features=pc.list_flatten(matches["numbers"]).to_numpy(),
        values=pc.list_flatten(matches["densities"]).to_numpy(),
        labels=matches["is_toxic"].to_numpy(),
        n_features=len(terms),
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems with a much higher density in toxic examples than in non-toxic ones."""
    n_toxic, n_total = examples.agg(count_if("is_toxic"), count("*")).first()
    # Sum densities as fixed-point integers so that the result does not depend on summation order.
    is_toxic = col("is_toxic")
    scaled_density = floor(col("density") * 1e9)
    term_stats = (
        _term_densities(examples, n_total // _EXAMPLES_PER_TASK + 1)
        .groupBy("term")
        .agg(
            count_if(is_toxic).alias("n_docs"),
            (F.sum(when(is_toxic, scaled_density)) / 1e9).alias("toxic"),
            (F.sum(when(~is_toxic, scaled_density).otherwise(0)) / 1e9).alias("other"),
        )
    )
    # Additive smoothing: a pseudocount of one match in a short non-toxic text.
    non_toxic_density = (col("other") + _density(1, _PADDING_WORDS)) / max(
        n_total - n_toxic, 1
    )
    lift = F.round(col("toxic") / max(n_toxic, 1) / non_toxic_density, 3)
    candidates = term_stats.filter(
        (col("n_docs") >= _MIN_TOXIC_DOCUMENTS) & (lift >= _MIN_LIFT)
    )
    # Drop stems with exactly the same matches as a longer term; they would only add false positives on other texts.
    longest_term = max_by("term", struct(length("term"), "term")).alias("term")
    candidates = candidates.groupBy(
        left("term", lit(_STEM_LENGTHS[0])), "n_docs", "toxic", "other"
    ).agg(longest_term)
    top_terms = candidates.orderBy(desc(col("n_docs") * log(lift)), "term").limit(
        max_terms
    )
    return sorted(row.term for row in top_terms.select("term").collect())


def _term_densities(examples: DataFrame, n_partitions: int) -> DataFrame:
    """Compute the ``density`` of each word and stem (``term``) in each example."""
    normalizer = _TextNormalizer()
    word = col("word")
    normalized = with_computed_columns(
        examples,
        lambda text: (normalizer.spaced(text).strip(),),
        ["text"],
        "text string",
    )
    # Partition by doc_id so that words are counted without another shuffle. This comes after the Python function,
    # across which Spark loses track of the partitioning.
    words = normalized.repartition(n_partitions, "doc_id").withColumn(
        "words", split("text", " ")
    )
    words = words.withColumn("n_words", F.size("words"))
    doc_cols = ["doc_id", "is_toxic", "n_words"]
    word_counts = (
        words.select(*doc_cols, explode("words").alias("word"))
        .filter(word != "")
        .groupBy(*doc_cols, "word")
        .count()
    )
    stems = [
        when(length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in _STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", explode(array(word, *stems))).filter(
        col("term").isNotNull()
    )
    density = least(
        F.sum("count") / sqrt(col("n_words") + _PADDING_WORDS), lit(_MAX_DENSITY)
    )
    return terms.groupBy(*doc_cols, "term").agg(density.alias("density"))


def _density(n_matches: np.ndarray | int, n_words: np.ndarray | int) -> np.ndarray:
    return np.minimum(n_matches / np.sqrt(n_words + _PADDING_WORDS), _MAX_DENSITY)


class _TextNormalizer:
    """Reverses common word obfuscations. Accents are preserved because they distinguish words."""

    def __init__(self):
        self._reader = WordTokenizer(self._letter)

    def spaced(self, text: str) -> str:
        """Return the normalized words of ``text``, separated and surrounded by single spaces."""
        return next(self.readings(text))

    def readings(self, text: str) -> Iterator[str]:
        """Yield ``text`` as ``spaced`` returns it, then its alternative leetspeak decoding if that differs."""
        text = unicodedata.normalize("NFKC", text)
        previous = None
        for table in _LEETSPEAK_TABLES if "1" in text else _LEETSPEAK_TABLES[:1]:
            decoded = _OBFUSCATION_PATTERN.sub(partial(self._spelt_out, table), text)
            if decoded != previous:
                yield self._reader.spaced(decoded)
            previous = decoded

    @staticmethod
    def _letter(character: str) -> str:
        return letters_and_digits(character.translate(_CAPITAL_HOMOGLYPHS)).translate(
            _HOMOGLYPHS
        )

    @staticmethod
    def _spelt_out(table: Mapping[int, int | None], match: re.Match) -> str:
        """Decode a leetspeak run adjacent to a letter, leaving trailing and decorative symbols unchanged."""
        run, text = match[0], match.string
        follows_letter = text[max(match.start() - 1, 0) : match.start()].isalpha()
        precedes_letter = text[match.end() : match.end() + 1].isalpha()
        body = run if precedes_letter else run.rstrip("@$!")
        is_punctuation = (
            len(body) > 2
            and not body.strip("@$!")
            or not follows_letter
            and body.startswith("!")
        )
        if is_punctuation or not (follows_letter or precedes_letter):
            return run
        return body.translate(table) + run[len(body) :]


class _TermMatcher:
    """Matches terms outside exception phrases. A term's id is its index in ``terms``."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._folder = _TextNormalizer()
        term_ids_by_pattern: dict[str, list[int]] = {}
        for term_id, term in enumerate(terms):
            term_ids_by_pattern.setdefault(self._pattern(term), []).append(term_id)
        term_ids_by_pattern.update({self._pattern(phrase): [] for phrase in exceptions})
        self._automaton = ahocorasick.Automaton()
        for pattern, term_ids in term_ids_by_pattern.items():
            self._automaton.add_word(pattern, (len(pattern), term_ids))
        self._automaton.make_automaton()

    def densities(self, text: str) -> tuple[list[int], list[float]]:
        """Return the ids and densities of the terms matched in ``text``."""
        counts = Counter()
        for variant in self._folder.readings(text):
            counts |= self._hits(variant)
        return (
            list(counts),
            _density(np.array(list(counts.values())), variant.count(" ") - 1).tolist(),
        )

    def _hits(self, text: str) -> Counter[int]:
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        counts, exception_end = Counter(), -1
        # Sort by start offset, longest first, so that an exception precedes the matches it contains.
        for end, (_, term_ids) in sorted(
            matches, key=lambda match: (match[0] - match[1][0], -match[0])
        ):
            if not term_ids:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts.update(term_ids)
        return counts

    def _pattern(self, term: str) -> str:
        pattern = self._folder.spaced(term)
        if pattern.isspace():
            raise ValueError(f"{term!r} has no word in it")
        return pattern[:-1] if term.endswith("*") else pattern
