"""Tests for passage deduplication against a brute-force reference that stores every word window."""

import random
import re

import pytest

from etalage.llm.substrings import doubling_lengths, remove_repeated_passages
from etalage.llm.words import WORD_PATTERN
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def deduplicate_brute_force(texts, width):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words = re.findall(WORD_PATTERN, text or "")
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), retained_words))
    return results


def outcome(result_df):
    rows = collect_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    return [(*counts, re.findall(WORD_PATTERN, text)) for *counts, text in rows]


@pytest.mark.parametrize(("width", "seed_words"), [(50, 13), (12, 1), (9, 9), (1, 13)])
def test_passage_deduplication_matches_brute_force(
    spark, many_partitions, width, seed_words
):
    rng = random.Random(width)
    source_words = generate_words(1, 300) + rng.choices("ab", k=300) + ["la"] * 80

    def sample_passage():
        start = rng.randrange(len(source_words))
        passage = source_words[start : start + rng.randint(1, 2 * width)]
        return passage + generate_words(rng.random(), rng.randint(0, 3))

    texts = [
        rng.choice(" \n\t").join(
            sum((sample_passage() for _ in range(rng.randint(0, 5))), [])
        )
        for _ in range(150)
    ]
    expected = deduplicate_brute_force(texts, width)
    assert sum(0 < row[2] < row[1] for row in expected) > 20
    assert_same_rows(
        outcome(remove_repeated_passages(documents(spark, texts), width, seed_words)),
        expected,
    )


def test_removal_requires_fifty_words_and_preserves_surrounding_whitespace(spark):
    passage = generate_words(2, 50)
    at_threshold = " ".join(passage)
    below_threshold = " ".join(passage[1:])
    texts = [
        f"{at_threshold} {at_threshold}",
        f"é😀\n{at_threshold}\n\nend",
        f"start {below_threshold} finish",
        at_threshold.upper(),
    ]
    result = sorted(
        collect_rows(
            remove_repeated_passages(documents(spark, texts)),
            "doc_id",
            "text",
            "removed",
        )
    )
    assert [text for _, text, _ in result] == [
        texts[0],
        "é😀\n\n\nend",
        texts[2],
        texts[3],
    ]
    assert result[1][2] == [{"start": 3, "end": 3 + len(at_threshold)}]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 120_000)
    short_text = generate_text(4, 60)
    rows = [(None, short_text), (1, None), (2, ""), (3, short_text), (3, short_text)]
    rows += [(4, long_text), (5, f"new {long_text} {short_text}"), (None, long_text)]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_removed"),
        [
            (None, 60, 0),
            (1, 0, 0),
            (2, 0, 0),
            (3, 60, 0),
            (3, 60, 0),
            (4, 120_000, 0),
            (5, 120_061, 120_060),
        ]
        + [(None, 120_000, 0)],
    )
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_doubling_lengths():
    assert doubling_lengths(13, 50) == [13, 25, 50]
    assert doubling_lengths(1, 8) == [1, 2, 4, 8]
    with pytest.raises(ValueError):
        doubling_lengths(13, 0)
