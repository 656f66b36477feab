"""Tests for license notice detection on synthetic documents."""

import random
import textwrap

import numpy as np
import pytest

from etalage.llm.licenses import (
    Template,
    banded_alignment,
    find_licenses,
    standard_templates,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

BEFORE = f"é😀 {generate_text(1, 30)}.\n"
AFTER = f".\n{generate_text(2, 30)}"


def render_template(template):
    return template.text.replace("{{", "").replace("}}", "").rstrip("./")


def get_longest_license_text(license_id):
    return max(
        (
            render_template(template)
            for template in standard_templates()
            if template.license == license_id
        ),
        key=len,
    )


def collect_license_matches(spark, texts, **options):
    rows = sorted(
        collect_rows(
            find_licenses(documents(spark, texts), **options), "doc_id", "licenses"
        )
    )
    return [[tuple(match.values()) for match in matches] for _, matches in rows]


def test_detects_every_standard_template_with_exact_span(spark):
    templates = standard_templates()
    matches = collect_license_matches(
        spark, [BEFORE + render_template(template) + AFTER for template in templates]
    )
    assert matches == [
        [(template.license, 1, len(BEFORE), len(BEFORE + render_template(template)))]
        for template in templates
    ]


def test_detects_rewrapped_and_edited_notices_and_reports_coverage(spark):
    rng = random.Random(1)
    words = get_longest_license_text("MIT").split()
    for pos in sorted(rng.sample(range(5, len(words) - 5), 15), reverse=True):
        words[pos : pos + 1] = rng.choice([[], ["changed"], ["Made", "Up", "Holdings"]])
    comment_block = textwrap.indent(
        textwrap.fill(get_longest_license_text("Apache-2.0").upper(), 50), " * "
    )
    (edited_match,), (rewrapped_match,) = collect_license_matches(
        spark, [BEFORE + " ".join(words) + AFTER, comment_block]
    )
    assert edited_match[0] == "MIT" and edited_match[1] == pytest.approx(
        1 - 15 / 163, abs=0.01
    )
    assert edited_match[2:] == (len(BEFORE), len(BEFORE + " ".join(words)))
    assert rewrapped_match[:2] == ("Apache-2.0", 1)


def test_near_misses_do_not_match(spark):
    texts = [
        "Released under the Imaginary License.",
        "Licensed under the Apache License, Version 1.1",
        generate_text(3, 2000),
    ]
    assert (
        collect_license_matches(
            spark,
            [*texts, "All rights are yours", get_longest_license_text("MIT")[:300]],
        )
        == [[]] * 5
    )


def test_returns_multiple_notices_in_document_order(spark):
    text = "Licensed under CC BY-NC 4.0. All rights reserved. All rights reserved.\nReleased under the MIT License."
    (matches,) = collect_license_matches(spark, [text])
    assert [match[0] for match in matches] == [
        "CC-BY-NC-4.0",
        *["LicenseRef-All-Rights-Reserved"] * 2,
        "MIT",
    ]


@pytest.mark.parametrize("seed", range(30))
def test_banded_alignment_score_matches_naive_smith_waterman(seed):
    rng = np.random.default_rng(seed)
    template = rng.integers(0, 4, 15)
    text = rng.integers(0, 4, 25)
    min_diagonal = int(rng.integers(-8, 12))
    scores = {}
    for row in range(15):
        for col in range(row + min_diagonal, row + min_diagonal + 7):
            match_score = 3 if 0 <= col < 25 and template[row] == text[col] else -1
            gap_scores = (
                scores.get(cell, 0) - 1 for cell in ((row - 1, col), (row, col - 1))
            )
            scores[row, col] = max(
                0, scores.get((row - 1, col - 1), 0) + match_score, *gap_scores
            )
    score, pairs = banded_alignment(template, text, min_diagonal, min_diagonal + 6)
    assert score == max(scores.values())
    assert (
        all(template[row] == text[col] for row, col in pairs)
        and (np.diff(pairs, axis=0) > 0).all()
    )


def test_custom_templates(spark):
    custom_templates = [Template("House", "for use inside {{this house}} only")]
    assert collect_license_matches(
        spark, ["For use inside this house only!"], templates=custom_templates
    ) == [[("House", 1, 0, 30)]]
    assert collect_license_matches(spark, ["All rights reserved"], templates=[]) == [[]]
    with pytest.raises(ValueError, match="fewer than"):
        find_licenses(documents(spark, []), [Template("Short", "too short")])


def test_handles_edge_cases(spark):
    long_text = f"{generate_text(4, 150_000)} All rights reserved"
    docs = with_conflicting_columns(
        create_df(
            spark, DOCS_SCHEMA, [(1, None), (1, None), (2, ""), (None, long_text)]
        )
    )
    result = find_licenses(docs)
    assert_same_rows(
        result.select("doc_id", "licenses.end"),
        [(1, []), (1, []), (2, []), (None, [len(long_text)])],
    )
    assert "Exchange" not in get_executed_plan(result)
    assert find_licenses(documents(spark, [])).count() == 0
