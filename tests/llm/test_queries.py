"""Tests for the corpus queries on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

from etalage.llm import queries, queries_sql
from etalage.llm.words import WORD_PATTERN
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    load,
    collect_rows,
    run_sql,
)
from tests.llm.test_secrets import find_pattern_spans

# License notices in the sample documents, mapped to their SPDX identifiers.
LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture
def texts(data_dir):
    return {row["doc_id"]: row["text"] or "" for row in load(data_dir, "documents")}


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "repeated_passages", "similar_documents"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_table(
        getattr(queries, name)(spark, data_dir),
        run_sql(data_dir, getattr(queries_sql, name.upper())),
    )


def test_secret_scan(spark, data_dir, texts):
    result = queries.secret_scan(spark, data_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = [
            ":".join(map(str, span)) for span in find_pattern_spans(texts[row.doc_id])
        ]
        kind_counts = Counter(span.split(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
    assert (
        sum(row.n_random for row in result)
        <= len(texts) / 500
        < sum(row.n_assign for row in result)
    )


def test_page_main_text(spark, data_dir):
    def extract_article_text(page_html):
        match = re.search("<article>(.*?)(</article>|$)", page_html or "", re.DOTALL)
        blocks = (
            [html.unescape(block).split() for block in re.split("<[^>]*>", match[1])]
            if match
            else []
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in load(data_dir, "pages")
    ]
    assert_same_rows(
        queries.page_main_text(spark, data_dir),
        [(*page, len(page[2])) for page in pages],
    )


def test_source_mix(spark, data_dir, texts):
    result = queries.source_mix(spark, data_dir).toPandas()
    sizes = {
        doc_id: len(re.findall(WORD_PATTERN, text)) for doc_id, text in texts.items()
    }
    assert dict(zip(result.doc_id, result["size"])) == sizes
    assert (result.taken <= 3 * result["size"]).all()
    source_groups = [group for _, group in result.groupby("source", dropna=False)]
    assert sum(group.target.iloc[0] for group in source_groups) == pytest.approx(
        sum(sizes.values())
    )
    target_per_weight = max(
        group.target.iloc[0] / (index % 3 + 1)
        for index, group in enumerate(source_groups)
    )
    for index, group in enumerate(source_groups):
        assert set(group.source_size) == {group["size"].sum()}
        assert group.target.iloc[0] == pytest.approx(
            min(target_per_weight * (index % 3 + 1), 3 * group["size"].sum())
        )
        assert (
            abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2 + 1
        )


def test_license_scan(spark, data_dir, texts):
    expected = [
        (doc_id, license_id, 1.0, *match.span())
        for doc_id, text in texts.items()
        for notice, license_id in LICENSE_NOTICES.items()
        for match in re.finditer(re.escape(notice), text)
    ]
    result = collect_rows(queries.license_scan(spark, data_dir))
    assert {row[0] for row in result} == set(texts)
    assert expected and set(expected) <= set(result)
    assert sum(row[1] is not None for row in result) <= 1.1 * len(expected)


def test_formatted_chats(spark, data_dir):
    conversations = {}
    for row in load(data_dir, "conversations"):
        conversations.setdefault(row["conv_id"], set()).add(
            (row["turn"], row["role"] or "unknown", row["text"] or "")
        )
    result = collect_rows(queries.formatted_chats(spark, data_dir), "conv_id", "text")
    assert len(result) >= 0.9 * len(conversations)
    for conv_id, text in result:
        parsed_turns = re.findall(
            r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.DOTALL
        )
        numbered_turns = sorted(
            turn for turn in conversations[conv_id] if turn[0] is not None
        )
        assert sorted(parsed_turns) == sorted(
            turn[1:] for turn in conversations[conv_id]
        )
        if len({turn[0] for turn in numbered_turns}) == len(numbered_turns):
            assert parsed_turns[: len(numbered_turns)] == [
                turn[1:] for turn in numbered_turns
            ]


def test_benchmark_leaks(spark, data_dir, texts):
    def extract_ngrams(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    def find_overlapping_doc_ids(width):
        benchmark_ngrams = set().union(
            *[
                extract_ngrams(item["text"], width)
                for item in load(data_dir, "benchmark")
            ]
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if extract_ngrams(text, width) & benchmark_ngrams
        }

    flags = dict(
        collect_rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
    )
    assert set(flags) == set(texts)
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {doc_id for doc_id, flag in flags.items() if flag}
        <= find_overlapping_doc_ids(6)
    )


def test_toxicity_scores(spark, data_dir, texts):
    result = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert set(result) == set(texts)
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        label for label in load(data_dir, "labels") if result[label["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (label["toxic"], result[label["doc_id"]].predicted) for label in held_out
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.75
    )
