"""Tests for benchmark overlap detection, checked against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import pytest

from etalage.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(("width", "n_replaced"), [(13, 2), (8, 0), (9, 1), (20, 3)])
def test_seed_masks_tolerate_every_combination_of_substitutions(width, n_replaced):
    masks = SeedFamily(width, n_replaced).masks
    assert all(
        (~masks[:, list(positions)]).all(axis=1).any()
        for positions in combinations(range(width), n_replaced)
    )


def test_window_counts_match_brute_force(spark, many_partitions):
    rng = random.Random(1)
    items = [generate_words(seed, rng.randint(13, 40)) for seed in range(8)]
    texts = []
    for seed in range(100, 220):
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.35])
        passage = [
            f"x{pos}" if rng.random() < substitution_rate else word
            for pos, word in enumerate(rng.choice(items))
        ]
        texts.append(
            generate_words(seed, rng.randint(0, 5)) + passage[rng.randint(0, 6) :]
        )

    def count_matching_windows(words, item):
        def is_near_match(doc_start, item_start):
            return (
                sum(
                    a != b
                    for a, b in zip(
                        words[doc_start : doc_start + 13],
                        item[item_start : item_start + 13],
                    )
                )
                <= 2
            )

        return sum(
            any(
                is_near_match(doc_start, item_start)
                for item_start in range(len(item) - 12)
            )
            for doc_start in range(len(words) - 12)
        )

    counts = [
        (*ids, count_matching_windows(texts[ids[0]], items[ids[1]]))
        for ids in [(d, i) for d in range(120) for i in range(8)]
    ]
    expected = [row for row in counts if row[2]]
    assert 50 < len(expected) < 110
    benchmark = create_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    overlaps = find_benchmark_overlaps(
        documents(spark, map(" ".join, texts)), benchmark
    )
    assert_same_rows(overlaps.groupBy("doc_id", "item_id").sum("n_windows"), expected)


def test_reports_spans_regardless_of_case_and_punctuation(spark):
    item = generate_words(1, 15)
    short_item = generate_words(2, 8)
    reformatted = ", ".join(item).upper()
    edited = " ".join([*item[:7], "changed", *item[8:]])
    texts = [
        f"é😀 {reformatted}!",
        f"{edited} {generate_text(3, 20)} {' '.join(item)}",
        " ".join(short_item),
        "one two three",
    ]
    items = [
        (4, " ".join(item)),
        (9, " ".join(item)),
        (5, " ".join(short_item)),
        (6, "one two three"),
    ]
    expected = [(0, 4, 3, 3 + len(reformatted), 3, 0), (1, 4, 0, len(edited), 3, 3)]
    expected += [(1, 4, 246, 350, 3, 0), (2, 5, 0, 55, 1, 0)]
    assert_same_rows(
        find_benchmark_overlaps(
            documents(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
        ),
        expected,
    )


def test_handles_edge_cases(spark):
    item = generate_text(1, 13)
    other_item = generate_text(2, 13)
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, other_item),
        (4, f"{generate_text(5, 150_000)} {item}"),
        (5, "clean"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    benchmark = with_conflicting_columns(
        create_df(
            spark,
            ITEMS_SCHEMA,
            [(1, item), (1, item), (None, other_item), (2, None), (3, "")],
        )
    )
    overlaps = find_benchmark_overlaps(docs, benchmark).select(
        "doc_id", "item_id", "n_windows"
    )
    assert_same_rows(overlaps, [(3, 1, 1), (4, 1, 1), (None, None, 1)])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id"), [(1,), (2,), (5,)])
    assert (
        find_benchmark_overlaps(docs, create_df(spark, ITEMS_SCHEMA, [])).count() == 0
    )
    assert find_benchmark_overlaps(documents(spark, []), benchmark).count() == 0
