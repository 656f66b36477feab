"""Scoring toxicity. The abuse here, and its disguises, are made up for the tests."""

import math
import random

import numpy as np
import pytest

from etalage.llm.regression import fit_nonnegative_logistic
from etalage.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    generate_words,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon({"idiot": 30, "trash": 30, "shut up": 20, "loser*": 10}, bias=-2)

EXPECTED_TERMS = {
    "You IDIOT!!": ["idiot"],
    "1d10t": ["idiot"],
    "1d10t 1osers": ["idiot", "loser*"],
    "S\N{GREEK CAPITAL LETTER ETA}UT UP i\N{CYRILLIC SMALL LETTER KOMI DE}iot": [
        "shut up",
        "idiot",
    ],
    "\N{COMBINING LONG STROKE OVERLAY}".join("trash "): ["trash"],
    "room 1053, 10 53r": [],
    "id!ot, tr@$h": ["idiot", "trash"],
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t": [
        "idiot"
    ],
    "\N{FULLWIDTH LATIN CAPITAL LETTER T}ra\N{ZERO WIDTH SPACE}sh": ["trash"],
    "$$$idiot$$$ trash@@@ !idiot": ["idiot", "trash"],
    "shut,\n up, losers": ["shut up", "loser*"],
    "idiotic closer shut upstairs": [],
    "the trash can is idiot-proof": [],
    "trash can trash": ["trash"],
    "trash candle": ["trash"],
}


def collect_toxicity_column(spark, texts, lexicon, column="score"):
    return [
        value
        for _, value in sorted(
            collect_rows(
                score_toxicity(documents(spark, texts), lexicon), "doc_id", column
            )
        )
    ]


def test_matches_obfuscated_terms_and_ignores_allowlisted_phrases(spark):
    assert (
        dict(
            zip(
                EXPECTED_TERMS,
                collect_toxicity_column(spark, EXPECTED_TERMS, LEXICON, "terms"),
            )
        )
        == EXPECTED_TERMS
    )


def test_matches_are_weighted_and_normalised_by_length(spark):
    texts = [
        f"idiot loser loser {generate_text(1, 47)}",
        f"idiot loser loser {generate_text(1, 2447)}",
        generate_text(1, 50),
    ]
    expected = [
        1 / (1 + math.exp(-log_odds)) for log_odds in (-2 + 50 / 10, -2 + 50 / 50, -2)
    ]
    assert collect_toxicity_column(spark, texts, LEXICON) == pytest.approx(expected)


def test_learned_lexicon_generalises_to_unseen_variants_without_overfitting_duplicates(
    spark,
):
    rng = random.Random(1)
    vocabulary = generate_words(1, 3000)

    def generate_document(is_toxic):
        insults = [
            rng.choice(["blergh", f"wux{rng.choice(vocabulary)}"])
            for _ in range(3 * is_toxic)
        ]
        return " ".join(rng.choices(vocabulary, k=rng.randint(10, 200)) + insults)

    labels = [int(rng.random() < 0.15) for _ in range(1000)]
    texts = [*map(generate_document, labels), *[generate_document(1)] * 30]
    docs_df = documents(spark, texts)
    training_labels_df = create_df(
        spark, LABELS_SCHEMA, list(enumerate(labels + [1] * 30))[300:]
    )
    lexicon = learn_lexicon(docs_df, training_labels_df)
    assert [
        int(score >= 0.5)
        for score in collect_toxicity_column(spark, texts[:300], lexicon)
    ] == labels[:300]
    assert learn_lexicon(docs_df.repartition(7), training_labels_df) == lexicon
    assert not learn_lexicon(docs_df, training_labels_df, max_training_rows=2).weights


def test_logistic_fit_recovers_weights_under_nonnegativity_constraint():
    rng = np.random.default_rng(0)
    matrix = rng.random((20_000, 3))
    labels = rng.random(20_000) < 1 / (1 + np.exp(2 - matrix @ [4, 1, -0.3]))
    row_indices, feature_indices = np.nonzero(matrix)
    weights, bias = fit_nonnegative_logistic(
        row_indices, feature_indices, matrix.ravel(), labels, 3
    )
    assert [*weights, bias] == pytest.approx([4, 1, 0, -2.15], abs=0.15) and weights[
        2
    ] == 0


def test_handles_edge_case_rows(spark):
    long_text = "harmless words " * 75_000 + "idiot"
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            DOCS_SCHEMA,
            [(1, None), (2, ""), (3, "trash"), (3, "trash"), (None, long_text)],
        )
    )
    result_df = score_toxicity(docs_df, LEXICON)
    expected = [(1, []), (2, []), (3, ["trash"]), (3, ["trash"]), (None, ["idiot"])]
    assert_same_rows(result_df.select("doc_id", "terms"), expected)
    assert "Exchange" not in get_executed_plan(result_df)
    assert score_toxicity(documents(spark, []), LEXICON).count() == 0

    labels_df = with_conflicting_columns(
        create_df(
            spark, LABELS_SCHEMA, [(1, 0), (2, None), (None, 1), (3, 0), (3, 1), (9, 1)]
        )
    )
    for lexicon in (
        learn_lexicon(docs_df, labels_df),
        learn_lexicon(documents(spark, []), create_df(spark, LABELS_SCHEMA, [])),
    ):
        assert all(
            0 < score < 0.5
            for score in collect_toxicity_column(spark, [None, "", "trash"], lexicon)
        )
