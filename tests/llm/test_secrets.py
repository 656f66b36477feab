"""Secret scans. Every password, key and token here is made up for the tests and opens nothing."""

import random
import re
import string

import pytest

from etalage.llm.arrays import max_subarray_sum
from etalage.llm.secrets import (
    find_secrets,
    build_training_samples,
    redact_secrets,
    train_secret_model,
)
from tests.helpers import (
    apply_column_function,
    assert_same_rows,
    create_df,
    collect_rows,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_native_plan,
    documents,
    generate_words,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_TOKEN = "q7Zx9KpW2vXj8RtY4mHc6LbN"


def find_pattern_spans(text):
    """Return (kind, start, end) for each regex match of the three secret patterns, ordered by start offset."""
    matches = [
        *[
            (match, "assign")
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        *[
            (match, "access")
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        *[
            (match, "hex")
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    ]
    return [
        (kind, *match.span())
        for match, kind in sorted(matches, key=lambda pair: pair[0].start())
    ]


def collect_secret_spans(spark, texts, model):
    rows = sorted(
        collect_rows(find_secrets(documents(spark, texts), model), "doc_id", "secrets")
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        build_training_samples(
            documents(spark, [generate_text(seed, 600) for seed in range(50)])
        )
    )


def test_pattern_spans_match_python_reference(spark, model):
    rng = random.Random(1)
    fragments = [
        "Token",
        "PASSWORD=",
        "api_key: '",
        'secret" = "',
        "passwd=abc",
        "=",
        " ",
        "\n",
        "é😀",
        "AKIA",
        "ſecret=",
    ]
    fragments += ["0123456789ab", "cdef01234567", "ABCDEFGH12345678", "x", "apikey:"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    detected_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts, model)
    ]
    assert detected_spans == [find_pattern_spans(text) for text in texts]
    assert {span[0] for spans in detected_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 44)))
        for _ in range(300)
    ]
    word_lists = [generate_words(1000 + seed, 4) for seed in range(100)]
    identifiers = [
        formatter(words)
        for words in word_lists
        for formatter in (
            "_".join,
            "".join,
            lambda parts: "".join(map(str.title, parts)),
        )
    ]
    detected_spans = collect_secret_spans(
        spark, [f"é {token}, end" for token in keys + identifiers], model
    )
    assert sum(
        spans == [("random", 2, 2 + len(key))]
        for spans, key in zip(detected_spans, keys)
    ) >= 0.97 * len(keys)
    assert not any(detected_spans[len(keys) :])


def test_long_paths_are_flagged_only_when_they_contain_a_key(spark, model):
    paths = ["/".join(generate_words(2000 + seed, 12)) for seed in range(100)]
    paths_with_key = [f"{path}/{RANDOM_TOKEN}/{path}" for path in paths]
    assert collect_secret_spans(spark, paths_with_key + paths, model) == [
        [("random", 0, len(path))] for path in paths_with_key
    ] + [[]] * len(paths)


def test_max_subarray_sum_matches_brute_force(spark):
    rng = random.Random(3)
    arrays = [
        [float(rng.randint(-9, 6)) for _ in range(rng.randint(0, 15))]
        for _ in range(200)
    ]
    expected = [
        max(
            (
                sum(array[start:end])
                for end in range(len(array) + 1)
                for start in range(end - 3)
            ),
            default=None,
        )
        for array in arrays
    ]
    assert (
        apply_column_function(
            spark, lambda numbers: max_subarray_sum(numbers, 4), arrays, "array<double>"
        )
        == expected
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, model):
    texts = [
        f'😀 token = "{"a1" * 20}" and {RANDOM_TOKEN}.',
        f"AKIA{'Z9' * 8}",
        "nothing here",
        "",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts), model)
    expected = ['😀 [REDACTED]" and [REDACTED].', "[REDACTED]", *texts[2:]]
    assert_same_rows(redacted_df, list(enumerate(expected)))
    assert not any(collect_secret_spans(spark, expected, model))


def test_scans_avoid_python_udfs_and_shuffles(spark, small_dir, model):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert_native_plan(build_training_samples(docs_df))
    for result_df in (find_secrets(docs_df, model), redact_secrets(docs_df, model)):
        assert_native_plan(result_df)
        assert "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows(spark, model):
    secret_dense_text = "é password=made-up-value " * 5000 + "ba" * 200_000
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            DOCS_SCHEMA,
            [(None, "token:abcdef"), (1, None), (1, None), (2, secret_dense_text)],
        )
    )
    rows = collect_rows(find_secrets(docs_df, model), "text", "secrets")
    assert len(rows) == 4
    assert all(
        [tuple(span.values()) for span in spans] == find_pattern_spans(text or "")
        for text, spans in rows
    )
    assert redact_secrets(docs_df, model).columns == docs_df.columns
    assert find_secrets(documents(spark, []), model).count() == 0


def test_falls_back_to_patterns_without_usable_training_samples(spark):
    single_class_df = create_df(
        spark,
        "token string, is_random boolean",
        [(RANDOM_TOKEN, True), (None, False), ("ab", None)],
    )
    for samples_df in (build_training_samples(documents(spark, [])), single_class_df):
        assert collect_secret_spans(
            spark, [f"{RANDOM_TOKEN} token=abcdef"], train_secret_model(samples_df)
        ) == [[("assign", 25, 37)]]
