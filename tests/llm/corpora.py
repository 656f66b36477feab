"""Synthetic words and documents for testing the corpus operators."""

import random

from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = "row score terms secrets licenses window root band rank size copy n_copies messages seed _hash a.b".split()


def generate_words(seed, count):
    """Generate pronounceable pseudo-words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def documents(spark, texts):
    """Create a DataFrame of documents from ``texts``, with sequential IDs starting at 0."""
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df):
    existing_columns = set(df.columns)
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in existing_columns
        ]
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    plan = get_executed_plan(df)
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    ), plan
