"""Map sellers' spellings of makes and models to canonical names.

No reference list is needed: a rare name is treated as a variant of a similar, much more frequent name. To avoid
pairwise comparison, each name emits a few signatures (blocking keys) and joins only to the most frequent name for each.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    inline,
    left,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from etalage.functions.text import collapse_whitespace, words
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.workspace import materialize

# A variant is only merged into a name that has at least this many times as many ads.
DOMINANCE_RATIO = 10

# Names with fewer letters are too similar for reliable typo detection.
_MIN_LETTERS = 3

# Sellers list extras after a comma or semicolon, or in brackets. A decimal comma is part of the name.
_NAME_SUFFIX_PATTERN = r"(?s)(?<=\S)\s*+(?:,(?!\d)|[(;]).*"

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def match_names(ads: DataFrame) -> DataFrame:
    """Return one row per raw (``marque``, ``modele``), with ``n_ads``, ``canonical_make`` and ``canonical_model``.

    ``make_match`` and ``model_match`` give the match type: 'exact', 'restyled' (case, accents or punctuation),
    'wordy' (trailing words), 'misspelt', or 'missing' for a null or blank name, whose canonical name is null.
    Models are matched within their canonical make.
    """
    raw_names = materialize(
        ads.groupBy("marque", "modele").agg(F.count("*").alias("n_ads"))
    )
    with_makes = materialize(
        _with_canonical(raw_names, "marque", [], "canonical_make", "make_match")
    )
    with_models = _with_canonical(
        with_makes, "modele", ["canonical_make"], "canonical_model", "model_match"
    )
    return with_models.select(
        *raw_names.columns,
        "canonical_make",
        "canonical_model",
        "make_match",
        "model_match",
    )


def with_canonical_names(ads: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace ``marque`` and ``modele`` using the output of ``match_names``. Unmatched names are left unchanged."""
    lookup_df = broadcast_if_small(
        matches.select(
            "marque", "modele", "canonical_make", "canonical_model", "make_match"
        )
    )
    is_matched = col("make_match").isNotNull()
    replacements = {
        "marque": when(is_matched, col("canonical_make")).otherwise(col("marque")),
        "modele": when(is_matched, col("canonical_model")).otherwise(col("modele")),
    }
    return (
        join_on(ads, lookup_df, ["marque", "modele"], "left")
        .withColumns(replacements)
        .select(*ads.columns)
    )


def _with_canonical(
    df: DataFrame,
    name_col: str,
    group_cols: Sequence[str],
    canonical_col: str,
    match_col: str,
) -> DataFrame:
    """Add the canonical name for ``name_col`` as ``canonical_col`` and the match type as ``match_col``."""
    keys = [*group_cols, "_key"]
    keyed_df = df.withColumn(
        "_name", collapse_whitespace(regexp_replace(name_col, _NAME_SUFFIX_PATTERN, ""))
    )
    keyed_df = keyed_df.withColumn("_key", _normalize_name(col("_name")))
    spellings = (
        keyed_df.filter(col("_key") != "")
        .groupBy(*keys, "_name")
        .agg(F.sum("n_ads").alias("n_ads"))
    )
    top_spelling = F.min(struct(-col("n_ads"), "_name"))["_name"]
    names = materialize(
        spellings.groupBy(*keys).agg(
            F.sum("n_ads").alias("_ads"), top_spelling.alias("_usual")
        )
    )

    # Exclude variants from the match targets so that a canonical name always maps to itself.
    canonical_names = materialize(
        join_on(names, _match_variants(names, names, group_cols), keys, "left_anti")
    )
    matches = join_on(
        names, _match_variants(names, canonical_names, group_cols), keys, "left"
    )
    match_type = (
        when(col("_usual").isNull(), "missing")
        .when(col("_into").isNotNull(), col("_into.how"))
        .when(col(name_col) == col("_usual"), "exact")
        .when(col("_name") != collapse_whitespace(col(name_col)), "wordy")
        .otherwise("restyled")
    )
    return join_on(keyed_df, matches, keys, "left").select(
        *df.columns,
        coalesce("_into.name", "_usual").alias(canonical_col),
        match_type.alias(match_col),
    )


def _normalize_name(name: Column) -> Column:
    """Lowercase ``name`` and strip accents and punctuation."""
    normalized = translate(
        array_join(words(name), " "),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    return regexp_replace(normalized, r"\p{M}", "")


def _match_variants(
    names: DataFrame, candidates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the keys of the ``names`` that are variants of a candidate, with the best match as ``_into``.

    Only signatures that could match a candidate are generated, which keeps very long titles cheap.
    """
    key = col("_key")
    candidates = candidates.filter(col("_ads") >= DOMINANCE_RATIO)
    key_sizes = candidates.agg(
        collect_set(F.length(key)), collect_set(size(split(key, " ")))
    ).first()
    lengths, word_counts = (
        lit(sorted(values)).cast("array<int>") for values in key_sizes
    )
    has_similar_length = exists(
        lengths, lambda length: F.abs(length - F.length(key)) <= 1
    )
    signatures = {
        "restyled": array(replace(key, lit(" "))),
        "misspelt": _deletion_variants(key, has_similar_length),
    }
    prefixes = transform(
        word_counts,
        lambda count: call_function("substring_index", key, lit(" "), count),
    )
    top_candidates = (
        candidates.select("*", _explode_signatures(**signatures, wordy=array(key)))
        .groupBy(*group_cols, "how", "signature")
        .agg(
            F.max(
                struct(col("_ads").alias("ads"), col("_usual").alias("name"), "how")
            ).alias("holder")
        )
    )
    return (
        join_on(
            names.select("*", _explode_signatures(**signatures, wordy=prefixes)),
            top_candidates,
            [*group_cols, "how", "signature"],
        )
        .filter(col("holder.ads") >= DOMINANCE_RATIO * col("_ads"))
        .groupBy(*group_cols, "_key")
        .agg(F.max("holder").alias("_into"))
    )


def _explode_signatures(**signatures: Column) -> Column:
    """Explode arrays keyed by match type into one (``how``, ``signature``) row per distinct value in each."""

    def tag_signatures(match_type: str) -> Column:
        label = lit(match_type).alias("how")
        return transform(
            array_distinct(signatures[match_type]),
            lambda text: struct(label, text.alias("signature")),
        )

    return inline(concat(*map(tag_signatures, signatures)))


def _deletion_variants(key: Column, has_similar_length: Column) -> Column:
    """Return ``key`` and its single-letter deletions. Names that differ by one typo share one of these variants.

    Digits are never deleted, because 307 and 308 are different cars.
    """

    def delete_letter_at(position: Column) -> Column:
        shortened = concat(left(key, position - 1), substr(key, position + 1))
        return when(substr(key, position, lit(1)).rlike(r"\p{L}"), shortened).otherwise(
            key
        )

    can_fuzzy_match = has_similar_length & (
        regexp_count(key, lit(r"\p{L}")) >= _MIN_LETTERS
    )
    return when(
        can_fuzzy_match,
        transform(sequence(lit(1), F.length(key) + 1), delete_letter_at),
    ).otherwise(array(key))
