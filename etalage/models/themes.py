"""Discover recurring themes in the questionnaire's free-text answers.

A theme is a set of words that co-occur far more often than their frequencies predict. Stop words co-occur evenly
with all words and so join no theme; neither a stop word list nor the number of themes is needed. All counts stay
in DataFrames, so there is no limit on the vocabulary size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from etalage.functions.text import words
from etalage.operators.graphs import connected_components
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.operators.ordering import number_rows
from etalage.workspace import materialize

OPEN_QUESTIONS = [
    "detail_problemes",
    "points_forts",
    "ameliorations",
    "manques",
    "commentaires",
]

# Co-occurrence window: pairing each word with only this many following words keeps cost linear in answer length.
_NEIGHBOURS = 24
_MIN_WORDS_PER_THEME = 3
_WORDS_PER_LABEL = 5
# Minimum share of a word's co-occurrences that a theme must account for, beyond what is expected by chance.
_MIN_EXCESS_SHARE = 0.03


def free_text_answers(responses: DataFrame) -> DataFrame:
    """Return one row per response and open question whose answer has letters or digits, with its distinct ``words``."""
    answers = responses.unpivot("response_id", OPEN_QUESTIONS, "field_name", "answer")
    text_answers = answers.filter(col("answer").rlike(r"[\p{L}\p{N}]")).distinct()
    return text_answers.select(
        "response_id", "field_name", array_distinct(words(col("answer"))).alias("words")
    )


def discover_themes(answers: DataFrame) -> DataFrame:
    """Cluster ``free_text_answers`` words, returning each clustered ``word`` with ``theme_no`` and ``theme_label``.

    Each word is linked to the more frequent word it is most associated with, and the connected components seed the
    themes. Words too rare for a significant link to any single word are then assigned by their association with a
    whole theme, repeating until convergence. Themes are numbered by descending frequency and labelled by top words.
    """
    pairs = _word_cooccurrences(answers)
    word_totals = broadcast_if_small(
        pairs.groupBy("word").agg(F.sum("together").alias("company"))
    )
    total = word_totals.agg(F.sum("company")).first()[0] or 1
    pairs = join_on(pairs, word_totals, ["word"])

    pair_stats = join_on(
        pairs, word_totals.toDF("partner", "partner_company"), ["partner"]
    )
    candidate_edges = pair_stats.filter(
        struct("company", "word") < struct("partner_company", "partner")
    )
    components = connected_components(
        _best_partners(candidate_edges, total, _MIN_EXCESS_SHARE / _WORDS_PER_LABEL)
    )
    clusters = components.union(components.select("root", "root").distinct()).toDF(
        "word", "core"
    )
    large_clusters = (
        clusters.groupBy("core").count().filter(col("count") >= _MIN_WORDS_PER_THEME)
    )
    members = materialize(
        join_on(clusters, large_clusters, ["core"], "left_semi").join(
            word_totals, "word"
        )
    )
    while not (
        new_members := materialize(
            _match_unassigned_words(pairs, members, total).join(word_totals, "word")
        )
    ).isEmpty():
        members = members.unionByName(new_members)
    return _label_themes(members)


def tag_answers(answers: DataFrame, themes: DataFrame) -> DataFrame:
    """Return one row per answer and matching theme. An answer with no match gets one row with a null theme.

    ``matched_words`` lists the theme's words found in the answer.
    """
    answer_keys = ["response_id", "field_name"]
    tags = (
        answers.select(*answer_keys, explode("words").alias("word"))
        .join(broadcast_if_small(themes), "word")
        .groupBy(*answer_keys, "theme_no", "theme_label")
        .agg(array_join(sort_array(collect_list("word")), " ").alias("matched_words"))
    )
    return answers.select(*answer_keys).join(tags, answer_keys, "left")


def _word_cooccurrences(answers: DataFrame) -> DataFrame:
    """Count (``word``, ``partner``) co-occurrences as ``together``, weighting an answer of n words by 1/n."""

    def with_next_words(word: Column, index: Column) -> Column:
        return struct(
            word.alias("word"), F.slice("words", index + 2, _NEIGHBOURS).alias("next")
        )

    # Use decimals so counts don't depend on summation order.
    weight = (1 / size("words")).cast("decimal(8, 7)").alias("share")
    pairs = answers.select(
        weight, transform("words", with_next_words).alias("met")
    ).select("share", inline("met"))
    pairs = pairs.select("share", "word", explode("next").alias("partner"))
    pair_counts = pairs.groupBy(
        least("word", "partner"), greatest("word", "partner")
    ).agg(F.sum("share"))
    unique_pairs = materialize(pair_counts.toDF("word", "partner", "together"))
    return unique_pairs.union(unique_pairs.select("partner", "word", "together"))


def _match_unassigned_words(
    pairs: DataFrame, members: DataFrame, total: float
) -> DataFrame:
    """Match each unassigned ``word`` to its most associated theme, if any, identified by ``core``."""
    theme_totals = members.groupBy(col("core").alias("partner")).agg(
        F.sum("company").alias("partner_company")
    )
    word_theme_counts = (
        pairs.join(members, "word", "left_anti")
        .join(members.select(col("word").alias("partner"), "core"), "partner")
        .groupBy("word", "company", col("core").alias("partner"))
        .agg(F.sum("together").alias("together"))
    )
    return _best_partners(
        join_on(word_theme_counts, theme_totals, ["partner"]), total, _MIN_EXCESS_SHARE
    ).toDF("word", "core")


def _best_partners(pairs: DataFrame, total: float, min_share: float) -> DataFrame:
    """For each ``word``, return the ``partner`` with the largest significant excess over expected co-occurrences.

    The excess must reach the expected count, a noise threshold, and ``min_share`` of the word's total co-occurrences.
    """
    word_total = col("company").cast("double")
    expected = word_total * col("partner_company") / float(total)
    excess = col("together") - expected
    significant_pairs = pairs.filter(
        excess >= greatest(expected, 2 * sqrt(expected) + 0.5, min_share * word_total)
    )
    return significant_pairs.groupBy("word").agg(
        F.max(struct(excess, "partner"))["partner"].alias("partner")
    )


def _label_themes(members: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("core").orderBy(desc("company"), "word")
    )
    top_words = members.withColumn("place", rank).filter(
        col("place") <= _WORDS_PER_LABEL
    )
    label = array_join(sort_array(collect_list(struct("place", "word")))["word"], ", ")
    sort_keys = members.groupBy("core").agg((-F.sum("company")).alias("smallness"))
    themes = (
        top_words.groupBy("core")
        .agg(label.alias("theme_label"))
        .join(sort_keys, "core")
    )
    numbered_themes = number_rows(themes, ["smallness", "core"], "theme_no").rows
    return join_on(members, numbered_themes, ["core"]).select(
        "word", "theme_no", "theme_label"
    )
