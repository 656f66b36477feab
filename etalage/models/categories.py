"""Predict a book's category from its title and description.

The model is a table of weights by word and category, and books are scored by joining against it, so there is no
limit on the vocabulary size or the number of categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    lit,
    log,
    md5,
    mode,
    struct,
)

from etalage.functions.text import words
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.workspace import materialize

# A word gets half its full weight when it appears in this many of the category's books.
_SHRINKAGE_PSEUDOCOUNT = 3
# Minimum ratio of in-category to overall frequency for a word to be predictive of a category.
_MIN_LIFT = 1.5


def predict_categories(books: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_category``, trained on the labelled rows of ``train_df``; null if there are none.

    Each book gets the category with the highest total word weight, or the most frequent one if no word is predictive.
    """
    train_df = train_df.filter(col("type_produit") != "").select(
        col("type_produit").alias("category"), _distinct_words()
    )
    fallback_category = train_df.agg(mode("category", deterministic=True)).first()[0]
    weights = broadcast_if_small(category_weights(train_df))

    # Deduplicate so each text is scored once, and partition by text so its words and scores stay in one task.
    text_key = md5(_text()).alias("_text")
    texts = (
        books.select(text_key, _text().alias("text")).distinct().repartition("_text")
    )
    top_categories = (
        texts.select("_text", explode(array_distinct(words(col("text")))).alias("word"))
        .join(weights, "word")
        .groupBy("_text", "category")
        .agg(F.sum("weight").alias("score"))
        .groupBy("_text")
        .agg(F.max(struct("score", "category"))["category"].alias("_best"))
    )
    prediction = coalesce("_best", lit(fallback_category)).alias("predicted_category")
    return join_on(
        books.select("*", text_key), top_categories, ["_text"], "left"
    ).select(*books.columns, prediction)


def category_weights(train_df: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each predictive (``word``, ``category``) pair from labelled ``words`` arrays.

    The weight is the log of the word's lift, as in naive Bayes, shrunk towards zero for low counts. Words that are
    equally frequent in all categories are dropped, which limits join fan-out during scoring.
    """
    word_counts = train_df.select("category", explode("words").alias("word"))
    word_counts = materialize(word_counts.groupBy("category", "word").count())
    n_words, n_categories = (
        count or 1
        for count in word_counts.agg(F.sum("count"), count_distinct("category")).first()
    )
    for key in ("category", "word"):
        totals = word_counts.groupBy(key).agg(F.sum("count").alias(f"{key}_total"))
        word_counts = join_on(word_counts, broadcast_if_small(totals), [key])
    base_rate = col("word_total") / n_words
    # Smooth each category with an average category's word count, distributed as in the whole corpus.
    prior_count = n_words / n_categories
    lift = (col("count") / base_rate + prior_count) / (
        col("category_total") + prior_count
    )
    # A category that dominates the corpus can't reach a high lift, so its threshold is lower.
    lift_threshold = 1 + (_MIN_LIFT - 1) * (1 - col("category_total") / n_words)
    # Use decimals so scores don't depend on summation order.
    weight = (log(lift) * col("count") / (col("count") + _SHRINKAGE_PSEUDOCOUNT)).cast(
        "decimal(8, 6)"
    )
    return word_counts.filter(lift >= lift_threshold).select(
        "word", "category", weight.alias("weight")
    )


def _text() -> Column:
    return concat_ws(" ", "titre", "description")


def _distinct_words() -> Column:
    return array_distinct(words(_text())).alias("words")
