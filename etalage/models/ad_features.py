"""Feature hashing for ads, with the vector size derived from the training data.

Numeric values are bucketed so that a placeholder year or a mistyped mileage can't distort the fit for other ads.
Hashing needs no vocabulary of makes and models; an unseen or null value simply has no weight.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    lower,
    substring_index,
)

# Training runs until the relative loss improvement falls below this tolerance, with no iteration limit.
DEFAULT_TOLERANCE = 1e-4
UNLIMITED_ITERATIONS = 2**31 - 1

_HASH_BUCKETS_PER_FEATURE = 16
_YEARS_PER_BAND = 4
_KILOMETRES_PER_BAND = 50_000


def ad_feature_tokens(**extra_features: Column) -> Column:
    """Build an array of 'name=value' tokens for make, model, year, mileage, fuel and any ``extra_features``."""
    make = lower("marque")
    features = {
        "make": make,
        # Sellers list extras after a comma.
        "model": concat_ws("/", make, lower(substring_index("modele", ",", 1))),
        "year": col("annee"),
        "years": floor(col("annee") / _YEARS_PER_BAND),
        "mileage": floor(col("kilometrage") / _KILOMETRES_PER_BAND),
        "fuel": lower("carburant"),
        **extra_features,
    }
    tokens = [
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    ]
    return array_compact(array(*tokens))


def choose_num_features(train_df: DataFrame) -> int:
    """Return a power-of-two vector size that avoids hash collisions for most distinct tokens in ``traits``."""
    n_tokens = (
        train_df.select(explode("traits").alias("trait"))
        .agg(approx_count_distinct("trait"))
        .first()[0]
    )
    return 1 << (n_tokens * _HASH_BUCKETS_PER_FEATURE).bit_length()


def vectorise(df: DataFrame, num_features: int) -> DataFrame:
    """Hash the tokens in ``traits`` into a ``features`` vector column."""
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    ).transform(df)
