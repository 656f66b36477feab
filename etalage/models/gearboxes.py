"""Predict the gearbox type for ads where it is missing."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, lit, when

from etalage.functions.vehicles import GEARBOXES
from etalage.models.ad_features import (
    DEFAULT_TOLERANCE,
    UNLIMITED_ITERATIONS,
    ad_feature_tokens,
    choose_num_features,
    vectorise,
)
from etalage.workspace import materialize

# L2 regularisation strength: each coefficient is shrunk towards zero by a prior worth about this many ads.
_PRIOR_ADS = 2.0


def predict_gearboxes(
    ads: DataFrame, train_df: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Add ``predicted_gearbox`` and its probability, ``confidence``, from a logistic regression fit on ``train_df``.

    Rows with the same features and gearbox are aggregated into one weighted row before training, which stops when
    the loss improves by less than ``tolerance``. Both columns are null if no training row has a known gearbox.
    """
    gearbox = col("boite_vitesses")
    weighted_df = materialize(
        train_df.filter(gearbox.isin(GEARBOXES))
        .groupBy(ad_feature_tokens().alias("traits"), gearbox)
        .count()
    )
    class_counts = dict(weighted_df.groupBy(gearbox).sum("count").collect())
    classes = sorted(class_counts)
    if len(classes) < 2:
        only_class = lit(classes[0] if classes else None).cast("string")
        return ads.withColumns(
            {
                "predicted_gearbox": only_class,
                "confidence": when(only_class.isNotNull(), 1.0),
            }
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_ADS / sum(class_counts.values()),
        standardization=False,
    )
    estimator.setTol(tolerance).setMaxIter(UNLIMITED_ITERATIONS)
    num_features = choose_num_features(weighted_df)
    model = estimator.fit(
        vectorise(weighted_df, num_features).withColumn(
            "label", array_position(lit(classes), gearbox) - 1
        )
    )
    # Disable the unused output columns, as each one would deserialise every row's feature vector again.
    model.setRawPredictionCol("").setPredictionCol("")
    predictions = model.transform(
        vectorise(ads.withColumn("traits", ad_feature_tokens()), num_features)
    )
    max_probability = array_max("chances")
    return predictions.withColumn("chances", vector_to_array("probability")).select(
        *ads.columns,
        element_at(
            lit(classes), array_position("chances", max_probability).cast("int")
        ).alias("predicted_gearbox"),
        max_probability.alias("confidence"),
    )
