"""Regression model for asking prices."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    lower,
    percentile_approx,
)

from etalage.models.ad_features import (
    DEFAULT_TOLERANCE,
    UNLIMITED_ITERATIONS,
    ad_feature_tokens,
    choose_num_features,
    vectorise,
)
from etalage.models.holdout import subset
from etalage.sources.versions import VersionedFolder
from etalage.workspace import materialize

# A price that differs from its prediction by more than a factor of e^1.2 = 3.3 is treated as a typo.
_MAX_LOG_ERROR = 1.2
# Log-price bucket width: prices within about 25% of each other may be aggregated.
_POOL_WIDTH = 0.25
# L2 regularisation strength: each coefficient is shrunk towards zero by a prior worth this many ads.
_PRIOR_ADS = 1.0
# e^44 exceeds any 64-bit price.
_MAX_LOG_PRICE = 44.0


def _with_feature_tokens(ads: DataFrame) -> DataFrame:
    return ads.withColumn(
        "traits",
        ad_feature_tokens(gearbox=col("boite_vitesses"), region=lower("region")),
    )


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression of log price on an ad's features.

    ``n_left_out`` is the number of training ads excluded as price outliers; it is None for a loaded model.
    """

    regression: LinearRegressionModel
    n_left_out: int | None = None

    @classmethod
    def train(
        cls, ads: DataFrame, tolerance: float = DEFAULT_TOLERANCE
    ) -> "PriceModel | None":
        """Train on the ads with a positive price, or return None if there are none.

        Ads with the same features and similar prices are aggregated into one weighted row. An initial fit detects
        outliers, such as prices with an extra or missing zero, and a second fit excludes them. Each fit stops when
        its loss improves by less than ``tolerance``.
        """
        log_price = ln("prix")
        weighted_df = materialize(
            _with_feature_tokens(ads.filter(col("prix") > 0))
            .groupBy("traits", floor(log_price / _POOL_WIDTH))
            .agg(avg(log_price).alias("label"), count("*").alias("n_ads"))
        )
        n_ads = weighted_df.agg(F.sum("n_ads")).first()[0]
        if not n_ads:
            return None
        train_df = vectorise(weighted_df, choose_num_features(weighted_df)).select(
            "features", "label", "n_ads"
        )
        estimator = LinearRegression(
            weightCol="n_ads", regParam=_PRIOR_ADS / n_ads, standardization=False
        )
        initial_model = (
            estimator.setSolver("l-bfgs")
            .setTol(tolerance)
            .setMaxIter(UNLIMITED_ITERATIONS)
            .fit(train_df)
        )
        error = F.abs(col("label") - col("prediction"))
        inliers = (
            initial_model.transform(train_df)
            .filter(error < _MAX_LOG_ERROR)
            .drop("prediction")
        )
        n_inliers = inliers.agg(F.sum("n_ads")).first()[0]
        return (
            cls(estimator.fit(inliers), n_ads - n_inliers)
            if n_inliers
            else cls(initial_model, 0)
        )

    def estimate(self, ads: DataFrame) -> DataFrame:
        """Add ``estimated_price``, which is always positive and finite, even when features are missing."""
        log_price = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_PRICE))
        predictions = self.regression.transform(
            vectorise(_with_feature_tokens(ads), self.regression.numFeatures)
        )
        return predictions.select(*ads.columns, exp(log_price).alias("estimated_price"))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a new version at ``location``."""
        with VersionedFolder(spark, location).replacing() as folder:
            self.regression.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "PriceModel":
        """Load the latest model saved at ``location``."""
        folder = VersionedFolder(spark, location).current_folder()
        if folder is None:
            raise FileNotFoundError(f"no price model at {location}")
        return cls(LinearRegressionModel.load(folder))


def price_error(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test set's size and median absolute log error, |ln(estimate / price)|."""
    error = F.abs(ln(col("estimated_price") / col("prix")))
    return subset(predictions, "test").agg(
        count("*").alias("test_rows"),
        percentile_approx(error, 0.5).alias("median_log_error"),
    )
