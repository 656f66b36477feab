"""Machine learning queries. Predictive models hold out 20% of the rows to report evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from etalage import schemas
from etalage.functions.vehicles import GEARBOXES
from etalage.models import themes
from etalage.models.categories import predict_categories
from etalage.models.gearboxes import predict_gearboxes
from etalage.models.holdout import (
    accuracy,
    report_metrics,
    subset,
    with_train_test_split,
)
from etalage.models.names import match_names, with_canonical_names
from etalage.models.prices import PriceModel, price_error
from etalage.models.satisfaction import fit_rating_regression
from etalage.models.segments import describe_segments, segment_ads
from etalage.operators.vehicle_panels import top_makes
from etalage.sources.store import publish
from etalage.sources.tables import read_table
from etalage.workspace import materialize, working_folder


def vehicle_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an asking price model, and estimate a price for each stored ad."""
    output_dir = working_folder(spark, "price-model")
    ads = with_train_test_split(
        read_table(spark, data_dir, schemas.VEHICLES), col("prix") > 0
    )
    model = PriceModel.train(subset(ads, "train"))
    if model is None:
        return ads.select(
            "id", "subset", "prix", lit(None).cast("double").alias("estimated_price")
        )
    model.save(spark, f"{output_dir}/model")
    scored = materialize(
        model.estimate(ads).select("id", "subset", "prix", "estimated_price")
    )
    report_metrics(
        price_error(scored).withColumn("train_rows_left_out", lit(model.n_left_out)),
        f"{output_dir}/quality",
    )
    return scored


def gearbox_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored ad's gearbox type, to impute missing values."""
    ads = with_train_test_split(
        read_table(spark, data_dir, schemas.VEHICLES),
        col("boite_vitesses").isin(GEARBOXES),
    )
    predictions = predict_gearboxes(ads, subset(ads, "train"))
    scored = materialize(
        predictions.select(
            "id", "subset", "boite_vitesses", "predicted_gearbox", "confidence"
        )
    )
    report_metrics(
        accuracy(scored, "boite_vitesses", "predicted_gearbox"),
        working_folder(spark, "gearbox-quality"),
    )
    return scored


def book_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each book that has a description, to impute missing values."""
    books_with_description = read_table(spark, data_dir, schemas.BOOKS).filter(
        col("description").isNotNull()
    )
    books = with_train_test_split(books_with_description, col("type_produit") != "")
    predictions = predict_categories(books, subset(books, "train"))
    scored = materialize(
        predictions.select("id", "subset", "type_produit", "predicted_category")
    )
    report_metrics(
        accuracy(scored, "type_produit", "predicted_category"),
        working_folder(spark, "category-quality"),
    )
    return scored


def vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored ads into six market segments, and write each segment's size and centroid."""
    segmented = segment_ads(read_table(spark, data_dir, schemas.VEHICLES))
    publish(describe_segments(segmented), working_folder(spark, "segments"))
    return segmented


def make_model_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant in the stored ads to its canonical make and model."""
    return match_names(read_table(spark, data_dir, schemas.VEHICLES))


def canonical_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten makes by ad count, after mapping spelling and case variants to canonical names."""
    ads = read_table(spark, data_dir, schemas.VEHICLES)
    return top_makes(with_canonical_names(ads, match_names(ads)))


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression to estimate each Likert question's contribution to the overall rating."""
    return fit_rating_regression(read_table(spark, data_dir, "form_responses"))


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring themes in the free-text answers, and tag each answer with its matching themes."""
    answers = materialize(
        themes.free_text_answers(read_table(spark, data_dir, "form_responses"))
    )
    return themes.tag_answers(answers, themes.discover_themes(answers))
