"""Tests for model quality on held-out data and for label leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_list, sort_array, when

from etalage import schemas
from etalage.functions.answers import AGREEMENT_SCALE
from etalage.models import themes
from etalage.models.categories import predict_categories
from etalage.models.gearboxes import predict_gearboxes
from etalage.models.names import match_names, with_canonical_names
from etalage.models.prices import PriceModel
from etalage.models.satisfaction import fit_rating_regression
from etalage.models.segments import segment_ads
from etalage.queries import models
from etalage.sources.tables import read_table
from etalage.sources.versions import VersionedFolder
from tests.helpers import assert_same_rows, create_df, load, collect_rows

QUESTIONS = [*schemas.INTERFACE_QUESTIONS, *schemas.FUNCTION_QUESTIONS]


def split_train_test(scored):
    scored = scored.toPandas()
    assert scored.id.is_unique and set(scored.subset) == {"train", "test", "unlabelled"}
    return scored[scored.subset == "train"], scored[scored.subset == "test"]


def accuracy_gain_over_baseline(scored, label_col, prediction_col):
    train, test = split_train_test(scored)
    assert {value for (value,) in collect_rows(scored, prediction_col)} <= set(
        train[label_col]
    )
    return (test[label_col] == test[prediction_col]).mean() - (
        test[label_col] == train[label_col].mode()[0]
    ).mean()


@pytest.fixture
def quality(spark, tmp_path, monkeypatch):
    """Return a function that reads the quality report written by the query under test."""
    monkeypatch.setattr(models, "working_folder", lambda *_: str(tmp_path))
    return lambda name="": spark.read.parquet(
        VersionedFolder(spark, str(tmp_path / name)).current_folder()
    ).first()


def assert_accuracy_reported(report, scored, label_col, prediction_col):
    _, test = split_train_test(scored)
    assert tuple(report) == pytest.approx(
        (len(test), (test[label_col] == test[prediction_col]).mean())
    )


def test_price_model_halves_the_baseline_error(spark, data_dir, quality):
    scored = models.vehicle_price_model(spark, data_dir)
    train, test = split_train_test(scored)
    estimates = np.array(collect_rows(scored, "estimated_price"))
    assert (
        len(estimates) == len(load(data_dir, "vehicules"))
        and (np.isfinite(estimates) & (estimates > 0)).all()
    )
    errors = [
        np.abs(np.log(pred / test.prix)).median()
        for pred in (test.estimated_price, train.prix.median())
    ]
    assert errors[0] <= errors[1] / 2
    report = quality("quality")
    assert (report.test_rows, report.median_log_error) == (
        len(test),
        pytest.approx(errors[0], rel=0.02),
    )
    assert 0 < report.train_rows_left_out < len(train) / 20


def test_gearbox_model_beats_the_majority_class_baseline(spark, data_dir, quality):
    scored = models.gearbox_imputation(spark, data_dir)
    assert (
        accuracy_gain_over_baseline(scored, "boite_vitesses", "predicted_gearbox")
        >= 0.05
    )
    assert all(
        0 < confidence <= 1 for (confidence,) in collect_rows(scored, "confidence")
    )
    assert_accuracy_reported(quality(), scored, "boite_vitesses", "predicted_gearbox")


def test_category_model_beats_the_majority_class_baseline(spark, data_dir, quality):
    scored = models.book_category_model(spark, data_dir)
    assert (
        accuracy_gain_over_baseline(scored, "type_produit", "predicted_category") >= 0.5
    )
    assert_accuracy_reported(quality(), scored, "type_produit", "predicted_category")


@pytest.mark.parametrize(
    ("query", "table", "label", "false_label"),
    [
        (models.vehicle_price_model, "vehicules", "prix", 1),
        (models.gearbox_imputation, "vehicules", "boite_vitesses", "Semi-automatique"),
        (models.book_category_model, "livres", "type_produit", "Nonsense"),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, data_root, tmp_path, query, table, label, false_label
):
    df = read_table(spark, str(data_root / "sf0.001"), table)
    mislabelled = df.withColumn(
        label, when(col("id") % 5 == 0, false_label).otherwise(col(label))
    )
    mislabelled.write.parquet(f"{tmp_path}/{table}.parquet")
    results = [
        query(spark, str(path)).drop("subset", label)
        for path in (tmp_path, data_root / "sf0.001")
    ]
    assert_same_rows(*results)


def test_saved_price_model_scores_unseen_ads(spark, data_root, tmp_path):
    model = PriceModel.train(read_table(spark, str(data_root / "sf0.001"), "vehicules"))
    model.save(spark, str(tmp_path))
    ads = create_df(
        spark,
        schemas.CLEAN_VEHICLES,
        [{}, {"marque": "Unheard", "annee": -(2**63), "kilometrage": 2**63 - 1}],
    )
    estimates = PriceModel.load(spark, str(tmp_path)).estimate(ads)
    assert_same_rows(estimates, model.estimate(ads))
    assert all(
        1e5 < estimate < 1e8
        for (estimate,) in collect_rows(estimates, "estimated_price")
    )


def test_models_handle_minimal_training_data(spark):
    ads = create_df(
        spark,
        schemas.CLEAN_VEHICLES,
        [{"prix": 100, "boite_vitesses": "Automatique"}, {}],
    )
    assert PriceModel.train(ads.limit(0)) is None
    assert (
        collect_rows(PriceModel.train(ads).estimate(ads), "estimated_price")
        == [pytest.approx((100,))] * 2
    )
    assert (
        collect_rows(predict_gearboxes(ads, ads), "predicted_gearbox", "confidence")
        == [("Automatique", 1.0)] * 2
    )
    labels_only = create_df(
        spark, schemas.CLEAN_BOOKS, [{"type_produit": category} for category in "aab"]
    )
    assert set(
        collect_rows(predict_categories(labels_only, labels_only), "predicted_category")
    ) <= {("a",), ("b",)}


def test_segments_are_compact_and_ordered_by_price(spark, data_dir):
    ads = models.vehicle_segments(spark, data_dir).toPandas()
    features = pd.DataFrame(
        {"year": ads.annee, "mileage": ads.kilometrage, "price": np.log(ads.prix)}
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(ads.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.price.is_monotonic_increasing
    )
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(ads)), ads.segment - 1]
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).to_numpy().sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize(
    ("prices", "n_segments"),
    [([5, 5], 1), ([1, 5, 5, 9], 3), ([*[5] * 5000, 6, 7, 8, 9, 10, 11], 6)],
)
def test_segmentation_with_few_distinct_points(spark, prices, n_segments):
    ads = create_df(
        spark,
        "id long, annee long, kilometrage long, prix long",
        [(n, 2010, 0, price) for n, price in enumerate(prices)],
    )
    segments = sorted(set(collect_rows(segment_ads(ads), "prix", "segment")))
    assert len(segments) == len(set(prices))
    assert list(dict.fromkeys(segment for _, segment in segments)) == list(
        range(1, n_segments + 1)
    )


def test_rating_regression_matches_numpy(spark, data_dir):
    responses = {
        row["response_id"]: row for row in load(data_dir, "form_responses")
    }.values()
    valid_rows = [
        row
        for row in responses
        if row["rating"] in range(11)
        and all(row[name] in AGREEMENT_SCALE for name in QUESTIONS)
    ]
    design_matrix = np.array(
        [
            [1, *[AGREEMENT_SCALE.index(row[name]) + 1 for name in QUESTIONS]]
            for row in valid_rows
        ]
    )
    ratings = np.array([row["rating"] for row in valid_rows])
    coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, ratings)
    fit_stats = len(valid_rows), float(1 - residual / ratings.var() / len(valid_rows))
    expected = [
        (term, value, *fit_stats)
        for term, value in zip(["intercept", *QUESTIONS], coefficients.tolist())
    ]
    assert_same_rows(models.satisfaction_drivers(spark, data_dir), expected)


def test_rating_regression_with_degenerate_inputs(spark):
    rng = random.Random(8)
    answers = [
        {name: rng.choice(AGREEMENT_SCALE) for name in QUESTIONS} for _ in range(40)
    ]
    responses = create_df(
        spark,
        schemas.RESPONSES,
        [row | {"response_id": n, "rating": 7} for n, row in enumerate(answers)],
    )
    assert set(
        collect_rows(fit_rating_regression(responses), "coefficient", "r_squared")
    ) == {(7.0, None), (0.0, None)}
    assert fit_rating_regression(
        responses.withColumn("fonction_5", col("interface_1"))
    ).isEmpty()
    assert fit_rating_regression(responses.limit(10)).isEmpty()


def test_theme_discovery_recovers_known_themes(spark):
    # The answers are synthetic test data.
    expected_themes = [
        ["lent", "chargement", "attente", "vitesse"],
        ["couleur", "menu", "design", "police"],
        ["csv", "export", "fichier"],
    ]
    stop_words = "le la de et un très est pas pour trop".split()
    rng = random.Random(9)
    answer_themes = [rng.choice([*expected_themes, []]) for _ in range(1500)]
    texts = [
        " ".join(
            rng.choices(stop_words, k=rng.randint(1, 9))
            + rng.sample(words, min(3, len(words)))
        )
        for words in answer_themes
    ]
    rows = [
        {"response_id": n, "points_forts": text.title(), "manques": " ?"}
        for n, text in enumerate(texts)
    ]

    answers = themes.free_text_answers(
        create_df(spark, schemas.RESPONSES, rows + rows[:50])
    )
    discovered = themes.discover_themes(answers)
    words_by_theme = dict(
        collect_rows(
            discovered.groupBy("theme_no").agg(sort_array(collect_list("word")))
        )
    )
    assert sorted(words_by_theme.values()) == sorted(map(sorted, expected_themes))
    tags = sorted(
        collect_rows(themes.tag_answers(answers, discovered), "response_id", "theme_no")
    )
    assert [words_by_theme.get(theme_no, []) for _, theme_no in tags] == list(
        map(sorted, answer_themes)
    )


def test_rarest_theme_in_a_large_vocabulary_is_tagged(spark, tmp_path):
    # Synthetic answers: 700 themes of three words each, with the last theme the least frequent.
    texts = [
        f"a{theme} b{theme} c{theme}" for theme in [*range(700)] * 5 + [*range(699)]
    ]
    rows = [
        {"response_id": response_id, "manques": text}
        for response_id, text in enumerate([*texts, "b699"])
    ]
    create_df(spark, schemas.RESPONSES, rows).write.parquet(
        f"{tmp_path}/form_responses.parquet"
    )
    tags = sorted(collect_rows(models.feedback_themes(spark, str(tmp_path))))
    assert [tag[-1] for tag in tags] == [*texts, "b699"]
    assert tags[-1] == (len(texts), "manques", 700, "a699, b699, c699", "b699")


def test_category_model_handles_high_cardinality_labels(spark):
    rows = [
        {"description": f"a tale of w{i}", "type_produit": f"c{i}"} for i in range(1200)
    ]
    books = create_df(spark, schemas.CLEAN_BOOKS, rows + rows[:1000])
    predicted = collect_rows(
        predict_categories(books, books), "type_produit", "predicted_category"
    )
    assert len(predicted) == 2200 and all(
        category == prediction for category, prediction in predicted
    )


def test_long_names_are_matched(spark):
    make = "Compagnie Générale des Automobiles de Saint-Louis"
    model = "a b c d e f g h"
    variant = (make.replace("Automobiles", "Automobles"), f"{model} bon état")
    matches = match_names(
        create_df(
            spark, "marque string, modele string", [*[(make, model)] * 10, variant]
        )
    )
    assert (*variant, 1, make, model, "misspelt", "wordy") in collect_rows(matches)


def test_canonical_top_makes_count_all_spellings(spark, tmp_path):
    makes = ["Kia"] * 21 + ["Citroën"] * 20 + ["CITROEN", "Citrroën", "", None]
    ads = create_df(
        spark, schemas.STORED_VEHICLES, [{"marque": make} for make in makes]
    )
    ads.write.parquet(f"{tmp_path}/vehicules.parquet")
    ranking = collect_rows(
        models.canonical_top_makes(spark, str(tmp_path)), "place", "marque", "n_ads"
    )
    assert sorted(ranking) == [(1, "Citroën", 22), (2, "Kia", 21)]


def test_price_model_respects_tolerance_and_counts_excluded_outliers(spark, small_dir):
    ads = read_table(spark, small_dir, "vehicules")
    outliers = ads.where("id % 50 = 0 AND prix BETWEEN 1e6 AND 1e7").withColumn(
        "prix", col("prix") * 1000
    )
    loose_model, strict_model = (
        PriceModel.train(ads.union(outliers), tolerance) for tolerance in (1e-1, 1e-6)
    )
    assert (
        loose_model.regression.summary.totalIterations
        < strict_model.regression.summary.totalIterations
        > 15
    )
    assert 0 < outliers.count() <= strict_model.n_left_out < ads.count() / 10


def test_variants_map_to_canonical_names(spark):
    common_names = (
        [("Citroën", "Berlingo")] * 300
        + [("Citroën", "307")] * 100
        + [("Mercedes-Benz", "Vito")] * 50
        + [("Citron", "X")] * 60
    )
    variants = {
        ("CITROEN", " berlingo"): ("Citroën", "Berlingo", "restyled", "restyled"),
        ("Citrroën", "Berlnigo"): ("Citroën", "Berlingo", "misspelt", "misspelt"),
        ("Citroën", "Berlingo très bon état " * 100): (
            "Citroën",
            "Berlingo",
            "exact",
            "wordy",
        ),
        ("Citroën", '307, jantes 17"'): ("Citroën", "307", "exact", "wordy"),
        ("Citroën", "308"): ("Citroën", "308", "exact", "exact"),
        ("MercedesBenz", "Berlngo"): ("Mercedes-Benz", "Berlngo", "restyled", "exact"),
        ("Mercedes Benz", None): ("Mercedes-Benz", None, "restyled", "missing"),
        ("Citron", "X"): ("Citron", "X", "exact", "exact"),
        ("", "?"): (None, None, "missing", "missing"),
    }
    ads = create_df(spark, "marque string, modele string", [*common_names, *variants])
    matches = match_names(ads)
    assert {
        row[:2]: row[3:] for row in collect_rows(matches) if row[:2] in variants
    } == variants
    canonical_ads = with_canonical_names(ads, matches)
    assert canonical_ads.count() == ads.count()
    assert_same_rows(
        with_canonical_names(canonical_ads, match_names(canonical_ads)), canonical_ads
    )


def test_stored_makes_map_to_frequent_spellings(spark, data_dir):
    matches = models.make_model_matching(spark, data_dir).toPandas()
    assert matches.n_ads.sum() == len(load(data_dir, "vehicules"))
    raw_counts, canonical_counts = (
        matches.groupby(name).n_ads.sum() for name in ("marque", "canonical_make")
    )
    assert (
        set(canonical_counts.index) <= set(raw_counts.index)
        and len(canonical_counts) < len(raw_counts) / 2
    )
    assert (
        canonical_counts[canonical_counts < 10].sum()
        < raw_counts[raw_counts < 10].sum() / 10
    )
