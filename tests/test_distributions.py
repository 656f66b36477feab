"""Tests for edge cases in chart statistics and the error bounds of approximate queries."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import quarter

from etalage.operators import distributions, history, rankings
from etalage.operators.overview import get_first_rows, get_recent_runs
from etalage.queries import cleaning_sql, market, reports
from etalage.sources.tables import read_table
from tests.helpers import assert_same_rows, create_df, load, collect_rows, run_sql

NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]


def values(spark, samples):
    return create_df(
        spark,
        "key long, v double",
        [(1, value) for value in [*samples, *NON_FINITE_VALUES]],
    )


def group_values(rows, key, column):
    groups = defaultdict(list)
    for row in rows:
        if row[key] is not None and row[column] is not None:
            groups[row[key]].append(row[column])
    return groups


def compute_exact_kde(samples):
    samples = np.array(samples, float)
    bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
    x = np.linspace(samples.min(), samples.max(), 200)
    kernel_sums = np.array(
        [np.exp(-(((point - samples) / bandwidth) ** 2) / 2).sum() for point in x]
    )
    return x, kernel_sums * np.ptp(samples) / 30 / (bandwidth * np.sqrt(2 * np.pi))


def is_quantile(estimate, samples, p, tolerance):
    samples = np.array(samples)
    return (samples <= estimate).mean() >= p - tolerance and (
        samples >= estimate
    ).mean() >= 1 - p - tolerance


def test_histogram_bin_edges(spark):
    bins = sorted(
        collect_rows(distributions.histogram(values(spark, [0, 1, 1.5, 30]), "v", "n"))
    )
    assert bins[:3] == [(1, 0, 1, 1), (2, 1, 2, 2), (3, 2, 3, 0)] and bins[29:] == [
        (30, 29, 30, 1)
    ]


def test_histogram_of_equal_values(spark):
    bins = sorted(
        collect_rows(distributions.histogram(values(spark, [4, 4]), "v", "n"))
    )
    assert (bins[0][1], bins[-1][2], [row[0] for row in bins if row[3] == 2]) == (
        3.5,
        4.5,
        [16],
    )


def test_distributions_are_empty_with_too_few_values(spark):
    assert distributions.histogram(values(spark, []), "v", "n").isEmpty()
    for samples in ([], [3], [3, 3]):
        assert distributions.density_curve(values(spark, samples), "v").isEmpty()
        assert distributions.approx_density_curves(
            values(spark, samples), ["key"], "v"
        ).isEmpty()


def test_density_curves_with_narrow_peak_and_extreme_outliers(spark):
    samples = [
        0,
        600_000,
        *np.random.default_rng(7).normal(301_000, 300, 30_000).tolist(),
    ]
    x, heights = compute_exact_kde(samples)
    exact_curve = np.array(
        sorted(collect_rows(distributions.density_curve(values(spark, samples), "v")))
    )
    assert (exact_curve[:, 2] == 0).sum() > 150
    np.testing.assert_allclose(
        exact_curve[:, 1:], np.c_[x, heights], rtol=1e-9, atol=1e-9
    )
    approx_df = distributions.approx_density_curves(
        values(spark, samples), ["key"], "v"
    )
    approx_heights = np.array(sorted(collect_rows(approx_df, "point_no", "height")))[
        :, 1
    ]
    np.testing.assert_allclose(
        approx_heights, heights, rtol=0, atol=0.01 * heights.max()
    )


def test_whisker_never_ends_inside_box(spark):
    df = values(spark, [1, 2, 3, 10])
    assert collect_rows(distributions.compute_box_statistics(df, "key", "v")) == [
        (1, 4, 1.75, 2.5, 4.75, 1, 4.75, 1)
    ]
    assert collect_rows(distributions.find_box_outliers(df, "key", "v")) == [
        (1, 10, "high", 9.25)
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    assert distributions.find_box_outliers(
        values(spark, [0.1, 0.1, 0.2, 0.3, 0.6]), "key", "v"
    ).isEmpty()


def test_ties_are_broken_by_code_point_order(spark):
    names_df = create_df(
        spark,
        "name string",
        [(name,) for name in ["é", "b", "b", "a", "Z", "", None, None, None]],
    )
    assert collect_rows(rankings.get_top_values(names_df, "name", 3, "n")) == [
        ("b", 2, 1),
        ("", 1, 2),
        ("Z", 1, 3),
    ]
    assert_same_rows(
        rankings.facet_values(names_df, "name"),
        [("Z", 1), ("a", 2), ("b", 3), ("é", 4)],
    )
    assert rankings.select_values(names_df, "name", []).count() == 9


def test_percentages_round_half_up(spark):
    counts_df = create_df(spark, "n long", [(3,), (29,), (1968,)])
    assert_same_rows(
        rankings.with_percentages(counts_df, "n"), [(3, 0.2), (29, 1.5), (1968, 98.4)]
    )


def test_zero_limit(spark):
    assert get_first_rows(spark.range(3), 0).count() == 3
    assert get_recent_runs(spark.range(3), 0).count() == 0


def test_approx_mileage_density_is_within_tolerance(spark, data_dir):
    ads = [
        ad
        for ad in load(data_dir, "vehicules")
        if 0 <= (ad["kilometrage"] or 0) <= 600_000
    ]
    mileages = {
        make: samples
        for make, samples in group_values(ads, "marque", "kilometrage").items()
        if len(set(samples)) > 1
    }
    curves_pdf = (
        reports.approx_mileage_density(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curves_pdf.marque) == set(mileages)
    for make, curve_pdf in curves_pdf.groupby("marque"):
        x, heights = compute_exact_kde(mileages[make])
        assert list(curve_pdf.point_no) == list(range(1, 201)) and set(
            curve_pdf.n_values
        ) == {len(mileages[make])}
        np.testing.assert_allclose(curve_pdf.x, x)
        np.testing.assert_allclose(
            curve_pdf.height, heights, rtol=0, atol=0.01 * heights.max()
        )


def test_approx_box_statistics_are_within_tolerance(spark, data_dir):
    prices = group_values(load(data_dir, "livres"), "note", "prix")
    box_stats = collect_rows(reports.approx_price_box(spark, data_dir))
    assert sorted(row[0] for row in box_stats) == sorted(prices)
    for rating, n_books, min_price, q1, median, q3, max_price, n_outliers in box_stats:
        finite_prices = np.array(
            [price for price in prices[rating] if np.isfinite(price)]
        )
        assert (n_books, min_price, max_price) == (
            len(finite_prices),
            finite_prices.min(),
            finite_prices.max(),
        )
        assert all(
            is_quantile(value, finite_prices, p, 0.005)
            for value, p in ((q1, 0.25), (median, 0.5), (q3, 0.75))
        )
        fence_offset = 1.5 * (q3 - q1) + 1e-9
        assert (
            n_outliers
            == (
                (finite_prices < q1 - fence_offset)
                | (finite_prices > q3 + fence_offset)
            ).sum()
        )


def test_approx_vehicle_kpis_are_within_tolerance(spark, data_dir):
    ads = load(data_dir, "vehicules")
    kpi_rows = collect_rows(reports.approx_vehicle_kpis(spark, data_dir))
    assert len(kpi_rows) == len({ad["marque"] for ad in ads} - {None}) + 1
    for grain, make, n_ads, median_price, median_mileage, n_models in kpi_rows:
        group = [ad for ad in ads if grain == "all" or ad["marque"] == make]
        exact_n_models = len({ad["modele"] for ad in group} - {None})
        assert n_ads == len(group) and abs(n_models - exact_n_models) <= max(
            0.05 * exact_n_models, 2
        )
        for median, column in ((median_price, "prix"), (median_mileage, "kilometrage")):
            samples = [ad[column] for ad in group if ad[column] is not None]
            assert (
                is_quantile(median, samples, 0.5, 0.01) if samples else median is None
            )


def test_approx_distinct_ad_counts_are_within_tolerance(spark, data_dir):
    columns = "date_trunc('month', scraped_at)::DATE, titre_annonce, prix, kilometrage"
    sql = f"SELECT {columns} FROM ({cleaning_sql.PARSED_ADS})"
    ads_by_month = defaultdict(set)
    for month, *ad in collect_rows(run_sql(data_dir, sql)):
        ads_by_month[month].add(tuple(ad))
    estimates = sorted(collect_rows(market.approx_distinct_listings(spark, data_dir)))
    assert [row[0] for row in estimates] == sorted(ads_by_month)
    assert sum(row[1] for row in estimates) == len(load(data_dir, "raw_vehicles"))
    seen = set()
    for month, _, n_monthly, n_cumulative in estimates:
        seen |= ads_by_month[month]
        assert (n_monthly, n_cumulative) == pytest.approx(
            (len(ads_by_month[month]), len(seen)), rel=0.03, abs=2
        )

    q3_sketches_df = history.build_monthly_ad_sketches(
        read_table(spark, data_dir, "raw_vehicles")
    ).where(quarter("month_start") == 3)
    expected = set().union(
        *[ads_by_month[month] for month in ads_by_month if month.month in (7, 8, 9)]
    )
    assert history.estimate_distinct_ads(q3_sketches_df).first().n_ads == pytest.approx(
        len(expected), rel=0.03, abs=2
    )


def test_stratified_sample_is_unbiased_and_deterministic(spark, data_dir):
    strata = ["annee", "boite_vitesses"]
    population_pdf = (
        pd.DataFrame(load(data_dir, "vehicules"))
        .dropna(subset=["annee", "prix"])
        .fillna({strata[1]: "Non renseignée"})
    )
    population_pdf["size"] = population_pdf.groupby(strata).id.transform("size")
    population_pdf[["id_rank", "price_rank"]] = population_pdf.groupby(strata)[
        ["id", "prix"]
    ].rank()

    sample_df = reports.price_year_sample(spark, data_dir)
    sample = sample_df.toPandas().merge(population_pdf, on=["id", "prix", *strata])
    assert (
        len(sample)
        == sample_df.count()
        == population_pdf.groupby(strata).size().clip(upper=25).sum()
    )
    assert (sample.stratum_rows == sample["size"]).all() and (
        sample.groupby(strata).id.rank() == sample.draw_no
    ).all()
    np.testing.assert_allclose(
        sample.groupby(strata).weight.transform("sum"), sample["size"]
    )
    for rank in (sample.id_rank, sample.price_rank):
        assert 0.45 < ((rank - 0.5) / sample["size"]).mean() < 0.55
    assert_same_rows(sample_df, reports.price_year_sample(spark, data_dir))
