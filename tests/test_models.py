"""Tests for model accuracy on holdout data and for data leakage from the holdout set."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stonetrade.models import fair_price, forecast, lapses, recommendations, segments
from stonetrade.operators.facts import FACT_KEYS
from stonetrade.operators.lanes import LANE_KEYS
from stonetrade.plans import predictions
from stonetrade.plans.layers import Layers
from stonetrade.storage.scratch import materialize
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import make_fact_df, make_sale


@pytest.fixture(scope="module")
def stored_fact(spark, larger_dir):
    return materialize(Layers(spark, larger_dir).dollar_fact)


@pytest.fixture(scope="module")
def whole(stored_fact):
    return stored_fact.toPandas()


@pytest.fixture(scope="module")
def tampered_fact(stored_fact, whole):
    """Return the fact table with the latest year perturbed: low-value rows are dropped and the rest are scaled."""
    is_latest_year = F.col("year").eqNullSafe(int(whole["year"].max()))
    fob_usd = F.col("fob_usd")
    filtered_df = stored_fact.where(
        ~is_latest_year | (fob_usd > whole["fob_usd"].median())
    )
    return filtered_df.withColumn(
        "fob_usd", F.when(is_latest_year, fob_usd * 7).otherwise(fob_usd)
    ).repartition(5)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, larger_dir, tampered_fact
):
    result_df = predictions.forecast_destination_exports(spark, larger_dir)
    result_pdf = result_df.toPandas()
    assert (result_pdf.groupby("country_code").size() == 12).all() and (
        result_pdf["forecast_fob"] >= 0
    ).all()
    errors = (
        result_pdf[["forecast_fob", "naive_fob"]]
        .sub(result_pdf["actual_fob"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_fob"] < errors["naive_fob"]
    assert_same_rows(
        forecast.backtest_forecast(tampered_fact).drop("actual_fob"),
        result_df.drop("actual_fob"),
    )


def test_backtest_covers_every_country_with_export_history():
    sales = [
        make_sale(3, 2019, 5, "Gone"),
        make_sale(4, 2022, 7, "Back"),
        make_sale(5, 2023, 7, "Back"),
        make_sale(6, 2024, 6, "New"),
    ]
    backtest_df = forecast.backtest_forecast(
        make_fact_df(
            *sales, make_sale(9, 2024, 13, "Back"), make_sale(9, 2025, 1, None)
        )
    )
    month_ranges_df = backtest_df.groupBy("country_code").agg(
        F.min("year_month"), F.max("year_month"), F.count("*")
    )
    assert collect_sorted_rows(month_ranges_df) == [
        ("Back", "2023-07", "2024-06", 12),
        ("Gone", "2023-07", "2024-06", 12),
    ]
    assert collect_sorted_rows(backtest_df.where("actual_fob + naive_fob > 0")) == [
        ("Back", "2023-07", 5.0, 4.0, 0.0)
    ]


def test_next_year_forecast_captures_shared_seasonality_and_trend():
    def simulate_demand(country, year, month):
        return (
            (country + 1) * 1.1 ** (year - 2020 + month / 12) * (2 if month == 7 else 1)
        )

    history = [
        (country, year, month)
        for country in range(100)
        for year in range(2020, 2024)
        for month in range(1, 13)
    ]
    forecast_df = forecast.forecast_next_year(
        make_fact_df(
            *(make_sale(simulate_demand(c, y, m), y, m, str(c)) for c, y, m in history)
        )
    )
    expected = {
        f"2024-{month:02}": simulate_demand(9, 2024, month) for month in range(1, 13)
    }
    predicted = dict(
        collect_sorted_rows(
            forecast_df.where("country_code = '9'"), "year_month", "forecast_fob"
        )
    )
    assert predicted == pytest.approx(expected, rel=0.03)


def test_forecast_does_not_extrapolate_one_off_growth():
    fob_by_year = {2020: 100, 2021: 50, 2022: 100, 2023: 200}
    forecast_df = forecast.forecast_next_year(
        make_fact_df(
            *(
                make_sale(fob_by_year[year], year, m)
                for year in fob_by_year
                for m in range(1, 13)
            )
        )
    )
    assert_same_rows(forecast_df.select("forecast_fob"), [(200.0,)] * 12)


def test_fair_price_model_beats_baseline_without_leakage(
    spark, larger_dir, whole, tampered_fact
):
    result_pdf = predictions.fair_price_model(spark, larger_dir).toPandas()
    train_pdf = whole[whole["year"] < whole["year"].max()]
    log_prices = np.log(train_pdf["fob_usd"] / train_pdf["weight_kg"])
    baseline = (
        result_pdf["tariff_code"]
        .map(log_prices.groupby(train_pdf["tariff_code"]).mean())
        .fillna(log_prices.mean())
    )
    assert len(result_pdf) == (whole["year"] == whole["year"].max()).sum()
    assert np.allclose(result_pdf["baseline_price"], np.exp(baseline))

    def mean_absolute_log_error(column):
        return np.log(result_pdf[column] / result_pdf["price"]).abs().mean(skipna=False)

    assert mean_absolute_log_error("predicted_price") <= 0.9 * mean_absolute_log_error(
        "baseline_price"
    )
    joined_pdf = (
        fair_price.score_fair_prices(tampered_fact)
        .toPandas()
        .merge(result_pdf, on=list(FACT_KEYS))
    )
    assert len(joined_pdf) and np.allclose(
        joined_pdf["predicted_price_x"], joined_pdf["predicted_price_y"]
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_sale(8, 2023)],
        [make_sale(2, 2023, state=None), make_sale(32, 2022, None, state=None, kg=2)],
    ],
)
def test_fair_price_is_finite_for_unseen_and_missing_categories(history):
    holdout_sales = [
        make_sale(1, month=None, country=None, product="New", state=None),
        make_sale(1, country="", state="ZZ"),
    ]
    predicted = collect_sorted_rows(
        fair_price.score_fair_prices(
            make_fact_df(*history, *holdout_sales, make_sale(1, year=None))
        ),
        "predicted_price",
    )
    assert len(predicted) == 2 and all(0 < price < np.inf for (price,) in predicted)


def test_lapse_model_meets_auc_threshold_without_leakage(
    spark, larger_dir, whole, tampered_fact
):
    result_df = predictions.lane_lapse_prediction(spark, larger_dir)
    yearly_pdf = whole.pivot_table(
        index=list(LANE_KEYS), columns="year", values="fob_usd", aggfunc="sum"
    ).iloc[:, -2:]
    expected = [
        (*lane, prior_fob, bool(np.isnan(latest_fob)))
        for lane, prior_fob, latest_fob in yearly_pdf.itertuples()
        if prior_fob > 0
    ]
    assert_same_rows(result_df.drop("lapse_probability"), expected)

    result_pdf = result_df.toPandas()
    num_lapsed = result_pdf["lapsed"].sum()
    num_retained = (~result_pdf["lapsed"]).sum()
    rank_sum = result_pdf["lapse_probability"].rank()[result_pdf["lapsed"]].sum()
    assert (rank_sum - num_lapsed * (num_lapsed + 1) / 2) / (
        num_lapsed * num_retained
    ) >= 0.7
    joined_pdf = (
        lapses.predict_lapses(tampered_fact)
        .toPandas()
        .merge(result_pdf, on=list(LANE_KEYS))
    )
    assert len(joined_pdf) == len(result_pdf) and np.allclose(
        joined_pdf["lapse_probability_x"], joined_pdf["lapse_probability_y"]
    )


def test_lapse_model_falls_back_to_activity_without_training_labels():
    result_df = lapses.predict_lapses(
        make_fact_df(
            make_sale(1, 2023, 1),
            make_sale(1, 2023, 2),
            make_sale(1, 2023, None, "Once"),
            make_sale(1, 2024),
        )
    )
    assert_same_rows(
        result_df.select("country_code", "lapsed", "lapse_probability"),
        [("Alba", False, 1 / 3), ("Once", True, 0.5)],
    )


def test_every_country_is_assigned_to_nearest_centroid(
    spark, larger_dir, whole, stored_fact
):
    result_df = predictions.destination_segments(spark, larger_dir)
    fob_matrix = whole.pivot_table(
        index="country_code",
        columns="tariff_code",
        values="fob_usd",
        aggfunc="sum",
        fill_value=0,
    )
    profiles = fob_matrix.div(fob_matrix.sum(axis=1), axis=0)
    result_pdf = result_df.toPandas().set_index("country_code").sort_index()
    assert result_pdf.index.equals(profiles.index) and np.allclose(
        result_pdf["fob_usd"], fob_matrix.sum(axis=1)
    )
    assert result_pdf["segment"].drop_duplicates().tolist() == [1, 2, 3, 4, 5]

    centroids = profiles.groupby(result_pdf["segment"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result_pdf["distance"],
        distances[np.arange(len(result_pdf)), result_pdf["segment"] - 1],
    )
    assert np.allclose(result_pdf["distance"], distances.min(axis=1))
    assert_same_rows(
        segments.destination_segments(stored_fact.repartition(3)), result_df
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_segment_count_is_limited_by_distinct_profiles(kinds):
    products = [f"P{i}" for i in range(kinds)] + ["P0"] * 40
    result_df = segments.destination_segments(
        make_fact_df(
            *(
                make_sale(n + 1, country=f"{n:02}", product=p)
                for n, p in enumerate(products)
            )
        )
    )
    assert collect_sorted_rows(result_df.select("segment", "distance").distinct()) == [
        (i + 1, 0.0) for i in range(kinds)
    ]


def test_recommendations_beat_random_baseline_without_leakage(
    spark, larger_dir, whole, tampered_fact
):
    result_df = predictions.recommend_products_for_markets(spark, larger_dir)
    split_masks = (
        whole["year"] < whole["year"].max(),
        whole["year"] == whole["year"].max(),
    )
    train_products, holdout_products = (
        whole[mask].groupby("country_code")["tariff_code"].agg(set)
        for mask in split_masks
    )
    result_pdf = result_df.toPandas()
    all_products = set().union(*train_products)
    expected_random_hits = 0
    for country, codes in train_products.items():
        candidates = all_products - codes
        purchased = holdout_products.get(country, set())
        recommended_pdf = result_pdf[result_pdf["country_code"] == country]
        assert sorted(recommended_pdf["rank"]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            recommended_pdf["tariff_code"].is_unique
            and set(recommended_pdf["tariff_code"]) <= candidates
        )
        assert recommended_pdf["bought"].equals(
            recommended_pdf["tariff_code"].isin(purchased)
        )
        expected_random_hits += (
            len(recommended_pdf) * len(candidates & purchased) / max(len(candidates), 1)
        )
    assert (
        set(result_pdf["country_code"]) <= set(train_products.index)
        and result_pdf["bought"].sum() >= 2 * expected_random_hits
    )
    assert_same_rows(
        recommendations.recommend_products(tampered_fact).drop("bought"),
        result_df.drop("bought"),
    )


def test_recommends_all_candidates_when_fewer_than_limit():
    train_products = {"All": "PQR", "Few": "P"}
    train_sales = [
        make_sale(1, 2023, country=country, product=code)
        for country, codes in train_products.items()
        for code in codes
    ]
    holdout_sales = [
        make_sale(1, country="Few", product="R"),
        make_sale(1, country="Newcomer", product="S"),
    ]
    result_df = recommendations.recommend_products(
        make_fact_df(*train_sales, *holdout_sales)
    )
    assert collect_sorted_rows(result_df) == [
        ("Few", 1, "Q", False),
        ("Few", 2, "R", True),
    ]


def test_fair_price_model_fits_every_category_of_high_cardinality_feature():
    price_by_country = {f"{i:03}": 4 ** (i % 3) for i in range(700)}
    sales = [
        make_sale(price, year, country=country)
        for country, price in price_by_country.items()
        for year in [2023] * 60 + [2024]
    ]
    result_pdf = fair_price.score_fair_prices(make_fact_df(*sales)).toPandas()
    assert (
        len(result_pdf) == 700
        and np.log(result_pdf["predicted_price"] / result_pdf["price"]).abs().max()
        < 0.1
    )


def test_lapse_features_use_full_lane_history():
    features_df = lapses._build_lane_year_features(
        make_fact_df(
            make_sale(1, 2001), make_sale(1, 2023), make_sale(1, 2023, country="New")
        )
    )
    assert (
        len({tuple(row.inputs) for row in features_df.where("year = 2023").collect()})
        == 2
    )
