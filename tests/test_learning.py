"""Test the models against direct solutions, and against simple baselines on held-out sales."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from forecourt.functions.expected_sql import BRANDED_FACTS, IS_IN_RANGE
from forecourt.learning import (
    DEFAULT_CUTOFF,
    forecasts,
    market_share,
    price_index,
    prices,
    recommendations,
    repeat_purchases,
    segments,
)
from forecourt.operators.skew import TASK_ROWS_SETTING
from forecourt.schema import BRANDS, FACTS, MODELS, RAW_SALES
from tests.awkward_tables import generate_edge_case_tables
from tests.metrics import measured
from tests.support import (
    create_df_from_columns,
    create_table_df,
    collect_rows,
    run_sql,
    sale,
    write_tables,
)

TRAINING_FILTER = "sale_date < '2023-01-01'"


def make_fact_row(
    sale_id: int, model_id: int, price, sale_date, customer_id: int = 1, discount=0
) -> tuple:
    return sale_id, customer_id, model_id, 1, price, sale_date, discount, None


# Price index


def fit_least_squares_index(facts: list[tuple]) -> list[float]:
    """Fit the index by least squares, with a dummy variable per model and per month except the first."""
    facts_pdf = pd.DataFrame(facts, columns=["model", "month", "log_price"])
    month_dummies = pd.get_dummies(facts_pdf.month, drop_first=True)
    design_matrix = np.hstack([month_dummies, pd.get_dummies(facts_pdf.model)]).astype(
        float
    )
    return [
        100,
        *100
        * np.exp(
            np.linalg.lstsq(design_matrix, facts_pdf.log_price)[0][
                : month_dummies.shape[1]
            ]
        ),
    ]


def test_price_index_matches_least_squares_fit(spark, small_dir):
    sql = f"""SELECT model_id, strftime(sale_date, '%Y-%m'), ln(price / (1 - discount / 100))
              FROM shop_sales WHERE {IS_IN_RANGE}"""
    actual = sorted(
        collect_rows(price_index.mix_adjusted_price_index(spark, small_dir))
    )
    expected = fit_least_squares_index(collect_rows(run_sql(small_dir, sql)))
    assert [index for *_, index in actual] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("max_matrix_months", [0, 100])
def test_price_index_links_months_by_shared_models_and_adjusts_for_mix(
    spark, max_matrix_months
):
    facts = [
        make_fact_row(1, 1, 100, "2022-01-31"),
        make_fact_row(2, 1, 55, "2022-02-01", discount=50),
        make_fact_row(3, 2, 9000, "2022-02-02"),
        make_fact_row(4, 2, 4500, "2023-04-01"),
        make_fact_row(5, 3, 7, "2022-03-01"),
        make_fact_row(6, 1, -5, "2021-01-01"),
    ]
    assert sorted(
        collect_rows(
            price_index.fit_price_index(
                create_table_df(spark, FACTS, facts), max_matrix_months
            )
        )
    ) == [
        (date(2022, 1, 1), 1, 100),
        (date(2022, 2, 1), 2, pytest.approx(110)),
        (date(2022, 3, 1), 1, None),
        (date(2023, 4, 1), 1, pytest.approx(55)),
    ]


# Stationary market shares


def solve_stationary_shares(
    transitions: list[tuple], damping: float
) -> dict[str, float]:
    brands = sorted({to_brand for _, to_brand, _ in transitions})
    counts = np.zeros((len(brands), len(brands)))
    for from_brand, to_brand, count in transitions:
        if from_brand is not None:
            counts[brands.index(from_brand), brands.index(to_brand)] = count
    counts[counts.sum(axis=1) == 0] = 1
    damped_matrix = damping * counts / counts.sum(axis=1, keepdims=True)
    shares = np.linalg.solve(
        np.eye(len(brands)) - damped_matrix.T,
        np.full(len(brands), (1 - damping) / len(brands)),
    )
    return dict(zip(brands, shares, strict=True))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_stationary_shares_match_direct_solution(request, spark, tables):
    sql = f"""SELECT *, count(*) FROM (
                  SELECT lag(brand) OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id), brand
                  FROM {BRANDED_FACTS}) GROUP BY ALL"""
    data_dir = request.getfixturevalue(tables)
    actual = dict(collect_rows(market_share.brand_long_run_share(spark, data_dir)))
    assert actual == pytest.approx(
        solve_stationary_shares(collect_rows(run_sql(data_dir, sql)), 0.85), abs=1e-10
    )


@pytest.mark.parametrize("max_local_pairs", [0, 100])
def test_stationary_shares_handle_dangling_and_isolated_brands(spark, max_local_pairs):
    transitions = [
        (None, "a", 5),
        (None, "", 1),
        ("a", "a", 1),
        ("a", "b", 3),
        ("b", "a", 1),
        ("b", "c", 1),
    ]
    transitions_df = create_df_from_columns(
        spark, **dict(zip(("from_brand", "to_brand", "moves"), zip(*transitions)))
    )
    actual = dict(
        collect_rows(
            market_share.compute_stationary_shares(
                transitions_df, 0.05, max_local_pairs
            )
        )
    )
    assert actual == pytest.approx(
        solve_stationary_shares(transitions, 0.05), abs=1e-10
    )


# Sale prices


def test_price_model_halves_error_of_median_baseline(spark, medium_dir):
    sql = f"SELECT median(price::DOUBLE) FROM raw_sales WHERE {IS_IN_RANGE} AND date < '2023-01-01'"
    [(median,)] = collect_rows(run_sql(medium_dir, sql))
    _, price, predicted = np.array(
        collect_rows(prices.predict_sale_price(spark, medium_dir)), float
    ).T
    assert np.median(abs(predicted - price) / price) < 0.5 * np.median(
        abs(median - price) / price
    )


def test_saved_price_model_handles_outliers_and_unseen_cars(spark, tmp_path, out):
    price_by_date = {"2020-01-01": "100", "2021-01-01": "110", "2022-01-01": "121"}
    train_sales = [
        sale(n, price=price, date=day)
        for n, (day, price) in enumerate(price_by_date.items())
    ]
    train_sales += [
        sale(8, price="1100", date="2021-01-01"),
        sale(9, "Zz Yy, red", price="9000"),
    ]
    prices.predict_sale_price(
        spark, write_tables(tmp_path / "source", {RAW_SALES: train_sales}), out
    )

    holdout_sales = [sale(1, discount=50), sale(2, "Aa Unseen, blue"), sale(3, "")]
    holdout_sales = [(*row[:4], "2023-01-01", *row[5:]) for row in holdout_sales]
    predictions_df = prices.predict_sale_price(
        spark, write_tables(tmp_path, {RAW_SALES: holdout_sales}), model_dir=out
    )
    predictions = dict(collect_rows(predictions_df, "id", "predicted_price"))
    assert [predictions[1], predictions[2]] == pytest.approx([66.55, 133.1], rel=0.01)
    assert 133.1 < predictions[3] < 9000


def test_price_outlier_has_small_nonzero_influence(spark):
    def fit_model_effect(*sale_prices: int) -> float:
        model_df = prices.fit_price_model(
            create_table_df(
                spark, RAW_SALES, [sale(n, price=p) for n, p in enumerate(sale_prices)]
            )
        )
        return model_df.where("term = 'model'").first().effect

    assert 0 < fit_model_effect(100, 100, 100_000) - fit_model_effect(100, 100) < 0.001


# Repeat purchases


def test_repeat_purchase_scores_exceed_min_auc_and_are_calibrated(spark, medium_dir):
    scores = repeat_purchases.predict_repeat_purchase(spark, medium_dir).toArrow()
    sql = f"""SELECT customer_id, count(*) FILTER ({TRAINING_FILTER}) AS past, bool_or(year(sale_date) = 2023)
              FROM shop_sales GROUP BY ALL HAVING past > 0"""
    assert sorted(row[:3] for row in collect_rows(scores)) == sorted(
        collect_rows(run_sql(medium_dir, sql))
    )

    scores = scores.to_pandas()
    num_positives = scores.bought_again.sum()
    num_negatives = (~scores.bought_again).sum()
    area_under_roc = (
        scores.probability.rank()[scores.bought_again].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert area_under_roc > 0.58
    assert scores.probability.mean() == pytest.approx(
        scores.bought_again.mean(), abs=0.1
    )


# Recommendations


def get_purchases_by_customer(data_dir: str, predicate: str) -> dict[int, set[int]]:
    sql = f"""SELECT customer_id, list(model_id)
              FROM shop_sales SEMI JOIN shop_models USING (model_id) WHERE {predicate} GROUP BY ALL"""
    return {
        customer: set(models)
        for customer, models in collect_rows(run_sql(data_dir, sql))
    }


def get_recommendations(session, data_dir: str) -> dict[int, list[int]]:
    recommended = defaultdict(list)
    for customer, rank, model in sorted(
        collect_rows(recommendations.recommend_models(session, data_dir))
    ):
        recommended[customer].append(model)
        assert rank == len(recommended[customer])
    return recommended


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir):
    owned = get_purchases_by_customer(medium_dir, TRAINING_FILTER)
    holdout = get_purchases_by_customer(medium_dir, f"NOT {TRAINING_FILTER}")
    buyer_counts = Counter(model for models in owned.values() for model in models)
    best_sellers = sorted(buyer_counts, key=lambda model: (-buyer_counts[model], model))
    baseline = {
        c: [model for model in best_sellers if model not in owned[c]][:5] for c in owned
    }

    def count_hits(recommended: dict[int, list[int]]) -> int:
        return sum(
            not holdout[customer].isdisjoint(recommended[customer])
            for customer in holdout.keys() & owned
        )

    assert count_hits(get_recommendations(spark, medium_dir)) > count_hits(baseline)


def test_candidate_ranking_bounds_rows_per_task(spark):
    session, num_customers = spark.newSession(), 3000
    session.conf.set(TASK_ROWS_SETTING, num_customers)
    facts_df = create_table_df(
        session,
        FACTS,
        [(n, n, n % 30, 1, 100, "2022-01-15", 0, None) for n in range(num_customers)],
    )
    models_df = create_table_df(
        session, MODELS, [(n, n % 3, f"M{n}", None, None) for n in range(30)]
    )
    with measured(session) as task_metrics:
        actual = collect_rows(
            recommendations.recommend(
                facts_df, models_df, recommendations.DEFAULT_CUTOFF, 5
            )
        )
    assert sorted(row[:2] for row in actual) == [
        (n, rank) for n in range(num_customers) for rank in range(1, 6)
    ]
    assert max(task_metrics.rows_received) < 2 * num_customers


def test_candidate_pruning_matches_exhaustive_scoring(spark, monkeypatch):
    rng = Random(8)
    owned = {
        customer: set(rng.sample(range(30), rng.randint(1, 4)))
        for customer in range(60)
    }
    owned[60] = set(range(27))
    purchase_ages = {
        (customer, model): rng.randint(1, 900)
        for customer in owned
        for model in owned[customer]
    }
    weights = np.zeros(30)
    for (_, model), age_days in purchase_ages.items():
        weights[model] += (
            0.5 ** (age_days / recommendations.HALF_LIFE_DAYS)
            + recommendations.MIN_WEIGHT
        )
    shares = weights / weights.sum()
    loyalty_odds = 0.2

    def get_top_models(owned_models: set[int]) -> list[int]:
        def score(model: int) -> float:
            same_brand_count = sum(other % 3 == model % 3 for other in owned_models)
            return shares[model] * (
                1 + loyalty_odds * same_brand_count / shares[model % 3 :: 3].sum()
            )

        return sorted(
            set(np.flatnonzero(shares)) - owned_models, key=score, reverse=True
        )[:5]

    monkeypatch.setattr(recommendations, "_loyalty_odds", lambda *_: loyalty_odds)
    facts = [
        make_fact_row(0, model, 1, DEFAULT_CUTOFF - timedelta(age_days), customer)
        for (customer, model), age_days in purchase_ages.items()
    ]
    models_df = create_table_df(
        spark, MODELS, [(model, model % 3, "", None, None) for model in range(30)]
    )
    result_df = recommendations.recommend(
        create_table_df(spark, FACTS, facts), models_df, DEFAULT_CUTOFF, 5
    )
    assert sorted(collect_rows(result_df)) == [
        (c, *ranked_model)
        for c in owned
        for ranked_model in enumerate(get_top_models(owned[c]), 1)
    ]


def test_recommends_up_to_five_unowned_models_with_prior_sales(big_spark, awkward_dir):
    owned = get_purchases_by_customer(awkward_dir, TRAINING_FILTER)
    recommended = get_recommendations(big_spark, awkward_dir)
    sold_models = set().union(*owned.values())
    assert set(recommended) <= set(owned)
    for customer, models in owned.items():
        assert set(recommended[customer]) <= sold_models - models
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == min(5, len(sold_models - models))
        )


# Segments


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_five_segments_explain_over_half_of_variance(request, spark, tables):
    customers_pdf = (
        segments.segment_customers(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    features = np.log(customers_pdf[["sale_count", "avg_price"]].astype(float)).assign(
        days=customers_pdf.recency_days
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers_pdf.segment).transform("mean")
    assert set(customers_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.5 * (features**2).to_numpy().sum()


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    facts = [make_fact_row(n, 1, 10, "2022-01-01", customer_id=n) for n in (1, 2)]
    facts += [
        make_fact_row(3, 1, "0.01", "2022-01-11", 3),
        make_fact_row(4, 1, "0.02", "2022-01-01", 3),
    ]
    data_dir = write_tables(
        tmp_path, {FACTS: [*facts, make_fact_row(5, 1, 0, "2023-01-01", 4)]}
    )
    first, second, third = sorted(
        collect_rows(segments.segment_customers(spark, data_dir))
    )
    assert first[1:] == second[1:] and first[1:4] == (10, 1, 10)
    assert (third[1], third[2], str(third[3])) == (0, 2, "0.02") and third[4] != first[
        4
    ]


# Forecasts


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    sql = f"SELECT brand, date_trunc('month', sale_date)::DATE, count(*) FROM {BRANDED_FACTS} GROUP BY ALL"
    monthly_sales = Counter(
        {
            (brand, month): count
            for brand, month, count in collect_rows(run_sql(large_dir, sql))
        }
    )
    rows = collect_rows(forecasts.forecast_brand_sales(spark, large_dir))
    assert len(rows) == 12 * len(
        {brand for brand, month in monthly_sales if month < DEFAULT_CUTOFF}
    )
    assert all(
        actual == monthly_sales[brand, month] for brand, month, actual, _ in rows
    )
    baseline_errors = [
        abs(monthly_sales[brand, month.replace(year=2022)] - actual)
        for brand, month, actual, _ in rows
    ]
    assert sum(abs(forecast - actual) for *_, actual, forecast in rows) < sum(
        baseline_errors
    )


def test_declining_brand_forecast_is_not_negative(spark, tmp_path):
    rng = Random(4)
    sale_dates = [
        date(year, rng.randint(1, 12), 1) for year in [2020] * 90 + [2021] * 30
    ]
    tables = {
        FACTS: [make_fact_row(n, 1, 10, day) for n, day in enumerate(sale_dates)],
        MODELS: [(1, 1, "Bb,", None, None)],
        BRANDS: [(1, "Aa", 1, None)],
    }
    forecast_df = forecasts.forecast_brand_sales(spark, write_tables(tmp_path, tables))
    assert collect_rows(forecast_df, "actual_sales", "forecast_sales") == [(0, 0)] * 12


def forecast_total(spark, sales_by_month: dict[int, int]) -> float:
    months, sales = zip(*sales_by_month.items())
    history_df = create_df_from_columns(
        spark, brand=["Aa"] * len(months), month=months, sales=sales
    )
    return sum(
        forecast
        for (forecast,) in collect_rows(
            forecasts.forecast_year(history_df), "forecast_sales"
        )
    )


def test_eight_year_old_sale_has_small_nonzero_effect_on_forecast(spark):
    constant_sales = dict.fromkeys(range(-108, 0), 100)
    assert forecast_total(spark, constant_sales) == pytest.approx(1200)
    assert 1e-3 < abs(forecast_total(spark, constant_sales | {-96: 101}) - 1200) < 1
    assert forecast_total(spark, constant_sales | {-24_000: 1}) == pytest.approx(
        1200, rel=0.01
    )


def test_forecast_is_stable_under_small_changes_in_first_year_sales(spark):
    last_year_sales = dict.fromkeys(range(-12, 0), 100)
    low, high = (
        forecast_total(spark, last_year_sales | dict.fromkeys(range(-24, -12), n))
        for n in (24, 26)
    )
    assert low == pytest.approx(high, rel=0.02)


def test_price_index_raises_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(price_index, "MAX_STEPS_PER_MONTH", 0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        price_index.mix_adjusted_price_index(spark, small_dir)


# Data leakage


def test_future_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, check_each
):
    key_and_prediction_cols = {
        prices.predict_sale_price: ("id", "predicted_price"),
        repeat_purchases.predict_repeat_purchase: ("customer_id", "probability"),
        recommendations.recommend_models: ("customer_id", "place", "model_id"),
        forecasts.forecast_brand_sales: ("brand", "month_start", "forecast_sales"),
    }
    tables = generate_edge_case_tables()
    tables[FACTS] = [row for row in tables[FACTS] if row[5] < DEFAULT_CUTOFF]
    tables[RAW_SALES] = [
        (
            (*row[:3], "55.55", *row[4:])
            if row[4] >= DEFAULT_CUTOFF and 0 < float(row[3]) < 1e7
            else row
        )
        for row in tables[RAW_SALES]
    ]
    altered_dir = write_tables(tmp_path, tables)

    def assert_predictions_unchanged(job) -> None:
        original, altered = (
            {
                row[:-1]: row[-1]
                for row in collect_rows(
                    job(spark, data_dir), *key_and_prediction_cols[job]
                )
            }
            for data_dir in (awkward_dir, altered_dir)
        )
        assert original and altered == pytest.approx(original)

    check_each(assert_predictions_unchanged, key_and_prediction_cols)
