"""Predict car sale prices.

Log list price is the sum of a car model intercept, a color premium and a linear time trend.
Unseen car models fall back to the brand intercept, and unseen brands to the overall intercept.
A single scan of the sales computes the sufficient statistics. The fitted model is a table of
coefficients that is joined to later sales for scoring.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    floor,
    greatest,
    grouping,
    least,
    lit,
    log,
    max_by,
    struct,
    when,
)

from forecourt.functions import cars, money
from forecourt.learning import DEFAULT_CUTOFF
from forecourt.operators.groups import union_by_name
from forecourt.operators.joins import lookup_join
from forecourt.schema import RAW_SALES, Field, Table
from forecourt.scratch import materialize
from forecourt.sources.warehouse import read_table, open_working_copy

# `term` is 'overall', 'brand', 'model', 'color' or 'trend'; keys that don't apply to it are null.
PRICE_MODEL = Table(
    "price_model",
    (
        Field("term", "string"),
        Field("brand", "string", required=False),
        Field("model", "string", required=False),
        Field("color", "string", required=False),
        Field("effect", "double"),
    ),
)

# Log prices are bucketed into bands of this width. Outliers are downweighted rather than dropped:
# a sale's weight halves at `HALF_WEIGHT_BANDS` from its model's modal band, then falls with the
# fourth power of the distance, so a 10x data entry error gets a weight of about 1/400.
BAND_WIDTH = 0.25
HALF_WEIGHT_BANDS = 2
# Shrinkage prior: a color with about this many sales keeps half its observed premium.
COLOR_PRIOR_SALES = 20
# Predictions are clamped to the warehouse's valid price range.
PRICE_LIMITS = (0.01, 1e7)

_SUM_COLUMNS = ("n", "y", "t", "ty", "tt")


def fit_price_model(sales: DataFrame) -> DataFrame:
    """Fit the price model to `sales` and return its coefficients as `PRICE_MODEL` rows."""
    cells = materialize(_aggregate_weighted_sums(sales))
    n, y, t, ty, tt = map(col, _SUM_COLUMNS)
    # Estimate the trend within each model and color so that changes in the sales mix don't bias it.
    sum_squares = F.sum(tt - t * t / n) + 1e-3
    trend = cells.agg(F.sum(ty - t * y / n) / sum_squares).first()[0] or 0.0

    detrended = y - trend * t
    term = when(grouping("brand") == 1, "overall").when(grouping("model") == 1, "brand")
    intercepts = cells.rollup("brand", "model").agg(
        term.otherwise("model").alias("term"),
        (F.sum(detrended) / F.sum(n)).alias("effect"),
    )
    model_intercepts = cells.groupBy("brand", "model").agg(
        (F.sum(detrended) / F.sum(n)).alias("level")
    )
    premium = F.sum(detrended - n * col("level")) / (F.sum(n) + COLOR_PRIOR_SALES)
    color_premiums = (
        lookup_join(cells, model_intercepts, ["brand", "model"])
        .groupBy("color")
        .agg(lit("color").alias("term"), premium.alias("effect"))
    )
    trend_row = sales.sparkSession.range(1, numPartitions=1).select(
        lit("trend").alias("term"), lit(trend).alias("effect")
    )
    return union_by_name([intercepts, color_premiums, trend_row])


def with_predicted_price(sales: DataFrame, price_model: DataFrame) -> DataFrame:
    """Add `predicted_price` based on each row's description, date and discount."""

    def get_effects(term: str, *keys: str) -> DataFrame:
        term_rows = price_model.filter(col("term") == term)
        return term_rows.select(*keys, col("effect").alias(f"{term}_effect"))

    features = sales.withColumns(_feature_columns())
    for term, keys in (
        ("model", ["brand", "model"]),
        ("brand", ["brand"]),
        ("color", ["color"]),
    ):
        features = lookup_join(features, get_effects(term, *keys), keys, "left")

    zero = lit(0.0)
    log_list_price = (
        coalesce("model_effect", "brand_effect", get_effects("overall").scalar(), zero)
        + coalesce("color_effect", zero)
        + get_effects("trend").scalar() * _years_since_2020()
    )
    min_price, max_price = map(lit, PRICE_LIMITS)
    price = greatest(
        min_price, least(max_price, exp(log_list_price) * _discount_multiplier())
    )
    return features.select(*sales.columns, price.alias("predicted_price"))


def _aggregate_weighted_sums(sales: DataFrame) -> DataFrame:
    """Compute the weighted count and sums of log price y, time t, t*y and t*t per brand, model and color."""
    y = log(col("price") / _discount_multiplier())
    t = _years_since_2020()
    terms = dict(zip(_SUM_COLUMNS, (lit(1), y, t, t * y, t * t), strict=True))
    band_sums = materialize(
        sales.filter(money.is_in_range() & money.has_list_price())
        .withColumns({**_feature_columns(), "band": floor(y / BAND_WIDTH)})
        .groupBy("brand", "model", "color", "band")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    modal_bands = (
        band_sums.groupBy("brand", "model", "band")
        .agg(F.sum("n").alias("n"))
        .groupBy("brand", "model")
        .agg(max_by("band", struct("n", -col("band"))).alias("usual_band"))
    )
    weight = 1 / (1 + ((col("band") - col("usual_band")) / HALF_WEIGHT_BANDS) ** 4)
    return (
        lookup_join(band_sums, modal_bands, ["brand", "model"])
        .groupBy("brand", "model", "color")
        .agg(*(F.sum(weight * col(name)).alias(name) for name in _SUM_COLUMNS))
    )


def _feature_columns() -> dict[str, Column]:
    return {"brand": cars.brand(), "model": cars.clean_model(), "color": cars.color()}


def _years_since_2020() -> Column:
    return datediff("date", lit(date(2020, 1, 1))) / 365.25


def _discount_multiplier() -> Column:
    return 1 - coalesce(col("discount").cast("double"), lit(0.0)) / 100


def predict_sale_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a price model on sales before `cutoff`, save it, and score the remaining sales.

    The result includes actual and predicted prices, so it can also be used to evaluate the model.
    Pass an earlier run's `output_dir` as `model_dir` to reuse its model instead of training one.
    """
    sales = read_table(spark, data_dir, RAW_SALES).filter(money.is_in_range())
    if model_dir:
        model = read_table(spark, model_dir, PRICE_MODEL)
    else:
        fitted = fit_price_model(sales.filter(col("date") < cutoff))
        model = open_working_copy(spark, data_dir, output_dir).replace(
            PRICE_MODEL, fitted
        )
    predictions = with_predicted_price(sales.filter(col("date") >= cutoff), model)
    return predictions.select("id", "price", "predicted_price")
