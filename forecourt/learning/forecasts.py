"""Forecast monthly sales per brand.

Each brand's linear trend is fitted to its yearly totals, so seasonality cannot bias it. Seasonal
factors are pooled across brands, since a small brand's monthly counts are mostly noise.
Both are computed from sums of monthly counts, so all brands are fitted at once.

The full history is used. A year's weight decays with age and scales with the peak yearly sales
reached by then, so a start-up year or a few outlier dates have little effect on the trend.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
)

from forecourt.functions.dates import month_index
from forecourt.learning import DEFAULT_CUTOFF
from forecourt.operators.skew import array_literal
from forecourt.schema import BRANDS, FACTS, MODELS
from forecourt.scratch import materialize
from forecourt.snowflake import join_dimensions
from forecourt.sources.warehouse import read_tables

# Exponential decay factor applied to a year's weight for each year of age.
YEARLY_DECAY = 0.8
# Regularizes the slope when nearly all the weight is on one year; in years squared.
SLOPE_PRIOR = 0.02
# Shrinkage prior: a calendar month with about this many sales keeps half its seasonal effect.
SEASON_PRIOR_SALES = 25


def monthly_sales(
    facts: DataFrame, models: DataFrame, brands: DataFrame, start: date
) -> DataFrame:
    """Count `sales` per brand and `month`, an offset that is 0 in the month of `start` and negative before."""
    month = month_index("sale_date") - month_index(lit(start))
    model_counts = facts.groupBy("model_id", month.alias("month")).count()
    return (
        join_dimensions(model_counts, models, brands)
        .groupBy("brand", "month")
        .agg(F.sum("count").alias("sales"))
    )


def forecast_year(history: DataFrame, decay: float = YEARLY_DECAY) -> DataFrame:
    """Return `forecast_sales` per brand for months 0 to 11. `history` must end before month 0."""
    month, sales = col("month"), col("sales")
    year = floor(month / 12)
    weights = _compute_year_weights(history, year, decay)
    num_years = len(weights)
    weight = get(
        array_literal(weights.tolist(), "double"), (year + num_years).cast("int")
    )

    # Fit weighted least squares to the yearly totals, with time centered on the weighted mean year.
    mean_year = float(np.average(np.arange(-num_years, 0), weights=weights))
    sum_squares = float(
        weights @ ((np.arange(-num_years, 0) - mean_year) ** 2 + SLOPE_PRIOR)
    )
    coefficients = history.groupBy("brand").agg(
        (F.sum(weight * sales) / float(weights.sum())).alias("level"),
        (F.sum(weight * sales * (year - mean_year)) / sum_squares).alias("slope"),
    )
    centered_time = (month + 0.5) / 12 - (mean_year + 0.5)
    trend = greatest((col("level") + col("slope") * centered_time) / 12, lit(0.0))
    fitted = coefficients.withColumn(
        "month", explode(sequence(lit(-12 * num_years), lit(11)))
    ).select("brand", "month", pmod(month, 12).alias("season"), trend.alias("trend"))

    observed = F.sum(weight * coalesce(sales, lit(0)))
    expected = F.sum(weight * col("trend"))
    seasonal_factors = (
        fitted.filter(month < 0)
        .join(history, ["brand", "month"], "left")
        .groupBy("season")
        .agg(
            ((observed + SEASON_PRIOR_SALES) / (expected + SEASON_PRIOR_SALES)).alias(
                "swing"
            )
        )
    )
    return (
        fitted.filter(month >= 0)
        .join(seasonal_factors, "season")
        .select("brand", "month", (col("trend") * col("swing")).alias("forecast_sales"))
    )


def _compute_year_weights(history: DataFrame, year: Column, decay: float) -> np.ndarray:
    """Return a weight of at most 1 for each year from the first sale until the forecast starts."""
    if not 0 < decay <= 1:
        raise ValueError("the decay must be above 0 and at most 1")
    totals = dict(history.groupBy(year).sum("sales").collect()) or {-1: 1}
    years = np.arange(min(totals), 0)
    weights = np.maximum.accumulate([totals.get(y, 0) for y in years]) * decay ** (
        -1.0 - years
    )
    return weights / weights.max()


def forecast_brand_sales(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    decay: float = YEARLY_DECAY,
) -> DataFrame:
    """Return forecast and actual sales per brand for twelve months from the `cutoff` month."""
    start = cutoff.replace(day=1)
    sales = materialize(
        monthly_sales(*read_tables(spark, data_dir, FACTS, MODELS, BRANDS), start)
    )
    forecast = forecast_year(sales.filter(col("month") < 0), decay)
    return forecast.join(sales, ["brand", "month"], "left").select(
        "brand",
        add_months(lit(start), "month").alias("month_start"),
        coalesce("sales", lit(0)).alias("actual_sales"),
        "forecast_sales",
    )
