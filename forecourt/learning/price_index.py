"""A monthly price index adjusted for the mix of models sold.

The index is the least-squares fit of log list price = model effect + month effect. Spark aggregates
the facts to one cell per model and month, and demeaning by model removes the model fixed effects.
This leaves a linear system with one unknown per month, solved by conjugate gradients. Only
totals per month, or per pair of months, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from forecourt.functions import money
from forecourt.functions.dates import month_index, month_start
from forecourt.operators.skew import array_literal
from forecourt.schema import FACTS
from forecourt.scratch import materialize
from forecourt.sources.warehouse import read_table

# Precompute the matrix (8 MB) for up to this many months. Above that, each iteration is a Spark job.
MAX_MATRIX_MONTHS = 1000
MAX_STEPS_PER_MONTH = 10
TOLERANCE = 1e-13

# Takes one value per month, averages it over each model's sales, and sums those model means
# over each month's sales.
Smoother = Callable[[np.ndarray], np.ndarray]


def fit_price_index(
    facts: DataFrame, max_matrix_months: int = MAX_MATRIX_MONTHS
) -> DataFrame:
    """Fit a monthly `price_index` with the first month as base 100.

    The index is null for months not connected to the base month by a chain of shared models.
    """
    log_list_price = log(
        col("price").cast("double") / (1 - col("discount").cast("double") / 100)
    )
    cells = materialize(
        facts.filter(money.is_in_range() & money.has_list_price())
        .groupBy("model_id", month_index("sale_date").alias("month"))
        .agg(count("*").alias("sales"), F.sum(log_list_price).alias("log_total"))
    )
    # One row per calendar month.
    monthly_totals = (
        cells.withColumn(
            "excess", col("log_total") - _expected_cell_total(col("log_total"))
        )
        .groupBy("month")
        .agg(F.sum("sales").alias("sales"), F.sum("excess").alias("excess"))
        .toArrow()
        .sort_by("month")
    )
    months, sales, demeaned_totals = (
        column.to_numpy() for column in monthly_totals.columns
    )

    effects = np.zeros(0)
    if len(months):
        build_smoother = (
            _build_matrix_smoother
            if len(months) <= max_matrix_months
            else _build_spark_smoother
        )
        effects = _solve_month_effects(
            build_smoother(cells, months), sales, demeaned_totals
        )
    index = pa.array(100 * np.exp(effects), mask=np.isnan(effects))
    return facts.sparkSession.createDataFrame(
        monthly_totals.append_column("price_index", index)
    ).select(
        month_start("month").alias("month_start"),
        col("sales").alias("sale_count"),
        "price_index",
    )


def _expected_cell_total(cell_total: Column) -> Column:
    """Return the cell's sale count multiplied by its model's mean value per sale."""
    model_window = Window.partitionBy("model_id")
    return (
        col("sales")
        * F.sum(cell_total).over(model_window)
        / F.sum("sales").over(model_window)
    )


def _build_spark_smoother(cells: DataFrame, months: np.ndarray) -> Smoother:
    first_month = int(months[0])

    def smooth(values: np.ndarray) -> np.ndarray:
        dense_values = np.zeros(months[-1] - first_month + 1)
        dense_values[months - first_month] = values
        value = get(
            array_literal(dense_values.tolist(), "double"), col("month") - first_month
        )
        smoothed = cells.select(
            "month", _expected_cell_total(col("sales") * value).alias("value")
        )
        return (
            smoothed.groupBy("month")
            .sum("value")
            .toArrow()
            .sort_by("month")[1]
            .to_numpy()
        )

    return smooth


def _build_matrix_smoother(cells: DataFrame, months: np.ndarray) -> Smoother:
    """Build a smoother backed by a precomputed month-by-month matrix.

    Entry (i, j) sums, over the sales in month i, the share of that model's sales made in month j.
    """
    model_sales = cells.groupBy("model_id").agg(
        map_from_entries(collect_list(struct("month", "sales"))).alias("sold"),
        F.sum("sales").alias("total"),
    )
    shares = transform(
        array_literal(months.tolist(), "int"),
        lambda month: coalesce(try_element_at("sold", month), lit(0)) / col("total"),
    )
    matrix_rows = (
        model_sales.withColumn("shares", array_to_vector(shares))
        .select("shares", explode("sold").alias("month", "sales"))
        .groupBy("month")
        .agg(Summarizer.sum(col("shares"), col("sales")))
    )
    rows_by_month = dict(matrix_rows.collect())
    return np.array([rows_by_month[month].toArray() for month in months]).dot


def _solve_month_effects(
    smooth: Smoother, sales: np.ndarray, demeaned_totals: np.ndarray
) -> np.ndarray:
    """Solve `sales * x - smooth(x) = demeaned_totals` with `x[0] = 0`; NaN for disconnected months."""
    connected = np.arange(len(sales)) == 0
    while (reachable := smooth(connected.astype(float)) > 0).sum() > connected.sum():
        connected = reachable
    free_mask = connected & (np.arange(len(sales)) > 0)

    effects = np.zeros(len(sales))
    residual = demeaned_totals * free_mask
    direction = residual / sales
    error = residual @ direction
    for _ in range(MAX_STEPS_PER_MONTH * len(sales)):
        if error <= TOLERANCE**2 * sales.sum():
            return np.where(connected, effects, np.nan)
        matvec = (sales * direction - smooth(direction)) * free_mask
        step_size = error / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        error, previous_error = residual @ (residual / sales), error
        direction = residual / sales + error / previous_error * direction
    raise ArithmeticError("the price index did not converge")


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly list price index from price changes within each model.

    Unlike a simple monthly mean, the index does not rise when sales shift to more expensive models.
    """
    return fit_price_index(read_table(spark, data_dir, FACTS))
