"""Predict the probability that a customer makes a repeat purchase within a year.

The model is trained on customer features as of one year before the cutoff, with labels from the
following year, and then scores the features as of the cutoff. Data on or after the cutoff is not
used for training or scoring.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    months_between,
    when,
)

from forecourt.learning import DEFAULT_CUTOFF
from forecourt.schema import FACTS
from forecourt.scratch import materialize
from forecourt.sources.warehouse import read_table

FEATURES = ("past_sales", "sales_last_year", "months_since_last", "months_since_first")


def build_customer_features(facts: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute each customer's `FEATURES` before `as_of_date` and a `bought_again` label for the next year."""
    sale_date = col("sale_date")
    is_past = sale_date < as_of_date

    def months_since(event_date: Column) -> Column:
        return floor(months_between(as_of_date, event_date))

    return (
        facts.filter(sale_date < add_months(as_of_date, 12))
        .groupBy("customer_id")
        .agg(
            count_if(is_past).alias("past_sales"),
            count_if(is_past & (sale_date >= add_months(as_of_date, -12))).alias(
                "sales_last_year"
            ),
            months_since(F.max(when(is_past, sale_date))).alias("months_since_last"),
            months_since(F.min(sale_date)).alias("months_since_first"),
            bool_or(~is_past).alias("bought_again"),
        )
        .filter(col("past_sales") > 0)
    )


def score_repeat_purchases(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the output of `build_customer_features` at `cutoff` with a repeat purchase `probability`."""
    customer_features = build_customer_features(facts, lit(cutoff))
    # Aggregate customers with identical features and labels into one weighted example, so the
    # cost of a training iteration is roughly independent of the number of customers.
    training_df = materialize(
        build_customer_features(facts, add_months(lit(cutoff), -12))
        .groupBy(*FEATURES, col("bought_again").cast("double").alias("label"))
        .agg(count("*").alias("customers"))
    )
    label_counts = dict(training_df.groupBy("label").sum("customers").collect())
    if len(label_counts) < 2:
        base_rate = (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        return customer_features.withColumn("probability", lit(base_rate))

    feature_vector = array_to_vector(array(*map(log1p, FEATURES)))
    estimator = LogisticRegression(
        weightCol="customers", regParam=1e-3, maxIter=30, tol=1e-5
    )
    model = estimator.fit(training_df.withColumn("features", feature_vector))
    predictions = model.transform(
        customer_features.withColumn("features", feature_vector)
    )
    return predictions.select(
        *customer_features.columns,
        vector_to_array("probability")[1].alias("probability"),
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of purchasing in the year starting at `cutoff`.

    The scores rank customers for campaign targeting; `bought_again` is the actual outcome, for evaluation.
    """
    predictions = score_repeat_purchases(read_table(spark, data_dir, FACTS), cutoff)
    return predictions.select(
        "customer_id", "past_sales", "bought_again", "probability"
    )
