"""Recommend car models based on recent popularity and customer brand loyalty.

Most customers own one or two cars, which is too sparse for matrix factorization. Instead, a simple
generative model is used: a customer picks a brand by market share, weighted towards previously
purchased brands (a Pólya urn), then picks a model by its recent popularity within that brand. The
loyalty weight is estimated from customers who own multiple models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    try_divide,
)

from forecourt.learning import DEFAULT_CUTOFF
from forecourt.operators.groups import union_by_name
from forecourt.operators.joins import lookup_join
from forecourt.operators.sequences import with_row_numbers
from forecourt.operators.skew import estimate_task_count
from forecourt.schema import FACTS, MODELS
from forecourt.scratch import materialize
from forecourt.snowflake import join_dimensions
from forecourt.sources.warehouse import read_tables

# Half-life of a purchase's contribution to a model's popularity.
HALF_LIFE_DAYS = 365
MIN_WEIGHT = 1e-6
MAX_LOYALTY = 0.99


def recommend(
    facts: DataFrame, models: DataFrame, cutoff: date, places: int
) -> DataFrame:
    """Return the top `places` models each customer does not own, using facts before `cutoff`.

    Avoids a cross join of customers with the catalog. For a customer who owns k models, the top
    recommendations are always within the first `places` + k of the overall ranking or of their
    own brands' rankings, so scoring only those candidates gives an exact result.
    """
    age_days = datediff(lit(cutoff), F.max("sale_date"))
    owned_models = materialize(
        join_dimensions(facts.filter(col("sale_date") < cutoff), models)
        .groupBy("customer_id", "brand_id", "model_id")
        .agg((F.pow(0.5, age_days / HALF_LIFE_DAYS) + MIN_WEIGHT).alias("weight"))
    )
    catalog = materialize(_rank_models(owned_models))
    customer_brand_counts = owned_models.groupBy("customer_id", "brand_id").agg(
        count("*").alias("owned")
    )
    customer_counts = owned_models.groupBy("customer_id").agg(count("*").alias("owned"))

    def get_candidates(
        customers: DataFrame, rank_col: str, group_keys: Sequence[str]
    ) -> DataFrame:
        ranks = customers.withColumn(
            rank_col, explode(sequence(lit(1), col("owned") + places))
        )
        return lookup_join(ranks, catalog, [*group_keys, rank_col])

    loyalty_boost = 1 + _loyalty_odds(customer_brand_counts, catalog) * col(
        "owned"
    ) / col("brand_share")
    candidates = union_by_name(
        [
            get_candidates(customer_counts, "overall_rank", []).withColumn(
                "score", col("share")
            ),
            get_candidates(
                customer_brand_counts, "brand_rank", ["brand_id"]
            ).withColumn("score", col("share") * loyalty_boost),
            owned_models.withColumn("is_owned", lit(True)),
        ]
    )
    # Each owned model contributes one row, plus at most `places` + 1 candidates from each ranking.
    num_partitions = estimate_task_count(
        facts.sparkSession, owned_models.count() * (2 * places + 3)
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "model_id")
    return (
        candidates.repartition(num_partitions, "customer_id")
        .groupBy("customer_id", "model_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(isnull("is_owned"))
        .select(
            "customer_id", row_number().over(rank_window).alias("place"), "model_id"
        )
        .filter(col("place") <= places)
    )


def _rank_models(owned_models: DataFrame) -> DataFrame:
    """Compute each sold model's recency-weighted `share`, brand share, and overall and brand ranks."""
    popularity = materialize(
        owned_models.groupBy("brand_id", "model_id").agg(
            F.sum("weight").alias("weight")
        )
    )
    share = col("weight") / popularity.agg(F.sum("weight")).scalar()
    shares = popularity.withColumns(
        {"share": share, "descending": (share * -1e15).cast("bigint")}
    )
    brand_window = Window.partitionBy("brand_id")
    return with_row_numbers(shares, ["descending", "model_id"], "overall_rank").select(
        "brand_id",
        "model_id",
        "share",
        "overall_rank",
        F.sum("share").over(brand_window).alias("brand_share"),
        row_number()
        .over(brand_window.orderBy("overall_rank"))
        .cast("bigint")
        .alias("brand_rank"),
    )


def _loyalty_odds(customer_brand_counts: DataFrame, catalog: DataFrame) -> float:
    """Estimate the odds that a purchase is driven by brand loyalty rather than market share.

    Compares how often two of a customer's models share a brand with the rate expected by chance.
    """
    owned = col("owned")
    same_brand_rate = try_divide(
        F.sum(owned * (owned - 1)), F.sum(owned) * (F.sum(owned) - 1)
    )
    customer_rates = customer_brand_counts.groupBy("customer_id").agg(
        same_brand_rate.alias("same_brand")
    )
    observed_rate = customer_rates.agg(avg("same_brand")).first()[0]
    expected_rate = catalog.agg(F.sum(col("share") * col("brand_share"))).first()[0]
    if observed_rate is None or observed_rate <= expected_rate:
        return 0.0
    loyalty = min((observed_rate - expected_rate) / (1 - expected_rate), MAX_LOYALTY)
    return loyalty / (1 - loyalty)


def recommend_models(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, places: int = 5
) -> DataFrame:
    """Recommend the top `places` models each customer has not purchased, ranked by score."""
    return recommend(*read_tables(spark, data_dir, FACTS, MODELS), cutoff, places)
