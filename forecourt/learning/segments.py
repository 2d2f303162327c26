"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, log

from forecourt.functions import money
from forecourt.schema import FACTS
from forecourt.scratch import materialize
from forecourt.sources.warehouse import read_table


def build_rfm_profiles(facts: DataFrame) -> DataFrame:
    """Compute each customer's recency, sale count and average price from paid sales.

    Recency is the number of days from the customer's last paid sale to the latest one overall.
    """
    paid_sales = facts.filter(col("price") > 0)
    latest_sale_date = paid_sales.agg(F.max("sale_date")).scalar()
    profiles = paid_sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_date"),
        count("*").alias("sale_count"),
        money.mean("price").alias("avg_price"),
    )
    recency = datediff(latest_sale_date, "last_date").alias("recency_days")
    return profiles.select("customer_id", recency, "sale_count", "avg_price")


def with_segments(profiles: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Add a k-means `segment` column, after log-transforming counts and prices and standardizing all features."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    raw_features = array(
        col("recency_days").cast("double"), log("sale_count"), log("avg_price")
    )
    features_df = profiles.withColumn("measures", array_to_vector(raw_features))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    model = KMeans(k=segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        scaled_df
    )
    return model.transform(scaled_df).select(*profiles.columns, "segment")


def segment_customers(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers into `segments` groups by purchasing behavior, for targeted marketing."""
    return with_segments(
        build_rfm_profiles(read_table(spark, data_dir, FACTS)), segments
    )
