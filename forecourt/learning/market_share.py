"""Long-run market share: the stationary distribution of customers' brand transitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from forecourt.operators.joins import lookup_join
from forecourt.reports.customers import count_brand_transitions
from forecourt.schema import BRANDS, FACTS, MODELS
from forecourt.scratch import materialize
from forecourt.sources.warehouse import read_tables

# Iterate on the driver for up to this many brand pairs. Above that, each iteration is a Spark join.
MAX_LOCAL_PAIRS = 100_000
TOLERANCE = 1e-12


def compute_stationary_shares(
    transitions: DataFrame,
    damping: float = 0.85,
    max_local_pairs: int = MAX_LOCAL_PAIRS,
) -> DataFrame:
    """Compute each brand's `long_run_share` from `count_brand_transitions` by power iteration.

    A buyer follows the observed transitions with probability `damping`. Otherwise, or if the
    current brand has no outgoing transitions, the next brand is chosen uniformly at random.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_brand"))
    # First purchases aren't transitions. Keep them with zero flow so every brand appears as a target.
    is_transition = isnotnull("from_brand")
    edges = materialize(
        transitions.select(
            coalesce("from_brand", "to_brand").alias("brand"),
            "to_brand",
            when(is_transition, damping * col("moves") / total_outgoing)
            .otherwise(0.0)
            .alias("flow"),
        )
    )
    return (
        _power_iterate_locally(edges)
        if edges.count() <= max_local_pairs
        else _power_iterate_on_spark(edges)
    )


def _power_iterate_locally(edges: DataFrame) -> DataFrame:
    table = edges.toArrow()
    brands, target_idx = np.unique(table["to_brand"].to_numpy(), return_inverse=True)
    source_idx = np.searchsorted(brands, table["brand"].to_numpy())
    edge_weights = table["flow"].to_numpy()

    uniform_shares = np.ones(len(brands)) / len(brands)
    shares, delta = uniform_shares, 1.0
    while delta > TOLERANCE:
        inflow = np.bincount(target_idx, shares[source_idx] * edge_weights)
        shares, previous_shares = inflow + (1 - inflow.sum()) * uniform_shares, shares
        delta = np.abs(shares - previous_shares).sum()
    result = pa.table(
        {"brand": pa.array(brands, pa.string()), "long_run_share": shares}
    )
    return edges.sparkSession.createDataFrame(result)


def _power_iterate_on_spark(edges: DataFrame) -> DataFrame:
    brands = edges.select(col("to_brand").alias("brand")).distinct()
    uniform_share = 1 / brands.count()
    shares = brands.withColumn("share", lit(uniform_share))
    delta = 1.0
    while delta > TOLERANCE:
        inflow = materialize(
            lookup_join(edges, shares, ["brand"])
            .groupBy(col("to_brand").alias("brand"))
            .agg(F.sum(col("share") * col("flow")).alias("inflow"))
            .join(shares, "brand")
        )
        new_share = (
            col("inflow") + (1 - inflow.agg(F.sum("inflow")).first()[0]) * uniform_share
        )
        delta = inflow.agg(F.sum(F.abs(new_share - col("share")))).first()[0]
        shares = inflow.select("brand", new_share.alias("share"))
    return shares.withColumnRenamed("share", "long_run_share")


def brand_long_run_share(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Estimate each brand's long-run market share, assuming observed switching rates persist.

    A brand whose long-run share exceeds its current share is gaining more customers than it loses.
    """
    transitions = count_brand_transitions(
        *read_tables(spark, data_dir, FACTS, MODELS, BRANDS)
    )
    return compute_stationary_shares(transitions, damping)
