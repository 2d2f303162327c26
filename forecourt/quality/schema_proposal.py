"""Propose a third-normal-form schema from the functional dependencies observed in a flat table.

The first pass over the data finds candidate keys and prunes most column pairs. The second computes
exact metrics for the remaining pairs. The schema is derived from those metrics, one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    posexplode,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from forecourt.operators.skew import estimate_task_count
from forecourt.quality.profiles import measure_dependencies, sale_attributes
from forecourt.schema import RAW_SALES, Field, Table
from forecourt.sources.literals import create_literal_df
from forecourt.sources.warehouse import read_table

PROPOSAL = Table(
    "schema_proposal",
    (
        Field("table_name", "string"),
        Field("column_name", "string"),
        Field("in_key", "boolean"),
        Field("parent_table", "string", required=False),
        Field("table_rows", "bigint"),
        Field("agreement", "double", required=False),
        Field("violating_rows", "bigint", required=False),
    ),
)

# Expected pairwise agreement when about one entry in thirteen is mistyped.
MIN_AGREEMENT = 0.85
# A near-unique column trivially determines every other column, so require enough repeated values.
MIN_COVERAGE = 0.75

DependencyMetrics = Mapping[tuple[str, str], Row]


@dataclass
class Dimension:
    """A proposed dimension table: its key columns and dependent attributes with their metrics."""

    name: str
    key: list[str]
    attributes: dict[str, Row]


def propose_schema(df: DataFrame, min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """Return one row per column of each proposed table, with the supporting dependency metrics.

    To tolerate data entry errors, a dependency is accepted if its `agreement`, rescaled so that chance
    is 0 and perfect agreement is 1, exceeds `min_agreement`. `violating_rows` counts the rows whose
    values normalization would overwrite.
    """
    column_stats = _screen_columns(df)
    row_count = max((stats.row_count for stats in column_stats.values()), default=0)
    candidate_keys = [
        name
        for name, stats in column_stats.items()
        if stats.non_null_values == row_count
    ]

    def meets_thresholds(
        determinant: str, dependent: str, agreement: float | None
    ) -> bool:
        baseline = column_stats[dependent].chance_agreement
        has_min_coverage = column_stats[determinant].coverage >= MIN_COVERAGE
        return has_min_coverage and agreement > baseline + min_agreement * (
            1 - baseline
        )

    pairs = [
        (a, b)
        for a, b in combinations(column_stats, 2)
        if meets_thresholds(a, b, column_stats[a].ceilings[b])
        or meets_thresholds(b, a, column_stats[b].ceilings[a])
    ]
    dependencies = {
        pair: metrics
        for pair, metrics in _collect_dependency_metrics(df, pairs).items()
        if meets_thresholds(*pair, metrics.agreement)
    }
    dimensions = _group_into_dimensions(dependencies)
    _widen_keys(df, dimensions)
    return create_literal_df(
        df.sparkSession,
        PROPOSAL,
        _generate_proposal_rows(dimensions, df.columns, candidate_keys[:1], row_count),
    )


def _screen_columns(df: DataFrame) -> dict[str, Row]:
    """Collect each column's statistics and upper bounds (`ceilings`) on its agreement as a determinant.

    `coverage` is the fraction of rows with a repeated value, as only those can test a dependency.
    Each upper bound is the agreement on one bit of the dependent column's hash, which always matches
    for equal values. This needs a single counter per group and avoids grouping by column pairs.
    """
    columns = df.columns
    # Each task holds counters for every distinct value, which can be many times its input file size.
    if (
        task_count := estimate_task_count(df.sparkSession, df.count() * len(columns))
    ) > 1:
        df = df.repartition(task_count, xxhash64(spark_partition_id(), *columns))
    values = posexplode(array(*(col(name).cast("string") for name in columns)))
    hash_bits = array(*(xxhash64(name) < 0 for name in columns))
    set_bit_counts = array(*(count_if(col("bits")[i]) for i in range(len(columns))))
    groups = (
        df.select("*", hash_bits.alias("bits"))
        .select("bits", values.alias("number", "value"))
        .groupBy("number", "value")
        .agg(count("*").alias("size"), set_bit_counts.alias("ones"))
    )

    size = col("size")

    def agreement_upper_bound(set_bit_count: Column) -> Column:
        return avg(
            1
            - try_divide(
                2.0 * set_bit_count * (size - set_bit_count), size * (size - 1.0)
            )
        )

    stats_df = groups.groupBy("number").agg(
        F.sum(size).alias("row_count"),
        (F.sum(F.pow(size, 2)) / F.pow(F.sum(size), 2)).alias("chance_agreement"),
        count("value").alias("non_null_values"),
        (1 - count_if(size == 1) / F.sum(size)).alias("coverage"),
        struct(
            *(
                agreement_upper_bound(col("ones")[i]).alias(c)
                for i, c in enumerate(columns)
            )
        ).alias("ceilings"),
    )
    return {columns[stats.number]: stats for stats in sorted(stats_df.collect())}


def _collect_dependency_metrics(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DependencyMetrics:
    metric_rows = measure_dependencies(df, pairs).collect() if pairs else []
    return {(row.determinant, row.dependent): row for row in sorted(metric_rows)}


def _group_into_dimensions(dependencies: DependencyMetrics) -> dict[str, Dimension]:
    """Assign each column to its lowest-cardinality determinant to eliminate transitive dependencies.

    If two columns determine each other, the determinant with higher agreement becomes the key.
    """

    def is_preferred_direction(determinant: str, dependent: str) -> bool:
        forward = dependencies[determinant, dependent]
        reverse = dependencies.get((dependent, determinant))
        return not reverse or (forward.agreement, dependent) > (
            reverse.agreement,
            determinant,
        )

    dimensions: dict[str, Dimension] = {}
    key_by_column: dict[str, str] = {}
    for (key, column), metrics in sorted(
        dependencies.items(), key=lambda item: item[1].group_count
    ):
        if (
            column not in key_by_column
            and is_preferred_direction(key, column)
            and _find_root(key_by_column, key) != column
        ):
            key_by_column[column] = key
            dimension = dimensions.setdefault(key, Dimension(f"dim_{key}", [key], {}))
            dimension.attributes[column] = metrics
    return dimensions


def _find_root(key_by_column: Mapping[str, str], column: str) -> str:
    while column in key_by_column:
        column = key_by_column[column]
    return column


def _widen_keys(df: DataFrame, dimensions: Mapping[str, Dimension]) -> None:
    """Form a composite key with a parent's key if that more than halves the dimension's violations.

    This detects names that are unique only within their parent, such as model names within a brand.
    """
    candidates = {
        f"{parent}+{key_column}": (dimension, parent)
        for key_column, dimension in dimensions.items()
        for parent in dimension.attributes
        if parent in dimensions and len(dimension.attributes) > 1
    }
    composite_keys = {
        name: to_json(struct(parent, *d.key))
        for name, (d, parent) in candidates.items()
    }
    pairs = [
        (name, a)
        for name, (d, parent) in candidates.items()
        for a in d.attributes
        if a != parent
    ]
    metrics_by_pair = _collect_dependency_metrics(df.withColumns(composite_keys), pairs)

    for name, (dimension, parent) in candidates.items():
        new_attributes = {
            a: metrics_by_pair[name, a] for a in dimension.attributes if a != parent
        }
        violations_before = sum(
            dimension.attributes[attribute].violating_rows
            for attribute in new_attributes
        )
        violations_after = sum(
            metrics.violating_rows for metrics in new_attributes.values()
        )
        if len(dimension.key) == 1 and 2 * violations_after < violations_before:
            dimension.key, dimension.attributes = [
                parent,
                *dimension.key,
            ], new_attributes


def _generate_proposal_rows(
    dimensions: Mapping[str, Dimension],
    columns: Sequence[str],
    fact_key: list[str],
    fact_count: int,
) -> Iterator[tuple]:
    """Yield proposal rows for the dimensions, then for a fact table with the remaining columns."""

    def get_parent_table(column: str, table: Dimension) -> str | None:
        parent = dimensions.get(column)
        return parent.name if parent and parent is not table else None

    moved_columns = set()
    for key_column, table in dimensions.items():
        row_count = next(iter(table.attributes.values())).group_count
        for column in table.key:
            yield table.name, column, True, get_parent_table(
                column, table
            ), row_count, None, None
        for column, metrics in table.attributes.items():
            metric_values = metrics.agreement, metrics.violating_rows
            yield table.name, column, False, get_parent_table(
                column, table
            ), row_count, *metric_values
        moved_columns |= {*table.key, *table.attributes} - {key_column}

    for column in (name for name in columns if name not in moved_columns):
        parent = dimensions.get(column)
        for fact_column in parent.key if parent else [column]:
            yield "facts", fact_column, fact_column in fact_key, parent and parent.name, fact_count, None, None


def propose_normalized_schema(
    spark: SparkSession, data_dir: str, min_agreement: float = MIN_AGREEMENT
) -> DataFrame:
    """Discover keys and dependencies in the flat sales, and propose dimensions and a fact table."""
    return propose_schema(
        sale_attributes(read_table(spark, data_dir, RAW_SALES)), min_agreement
    )
