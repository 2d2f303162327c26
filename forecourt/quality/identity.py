"""Identity resolution: group phones by shared names and match buyers to existing customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    overlay,
    sequence,
    transform,
    xxhash64,
)

from forecourt.functions import names, phones
from forecourt.operators.components import connected_components
from forecourt.operators.groups import first_per_key, union_by_name
from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import array_literal
from forecourt.schema import CUSTOMERS, RAW_SALES
from forecourt.scratch import materialize
from forecourt.session import run_concurrently
from forecourt.sources.warehouse import read_table, read_tables

# Rules for matching a buyer to a customer, highest priority first.
MATCH_RULES = (
    "exact",
    "respelled",
    "name_typo",
    "number_typo",
    "number_only",
    "name_only",
)

_MATCH_KEY = ["rule", "name_key", "number_key"]


def group_phones(sales: DataFrame) -> DataFrame:
    """Assign each phone to a connected component of phones linked by shared names.

    A phone's node id is its lowest sale id, and it is linked only to the lowest node for each of its
    names. A name with n phones therefore produces n edges instead of n^2, with the same connectivity.
    """
    buyers = materialize(
        sales.filter(col("phone").rlike("[0-9]"))
        .groupBy("phone", "person_name")
        .agg(F.min("id").alias("first_id"), count("*").alias("sales"))
    )
    nodes = buyers.groupBy("phone").agg(
        F.min("first_id").alias("node"), F.sum("sales").alias("sales")
    )
    named_buyers = buyers.filter(col("person_name") != "").select(
        "phone", "person_name"
    )
    name_nodes = materialize(
        lookup_join(named_buyers, nodes, ["phone"]).select("person_name", "node")
    )
    hubs = name_nodes.groupBy("person_name").agg(
        F.min("node").alias("hub"), count("*").alias("phones")
    )
    edges = lookup_join(
        name_nodes, hubs.filter(col("phones") > 1), ["person_name"]
    ).select("node", "hub")

    members = materialize(
        nodes.join(connected_components(edges), "node", "left").select(
            "phone", "sales", coalesce("root", "node").alias("group_id")
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_phones"), F.sum("sales").alias("group_sales")
    )
    return lookup_join(members, groups, ["group_id"]).select("phone", *groups.columns)


def match_buyers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each distinct name and phone pair in `sales` to the most likely customer, if any.

    Name comparison ignores case, accents, punctuation and word order, and phone comparison uses only
    the digits. `match_rule` is the first of these rules that applies:

    - `exact`: the raw name and phone are identical;
    - `respelled`: same name and number after normalization;
    - `name_typo`: same number, and the names match after deleting at most one letter from each;
    - `number_typo`: same name, and the numbers match after deleting at most one digit from each;
    - `number_only`: same number but a different name, as in a household or business;
    - `name_only`: the buyer has no number, and exactly one customer has the name.

    Every rule is an equi-join, and customers are first deduplicated to one row per join key, keeping
    the lowest id and the number of `candidates`. This avoids pairwise comparisons within a group,
    so the cost stays linear even if a skewed number or name has millions of rows.
    """
    buyers = sales.groupBy("person_name", "phone").agg(
        F.min("id").alias("first_sale_id"), count("*").alias("sale_count")
    )
    buyers, normalized_customers = run_concurrently(
        sales.sparkSession,
        lambda: materialize(_with_normalized_identity(buyers)),
        lambda: materialize(
            _with_normalized_identity(
                customers.select("customer_id", "person_name", "phone")
            )
        ),
    )
    buyer_keys, customer_keys = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            _build_match_keys(
                buyers, "first_sale_id", normalized_customers, col("number") == ""
            )
        ),
        lambda: materialize(
            _deduplicate_match_keys(
                _build_match_keys(
                    normalized_customers, "customer_id", buyers, lit(True)
                )
            )
        ),
    )
    matches = lookup_join(buyer_keys, customer_keys, _MATCH_KEY).select(
        "first_sale_id", "rule", "customer_id", "candidates"
    )
    best_matches = materialize(
        first_per_key(matches, ["first_sale_id"], ["rule", "customer_id", "candidates"])
    )
    customer_details = normalized_customers.selectExpr(
        "customer_id", "person_name AS customer_name", "phone AS customer_phone"
    )
    return buyers.join(
        lookup_join(best_matches, customer_details, ["customer_id"]),
        "first_sale_id",
        "left",
    ).select(
        "person_name",
        "phone",
        "first_sale_id",
        "sale_count",
        "customer_id",
        get(array_literal(MATCH_RULES, "string"), "rule").alias("match_rule"),
        "candidates",
        "customer_name",
        "customer_phone",
    )


def _deduplicate_match_keys(keys: DataFrame) -> DataFrame:
    """Keep the lowest customer id and candidate count per key, dropping ambiguous `name_only` keys."""
    deduplicated = keys.groupBy(*_MATCH_KEY).agg(
        F.min("customer_id").alias("customer_id"), count("*").alias("candidates")
    )
    return deduplicated.filter(
        (col("rule") != MATCH_RULES.index("name_only")) | (col("candidates") == 1)
    )


def _with_normalized_identity(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "name": names.sort_words(names.normalize_name("person_name")),
            "number": phones.normalize_phone(),
        }
    )


def _build_match_keys(
    df: DataFrame, id_column: str, other_df: DataFrame, allow_name_only: Column
) -> DataFrame:
    """Build the join keys for matching each row of `df` against `other_df` under every rule."""
    name = col("name")
    number = col("number")
    empty_key = lit("")
    has_name, has_number = name != "", number != ""
    complete_df = df.filter(has_name & has_number)

    def select_keys(
        rule: str, source_df: DataFrame, name_key: Column, number_key: Column
    ) -> DataFrame:
        return source_df.select(
            id_column,
            lit(MATCH_RULES.index(rule)).alias("rule"),
            name_key.alias("name_key"),
            number_key.alias("number_key"),
        )

    name_variants = _explode_deletion_variants(complete_df, "name", other_df, "number")
    number_variants = _explode_deletion_variants(
        complete_df, "number", other_df, "name"
    )
    return union_by_name(
        [
            select_keys(
                "exact",
                df.filter(has_name | has_number),
                col("person_name"),
                col("phone"),
            ),
            select_keys("respelled", complete_df, name, number),
            select_keys("name_typo", name_variants, col("shortened"), number),
            select_keys("number_typo", number_variants, name, col("shortened")),
            select_keys("number_only", df.filter(has_number), empty_key, number),
            select_keys(
                "name_only", df.filter(has_name & allow_name_only), name, empty_key
            ),
        ]
    )


def _explode_deletion_variants(
    df: DataFrame, text_column: str, other_df: DataFrame, blocking_key: str
) -> DataFrame:
    """Emit a row for the `text_column` value and each single-character deletion, hashed as `shortened`.

    Rows are kept only if `other_df` has a different value for the same `blocking_key` and its longest
    value for that key is at most one character shorter, since no other row could gain a match.
    """
    text_hash = xxhash64(text_column)
    length = F.length(text_column)
    block_stats = other_df.groupBy(blocking_key).agg(
        F.min(text_hash).alias("lowest"),
        F.max(text_hash).alias("highest"),
        F.max(length).alias("longest"),
    )
    has_different_value = (text_hash != col("lowest")) | (text_hash != col("highest"))

    def hash_deletion_variant(position: Column) -> Column:
        return F.hex(
            xxhash64(names.sort_words(overlay(text_column, lit(""), position, 1)))
        )

    variant_hashes = transform(sequence(lit(1), length + 1), hash_deletion_variant)
    return (
        lookup_join(df, block_stats, [blocking_key])
        .filter(has_different_value & (length <= col("longest") + 1))
        .withColumn("shortened", explode(array_distinct(variant_hashes)))
    )


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phones that are linked, directly or transitively, by shared buyer names.

    A group with multiple phones indicates one person with several numbers, or a common name. Phones
    with no digits are excluded, and empty names do not create links.
    """
    return group_phones(read_table(spark, data_dir, RAW_SALES))


def match_customers_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buyers in the flat sales to existing customers, allowing for typos and spelling variants."""
    return match_buyers(*read_tables(spark, data_dir, RAW_SALES, CUSTOMERS))
