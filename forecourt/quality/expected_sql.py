"""Expected results of the checks, audits and profiles, as DuckDB SQL over the input tables."""

from collections.abc import Iterable
from itertools import permutations

from forecourt.functions.expected_sql import (
    BRAND_COUNTRIES,
    IS_IN_RANGE,
    MODEL,
    REQUIRED_COLUMNS,
    REVENUE,
    SALE_COLUMNS,
    PARSED_SALES,
    TEXT_TYPES,
    mean,
    typed,
    is_well_formed,
    year,
)


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(queries)


# Checks

CHECK_NOT_NULL = _union_all(
    f"""SELECT DISTINCT line_id, '{column}' AS column_name, batch_id
        FROM sale_feed WHERE {column} IS NULL""" for column in REQUIRED_COLUMNS
)

CHECK_PRIMARY_KEY = f"""
SELECT id, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS feed_rows,
       count(DISTINCT ({SALE_COLUMNS})) AS versions
FROM (SELECT *, true AS is_stored FROM raw_sales UNION ALL SELECT {SALE_COLUMNS}, false FROM sale_feed)
GROUP BY id HAVING id IS NULL OR count(*) > 1"""

CHECK_UNIQUE = _union_all(
    f"""SELECT '{table}' AS table_name, {id_column} AS row_id,
               min({id_column}) OVER (PARTITION BY {natural_key}) AS first_id,
               count(*) OVER (PARTITION BY {natural_key}) AS copies
        FROM {table} QUALIFY copies > 1"""
    for table, id_column, natural_key in (
        ("shop_countries", "country_id", "name"),
        ("shop_brands", "brand_id", "name"),
        ("shop_models", "model_id", "brand_id, model_name"),
        ("shop_colors", "color_id", "name"),
        ("shop_customers", "customer_id", "phone"),
    )
)

CHECK_FOREIGN_KEY = _union_all(
    f"""SELECT '{child}' AS table_name, '{foreign_key}' AS column_name, {id_column} AS row_id,
               {foreign_key} AS missing_id
        FROM {child} ANTI JOIN {parent} USING ({foreign_key})"""
    for child, id_column, foreign_key, parent in (
        ("shop_brands", "brand_id", "country_id", "shop_countries"),
        ("shop_models", "model_id", "brand_id", "shop_brands"),
        ("shop_sales", "sale_id", "customer_id", "shop_customers"),
        ("shop_sales", "sale_id", "model_id", "shop_models"),
        ("shop_sales", "sale_id", "color_id", "shop_colors"),
    )
)

CHECK_RANGE = _union_all(
    f"""SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name,
               CAST({column} AS DECIMAL(10,2)) AS bad_value
        FROM {table} WHERE {is_out_of_range}"""
    for table, id_column in (("raw_sales", "id"), ("shop_sales", "sale_id"))
    for column, is_out_of_range in (
        ("price", "price <= 0 OR price >= 10000000"),
        ("discount", "discount NOT BETWEEN 0 AND 100"),
    )
)

CHECK_COLUMN_TYPES = _union_all(
    f"""SELECT line_no, '{column}' AS column_name, {column} AS bad_value,
               if({column != "date"} AND {is_well_formed(column)}, 'overflow', 'format') AS reason
        FROM sale_texts WHERE {column} IS NOT NULL AND {typed(column)} IS NULL"""
    for column in TEXT_TYPES
)

CHECK_MAX_LENGTH = _union_all(
    f"""SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name,
               CAST(length(rtrim({text_expr}, ' ')) AS INTEGER) AS text_length, {max_length} AS max_length
        FROM {table} WHERE text_length > {max_length}"""
    for table, id_column, column, text_expr, max_length in (
        ("raw_sales", "id", "person_name", "person_name", 100),
        ("raw_sales", "id", "phone", "phone", 50),
        ("raw_sales", "id", "model_name", MODEL, 100),
        ("country_list", "entry_no", "name", "name", 50),
        ("brand_list", "entry_no", "name", "name", 50),
        ("color_list", "entry_no", "name", "name", 30),
    )
)

# Lookups

_SALES_WITH_LOOKUPS = f"""(
    SELECT *, brand IN (SELECT name FROM shop_brands) AS has_brand,
           color IN (SELECT name FROM shop_colors) AS has_color
    FROM {PARSED_SALES})"""

UNMATCHED_SALES = f"""
SELECT id, brand, color, price,
       CASE WHEN has_brand THEN 'color' WHEN has_color THEN 'brand' ELSE 'both' END AS reason
FROM {_SALES_WITH_LOOKUPS} WHERE NOT (has_brand AND has_color)"""

# DuckDB computes edit distance over bytes, so each pair's characters are first mapped to single bytes.
MISSING_LOOKUP_VALUES = f"""
WITH names AS (
    SELECT 'brand' AS kind, name FROM shop_brands UNION SELECT 'color', name FROM shop_colors),
missing AS (
    SELECT kind, name AS unknown_name, count(*) AS sale_count, {REVENUE} AS revenue
    FROM (SELECT unnest(['brand', 'color']) AS kind, unnest([brand, color]) AS name, price
          FROM {PARSED_SALES})
    ANTI JOIN names USING (kind, name) GROUP BY ALL),
pairs AS (
    SELECT kind, unknown_name, name,
           array_to_string(list_distinct(regexp_extract_all(lower(unknown_name || name), '(?s).')), '')
               AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM missing JOIN names USING (kind) WHERE abs(length(unknown_name) - length(name)) <= 2),
nearest AS (
    SELECT kind, unknown_name, first(name ORDER BY edits, name) AS suggestion
    FROM (SELECT *, levenshtein(translate(lower(unknown_name), letters, bytes),
                                translate(lower(name), letters, bytes)) AS edits FROM pairs)
    WHERE edits <= 2 GROUP BY ALL)
SELECT * FROM missing LEFT JOIN nearest USING (kind, unknown_name)"""

RECONCILE_BRAND_YEAR = f"""
SELECT brand, {year("date")} AS year, count(*) AS flat_rows,
       count(*) FILTER (NOT (has_brand AND has_color)) AS unmatched_rows,
       count(*) FILTER (has_brand AND has_color AND NOT {IS_IN_RANGE}) AS rejected_rows,
       count(*) FILTER (has_brand AND has_color AND {IS_IN_RANGE}) AS kept_rows,
       {mean()} AS flat_avg_price,
       {mean(f"if(has_brand AND has_color AND {IS_IN_RANGE}, price, NULL)")} AS kept_avg_price
FROM {_SALES_WITH_LOOKUPS} GROUP BY ALL"""

# Audits

PHONE_NAME_CONFLICTS = """
SELECT phone, count(DISTINCT person_name) AS name_count, count(*) AS sale_count,
       any_value(first_name) AS first_seen_name,
       first(person_name ORDER BY uses DESC, id) AS commonest_name,
       count(*) FILTER (person_name <> first_name) AS renamed_sales
FROM (SELECT *, first_value(person_name) OVER (PARTITION BY phone ORDER BY id) AS first_name,
             count(*) OVER (PARTITION BY phone, person_name) AS uses FROM raw_sales)
GROUP BY phone HAVING name_count > 1"""

MODEL_CONSUMPTION_CONFLICTS = f"""
SELECT brand, model_name, count(DISTINCT [gasoline_consumption]) AS value_count,
       count(*) AS sale_count, count(*) - count(gasoline_consumption) AS null_sales,
       first(gasoline_consumption ORDER BY id) AS first_consumption,
       first(gasoline_consumption ORDER BY uses DESC, id) AS commonest_consumption
FROM (SELECT *, count(*) OVER (PARTITION BY brand, model_name, gasoline_consumption) AS uses
      FROM {PARSED_SALES})
GROUP BY brand, model_name HAVING value_count > 1"""

BRAND_ORIGIN_AUDIT = f"""
SELECT brand, brand_origin, country AS stored_country, count(*) AS sale_count,
       min(date) AS first_date, max(date) AS last_date
FROM {PARSED_SALES} JOIN {BRAND_COUNTRIES} USING (brand)
WHERE brand_origin IS DISTINCT FROM country GROUP BY ALL"""

PRICE_OUTLIERS = f"""
WITH sales AS (
    SELECT id, brand, model_name, {year("date")} AS year, price FROM {PARSED_SALES} WHERE price > 0),
medians AS (
    SELECT brand, model_name, year, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM sales GROUP BY ALL)
SELECT * FROM sales JOIN medians USING (brand, model_name, year)
WHERE price > 3 * median_price OR 3 * price < median_price"""

UNUSED_DIMENSION_ROWS = """
WITH sold_models AS (SELECT * FROM shop_models SEMI JOIN shop_sales USING (model_id)),
sold_brands AS (SELECT * FROM shop_brands SEMI JOIN sold_models USING (brand_id))
""" + _union_all(
    f"""SELECT '{table}' AS table_name, {id_column} AS row_id, {label_column} AS label
        FROM {table} ANTI JOIN {referencing_table} USING ({id_column})"""
    for table, id_column, label_column, referencing_table in (
        ("shop_customers", "customer_id", "person_name", "shop_sales"),
        ("shop_colors", "color_id", "name", "shop_sales"),
        ("shop_models", "model_id", "model_name", "shop_sales"),
        ("shop_brands", "brand_id", "name", "sold_models"),
        ("shop_countries", "country_id", "name", "sold_brands"),
    )
)

# Profiles

_TEXT_COLUMNS = ("auto", "person_name", "phone", "brand_origin")

PROFILE_RAW_COLUMNS = _union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               coalesce(max(uses), 0) AS top_count,
               CAST({f"max(length({column}))" if column in _TEXT_COLUMNS else "NULL"} AS INTEGER)
                   AS max_length
        FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS uses FROM raw_sales)"""
    for column in SALE_COLUMNS.split(", ")
)

FUNCTIONAL_DEPENDENCIES = f"WITH sales AS (SELECT *, model_name AS model FROM {PARSED_SALES}) " + _union_all(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, count(*) AS group_count,
               count(*) FILTER (kinds > 1) AS violating_groups,
               CAST(coalesce(sum(minority), 0) AS BIGINT) AS violating_rows
        FROM (SELECT count(*) AS kinds, sum(n) - max(n) AS minority
              FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM sales GROUP BY ALL) GROUP BY {determinant})"""
    for determinant, dependent in permutations(
        (
            "brand",
            "model",
            "color",
            "gasoline_consumption",
            "person_name",
            "phone",
            "brand_origin",
        ),
        2,
    )
)

BUYER_IDENTITY_GROUPS = """
WITH RECURSIVE sales AS (SELECT * FROM raw_sales WHERE regexp_matches(phone, '[0-9]')),
uses AS (SELECT DISTINCT phone, person_name FROM sales WHERE person_name <> ''),
links AS (SELECT DISTINCT a.phone, b.phone AS other FROM uses a JOIN uses b USING (person_name)),
phones AS (SELECT phone, min(id) AS first_id, count(*) AS n FROM sales GROUP BY phone),
reached(phone, first_id) AS (
    SELECT phone, first_id FROM phones
    UNION SELECT other, first_id FROM reached JOIN links USING (phone)),
grouped AS (SELECT phone, min(first_id) AS group_id FROM reached GROUP BY phone)
SELECT phone, group_id, count(*) OVER (PARTITION BY group_id) AS group_phones,
       CAST(sum(n) OVER (PARTITION BY group_id) AS BIGINT) AS group_sales
FROM grouped JOIN phones USING (phone)"""
