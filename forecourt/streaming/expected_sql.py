"""Expected stream results after processing the whole feed, as DuckDB SQL over the input tables."""

from forecourt.functions.expected_sql import (
    BRAND,
    BRAND_COUNTRIES,
    IS_COMPLETE,
    FIRST_LINES,
    IS_IN_RANGE,
    PRICE_RANGE,
    REVENUE,
    mean,
    year,
)
from forecourt.plans.expected_sql import (
    BUYER_LENGTHS_VALID,
    NEWLY_LANDED,
    full_load_ctes,
)
from forecourt.schema import STORED_TABLES

STREAM_LAND_SALES = f"SELECT * FROM {NEWLY_LANDED}"

STREAM_NORMALIZE_SALES = f"""
{full_load_ctes(f"(SELECT * FROM {FIRST_LINES} WHERE {BUYER_LENGTHS_VALID})", "line_id", lists=False)}
SELECT id, person_name, phone, brand, model_name, gasoline_consumption, color, price, sale_date,
       discount
FROM described"""

# Seed countries, colors and brands, with the same schemas as the three reference lists.
_SEED_LISTS = """
brand_list(entry_no, name, country) AS (VALUES
    (1, 'Audi', 'Germany'), (2, 'BMW', 'Germany'), (3, 'Hyundai', 'South Korea'), (4, 'Kia', 'South Korea'),
    (5, 'Lada', 'Russia'), (6, 'Porsche', 'Germany'), (7, 'Tesla', 'USA')),
country_list AS (SELECT entry_no, country AS name FROM brand_list),
color_list AS (
    SELECT unnest(range(10)) AS entry_no,
           unnest(string_split('black blue green grey orange pink purple red white yellow', ' ')) AS name)"""

KEEP_CATALOG_CURRENT = f"""
WITH {_SEED_LISTS}
SELECT * FROM ({full_load_ctes(f"(SELECT * FROM raw_sales UNION ALL {STREAM_LAND_SALES})")},
    numbers AS (SELECT *, regexp_replace(phone, '(?s)[xX].*|[^0-9]', '', 'g') AS digits FROM all_customers),
    lives(table_name, price, first_stage, last_stage) AS (
        SELECT 'raw_sales', price, if(id IN (SELECT id FROM raw_sales), 0, 2), 4 FROM sales
        UNION ALL SELECT 'shop_countries', NULL, if(is_new, 1, 0), 4 FROM all_countries
        UNION ALL SELECT 'shop_colors', NULL, if(is_new, 1, 0), 4 FROM all_colors
        UNION ALL SELECT 'shop_brands', NULL, if(is_new, 1, 0), 4 FROM all_brands
        UNION ALL SELECT 'shop_models', NULL, if(is_new, 3, 0), 4 FROM all_models
        UNION ALL SELECT 'shop_customers', NULL, if(is_new, 3, 0),
            if(digits <> '' AND customer_id > min(customer_id) OVER (PARTITION BY digits), 3, 4) FROM numbers
        UNION ALL SELECT 'shop_sales', price, 0, 4 FROM shop_sales
        UNION ALL SELECT 'shop_sales', price, 3, 4 FROM new_facts)
    SELECT CAST(stage AS INTEGER) AS stage, t.table_name, count(first_stage) AS row_count,
           {REVENUE} AS price_total
    FROM range(5) s(stage) CROSS JOIN unnest({[table.name for table in STORED_TABLES]}) t(table_name)
    LEFT JOIN lives ON lives.table_name = t.table_name AND stage BETWEEN first_stage AND last_stage
    GROUP BY ALL)"""

STREAM_BRAND_YEAR_AVG_PRICE = f"""
SELECT {BRAND} AS brand, {year("date")} AS year, count(*) AS sale_count,
       {mean()} AS avg_price_with_discount
FROM {FIRST_LINES} GROUP BY ALL"""

STREAM_MONTHLY_CLOSE = f"""
SELECT {year("date")} AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) FILTER (NOT late) AS on_time_sales, count(*) FILTER (late) AS late_sales,
       {mean("if(late, NULL, price)")} AS closed_price_avg, {mean()} AS final_price_avg
FROM (SELECT *, received_at >= date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS late
      FROM {FIRST_LINES})
GROUP BY ALL"""

STREAM_COUNTRY_PRICE_RANGE = f"""
SELECT country AS brand_origin, {PRICE_RANGE}
FROM {FIRST_LINES} JOIN {BRAND_COUNTRIES} ON brand = {BRAND}
WHERE discount < 100 GROUP BY country"""

STREAM_CUSTOMER_TOTALS = f"""
SELECT phone, count(*) AS sale_count, {REVENUE} AS spent, min(date) AS first_date,
       max(date) AS last_date, last(auto ORDER BY date, id) AS last_auto
FROM {FIRST_LINES} GROUP BY phone"""

STREAM_FEED_QUALITY = f"""
SELECT received_day, count(*) AS delivered_rows, count(DISTINCT line_id) AS line_count,
       count(DISTINCT line_id) FILTER (NOT {IS_COMPLETE}) AS incomplete_lines,
       count(DISTINCT line_id) FILTER (NOT {IS_IN_RANGE}) AS out_of_range_lines,
       count(DISTINCT line_id) FILTER (date < received_day - 7) AS late_lines,
       count(DISTINCT line_id) FILTER (date > received_day) AS future_lines
FROM (SELECT *, CAST(received_at AS DATE) AS received_day FROM sale_feed) GROUP BY received_day"""
