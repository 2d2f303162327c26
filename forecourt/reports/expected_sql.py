"""DuckDB queries that compute the expected results of the exact reports from the input tables."""

from forecourt.functions.expected_sql import (
    BRAND,
    BRAND_COUNTRIES,
    BRANDED_FACTS,
    COLOR,
    COUNTRY_FACTS,
    IS_IN_RANGE,
    LIST_PRICE,
    MODEL,
    PRICE_RANGE,
    REVENUE,
    PARSED_SALES,
    mean,
    percentage,
    rounded_divide,
    year,
)

_ELECTRIC = "gasoline_consumption IS NULL"
_TOTALS = f"count(*) AS sale_count, {REVENUE} AS revenue"
_MODEL_OR_NULL = f"if(auto = '', NULL, {MODEL})"
_WORD_COUNT = "CAST(len(string_split(nullif(auto, ''), ' ')) AS INTEGER)"


def _monthly_avg_prices(table: str, date_column: str) -> str:
    return f"""
        SELECT CAST(month({date_column}) AS INTEGER) AS month, {year(date_column)} AS year, {mean()} AS price_avg
        FROM {table} WHERE year({date_column}) = 2022 GROUP BY ALL ORDER BY ALL"""


def _count_usa_rows(relation: str) -> str:
    return f"SELECT count(*) FILTER (starts_with(phone, '+1')) AS persons_from_usa_count FROM {relation}"


# Standard reports

RAW_ELECTRIC_SHARE = f"""
SELECT {percentage(f"count(DISTINCT if({_ELECTRIC}, auto, NULL))", "count(DISTINCT auto)")}
       AS electric_cars_percentage
FROM raw_sales"""

RAW_BRAND_YEAR_AVG_PRICE = f"""
SELECT brand, {year("date")} AS year, {mean()} AS avg_price_with_discount
FROM {PARSED_SALES} GROUP BY ALL ORDER BY ALL"""

RAW_MONTHLY_AVG_PRICE = _monthly_avg_prices("raw_sales", "date")

RAW_CUSTOMER_CARS = """
SELECT person_name AS person, string_agg(auto, ', ' ORDER BY id) AS cars
FROM raw_sales GROUP BY ALL ORDER BY ALL"""

RAW_COUNTRY_PRICE_RANGE = f"""
SELECT * REPLACE (ifnull(brand_origin, 'Unknown') AS brand_origin)
FROM (SELECT brand_origin, {PRICE_RANGE} FROM raw_sales WHERE discount < 100 GROUP BY ALL)
ORDER BY ALL"""

RAW_USA_COUNT = _count_usa_rows("raw_sales")

ELECTRIC_SHARE = f"""
SELECT {percentage(f"count(*) FILTER ({_ELECTRIC})", "count(*)")} AS electric_cars_percentage
FROM shop_models"""

BRAND_YEAR_AVG_PRICE = f"""
SELECT brand, {year("sale_date")} AS year, {mean()} AS avg_price_with_discount
FROM {BRANDED_FACTS} GROUP BY ALL ORDER BY ALL"""

MONTHLY_AVG_PRICE = _monthly_avg_prices("shop_sales", "sale_date")

CUSTOMER_CARS = f"""
SELECT person_name AS person,
       string_agg(concat(brand, ' ', model_name), ', ' ORDER BY sale_id) AS cars
FROM {BRANDED_FACTS} JOIN shop_customers USING (customer_id) GROUP BY ALL ORDER BY ALL"""

COUNTRY_PRICE_RANGE = f"""
SELECT country AS brand_origin, {PRICE_RANGE}
FROM {COUNTRY_FACTS} WHERE discount < 100 GROUP BY ALL ORDER BY ALL"""

USA_CUSTOMER_COUNT = _count_usa_rows(
    "(SELECT DISTINCT customer_id, phone FROM shop_customers)"
)

# Brands

REVENUE_ROLLUP = f"""
SELECT CAST(3 - grouping(country) - grouping(brand) - grouping(model_name) AS INTEGER) AS depth,
       country, brand, model_name, count(*) AS sale_count,
       count(DISTINCT customer_id) AS customers, {REVENUE} AS revenue, {mean()} AS avg_price
FROM {COUNTRY_FACTS} GROUP BY ROLLUP (country, brand, model_name) HAVING count(*) > 0"""

DISCOUNT_COST = f"""
SELECT brand, {year("sale_date")} AS year, count(*) AS sale_count,
       count(*) FILTER (discount > 0) AS discounted_sales, {REVENUE} AS revenue,
       CAST(sum({LIST_PRICE}) AS DECIMAL(24,2)) AS list_revenue,
       CAST(sum({LIST_PRICE}) - sum(price) AS DECIMAL(24,2)) AS discount_total
FROM {BRANDED_FACTS} WHERE discount < 100 GROUP BY ALL"""

TOP_MODELS = f"""
SELECT brand, year,
       CAST(row_number() OVER (PARTITION BY brand, year
                               ORDER BY sale_count DESC, revenue DESC, model_id) AS INTEGER) AS place,
       model_id, model_name, sale_count, revenue
FROM (SELECT brand, {year("sale_date")} AS year, model_id, model_name, {_TOTALS}
      FROM {BRANDED_FACTS} GROUP BY ALL)
QUALIFY place <= 3"""

BRAND_MONTHLY_TREND = f"""
WITH facts AS (
    SELECT brand, CAST(date_trunc('month', sale_date) AS DATE) AS sold, price FROM {BRANDED_FACTS}),
months AS (
    SELECT brand, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM (SELECT brand, min(sold) AS first, max(sold) AS last FROM facts GROUP BY brand)),
aged AS (SELECT *, date_diff('month', sold, month_start) AS age FROM months JOIN facts USING (brand))
SELECT brand, month_start, count(*) FILTER (age = 0) AS sale_count,
       {mean("if(age = 0, price, NULL)")} AS avg_price,
       {mean("if(age BETWEEN 0 AND 11, price, NULL)")} AS avg_price_12m,
       {mean("if(age = 0, price, NULL)")} - {mean("if(age = 12, price, NULL)")} AS change_on_year
FROM aged GROUP BY brand, month_start"""

ELECTRIC_SALES_SHARE = f"""
SELECT country, {year("sale_date")} AS year, count(*) AS sale_count,
       count(*) FILTER ({_ELECTRIC}) AS electric_sales,
       {percentage(f"count(*) FILTER ({_ELECTRIC})", "count(*)")} AS electric_percentage,
       {mean(f"if({_ELECTRIC}, price, NULL)")} AS electric_avg_price,
       {mean(f"if({_ELECTRIC}, NULL, price)")} AS fuel_avg_price
FROM {COUNTRY_FACTS} GROUP BY ALL"""

COLOR_MIX = f"""
WITH sold AS (
    SELECT brand, name AS color, count(*) AS n
    FROM {BRANDED_FACTS} JOIN shop_colors USING (color_id) GROUP BY ALL),
grid AS (
    SELECT brand, total, unnest((SELECT list(DISTINCT name) FROM shop_colors)) AS color
    FROM (SELECT brand, sum(n) AS total FROM sold GROUP BY brand))
SELECT brand, color, coalesce(n, 0) AS sale_count,
       {percentage("coalesce(n, 0)", "total")} AS share_percentage
FROM grid LEFT JOIN sold USING (brand, color)"""

# Customers

CUSTOMER_PURCHASE_HISTORY = """
SELECT sale_id, customer_id, row_number() OVER history AS purchase_no,
       CAST(sale_date - lag(sale_date) OVER history AS INTEGER) AS days_since_previous,
       lag(model_id) OVER history AS previous_model_id,
       CAST(sum(price) OVER history AS DECIMAL(24,2)) AS spent_so_far
FROM shop_sales WINDOW history AS (PARTITION BY customer_id ORDER BY sale_date, sale_id)"""

BRAND_SWITCHING = f"""
WITH steps AS (
    SELECT lag(brand) OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id) AS from_brand,
           brand AS to_brand
    FROM {BRANDED_FACTS})
SELECT *, {percentage("moves", "sum(moves) OVER (PARTITION BY from_brand)")} AS share_percentage
FROM (SELECT from_brand, to_brand, count(*) AS moves
      FROM steps WHERE from_brand IS NOT NULL GROUP BY ALL)"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT customer_id, {year("min(sale_date)")} AS cohort_year FROM shop_sales GROUP BY customer_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year)
SELECT cohort_year, {year("sale_date")} - cohort_year AS years_later, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       {percentage("count(DISTINCT customer_id)", "cohort_size")} AS active_percentage,
       {REVENUE} AS revenue
FROM shop_sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_year)
GROUP BY cohort_year, years_later, cohort_size"""

SALES_BY_DIAL_CODE = f"""
SELECT CASE WHEN starts_with(phone, '+1') THEN '+1'
            WHEN length(start) BETWEEN 2 AND 4 THEN start ELSE 'other' END AS dial_code,
       country, count(DISTINCT customer_id) AS customers, {_TOTALS}
FROM {COUNTRY_FACTS}
JOIN (SELECT *, regexp_extract(phone, '^[+][0-9]*') AS start FROM shop_customers) USING (customer_id)
GROUP BY ALL"""

CUSTOMER_CAR_PAGES = """
SELECT person_name AS person, (position - 1) // 100 + 1 AS page_no, count(*) AS car_count,
       string_agg(auto, ', ' ORDER BY id) AS cars
FROM (SELECT *, row_number() OVER (PARTITION BY person_name ORDER BY id) AS position FROM raw_sales)
GROUP BY ALL ORDER BY person, page_no"""

# Descriptions

SPLIT_AUTO = f"""
SELECT id, {BRAND} AS brand, {_MODEL_OR_NULL} AS model_name, {COLOR} AS color,
       trim(regexp_extract(auto, '^[^ ,]* ([^,]*)', 1), ' ') AS clean_model, {_WORD_COUNT} AS piece_count
FROM raw_sales"""

SALE_BRANDS = f"SELECT id, auto, {BRAND} AS brand FROM raw_sales"

SALE_MODELS = f"SELECT id, auto, {_MODEL_OR_NULL} AS model_name FROM raw_sales"

SALE_COLORS = f"SELECT id, auto, {COLOR} AS color FROM raw_sales"

SALES_BY_CAR_IN_SQL = f"""
SELECT brand_id, {_MODEL_OR_NULL} AS model_name, color_id, count(*) AS sale_count
FROM raw_sales JOIN shop_brands b ON b.name = {BRAND} JOIN shop_colors c ON c.name = {COLOR}
GROUP BY ALL"""

SALE_BRAND_IDS = f"""
SELECT id, brand, min(brand_id) AS brand_id
FROM {PARSED_SALES} JOIN shop_brands ON name = brand GROUP BY ALL"""

SALE_MODEL_IDS = f"""
SELECT id, brand_id, model_name, min(model_id) AS model_id
FROM {PARSED_SALES} JOIN ({SALE_BRAND_IDS}) USING (id) JOIN shop_models USING (brand_id, model_name)
GROUP BY ALL"""

MODEL_VARIANTS = (
    f"SELECT DISTINCT brand, model_name, gasoline_consumption FROM {PARSED_SALES}"
)

DESCRIPTION_LENGTHS = (
    f"SELECT {_WORD_COUNT} AS words, count(*) AS sale_count FROM raw_sales GROUP BY ALL"
)

# Listings

ANONYMOUS_SALES = f"""
SELECT id, auto AS car, {_ELECTRIC} AS electric, date AS sale_date, price FROM raw_sales"""

FUEL_SALES_WITHOUT_ORIGIN = f"""
SELECT id, auto, gasoline_consumption, date
FROM raw_sales WHERE brand_origin IS NULL AND NOT {_ELECTRIC}"""

DEEP_DISCOUNTS = """
SELECT id, auto, price, discount
FROM raw_sales WHERE year(date) = 2022 AND discount >= 20 AND discount < 100 AND price > 0"""

SALES_BY_PHONE_PATTERN = """
SELECT id, person_name, phone, auto FROM raw_sales WHERE starts_with(phone, '+1')"""

FACTS_IN_COLOR = """
SELECT sale_id, model_id, price, sale_date
FROM shop_sales WHERE color_id = (SELECT min(color_id) FROM shop_colors WHERE name = 'silver')"""

FACTS_WITH_BUYERS = """
SELECT sale_id, person_name, phone, price, sale_date
FROM shop_sales JOIN shop_customers USING (customer_id)"""

SALES_REGISTER = """
SELECT brand_origin, date, id, auto, price FROM raw_sales ORDER BY brand_origin NULLS LAST, date, id"""

COMPLETED_ORIGINS = f"""
SELECT id, coalesce(brand_origin, country, 'Unknown') AS origin
FROM {PARSED_SALES} LEFT JOIN {BRAND_COUNTRIES} USING (brand)"""

ORIGIN_LABELS = (
    f"SELECT id, {BRAND} || ' (' || brand_origin || ')' AS label FROM raw_sales"
)

LIST_PRICES = f"""
SELECT id, price, discount, {LIST_PRICE} AS list_price FROM raw_sales WHERE discount < 100"""

DISCOUNT_AMOUNTS = f"""
SELECT sale_id, price, CAST({LIST_PRICE} - price AS DECIMAL(14,2)) AS discount_amount
FROM shop_sales WHERE discount < 100"""

PAYMENTS = "SELECT sale_date, price FROM shop_sales UNION ALL SELECT date, price FROM raw_sales"

CONTACTS = """
SELECT person_name, phone FROM shop_customers UNION SELECT person_name, phone FROM raw_sales"""

PADDED_NAMES = """
SELECT id, person_name, trim(person_name, ' ') AS trimmed_name
FROM raw_sales WHERE starts_with(person_name, ' ') OR ends_with(person_name, ' ')"""

CUSTOMER_NAME_PARTS = """
SELECT customer_id, split_part(person_name, ' ', 1) AS given_name,
       regexp_extract(person_name, '(?s) (.*)', 1) AS family_name
FROM shop_customers"""

# Totals

COUNT_SALES = f"""
SELECT count(*) AS sale_count, count(*) FILTER ({IS_IN_RANGE}) AS sales_in_range FROM raw_sales"""

COUNT_BUYERS = """
SELECT count(DISTINCT phone) AS phones, count(DISTINCT person_name) AS names FROM raw_sales"""

ELECTRIC_BUYERS = f"""
SELECT {year("date")} AS year, count(DISTINCT phone) AS buyers,
       count(DISTINCT phone) FILTER ({_ELECTRIC}) AS electric_buyers
FROM raw_sales GROUP BY ALL"""

ELECTRIC_PER_FUEL_SALE = f"""
SELECT {BRAND} AS brand,
       {rounded_divide(f"count(*) FILTER ({_ELECTRIC})", "count(gasoline_consumption)", 24)}
       AS electric_per_fuel_sale
FROM raw_sales GROUP BY ALL"""

REVENUE_BY_ORIGIN = f"SELECT brand_origin, {_TOTALS} FROM raw_sales GROUP BY ALL"

REVENUE_BY_MONTH = f"""
SELECT {year("date")} AS year, CAST(month(date) AS INTEGER) AS month, {_TOTALS}
FROM raw_sales GROUP BY ALL"""

REVENUE_BY_COLOR_AND_YEAR = f"""
SELECT {COLOR} AS color, {year("date")} AS year, {_TOTALS} FROM raw_sales GROUP BY ALL"""

REVENUE_BY_AREA_CODE = rf"""
SELECT coalesce(nullif(codes.country, ''), 'other') AS country_code,
       coalesce(nullif(codes.area, ''), 'other') AS area_code, {_TOTALS}
FROM (SELECT regexp_extract(phone, '^(\+\d{{1,3}})-(\d{{1,5}})-\d', ['country', 'area']) AS codes, price
      FROM raw_sales)
GROUP BY ALL"""

CUSTOMER_AVG_PRICE = (
    f"SELECT customer_id, {mean()} AS avg_price FROM shop_sales GROUP BY ALL"
)

MODEL_PRICE_RANGE = (
    f"SELECT model_id, {PRICE_RANGE} FROM shop_sales WHERE discount < 100 GROUP BY ALL"
)
