"""DuckDB equivalents of the shared expressions, used by other packages' `expected_sql` modules.

Those modules define each job's expected output in SQL, independently of the Spark code, and the
tests compare the two. DuckDB divides decimals as doubles, so all rounding uses integer arithmetic.
"""

BRAND = "split_part(auto, ' ', 1)"
MODEL = "regexp_extract(auto, '(?s)^[^ ]* (.*) [^ ]*$', 1)"
COLOR = "trim(split_part(auto, ',', 2), ' ')"
IS_IN_RANGE = "(price > 0 AND price < 10000000 AND discount BETWEEN 0 AND 100)"
REVENUE = "CAST(sum(price) AS DECIMAL(24,2))"

SALE_COLUMNS = "id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin"
REQUIRED_COLUMNS = ("id", "auto", "price", "date", "person_name", "phone", "discount")
IS_COMPLETE = (
    "(" + " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS) + ")"
)

PARSED_SALES = f"(SELECT *, {BRAND} AS brand, {MODEL} AS model_name, {COLOR} AS color FROM raw_sales)"
BRANDED_FACTS = """(
    SELECT s.*, m.model_name, m.gasoline_consumption, b.name AS brand, b.country_id
    FROM shop_sales s JOIN shop_models m USING (model_id) JOIN shop_brands b USING (brand_id))"""
COUNTRY_FACTS = f"""(
    SELECT f.*, c.name AS country FROM {BRANDED_FACTS} f JOIN shop_countries c USING (country_id))"""
BRAND_COUNTRIES = """(
    SELECT b.name AS brand, c.name AS country
    FROM shop_brands b JOIN shop_countries c USING (country_id)
    WHERE b.brand_id IN (SELECT min(brand_id) FROM shop_brands GROUP BY name))"""


def first_row_per_key(relation: str, key: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


COMPLETE_LINES = f"(SELECT * FROM sale_feed WHERE {IS_COMPLETE})"
FIRST_LINES = first_row_per_key(COMPLETE_LINES, "id", "line_id")
LAST_LINES = first_row_per_key(COMPLETE_LINES, "id", "line_id DESC")


def year(date_expr: str) -> str:
    return f"CAST(year({date_expr}) AS INTEGER)"


def rounded_divide(dividend: str, divisor: str, precision: int) -> str:
    """Divide `dividend` (scale <= 2) by an integer `divisor`, rounding half away from zero to scale 2."""
    cents = f"CAST(({dividend}) * 100 AS HUGEINT)"
    int_divisor = f"CAST({divisor} AS HUGEINT)"
    rounded = f"sign({cents}) * ((2 * abs({cents}) + {int_divisor}) // nullif(2 * {int_divisor}, 0))"
    return f"CAST(CAST({rounded} AS DECIMAL(30,0)) * 0.01 AS DECIMAL({precision},2))"


def mean(price: str = "price") -> str:
    return rounded_divide(f"sum({price})", f"count({price})", 10)


def percentage(numerator: str, denominator: str) -> str:
    return rounded_divide(f"100 * ({numerator})", denominator, 5)


LIST_PRICE = rounded_divide(
    "CAST(price AS DECIMAL(30,2)) * 1000", "1000 - discount * 10", 14
)
PRICE_RANGE = f"max({LIST_PRICE}) AS price_max, min({LIST_PRICE}) AS price_min"

TEXT_TYPES = {
    "id": "BIGINT",
    "gasoline_consumption": "DECIMAL(4,1)",
    "price": "DECIMAL(10,2)",
    "date": "DATE",
    "discount": "DECIMAL(3,1)",
}


def is_well_formed(column: str) -> str:
    text = f"trim({column}, ' ')"
    if column == "date":
        return rf"(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001')"
    pattern = r"[-+]?\d+" if column == "id" else r"[-+]?(\d+|\d+\.\d*|\.\d+)"
    return f"regexp_full_match({text}, '{pattern}')"


def typed(column: str) -> str:
    text = f"trim({column}, ' ')"
    sql_type = TEXT_TYPES[column]
    default_clause = (
        f"WHEN {text} = '' THEN CAST(0 AS {sql_type})" if column == "discount" else ""
    )
    return f"CASE {default_clause} WHEN {is_well_formed(column)} THEN TRY_CAST({text} AS {sql_type}) END"
