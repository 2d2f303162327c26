"""Expected results of the loads, repairs and workflows, as DuckDB SQL over the input tables.

The `sale_id` of a new fact depends on the task that writes it, so these queries omit it for new facts.
Load timestamps assume a run with `loaded_at` set to 2024-01-02.
"""

from forecourt.functions.expected_sql import (
    BRAND,
    COLOR,
    IS_COMPLETE,
    COMPLETE_LINES,
    COUNTRY_FACTS,
    FIRST_LINES,
    IS_IN_RANGE,
    LAST_LINES,
    MODEL,
    REVENUE,
    SALE_COLUMNS,
    PARSED_SALES,
    TEXT_TYPES,
    first_row_per_key,
    mean,
    typed,
    year,
)
from forecourt.reports import expected_sql as reports

_LOAD_TIME = "TIMESTAMP '2024-01-02 00:00:00' AS created_at"


def _fits_max_length(expr: str, max_length: int) -> str:
    return f"length(rtrim({expr}, ' ')) <= {max_length}"


def _max_id(id_column: str, table: str) -> str:
    return f"(SELECT coalesce(max({id_column}), 0) FROM {table})"


def _next_id(id_column: str, table: str, order: str) -> str:
    return f"{_max_id(id_column, table)} + row_number() OVER (ORDER BY {order}) AS {id_column}"


def _new_rows(
    candidates: str, target: str, id_column: str, key: str, order: str
) -> str:
    return f"""(
        SELECT {_next_id(id_column, target, order)}, *
        FROM {first_row_per_key(f"({candidates})", key, order)} ANTI JOIN {target} USING ({key}))"""


def _ids(table: str, id_column: str, key: str) -> str:
    return f"(SELECT {key}, min({id_column}) AS {id_column} FROM {table} GROUP BY ALL)"


def _new_names(entries: str, target: str, id_column: str, max_length: int) -> str:
    valid = f"SELECT left(name, {max_length}) AS name, entry_no FROM {entries} WHERE {_fits_max_length('name', max_length)}"
    return _new_rows(valid, target, id_column, "name", "entry_no")


def _new_brands(countries: str, target: str) -> str:
    valid = f"""
        SELECT left(name, 50) AS name, country_id, entry_no
        FROM brand_list JOIN {_ids(countries, "country_id", "name AS country")} USING (country)
        WHERE {_fits_max_length("name", 50)}"""
    return _new_rows(valid, target, "brand_id", "name", "entry_no")


def _new_customers(sales: str, target: str, order: str) -> str:
    valid = f"""
        SELECT left(person_name, 100) AS person_name, left(phone, 50) AS phone, {order}
        FROM {sales} WHERE {BUYER_LENGTHS_VALID}"""
    return _new_rows(valid, target, "customer_id", "phone", order)


def _new_models(sales: str, brands: str, target: str, order: str) -> str:
    valid = f"""
        SELECT brand_id, left({MODEL}, 100) AS model_name, gasoline_consumption, {order}
        FROM {sales} JOIN {_ids(brands, "brand_id", "name")} ON name = {BRAND}
        WHERE {_fits_max_length(MODEL, 100)}"""
    return _new_rows(valid, target, "model_id", "brand_id, model_name", order)


def _new_facts(sales: str, prefix: str) -> str:
    return f"""(
        SELECT id, customer_id, model_id, color_id, price, date AS sale_date, discount
        FROM {sales}
        JOIN {_ids(f"{prefix}customers", "customer_id", "phone")} USING (phone)
        JOIN {_ids(f"{prefix}brands", "brand_id", "name")} b ON b.name = {BRAND}
        JOIN {_ids(f"{prefix}models", "model_id", "brand_id, model_name")} m
          ON m.brand_id = b.brand_id AND m.model_name = {MODEL}
        JOIN {_ids(f"{prefix}colors", "color_id", "name")} c ON c.name = {COLOR}
        WHERE {IS_IN_RANGE})"""


def full_load_ctes(
    sales: str, order: str = "id", lists: bool = True, from_empty: bool = False
) -> str:
    """Build a WITH clause defining each post-load dimension as `all_<name>`, plus the denormalized new facts."""

    def select_existing(name: str) -> str:
        return f"(SELECT * FROM shop_{name} WHERE {not from_empty})"

    def build_dimension_cte(name: str, new_rows: str, include_new: bool = True) -> str:
        return f"""all_{name} AS (
            SELECT *, false AS is_new FROM {select_existing(name)}
            UNION ALL BY NAME SELECT *, true AS is_new FROM {new_rows} WHERE {include_new})"""

    return f"""
        WITH sales AS (SELECT * FROM {sales}),
        {build_dimension_cte("countries", _new_names("country_list", select_existing("countries"), "country_id", 50), lists)},
        {build_dimension_cte("colors", _new_names("color_list", select_existing("colors"), "color_id", 30), lists)},
        {build_dimension_cte("brands", _new_brands("all_countries", select_existing("brands")), lists)},
        {build_dimension_cte("customers", _new_customers("sales", select_existing("customers"), order))},
        {build_dimension_cte("models", _new_models("sales", "all_brands", select_existing("models"), order))},
        new_facts AS {_new_facts("sales", "all_")},
        described AS (
            SELECT f.*, u.person_name, u.phone, b.name AS brand, b.country_id, m.model_name,
                   m.gasoline_consumption, c.name AS color,
                   u.is_new AS new_customer, m.is_new AS new_model
            FROM new_facts f JOIN all_customers u USING (customer_id)
            JOIN all_models m USING (model_id) JOIN all_brands b USING (brand_id)
            JOIN all_colors c USING (color_id))"""


BUYER_LENGTHS_VALID = (
    f"{_fits_max_length('person_name', 100)} AND {_fits_max_length('phone', 50)}"
)
NEWLY_LANDED = (
    f"(SELECT {SALE_COLUMNS} FROM {FIRST_LINES} ANTI JOIN raw_sales USING (id))"
)

# Landing

LOAD_RAW_SALES = f"""
SELECT *, false AS is_new FROM raw_sales UNION ALL SELECT *, true FROM {NEWLY_LANDED}"""

LOAD_RAW_BATCHES_ATOMIC = f"""
WITH lines AS (SELECT DISTINCT * FROM sale_feed),
batches AS (
    SELECT batch_id, count(*) AS line_count, count(*) FILTER (NOT {IS_COMPLETE}) AS bad_lines
    FROM lines GROUP BY batch_id),
good AS (SELECT lines.* FROM lines JOIN batches USING (batch_id) WHERE bad_lines = 0),
added AS (
    SELECT batch_id, count(*) AS n
    FROM {first_row_per_key("good", "id", "batch_id, line_id")} ANTI JOIN raw_sales USING (id)
    GROUP BY batch_id)
SELECT batches.*, bad_lines = 0 AS accepted, coalesce(n, 0) AS inserted,
       if(bad_lines = 0, line_count - coalesce(n, 0), 0) AS skipped
FROM batches LEFT JOIN added USING (batch_id)"""

_FIXED_VALUES = ", ".join(
    f"coalesce(arg_max(x.{column}, x.fix_id), any_value(w.{column})) AS {column}"
    for column in SALE_COLUMNS.split(", ")
)


def _valid_batch_lines(lines: str, is_valid: str = IS_COMPLETE) -> str:
    return f"(SELECT * FROM {lines} QUALIFY bool_and({is_valid}) OVER (PARTITION BY batch_id))"


RESEND_REFUSED_BATCHES = f"""
WITH waiting AS (SELECT DISTINCT * FROM sale_feed ANTI JOIN {_valid_batch_lines("sale_feed")} USING (batch_id)),
fixed AS (
    SELECT line_id, batch_id, {_FIXED_VALUES}
    FROM waiting w LEFT JOIN sale_fixes x USING (line_id) GROUP BY line_id, batch_id),
known AS (SELECT id FROM raw_sales UNION SELECT id FROM {_valid_batch_lines("sale_feed")}),
added AS (
    SELECT * FROM {first_row_per_key(_valid_batch_lines("fixed"), "id", "batch_id, line_id")}
    ANTI JOIN known USING (id)),
changed AS (SELECT * FROM fixed EXCEPT SELECT * EXCLUDE (received_at) FROM waiting)
SELECT *, line_id IN (SELECT line_id FROM changed) AS mended,
       CASE WHEN line_id IN (SELECT line_id FROM added) THEN 'inserted'
            WHEN line_id IN (SELECT line_id FROM {_valid_batch_lines("fixed")}) THEN 'skipped'
            ELSE 'refused' END AS outcome
FROM fixed"""

IMPORT_TEXT_SALES = f"""
WITH converted AS (
    SELECT * REPLACE ({", ".join(f"{typed(column)} AS {column}" for column in TEXT_TYPES)})
    FROM sale_texts
    WHERE gasoline_consumption IS NULL OR {typed("gasoline_consumption")} IS NOT NULL),
complete AS (SELECT * FROM converted WHERE {IS_COMPLETE})
SELECT {SALE_COLUMNS} FROM {first_row_per_key("complete", "id", "line_no")}"""

LOAD_RAW_SALES_FROM_CSV = f"SELECT {SALE_COLUMNS} FROM {FIRST_LINES}"

ARCHIVE_FEED = "SELECT * FROM sale_feed"

SNAPSHOT_LANDING_TABLE = f"SELECT *, {_LOAD_TIME} FROM raw_sales"

# Dimensions

LOAD_COUNTRIES = f"""
SELECT country_id, name, {_LOAD_TIME}
FROM {_new_names("country_list", "shop_countries", "country_id", 50)}"""

LOAD_COLORS = f"""
SELECT color_id, name, {_LOAD_TIME} FROM {_new_names("color_list", "shop_colors", "color_id", 30)}"""

LOAD_BRANDS = f"""
SELECT brand_id, name, country_id, {_LOAD_TIME} FROM {_new_brands("shop_countries", "shop_brands")}"""

LOAD_BRANDS_STRICT = f"""
WITH entries AS (
    SELECT entry_no, name, country_id,
           CASE WHEN name IS NULL THEN 'null_name'
                WHEN NOT {_fits_max_length("name", 50)} THEN 'long_name'
                WHEN country_id IS NULL THEN 'unknown_country' END AS problem
    FROM brand_list
    LEFT JOIN {_ids("shop_countries", "country_id", "name AS country")} USING (country))
SELECT *, (SELECT count(problem) FROM entries) = 0
          AND entry_no IN (SELECT entry_no FROM {_new_brands("shop_countries", "shop_brands")})
          AS inserted
FROM entries"""

LOAD_CUSTOMERS = f"""
SELECT * EXCLUDE (id), {_LOAD_TIME} FROM {_new_customers("raw_sales", "shop_customers", "id")}"""

LOAD_CAR_MODELS = f"""
SELECT * EXCLUDE (id), {_LOAD_TIME}
FROM {_new_models("raw_sales", "shop_brands", "shop_models", "id")}"""

LOAD_FEED_CUSTOMERS = (
    f"SELECT * FROM {_new_customers(COMPLETE_LINES, 'shop_customers', 'line_id')}"
)

LOAD_FEED_MODELS = f"""
SELECT * FROM {_new_models(COMPLETE_LINES, "shop_brands", "shop_models", "line_id")}"""

# Facts

LOAD_SALES = f"SELECT * FROM {_new_facts('raw_sales', 'shop_')}"

INSERT_NAMED_COLUMNS = f"""
WITH offered AS {first_row_per_key("(SELECT * FROM sale_feed WHERE id IS NOT NULL)", "id", "line_id")},
added AS {_new_customers("offered", "shop_customers", "id")},
matched AS (
    SELECT id FROM offered
    JOIN {_ids("shop_brands", "brand_id", "name")} b ON b.name = {BRAND}
    JOIN shop_models m ON m.brand_id = b.brand_id AND m.model_name = {MODEL}
    WHERE {COLOR} IN (SELECT name FROM shop_colors)
      AND phone IN (SELECT phone FROM shop_customers UNION SELECT phone FROM added)),
outcomes AS (
    SELECT 'shop_customers' AS table_name, id, NULL AS discount,
           CASE WHEN phone IS NULL OR person_name IS NULL THEN 'null_value'
                WHEN NOT ({BUYER_LENGTHS_VALID}) THEN 'too_long'
                WHEN id IN (SELECT id FROM added) THEN 'inserted' ELSE 'conflict' END AS outcome
    FROM offered
    UNION ALL
    SELECT 'shop_sales', id, CAST(coalesce(discount, 0) AS DECIMAL(3,1)),
           CASE WHEN date IS NULL OR price IS NULL OR id NOT IN (SELECT id FROM matched) THEN 'null_value'
                WHEN NOT {IS_IN_RANGE} THEN 'out_of_range' ELSE 'inserted' END
    FROM offered)
SELECT table_name, id, outcome, if(outcome = 'inserted', discount, NULL) AS discount,
       if(outcome = 'inserted', TIMESTAMP '2024-01-02', NULL) AS created_at
FROM outcomes"""

ASSIGN_SURROGATE_KEYS = f"""
SELECT id, {_max_id("sale_id", "shop_sales")} + row_number() OVER (ORDER BY id) AS sale_id FROM raw_sales"""

REWRITE_SALES_YEAR = f"""
SELECT {year("sale_date")} AS year, count(*) AS facts, count(DISTINCT customer_id) AS customers,
       {REVENUE} AS revenue
FROM (SELECT * FROM shop_sales WHERE year(sale_date) <> 2022
      UNION ALL BY NAME SELECT * FROM ({LOAD_SALES}) WHERE year(sale_date) = 2022)
GROUP BY ALL"""

# End-to-end loads

NORMALIZE_WAREHOUSE = f"""
{full_load_ctes("raw_sales", from_empty=True)}
SELECT person_name, phone, name AS country, brand, model_name, gasoline_consumption, color, price,
       sale_date, discount
FROM described JOIN all_countries USING (country_id)"""

LOAD_WAREHOUSE_INCREMENT = f"""
{full_load_ctes(NEWLY_LANDED)}
SELECT id, person_name, phone, brand, model_name, gasoline_consumption, color, price,
       sale_date, discount, new_customer, new_model
FROM described"""

_PASSES_ALL_RULES = f"({IS_COMPLETE} AND {BUYER_LENGTHS_VALID} AND {_fits_max_length(MODEL, 100)} AND {IS_IN_RANGE})"
_STRICTLY_LANDED = f"""(
    SELECT * FROM {first_row_per_key(_valid_batch_lines("sale_feed", _PASSES_ALL_RULES), "id", "batch_id, line_id")}
    ANTI JOIN raw_sales USING (id))"""

LOAD_DELIVERIES_STRICT = f"""
{full_load_ctes(_STRICTLY_LANDED, "batch_id, id", lists=False)},
batches AS (
    SELECT batch_id, count(*) AS line_count, count(*) FILTER (NOT {_PASSES_ALL_RULES}) AS bad_lines
    FROM (SELECT DISTINCT * FROM sale_feed) GROUP BY batch_id)
SELECT *, bad_lines = 0 AS accepted,
       (SELECT count(*) FROM sales WHERE batch_id = b.batch_id) AS landed,
       (SELECT count(*) FROM all_customers WHERE batch_id = b.batch_id) AS new_customers,
       (SELECT count(*) FROM all_models WHERE batch_id = b.batch_id) AS new_models,
       (SELECT count(*) FROM new_facts JOIN sales USING (id) WHERE batch_id = b.batch_id) AS new_facts
FROM batches b"""

VERIFY_NORMALIZATION = f"""
{full_load_ctes("raw_sales", from_empty=True)},
rebuilt AS (
    SELECT id, brand || ' ' || model_name || ' ' || color AS rebuilt_auto,
           gasoline_consumption AS rebuilt_consumption, person_name AS rebuilt_name, name AS rebuilt_origin
    FROM described JOIN all_countries USING (country_id)),
compared AS (
    SELECT concat_ws(',', if(auto = rebuilt_auto, NULL, 'auto'),
                     if(brand_origin = rebuilt_origin, NULL, 'brand_origin'),
                     if(gasoline_consumption IS DISTINCT FROM rebuilt_consumption,
                        'gasoline_consumption', NULL),
                     if(person_name = rebuilt_name, NULL, 'person_name')) AS changed_columns, rebuilt.*
    FROM raw_sales JOIN rebuilt USING (id))
SELECT id, CASE WHEN changed_columns IS NULL THEN 'lost' WHEN changed_columns = '' THEN 'same'
                ELSE 'changed' END AS outcome, compared.* EXCLUDE (id)
FROM raw_sales LEFT JOIN compared USING (id)"""

_DROPPED_SALES = f"""(
    SELECT * FROM raw_sales
    WHERE {BRAND} NOT IN (SELECT name FROM shop_brands)
       OR {COLOR} NOT IN (SELECT name FROM shop_colors))"""

BACKFILL_UNMATCHED_SALES = f"""
{full_load_ctes(_DROPPED_SALES)}
SELECT id, phone, brand, model_name, color, price, sale_date, discount FROM described"""

RESUME_INTERRUPTED_LOAD = f"""
{full_load_ctes("raw_sales", lists=False)}
SELECT {year("sale_date")} AS year, count(*) AS facts, count(DISTINCT customer_id) AS customers,
       count(DISTINCT model_id) AS models, {REVENUE} AS revenue
FROM (SELECT * FROM shop_sales UNION ALL BY NAME SELECT * FROM new_facts)
GROUP BY ALL"""

# Corrections and repairs

UPSERT_SALE_CORRECTIONS = f"""
WITH latest AS (SELECT {SALE_COLUMNS} FROM {LAST_LINES}),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM raw_sales)
SELECT *, if(id IN (SELECT id FROM raw_sales), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM raw_sales ANTI JOIN changed USING (id)"""

REFRESH_BRAND_YEAR_SUMMARY = f"""
SELECT {BRAND} AS brand, {year("date")} AS year, count(*) AS sale_count, {REVENUE} AS revenue,
       {mean()} AS avg_price
FROM ({UPSERT_SALE_CORRECTIONS}) GROUP BY ALL"""

REMOVE_REPEATED_FACTS = """
SELECT sale_id, first_value(sale_id) OVER equal_facts AS kept_sale_id, price
FROM shop_sales WHERE created_at IS NOT NULL
WINDOW equal_facts AS (
    PARTITION BY customer_id, model_id, color_id, price, sale_date, discount
    ORDER BY created_at, sale_id)
QUALIFY created_at > first_value(created_at) OVER equal_facts"""

MERGE_DUPLICATE_CUSTOMERS = """
WITH numbered AS (
    SELECT customer_id,
           regexp_replace(split_part(replace(phone, 'X', 'x'), 'x', 1), '[^0-9]', '', 'g') AS number
    FROM shop_customers),
merged AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY number) AS kept_customer_id
    FROM numbered WHERE number <> '')
SELECT customer_id, kept_customer_id, count(sale_id) AS moved_facts
FROM merged LEFT JOIN shop_sales USING (customer_id)
WHERE customer_id <> kept_customer_id GROUP BY ALL"""

REPAIR_MODEL_NAMES = """
WITH cleaned AS (SELECT *, trim(split_part(model_name, ',', 1), ' ') AS clean_name FROM shop_models),
merged AS (
    SELECT model_id, clean_name,
           min(model_id) OVER (PARTITION BY brand_id, clean_name) AS kept_model_id
    FROM cleaned)
SELECT model_id, clean_name, kept_model_id,
       count(sale_id) FILTER (model_id <> kept_model_id) AS moved_facts
FROM merged LEFT JOIN shop_sales USING (model_id) GROUP BY ALL"""


def _normalize_whitespace(expr: str) -> str:
    return rf"trim(regexp_replace({expr}, '[ \t\xA0]+', ' ', 'g'), ' ')"


def _fuzzy_match(column: str, lookup_table: str) -> str:
    """Build a subquery mapping each value of `column` to its unique closest name within one edit.

    DuckDB measures edit distance in bytes, so the check is explicit: `a` and `b` must match on both
    sides of a single edit at position `i`.
    """
    return f"""(
        SELECT {column}, any_value(name) AS meant_{column} FROM (
            SELECT *, CASE WHEN {column} = name THEN -1 WHEN a = b THEN 0 ELSE 1 END AS distance
            FROM (SELECT DISTINCT {column}, lower({column}) AS a FROM parts WHERE {column} <> ''),
                 (SELECT DISTINCT name, lower(name) AS b FROM {lookup_table})
            WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or([
                left(a, i) = left(b, i) AND (
                    substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                    OR substr(a, i + 1) = substr(b, i + 2)
                    OR substr(a, i + 2, 1) || substr(a, i + 1, 1) || substr(a, i + 3) = substr(b, i + 1))
                FOR i IN range(length(a) + 1)])
            QUALIFY distance = min(distance) OVER (PARTITION BY {column}))
        GROUP BY ALL HAVING count(*) = 1)"""


STANDARDIZE_CAR_DESCRIPTIONS = f"""
WITH parts AS (
    SELECT id, auto, {_normalize_whitespace("split_part(auto, ',', 1)")} AS car, split_part(car, ' ', 1) AS brand,
           regexp_extract(car, '(?s) (.*)', 1) AS model, {_normalize_whitespace("split_part(auto, ',', 2)")} AS color
    FROM raw_sales),
spellings AS (
    SELECT name, {_normalize_whitespace("split_part(model_name, ',', 1)")} AS spelling
    FROM shop_models JOIN shop_brands USING (brand_id)
    QUALIFY row_number() OVER (PARTITION BY name, lower(spelling) ORDER BY model_id) = 1),
mended AS (
    SELECT id, auto,
           meant_brand || ' ' || nullif(coalesce(spelling, model), '') || ', ' || meant_color AS form
    FROM parts LEFT JOIN {_fuzzy_match("brand", "shop_brands")} USING (brand)
    LEFT JOIN {_fuzzy_match("color", "shop_colors")} USING (color)
    LEFT JOIN spellings ON name = meant_brand AND lower(spelling) = lower(model))
SELECT id, auto, coalesce(form, auto) AS new_auto,
       CASE WHEN form IS NULL THEN 'unresolved' WHEN form = auto THEN 'unchanged'
            ELSE 'repaired' END AS outcome
FROM mended"""

# Exports

FLATTEN_WAREHOUSE = f"""
SELECT sale_id, person_name, phone, country, brand, model_name, name AS color,
       gasoline_consumption, price, sale_date, discount
FROM {COUNTRY_FACTS} JOIN shop_customers USING (customer_id) JOIN shop_colors USING (color_id)"""

COMBINED_SALES_LEDGER = f"""
SELECT 'flat' AS source, id AS row_id, person_name, phone, brand_origin AS country, brand,
       model_name, color, gasoline_consumption, price, date AS sale_date, discount
FROM {PARSED_SALES}
UNION ALL SELECT 'warehouse', * FROM ({FLATTEN_WAREHOUSE})"""

CUSTOMER_NAME_HISTORY = """
WITH numbered AS (
    SELECT phone, person_name, date,
           row_number() OVER (PARTITION BY phone ORDER BY date, id) AS position,
           row_number() OVER (PARTITION BY phone, person_name ORDER BY date, id) AS under_name
    FROM raw_sales),
runs AS (
    SELECT phone, person_name, min(position) AS start, min(date) AS valid_from, count(*) AS n
    FROM numbered GROUP BY phone, person_name, position - under_name)
SELECT phone, row_number() OVER history AS version_no, person_name, valid_from,
       lead(valid_from) OVER history AS valid_to, n AS sale_count
FROM runs WINDOW history AS (PARTITION BY phone ORDER BY start)"""

# Workflows


def _control_totals(normalized: bool, **outputs: tuple[str, str]) -> str:
    """Build the control totals query for a freshly loaded warehouse. Each output is (report SQL, measure to sum)."""
    tables = {
        "raw_sales": "sales",
        **{f"shop_{name}": f"all_{name}" for name in ("countries", "colors", "brands")},
        **{
            f"shop_{name}": f"all_{name} WHERE {normalized}"
            for name in ("models", "customers")
        },
        "shop_sales": f"(SELECT id AS sale_id, * FROM new_facts) WHERE {normalized}",
    }
    outputs |= {
        name: (f"SELECT * FROM {name}", "CAST(NULL AS INTEGER)") for name in tables
    }
    totals = " UNION ALL ".join(
        f"""SELECT '{name}' AS output_name, count(*) AS row_count,
                   CAST(sum({measure}) AS DECIMAL(24,2)) AS control_total FROM ({query})"""
        for name, (query, measure) in outputs.items()
    )
    table_ctes = ", ".join(
        f"{name} AS (SELECT * FROM {source})" for name, source in tables.items()
    )
    return f"{full_load_ctes(FIRST_LINES, from_empty=True)} SELECT * FROM (WITH {table_ctes} {totals})"


RUN_FLAT_REPORTING = _control_totals(
    False,
    raw_electric_share=(reports.RAW_ELECTRIC_SHARE, "electric_cars_percentage"),
    raw_brand_year_avg_price=(
        reports.RAW_BRAND_YEAR_AVG_PRICE,
        "avg_price_with_discount",
    ),
    raw_monthly_avg_price=(reports.RAW_MONTHLY_AVG_PRICE, "price_avg"),
    raw_customer_cars=(reports.RAW_CUSTOMER_CARS, "length(cars)"),
    raw_country_price_range=(reports.RAW_COUNTRY_PRICE_RANGE, "price_min"),
    raw_usa_count=(reports.RAW_USA_COUNT, "persons_from_usa_count"),
)

RUN_WAREHOUSE_REPORTING = _control_totals(
    True,
    electric_share=(reports.ELECTRIC_SHARE, "electric_cars_percentage"),
    brand_year_avg_price=(reports.BRAND_YEAR_AVG_PRICE, "avg_price_with_discount"),
    monthly_avg_price=(reports.MONTHLY_AVG_PRICE, "price_avg"),
    customer_cars=(reports.CUSTOMER_CARS, "length(cars)"),
    country_price_range=(reports.COUNTRY_PRICE_RANGE, "price_min"),
    usa_customer_count=(reports.USA_CUSTOMER_COUNT, "persons_from_usa_count"),
)
