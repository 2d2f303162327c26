"""Reports maintained incrementally by streaming queries.

Each `start_*` function starts a query on any stream of feed lines. Its result can be read at any time
through the matching `RunningTotals`. Each `stream_*` job runs that query over the files available in
`inbox`, or replays the stored feed if no inbox is given.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    current_timestamp,
    datediff,
    explode,
    isnotnull,
    last_day,
    lit,
    month,
    struct,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions import cars, money
from forecourt.operators.joins import materialize_for_size_stats
from forecourt.plans.landing import is_complete
from forecourt.schema import BRANDS, COUNTRIES
from forecourt.snowflake import brand_countries
from forecourt.sources.warehouse import Warehouse, read_tables, open_working_copy
from forecourt.streaming.feed import (
    AVAILABLE_NOW,
    Trigger,
    process_available_feed,
    start_stream,
)
from forecourt.streaming.totals import RunningTotals, Total, start_sale_totals

_COUNT = Total("bigint", F.sum)
_AMOUNT = Total(money.TOTAL_TYPE, F.sum)

BRAND_YEAR_PRICES = RunningTotals(
    "live_brand_year_prices",
    keys={"brand": "string", "year": "int"},
    totals={"sale_count": _COUNT, "revenue": _AMOUNT},
    derived={
        "avg_price_with_discount": (
            money.PRICE_TYPE,
            lambda: money.mean_from_total("revenue", "sale_count"),
        )
    },
)

MONTHLY_CLOSE = RunningTotals(
    "live_monthly_close",
    keys={"year": "int", "month": "int"},
    totals={
        "on_time_sales": _COUNT,
        "late_sales": _COUNT,
        "on_time_revenue": _AMOUNT,
        "revenue": _AMOUNT,
    },
    derived={
        "closed_price_avg": (
            money.PRICE_TYPE,
            lambda: money.mean_from_total("on_time_revenue", "on_time_sales"),
        ),
        "final_price_avg": (
            money.PRICE_TYPE,
            lambda: money.mean_from_total(
                "revenue", col("on_time_sales") + col("late_sales")
            ),
        ),
    },
)

COUNTRY_PRICE_RANGES = RunningTotals(
    "live_country_price_ranges",
    keys={"brand_origin": "string"},
    totals={
        "price_max": Total(money.LIST_PRICE_TYPE, F.max),
        "price_min": Total(money.LIST_PRICE_TYPE, F.min),
    },
)

CUSTOMER_TOTALS = RunningTotals(
    "live_customer_totals",
    keys={"phone": "string"},
    totals={
        "sale_count": _COUNT,
        "spent": _AMOUNT,
        "first_date": Total("date", F.min),
        "last_sale": Total("struct<date: date, id: bigint, auto: string>", F.max),
    },
    derived={
        "last_date": ("date", lambda: col("last_sale.date")),
        "last_auto": ("string", lambda: col("last_sale.auto")),
    },
)

_LINE_COUNT_COLUMNS = (
    "line_count",
    "incomplete_lines",
    "out_of_range_lines",
    "late_lines",
    "future_lines",
)

FEED_QUALITY = RunningTotals(
    "live_feed_quality",
    keys={"received_day": "date"},
    # The daily row count in the state store is cumulative, so the maximum is the current value.
    totals={
        "delivered_rows": Total("bigint", F.max),
        **dict.fromkeys(_LINE_COUNT_COLUMNS, _COUNT),
    },
)


def start_brand_year_prices(
    warehouse: Warehouse, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `BRAND_YEAR_PRICES`. Brands are grouped as entered, even if not in the brand list."""
    sales = lines.withColumns(
        {
            "brand": cars.brand(),
            "year": year("date"),
            "sale_count": lit(1),
            "revenue": col("price"),
        }
    )
    return start_sale_totals(warehouse, BRAND_YEAR_PRICES, sales, trigger)


def start_monthly_close(
    warehouse: Warehouse,
    lines: DataFrame,
    grace_days: int = 7,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `MONTHLY_CLOSE`. A sale is on time if received at most `grace_days` after month end."""
    on_time = datediff(col("received_at").cast("date"), last_day("date")) <= grace_days
    sales = lines.withColumns(
        {
            "year": year("date"),
            "month": month("date"),
            "on_time_sales": on_time.cast("int"),
            "late_sales": (~on_time).cast("int"),
            "on_time_revenue": when(on_time, col("price")),
            "revenue": col("price"),
        }
    )
    return start_sale_totals(warehouse, MONTHLY_CLOSE, sales, trigger)


def start_country_price_ranges(
    warehouse: Warehouse,
    lines: DataFrame,
    brands: DataFrame,
    countries: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `COUNTRY_PRICE_RANGES`.

    A line without a country or list price contributes no price, but still takes part in deduplication.
    """
    country_lookup = materialize_for_size_stats(brand_countries(brands, countries))
    price = when(isnotnull("country") & money.has_list_price(), money.list_price())
    sales = (
        lines.withColumn("brand", cars.brand())
        .join(country_lookup, "brand", "left")
        .withColumns(
            {"brand_origin": col("country"), "price_max": price, "price_min": price}
        )
    )
    return start_sale_totals(warehouse, COUNTRY_PRICE_RANGES, sales, trigger)


def start_customer_totals(
    warehouse: Warehouse, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `CUSTOMER_TOTALS`. The latest sale is determined by date and id, not arrival order."""
    sales = lines.withColumns(
        {
            "sale_count": lit(1),
            "spent": col("price"),
            "first_date": col("date"),
            "last_sale": struct("date", "id", "auto"),
        }
    )
    return start_sale_totals(warehouse, CUSTOMER_TOTALS, sales, trigger)


def start_feed_quality(
    warehouse: Warehouse,
    lines: DataFrame,
    late_days: int = 7,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `FEED_QUALITY`.

    A single aggregation has one group per day (null `line_id`) that counts all of the day's rows, and
    one group per distinct line that adds to the other counts only in the batch where it first appears.
    The batch timestamp is only used to distinguish batches, so the clock need not be monotonic.
    """
    received_day = col("received_at").cast("date")
    delay_days = datediff(received_day, "date")
    conditions = (
        lit(True),
        ~is_complete(),
        ~money.is_in_range(),
        delay_days > late_days,
        delay_days < 0,
    )
    is_new_line = isnotnull("line_id") & (F.min("seen_at") == F.max("seen_at"))
    counts = (
        lines.withColumn("seen_at", current_timestamp())
        .withColumn("line_id", explode(array("line_id", lit(None))))
        .groupBy(received_day.alias("received_day"), "line_id")
        .agg(
            count("*").alias("delivered_rows"),
            *(
                when(is_new_line & bool_or(condition), 1).otherwise(0).alias(name)
                for name, condition in zip(_LINE_COUNT_COLUMNS, conditions, strict=True)
            ),
        )
    )
    warehouse.create(FEED_QUALITY.table)
    return start_stream(
        counts,
        warehouse,
        FEED_QUALITY.name,
        partial(FEED_QUALITY.add, warehouse),
        trigger,
    )


def stream_brand_year_avg_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 2,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed into a running count and mean price per brand and year."""
    warehouse = open_working_copy(spark, data_dir, output_dir)
    process_available_feed(
        warehouse, start_brand_year_prices, data_dir, inbox, portions
    )
    return BRAND_YEAR_PRICES.read(warehouse).drop("revenue")


def stream_monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 2,
    inbox: str | None = None,
    grace_days: int = 7,
) -> DataFrame:
    """Stream the feed into each month's mean price, both at close and restated for late sales.

    The closed figure is what accounting saw at the end of the grace period. Late sales are never
    dropped; they affect only the final figure.
    """
    start_query = partial(start_monthly_close, grace_days=grace_days)
    warehouse = open_working_copy(spark, data_dir, output_dir)
    process_available_feed(warehouse, start_query, data_dir, inbox, portions)
    return MONTHLY_CLOSE.read(warehouse).drop("on_time_revenue", "revenue")


def stream_country_price_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 2,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed into the highest and lowest list price of each brand country."""
    brands, countries = read_tables(spark, data_dir, BRANDS, COUNTRIES)
    start_query = partial(
        start_country_price_ranges, brands=brands, countries=countries
    )
    warehouse = open_working_copy(spark, data_dir, output_dir)
    process_available_feed(warehouse, start_query, data_dir, inbox, portions)
    return COUNTRY_PRICE_RANGES.read(warehouse)


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 2,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed into the sale count, spend, first and last date, and latest car per phone number."""
    warehouse = open_working_copy(spark, data_dir, output_dir)
    process_available_feed(warehouse, start_customer_totals, data_dir, inbox, portions)
    return CUSTOMER_TOTALS.read(warehouse).drop("last_sale")


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 2,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed into daily metrics on duplicate, incomplete, out-of-range, late and future-dated lines.

    A spike reveals a faulty outlet before it shows in the other reports. `delivered_rows` includes
    duplicates; all other metrics count distinct lines.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir)
    process_available_feed(warehouse, start_feed_quality, data_dir, inbox, portions)
    return FEED_QUALITY.read(warehouse)
