"""Helpers for building small test tables and comparing Spark results with DuckDB's."""

from __future__ import annotations

import importlib
import importlib.util
import io
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import (
    LOOKUP_LISTS,
    SALE_FEED,
    SALE_FIXES,
    SALE_TEXTS,
    STORED_TABLES,
    Table,
)

INPUT_TABLES = (*STORED_TABLES, SALE_FEED, SALE_FIXES, SALE_TEXTS, *LOOKUP_LISTS)

# Jobs on tiny tables mostly wait on Spark's scheduler, so several can run concurrently.
CONCURRENT_CASES = 6

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Dates, timestamps and decimals may be strings."""
    rows = list(rows)
    columns = {}
    for index, field in enumerate(table.fields):
        arrow_type = _ARROW_TYPES.get(field.type) or pa.decimal128(
            *map(int, re.findall(r"\d+", field.type))
        )
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[field.name] = pa.array(string_values, pa.string()).cast(arrow_type)
    return pa.table(columns)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def create_df_from_columns(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a multi-partition DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(columns)).repartition(6)


def sale(sale_id: int | None, auto: str = "Aa Bb, red", **changes) -> tuple:
    """Build a synthetic row for the denormalized sales table, with `changes` overriding the defaults."""
    defaults = {
        "id": sale_id,
        "auto": auto,
        "gasoline_consumption": "5.0",
        "price": "100.00",
        "date": "2022-01-15",
        "person_name": "Ann Bo",
        "phone": "+1-000-0001",
        "discount": "0.0",
        "brand_origin": None,
    }
    return tuple((defaults | changes).values())


def line(line_id: int, sale_row: tuple, batch_id: int = 1) -> tuple:
    """Build a sale feed record containing `sale_row`."""
    return (line_id, batch_id, "2022-01-16 00:00:00", *sale_row)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `rows_by_table` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, ())),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            if table.name in sql:
                connection.sql(
                    f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def expected_sql(job) -> str | None:
    """Return the reference SQL defined in the job's package, or None if there is none."""
    module = f"{job.__module__.rpartition('.')[0]}.expected_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
