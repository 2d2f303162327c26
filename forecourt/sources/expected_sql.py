"""Expected results of the catalog jobs, as DuckDB SQL over the input tables."""

from forecourt.schema import STORED_TABLES

SCAN_LANDING_TABLE = "SELECT * FROM raw_sales"

CREATE_TABLES = " UNION ALL ".join(
    f"""SELECT '{table.sql_name}' AS table_name, {len(table.fields)} AS column_count,
               count(*) AS row_count FROM {table.name}""" for table in STORED_TABLES
)
