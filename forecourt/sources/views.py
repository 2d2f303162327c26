"""Read-only catalog views over a table's current Parquet folders.

A write that bypassed the load jobs would skip validation and the manifest, and could end up in folders
shared with another warehouse. Spark rejects inserts into a view, which prevents such writes.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forecourt.schema import Table


def create_or_replace_view(
    spark: SparkSession,
    name: str,
    table: Table,
    folders: Sequence[str],
    catalog_dir: str,
) -> None:
    """Create or replace the view `name`. Its namespace is created under `catalog_dir` if it is missing."""
    namespace = name.partition(".")[0]
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION :folder",
        {"folder": f"{catalog_dir}/{namespace}"},
    )
    values = (f"`{field.name}`" if folders else "NULL" for field in table.fields)
    columns = ", ".join(
        f"CAST({value} AS {f.type}) AS `{f.name}`"
        for value, f in zip(values, table.fields)
    )
    source_clause = (
        f"FROM parquet.`{_glob(folders).replace('`', '``')}`"
        if folders
        else "WHERE false"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} {source_clause}")


def _glob(folders: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly the given folders."""
    if len(folders) == 1:
        return folders[0]
    prefix = posixpath.commonprefix(folders).rpartition("/")[0] + "/"
    return (
        prefix + "{" + ",".join(folder.removeprefix(prefix) for folder in folders) + "}"
    )
