"""Copy-on-write updates and deletes that rewrite only the affected files."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from forecourt.operators.joins import KeySet, lookup_join, prefilter_by_keys
from forecourt.schema import Table
from forecourt.sources.warehouse import Warehouse


def rewrite_rows(
    warehouse: Warehouse,
    table: Table,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `transform` to the files that contain any of `keys`, leaving other files untouched."""

    def filter_by_keys(df: DataFrame) -> DataFrame:
        file_keys = df.select(*keys.columns, "file")
        return lookup_join(
            prefilter_by_keys(file_keys, keys, keys.columns),
            keys,
            keys.columns,
            "left_semi",
        )

    rewrite_files(warehouse, table, filter_by_keys, transform)


def rewrite_files(
    warehouse: Warehouse,
    table: Table,
    row_filter: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `transform` to all rows of the files in which at least one row passes `row_filter`."""
    entries = warehouse.folders(table)
    if not entries:
        return
    table_df = warehouse.read(table)
    matched_df = row_filter(
        table_df.select(*table_df.columns, col("_metadata.file_path").alias("file"))
    )
    # Safe to collect: at most one row per file, and Spark already lists every file to scan the table.
    affected_uris = [row.file for row in matched_df.select("file").distinct().collect()]
    if not affected_uris:
        return

    affected_files, all_files = (
        {warehouse.files.absolute(unquote(uri)) for uri in uris}
        for uris in (affected_uris, table_df.inputFiles())
    )
    manifest = set(entries)
    affected_entries = {_find_manifest_entry(file, manifest) for file in affected_files}
    retained = [entry for entry in entries if entry not in affected_entries]
    retained += sorted(
        file
        for file in all_files - affected_files
        if _find_manifest_entry(file, manifest) in affected_entries
    )
    warehouse.replace(
        table,
        transform(warehouse.read(table.with_lineage, sorted(affected_files))),
        retained,
    )


def delete_rows(warehouse: Warehouse, table: Table, keys: DataFrame) -> None:
    """Delete the rows that match any of `keys`."""
    keys_to_delete = KeySet(keys)
    rewrite_files(warehouse, table, keys_to_delete.matching, keys_to_delete.others)


def remap_foreign_key(
    warehouse: Warehouse,
    table: Table,
    mapping: DataFrame,
    old_column: str,
    new_column: str,
) -> None:
    """Replace each `old_column` value found in `mapping` with the corresponding `new_column` value."""

    def apply_mapping(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, mapping.select(old_column, new_column), [old_column], "left"
        )
        return joined_df.withColumn(old_column, coalesce(new_column, old_column)).drop(
            new_column
        )

    rewrite_rows(warehouse, table, mapping.select(old_column), apply_mapping)


def _find_manifest_entry(file: str, entries: set[str]) -> str:
    """Return the manifest entry for `file`: either the file itself or an ancestor directory."""
    path = file
    while path not in entries:
        if "/" not in path:
            raise LookupError(f"{file} is not among the table's folders")
        path = path.rpartition("/")[0]
    return path
