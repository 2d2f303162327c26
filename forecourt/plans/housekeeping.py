"""Warehouse maintenance: small-file compaction and detection of unreferenced paths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from forecourt.operators.groups import union_by_name
from forecourt.schema import QUARANTINE, STORED_TABLES, Table
from forecourt.sources.warehouse import Warehouse, open_working_copy

SMALL_FOLDER_BYTES = 128 * 1024 * 1024


def compact(
    warehouse: Warehouse, table: Table, small_bytes: int = SMALL_FOLDER_BYTES
) -> int:
    """Compact the table's small folders into one with evenly sized files; return the number merged."""
    entries_by_folder = defaultdict(list)
    for entry in warehouse.folders(table):
        entries_by_folder[warehouse.files.folder_of(entry)].append(entry)
    small_folders = [
        paths
        for paths in entries_by_folder.values()
        if sum(map(warehouse.files.size, paths)) < small_bytes
    ]
    if len(small_folders) < 2:
        return 0
    to_compact = set(chain.from_iterable(small_folders))
    to_keep = [entry for entry in warehouse.folders(table) if entry not in to_compact]
    warehouse.replace(
        table,
        warehouse.read(table.with_lineage, sorted(to_compact)).hint("rebalance"),
        keep=to_keep,
    )
    return len(small_folders)


def find_unreferenced_paths(warehouse: Warehouse, table: Table) -> list[str]:
    """Return the table's folders and files that were replaced or never committed.

    They are safe to delete only once no running job or copy of the warehouse reads them. Checking
    that and deleting them is left to the caller.
    """
    referenced_paths = warehouse.all_folders()

    def walk_unreferenced(pattern: str) -> Iterator[str]:
        for path in warehouse.files.matches(pattern):
            if any(
                referenced.startswith(f"{path}/") for referenced in referenced_paths
            ):
                yield from walk_unreferenced(f"{path}/[^_.]*")
            elif path not in referenced_paths:
                yield path

    return list(walk_unreferenced(f"{warehouse.root}/{table.name}/*"))


def compact_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact small folders left by frequent loads; return merged folder and row counts per table."""
    warehouse = open_working_copy(spark, data_dir, output_dir, *STORED_TABLES)
    tables = [table for table in (*STORED_TABLES, QUARANTINE) if warehouse.has(table)]
    merged_counts = {table: compact(warehouse, table) for table in tables}
    return union_by_name(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(folder_count).alias("merged_folders"),
            count("*").alias("row_count"),
        )
        for table, folder_count in merged_counts.items()
    )
