"""Shared load logic: row quarantine, key deduplication, id generation and atomic commits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
)

from forecourt.operators.constraints import Violations, has_any_violation, named
from forecourt.operators.groups import first_per_key, union_by_name
from forecourt.operators.joins import (
    KeySet,
    anti_join,
    coalesce_if_small,
    is_broadcastable,
)
from forecourt.operators.sequences import with_row_numbers
from forecourt.plans.rewrite import rewrite_files
from forecourt.schema import RESOLVED_ROWS, QUARANTINE, Table
from forecourt.sources.warehouse import Warehouse

MIN_ROWS_PER_FILE = 25_000

_RECORD_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RejectedRowsError(ValueError):
    """Raised when a row violates a constraint in a strict load. Nothing is committed."""


class LoadTransaction:
    """An atomic change to a warehouse. Create one with `begin_load`."""

    def __init__(
        self,
        warehouse: Warehouse,
        loaded_at: datetime | None,
        strict: bool,
        lineage: Mapping[str, object],
    ):
        self.warehouse = warehouse
        self.loaded_at = loaded_at or datetime.now(UTC).replace(tzinfo=None)
        self._strict = strict
        self._lineage = lineage
        self._set_aside: list[DataFrame] = []
        self._written_aside: list[DataFrame] = []
        self._retried: list[tuple[DataFrame, Column]] = []
        self._persisted: list[DataFrame] = []

    def persist(self, df: DataFrame) -> DataFrame:
        """Cache `df` on the executors until the load ends. Lost blocks are recomputed."""
        self._persisted.append(df.persist())
        return df

    def stamp(self, df: DataFrame, column: str = "created_at") -> DataFrame:
        """Add the load timestamp, which is the same for all rows in a load."""
        return df.withColumn(
            column,
            _non_inlined_literal(lit(self.loaded_at.isoformat()).cast("timestamp_ntz")),
        )

    def retry(self, table: Table, retried_keys: DataFrame, key_expr: Column) -> None:
        """Register incoming rows for `table` that may have been quarantined earlier.

        `retried_keys` has one column, and `key_expr` computes the same key from a quarantine entry.
        Matching entries move to `RESOLVED_ROWS` unless this load produces the same entry again.
        """
        if self.warehouse.has(QUARANTINE):
            self._retried.append(
                (
                    retried_keys.toDF("key"),
                    when(col("table_name") == table.name, key_expr),
                )
            )

    def screen(
        self, table: Table, checked: DataFrame, has_copies: bool = False
    ) -> DataFrame:
        """Return the rows with a null `refusal`, and quarantine the rest under the target `table`."""
        self._fail_if_strict(table, checked)
        entries = _build_quarantine_entries(table, checked)
        self._set_aside.append(entries.distinct() if has_copies else entries)
        return checked.filter(isnull("refusal")).drop("refusal")

    def screen_and_store(
        self,
        table: Table,
        checked: DataFrame,
        keep: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Filter rows like `screen` and overwrite all but the `keep` folders, computing the rows once.

        A single write partitions the rows into valid and quarantined subfolders. Only the valid
        partition is added to the table.
        """
        self._fail_if_strict(table, checked)
        outcome = when(isnull("refusal"), "stored").otherwise("set_aside")
        df = self.stamp(self._with_spread_ids(table, checked)).withColumn(
            "outcome", outcome
        )
        written = self._store(
            table, df, keep, {"outcome": "stored", **dict.fromkeys(partition_by, "*")}
        )
        self._note_ids(table, written)
        entries = _build_quarantine_entries(
            table, written.filter("outcome = 'set_aside'")
        )
        (self._set_aside if is_broadcastable(written) else self._written_aside).append(
            entries
        )
        return written.filter("outcome = 'stored'").drop("refusal", "outcome")

    def insert_if_absent(
        self, table: Table, df: DataFrame, *order_by: str, gather: bool = True
    ) -> DataFrame:
        """Append the first row, sorted by `order_by`, for each natural key not already in the table.

        Small inputs are coalesced to one partition. Set `gather=False` if they come from a join or
        aggregation over many partitions, since one task would repeat the setup for each partition.
        """
        self.warehouse.create(table)
        new_rows = first_per_key(
            coalesce_if_small(df) if gather else df, table.natural_key, order_by
        )
        if self.warehouse.folders(table):
            new_rows = anti_join(
                new_rows, self.warehouse.read_keys(table), table.natural_key
            )
        return self.append(table, new_rows, *order_by)

    def append(self, table: Table, df: DataFrame, *order_by: str) -> DataFrame:
        """Append valid rows, adding ids and the load timestamp if omitted, and return them as read back.

        The id strategy depends on the table, not the data. Tables with a natural key get consecutive
        ids sorted by `order_by`, which must be unique. The fact table is too large to sort, so each
        task uses its own id range.
        """
        existing_folders = self.warehouse.folders(table)

        def write_rows(df: DataFrame) -> DataFrame:
            needs_timestamp = "created_at" in set(table.columns) - set(df.columns)
            return self._store(
                table, self.stamp(df) if needs_timestamp else df, existing_folders
            )

        if table.id_column in table.natural_key:
            return write_rows(df)
        if table.id_column in df.columns or not table.natural_key:
            return self._note_ids(table, write_rows(self._with_spread_ids(table, df)))

        last_id = self.reserve_ids(table)
        if is_broadcastable(df):
            # Small inputs are numbered without partitioning, so skip the upfront persist and count.
            inserted = write_rows(
                with_row_numbers(df, order_by, table.id_column, last_id, row_count=0)
            )
            row_count = inserted.coalesce(1).count()
        else:
            row_count = self.persist(df).count()
            numbered = with_row_numbers(
                df, order_by, table.id_column, last_id, row_count
            )
            inserted = write_rows(numbered.coalesce(row_count // MIN_ROWS_PER_FILE + 1))
        self.reserve_ids(table, row_count)
        if row_count == 0:
            self.warehouse.set_folders(table, existing_folders)
        return inserted

    def reserve_ids(self, table: Table, count: int = 0) -> int:
        """Advance the table's id high-water mark by `count`, and return its previous value.

        The table is scanned only to initialize the mark. Call this before deleting rows so that
        their ids are never reused.
        """
        last_id = self.warehouse.last_ids.get(table.name)
        if last_id is None:
            is_empty = not self.warehouse.folders(table)
            last_id = 0 if is_empty else get_max_id(self.warehouse.read(table), table)
        self.warehouse.last_ids[table.name] = last_id + count
        return last_id

    def _with_spread_ids(self, table: Table, df: DataFrame) -> DataFrame:
        """Add unique, non-consecutive ids if omitted. The result must be written immediately.

        The ids are generated by the write task, and only one attempt of each task is committed.
        """
        new_id = monotonically_increasing_id() + _non_inlined_literal(
            lit(self.reserve_ids(table) + 1).cast("long")
        )
        return (
            df
            if table.id_column in df.columns
            else df.withColumn(table.id_column, new_id)
        )

    def _note_ids(self, table: Table, written: DataFrame) -> DataFrame:
        self.warehouse.last_ids[table.name] = max(
            self.reserve_ids(table), get_max_id(written, table)
        )
        return written

    def _store(
        self,
        table: Table,
        df: DataFrame,
        keep: Sequence[str],
        partitions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        lineage = self._lineage
        lineage_columns = {
            f.name: lit(lineage[f.name]).cast(f.type)
            for f in table.lineage
            if f.name in lineage
        }
        return self.warehouse.replace(
            table, df.withColumns(lineage_columns), keep, partitions
        ).drop(*lineage_columns)

    def _fail_if_strict(self, table: Table, checked: DataFrame) -> None:
        if self._strict and (
            rejected_row := _build_quarantine_entries(table, checked)
            .filter("status = 'rejected'")
            .first()
        ):
            raise RejectedRowsError(
                f"{table.name}: row {rejected_row.row_id}: {rejected_row.reason}"
            )

    def _store_set_aside(self) -> None:
        """Append the load's quarantine entries in a single write, skipping those that already exist."""
        # Rebalance to avoid one tiny file per task. Entries read back from files do not need this
        # shuffle, since the scan already packs files into partitions by size.
        rebalanced = (
            [union_by_name(self._set_aside).hint("rebalance")]
            if self._set_aside
            else []
        )
        if not rebalanced and not self._written_aside:
            return
        entries = union_by_name([*rebalanced, *self._written_aside])
        if self._retried:
            failed_keys = KeySet(entries.select(*QUARANTINE.natural_key))
            for retried_keys, key_expr in self._retried:
                self._resolve(KeySet(retried_keys), key_expr, failed_keys)
        if self.warehouse.has(QUARANTINE):
            entries = anti_join(
                entries, self.warehouse.read(QUARANTINE), QUARANTINE.natural_key
            )
        self.warehouse.append(QUARANTINE, self.stamp(entries))

    def _resolve(
        self, retried_keys: KeySet, key_expr: Column, failed_keys: KeySet
    ) -> None:
        """Move quarantine entries matching `retried_keys` to `RESOLVED_ROWS`, except those in `failed_keys`."""

        def filter_entries(entries: DataFrame, resolved: bool = True) -> DataFrame:
            flagged = retried_keys.flag(
                failed_keys.flag(entries, "repeated").withColumn("key", key_expr),
                "offered",
            )
            is_resolved = col("offered") & ~col("repeated")
            return flagged.filter(is_resolved if resolved else ~is_resolved).select(
                *entries.columns
            )

        def move_resolved(entries: DataFrame) -> DataFrame:
            self.warehouse.append(
                RESOLVED_ROWS, self.stamp(filter_entries(entries), "resolved_at")
            )
            return filter_entries(entries, resolved=False)

        rewrite_files(self.warehouse, QUARANTINE, filter_entries, move_resolved)

    def _release(self) -> None:
        for df in reversed(self._persisted):
            df.unpersist()


@contextmanager
def begin_load(
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    strict: bool = False,
    **lineage: object,
) -> Iterator[LoadTransaction]:
    """Start a load transaction. Loaded and quarantined rows are committed together when the block ends.

    `loaded_at` defaults to the current UTC time. A `strict` load raises `RejectedRowsError` instead
    of quarantining rejected rows; unmatched rows are quarantined either way. `lineage` provides
    the lineage column values for all rows that the load writes.
    """
    load = LoadTransaction(warehouse, loaded_at, strict, lineage)
    try:
        with warehouse.transaction():
            yield load
            load._store_set_aside()
    finally:
        load._release()


def refusal(
    source: DataFrame,
    id_column: str,
    violations: Violations,
    failed_lookups: Violations | None = None,
) -> Column:
    """Build the column used by `LoadTransaction.screen`: null for valid rows, else quarantine details.

    Rows matching `violations` are marked rejected, and rows matching `failed_lookups` unmatched.
    Unmatched takes precedence if both apply. The record contains the columns of `source`.
    """
    failed_lookups = failed_lookups or {}
    is_unmatched = has_any_violation(failed_lookups)
    details = struct(
        col(id_column).alias("row_id"),
        when(is_unmatched, "unmatched").otherwise("rejected").alias("status"),
        when(is_unmatched, named(failed_lookups))
        .otherwise(named(violations))
        .alias("reason"),
        serialize_record(source),
    )
    return when(is_unmatched | has_any_violation(violations), details).alias("refusal")


def serialize_record(source: DataFrame) -> Column:
    """Serialize a row of `source` as the JSON `record` of a quarantine entry."""
    return to_json(struct(*source.columns), _RECORD_FORMAT).alias("record")


def _non_inlined_literal(literal: Column) -> Column:
    """Wrap a literal so that Spark passes it to generated code by reference instead of inlining it.

    Otherwise each load and micro-batch would compile its own classes and run them without JIT warm-up.
    """
    return get(array(literal), spark_partition_id() * 0)


def _build_quarantine_entries(table: Table, checked: DataFrame) -> DataFrame:
    entries = checked.filter(isnotnull("refusal")).select(
        "refusal.*", lit(table.name).alias("table_name")
    )
    return entries.withColumn(
        "fingerprint", unhex(md5(concat_ws("\n", "table_name", "reason", "record")))
    )


def read_quarantine_entries(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the unresolved quarantine entries for `table`."""
    entries = warehouse.read(QUARANTINE, None if warehouse.has(QUARANTINE) else [])
    return entries.filter(col("table_name") == table.name)


def parse_record(source: Table) -> Column:
    """Parse a quarantine entry's JSON `record` into a struct with the schema of `source`."""
    return from_json("record", source.ddl, _RECORD_FORMAT)


def read_quarantined_rows(
    warehouse: Warehouse, table: Table, source: Table
) -> DataFrame:
    """Return the quarantined rows for `table`, parsed with the `source` schema, for correction and retry."""
    entries = read_quarantine_entries(warehouse, table)
    return entries.withColumn("record", parse_record(source)).select(
        "record.*", "status", "reason"
    )


def get_max_id(df: DataFrame, table: Table) -> int:
    """Return the maximum value of the table's id column in `df`, or 0 if `df` is empty."""
    return df.agg(F.max(table.id_column)).first()[0] or 0
