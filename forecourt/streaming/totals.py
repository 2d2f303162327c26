"""Running totals over a stream, deduplicated to the first line of each sale.

Spark's state store holds the line with the lowest `line_id` for each id. Each micro-batch adds its
accepted lines to a totals table and a log. A line whose id has been seen only once is always accepted.
Resends are compared with the log by `line_id`, so the result does not depend on timestamps.
There is no watermark, because a resend or a late sale may arrive at any time.

Lines may arrive out of order. If a lower `line_id` arrives for an id that was already counted,
the groups that contained the superseded line are recomputed from the log.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.groups import last_per_key, union_by_name
from forecourt.operators.joins import (
    is_broadcastable,
    lookup_join,
    prefilter_by_keys,
    materialize_for_size_stats,
)
from forecourt.plans.landing import is_complete
from forecourt.schema import Field, Table
from forecourt.scratch import materialize
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.feed import Trigger, start_stream

# Updates to a large totals table are appended as increments; it is rewritten after this many.
MAX_INCREMENTS = 32


@dataclass(frozen=True)
class Total:
    """An aggregate column. `combine` must work on both input lines and partial aggregates."""

    type: str
    combine: Callable[[str], Column]


@dataclass(frozen=True)
class RunningTotals:
    """A table of `totals` grouped by `keys`, plus `derived` columns. Mapping values give the column types."""

    name: str
    keys: Mapping[str, str]
    totals: Mapping[str, Total]
    derived: Mapping[str, tuple[str, Callable[[], Column]]] = field(
        default_factory=dict
    )

    @property
    def table(self) -> Table:
        column_types = {
            **self.keys,
            **{name: total.type for name, total in self.totals.items()},
            **{name: data_type for name, (data_type, _) in self.derived.items()},
            "batch_no": "bigint",
        }
        return Table(
            self.name,
            tuple(Field(name, data_type) for name, data_type in column_types.items()),
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row per group, excluding empty groups, whose totals are all null."""
        df = self._current(warehouse, warehouse.read(self.table))
        return df.dropna("all", subset=list(self.totals)).drop("batch_no")

    def add(
        self,
        warehouse: Warehouse,
        lines: DataFrame,
        batch_no: int,
        reset: DataFrame | None = None,
    ) -> None:
        """Merge `lines` into the stored totals, after clearing the groups listed in `reset`."""
        keys = list(self.keys)
        stored = warehouse.read(self.table)
        lines = lines if reset is None else union_by_name([lines, reset])
        should_rewrite = (
            is_broadcastable(stored)
            or len(warehouse.folders(self.table)) >= MAX_INCREMENTS
        )

        current_totals = self._current(
            warehouse,
            stored if should_rewrite else prefilter_by_keys(stored, lines, keys),
        )
        if not should_rewrite:
            current_totals = current_totals.join(
                lines.select(*keys).distinct(), keys, "left_semi"
            )
        if reset is not None:
            current_totals = current_totals.join(reset, keys, "left_anti")
        updated_totals = (
            union_by_name([current_totals, lines])
            .groupBy(*keys)
            .agg(
                *(
                    total.combine(name).alias(name)
                    for name, total in self.totals.items()
                )
            )
            .withColumns(
                {
                    name: build_column()
                    for name, (_, build_column) in self.derived.items()
                }
            )
            .withColumn("batch_no", lit(batch_no))
        )
        (warehouse.replace if should_rewrite else warehouse.append)(
            self.table, updated_totals
        )

    def _current(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        has_increments = len(warehouse.folders(self.table)) > 1
        return last_per_key(df, list(self.keys), ["batch_no"]) if has_increments else df


def select_first_complete_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each `id` in a batch, emit the complete line with the lowest `line_id` seen so far.

    `is_resent` flags ids received more than once. Unlike `dropDuplicates`, this aggregation
    combines resends before the shuffle and also selects by `line_id` among duplicates in
    the same batch.
    """
    return (
        lines.filter(is_complete())
        .groupBy("id")
        .agg(
            F.min(struct("line_id", *columns)).alias("line"),
            (count("*") > 1).alias("is_resent"),
        )
        .select("id", "line.*", "is_resent")
    )


def _filter_uncounted_lines(batch_df: DataFrame, logged_lines: DataFrame) -> DataFrame:
    """Keep lines with a new id, or a lower `line_id` than any logged for it. `replaces` flags the latter."""
    resent = batch_df.filter("is_resent")
    min_line_ids = (
        prefilter_by_keys(logged_lines, resent, ["id"])
        .groupBy("id")
        .agg(F.min("line_id").alias("counted"))
    )
    return (
        batch_df.join(min_line_ids, "id", "left")
        .filter(isnull("counted") | (col("line_id") < col("counted")))
        .withColumn("replaces", isnotnull("counted"))
        .drop("is_resent", "counted")
    )


def start_sale_totals(
    warehouse: Warehouse, report: RunningTotals, lines: DataFrame, trigger: Trigger
) -> StreamingQuery:
    """Start a stream that maintains `report`. `lines` must have a column for every key and total."""
    keys = list(report.keys)
    log_table = Table(f"{report.name}_lines", sorted_by="id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read more than once, but its state must be updated just once.
        batch_df = materialize(batch_df)
        uncounted_lines = _filter_uncounted_lines(
            batch_df,
            (
                warehouse.read(log_table)
                if warehouse.has(log_table)
                else batch_df.limit(0)
            ),
        )
        new_lines = warehouse.append(
            log_table, uncounted_lines.withColumn("batch_no", lit(batch_id))
        )
        replaced_ids = new_lines.filter("replaces").select("id")
        if replaced_ids.isEmpty():
            report.add(warehouse, new_lines, batch_id)
            return

        logged_lines = warehouse.read(log_table)
        prior_lines = logged_lines.filter(col("batch_no") < batch_id)
        stale_keys = materialize_for_size_stats(
            lookup_join(prior_lines, replaced_ids, ["id"], "left_semi")
            .select(*keys)
            .distinct()
        )
        lines_to_recount = _exclude_superseded_lines(
            lookup_join(prior_lines, stale_keys, keys, "left_semi"), logged_lines
        )
        report.add(
            warehouse,
            new_lines.unionByName(lines_to_recount),
            batch_id,
            reset=stale_keys,
        )

    warehouse.create(report.table)
    first_lines = select_first_complete_lines(lines, [*keys, *report.totals])
    return start_stream(
        first_lines,
        warehouse,
        report.name,
        process_batch,
        trigger,
        appends_to=[log_table],
    )


def _exclude_superseded_lines(lines: DataFrame, logged_lines: DataFrame) -> DataFrame:
    """Return the `lines` that have not been superseded by a logged line."""
    replacements = (
        logged_lines.filter("replaces")
        .groupBy("id")
        .agg(F.min("line_id").alias("winner"))
    )
    joined = lookup_join(
        lines, materialize_for_size_stats(replacements), ["id"], "left"
    )
    return joined.filter(col("line_id") == coalesce("winner", "line_id")).drop("winner")
