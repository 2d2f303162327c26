"""Joins that broadcast only tables known to be small, and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from forecourt.operators.skew import plan_slices
from forecourt.scratch import materialize

# Prefiltering by a batch's keys is only worthwhile if the table is at least this many times larger.
MIN_NARROWING = 2
# Maximum number of id ranges pushed down to Parquet, and the number of buckets used to find them.
MAX_ID_RANGES, ID_CELLS = 16, 4096
# Bloom filters use one 64-bit word per two keys, up to 32 MB. Beyond that, false positives increase.
KEYS_PER_FILTER_WORD = 2
MAX_FILTER_WORDS = 1 << 22

_SALT, _FOUND = "_salt", "_found"


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`.

    The size comes from the files read, with no credit for filters or grouping. No job runs.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_in_bytes(df) <= threshold


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table so that later joins get accurate size statistics."""
    return df if is_broadcastable(df) else materialize(df.hint("rebalance"))


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so that grouping needs no shuffle or extra job."""
    return df.coalesce(1) if is_broadcastable(df) else df


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a lookup `table` that has about one row per key.

    A small table is broadcast. A large one is first prefiltered if `df` is much smaller. Hot keys
    are then salted, and only their lookup rows are replicated for each salt. Adaptive query
    execution is not enough here, since it does not split a skewed join whose other side comes
    directly from an aggregation.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if is_broadcastable(table):
        return df.join(broadcast(table), list(keys), how)

    table = prefilter_by_keys(table, df, keys)
    slice_plan = plan_slices(df, keys)
    if not slice_plan.cuts:
        return df.join(table, list(keys), how)

    salt_count = slice_plan.slice_count()
    # Id columns distinguish most rows, and the input partition id spreads exact duplicates. Unlike
    # a random salt, both are deterministic across task retries.
    id_columns = [name for name, dtype in df.dtypes if dtype == "bigint"]
    salted = df.withColumn(
        _SALT, pmod(xxhash64(spark_partition_id(), *id_columns), salt_count)
    )
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `stored_df` by the keys in `batch_df`. The result may include non-matching rows.

    A table larger than the batch is filtered during the scan, so that joining the two shuffles
    about as many rows as the batch has, whatever its size. Row groups outside the batch's id
    ranges are skipped. The rest is filtered by a broadcast semi join if there are few keys, and by
    a size-capped Bloom filter otherwise.
    """
    batch_keys = batch_df.select(*keys)
    if is_broadcastable(stored_df) or _estimate_size_in_bytes(
        batch_keys
    ) * MIN_NARROWING > _estimate_size_in_bytes(stored_df.select(*keys)):
        return stored_df
    for key in (name for name, dtype in batch_keys.dtypes if dtype == "bigint"):
        stored_df = stored_df.filter(_build_id_range_filter(batch_keys, key))
    if is_broadcastable(batch_keys):
        return stored_df.join(broadcast(batch_keys), list(keys), "left_semi")
    return _apply_bloom_filter(stored_df, batch_keys)


def _build_id_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers all batch ids and excludes the widest gaps between them."""
    ids = col(key)
    min_id, max_id = batch_df.agg(F.min(ids), F.max(ids)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(ids, ((max_id - min_id) // ID_CELLS).bit_length())
    id_ranges = sorted(
        row[1:]
        for row in batch_df.dropna()
        .groupBy(bucket)
        .agg(F.min(ids), F.max(ids))
        .collect()
    )
    gaps = [(left[1], right[0]) for left, right in zip(id_ranges, id_ranges[1:])]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    bounds = [min_id, *(bound for gap in sorted(widest_gaps) for bound in gap), max_id]
    return reduce(
        or_, (ids.between(low, high) for low, high in zip(bounds[::2], bounds[1::2]))
    )


def _apply_bloom_filter(
    df: DataFrame, batch_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `df` with a blocked Bloom filter: each key sets four bits in a word, and all must match."""
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in batch_keys.columns))
    word_count = min(batch_keys.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(shiftright(key_hash, 24), word_count)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), n) for n in bit_positions),
    )
    bloom_filter = batch_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    all_bits_set = bitwise_not("_bits").bitwiseAND(mask) == 0
    return df.join(
        broadcast(bloom_filter), (word_index == col("_word")) & all_bits_set, how
    )


def anti_join(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `stored_df`. Expects one batch row per key."""
    stored_keys = stored_df.select(*keys)
    stored_keys = (
        broadcast(stored_keys)
        if is_broadcastable(stored_keys)
        else prefilter_by_keys(stored_keys, batch_df, keys).distinct()
    )
    return batch_df.join(stored_keys, list(keys), "left_anti")


class KeySet:
    """Exact key membership tests for DataFrames that are too large or too wide to shuffle.

    Small key sets are broadcast. Larger sets of ids are broadcast as a bitmap of 64 ids per word,
    if it fits in `MAX_FILTER_WORDS`. Otherwise only rows that pass a Bloom filter are joined to
    the keys. Duplicate keys are allowed, and nulls never match.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.dropna().distinct()
        self._bitmap = None
        if is_broadcastable(self._keys):
            return
        if [dtype for _, dtype in keys.dtypes] == ["bigint"]:
            word_index, mask = self._place()
            bitmap = materialize(
                keys.dropna()
                .groupBy(word_index.alias("_word"))
                .agg(bit_or(mask).alias("_bits"))
            )
            if bitmap.count() <= MAX_FILTER_WORDS:
                self._bitmap = bitmap
                return
        self._keys = materialize(self._keys)

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name`, true if the row's key is in the set. Key column names must match."""
        keys = self._keys.columns
        flagged_keys = self._keys.withColumn(name, lit(True))
        if self._bitmap is not None:
            word_index, mask = self._place()
            flagged = df.join(
                broadcast(self._bitmap), word_index == col("_word"), "left"
            )
            flagged = flagged.withColumn(name, col("_bits").bitwiseAND(mask) != 0)
        elif is_broadcastable(self._keys):
            flagged = df.join(broadcast(flagged_keys), keys, "left")
        else:
            candidates = lookup_join(
                _apply_bloom_filter(df, self._keys), flagged_keys, keys, "left"
            )
            unmatched = _apply_bloom_filter(df, self._keys, "left_anti")
            flagged = candidates.unionByName(unmatched, allowMissingColumns=True)
        return flagged.select(*df.columns, col(name).eqNullSafe(True).alias(name))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self.flag(df, _FOUND).filter(col(_FOUND)).drop(_FOUND)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self.flag(df, _FOUND).filter(~col(_FOUND)).drop(_FOUND)

    def _place(self) -> tuple[Column, Column]:
        """Return an id's word index in the bitmap and its bit mask within that word."""
        key = col(self._keys.columns[0]).cast("bigint")
        mask = call_function(
            "shiftleft", lit(1).cast("long"), key.bitwiseAND(63).cast("int")
        )
        return shiftright(key, 6), mask
