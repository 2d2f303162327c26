"""Normalize person names so that differently formatted variants match."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    length,
    lower,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    trim,
    upper,
    when,
)


def normalize_name(column: str) -> Column:
    """Lowercase a name, strip accents and apostrophes, and collapse separators to single spaces."""

    # Spark has no built-in Unicode decomposition. ASCII values don't need it and stay in the JVM.
    @arrow_udf("string")
    def normalize_nfkd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    non_ascii_name = when(octet_length(column) > length(column), col(column))
    # Uppercase first so that `ß` is case-folded to `ss`.
    lowercased = lower(upper(coalesce(normalize_nfkd(non_ascii_name), column)))
    unaccented = regexp_replace(lowercased, r"[\u0300-\u036f'’]", "")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def sort_words(name: Column | str) -> Column:
    """Sort the words in a name so that `family given` and `given family` match."""
    return array_join(sort_array(array_remove(split(name, " "), "")), " ")
