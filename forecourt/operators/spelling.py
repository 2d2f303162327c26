"""Fuzzy matching of texts to known names by edit distance, using an equi-join.

If a name is split into k + 1 segments, k edits leave at least one segment intact and shifted by
at most k positions (Li et al., "Pass-Join", 2011). Joining on segments therefore finds every name
within k edits, with a fixed number of join keys per text regardless of its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    floor,
    levenshtein,
    lit,
    lower,
    overlay,
    reverse,
    sequence,
    struct,
    substr,
    when,
)

from forecourt.operators.joins import lookup_join


def with_nearest_name(
    texts: DataFrame, names: DataFrame, max_edits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add the `name` closest to each distinct `text`, or null if none is within `max_edits`.

    Uses case-insensitive Levenshtein distance over code points, breaking ties by name order. Only
    names that match the text on the blocking columns in `within` are considered.
    """
    is_match = col("edits") <= max_edits
    return (
        _with_candidates(texts, names, max_edits, within)
        .groupBy(*texts.columns)
        .agg(F.min(when(is_match, struct("edits", "name")))["name"].alias("name"))
    )


def match_unambiguous_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the distinct `texts` that unambiguously match one of `names`, with that `name`.

    An exact match takes priority. Otherwise the closest name, ignoring case, must be unique and at
    most one edit away. Transposing two adjacent characters also counts as one edit here.
    """
    text = col("lower_text")
    name = col("lower_name")

    def is_transposed_at(position: Column) -> Column:
        return overlay(text, reverse(substr(text, position, lit(2))), position) == name

    is_transposition = (col("edits") == 2) & exists(
        sequence(lit(1), F.length(text)), is_transposed_at
    )
    distance = (
        when(col("text") == col("name"), -1)
        .when(is_transposition, 1)
        .otherwise(col("edits"))
    )
    return (
        _with_candidates(texts, names, 2, ())
        .withColumn("distance", distance)
        .filter(col("distance") <= 1)
        .groupBy(*texts.columns)
        .agg(
            F.min(struct("distance", "name"))["name"].alias("name"),
            F.max(struct(-col("distance"), "name"))["name"].alias("last_as_near"),
        )
        .filter(col("name") == col("last_as_near"))
        .drop("last_as_near")
    )


def _with_candidates(
    texts: DataFrame, names: DataFrame, max_edits: int, within: Sequence[str]
) -> DataFrame:
    """Join each text to candidate names and add their edit distance as `edits`.

    Includes every name within `max_edits`, and may include duplicates and more distant names.
    """
    segment_count = max_edits + 1
    segment_numbers = explode(sequence(lit(0), lit(max_edits)))
    index = (
        names.select(*within, "name", lower("name").alias("lower_name"))
        .withColumn("name_length", F.length("lower_name"))
        .withColumn("piece_no", segment_numbers)
        .withColumn("piece", _extract_segment("lower_name", segment_count, lit(0)))
    )

    length = F.length("lower_text")
    probes = (
        texts.withColumn("lower_text", lower("text"))
        .withColumn(
            "name_length", explode(sequence(length - max_edits, length + max_edits))
        )
        .withColumn("piece_no", segment_numbers)
        # At least one intact segment is preceded by at most `piece_no` edits, which bounds its shift.
        .withColumn("shift", explode(sequence(-col("piece_no"), "piece_no")))
        .withColumn(
            "piece", _extract_segment("lower_text", segment_count, col("shift"))
        )
    )
    candidates = lookup_join(
        probes, index, [*within, "name_length", "piece_no", "piece"], "left"
    )
    return candidates.withColumn("edits", levenshtein("lower_text", "lower_name"))


def _extract_segment(text_column: str, segment_count: int, shift: Column) -> Column:
    """Extract segment `piece_no`, using the bounds for a name of `name_length` offset by `shift`."""
    start = floor(col("name_length") * col("piece_no") / segment_count)
    end = floor(col("name_length") * (col("piece_no") + 1) / segment_count)
    return substr(
        text_column, (start + shift + 1).cast("int"), (end - start).cast("int")
    )
