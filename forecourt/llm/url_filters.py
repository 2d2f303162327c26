"""Point-in-time filtering of URL captures against the blocklists and allowlists in effect at fetch time.

Domains change owners and lists are corrected, so the current list does not apply to an old crawl.
Timestamped entries are converted to validity intervals, and an as-of join finds the active one.

An entry has a `list_name`, a `pattern`, an `action` (`block`, `allow` or `remove`), a `listed_at`
timestamp, and optionally `expires_at`. A pattern is a domain, which also matches its subdomains,
optionally followed by whole path segments: `example.com/forum`. The scheme, user, port, query and
fragment are ignored, and the host is case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from forecourt.llm.as_of import as_of_join
from forecourt.llm.corpus import MIN_SLICE_ROWS, releasing_shuffles
from forecourt.operators.joins import lookup_join
from forecourt.operators.sequences import Lead, with_window_measures
from forecourt.operators.skew import plan_slices
from forecourt.scratch import materialize

# In ascending order of priority, which breaks ties between entries.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USER = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_HOST_AND_PATH = _SCHEME_AND_USER + r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_LISTING_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals [`valid_from`, `valid_to`) in which each list blocked or allowed each pattern.

    An entry is valid until it expires or is superseded by the list's next entry for the pattern;
    `valid_to` is null if neither happens. Timestamp ties are broken by action priority, then by latest
    expiry. Entries without a host, timestamp or known action are ignored. A null list name becomes
    an empty string.
    """
    expiry = (
        _to_micros("expires_at")
        if "expires_at" in entries.columns
        else lit(None).cast("long")
    )
    valid_entries = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_pattern(
            _extract_host_labels("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        _to_micros("listed_at").alias("time"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("strength"),
        expiry.alias("expiry"),
    ).filter(
        col("pattern").rlike("^[^/]") & col("time").isNotNull() & (col("strength") > 0)
    )

    top_entry = F.max(
        struct("strength", isnull("expiry").alias("is_lasting"), "expiry")
    )
    changes = materialize(
        valid_entries.groupBy(*_LISTING_KEYS, "time").agg(top_entry.alias("entry"))
    )
    slice_plan = plan_slices(changes, _LISTING_KEYS, ["time"], min_rows=MIN_SLICE_ROWS)
    intervals = with_window_measures(
        changes, slice_plan, next_time=Lead("time")
    ).select(
        *_LISTING_KEYS,
        element_at(lit(list(ACTIONS)), col("entry.strength").cast("int")).alias(
            "action"
        ),
        timestamp_micros("time").alias("valid_from"),
        timestamp_micros(least("next_time", "entry.expiry")).alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != "remove") & _is_before("valid_from", "valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add or replace a `verdict` column, based on each capture's `url` and `fetched_at`.

    The verdict is a struct of `blocked`, `n_active` (the number of entries matching the URL at fetch
    time), and the interval of the highest-precedence entry. Precedence is by longest host, then
    longest path, then block over allow, then last list name in sort order. A capture without a host
    or timestamp matches nothing and is not blocked. Duplicate captures each get the same verdict.
    """
    capture_key = struct("url", _to_micros("fetched_at").alias("time")).alias("capture")
    with releasing_shuffles(captures.sparkSession):
        intervals = materialize(build_validity_intervals(entries))
        # Use a surrogate key for each (URL, time) pair while resolving verdicts.
        distinct_captures = (
            captures.select(capture_key).filter(isnotnull("capture.time")).distinct()
        )
        fetches = materialize(
            distinct_captures.withColumn("fetch_no", monotonically_increasing_id())
        )
        decisions = materialize(
            fetches.join(_resolve_verdicts(fetches, intervals), "fetch_no")
        )

    packed = captures.select(capture_key, struct("*").alias("row"))
    verdict = struct(
        col("entry.action").eqNullSafe("block").alias("blocked"),
        coalesce("n_active", lit(0)).alias("n_active"),
        *(col("entry")[name].alias(name) for name in intervals.columns),
    )
    return lookup_join(packed, decisions, ["capture"], "left").select(
        inline(array(col("row").withField("verdict", verdict)))
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that `classify_captures` does not mark as blocked, unchanged."""
    packed = captures.select("url", "fetched_at", struct("*").alias("original"))
    return (
        classify_captures(packed, entries)
        .filter(~col("verdict.blocked"))
        .select("original.*")
    )


def _resolve_verdicts(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each fetch with active entries, return their count and the highest-precedence entry."""
    versions = intervals.select(
        *_LISTING_KEYS,
        _to_micros("valid_from").alias("time"),
        struct("*").alias("entry"),
    )
    latest = as_of_join(
        _find_candidate_listings(fetches, intervals),
        versions,
        _LISTING_KEYS,
        ["time"],
        "entry",
    )
    active = latest.filter(
        isnotnull("entry") & _is_before(timestamp_micros("time"), "entry.valid_to")
    )
    precedence = struct(
        length(_extract_domain("pattern")),
        length("pattern"),
        "entry.action",
        "list_name",
    )
    return active.groupBy("fetch_no").agg(
        count("*").alias("n_active"), max_by("entry", precedence).alias("entry")
    )


def _find_candidate_listings(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the (list, pattern) pairs that might match each fetch.

    To avoid the cross product of parent domains and path prefixes, only listed domains are
    considered, each at the path depths that its list uses for it.
    """
    depth = size(split("pattern", "/")) - 1
    listed_domains = intervals.select(
        "list_name", _extract_domain("pattern").alias("domain"), depth.alias("depth")
    )
    listed_domains = materialize(listed_domains.distinct())
    max_labels = (
        listed_domains.agg(F.max(size(_extract_host_labels("domain")))).first()[0] or 1
    )

    parsed = fetches.withColumns(
        {
            "labels": _extract_host_labels("capture.url"),
            "segments": _extract_path_segments("capture.url"),
        }
    )
    suffix_length = explode(sequence(lit(1), least(size("labels"), lit(max_labels))))
    domain = array_join(F.slice("labels", -col("kept"), "kept"), ".").alias("domain")
    parent_domains = parsed.withColumn("kept", suffix_length).filter(col("kept") > 0)
    parent_domains = materialize(
        parent_domains.select("fetch_no", "capture.time", "segments", domain)
    )

    pattern = concat_ws("/", "domain", F.slice("segments", 1, "depth")).alias("pattern")
    candidates = lookup_join(parent_domains, listed_domains, ["domain"]).filter(
        col("depth") <= size("segments")
    )
    return materialize(candidates.select("fetch_no", "time", "list_name", pattern))


def _extract_domain(pattern_col: str) -> Column:
    return substring_index(pattern_col, "/", 1)


def _extract_host_labels(url_col: str) -> Column:
    labels = split(lower(regexp_extract(url_col, _HOST_AND_PATH, 1)), r"\.")
    return array_remove(array_remove(labels, ""), "*")


def _extract_path_segments(url_col: str) -> Column:
    return array_remove(
        split(rtrim(regexp_extract(url_col, _HOST_AND_PATH, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_micros(time_col: str) -> Column:
    return unix_micros(col(time_col).cast("timestamp"))


def _is_before(time: Column | str, end_col: str) -> Column:
    return isnull(end_col) | (
        col(end_col) > (col(time) if isinstance(time, str) else time)
    )
