"""Reconstruct conversation threads from an email or forum archive using quoted text.

Such archives often lack reply headers and duplicate each message in the quotes of its replies. Quoted
passages are hashed (see `quote_levels`) and joined to their source messages to find each reply's
parent. Messages are parsed map-side, so quotes are only ever shuffled as hashes.

A message has an integer `message_id`, a `sent_at` timestamp, a `role` and a `text`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    unix_micros,
    xxhash64,
)

from forecourt.llm.as_of import as_of_join
from forecourt.llm.corpus import MIN_SLICE_ROWS, releasing_shuffles
from forecourt.llm.quote_levels import PASSAGES_TYPE, QuotedLines
from forecourt.llm.tasks import Columns, map_sub_batches
from forecourt.operators.groups import first_per_key, union_by_name
from forecourt.operators.joins import lookup_join, prefilter_by_keys
from forecourt.operators.sequences import RunningSum, with_window_measures
from forecourt.operators.skew import plan_slices
from forecourt.scratch import materialize

# Short sentences can match by chance, so a link requires this many matched characters or the full quote.
MIN_MATCHED_CHARS = 30

_ORDER_COLUMNS = ["time", "message_id"]
_MIN_TIMESTAMP = -(1 << 63)


def build_conversations(messages: DataFrame) -> DataFrame:
    """Return one row per message: `conv_id`, `turn`, `role`, `text`, `message_id`, `parent_id`, `depth`.

    `text` contains only the unquoted lines. `conv_id` is the id of the root message. Turns are numbered
    from 0 by reply depth, then time, then id, so a reply always follows its parent. The parent is the
    earlier message whose full text equals the shallowest quote, falling back to the best match for the
    shallowest resolvable quote. A passage with several sources is attributed to the latest one. Ties
    between messages with identical full text are instead broken by the reply's nested quotes: the
    parent is the latest candidate that also quotes them.

    A message that is null, empty or has no resolvable quote starts a new conversation. Texts are never
    truncated. Null timestamps sort first, and ties are broken by id. Rows are deduplicated by id,
    keeping the first by time, role and unquoted text. Rows with a null id are dropped, extra columns
    are ignored, and empty input produces empty output.
    """
    with releasing_shuffles(messages.sparkSession):
        parsed = _deduplicate_by_id(materialize(_parse_messages(messages)))
        threaded = materialize(
            parsed.select(*_ORDER_COLUMNS)
            .join(
                _resolve_thread_roots(
                    _disambiguate_parents(_find_parents(parsed), parsed)
                ),
                "message_id",
                "left",
            )
            .withColumns(
                {
                    "conv_id": coalesce("root", "message_id"),
                    "depth": coalesce("depth", lit(0)),
                }
            )
        )
    slice_plan = plan_slices(
        threaded, ["conv_id"], ["depth", *_ORDER_COLUMNS], min_rows=MIN_SLICE_ROWS
    )
    turns = with_window_measures(threaded, slice_plan, turns=RunningSum(lit(1)))
    return turns.join(parsed.select("message_id", "role", "text"), "message_id").select(
        "conv_id",
        (col("turns") - 1).alias("turn"),
        "role",
        "text",
        "message_id",
        "parent_id",
        "depth",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted `text` and its passages at all levels (`wholes`, `sentences`)."""

    def parse_quotes(batch: pa.RecordBatch) -> Iterator[Columns]:
        lines = QuotedLines.of(batch["text"])
        yield [
            batch["time"],
            batch["message_id"],
            batch["role"],
            lines.own_texts(),
            *lines.passages(),
        ]

    sent_micros = coalesce(
        unix_micros(col("sent_at").cast("timestamp")), lit(_MIN_TIMESTAMP)
    )
    normalized = messages.filter(isnotnull("message_id")).select(
        sent_micros.alias("time"), col("message_id").cast("long"), "role", "text"
    )
    schema = f"""time long, message_id long, role string, text string,
        wholes {PASSAGES_TYPE}, sentences {PASSAGES_TYPE}"""
    return map_sub_batches(normalized, parse_quotes, schema)


def _deduplicate_by_id(parsed: DataFrame) -> DataFrame:
    """Keep the first row per id. Only rows with duplicate ids have their text aggregated."""
    duplicate_ids = materialize(
        parsed.groupBy("message_id").count().filter(col("count") > 1).drop("count")
    )
    if duplicate_ids.isEmpty():
        return parsed
    duplicates = lookup_join(parsed, duplicate_ids, ["message_id"], "left_semi")
    first_rows = first_per_key(
        duplicates, ["message_id"], ["time", "role", "text", "wholes", "sentences"]
    )
    return materialize(
        union_by_name(
            [
                lookup_join(parsed, duplicate_ids, ["message_id"], "left_anti"),
                first_rows,
            ]
        )
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find the `parent_id` and its quote level (`parent_level`) for messages with resolvable quotes.

    Most replies quote their parent in full and are resolved with a single hash. Only the remaining
    replies are matched on every sentence at every quote level.
    """
    full_quote_links = materialize(_find_parents_by_full_quote(parsed))
    matched = full_quote_links.filter(isnotnull("parent_id"))
    unmatched_ids = materialize(
        full_quote_links.filter(isnull("parent_id")).select("message_id")
    )
    if unmatched_ids.isEmpty():
        return matched
    unmatched = lookup_join(
        parsed.drop("role", "text"), unmatched_ids, ["message_id"], "left_semi"
    )
    return union_by_name(
        [matched, materialize(_find_parents_by_passages(unmatched, parsed))]
    )


def _find_parents_by_full_quote(parsed: DataFrame) -> DataFrame:
    """For each message with a quote, find the parent whose full text is its shallowest quote, or null."""
    shallowest_quote = F.slice(
        F.filter("wholes", lambda passage: passage.level > 0), 1, 1
    )
    quotes = parsed.select(*_ORDER_COLUMNS, inline(shallowest_quote)).drop("chars")
    sources = _join_quote_sources(
        quotes, parsed.select(*_ORDER_COLUMNS, _unquoted_text_hash().alias("hash"))
    )
    return sources.select(
        "message_id",
        col("source.message_id").alias("parent_id"),
        col("level").alias("parent_level"),
    )


def _find_parents_by_passages(replies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Find the message that best matches each reply's shallowest resolvable quote, if it has one."""
    quotes = materialize(_explode_passages(replies).filter(col("level") > 0))
    originals = (
        _explode_passages(parsed)
        .filter(col("level") == 0)
        .select(*_ORDER_COLUMNS, "hash")
    )
    sources = (
        _join_quote_sources(
            quotes, materialize(prefilter_by_keys(originals, quotes, ["hash"]))
        )
        .filter(isnotnull("source"))
        .groupBy("message_id", "level", "source")
        .agg(F.sum("chars").alias("chars"), bool_or("is_whole").alias("is_whole"))
        .filter(col("is_whole") | (col("chars") >= MIN_MATCHED_CHARS))
    )
    parent = struct(
        col("source.message_id").alias("parent_id"), col("level").alias("parent_level")
    )
    best_match = max_by(parent, struct(-col("level"), "chars", "source"))
    return (
        sources.groupBy("message_id")
        .agg(best_match.alias("best"))
        .select("message_id", "best.*")
    )


def _disambiguate_parents(links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return `message_id` and `parent_id`, using nested quotes to break ties between identical texts.

    Each nested passage resolves to the latest candidate parent that quotes it at the matching level.
    The true parent quotes all of them, so it is no later than the earliest such candidate, which is
    the one selected.
    """
    hashed = parsed.drop("role", "text")
    with_text_hash = hashed.withColumn("said", _unquoted_text_hash())
    duplicate_hashes = materialize(
        with_text_hash.groupBy("said").count().filter(col("count") > 1).drop("count")
    )
    if duplicate_hashes.isEmpty():
        return links.drop("parent_level")
    candidates = materialize(
        lookup_join(with_text_hash, duplicate_hashes, ["said"], "left_semi")
    )
    ambiguous_links = lookup_join(
        links,
        candidates.select(col("message_id").alias("parent_id"), "said"),
        ["parent_id"],
    )
    replies = lookup_join(hashed, materialize(ambiguous_links), ["message_id"])

    def extract_nested_quotes(messages: DataFrame) -> DataFrame:
        depth = col("level") - col("parent_level")
        passages = _explode_passages(messages, "said", "parent_level").filter(depth > 0)
        return passages.select(
            *_ORDER_COLUMNS,
            xxhash64("said", depth, "hash").alias("hash"),
            "chars",
            "is_whole",
        )

    nested_quotes = materialize(extract_nested_quotes(replies))
    if nested_quotes.isEmpty():
        return links.drop("parent_level")
    resolved = (
        _join_quote_sources(
            nested_quotes,
            extract_nested_quotes(candidates.withColumn("parent_level", lit(0))),
        )
        .filter(isnotnull("source"))
        .groupBy("message_id")
        .agg(
            F.min("source").alias("source"),
            F.sum("chars").alias("chars"),
            F.max("is_whole").alias("whole"),
        )
        .filter(col("whole") | (col("chars") >= MIN_MATCHED_CHARS))
    )
    parent_id = coalesce("source.message_id", "parent_id").alias("parent_id")
    return materialize(
        links.join(resolved, "message_id", "left").select("message_id", parent_id)
    )


def _unquoted_text_hash() -> Column:
    """Return the hash of a message's unquoted text. Messages with no unquoted text produce no row."""
    return explode(F.filter("wholes", lambda passage: passage.level == 0)["hash"])


def _explode_passages(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    exploded = parsed.select(
        *_ORDER_COLUMNS,
        *extra_columns,
        size("wholes").alias("levels"),
        posexplode(concat("wholes", "sentences")),
    )
    return exploded.select(
        *_ORDER_COLUMNS,
        *extra_columns,
        "col.*",
        (col("pos") < col("levels")).alias("is_whole"),
    )


def _join_quote_sources(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Add each quote's `source`: the time and id of the latest earlier message with a matching hash."""
    sources = originals.withColumn("source", struct(*_ORDER_COLUMNS))
    return as_of_join(
        quotes, sources, ["hash"], _ORDER_COLUMNS, "source", strictly_before=True
    )


def _resolve_thread_roots(replies: DataFrame) -> DataFrame:
    """Add each reply's `root` and `depth` by pointer jumping, doubling the jump on each iteration."""
    pending = replies.select(
        "*", col("parent_id").alias("root"), lit(1).cast("long").alias("depth")
    )
    resolved = [pending.limit(0).withColumn("has_arrived", lit(True))]
    pending = pending.withColumn("has_arrived", lit(False))
    while not pending.isEmpty():
        ancestors = union_by_name([pending, *resolved]).select(
            col("message_id").alias("root"),
            struct("root", "depth", "has_arrived").alias("above"),
        )
        updated = materialize(
            lookup_join(pending, ancestors, ["root"], "left").select(
                "message_id",
                "parent_id",
                coalesce("above.root", "root").alias("root"),
                (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
                coalesce("above.has_arrived", lit(True)).alias("has_arrived"),
            )
        )
        resolved.append(updated.filter("has_arrived"))
        pending = updated.filter(~col("has_arrived"))
    return union_by_name(resolved).drop("has_arrived")
