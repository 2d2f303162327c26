"""Parse the quote levels of a batch of messages and hash the passages at each level.

A line's quote level is its number of leading `>` markers. An attribution line (ending in `wrote:`)
before a quote is treated as part of that quote and dropped. The passages of a level are its full text
and its sentences. Hashing ignores case and whitespace because email clients rewrap quoted lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from forecourt.llm.arrays import (
    byte_lengths,
    texts_to_buffers,
    mark_run_starts,
    mark_duplicates,
    find_segment_ids,
    buffers_to_texts,
)
from forecourt.llm.tasks import build_list_array

PASSAGES_TYPE = "array<struct<level int, hash long, chars int>>"

_ATTRIBUTION = r"(wrote|writes|schrieb|écrit|escribió) ?:[ \t]*$"


@dataclass(frozen=True)
class QuotedLines:
    """The lines of a batch of messages, with quote markers and attribution lines removed."""

    message_count: int
    texts: pa.Array
    # Row index of the message that each line belongs to.
    rows: np.ndarray
    levels: np.ndarray
    is_blank: np.ndarray

    @classmethod
    def of(cls, messages: pa.Array) -> QuotedLines:
        line_lists = pc.split_pattern(
            pc.replace_substring(messages.fill_null(""), "\r\n", "\n"), "\n"
        )
        lines = line_lists.flatten()
        rows = line_lists.value_parent_indices().to_numpy()
        stripped = pc.ascii_ltrim(lines, "> \t")
        (data, offsets), sizes = texts_to_buffers(lines), byte_lengths(stripped)
        marker_positions = np.flatnonzero(data == ord(">"))
        levels = np.searchsorted(
            marker_positions, offsets[1:] - sizes
        ) - np.searchsorted(marker_positions, offsets[:-1])

        non_empty = np.flatnonzero(sizes + levels)
        before_quote = non_empty[:-1][
            (levels[non_empty[1:]] > 0) & ~mark_run_starts(rows[non_empty])[1:]
        ]
        keep_mask = np.ones(len(lines), bool)
        keep_mask[before_quote] = pc.invert(
            pc.match_substring_regex(lines, _ATTRIBUTION)
        ).take(before_quote)
        texts = pc.if_else(levels > 0, stripped, lines).filter(keep_mask)
        return cls(
            len(messages),
            texts,
            rows[keep_mask],
            levels[keep_mask],
            sizes[keep_mask] == 0,
        )

    def own_texts(self) -> pa.Array:
        """Join each message's unquoted lines and trim the result."""
        is_unquoted = self.levels == 0
        lines = build_list_array(
            self.texts.filter(is_unquoted), self.rows[is_unquoted], self.message_count
        )
        return pc.ascii_trim(
            pc.binary_join(lines, pa.scalar("\n", self.texts.type)), " \t\n"
        )

    def passages(self) -> tuple[pa.Array, pa.Array]:
        """Hash each level's full text and distinct sentences, per message in ascending level order.

        A sentence ends at `.`, `!` or `?` followed by whitespace, at a blank line, or where the quote
        level changes. A sentence that spans its entire level is returned only as a full text.
        """
        line_indices = np.flatnonzero(~self.is_blank)
        line_indices = line_indices[
            np.lexsort((self.levels[line_indices], self.rows[line_indices]))
        ]
        is_level_start = mark_run_starts(
            self.rows[line_indices], self.levels[line_indices]
        )
        is_paragraph_start = is_level_start | (
            line_indices != np.roll(line_indices, 1) + 1
        )
        data, line_bounds, sentence_ends = _strip_whitespace(
            pc.utf8_lower(self.texts.take(line_indices))
        )
        level_bounds = line_bounds[np.append(is_level_start, True)]
        sentence_bounds = np.union1d(
            sentence_ends, line_bounds[np.append(is_paragraph_start, True)]
        )

        hashes, char_counts = _hashes_and_lengths(data, sentence_bounds)
        segment_ids = find_segment_ids(level_bounds, sentence_bounds[:-1])
        sentence_ids = np.flatnonzero(mark_duplicates(mark_run_starts(segment_ids)))
        sentence_ids = sentence_ids[
            np.lexsort((hashes[sentence_ids], segment_ids[sentence_ids]))
        ]
        sentence_ids = sentence_ids[
            mark_run_starts(segment_ids[sentence_ids], hashes[sentence_ids])
        ]
        first_lines = line_indices[is_level_start]
        return (
            self._by_message(first_lines, *_hashes_and_lengths(data, level_bounds)),
            self._by_message(
                first_lines[segment_ids[sentence_ids]],
                hashes[sentence_ids],
                char_counts[sentence_ids],
            ),
        )

    def _by_message(
        self, line_indices: np.ndarray, hashes: np.ndarray, char_counts: np.ndarray
    ) -> pa.Array:
        passages = pa.StructArray.from_arrays(
            [self.levels[line_indices], hashes, char_counts], ["level", "hash", "chars"]
        )
        return build_list_array(passages, self.rows[line_indices], self.message_count)


def _strip_whitespace(lines: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Remove spaces and tabs, returning the bytes with their line offsets and sentence end offsets."""
    data, offsets = texts_to_buffers(lines)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\t")), False)
    space_positions = np.flatnonzero(is_boundary)
    is_boundary[offsets] = True
    sentence_ends = (
        np.flatnonzero((data == ord(".")) | (data == ord("!")) | (data == ord("?"))) + 1
    )
    offsets, sentence_ends = (
        pos - np.searchsorted(space_positions, pos)
        for pos in (offsets, sentence_ends[is_boundary[sentence_ends]])
    )
    return data.tobytes().translate(None, b" \t"), offsets, sentence_ends


def _hashes_and_lengths(
    data: bytes, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.fromiter(
        (
            xxh3_64_intdigest(data[start:end])
            for start, end in pairwise(bounds.tolist())
        ),
        np.uint64,
    )
    return (
        hashes.view(np.int64),
        pc.utf8_length(buffers_to_texts(data, bounds, pa.string())).to_numpy(),
    )
