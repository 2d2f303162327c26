"""Small NumPy and Arrow routines that the operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some adjoining items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the item that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For some elements, the number of the item that each lies in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`size` consecutive numbers from each start, all in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs_of(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the number of rows of each run of equal rows."""
    firsts = np.flatnonzero(mark_run_starts(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def mark_duplicates(is_first: np.ndarray) -> np.ndarray:
    """Whether each row's run has other rows, given which rows start a run."""
    return ~(is_first & np.roll(is_first, -1))


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most `limit`. A larger item comes alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(int(find_segment_ids(offsets, offsets[start] + limit)), start + 1)
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and their offsets. A null has no bytes."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(
    data: np.ndarray | bytes, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The reverse of `bytes_of`, as binary or string values and without a copy."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The index of each value in `known`, or -1."""
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy()
