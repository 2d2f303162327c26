"""Vectorized tokenization of texts into lowercase words, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import texts_to_buffers, buffers_to_texts

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the offsets of each text's words."""
    data, offsets = texts_to_buffers(texts)
    translation = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = pc.ascii_trim_whitespace(
        buffers_to_texts(data.tobytes().translate(translation), offsets, pa.string())
    )
    # Replace empty strings with null, as Arrow would split them into one empty word.
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)
