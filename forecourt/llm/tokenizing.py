"""Batch encoding of texts to token ids with the `tokenizers` library."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.arrays import (
    byte_lengths,
    texts_to_buffers,
    sizes_to_offsets,
    lookup_indices,
    buffers_to_texts,
)

MAX_CACHED_WORDS = 1 << 20
WORDS_PER_CALL = 256

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """A caching encoder that produces the same ids as tokenizing whole texts without special tokens.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts are split at
    those boundaries and only uncached words are tokenized. Other tokenizers fall back to encoding
    whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer, self._token_bytes = _load_tokenizer(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Null texts have no tokens."""
        if self._token_bytes is None:
            return self._tokenize(
                texts.fill_null("").to_pylist(), is_pretokenized=False
            )
        data, offsets = texts_to_buffers(texts)
        word_offsets = _find_word_boundaries(data, offsets)
        dict_encoded = buffers_to_texts(
            data, word_offsets, pa.string()
        ).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = lookup_indices(words, self._words).copy()
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        texts = uncached.to_numpy(zero_copy_only=False).tolist()
        chunks = [
            texts[start : start + WORDS_PER_CALL]
            for start in range(0, len(texts), WORDS_PER_CALL)
        ]
        ids, _ = self._tokenize(chunks, is_pretokenized=True)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(byte_lengths(uncached)),
        )
        all_ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets.astype(np.int32), ids)]
        )
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._words = pa.concat_arrays([self._words, uncached])[:MAX_CACHED_WORDS]
        self._ids = all_ids[:MAX_CACHED_WORDS]
        return all_ids.take(cache_indices)

    def _tokenize(
        self, inputs: Sequence, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        # Encode one input at a time so the tokenizer only uses the core allocated to the task.
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([item], is_pretokenized=is_pretokenized, add_special_tokens=False)[
                0
            ].ids
            for item in inputs
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
            [len(ids) for ids in id_lists]
        )


def _load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Return the tokenizer and, if it supports word-by-word encoding, the byte length of each token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_unsupported_tokens = any(
        t.lstrip or t.rstrip or not all("!" <= c <= "~" for c in t.content)
        for t in added_tokens
    )
    vocabulary = tokenizer.get_vocab()
    missing_bytes = set(ByteLevel.alphabet()) - vocabulary.keys()
    if (
        not is_byte_level
        or tokenizer.normalizer
        or has_unsupported_tokens
        or missing_bytes
    ):
        return tokenizer, None
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, token_bytes


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word offsets. A space or newline starts a word only next to a known visible character."""
    is_space = data == ord(" ")
    # Match ASCII, and the UTF-8 lead bytes of Latin, Greek, Cyrillic, Hebrew and Arabic letters.
    is_visible = (data > ord(" ")) & (data < 0x7F)
    starts_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (
        (data > 0xC2) & (data < 0xE0)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[:-2] |= is_space[:-1] & starts_letter[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
