"""Score document likelihood with a hidden Markov language model trained on the corpus.

Text is split on whitespace and ASCII-lowercased, with one end token per document. Hidden states
emit symbols, and each frequent word has its own symbol. Other words are hashed into classes by
their leading and trailing bytes, and share the class probability according to their add-one
smoothed counts. All unseen words in a class are treated as one word. This bounds the size of the
model matrices while still using the count of every corpus word for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from forecourt.llm.arrays import (
    texts_to_buffers,
    offsets_to_segment_ids,
    lookup_indices,
    buffers_to_texts,
)
from forecourt.llm.markov import HiddenMarkovModel
from forecourt.llm.tasks import (
    SUB_BATCH_BYTES,
    Batches,
    Columns,
    iter_sub_batches,
    build_list_array,
    map_sub_batches,
    sum_matrices,
)
from forecourt.llm.words import split_words
from forecourt.operators.joins import lookup_join
from forecourt.scratch import materialize

# End-of-text sentinel in the word counts. It cannot collide with a word, as words are never empty.
END_TOKEN = ""
WORD_CLASSES = 4093
MAX_WORD_SYMBOLS = 1 << 15
# Rarer words map to their class, which lets the model learn emissions for unseen words.
MIN_WORD_SYMBOL_COUNT = 5
SEGMENT_TOKENS = 256

_END_SYMBOL = WORD_CLASSES


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts, in descending order. The top words get their own symbols."""

    words: pa.Array
    counts: np.ndarray
    max_own_symbols: int

    @property
    def own_symbols(self) -> int:
        return min(
            np.count_nonzero(self.counts >= MIN_WORD_SYMBOL_COUNT), self.max_own_symbols
        )

    @property
    def symbol_count(self) -> int:
        return _END_SYMBOL + 1 + self.own_symbols

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype("<u2" if self.symbol_count <= 1 << 16 else "<u4")

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its own symbol, falling back to its word class."""
        symbols = lookup_indices(words, self.words[: self.own_symbols]) + (
            _END_SYMBOL + 1
        )
        data, offsets = texts_to_buffers(words)
        fallback_indices = np.flatnonzero(
            (symbols == _END_SYMBOL) & (np.diff(offsets) > 0)
        )
        first = offsets[fallback_indices]
        last = offsets[fallback_indices + 1] - 1
        affix_positions = np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
        symbols[fallback_indices] = (
            data[affix_positions].view("<u4")[:, 0] % WORD_CLASSES
        )
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    # `word` and `count` for out-of-vocabulary training words. Grows with the corpus.
    rare_words: DataFrame
    # Total and distinct training token counts per symbol.
    tokens: np.ndarray
    types: np.ndarray
    chain: HiddenMarkovModel


def train_language_model(
    documents: DataFrame,
    num_states: int = 8,
    passes: int = 6,
    max_vocabulary: int = 1 << 18,
    max_own_symbols: int = MAX_WORD_SYMBOLS,
    segment_tokens: int = SEGMENT_TOKENS,
) -> LanguageModel:
    """Count the words in `text` and train the HMM with `passes` Baum-Welch iterations over all rows.

    At most `max_vocabulary` word counts are broadcast and the rest are joined. This limit does not
    affect scores as long as it exceeds `max_own_symbols`. Rows are not deduplicated. Empty input
    gives a uniform distribution over word classes.

    Up to `max_own_symbols` vocabulary words get their own symbol, which determines the matrix sizes.
    Texts are processed in segments of `segment_tokens` tokens, which only affects performance.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select("text")
    partial_counts = map_sub_batches(
        texts, _count_words, "word string, count long", 2 * SUB_BATCH_BYTES
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary, rare_words = _split_by_frequency(
        word_counts.filter(col("word") != END_TOKEN), max_vocabulary, max_own_symbols
    )
    vocabulary_bc = sc.broadcast(vocabulary)
    symbol_type = vocabulary.symbol_type

    def count_symbols(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            symbols, size = (
                vocabulary_bc.value.symbols(batch["word"]),
                vocabulary_bc.value.symbol_count,
            )
            yield np.column_stack(
                [
                    np.bincount(symbols, weights, size)
                    for weights in (batch["count"], None)
                ]
            )

    def encode(portion: pa.RecordBatch) -> Iterator[Columns]:
        words, offsets = split_words(portion["text"])
        symbols, offsets = _append_end_symbols(
            vocabulary_bc.value.symbols(words), offsets
        )
        yield [
            buffers_to_texts(
                symbols.astype(symbol_type), offsets * symbol_type.itemsize
            )
        ]

    token_counts, type_counts = sum_matrices(
        word_counts, count_symbols, (vocabulary.symbol_count, 2)
    ).T
    frequencies = (token_counts + 1) / (token_counts + 1).sum()
    sequences = materialize(map_sub_batches(texts, encode, "symbols binary"))
    hmm = HiddenMarkovModel.initial(frequencies, num_states)
    for _ in range(passes):
        expected_counts = _compute_expected_counts(
            sequences, hmm, symbol_type, segment_tokens
        )
        hmm = HiddenMarkovModel.from_counts(expected_counts, frequencies)
    return LanguageModel(vocabulary, rare_words, token_counts, type_counts, hmm)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score` for each row.

    `score` is the log10 probability of the full, untruncated text under the model, and `base_score`
    is the same under an add-one smoothed unigram model. Null or empty text is scored as a single
    end token. Rows with null or duplicate IDs are scored normally.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.chain, np.log10(model.tokens + model.types + 1))
    )
    end_token_count = model.tokens[_END_SYMBOL]

    def score_with_rare_as_unseen(portion: pa.RecordBatch) -> Iterator[Columns]:
        vocabulary, hmm, log_class_sizes = model_bc.value
        words, offsets = split_words(portion["text"])
        symbols = vocabulary.symbols(words)
        row_ids = offsets_to_segment_ids(offsets)
        vocab_indices = lookup_indices(words, vocabulary.words)
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)[vocab_indices]
        in_class_log_probs = np.where(
            symbols < WORD_CLASSES, log_counts - log_class_sizes[symbols], 0
        )
        yield [
            portion["doc_id"],
            np.diff(offsets) + 1,
            np.bincount(row_ids[vocab_indices >= 0], minlength=len(portion))
            + (end_token_count > 0),
            np.bincount(row_ids, log_counts, len(portion))
            + np.log10(end_token_count + 1),
            np.bincount(row_ids, in_class_log_probs, len(portion))
            + hmm.log10_likelihoods(*_append_end_symbols(symbols, offsets)),
            build_list_array(
                words.filter(vocab_indices < 0),
                row_ids[vocab_indices < 0],
                len(portion),
            ),
        ]

    partial_scores = map_sub_batches(
        documents.select("doc_id", "text"),
        score_with_rare_as_unseen,
        "doc_id long, n_tokens long, n_known long, log_counts double, score double, others array<string>",
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_word_adjustments = (
        lookup_join(
            partial_scores.select("row", explode("others").alias("word")),
            model.rare_words,
            ["word"],
        )
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    log_total = float(np.log10(model.tokens.sum() + model.types.sum() + 1))
    gain = coalesce("gain", lit(0.0))
    return partial_scores.join(rare_word_adjustments, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (col("log_counts") + gain - col("n_tokens") * log_total).alias("base_score"),
        (col("score") + gain).alias("score"),
    )


def _count_words(portion: pa.RecordBatch) -> Iterator[Columns]:
    yield split_words(portion["text"])[0].value_counts().flatten()
    yield [pa.array([END_TOKEN]), pa.array([len(portion)])]


def _split_by_frequency(
    word_counts: DataFrame, limit: int, max_own_symbols: int
) -> tuple[Vocabulary, DataFrame]:
    """Split word counts into a vocabulary of at most `limit` top words and the remaining rare words.

    The cutoff comes from a histogram of a few hundred buckets, which avoids a global sort.
    """
    bucket = floor(log2("count") * 8)
    histogram = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in histogram])
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    frequent = (
        word_counts.filter(bucket > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    vocabulary = Vocabulary(
        frequent["word"].combine_chunks(), frequent["count"].to_numpy(), max_own_symbols
    )
    return vocabulary, word_counts.filter(bucket <= cutoff)


def _append_end_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, offsets[1:], _END_SYMBOL), offsets + np.arange(
        len(offsets)
    )


def _compute_expected_counts(
    sequences: DataFrame,
    hmm: HiddenMarkovModel,
    symbol_type: np.dtype,
    segment_tokens: int,
) -> np.ndarray:
    hmm_bc = sequences.sparkSession.sparkContext.broadcast(hmm)

    def run_e_step(batches: Batches) -> Iterator[np.ndarray]:
        for sub_batch in iter_sub_batches(
            batches, "symbols", SUB_BATCH_BYTES // len(hmm_bc.value.start)
        ):
            data, offsets = texts_to_buffers(sub_batch["symbols"])
            yield hmm_bc.value.expected_counts(
                data.view(symbol_type), offsets // symbol_type.itemsize, segment_tokens
            )

    counts = sum_matrices(sequences, run_e_step, hmm.counts_shape)
    hmm_bc.unpersist()
    return counts
