"""Detect toxic documents and sentences with a model trained on document-level labels.

A single abusive sentence makes a long page toxic, and averaging over the page would dilute that
signal. Each sentence is therefore scored independently, and the scores are combined by noisy-OR
(see `noisy_or`). A sentence ends at a line break, or at `.`, `!` or `?` followed by whitespace. Its
features are its lowercased words and their stems, which match other inflections of the same word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from forecourt.llm import noisy_or
from forecourt.llm.arrays import (
    texts_to_buffers,
    mark_run_starts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    portions,
    lookup_indices,
    buffers_to_texts,
)
from forecourt.llm.corpus import releasing_shuffles
from forecourt.llm.simhash import find_near_duplicate_groups
from forecourt.llm.tasks import (
    SUB_BATCH_BYTES,
    Batches,
    Columns,
    build_list_array,
    map_sub_batches,
    map_texts,
    sum_matrices,
)
from forecourt.llm.words import PUNCTUATION, split_words
from forecourt.scratch import materialize

THRESHOLD = 0.7
# Minimum stem length and maximum length of the stripped suffix, both in characters.
MIN_STEM, MAX_ENDING = 3, 4
MAX_EXAMPLES = 50_000
# A cue is a feature selected for training. It must appear in at least this many toxic examples
# and raise the odds of toxicity by at least this factor.
MIN_CUE_EXAMPLES, MIN_CUE_ODDS_RATIO = 2, 5
# Train on the driver for up to this many cue occurrences, which avoids a Spark job per iteration.
MAX_COLLECTED_OCCURRENCES = 3_000_000
# A cue's weight is penalised by (DOUBTFUL_CLARITY / log-likelihood ratio) ** 3, since among millions
# of features many correlate with the label by chance. The ratio is capped at MAX_CLARITY.
DOUBTFUL_CLARITY, MAX_CLARITY = 3, 30


@dataclass(frozen=True)
class Sentences:
    """A batch of texts, tokenized into sentences and words."""

    texts: pa.Array
    # The source row index of each sentence, and the sentence index of each word.
    rows: np.ndarray
    of_word: np.ndarray
    # One array per feature kind, aligned with the vocabulary, and the vocabulary index of each word.
    features: list[pa.Array]
    word_types: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        data, offsets = texts_to_buffers(texts)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[2:] = is_terminator[:-1] & (data[1:] <= ord(" "))
        is_start[1:] |= data == ord("\n")
        is_start[offsets] = True
        sentence_offsets = np.flatnonzero(is_start)
        sentences = buffers_to_texts(data, sentence_offsets, pa.string())

        words, word_offsets = split_words(sentences, PUNCTUATION)
        encoded = words.dictionary_encode()
        vocabulary = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, "«»„“”‘’¡¿…–—"))
        stems = [
            _stem_words(vocabulary, suffix_length)
            for suffix_length in range(1, MAX_ENDING + 1)
        ]
        row_ids = offsets_to_segment_ids(np.searchsorted(sentence_offsets, offsets))
        return cls(
            sentences,
            row_ids,
            offsets_to_segment_ids(word_offsets),
            [vocabulary, *stems],
            encoded.indices.to_numpy(),
        )

    def occurrences(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of each cue occurrence, ordered by sentence."""
        cue_ids_by_type = np.column_stack(
            [lookup_indices(feature_array, cues) for feature_array in self.features]
        )
        matched_words = np.flatnonzero(
            (cue_ids_by_type >= 0).any(axis=1)[self.word_types]
        )
        cue_ids = cue_ids_by_type[self.word_types[matched_words]]
        return (
            self.of_word[matched_words[np.nonzero(cue_ids >= 0)[0]]],
            cue_ids[cue_ids >= 0],
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: pa.Array
    weights: np.ndarray
    # The baseline hazard of a text that contains no cues.
    leak: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        sentence_ids, cue_ids = sentences.occurrences(self.cues)
        return noisy_or.hazards(
            np.bincount(sentence_ids, self.weights[cue_ids], len(sentences.texts))
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_collected_occurrences: int = MAX_COLLECTED_OCCURRENCES,
) -> ToxicityModel:
    """Train a model on at most `max_examples` labelled documents, sampled by a hash of `doc_id`.

    `labels` has `doc_id` and `toxic` (0 or 1); rows with a null in either are ignored. Examples are
    deduplicated by text and label. Toxic near-duplicates are all used in training, but count as one
    text when computing a cue's log-likelihood ratio. Without toxic examples, every text gets the
    same low score.

    Training uses every occurrence of every cue. If there are more than `max_collected_occurrences`,
    they stay distributed and each iteration runs as a Spark job. The model is the same either way.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = materialize(labelled_docs.select("text", "toxic").distinct())
    examples = deduplicated.withColumn("rank", xxhash64("text", "toxic"))
    cues, llr_scores, num_occurrences = _select_features(_with_sample_weights(examples))
    penalties = (DOUBTFUL_CLARITY / np.minimum(llr_scores, MAX_CLARITY)) ** 3
    build_gradient_fn = (
        _build_local_gradient_fn
        if num_occurrences <= max_collected_occurrences
        else _build_distributed_gradient_fn
    )
    weights, leak = noisy_or.fit(
        build_gradient_fn(_build_feature_lists(examples, cues)), penalties
    )
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], leak)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that at least one sentence in the text is toxic.

    A null or empty text gets the model's lowest score.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        hazard = model.leak + np.bincount(
            sentences.rows, model.hazards(sentences), len(texts)
        )
        return pa.array(noisy_or.hazard_to_probability(hazard))

    return map_texts(text, score_texts, "double")


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Each is scored on its `text` alone."""
    return documents.filter(toxicity("text", model) < threshold)


def find_toxic_sentences(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each `sentence` with `score` >= `threshold`, its `doc_id` and zero-based position (`place`)."""

    def extract_toxic_sentences(batch: pa.RecordBatch) -> Iterator[Columns]:
        sentences = Sentences.of(batch["text"])
        scores = noisy_or.hazard_to_probability(model.hazards(sentences))
        toxic_ids = np.flatnonzero(scores >= threshold)
        row_ids = sentences.rows[toxic_ids]
        texts = pc.ascii_trim_whitespace(sentences.texts.take(toxic_ids))
        yield [
            batch["doc_id"].take(row_ids),
            toxic_ids - np.searchsorted(sentences.rows, row_ids),
            texts,
            scores[toxic_ids],
        ]

    schema = "doc_id long, place long, sentence string, score double"
    return map_sub_batches(
        documents.select("doc_id", "text"), extract_toxic_sentences, schema
    )


def _stem_words(words: pa.Array, suffix_length: int) -> pa.Array:
    """Replace each word's suffix with a dash. Stems shorter than `MIN_STEM` become empty strings."""
    stems = pc.utf8_replace_slice(words, -suffix_length, 1 << 31, "-")
    return pc.if_else(pc.greater(pc.utf8_length(stems), MIN_STEM), stems, "")


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a sample weight column, `share`: 1 / group size for toxic near-duplicates, otherwise 1.

    Unweighted, the duplicates would make their text's ordinary words stronger cues than any insult.
    """
    toxic_docs = examples.filter("toxic").select(col("rank").alias("doc_id"), "text")
    groups = materialize(find_near_duplicate_groups(toxic_docs))
    group_sizes = groups.groupBy("component_id").count()
    sample_weights = groups.join(broadcast(group_sizes), "component_id").select(
        col("doc_id").alias("rank"), (1 / col("count")).alias("share")
    )
    return examples.join(broadcast(sample_weights), "rank", "left").fillna(
        {"share": 1.0}
    )


def _select_features(examples: DataFrame) -> tuple[pa.Array, np.ndarray, int]:
    """Return all features associated with toxicity, their log-likelihood ratios and total occurrence count."""

    def sum_weights(sample_weights: Column) -> Column:
        # Round so that floating-point summation order cannot affect comparisons.
        return F.round(coalesce(F.sum(sample_weights), lit(0.0)), 6)

    totals = examples.agg(
        sum_weights(when(col("toxic"), col("share"))), count_if(~col("toxic"))
    )
    toxic_total, clean_total = (n + 1 for n in totals.first())
    schema = (
        "feature string, toxic double, toxic_rows long, clean long, occurrences long"
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("toxic_rows", "clean", "occurrences")
    )
    counts = (
        map_sub_batches(examples, _count_features, schema, SUB_BATCH_BYTES // 2)
        .groupBy("feature")
        .agg(sum_weights(col("toxic")).alias("toxic"), *sum_exprs)
    )

    def compute_llr_term(label: str, total: int) -> Column:
        expected = (col("toxic") + col("clean")) * (total / (toxic_total + clean_total))
        return coalesce(col(label) * log(col(label) / expected), lit(0.0))

    cues = (
        counts.filter((col("feature") != "") & (col("toxic_rows") >= MIN_CUE_EXAMPLES))
        .filter(
            col("toxic") / toxic_total
            >= MIN_CUE_ODDS_RATIO * col("clean") / clean_total
        )
        .withColumn(
            "clarity",
            compute_llr_term("toxic", toxic_total)
            + compute_llr_term("clean", clean_total),
        )
        .select("feature", "clarity", "occurrences")
        .toArrow()
        .sort_by([("clarity", "descending"), ("feature", "ascending")])
    )
    return (
        cues["feature"].combine_chunks(),
        cues["clarity"].to_numpy(),
        cues["occurrences"].to_numpy().sum(),
    )


def _count_features(examples: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each feature's weighted toxic count, toxic and clean example counts, and occurrence count."""
    sentences = Sentences.of(examples["text"])
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    word_row_ids = sentences.rows[sentences.of_word]
    encoded = pa.concat_arrays(sentences.features).dictionary_encode()
    num_features = len(encoded.dictionary)
    word_feature_ids = encoded.indices.to_numpy().reshape(len(sentences.features), -1)[
        :, sentences.word_types
    ]
    pair_keys = np.sort((word_row_ids * num_features + word_feature_ids).ravel())
    row_ids, feature_ids = np.divmod(
        pair_keys[mark_run_starts(pair_keys)], num_features
    )
    ids_to_count = (
        feature_ids[is_toxic[row_ids]],
        feature_ids[~is_toxic[row_ids]],
        word_feature_ids.ravel(),
    )
    weighted_toxic_counts = np.bincount(
        feature_ids, (examples["share"].to_numpy() * is_toxic)[row_ids], num_features
    )
    yield [
        encoded.dictionary,
        weighted_toxic_counts,
        *(np.bincount(ids, minlength=num_features) for ids in ids_to_count),
    ]


def _build_feature_lists(examples: DataFrame, cues: pa.Array) -> DataFrame:
    """Return each example's label, ordered `cues`, and `opens` flags marking each sentence's first cue."""

    def find_cues(batch: pa.RecordBatch) -> Iterator[Columns]:
        sentences = Sentences.of(batch["text"])
        sentence_ids, cue_ids = sentences.occurrences(cues)
        row_ids = sentences.rows[sentence_ids]
        list_arrays = (
            build_list_array(pa.array(values), row_ids, len(batch))
            for values in (mark_run_starts(sentence_ids), cue_ids)
        )
        yield [batch["rank"], batch["toxic"], *list_arrays]

    schema = "rank long, toxic boolean, opens array<boolean>, cues array<int>"
    return map_sub_batches(examples, find_cues, schema)


def _build_local_gradient_fn(cue_lists: DataFrame) -> noisy_or.GradientFn:
    return _build_bags(cue_lists.toArrow().sort_by("rank")).slope


def _build_distributed_gradient_fn(cue_lists: DataFrame) -> noisy_or.GradientFn:
    """Build a gradient function that aggregates on the executors, collecting only one value per cue."""
    spark = cue_lists.sparkSession
    materialized_df = materialize(cue_lists.drop("rank"))

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        broadcast_weights = spark.sparkContext.broadcast(weights)

        def compute_partial_gradients(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                sizes = pc.list_value_length(batch["cues"]).to_numpy()
                for row_slice in portions(
                    sizes, SUB_BATCH_BYTES // broadcast_weights.value.itemsize
                ):
                    yield _build_bags(batch[row_slice]).slope(
                        broadcast_weights.value, leak
                    )[:, None]

        with releasing_shuffles(spark):
            gradient = sum_matrices(
                materialized_df, compute_partial_gradients, (len(weights) + 1, 1)
            )
        broadcast_weights.destroy()
        return gradient[:, 0]

    return compute_gradient


def _build_bags(cue_lists: pa.Table | pa.RecordBatch) -> noisy_or.Bags:
    is_sentence_start = pc.list_flatten(cue_lists["opens"]).to_numpy(
        zero_copy_only=False
    )
    sizes = pc.list_value_length(cue_lists["cues"]).to_numpy()
    return noisy_or.Bags(
        labels=cue_lists["toxic"].to_numpy(zero_copy_only=False),
        bag_of_instance=offsets_to_segment_ids(sizes_to_offsets(sizes))[
            is_sentence_start
        ],
        instances=np.cumsum(is_sentence_start) - 1,
        features=pc.list_flatten(cue_lists["cues"]).to_numpy(),
    )
