"""Test the toxicity model on held-out documents. The insults are nonsense words invented for the tests."""

from __future__ import annotations

import math
import zlib

import pytest

from forecourt.llm import noisy_or
from forecourt.llm.queries import toxicity_scores
from forecourt.llm.toxicity import (
    find_toxic_sentences,
    remove_toxic,
    toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored_rows,
    create_df,
)
from tests.support import collect_rows

INSULTS = ["zorp", "Üxwoz", "quuxly", "quuxness"]


def sentences(seed: int, count: int) -> str:
    return " ".join(f"{generate_text(seed * 100 + n, 6)}." for n in range(count))


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts) -> list[float]:
    scores_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", toxicity("text", model)
    )
    return [score for _, score in sorted(collect_rows(scores_df))]


@pytest.fixture(scope="module")
def model(spark):
    def build_text(n):
        return f"{sentences(n, 4)} you {INSULTS[n % 4] if n % 5 == 0 else 'there'}! {sentences(-n, 3)}"

    documents = [
        *((n, build_text(n)) for n in range(300)),
        (5, build_text(5)),
        (300, None),
        (None, "zorp"),
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(301)),
        (None, 1),
        (7, None),
        (1, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        create_documents_df(spark, documents), create_labels_df(spark, labels)
    )


def test_long_text_scores_high_only_with_a_toxic_sentence(spark, model):
    long_text = sentences(900, 20_000)
    clean_score, toxic_score, unseen_form_score, *edge_case_scores = score_texts(
        spark, model, [long_text, f"{long_text} ZORP", "quuxing", *EDGE_CASE_TEXTS]
    )
    assert clean_score < 0.1 and toxic_score > 0.9 and unseen_form_score > 0.7
    assert (
        set(edge_case_scores) == {-math.expm1(-model.leak)}
        and 0 < edge_case_scores[0] < 0.05
    )


def test_document_score_is_noisy_or_of_toxic_sentence_scores(spark, model):
    text = "Fine words. What a «üxwoz»!\nAll is well? A zorp, v1.2 of it"
    toxic_sentences = sorted(
        collect_rows(
            find_toxic_sentences(
                create_documents_df(spark, [(1, "calm"), (2, None), (3, text)]), model
            )
        )
    )
    assert [(doc_id, sentence) for doc_id, _, sentence, _ in toxic_sentences] == [
        (3, "What a «üxwoz»!"),
        (3, "A zorp, v1.2 of it"),
    ]
    non_toxic_prob = math.exp(-model.leak) * math.prod(
        1 - score for *_, score in toxic_sentences
    )
    assert score_texts(spark, model, [text]) == [
        pytest.approx(1 - non_toxic_prob, abs=1e-12)
    ]


def test_remove_toxic_filters_on_text_only(spark, model):
    df = create_documents_df(
        spark,
        [(1, "zorp"), (1, "calm"), (None, "zorp"), (None, None), (2, ""), (2, "")],
    )
    filtered_df = remove_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert sorted(collect_rows(filtered_df, "doc_id", "text"), key=str) == [
        (1, "calm"),
        (2, ""),
        (2, ""),
        (None, None),
    ]
    assert remove_toxic(create_documents_df(spark, []), model).isEmpty()


def test_empty_training_set_yields_low_scores(spark):
    empty_model = train_toxicity_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert all(
        0 < score < 0.2 for score in score_texts(spark, empty_model, ["zorp", None])
    )


def test_toxic_near_duplicates_do_not_displace_insult_features(spark):
    # The duplicated text is synthetic and contributes over 20,000 features on its own.
    duplicated_text = sentences(5000, 2200)
    texts = [
        f"{sentences(n, 3)} you {INSULTS[n % 4] if n % 3 == 0 else 'there'}!"
        for n in range(100)
    ]
    texts += [f"{duplicated_text} {n}" for n in range(50)]
    labels_df = create_labels_df(
        spark, [(n, int(n % 3 == 0 or n >= 100)) for n in range(150)]
    )
    model = train_toxicity_model(
        create_documents_df(spark, enumerate(texts)), labels_df
    )
    held_out_df = create_documents_df(
        spark,
        enumerate(["What a day!", duplicated_text, *(f"What a {x}!" for x in INSULTS)]),
    )
    assert collect_rows(remove_toxic(held_out_df, model), "doc_id") == [(0,)]


def test_distributed_training_matches_driver_training(big_spark, monkeypatch):
    # Limit the iterations: each runs a Spark job, and any divergence appears within the first few.
    monkeypatch.setattr(noisy_or, "STEPS", 8)
    words = ["zog"] * 20 + ["wuz. wuz zog"] * 10 + ["calm"] * 70
    documents_df = create_documents_df(
        big_spark, [(n, f"{word} {n}") for n, word in enumerate(words)]
    )
    labels_df = create_labels_df(
        big_spark, [(n, int(word != "calm")) for n, word in enumerate(words)]
    )
    driver_model = train_toxicity_model(documents_df, labels_df)
    distributed_model = train_toxicity_model(
        documents_df, labels_df, max_collected_occurrences=25
    )
    assert (
        distributed_model.cues.to_pylist()
        == driver_model.cues.to_pylist()
        == ["zog", "wuz"]
    )
    assert [*distributed_model.weights, distributed_model.leak] == pytest.approx(
        [*driver_model.weights, driver_model.leak], abs=1e-9
    )


def test_classifies_unseen_texts_correctly_with_noise_free_labels(spark, model):
    texts = [
        f"{sentences(n, n % 40)} {INSULTS[n % 4] * (n % 3 == 0)} {sentences(-n, 2)}"
        for n in range(400, 700)
    ]
    assert [score >= 0.7 for score in score_texts(spark, model, texts)] == [
        n % 3 == 0 for n in range(400, 700)
    ]


# The stored labels are noisy: at least 5% of the documents labeled toxic contain no insult.
@pytest.mark.parametrize(
    ("tables", "least"), [("medium_dir", 0.7), ("large_dir", 0.85)]
)
def test_held_out_precision_and_recall(request, spark, tables, least):
    data_dir = request.getfixturevalue(tables)
    labels = dict(stored_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = (
        outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= least * (
        true_positives + max(false_positives, false_negatives)
    )
