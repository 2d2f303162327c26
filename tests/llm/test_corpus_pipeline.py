"""Test that each pipeline stage removes the records seeded for it. The toxic phrase is synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from forecourt.llm.corpus import read_table
from forecourt.scratch import materialize
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_rows


def write_corpus(data_dir, documents, toxic_ids, benchmark_items) -> str:
    ids = pa.array([doc_id for doc_id, _ in documents], pa.int64())
    texts = [text for _, text in documents]
    nulls = pa.nulls(len(ids), pa.string())
    char_counts = pa.array([text and len(text) or 0 for text in texts], pa.int64())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "lang": nulls,
            "n_chars": char_counts,
        },
        "labels": {
            "doc_id": ids,
            "toxic": pa.array(
                [int(doc_id in toxic_ids) for doc_id, _ in documents], pa.int32()
            ),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    passage = generate_text(1000, 60)
    benchmark_item = generate_text(1001, 30)
    texts = {n: generate_text(n, 80) for n in range(60)}
    texts |= {n: f"{generate_text(n, 80)}. You zorp." for n in range(60, 70)}
    texts |= {
        70: generate_text(70, 20_000),
        71: generate_text(70, 20_001),
        72: texts[0],
        73: None,
        74: "",
    }
    texts |= {
        75: f"1{passage}1",
        76: f"2{passage}2",
        77: f"{generate_text(77, 20)} {benchmark_item}",
        None: generate_text(78, 20),
    }
    data_dir = write_corpus(
        tmp_path, [*texts.items(), (1, texts[1])], range(60, 70), [benchmark_item, None]
    )

    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    removed_ids_by_stage = [range(60, 70), [71, 72, 74], [], [77]]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = materialize(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        texts |= {76: "22"} if name == "suffix_array_dedup" else {}
        assert (
            result_df.dtypes == docs_df.dtypes
            and dict(collect_rows(result_df, "doc_id", "text")) == texts
        ), name
        docs_df = result_df
    assert (
        collect_rows(docs_df.filter("doc_id = 76"), "n_chars") == [(2,)]
        and docs_df.count() == len(texts) + 1
    )
    assert {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.pack(spark, docs_df, data_dir), "doc_id"
        )
    } == texts.keys()


def test_empty_tables_produce_empty_output(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
