"""Clean raw documents and pack them into training sequences.

    spark-submit --py-files forecourt.zip corpus_pipeline.py INPUT OUTPUT

Each stage takes the session, the previous stage's output, and the directory containing the
other tables. Its result is materialized as Parquet, so losing an executor only requires
recomputing part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm.corpus import read_table, releasing_shuffles
from forecourt.llm.decontamination import remove_contaminated
from forecourt.llm.queries import packing_manifest, toxicity_model
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.simhash import remove_near_duplicates
from forecourt.llm.toxicity import remove_toxic
from forecourt.scratch import materialize
from forecourt.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return remove_toxic(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and recompute `n_chars`."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the final stage's output."""
    docs = read_table(spark, data_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    folders = parser.parse_args()
    run(build_session(), folders.input).write.parquet(folders.output)
