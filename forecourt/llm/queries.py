"""Queries that run the operators with production settings on a directory of corpus tables.

Each returns one row per page, document or piece. Large results are replaced with digests so that
two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from forecourt.llm.corpus import is_in_fold, read_table
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.html_extraction import extract_main_text
from forecourt.llm.language_model import score_documents, train_language_model
from forecourt.llm.packing import tokenize_and_chunk, pack_pieces
from forecourt.llm.repeats import split_on_repeats
from forecourt.llm.simhash import find_near_duplicate_groups
from forecourt.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    toxicity,
    train_toxicity_model,
)

# (held-out fold, number of folds) for each model.
LANGUAGE_MODEL_TEST_FOLD = (2, 7)
TOXICITY_TEST_FOLD = (1, 3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on six of seven folds and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(*LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(documents.filter(~is_held_out))
    train_tokens = lit(int(model.tokens.sum())).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's contaminated word count, matched benchmark items and longest match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(
        array_distinct(array_compact("matches.item_id")).cast("array<string>")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        *(
            col("longest")[name].alias(f"longest_{name}")
            for name in ("length", "start", "item_id")
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on all labels outside the test fold."""
    return train_toxicity_model(
        documents, labels.filter(~is_in_fold(*TOXICITY_TEST_FOLD))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on two thirds of the labels and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity(
        "text", toxicity_model(documents, read_table(spark, data_dir, "labels"))
    )
    scored = documents.select(
        "doc_id",
        is_in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document duplicate earlier text, and a digest of the remainder."""
    split_documents = split_on_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return split_documents.select(
        "document.doc_id",
        coalesce(octet_length("document.text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(array_join("pieces", "").cast("binary"), 256).alias("kept_sha256"),
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = tokenize_and_chunk(documents)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the packing manifest."""
    return packing_manifest(read_table(spark, data_dir, "documents"))
