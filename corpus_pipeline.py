"""Pipeline that turns a data directory's raw documents into packed training sequences.

Each stage reads the previous stage's output and writes its result as Parquet to the shared
directory. All stages except the last return the ``documents`` columns, recomputing ``n_chars``
when they modify the text; any other column is dropped.

Nulls in any column pass through, and null or empty text yields a single end-of-document token.
Duplicate rows that contain words are deduplicated. An empty table produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.columns import with_column_once
from nestflow.llm.decontamination import decontaminate
from nestflow.llm.frames import store
from nestflow.llm.jaccard import drop_near_duplicates
from nestflow.llm.packing import explode_pieces, pack_documents
from nestflow.llm.repeats import remove_duplicate_substrings
from nestflow.llm.tables import DOCUMENT_COLUMNS, read_side_table, read_texts
from nestflow.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity


def _replace_text(df: DataFrame, text_column: str, is_changed: Column) -> DataFrame:
    """Replace ``text`` with ``text_column`` and drop documents that the change left blank."""
    df = with_column_once(
        df.withColumn("changed", is_changed), "text", F.col(text_column)
    )
    n_chars = F.when(F.col("changed"), F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = df.filter(~F.col("changed") | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop the documents it flags."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_toxicity(docs, read_side_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of five-word shingles, keeping the first."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes."""
    deduped_df = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), min_bytes=200
    )
    return _replace_text(deduped_df, "kept_text", F.size("removed") > 0)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove long benchmark passages from the rest."""
    benchmark_df = read_side_table(spark, sf_dir, "benchmark")
    clean_df = decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark_df).filter(
        "NOT contaminated"
    )
    return _replace_text(
        clean_df, "clean_text", ~F.col("clean_text").eqNullSafe(F.col("text"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences; return one row per piece with its token IDs and position."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs
