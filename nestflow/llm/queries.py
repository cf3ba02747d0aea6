"""Run each corpus operator on its full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.columns import is_true
from nestflow.llm.chat import render_speaker_perspectives
from nestflow.llm.decontamination import decontaminate
from nestflow.llm.jaccard import jaccard_components
from nestflow.llm.licenses import scan_licenses
from nestflow.llm.packing import explode_pieces, pack_documents
from nestflow.llm.repeats import remove_duplicate_substrings
from nestflow.llm.style_tree import extract_main_text
from nestflow.llm.tables import read_side_table, read_texts
from nestflow.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from nestflow.llm.warc import index_captures, read_warc, write_warc
from nestflow.scratch import new_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard_components(
        read_texts(spark, data_dir, "documents"), width=4, percent=85
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    return render_speaker_perspectives(read_texts(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    return remove_duplicate_substrings(
        read_texts(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and return an index of the captures."""
    warc_dir = new_folder(spark, "warc")
    write_warc(read_texts(spark, data_dir, "pages"), warc_dir)
    return index_captures(read_warc(spark, warc_dir)).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("original_page_id").cast("long").alias("refers_to"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full-text license matches and embedded license notices for each document."""
    return scan_licenses(read_texts(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's position."""
    sequences = pack_documents(read_texts(spark, data_dir, "documents"))
    return explode_pieces(sequences).drop("token_ids")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% split held out for evaluation."""
    return is_true(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    documents = read_texts(spark, data_dir, "documents")
    labels = read_side_table(spark, data_dir, "labels").filter(~is_held_out())
    score = fit_toxicity(documents, labels).score("text")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    documents = read_texts(spark, data_dir, "documents")
    return decontaminate(
        documents, read_side_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )
