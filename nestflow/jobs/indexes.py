"""Indexes stored as sorted Parquet tables.

Lookup filters are pushed down to the scan, which skips pages using their min/max statistics.
Lookup cost therefore scales with the number of matches rather than the size of the indexed table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.columns import any_of
from nestflow.operators.counts import count_by
from nestflow.operators.ordering import top_k_rows
from nestflow.operators.search import (
    KeywordQuery,
    bm25_term_score,
    corpus_stats_aggregates,
    normalize_terms,
    term_postings,
)
from nestflow.operators.skew import SaltedKey
from nestflow.scratch import materialize_and_count
from nestflow.session import get_shuffle_partitions

POSTING_ORDER = ("term", "doc_id")

# Sample one in this many documents to estimate balanced range boundaries for a term index.
PILOT_SAMPLE_ONE_IN = 20

# Number of sampled posting keys to collect per range, and the overall cap.
SAMPLE_KEYS_PER_RANGE = 1_000
MAX_SAMPLE_KEYS = 1_000_000

# With AQE partition coalescing enabled, target this many postings per range to avoid small files.
COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
MIN_RANGE_POSTINGS = 100_000


def _estimate_range_boundaries(documents_df: DataFrame) -> list[dict]:
    """Estimate the sorted ``(term, doc_id)`` lower bounds of all posting ranges except the first.

    Boundaries only determine which file a posting is written to, so an estimate is sufficient.
    """
    spark = documents_df.sparkSession
    sample_df = documents_df.filter(
        F.xxhash64("doc_id", "text") % PILOT_SAMPLE_ONE_IN == 0
    )
    sample_df, sample_size = materialize_and_count(
        term_postings(sample_df).select(*POSTING_ORDER)
    )
    num_ranges = get_shuffle_partitions(spark)
    if spark.conf.get(COALESCE_PARTITIONS_SETTING).lower() == "true":
        num_ranges = min(
            num_ranges,
            math.ceil(sample_size * PILOT_SAMPLE_ONE_IN / MIN_RANGE_POSTINGS),
        )
    fraction = min(
        sample_size, num_ranges * SAMPLE_KEYS_PER_RANGE, MAX_SAMPLE_KEYS
    ) / max(sample_size, 1)
    keys = sample_df.sample(fraction, seed=0).toArrow()
    keys = keys.sort_by(
        [(name, "ascending") for name in POSTING_ORDER], null_placement="at_start"
    )
    boundary_indices = {len(keys) * i // num_ranges for i in range(num_ranges)} - {0}
    return keys.take(sorted(boundary_indices)).to_pylist() if boundary_indices else []


def _range_partition_and_sort(
    postings_df: DataFrame, boundaries: Sequence[dict]
) -> DataFrame:
    """Range-partition postings by ``boundaries`` and sort within each partition.

    ``orderBy`` would need an extra pass over the data to compute its own boundaries.
    """
    key = F.struct(*POSTING_ORDER)
    key_type = postings_df.select(*POSTING_ORDER).schema.toNullable()

    def build_partition_id(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        boundary = F.struct(*map(F.lit, boundaries[mid].values())).cast(key_type)
        left = build_partition_id(low, mid)
        right = build_partition_id(mid + 1, high)
        return F.when(key < boundary, left).otherwise(right)

    partitioned_df = postings_df.repartitionById(
        len(boundaries) + 1, build_partition_id(0, len(boundaries))
    )
    return partitioned_df.sortWithinPartitions(*POSTING_ORDER)


@dataclass(frozen=True)
class ValueIndex:
    """An inverted index with one ``(column_name, value, row id)`` entry per non-null cell."""

    spark: SparkSession
    table: str
    row_id: str

    def build(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Index ``columns`` as strings, one partition per column. ``row_id`` must be unique."""
        string_df = df.select(
            self.row_id, *(F.col(name).cast("string") for name in columns)
        )
        entries_df = string_df.unpivot(
            self.row_id, list(columns), "column_name", "value"
        )
        sorted_df = entries_df.filter("value IS NOT NULL").sortWithinPartitions(
            "column_name", "value"
        )
        sorted_df.write.format("parquet").partitionBy("column_name").saveAsTable(
            self.table
        )

    def lookup(self, filters: Mapping[str, str]) -> DataFrame:
        """Return the IDs of rows that match every column-value pair in ``filters``."""
        predicate = any_of(
            (F.col("column_name") == name) & (F.col("value") == value)
            for name, value in filters.items()
        )
        hits_df = self.spark.table(self.table).filter(predicate)
        if len(filters) > 1:
            hits_df = count_by(hits_df, [self.row_id], "met").filter(
                F.col("met") == len(filters)
            )
        return hits_df.select(self.row_id)


@dataclass(frozen=True)
class TermIndex:
    """A full-text index with postings in ``table`` and the vocabulary in ``<table>_terms``."""

    spark: SparkSession
    table: str

    @property
    def terms_table(self) -> str:
        """Name of the table that stores each ``term`` and its ``doc_count``."""
        return f"{self.table}_terms"

    @property
    def lengths_table(self) -> str:
        """Name of the table that stores each ``doc_id`` and its ``length`` in tokens."""
        return f"{self.table}_lengths"

    def build(self, documents_df: DataFrame) -> None:
        """Build the index from the ``doc_id`` and ``text`` columns.

        Each file holds one range of terms, so lookups skip the other files. The range key includes
        ``doc_id``, which reduces skew by spreading frequent terms across several tasks and files.
        """
        postings_df = _range_partition_and_sort(
            term_postings(documents_df), _estimate_range_boundaries(documents_df)
        )
        postings_df.write.format("parquet").saveAsTable(self.table)
        terms_df = count_by(self.spark.table(self.table), ["term"], "doc_count")
        terms_df.orderBy("term").write.format("parquet").saveAsTable(self.terms_table)

    def build_lengths(self) -> None:
        """Build the document lengths table, which only :meth:`relevance` needs."""
        postings_df = self.spark.table(self.table)
        lengths_df = postings_df.groupBy("doc_id").agg(
            F.sum("term_count").alias("length")
        )
        lengths_df.write.format("parquet").saveAsTable(self.lengths_table)

    def entries(self) -> DataFrame:
        """Return all postings joined with their term's ``doc_count``."""
        terms_df = self.spark.table(self.terms_table)
        salted_key = SaltedKey.from_counts(terms_df, "term", "doc_count")
        return salted_key.join(self.spark.table(self.table), terms_df)

    def search(self, query: KeywordQuery, k: int) -> DataFrame:
        """Return the top ``k`` documents, with the same ranking as a full scan."""
        terms = normalize_terms(query.terms)
        hits_df = (
            self.spark.table(self.table)
            .filter(F.col("term").isin(terms))
            .groupBy("doc_id")
            .agg(F.sum("term_count").alias("score"), F.count("*").alias("matched"))
            .filter(F.col("matched") >= (len(terms) if query.match_all else 1))
        )
        return top_k_rows(
            hits_df.drop("matched"), [F.desc("score"), F.asc("doc_id")], k, "ranking"
        )

    def relevance(self, terms: Sequence[str]) -> DataFrame:
        """Return the ``matched`` term count and BM25 ``score`` of documents matching any term."""
        is_query_term = F.col("term").isin(normalize_terms(terms))
        lengths_df = self.spark.table(self.lengths_table)
        corpus_stats = lengths_df.agg(*corpus_stats_aggregates().values()).first()
        doc_counts = self.spark.table(self.terms_table).filter(is_query_term).collect()
        doc_freq_map = F.create_map(
            *(F.lit(value) for row in doc_counts for value in row)
        )
        doc_freq = doc_freq_map.cast("map<string, bigint>")[F.col("term")]
        score = bm25_term_score(
            F.col("term_count"), F.col("length"), doc_freq, *corpus_stats
        )
        return (
            self.spark.table(self.table)
            .filter(is_query_term)
            .join(lengths_df, "doc_id")
            .groupBy("doc_id")
            .agg(F.count("*").cast("int").alias("matched"), F.sum(score).alias("score"))
        )
