"""Scan-based keyword and name search.

Terms are counted within each row, so no tokens are shuffled. For frequently repeated searches,
see :mod:`nestflow.jobs.indexes`.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import all_of, any_of, with_column_once
from nestflow.functions.text import (
    normalize_text,
    normalize_literal,
    occurrences,
    tokens,
    words,
)
from nestflow.operators.ordering import top_k_rows_per_key
from nestflow.scratch import materialize_with_metrics

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def normalize_terms(terms: Sequence[str]) -> list[str]:
    """Lowercase and deduplicate search terms."""
    if not terms:
        raise ValueError("A search needs at least one term")
    return list(dict.fromkeys(term.lower() for term in terms))


@dataclass(frozen=True)
class KeywordQuery:
    """A query for documents that contain all, or any, of the terms as whole tokens."""

    terms: Sequence[str]
    match_all: bool = True

    def combine(self, conditions: Sequence[Column]) -> Column:
        """Combine per-term conditions with AND if ``match_all`` is set, otherwise with OR."""
        return all_of(conditions) if self.match_all else any_of(conditions)


def keyword_search(
    documents: DataFrame, queries: Mapping[str, KeywordQuery], k: int
) -> DataFrame:
    """Run several queries over ``doc_id, text`` in one scan and keep the top ``k`` hits of each.

    Returns ``search``, ``doc_id``, ``score`` (total occurrences of the query terms) and
    ``ranking``. Ties are broken by ``doc_id``.
    """
    prefilters, results = [], []
    for name, query in queries.items():
        terms = normalize_terms(query.terms)
        counts = [occurrences(F.col("tokens"), F.lit(term)) for term in terms]
        is_match = query.combine([F.array_contains("tokens", term) for term in terms])
        score = F.when(is_match, reduce(operator.add, counts)).cast("long")
        prefilters.append(
            query.combine([F.col("lowered").contains(term) for term in terms])
        )
        results.append(F.struct(F.lit(name).alias("search"), score.alias("score")))

    # A substring prefilter is far cheaper than tokenizing and drops most documents for rare terms.
    candidates_df = with_column_once(documents, "lowered", F.lower("text")).filter(
        any_of(prefilters)
    )
    tokenized_df = with_column_once(candidates_df, "tokens", words(F.col("lowered")))
    hits_df = tokenized_df.select("doc_id", F.inline(F.array(*results))).filter(
        "score IS NOT NULL"
    )
    top_df = top_k_rows_per_key(
        hits_df, ["search"], [F.desc("score"), F.asc("doc_id")], k, "ranking"
    )
    return top_df.select("search", "doc_id", "score", "ranking")


def bm25_term_score(
    count: Column, length: Column, doc_freq: Column, size: int, mean_length: float
) -> Column:
    """Compute the BM25 score of a term occurring ``count`` times in a document of ``length`` tokens.

    The corpus has ``size`` non-empty documents, of which ``doc_freq`` contain the term.
    """
    idf = F.log(1 + (size - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * length / mean_length)
    return idf * (BM25_K1 + 1) * count / (count + length_norm)


def corpus_stats_aggregates() -> dict[str, Column]:
    """Return the aggregates over document ``length`` that :func:`bm25_term_score` requires."""
    return {
        "size": F.count("*"),
        "mean_length": F.coalesce(F.avg("length"), F.lit(1.0)),
    }


def bm25_search(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return documents containing any term, with their ``matched`` term count and BM25 ``score``.

    The documents are scanned once. Corpus statistics are collected while the term counts are
    materialized.
    """
    term_cols = {
        f"count_{index}": term for index, term in enumerate(normalize_terms(terms))
    }
    counts_df = with_column_once(documents, "tokens", tokens(F.col("text"))).select(
        "doc_id",
        F.array_size("tokens").alias("length"),
        *(
            occurrences(F.col("tokens"), F.lit(term)).alias(name)
            for name, term in term_cols.items()
        ),
    )
    counts_df, corpus_stats = materialize_with_metrics(
        counts_df.filter(F.col("length") > 0),
        **corpus_stats_aggregates(),
        **{name: F.count_if(F.col(name) > 0) for name in term_cols},
    )
    doc_freqs = {name: corpus_stats.pop(name) for name in term_cols}

    def score_term(name: str) -> Column:
        return bm25_term_score(
            F.col(name), F.col("length"), F.lit(doc_freqs[name]), **corpus_stats
        )

    matched = reduce(
        operator.add, ((F.col(name) > 0).cast("int") for name in term_cols)
    )
    score = reduce(operator.add, map(score_term, term_cols))
    scored_df = counts_df.select(
        "doc_id", matched.alias("matched"), score.alias("score")
    )
    return scored_df.filter(F.col("matched") > 0)


def term_postings(documents: DataFrame) -> DataFrame:
    """Return a row per ``term`` and ``doc_id``, with ``term_count`` and 1-based ``first_position``.

    Tokens are sorted within each document's row, and each run of equal tokens becomes a posting.
    Exploding and grouping the tokens instead would shuffle several times the size of the text.
    """
    terms = F.col("terms")
    positions = F.col("places")
    run_starts = F.col("starts")

    def build_posting(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(run_starts, run_index + 1), F.array_size(terms))
        return F.struct(
            terms[start].alias("term"),
            (end - start).cast("long").alias("term_count"),
            positions[start].alias("first_position"),
        )

    def is_run_start(index: Column) -> Column:
        return ~terms[index].eqNullSafe(F.get(terms, index - 1))

    df = with_column_once(documents, "terms", tokens(F.col("text"))).filter(
        F.size(terms) > 0
    )
    df = df.withColumn("places", F.sequence(F.lit(1), F.array_size(terms)))
    df = with_column_once(df, "sorted", F.sort_array(F.arrays_zip(terms, positions)))
    df = df.select("doc_id", "sorted.terms", "sorted.places")
    indices = F.sequence(F.lit(0), F.array_size(terms) - 1)
    df = with_column_once(df, "starts", F.filter(indices, is_run_start))
    postings_df = df.select("doc_id", F.inline(F.transform(run_starts, build_posting)))
    return postings_df.select("term", "doc_id", "term_count", "first_position")


def fuzzy_word_search(
    df: DataFrame, column: str, word: str, max_edits: int = 1
) -> DataFrame:
    """Return rows where a word in ``column`` is within ``max_edits`` of ``word``.

    Adds the minimum Levenshtein distance as ``edits``, ignoring case, accents and Unicode form.
    """
    query_term = normalize_literal(word)

    def bounded_edit_distance(candidate: Column) -> Column:
        return F.levenshtein(candidate, query_term, max_edits)

    no_match = -1
    distances = F.array_remove(
        F.transform(words(normalize_text(F.col(column))), bounded_edit_distance),
        no_match,
    )
    return with_column_once(df, "edits", F.array_min(distances)).filter(
        "edits IS NOT NULL"
    )
