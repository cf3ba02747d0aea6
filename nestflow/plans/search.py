"""Search over documents, municipality attributes and place names."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import qualify_with_new_database
from nestflow.jobs.indexes import TermIndex, ValueIndex
from nestflow.operators.joins import star_join
from nestflow.operators.linkage import link_place_names
from nestflow.operators.search import (
    KeywordQuery,
    bm25_search,
    fuzzy_word_search,
    keyword_search,
)
from nestflow.operators.territory import build_state_dimension
from nestflow.sources.dataset import read_for_parsing, read_table

LOOKUPS = {
    "rural_serra": {"zona": "rural", "relevo": "serra"},
    "urbana_litoral": {"zona": "urbana", "relevo": "litoral"},
    "zona_mista": {"zona": "mista"},
}


def _get_or_create_term_index(
    spark: SparkSession, data_dir: str, name: str
) -> TermIndex:
    """Return the named term index, building it if missing. An empty name creates a new index."""
    index = TermIndex(spark, name or qualify_with_new_database(spark, "postings"))
    if not spark.catalog.tableExists(index.terms_table):
        index.build(read_for_parsing(spark, data_dir, "documents"))
    return index


def full_text_search(
    spark: SparkSession,
    data_dir: str,
    all_of: str = "the with",
    any_of: str = "con ber",
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` documents for an AND query (``all_of``) and an OR query (``any_of``)."""
    queries = {
        "all": KeywordQuery(all_of.split()),
        "any": KeywordQuery(any_of.split(), match_all=False),
    }
    matches_df = keyword_search(
        read_for_parsing(spark, data_dir, "documents"), queries, k
    )
    return matches_df.withColumnRenamed("search", "match_mode")


def relevance_ranked_search(
    spark: SparkSession, data_dir: str, query: str = "the with con"
) -> DataFrame:
    """Score every matching document by BM25, so long documents and common terms do not dominate."""
    return bm25_search(read_for_parsing(spark, data_dir, "documents"), query.split())


def search_index_build(
    spark: SparkSession, data_dir: str, index: str = ""
) -> DataFrame:
    """Build the document term index if it is missing and return its postings."""
    return _get_or_create_term_index(spark, data_dir, index).entries()


def indexed_keyword_search(
    spark: SparkSession,
    data_dir: str,
    all_of: str = "the with",
    k: int = 10,
    index: str = "",
) -> DataFrame:
    """Run a keyword search against the term index, building the index if it is missing."""
    return _get_or_create_term_index(spark, data_dir, index).search(
        KeywordQuery(all_of.split()), k
    )


def indexed_relevance_search(
    spark: SparkSession, data_dir: str, query: str = "the with con", index: str = ""
) -> DataFrame:
    """Score documents by BM25 using the term index, building the index if it is missing."""
    term_index = _get_or_create_term_index(spark, data_dir, index)
    if not spark.catalog.tableExists(term_index.lengths_table):
        term_index.build_lengths()
    return term_index.relevance(query.split())


def inverted_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index municipalities by state, zone and terrain, and run ``LOOKUPS`` against the index."""
    index = ValueIndex(
        spark, qualify_with_new_database(spark, "municipio_index"), "municipio_id"
    )
    index.build(read_table(spark, data_dir, "municipios"), ["uf_id", "zona", "relevo"])
    result_dfs = [
        index.lookup(conditions).select(F.lit(name).alias("lookup"), "municipio_id")
        for name, conditions in LOOKUPS.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def place_name_search(
    spark: SparkSession, data_dir: str, word: str = "Ribeirão"
) -> DataFrame:
    """Find municipalities whose name contains a token within edit distance 1 of ``word``."""
    matches_df = fuzzy_word_search(
        read_for_parsing(spark, data_dir, "municipios"), "nome", word
    )
    enriched_df = star_join(
        matches_df, [build_state_dimension(read_table(spark, data_dir, "ufs"))], "left"
    )
    return enriched_df.select("municipio_id", "nome", "uf_sigla", "edits")


def place_name_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link place names in the serving table to registry municipalities by fuzzy matching."""
    serving_df, registry_df = (
        read_table(spark, data_dir, name) for name in ("served_rows", "municipios")
    )
    return link_place_names(serving_df, registry_df)
