"""Test searches against brute-force results, and index lookups against full scans."""

import random
import unicodedata
from collections import Counter
from functools import cache
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from nestflow import scratch
from nestflow.jobs.indexes import TermIndex, ValueIndex
from nestflow.operators import linkage
from nestflow.operators.search import KeywordQuery, keyword_search, term_postings
from nestflow.plans.search import (
    indexed_keyword_search,
    indexed_relevance_search,
    place_name_linkage,
    place_name_search,
)
from nestflow.scratch import materialize
from nestflow.session import session_settings
from nestflow.sources.dataset import read_table
from tests.odd_rows import NAMES
from tests.support import (
    collect_multiset,
    make_df,
    get_plan_text,
    read_table_rows,
    write_tables,
)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def find_fuzzy_matches(data_dir, term):
    states = {row["uf_id"]: row["sigla"] for row in read_table_rows(data_dir, "ufs")}
    for row in read_table_rows(data_dir, "municipios"):
        normalized = regex.sub(
            r"\p{M}", "", unicodedata.normalize("NFD", row["nome"] or "")
        ).lower()
        words = regex.findall(r"[\p{L}\p{N}]+", normalized)
        edits = min(
            (edit_distance(w, term) for w in words if len(w) < 2 * len(term)), default=9
        )
        if edits <= 1:
            yield row["municipio_id"], row["nome"], states.get(row["uf_id"]), edits


def test_place_name_search_matches_brute_force(spark, data_dir):
    expected = sorted(find_fuzzy_matches(data_dir, "ribeirao"))
    assert expected and sorted(place_name_search(spark, data_dir).collect()) == expected


def test_place_name_search_matches_brute_force_on_edge_cases(spark, tmp_path):
    typos = [
        "Ribeiro-Ribeirão",
        "Ribeiro",
        "Ribeiraoo",
        "Ribierão",
        "Ribeir\U0001d400o",
    ]
    names = [
        None,
        "...",
        "RİBEİRÃO",
        "Ribeirão2",
        "Ribeirões",
        "Ri beirão",
        *typos,
        *NAMES,
    ]
    municipios = [
        {"municipio_id": n, "nome": name, "uf_id": n % 3}
        for n, name in enumerate(names)
    ]
    data_dir = write_tables(
        tmp_path, municipios=municipios, ufs=[(1, "SP", "São Paulo", None)]
    )
    actual = sorted(place_name_search(spark, data_dir).collect())
    assert actual == sorted(find_fuzzy_matches(data_dir, "ribeirao"))


def test_term_index_matches_scan_ranking_and_pushes_down_term_filter(
    spark, database, odd_dir
):
    documents = read_table(spark, odd_dir, "documents")
    index = TermIndex(spark, f"{database}.postings")
    index.build(documents)
    for query in (
        KeywordQuery(["THE", "with", "the"]),
        KeywordQuery(["thé", "con"], match_all=False),
    ):
        scan_df = keyword_search(documents, {"only": query}, k=3).drop("search")
        assert (
            collect_multiset(index.search(query, k=3))
            == collect_multiset(scan_df)
            != {}
        )
        assert "PushedFilters: [In(term" in get_plan_text(index.search(query, k=3))


def test_salted_join_adds_doc_count_to_common_term(spark, database, as_if_large):
    index = TermIndex(spark, f"{database}.postings")
    index.build(
        spark.range(20).selectExpr("id AS doc_id", "concat('the ', id) AS text")
    )
    assert collect_multiset(index.entries().select("doc_count")) == {
        (20,): 20,
        (1,): 20,
    }


def test_keyword_search_rejects_empty_query(spark, odd_dir):
    with pytest.raises(ValueError, match="at least one term"):
        keyword_search(
            read_table(spark, odd_dir, "documents"), {"none": KeywordQuery([])}, k=1
        )


def test_value_index_matches_only_in_specified_column(spark, database, odd_dir):
    index = ValueIndex(spark, f"{database}.index", "municipio_id")
    index.build(read_table(spark, odd_dir, "municipios"), ["uf_id", "zona", "relevo"])
    assert index.lookup({"zona": "serra", "uf_id": "35"}).collect() == [(3,)]


def test_rare_term_maps_to_one_file_and_common_term_spans_several(
    spark, database, many_slices
):
    documents = spark.range(2000).selectExpr(
        "id AS doc_id", "concat('the rare', id) AS text"
    )
    TermIndex(spark, f"{database}.postings").build(documents)
    query = f"SELECT min(term), max(term) FROM {database}.postings GROUP BY _metadata.file_path"
    term_ranges = spark.sql(query).collect()
    assert sum(low <= "rare777" <= high for low, high in term_ranges) == 1
    assert sum(low <= "the" <= high for low, high in term_ranges) > 2


def test_index_build_does_not_stage_or_recompute_all_postings(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    tokenized_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(text):
        tokenized_count.add(1)
        return text

    def term_postings_spy(documents):
        return term_postings(documents.withColumn("text", count_calls("text")))

    monkeypatch.setattr("nestflow.jobs.indexes.term_postings", term_postings_spy)
    index = TermIndex(spark, f"{database}.postings")
    index.build(
        spark.range(2000).selectExpr("id AS doc_id", "concat('the rare', id) AS text")
    )
    assert spark.table(index.table).count() == 4000
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 400
    )
    assert 2000 <= tokenized_count.value < 2200


def test_index_files_are_sorted_balanced_and_non_overlapping(
    spark, database, many_slices
):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('the é', id) AS text"
    )
    index = TermIndex(spark, f"{database}.postings")
    index.build(documents)
    keys_per_file = sorted(
        [(row["term"], row["doc_id"]) for row in pq.read_table(file).to_pylist()]
        for file in spark.table(index.table).inputFiles()
    )
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert len(keys_per_file) == 8 and max(map(len, keys_per_file)) < 1.25 * 40_000 / 8


@pytest.mark.parametrize("size", [0, 3, 600])
def test_index_keeps_null_and_duplicate_ids_across_partitions(
    spark, database, many_slices, size
):
    rng = random.Random(size)
    vocabulary = ["a", "the", "thé", "z", "7", "漢", "ｚ", "\U0001d41a"]
    documents = [
        (rng.choice([None, None, 1, -n]), " ".join(rng.choices(vocabulary, k=n % 5)))
        for n in range(size)
    ]
    documents += [*documents[:50], (None, None), (2, None), (3, "...")]
    postings = [
        (term, doc_id, words.count(term), words.index(term) + 1)
        for doc_id, words in (
            (n, regex.findall(r"\w+", text or "")) for n, text in documents
        )
        for term in set(words)
    ]
    doc_counts = Counter(term for term, *_ in postings)
    index = TermIndex(spark, f"{database}.postings")
    index.build(make_df(spark, documents, "doc_id long, text string"))
    assert collect_multiset(index.entries()) == Counter(
        (*row, doc_counts[row[0]]) for row in postings
    )
    assert collect_multiset(spark.table(index.terms_table)) == Counter(
        doc_counts.items()
    )


def test_second_search_reuses_existing_index(spark, database, tmp_path, empty_dir):
    data_dir = write_tables(tmp_path, documents=[(1, "the cat"), (2, "a dog")])
    index = f"{database}.postings"
    assert (
        indexed_keyword_search(spark, data_dir, "cat", index=index).first().doc_id == 1
    )
    assert (
        indexed_relevance_search(spark, empty_dir, "dog", index=index).first().doc_id
        == 2
    )


def test_linkage_finds_every_name_within_one_edit(spark, tmp_path):
    rng = random.Random(1)

    def random_place():
        return "".join(rng.choices("aÁbç-", k=rng.randint(0, 7))), rng.choice(
            [1, 2, None]
        )

    def normalize(name):
        return " ".join(name.translate(str.maketrans("Áç-", "ac ")).split())

    registry = [(n, *random_place()) for n in range(150)]
    places = [random_place() for _ in range(300)]

    def expected_row(name, state):
        candidates = [
            (edit_distance(normalize(name), normalize(registry_name)), municipio_id)
            for municipio_id, registry_name, registry_state in registry
            if state in (None, registry_state)
            and normalize(name)
            and normalize(registry_name)
        ]
        edits = min(
            (distance for distance, _ in candidates if distance <= 1), default=None
        )
        matches = [
            municipio_id for distance, municipio_id in candidates if distance == edits
        ]
        outcome = ("unmatched", "linked", "ambiguous")[min(len(matches), 2)]
        return (
            name,
            state,
            outcome,
            matches[0] if len(matches) == 1 else None,
            edits,
            len(matches),
        )

    served_rows = [{"municipio_nome": name, "uf_id": state} for name, state in places]
    data_dir = write_tables(tmp_path, served_rows=served_rows, municipios=registry)
    assert collect_multiset(place_name_linkage(spark, data_dir)) == {
        expected_row(*place): 1 for place in places
    }


def test_linkage_does_not_broadcast_even_small_inputs(spark, tmp_path, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_plan_text(df))
        return materialize(df)

    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    served_rows = [{"municipio_nome": "Itu", "uf_id": state} for state in (1, 2)]
    data_dir = write_tables(
        tmp_path, served_rows=served_rows, municipios=[(7, "Itu", 1), (8, "Itá", 2)]
    )
    linked_df = materialize_spy(place_name_linkage(spark, data_dir))
    assert collect_multiset(linked_df) == {
        ("Itu", 1, "linked", 7, 0, 1): 1,
        ("Itu", 2, "linked", 8, 1, 1): 1,
    }
    assert not any("BroadcastExchange" in plan for plan in plans)


def link(spark, places, registry):
    places_df = make_df(spark, places, "municipio_nome string, uf_id int")
    return linkage.link_place_names(places_df, make_df(spark, registry, "municipios"))


@pytest.fixture
def linkage_plans(spark, monkeypatch):
    """Provide a function that links place names and returns the executed plans of all steps."""
    plans = []

    def materialize_spy(df):
        df.collect()
        plans.append(get_plan_text(df))
        return materialize(df)

    def run_linkage(places, registry):
        materialize_spy(link(spark, places, registry))
        return "".join(plans)

    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    return run_linkage


def count_shuffled_rows(plans: str) -> float:
    counts = regex.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plans)
    assert counts
    return sum(map(float, counts))


def test_linkage_does_not_shuffle_patterns_for_names_without_candidates(linkage_plans):
    rng = random.Random(2)
    names = ["".join(rng.choices("abcdefgh", k=30)) for _ in range(500)]
    places = [(names[0], 1), (names[1][1:], 1), ("".join(names[:100]), 1)]
    plans = linkage_plans(places, [(n, name, 1) for n, name in enumerate(names)])
    assert count_shuffled_rows(plans) < 6 * len(names)


def test_linkage_avoids_all_pairs_and_splits_skewed_join_on_common_prefix(
    spark, linkage_plans, many_slices
):
    rng = random.Random(3)
    names = [
        "Distrito Municipal " + "".join(rng.choices("abcdefgh", k=8))
        for _ in range(2000)
    ]
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    places = [(name, 1) for name in names[:1000]]
    with session_settings(spark, skew_join_conf):
        plans = linkage_plans(
            places, [(n, name, 1) for n, name in enumerate(names[1000:])]
        )
    assert count_shuffled_rows(plans) < 50 * len(names)
    assert "SortMergeJoin(skew=true) LeftSemi" in plans


def test_linkage_matches_single_edit_at_any_position_and_name_length(spark):
    alphabet = "ab\U0001d41ad漢fghijklmnopqrstuvw"
    registry = [
        (length, alphabet[:length], length) for length in (1, 2, 3, 4, 5, 6, 7, 8, 23)
    ]
    places = {
        (name[:pos] + inserted + name[pos + num_deleted :], state)
        for _, name, state in registry
        for num_deleted, inserted in ((0, "z"), (1, "z"), (1, ""))
        for pos in range(len(name) + 1 - num_deleted)
    } - {("", 1)}
    expected = {(name, state, "linked", state, 1, 1): 1 for name, state in places}
    assert collect_multiset(link(spark, list(places), registry)) == expected


def test_linkage_handles_null_empty_and_duplicate_rows(spark):
    registry = [
        (1, "Itu", 1),
        (2, "Itú", 2),
        (3, "Ita", 1),
        (4, "Assis", None),
        (None, "Jau", 1),
    ]
    registry += [
        (5, "Lins", 1),
        (5, "Lins", 1),
        (6, None, 1),
        (7, "...", 1),
        (8, "X", 2),
    ]
    expected = [
        ("ITU", 1, "linked", 1, 0, 1),
        ("Itu", None, "ambiguous", None, 0, 2),
        ("Itu", 3, "unmatched", None, None, 0),
        ("Ituu", 1, "linked", 1, 1, 1),
        ("Ito", None, "ambiguous", None, 1, 3),
        ("Ita", 2, "linked", 2, 1, 1),
        ("Ixyu", 1, "unmatched", None, None, 0),
        ("Assis", None, "linked", 4, 0, 1),
        ("Asis", None, "linked", 4, 1, 1),
        ("Assis", 1, "unmatched", None, None, 0),
        ("Jau", 1, "linked", None, 0, 1),
        ("Jaun", 1, "linked", None, 1, 1),
        ("Lins", 1, "ambiguous", None, 0, 2),
        ("Lin", 1, "ambiguous", None, 1, 2),
        ("Y", 1, "unmatched", None, None, 0),
        ("...", 1, "unmatched", None, None, 0),
        ("", 2, "unmatched", None, None, 0),
        (None, 1, "unmatched", None, None, 0),
        (None, None, "unmatched", None, None, 0),
    ]
    places = [row[:2] for row in expected]
    assert collect_multiset(link(spark, places * 2, registry)) == Counter(expected)
    assert collect_multiset(link(spark, places, []).select("outcome")) == {
        ("unmatched",): len(places)
    }
    assert collect_multiset(link(spark, [], registry)) == {}
