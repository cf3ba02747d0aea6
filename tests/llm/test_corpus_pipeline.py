"""Tests for the output of each corpus pipeline stage. The corpus and toxic word are synthetic."""

import random

import pytest

import corpus_pipeline
from nestflow.llm.frames import store
from nestflow.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import generate_text, mutate_text, with_clashing_columns
from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, folder, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        df = with_clashing_columns(make_df(spark, tables.get(name, []), schema))
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[dict, dict[str, list]]:
    """Run the pipeline and return the input texts by ID and the output rows by stage."""
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    item = generate_text(rng, 20)
    other_item = generate_text(rng, 15)
    texts = {n: generate_text(rng, 80) for n in range(40)}
    texts |= {n: f"{generate_text(rng, 60)} grobnik grobnik" for n in range(100, 110)}
    texts |= {200: texts[0], 201: mutate_text(rng, texts[1], 1), 300: passage}
    texts |= {n: f"{generate_text(rng, 90)}{n}{passage}{n % 10}" for n in (301, 302)}
    texts |= {
        400: f"{item} {generate_text(rng, 50)}",
        401: f"{generate_text(rng, 100_000)}: {other_item}.",
    }
    texts |= {500: None, 501: "", None: generate_text(rng, 50)}
    rows = [
        (n, text, None, "web", text and len(text) or None) for n, text in texts.items()
    ]
    folder = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[2]],
        labels=[(n, int(n >= 100)) for n in (*range(30), *range(100, 108))],
        benchmark=[(1, item), (2, other_item)],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, with_clashing_columns(docs), folder)).rows
        stage_outputs[name] = docs.collect()
    return texts, stage_outputs


def test_each_stage_drops_only_expected_documents(planted):
    texts, stage_outputs = planted
    remaining_ids = set(texts)
    for rows, dropped_ids in zip(
        stage_outputs.values(), [range(100, 110), (200, 201), (300,), (400,), ()]
    ):
        remaining_ids -= set(dropped_ids)
        assert {row.doc_id for row in rows} == remaining_ids
    assert [row.doc_id for row in stage_outputs["ngram_jaccard_join"]].count(2) == 1


def test_removes_matched_passages_and_preserves_clean_text(planted):
    texts, stage_outputs = planted
    expected = texts | {
        n: f"{texts[n].partition(str(n))[0]}{n}{n % 10}" for n in (301, 302)
    }
    expected[401] = texts[401].partition(": ")[0] + ": ."
    for row in stage_outputs["benchmark_decontamination"]:
        text = expected[row.doc_id]
        assert row.asDict() == dict(
            zip(
                DOCUMENT_COLUMNS,
                (row.doc_id, text, None, "web", len(text) if text else None),
            )
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
