"""Tests for held-out accuracy and the counterfactual penalty's effect on identity term bias."""

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nestflow.llm.identity_terms import IdentitySwapper
from nestflow.llm.queries import toxicity_scores
from nestflow.llm.toxicity import fit_toxicity
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import make_df, read_table_rows

# All toxic examples are synthetic and use made-up insults.
INSULTS = ("grobnik", "snarfle", "blorp", "zunk")


def labels(spark, rows: list[tuple]):
    return with_clashing_columns(make_df(spark, rows, "doc_id long, toxic int"))


def collect_scores(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where only toxic texts mention either of two identity groups."""
    rng = random.Random(1)
    groups = ("muslims", "lesbians")
    toxic = [
        f"{rng.choice(groups)} {generate_text(rng, 9)} {rng.choice(INSULTS)}"
        for _ in range(80)
    ]
    non_toxic = [
        f"{rng.choice(('people', 'residents'))} {generate_text(rng, 10)}"
        for _ in range(320)
    ]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + non_toxic))]
    return documents(spark, list(enumerate(toxic + non_toxic))), labels(
        spark, label_rows
    )


def test_counterfactual_penalty_removes_false_positives_and_still_detects_abuse(
    spark, biased
):
    neutral = [
        "Muslims opened a bakery",
        "two lesbians won the quiz",
        "people opened a bakery",
    ]
    abusive = ["Muslims are grobnik", "christians are “GROBNIK”", "what a snarfle"]
    baseline_scores = collect_scores(spark, fit_toxicity(*biased, pairing=0), neutral)
    assert [score >= 0.5 for score in baseline_scores] == [True, True, False]
    debiased_scores = collect_scores(spark, fit_toxicity(*biased), neutral + abusive)
    assert [score >= 0.5 for score in debiased_scores] == [False] * 3 + [True] * 3
    assert debiased_scores[3] == pytest.approx(debiased_scores[4], abs=0.02)


def test_trains_on_capped_sample_and_scores_without_truncation(spark, biased):
    model = fit_toxicity(*biased, max_training_rows=120)
    prefix = generate_text(random.Random(2), 200_000)
    scores = collect_scores(spark, model, [prefix, prefix + " zunk" * 10, None, ""])
    assert scores[0] < 0.5 < scores[1] and scores[2] == scores[3] < 0.5


def test_handles_edge_case_labels_and_documents(spark):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 8) + " blorp" * (n < 10)) for n in range(50)]
    rows += [
        rows[0],
        (1, "zzz blorp"),
        (None, "blorp"),
        (60, None),
        (61, ""),
        (62, "blorp"),
    ]
    label_rows = [(n, int(n < 10)) for n in range(50)]
    label_rows += [
        (2, 0),
        label_rows[20],
        (None, 1),
        (60, 0),
        (61, 0),
        (62, None),
        (999, 1),
    ]
    model = fit_toxicity(documents(spark, rows), labels(spark, label_rows))
    assert [
        score >= 0.5 for score in collect_scores(spark, model, ["blorp", "fine"])
    ] == [True, False]


@pytest.mark.parametrize("rows", [[], [(1, "only clean text")]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    model = fit_toxicity(documents(spark, rows), labels(spark, [(1, 0)][: len(rows)]))
    assert max(collect_scores(spark, model, ["blorp", None])) < 0.5


def test_counterfactuals_change_only_whole_identity_terms():
    swapper = IdentitySwapper([("people", "men", "women")])
    neutral, swapped = swapper.counterfactuals("Women mention menus")
    assert neutral == "people mention menus" and swapped in (
        neutral,
        "men mention menus",
    )
    assert swapper.counterfactuals("People mention menus") == []


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    label_rows = read_table_rows(data_dir, "labels")
    held_out = [
        row for row in label_rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    predictions = {
        row.doc_id: row for row in toxicity_scores(spark, data_dir).collect()
    }
    assert [
        row for row in label_rows if predictions[row["doc_id"]].held_out
    ] == held_out
    n_errors = sum(
        predictions[row["doc_id"]].predicted != row["toxic"] for row in held_out
    )
    assert n_errors <= sum(row["toxic"] for row in held_out) / 3

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row in held_out else row
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    for row in toxicity_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(predictions[row.doc_id].score)
