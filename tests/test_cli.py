"""Tests for the CLI, using the shared test SparkSession."""

import json

import pytest

from nestflow import cli
from nestflow.transport import Response
from tests.odd_rows import CSV_HEADER, CSV_RECORDS, document, make_member
from tests.support import write_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_plans_lists_names_and_descriptions(capsys):
    assert cli.main(["plans"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["count_all"] == "Count the serving table's rows, to check a load."
    )


def test_run_parses_typed_parameters_and_writes_output(spark, odd_dir, tmp_path):
    date_args = ["--set", "first_day=2025-03-25", "--set", "last_day=2025-03-25"]
    assert (
        cli.main(
            ["run", "summary_query", odd_dir, *date_args, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(102, 1, None, None)]


@pytest.mark.parametrize("parameter", ["k=many", "n=3"])
def test_invalid_parameter_error_lists_accepted_parameters(odd_dir, capsys, parameter):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_k_groups", odd_dir, "--set", parameter])
    assert "top_k_groups takes k: int = 10" in capsys.readouterr().err


def test_sql_queries_tables_in_data_dir(odd_dir, capsys):
    statement = "SELECT nome FROM ufs WHERE sigla = :state"
    assert cli.main(["sql", statement, "--data-dir", odd_dir, "--set", "state=SP"]) == 0
    assert "São Paulo" in capsys.readouterr().out


def test_ingest_exit_code_reports_rejected_lines(database, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "in", a="\n".join([CSV_HEADER, CSV_RECORDS[0], "short"])
    )
    exit_code = cli.main(
        ["ingest", "csv", input_dir, f"{database}.t", "--rejects", f"{tmp_path}/bad"]
    )
    assert exit_code == cli.EXIT_INPUT_REJECTED
    assert json.loads(capsys.readouterr().out) == {"accepted": 1, "rejected": 1}


def test_load_reports_failed_store(database, tmp_path, capsys):
    body = json.dumps([document("00301", [make_member(1)])]).encode()

    def transport(request):
        return Response(200, body) if request.method == "GET" else Response(503)

    command = [
        "load",
        "https://api.example/aglomeracoes",
        "--run-folder",
        str(tmp_path),
    ]
    command += ["--database", database, "--upload-url", "https://store.example/ingest"]
    assert cli.main(command, transport) == cli.EXIT_STORE_FAILED
    outcomes = json.loads(capsys.readouterr().out)["outcomes"]
    assert (outcomes["batch"], outcomes["upload"]) == ("loaded", "failed")
