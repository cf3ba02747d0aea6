"""Tests for JDBC configuration and the process-local embedded Derby fallback."""

from dataclasses import replace

import duckdb
import pytest

from nestflow import database as database_module
from nestflow.database import get_configured_database
from nestflow.schemas import INT, TEXT, build_struct
from nestflow.session import session_settings
from tests.support import make_df

SCHEMA = build_struct(n=INT, code=TEXT)


@pytest.fixture
def rows(spark):
    return make_df(
        spark, [(1, "ãé"), (1, "ãé"), (None, ""), (-9, None), (900, "a ")], SCHEMA
    )


def test_credentials_are_read_from_config_and_excluded_from_repr(spark):
    # The URL and password are dummy values.
    settings = {
        "spark.nestflow.jdbc.url": "jdbc:mysql://db.example",
        "spark.nestflow.jdbc.password": "made-up",
    }
    with session_settings(spark, settings):
        database = get_configured_database(spark)
    assert database.options == {"password": "made-up"} and "made-up" not in repr(
        database
    )


def test_cluster_requires_explicit_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(database_module, "runs_in_one_process", lambda session: False)
    with pytest.raises(RuntimeError, match="spark.nestflow.jdbc.url"):
        get_configured_database(spark)
