"""Tests for scratch storage and session settings."""

import pytest

from nestflow import scratch, storage
from nestflow.session import runs_in_one_process, session_settings
from tests.support import write_files


class StubSession:
    """Minimal SparkSession stub that exposes its configuration."""

    def __init__(self, settings):
        self.conf = settings
        self.sparkContext = self

    def getCheckpointDir(self):
        return None


def test_materialize_writes_to_unique_paths_under_checkpoint_dir(spark):
    materialized_dfs = [
        scratch.materialize(spark.range(3, numPartitions=1)) for _ in range(2)
    ]
    (first_path,), (second_path,) = (df.inputFiles() for df in materialized_dfs)
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_directory(master):
    session = StubSession({"spark.master": master})
    assert not runs_in_one_process(session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(session)


def test_write_small_file_does_not_overwrite_existing_file(
    spark, tmp_path, each_file_system
):
    storage.write_small_file(spark, f"{tmp_path}/marker", "primeira versão")
    with pytest.raises(OSError, match="Could not publish"):
        storage.write_small_file(spark, f"{tmp_path}/marker", "second")
    assert (tmp_path / "marker").read_text(encoding="utf-8") == "primeira versão"


def test_atomic_write_retry_excludes_output_from_failed_attempt(
    spark, tmp_path, each_file_system
):
    def write_and_crash(staging_path):
        spark.range(5).write.parquet(staging_path)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        storage.write_atomically(spark, f"{tmp_path}/batch=1", write_and_crash)
    assert not storage.locate(spark, f"{tmp_path}/batch=1").exists()
    storage.write_atomically(spark, f"{tmp_path}/batch=1", spark.range(3).write.parquet)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_location_reports_file_count_size_and_qualified_path(
    spark, tmp_path, each_file_system
):
    write_files(tmp_path / "inner", a="12345", b="678")
    assert storage.locate(spark, tmp_path.as_uri()).footprint() == (2, 8)
    assert storage.locate(spark, f"{tmp_path}/inner/b").footprint() == (1, 3)
    assert (
        storage.locate(spark, f"{tmp_path}/inner/../new").qualified()
        == f"file:{tmp_path}/new"
    )


def test_session_settings_are_restored_after_failure(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.nestflow.other": "x"}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_spark_connect_client_uses_session_s3_settings(monkeypatch):
    # The endpoint and access key are dummy test values.
    settings = {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "made-up",
    }
    captured_kwargs = {}
    monkeypatch.setattr(storage, "is_remote", lambda: True)
    monkeypatch.setattr(storage.fs, "S3FileSystem", captured_kwargs.update)
    storage.locate(StubSession(settings), "s3a://lake/readings")
    assert captured_kwargs == {
        "endpoint_override": "store.example:9000",
        "scheme": "http",
        "force_virtual_addressing": False,
        "access_key": "made-up",
    }


def test_temporary_stages_deletes_intermediate_files_and_keeps_result(
    spark, each_file_system
):
    source_df = scratch.materialize(spark.range(3))
    with scratch.temporary_stages(spark) as result_path:
        intermediate_df = scratch.materialize(source_df.filter("id > 0"))
        result_df = scratch.materialize(intermediate_df, result_path)
    assert not any(
        storage.locate(spark, file).exists() for file in intermediate_df.inputFiles()
    )
    assert (source_df.count(), result_df.count()) == (3, 2)
