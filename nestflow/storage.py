"""File system utilities for shared storage and for direct file I/O from tasks.

The DataFrame API cannot check that a path exists or write a marker file without running a job.
Classic sessions use their Hadoop file system instead. Spark Connect clients have no JVM and use
Arrow's file system, so they need direct access to the storage.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import closing
from typing import NamedTuple
from urllib.parse import urlsplit

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession, is_remote

BUFFER_BYTES = 1 << 20

# Maps Hadoop S3A config keys to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint.region": "region",
}


class StorageUsage(NamedTuple):
    """The recursive file count and total size in bytes of a path."""

    files: int
    size: int


def _filter_visible_names(names: Iterable[str]) -> list[str]:
    return sorted(name for name in names if not name.startswith(("_", ".")))


def object_store_options(spark: SparkSession) -> dict[str, str | bool]:
    """Convert the session's S3A configuration to Arrow ``S3FileSystem`` options."""

    def get_s3a_conf(name: str) -> str | None:
        key = f"fs.s3a.{name}"
        return spark.conf.get(key, None) or spark.conf.get(f"spark.hadoop.{key}", None)

    options = {
        option: value
        for name, option in _S3_OPTIONS.items()
        if (value := get_s3a_conf(name))
    }
    if endpoint := get_s3a_conf("endpoint"):
        scheme, _, host = endpoint.rpartition("://")
        ssl_disabled = (get_s3a_conf("connection.ssl.enabled") or "").lower() == "false"
        options |= {
            "endpoint_override": host,
            "scheme": scheme or ("http" if ssl_disabled else "https"),
            "force_virtual_addressing": (
                get_s3a_conf("path.style.access") or ""
            ).lower()
            != "true",
        }
    return options


class HadoopPath:
    """A path backed by the Hadoop file system in the session's JVM."""

    def __init__(self, spark: SparkSession, address: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(address)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path)

    def footprint(self) -> StorageUsage:
        """Return the file count and total size of the file or directory."""
        summary = self._files.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def visible_names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding temporary and hidden files.

        Returns an empty list if the directory does not exist.
        """
        entries = self._files.listStatus(self._path) if self.exists() else []
        return _filter_visible_names(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to the file, creating parent directories if needed."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(content)

    def remove_folder(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def rename(self, target: "HadoopPath") -> None:
        """Move the file or directory within its file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(
                f"Could not rename {self.qualified()} to {target.qualified()}"
            )


class ArrowPath:
    """An Arrow-backed equivalent of :class:`HadoopPath` for Spark Connect clients and tasks."""

    def __init__(
        self, address: str, storage_options: Mapping[str, str | bool] | None = None
    ):
        scheme = urlsplit(address).scheme
        if scheme in ("", "file"):
            self._files = fs.LocalFileSystem()
            self._path = os.path.abspath(address.removeprefix("file:"))
            self._address = f"file:{self._path}"
        elif scheme in ("s3", "s3a") and storage_options:
            self._files = fs.S3FileSystem(**storage_options)
            self._path = address.partition("://")[2]
            self._address = address
        else:
            self._files, self._path = fs.FileSystem.from_uri(
                address.replace("s3a://", "s3://", 1)
            )
            self._address = address

    def qualified(self) -> str:
        return self._address

    def exists(self) -> bool:
        return self._files.get_file_info(self._path).type != fs.FileType.NotFound

    def footprint(self) -> StorageUsage:
        entries = [self._files.get_file_info(self._path)]
        if not entries[0].is_file:
            entries = self._files.get_file_info(
                fs.FileSelector(self._path, recursive=True)
            )
        sizes = [entry.size for entry in entries if entry.is_file]
        return StorageUsage(len(sizes), sum(sizes))

    def visible_names(self) -> list[str]:
        entries = self._files.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )
        return _filter_visible_names(entry.base_name for entry in entries)

    def make_folder(self) -> None:
        self._files.create_dir(self._path)

    def open_to_read(self) -> NativeFile:
        """Open an input stream over the file's raw bytes, without decompression."""
        return self._files.open_input_stream(self._path, None, BUFFER_BYTES)

    def open_to_write(self) -> NativeFile:
        """Create the file and open an output stream to it. The parent directory must exist."""
        return self._files.open_output_stream(self._path, None, BUFFER_BYTES)

    def write_bytes(self, content: bytes) -> None:
        self._files.create_dir(self._path.rpartition("/")[0])
        with self.open_to_write() as stream:
            stream.write(content)

    def remove_folder(self) -> None:
        self._files.delete_dir(self._path)

    def rename(self, target: "ArrowPath") -> None:
        self._files.move(self._path, target._path)


def locate(spark: SparkSession, address: str) -> HadoopPath | ArrowPath:
    """Wrap ``address`` in an :class:`ArrowPath` on Spark Connect, otherwise a :class:`HadoopPath`."""
    if is_remote():
        return ArrowPath(address, object_store_options(spark))
    return HadoopPath(spark, address)


def make_temp_path(path: str) -> str:
    """Return a unique temporary sibling path. Scans ignore it because of its leading underscore."""
    parent_dir, separator, _ = path.rpartition("/")
    return f"{parent_dir}{separator}_draft_{uuid.uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a fully written file or directory to its final path, which must not exist."""
    target = locate(spark, path)
    if target.exists():
        raise FileExistsError(f"Could not publish {draft} as {path}")
    locate(spark, draft).rename(target)


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Atomically create a file or directory at ``path`` using the ``write`` callback.

    Each attempt writes to a unique temporary path, so partial output from a failed attempt is
    never included.
    """
    temp_path = make_temp_path(path)
    write(temp_path)
    publish(spark, temp_path, path)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file using :func:`write_atomically`."""
    write_atomically(
        spark, path, lambda draft: locate(spark, draft).write_bytes(text.encode())
    )
