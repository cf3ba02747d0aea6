"""Upload rows to a serving store's ingest endpoint as multipart NDJSON files.

Uploads must be multipart: these endpoints return success for a plain body but ingest nothing.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any
from urllib.parse import parse_qs, urlencode, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nestflow.functions.json_values import row_as_json
from nestflow.scratch import new_folder
from nestflow.storage import ArrowPath, make_temp_path, locate, publish
from nestflow.transport import (
    MIN_ERROR_STATUS,
    Request,
    Response,
    Transport,
    network_transport,
)

# The wire format of the ingest endpoint.
TABLE_PARAMETER = "tableNameWithType"
TABLE_SUFFIX = "_OFFLINE"
CONFIG_PARAMETER = "batchConfigMapStr"
BATCH_CONFIG = {"inputFormat": "json"}
PART_HEADERS = (
    'Content-Disposition: form-data; name="file"; filename="data.json"\r\n'
    "Content-Type: application/json\r\n\r\n"
)
UPLOAD_TIMEOUT_SECONDS = 120
SETUP_TIMEOUT_SECONDS = 30

IDEMPOTENCY_KEY_HEADER = "Idempotency-Key"
MAX_UPLOAD_BYTES = 16 * 1024 * 1024
STAGED_FILE_BYTES = 64 * 1024 * 1024


class UploadError(RuntimeError):
    """Raised when the store rejects an upload or a table definition."""


def _raise_for_status(url: str, response: Response) -> None:
    if response.status >= MIN_ERROR_STATUS:
        raise UploadError(f"{url} answered {response.status}: {response.body!r:.500}")


def _build_multipart_envelope(boundary: str) -> tuple[bytes, bytes]:
    """Return the prefix and suffix that wrap the file in a multipart body."""
    return (
        f"--{boundary}\r\n{PART_HEADERS}".encode(),
        f"\r\n--{boundary}--\r\n".encode(),
    )


@dataclass(frozen=True)
class IngestEndpoint:
    """The ingest URL and transport settings for one table.

    ``definitions`` maps each setup URL to the JSON payload that the store needs to create the
    table, such as the output of :func:`~nestflow.catalog.build_field_spec`.
    """

    url: str
    table: str
    transport: Transport = network_transport
    max_upload_bytes: int = MAX_UPLOAD_BYTES
    timeout: float = UPLOAD_TIMEOUT_SECONDS
    batch_config: Mapping[str, str] = field(default_factory=BATCH_CONFIG.copy)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    definitions: Mapping[str, Any] = field(default_factory=dict)

    def define_table(self) -> None:
        """POST the definitions in order, leaving any that already exist unchanged."""
        headers = {**self.headers, "Content-Type": "application/json"}
        for url, definition in self.definitions.items():
            body = json.dumps(definition).encode()
            response = self.transport(
                Request("POST", url, SETUP_TIMEOUT_SECONDS, headers, body)
            )
            if response.status != HTTPStatus.CONFLICT:
                _raise_for_status(url, response)

    def send(self, ndjson: bytes, origin: str) -> None:
        """POST one file with an idempotency key derived from its content and ``origin``."""
        idempotency_key = hashlib.sha256(origin.encode() + b"\n" + ndjson).hexdigest()
        # A payload cannot contain its own hash, so the key is also a safe multipart boundary.
        body = ndjson.join(_build_multipart_envelope(idempotency_key))
        query_params = {
            TABLE_PARAMETER: self.table + TABLE_SUFFIX,
            CONFIG_PARAMETER: json.dumps(dict(self.batch_config)),
        }
        headers = {
            **self.headers,
            "Content-Type": f"multipart/form-data; boundary={idempotency_key}",
            IDEMPOTENCY_KEY_HEADER: idempotency_key,
        }
        url = f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(query_params)}"
        request = Request("POST", url, self.timeout, headers, body)
        _raise_for_status(self.url, self.transport(request))


def _files(lines: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Batch lines into files of at most ``max_bytes``. An oversized line gets its own file."""
    buffer = bytearray()
    for line in lines:
        if buffer and len(buffer) + len(line) + 1 > max_bytes:
            yield bytes(buffer)
            buffer.clear()
        buffer += line + b"\n"
    if buffer:
        yield bytes(buffer)


def _stage_upload_files(df: DataFrame, load_id: str, max_bytes: int) -> DataFrame:
    """Stage ``df`` as upload files and return one ``name``, ``ndjson`` row per file.

    Files are staged in shared storage, keyed by the load ID and a checksum of the lines, so
    retries reuse the files from the first attempt.
    """
    spark = df.sparkSession

    def split_into_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        partition_id = TaskContext.get().partitionId()
        for file_index, ndjson in enumerate(_files(lines, max_bytes)):
            yield pa.record_batch(
                {"name": [f"{partition_id}/{file_index}"], "ndjson": [ndjson]}
            )

    observation = Observation()
    schema = "name string, ndjson binary"
    checksum = F.sum(F.xxhash64("line").cast("decimal(28)")).alias("checksum")
    lines_df = df.select(row_as_json().cast("binary").alias("line")).observe(
        observation, checksum
    )
    temp_dir = new_folder(spark, "upload")
    # Each row holds an entire upload file, so limit each Parquet file to a few rows.
    writer = lines_df.mapInArrow(split_into_files, schema).write
    writer.option("maxRecordsPerFile", max(1, STAGED_FILE_BYTES // max_bytes)).parquet(
        temp_dir
    )

    fingerprint = hashlib.sha256(repr((load_id, observation.get)).encode()).hexdigest()
    staging_dir = f"{temp_dir.rpartition('/')[0]}/upload_{fingerprint}"
    if not locate(spark, staging_dir).exists():
        publish(spark, temp_dir, staging_dir)
    return spark.read.schema(schema).parquet(staging_dir)


def upload_ndjson(
    df: DataFrame, endpoint: IngestEndpoint, load_id: str | None = None
) -> int:
    """Upload all rows from the executors and return the number of files sent.

    Empty input sends nothing, and an HTTP error fails the load. All files are staged before any is
    sent, so a retried task resends identical files with the same ``Idempotency-Key``. So does a
    rerun with the same rows and ``load_id``, regardless of partitioning. Ingestion is exactly-once
    if the endpoint honours the key, and at-least-once otherwise.
    """
    load_id = load_id or uuid.uuid4().hex

    def send_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, ndjson in zip(batch["name"], batch["ndjson"]):
                endpoint.send(ndjson.as_py(), f"{load_id}/{name}")
            yield batch.select(["name"])

    files_df = _stage_upload_files(df, load_id, endpoint.max_upload_bytes)
    return files_df.mapInArrow(send_files, "name string").count()


@dataclass(frozen=True)
class FolderUploadTransport:
    """A transport that emulates the endpoint by saving each upload to a shared directory.

    Files are named after their idempotency key and written atomically.
    """

    root: str

    def saved_for(self, table: str) -> str:
        """Return a table's upload directory, creating it if needed."""
        upload_dir = f"{self.root}/{table}{TABLE_SUFFIX}"
        ArrowPath(upload_dir).make_folder()
        return upload_dir

    def __call__(self, request: Request) -> Response:
        boundary = request.headers.get("Content-Type", "").partition("boundary=")[2]
        prefix, suffix = _build_multipart_envelope(boundary)
        if not boundary or not request.body.startswith(prefix):
            return Response(400, b"Expected a multipart upload with the part 'file'")
        (table,) = parse_qs(urlsplit(request.url).query)[TABLE_PARAMETER]
        target_path = (
            f"{self.root}/{table}/{request.headers[IDEMPOTENCY_KEY_HEADER]}.json"
        )
        temp_path = ArrowPath(make_temp_path(target_path))
        temp_path.write_bytes(request.body[len(prefix) : -len(suffix)])
        temp_path.rename(ArrowPath(target_path))
        return Response(200)
