"""Write web pages to WARC archives and read archives back, one file per task.

Executors stream the files through Arrow file systems, so the folder must be accessible from every
executor: a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nestflow.llm.frames import store, materialize_for_join
from nestflow.llm.warc_format import Record, gzip_member, labelled_digest, read_records
from nestflow.storage import ArrowPath, make_temp_path, locate, object_store_options

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DEFAULT_TARGET_URI = "about:blank"

# Approximate size of each record batch passed to Spark.
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Maps output columns to WARC headers. WARC-Page-ID is this library's extension.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page with the largest id in each group of duplicate payloads."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("content_key", F.sha2("payload", 256))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    return pages.join(materialize_for_join(originals).rows, "content_key", "left")


def _record_id(page: dict, content_key: str, date: str) -> str:
    record_key = repr((page["page_id"], page["url"], content_key, date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _address(page: dict) -> str:
    return quote(page["url"] or DEFAULT_TARGET_URI, safe=punctuation)


def _serialize_page(page: dict, date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["content_key"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _address(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    if original is None or original.items() <= page.items():
        return gzip_member(headers, http_header + payload, compression_level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, page["content_key"], date),
        "WARC-Refers-To-Target-URI": _address(original),
        "WARC-Refers-To-Date": date,
    }
    return gzip_member(headers | revisit_headers, http_header, compression_level)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisit records that refer to it. Ties are broken by
    the largest URL, nulls sort lowest, and duplicate rows produce identical records.

    Null HTML becomes an empty payload and a null URL becomes "about:blank". Whitespace and
    non-ASCII characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces an empty folder. Each archive is written atomically, and a retried task overwrites
    its own output.
    """
    target = locate(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    target.make_folder()
    folder_uri = target.qualified()
    options = object_store_options(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        archive_uri = f"{folder_uri}/part-{TaskContext.get().partitionId():06}.warc.gz"
        temp_path = ArrowPath(make_temp_path(archive_uri), options)
        with temp_path.open_to_write() as stream:
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    stream.write(_serialize_page(page, date, compression_level))
        temp_path.rename(ArrowPath(archive_uri, options))
        yield pa.record_batch({"archive": [archive_uri]})

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_archive, "archive string"
    )
    archives.write.format("noop").mode("append").save()


def _record_to_row(archive_uri: str, record: Record) -> dict:
    row = {
        column: record.headers.get(header) for column, header in HEADER_COLUMNS.items()
    }
    location = {
        "archive": archive_uri,
        "offset": record.offset,
        "length": record.length,
    }
    return {**row, **location, "payload": record.payload()}


def _read_archive(path: ArrowPath) -> Iterator[pa.RecordBatch]:
    archive_uri = path.qualified()
    rows = []
    buffered_bytes = 0
    with path.open_to_read() as stream:
        for record in read_records(stream, archive_uri):
            rows.append(_record_to_row(archive_uri, record))
            buffered_bytes += record.length + len(record.block)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc.gz`` files, of any size, into one ``RECORD_SCHEMA`` row per record.

    Framing, gzip checksums and declared digests are verified. A corrupt record fails the job,
    reporting its file and offset. Missing headers are null. A folder without archives returns an
    empty DataFrame.
    """
    options = object_store_options(spark)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_uri in batch["file_path"].to_pylist():
                yield from _read_archive(ArrowPath(unquote(archive_uri), options))

    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return files.select("_metadata.file_path").mapInArrow(
        read_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index responses and revisits, replacing each payload with its full size, ``payload_bytes``.

    A revisit gets ``payload_bytes`` and ``original_page_id`` from the response it refers to. Both
    are null if that response is missing from ``records``.
    """
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    captures = store(metadata).rows
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes")
    originals = responses.selectExpr(
        "record_id refers_to", "page_id original_page_id", "payload_bytes"
    )
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).distinct()
    resolved = revisits.join(materialize_for_join(referenced).rows, "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
