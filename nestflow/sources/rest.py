"""Read JSON arrays from a REST API. Responses are fetched on executors and parsed in the JVM."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestflow.operators.binding import bind_arrays
from nestflow.session import get_shuffle_partitions
from nestflow.transport import MIN_ERROR_STATUS, Request, Transport, network_transport

FETCH_TIMEOUT_SECONDS = 60
OK = "ok"

# Each task flushes its buffered responses to Spark once they reach this size.
_BATCH_BYTES = 32 * 1024 * 1024
_RESPONSE_SCHEMA = (
    "response_id bigint, request_url string, http_status int, body binary"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "request_url": pa.string(),
        "http_status": pa.int32(),
        "body": pa.binary(),
    }
)


def build_requests(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Build a DataFrame of requests for ``urls``, numbered from 1 and spread across partitions."""
    requests_df = spark.range(1).select(
        F.posexplode(F.lit(list(urls)).cast("array<string>")).alias(
            "place", "request_url"
        )
    )
    numbered_df = requests_df.selectExpr("place + 1L AS response_id", "request_url")
    return numbered_df.repartition(
        max(1, min(len(urls), get_shuffle_partitions(spark)))
    )


def fetch(
    requests_df: DataFrame,
    transport: Transport = network_transport,
    timeout: float = FETCH_TIMEOUT_SECONDS,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """GET each ``request_url`` and return ``response_id, request_url, http_status, body``.

    A request with no response gets a null status and does not fail the job. The partition count of
    ``requests_df`` controls concurrency. Every action repeats the requests, so materialize the
    result before reusing it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            request = Request(
                "GET", row["request_url"], timeout, headers or {}, context=row
            )
            try:
                response = transport(request)
                status, body = response.status, response.body
            except OSError:
                status, body = None, None
            buffer.append({**row, "http_status": status, "body": body})
            buffered_bytes += len(request.url) + len(body or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_ARROW_SCHEMA)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_ARROW_SCHEMA)

    responses_df = requests_df.mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
    return responses_df.withColumn(
        "body", F.make_valid_utf8(F.col("body").cast("string"))
    )


def is_successful_response() -> Column:
    """Return whether a response was received with a non-error status."""
    return F.col("http_status") < MIN_ERROR_STATUS


def parse_responses(responses_df: DataFrame, schema: StructType) -> DataFrame:
    """Add each response's ``outcome`` and, if it is 'ok', the parsed ``documents``.

    The outcome is the first match among 'no_answer', 'http_error', 'bad_json', 'bad_schema'
    (not an array of objects that all match ``schema``) and 'ok'.
    """
    outcome = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(~is_successful_response(), "http_error")
        .when(~F.col("is_json"), "bad_json")
        .when(F.col("records").isNull(), "bad_schema")
        .otherwise(OK)
    )
    parsed_df = bind_arrays(
        responses_df, F.when(is_successful_response(), F.col("body")), schema
    )
    return parsed_df.select(
        *responses_df.columns,
        outcome.alias("outcome"),
        F.col("records").alias("documents")
    )


def find_urls_to_refetch(parsed_df: DataFrame) -> DataFrame:
    """Return the URLs whose latest parsed response, by ``fetched_at`` and then ID, is not 'ok'.

    Includes the latest ``outcome``, the number of ``fetches``, ``last_fetched_at`` and
    ``last_good_at``.
    """
    history_df = parsed_df.groupBy("request_url").agg(
        F.max_by("outcome", F.struct("fetched_at", "response_id")).alias("outcome"),
        F.count("*").alias("fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("outcome") == OK, F.col("fetched_at"))).alias(
            "last_good_at"
        ),
    )
    return history_df.filter(F.col("outcome") != OK)
