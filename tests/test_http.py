"""Tests for HTTP fetches and uploads. The network is stubbed, so no ports are opened."""

import email
import io
import json
import urllib.error
import urllib.request
from collections import Counter
from http.client import IncompleteRead
from pathlib import Path
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from nestflow.catalog import build_field_spec
from nestflow.schemas import DOCUMENT_SCHEMA, SERVING_ROW_SCHEMA
from nestflow.sinks.upload import IngestEndpoint, FolderUploadTransport, upload_ndjson
from nestflow.sources.rest import parse_responses, fetch, build_requests
from nestflow.transport import Request, Response, network_transport
from tests.odd_rows import served
from tests.support import make_df

URL = "https://store.example/ingest"


def read_saved_files(transport: FolderUploadTransport) -> list[bytes]:
    return [
        path.read_bytes() for path in Path(transport.saved_for("places")).glob("*.json")
    ]


def test_fetch_reports_outcome_per_url(spark):
    def transport(request):
        assert (request.method, request.timeout) == ("GET", 60)
        name = request.url.rpartition("/")[2]
        if name == "slow":
            raise TimeoutError
        bodies = {"good": '[{"id": "São"}]', "cut": "[{", "other": "{}"}
        return (
            Response(200, bodies[name].encode())
            if name in bodies
            else Response(404, b"[]")
        )

    urls = [
        f"https://api.example/{name}"
        for name in ("good", "slow", "gone", "cut", "other")
    ]
    parsed_df = parse_responses(
        fetch(build_requests(spark, urls), transport), DOCUMENT_SCHEMA
    )
    assert sorted(
        parsed_df.select("response_id", "outcome", "documents.id").collect()
    ) == [
        (1, "ok", ["São"]),
        (2, "no_answer", None),
        (3, "http_error", None),
        (4, "bad_json", None),
        (5, "bad_schema", None),
    ]


def test_network_transport_returns_response_for_any_http_status(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.method, request.data, timeout) == ("POST", b"rows", 7)
        if request.full_url.endswith("refused"):
            raise urllib.error.HTTPError(URL, 503, "Busy", {}, io.BytesIO(b"later"))
        if request.full_url.endswith("cut"):
            raise IncompleteRead(b"")
        return addinfourl(io.BytesIO(b"stored"), {}, URL, 201)

    def post(url):
        return network_transport(Request("POST", url, 7, body=b"rows"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert post(URL) == Response(201, b"stored")
    assert post(f"{URL}/refused") == Response(503, b"later")
    with pytest.raises(ConnectionError):
        post(f"{URL}/cut")
    with pytest.raises(ValueError, match="Not an HTTP address"):
        post("file:///etc/hosts")


def test_upload_posts_multipart_file_to_offline_table():
    sent_requests = []

    def transport(request):
        sent_requests.append(request)
        return Response(200)

    IngestEndpoint(URL, "places", transport).send(
        '{"nome":"São"}\n'.encode(), origin="load"
    )
    (request,) = sent_requests
    assert (request.method, request.timeout) == ("POST", 120)
    query_params = parse_qs(urlsplit(request.url).query)
    assert query_params["tableNameWithType"] == ["places_OFFLINE"]
    assert json.loads(query_params["batchConfigMapStr"][0]) == {"inputFormat": "json"}
    header = f"Content-Type: {request.headers['Content-Type']}\r\n\r\n"
    (part,) = email.message_from_bytes(header.encode() + request.body).get_payload()
    assert part.get_param("name", header="Content-Disposition") == "file"
    assert (part.get_filename(), part.get_content_type()) == (
        "data.json",
        "application/json",
    )
    assert part.get_payload(decode=True).decode() == '{"nome":"São"}\n'


def test_folder_transport_rejects_non_multipart_body(tmp_path):
    assert (
        FolderUploadTransport(str(tmp_path))(Request("POST", URL, 1, body=b"{}")).status
        == 400
    )


def test_upload_respects_size_limit_and_preserves_duplicates_nulls_and_unicode(
    spark, tmp_path
):
    row = served("00301", None)
    transport = FolderUploadTransport(str(tmp_path))
    endpoint = IngestEndpoint(URL, "places", transport, max_upload_bytes=1_000)
    upload_count = upload_ndjson(
        make_df(spark, [row] * 50, SERVING_ROW_SCHEMA), endpoint
    )
    files = read_saved_files(transport)
    assert upload_count == len(files) and max(map(len, files)) <= 1_000
    line = json.dumps(row, ensure_ascii=False, separators=(",", ":"))
    assert Counter(b"".join(files).decode().splitlines()) == {line: 50}


def test_task_retry_after_partial_upload_does_not_duplicate_rows(spark, tmp_path):
    transport = FolderUploadTransport(str(tmp_path))
    responses = []

    def flaky_transport(request):
        responses.append(transport(request))
        if len(responses) == 3 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError
        return responses[-1]

    endpoint = IngestEndpoint(URL, "places", flaky_transport, max_upload_bytes=100)
    upload_ndjson(spark.range(200).repartition(2, "id"), endpoint)
    lines = b"".join(read_saved_files(transport)).splitlines()
    assert sorted(json.loads(line)["id"] for line in lines) == list(range(200))


def test_upload_skips_empty_input_and_raises_on_http_error(spark):
    endpoint = IngestEndpoint(
        URL, "places", lambda request: Response(500, b"disk full")
    )
    assert upload_ndjson(spark.range(5).filter("id < 0"), endpoint) == 0
    with pytest.raises(PythonException, match="answered 500.*disk full"):
        upload_ndjson(spark.range(5), endpoint)


def test_resumed_upload_is_idempotent_across_partition_counts(spark, tmp_path):
    transport = FolderUploadTransport(str(tmp_path))
    endpoint = IngestEndpoint(URL, "places", transport, max_upload_bytes=200)

    def upload_and_count_lines(df):
        upload_ndjson(df, endpoint, load_id=str(tmp_path))
        return spark.read.text(transport.saved_for("places")).count()

    assert [
        upload_and_count_lines(spark.range(100, numPartitions=n)) for n in (2, 3)
    ] == [100, 100]
    assert upload_and_count_lines(spark.range(100, 150)) == 150
