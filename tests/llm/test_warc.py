"""Tests for WARC round trips and corruption detection. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from nestflow.llm.queries import archived_pages
from nestflow.llm.warc import index_captures, read_warc, write_warc
from nestflow.llm.warc_format import WarcError, gzip_member, read_records
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import collect_multiset, make_df, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    rows = [
        (1, "http://a.example/é b\r\nWARC-Type: x", warc_like_payload),
        (None, None, None),
    ]
    rows += [(3, "http://a.example/?q=1#top", generate_text(random.Random(1), 400_000))]
    output_dir = tmp_path / "web archives"
    write_warc(
        with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA)), str(output_dir)
    )
    records = read_warc(spark, str(output_dir)).collect()
    assert {(row.page_id, row.url, bytes(row.payload).decode()) for row in records} == {
        ("1", "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x", warc_like_payload),
        (None, "about:blank", ""),
        ("3", *rows[2][1:]),
    }
    for row in records:
        archive = (output_dir / row.archive.rpartition("/")[2]).read_bytes()
        member = gzip.decompress(archive[row.offset : row.offset + row.length])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    rows = [
        (1, "u", "é"),
        (7, "u", "é"),
        (None, "u", "é"),
        (2, "u", None),
        (3, "u", ""),
    ]
    rows += [(4, "u", "twice"), (4, "u", "twice"), (5, "a", "tie"), (5, "b", "tie")]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_multiset(archived_pages(spark, str(tmp_path))) == {
        (7, 2, sha1("é"), "response", None): 1,
        (1, 2, sha1("é"), "revisit", 7): 1,
        (None, 2, sha1("é"), "revisit", 7): 1,
        (3, 0, sha1(""), "response", None): 1,
        (2, 0, sha1(""), "revisit", 3): 1,
        (4, 5, sha1("twice"), "response", None): 2,
        (5, 3, sha1("tie"), "response", None): 1,
        (5, 3, sha1("tie"), "revisit", 5): 1,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(
        make_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"), min_revisit_bytes=3
    )
    captures_df = index_captures(read_warc(spark, str(tmp_path / "out")))
    assert collect_multiset(
        captures_df.filter("record_type = 'revisit'").select("page_id")
    ) == {("3",): 1}


def test_task_retry_leaves_no_partial_archive(spark, tmp_path):
    @F.udf("string")
    def fail_on_first_attempt(page_id):
        if page_id == 11_000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of an executor")
        return "u"

    pages_df = spark.range(12_000, numPartitions=1).selectExpr(
        "id page_id", "string(id) html"
    )
    write_warc(
        pages_df.withColumn("url", fail_on_first_attempt("page_id")),
        str(tmp_path / "out"),
    )
    actual = collect_multiset(read_warc(spark, str(tmp_path / "out")).select("page_id"))
    assert actual == Counter((str(n),) for n in range(12_000))


def test_writes_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert index_captures(read_warc(spark, str(tmp_path / "out"))).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))


def test_archived_pages_on_sample_data(spark, data_dir):
    expected = Counter(
        (row["page_id"], len(row["html"].encode()), sha1(row["html"]))
        for row in read_table_rows(data_dir, "pages")
    )
    assert (
        collect_multiset(
            archived_pages(spark, data_dir).drop("record_type", "refers_to")
        )
        == expected
    )


VALID_RECORD = gzip_member({"WARC-Payload-Digest": f"sha1:{sha1('body')}"}, b"body", 6)


def make_modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (VALID_RECORD[:-3], "cut short"),
        (VALID_RECORD[:-6] + b"\0\0" + VALID_RECORD[-4:], "incorrect data check"),
        (b"no gzip", "incorrect header"),
        (make_modified_record(b"body", b"BODY"), "block does not match"),
        (
            make_modified_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "payload does not match",
        ),
        (make_modified_record(b"Length: 4", b"Length: 3"), "Content-Length"),
        (make_modified_record(b"Length: 4", b"Length: 9"), "Content-Length"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "one record"),
    ],
    ids=range(9),
)
def test_corrupt_record_error_includes_file_and_offset(damaged, reason):
    with pytest.raises(
        WarcError, match=f"file, record at byte {len(VALID_RECORD)}: .*{reason}"
    ):
        list(read_records(io.BytesIO(VALID_RECORD + damaged), "file"))


@pytest.mark.parametrize("read_bytes", [1, 7, len(VALID_RECORD), 1 << 14])
def test_reads_third_party_records_with_any_buffer_size(monkeypatch, read_bytes):
    monkeypatch.setattr("nestflow.llm.warc_format.READ_BYTES", read_bytes)
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\ncontent-length: 2\r\nNote: a\r\n  b\r\nWARC-Block-Digest: sha256:{digest}"
    third_party_record = gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode())
    records = list(
        read_records(
            io.BytesIO(VALID_RECORD + third_party_record + VALID_RECORD), "file"
        )
    )
    assert [record.payload() for record in records] == [b"body", b"hi", b"body"]
    assert (records[1].headers["note"], records[2].offset) == (
        "a b",
        len(VALID_RECORD + third_party_record),
    )


CHUNKED_BODY = "2\r\nhi\r\nA;note=1\r\n everybody\r\n0\r\nAge: 1\r\n\r\n"


def make_chunked_response(body: str, digest_input: str) -> io.BytesIO:
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{sha1(digest_input)}",
    }
    block = f"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n{body}".encode()
    return io.BytesIO(gzip_member(headers, block, 6))


@pytest.mark.parametrize(
    ("body", "digested", "payload"),
    [
        (CHUNKED_BODY, "hi everybody", b"hi everybody"),
        (CHUNKED_BODY, CHUNKED_BODY, b"hi everybody"),
        (CHUNKED_BODY[:20], CHUNKED_BODY[:20], b"hi ev"),
        ("0\r\n\r\n", "", b""),
        ("joined already", "joined already", b"joined already"),
    ],
    ids=range(5),
)
def test_decodes_chunked_response_payload(body, digested, payload):
    (record,) = read_records(make_chunked_response(body, digested), "file")
    assert record.payload() == payload


def test_rejects_chunked_response_with_digest_mismatch():
    with pytest.raises(WarcError, match="payload does not match"):
        list(read_records(make_chunked_response(CHUNKED_BODY, "hi nobody"), "file"))
