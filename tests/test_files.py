"""Tests for JSON and CSV ingestion and schema inference. Malformed lines are synthetic."""

import json
from itertools import combinations_with_replacement, product

import pytest

from nestflow.catalog import ensure_table
from nestflow.jobs.ingest import ingest_csv, ingest_ndjson
from nestflow.plans import files, streams
from nestflow.schemas import DOCUMENT_SCHEMA, INT, TEXT, build_struct
from nestflow.sources.files import read_documents, read_lines
from nestflow.sources.inference import infer_schema, profile_columns
from tests.odd_rows import at, document, make_member
from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_df,
    write_files,
    write_tables,
)


@pytest.fixture
def table(spark, database):
    ensure_table(spark, f"{database}.places", build_struct(code=TEXT, n=INT))
    return f"{database}.places"


def collect_rejects(spark, rejects_dir):
    rejects = spark.read.parquet(rejects_dir).collect()
    return sorted((row.file.rpartition("/")[2], row.line_text) for row in rejects)


@pytest.mark.parametrize("array_per_file", [False, True])
def test_read_documents_supports_ndjson_and_json_arrays(
    spark, tmp_path, array_per_file
):
    documents = [document("00301", [make_member(1), None]), document(None, None)]
    ndjson = "\n".join(map(json.dumps, documents))
    input_dir = write_files(
        tmp_path, a=json.dumps(documents, indent=2) if array_per_file else ndjson
    )
    actual = read_documents(spark, input_dir, DOCUMENT_SCHEMA, array_per_file).collect()
    assert [row.asDict(recursive=True) for row in actual] == documents


def test_schema_mismatch_in_unselected_field_fails_read(spark, tmp_path):
    input_dir = write_files(tmp_path, a=json.dumps(document("1", [make_member("abc")])))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_documents(spark, input_dir, DOCUMENT_SCHEMA).select(
            "municipios.nome"
        ).collect()


def test_csv_skips_headers_and_quarantines_invalid_lines(spark, tmp_path, table):
    input_dir = write_files(
        tmp_path / "in",
        a='code,n\r\n00301,1\r\n\r\n"a,""b""",\r\nshort\r\n',
        b="code,n\n00301,1\nx,one\nx,1,long\n",
        c="code,n\n",
    )
    assert ingest_csv(spark, input_dir, table, f"{tmp_path}/bad") == (3, 3)
    assert collect_multiset(spark.table(table)) == {("00301", 1): 2, ('a,"b"', None): 1}
    rejects = collect_rejects(spark, f"{tmp_path}/bad")
    assert rejects == [("a", "short"), ("b", "x,1,long"), ("b", "x,one")]


def test_csv_round_trips_special_characters(spark, tmp_path, database):
    def quote_field(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in product('a",\\ \t#\0', repeat=n)
    ]
    lines = [f"{quote_field(text)},{quote_field(text)}" for text in texts]
    input_dir = write_files(tmp_path / "in", a="\n".join(["x,y", *lines]))
    table = f"{database}.texts"
    ensure_table(spark, table, build_struct(x=TEXT, y=TEXT))
    ingest_csv(spark, input_dir, table, f"{tmp_path}/bad")
    assert_same_rows(spark.table(table).collect(), [(text, text) for text in texts])


def test_csv_rejects_line_with_excessive_fields_without_failing(spark, tmp_path, table):
    input_dir = write_files(tmp_path / "in", a="code,n\n" + "," * 1_100_000 + "\na,1\n")
    assert ingest_csv(spark, input_dir, table, f"{tmp_path}/bad") == (1, 1)
    assert collect_rejects(spark, f"{tmp_path}/bad") == [("a", "," * 1_100_000)]


def test_ndjson_matches_keys_by_name_and_quarantines_invalid_lines(
    spark, tmp_path, table
):
    invalid_lines = ['[{"n": 1}]', '{"n": "1"}', '{"n": 1} and more']
    valid_lines = ['{"n": 1, "code": "a", "other": 0}\r', "", '{"N": 2, "code": 301}']
    input_dir = write_files(tmp_path / "in", a="\n".join(valid_lines + invalid_lines))
    assert ingest_ndjson(spark, input_dir, table, f"{tmp_path}/bad") == (2, 3)
    assert set(collect_multiset(spark.table(table))) == {("a", 1), ("301", None)}
    assert collect_rejects(spark, f"{tmp_path}/bad") == [
        ("a", line) for line in invalid_lines
    ]


def test_infer_schema_scans_all_records_and_ignores_malformed_lines(spark, tmp_path):
    lines = ['{"z": 1, "id": "007"}'] * 2_000 + [
        '{"cut": ',
        '{"a": [1], "z": 0.5, "n": 1}',
    ]
    schema = infer_schema(read_lines(spark, write_files(tmp_path, a="\n".join(lines))))
    assert (
        schema.simpleString() == "struct<a:array<bigint>,id:string,n:bigint,z:double>"
    )


def test_profile_columns_infers_common_type_for_each_value_pair(spark):
    samples_by_type = {
        "bigint": ["1", "-0", str(2**63 - 1)],
        "double": ["1.0", "1e2", "0." + "1" * 37, "1" * 45 + ".5"],
        "boolean": ["true"],
        "string": ['""', '"1"', '"2025-03-01"'],
        "array": ["[]", "[1, null]", '[[], "a"]', '[{"a": 1}]'],
        "struct": ["{}", '{"a": 1}', '{"A": [], "a": ""}'],
        None: ["null"],
    }
    values = [
        (type_name, text)
        for type_name, texts in samples_by_type.items()
        for text in texts
    ]
    pairs = {
        f"k{n}": pair for n, pair in enumerate(combinations_with_replacement(values, 2))
    }
    lines = [
        ",".join(f'"{key}": {pair[i][1]}' for key, pair in pairs.items())
        for i in (0, 1)
    ]

    def get_expected_profile(key, pair):
        non_null_types = [type_name for type_name, _ in pair if type_name]
        widened_type = (
            "double" if set(non_null_types) == {"bigint", "double"} else "string"
        )
        return (
            key,
            non_null_types[0] if len(set(non_null_types)) == 1 else widened_type,
            len(non_null_types),
        )

    profile_df = profile_columns(
        make_df(spark, [(f"{{{line}}}",) for line in lines], "value string")
    )
    assert_same_rows(
        profile_df.drop("column_no").collect(),
        [get_expected_profile(*item) for item in pairs.items()],
    )


@pytest.mark.parametrize(
    "text, array_per_file",
    [
        ('{"id": "1"}\n{"id": "2"}\n{"id": "3"}', True),
        ('[{"id": "1"}] [{"id": "2"}]', True),
        ('{"id": "1"} {"id": "2"}', False),
        ('{"id": "1"} junk', False),
    ],
)
def test_read_documents_raises_on_trailing_content(
    spark, tmp_path, text, array_per_file
):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_documents(
            spark, write_files(tmp_path, a=text), DOCUMENT_SCHEMA, array_per_file
        ).count()


def test_csv_quarantines_whitespace_only_lines(spark, tmp_path, table):
    input_dir = write_files(
        tmp_path / "in", a='\ufeff"Code";N\n  \n\t\n\na,b;+1\nc; 1\n'
    )
    assert ingest_csv(spark, input_dir, table, f"{tmp_path}/bad", separator=";") == (
        1,
        3,
    )
    assert collect_rejects(spark, f"{tmp_path}/bad") == [
        ("a", "\t"),
        ("a", "  "),
        ("a", "c; 1"),
    ]


def test_csv_preserves_record_bom_at_start_of_file(spark, tmp_path):
    lines = [(n, "a.csv", n + 2, "\ufeff007" + "," * 9) for n in range(2)]
    loaded_df = files.csv_folder_to_table(
        spark, write_tables(tmp_path, drop_lines=lines)
    )
    assert collect_multiset(loaded_df.select("aglomeracao_id")) == {("\ufeff007",): 2}


@pytest.mark.parametrize("values", [("41", '"PR"', "4.5"), ('"PR"', "4.5", "41")])
def test_stream_grouping_keys_are_strings_regardless_of_file_order(
    spark, tmp_path, values
):
    texts = [f'{{"regiao_nome": "Sul", "uf_sigla": {value}}}' for value in values]
    lines = [(n, f"{n}.ndjson", 1, text) for n, text in enumerate(texts)]
    actual_df = streams.file_stream_inferred(
        spark, write_tables(tmp_path, drop_lines=lines)
    )
    assert set(collect_multiset(actual_df)) == {
        ("Sul", "41", 1),
        ("Sul", "PR", 1),
        ("Sul", "4.5", 1),
    }


def test_column_limit_applies_to_inference_but_not_profiling(spark, many_slices):
    lines_df = spark.range(12_000).selectExpr(
        "format_string('{\"k%05d\": 1}', id) AS value"
    )
    expected = [(f"k{n:05}", n + 1, "bigint", 1) for n in range(12_000)]
    assert profile_columns(lines_df).collect() == expected
    with pytest.raises(ValueError, match="declare a schema"):
        infer_schema(lines_df)
