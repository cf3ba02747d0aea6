"""Tests for license detection and text normalization. All copyright holders are fictional."""

import hashlib
import textwrap

from nestflow.llm.license_texts import FULL_TEXTS, MIT, default_license_templates
from nestflow.llm.licenses import scan_licenses
from nestflow.llm.queries import document_licenses
from tests.llm.corpus import documents
from tests.support import make_df, get_plan_text, read_table_rows


def collect_licenses(spark, texts: list[str | None], templates_df=None) -> list[tuple]:
    result_df = scan_licenses(documents(spark, list(enumerate(texts))), templates_df)
    return [(row.license_id, row.license_ids) for row in sorted(result_df.collect())]


def test_ignores_case_formatting_copyright_lines_and_spelling_variants(spark):
    variants = [
        f"MIT Licence\n\nCopyright (c) 2031 Invented Ltd.\nAll rights reserved.\n\n{MIT}",
        f"© Nobody\r\n{MIT.upper()}".replace("\n", "\r\n"),
        "/* Copyright 1999 Somebody\n"
        + textwrap.indent(textwrap.fill(MIT, 31), " * ")
        + " */",
        MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "owners"),
        MIT.replace(" and ", " & "),
        MIT.replace('"', "“")
        .replace(",", ";")
        .replace("above copyright", "above\ncopyright"),
    ]
    assert collect_licenses(spark, variants) == [("MIT", ["MIT"])] * len(variants)


def test_ignores_list_markers_but_not_wording_or_version_changes(spark):
    bulleted_text = (
        FULL_TEXTS["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "(b) ")
    )
    modified_texts = [
        MIT.replace("free of", "for a"),
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert collect_licenses(spark, [bulleted_text, *modified_texts]) == [
        ("BSD-2-Clause", ["BSD-2-Clause"]),
        (None, []),
        (None, []),
    ]


def test_detects_notices_anywhere_in_long_text(spark):
    filler = "some words of filler\n" * 100_000
    text = f"{filler}\n{FULL_TEXTS['MPL-2.0']}\n{filler}// SPDX-License-Identifier: MIT"
    assert collect_licenses(
        spark, [text, "It is not released under the MIT License."]
    ) == [
        (None, ["MIT", "MPL-2.0"]),
        (None, []),
    ]


def test_detects_multi_paragraph_header_in_source_code(spark):
    def make_source_file(license_id: str) -> str:
        lines = [
            "Copyright 2031 Invented Ltd.",
            "",
            *FULL_TEXTS[license_id].splitlines(),
        ]
        return "".join(f"# {line}\n" for line in lines) + "\nprint('hello')\n"

    names = ["Apache-2.0", "GPL-3.0-or-later"]
    assert collect_licenses(spark, list(map(make_source_file, names))) == [
        (None, [name]) for name in names
    ]


def test_each_default_template_matches_its_own_license(spark):
    templates = default_license_templates()
    actual = collect_licenses(spark, [template["text"] for template in templates])
    assert [license_id for license_id, _ in actual] == [
        template["license_id"] for template in templates
    ]


def test_custom_templates_with_ties_and_nulls(spark):
    rows = [
        ("B", "Ours!"),
        ("A", "ours"),
        ("A", "OURS"),
        (None, "theirs"),
        ("C", None),
        ("D", "?"),
    ]
    templates_df = make_df(spark, rows, "license_id string, text string")
    actual = collect_licenses(spark, ["Ours.", "theirs", "", None], templates_df)
    assert actual == [("A", ["A", "B"]), (None, []), (None, []), (None, [])]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = scan_licenses(
        documents(spark, [(1, "A b"), (1, "A b"), (None, None), (None, "c")])
    )
    assert {(row.doc_id, row.canonical_sha256) for row in result_df.collect()} == {
        (doc_id, hashlib.sha256(text).hexdigest())
        for doc_id, text in [(1, b"ab"), (None, b""), (None, b"c")]
    }
    assert result_df.count() == 3 and "Python" not in get_plan_text(result_df)
    assert collect_licenses(spark, []) == []


def test_document_licenses_on_sample_data(spark, data_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    rows = read_table_rows(data_dir, "documents")
    actual = document_licenses(spark, data_dir).collect()
    assert len(actual) == len(rows)
    for notice, license_id in notices.items():
        expected = {row["doc_id"] for row in rows if notice in row["text"].split("\n")}
        assert (
            {row.doc_id for row in actual if license_id in row.license_ids}
            == expected
            != set()
        )
