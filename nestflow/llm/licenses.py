"""Detect licenses by the digest of their normalized text.

Legally insignificant differences are normalized, loosely following the SPDX matching guidelines.
The result is hashed and joined to the digests of known templates, so the cost does not grow with
the number of templates. Only Spark SQL expressions are used, and no text is shuffled.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.columns import with_column_once
from nestflow.llm.frames import materialize_for_join
from nestflow.llm.license_texts import default_license_templates

# Maps variants that are equivalent in license text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

DECORATION_PATTERN = r"[^\p{L}\p{N}\n]"

# Require a year, symbol or placeholder so a wrapped line starting with "copyright holder" is kept.
COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[])|\(c\)[ \t]*+\d|©)[^\n]*+"
    rf"(?:\n{DECORATION_PATTERN}*+all rights reserved{DECORATION_PATTERN}*+$)?"
)
LIST_MARKER_PATTERN = r"(?:\d{1,2}[.)]|[a-z]\))[ \t]"
IGNORED_LINE_PREFIX_PATTERN = (
    rf"(?md)^{DECORATION_PATTERN}*?(?:{COPYRIGHT_LINE_PATTERN}|{LIST_MARKER_PATTERN})"
)


def _canonical_lines(text: Column) -> Column:
    """Normalize case and spelling, keeping only significant letters, digits and newlines."""
    text = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), IGNORED_LINE_PREFIX_PATTERN, ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(F.replace(text, F.lit(" ")), f"{DECORATION_PATTERN}++", "")


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of the normalized text.

    Case, layout, punctuation, copyright lines and spelling variants do not affect the digest.
    """
    return _digest(_canonical_lines(text))


def default_licenses(spark: SparkSession) -> DataFrame:
    """Return common license texts, headers and one-line notices as ``license_id`` and ``text``."""
    templates_json = F.lit(json.dumps(default_license_templates()))
    rows = F.from_json(
        templates_json, "array<struct<license_id: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match documents (``doc_id``, ``text``) against license templates (``license_id``, ``text``).

    Each row has the ``canonical_sha256`` of the full text and, if it matches a template, its
    ``license_id`` (the smallest if several match). Paragraphs and lines are also matched to detect
    embedded notices, and ``license_ids`` is the sorted list of all matches.

    Null or empty text gets the digest of the empty string and no license. Rows are deduplicated by
    id and digest, including null ids. Templates with a null id or no letters or digits are
    ignored, as are other columns. Empty input returns no rows.
    """
    licenses = (
        default_licenses(documents.sparkSession) if licenses is None else licenses
    )
    templates = licenses.select(
        canonical_digest(F.col("text")).alias("digest"), "license_id"
    )
    templates = (
        templates.dropna().filter(F.col("digest") != _digest(F.lit(""))).distinct()
    )

    texts = documents.select("doc_id", "text")
    texts = with_column_once(texts, "lines", _canonical_lines(F.col("text")))
    texts = with_column_once(texts, "canonical_sha256", _digest(F.col("lines")))
    parts = F.array_union(F.split("lines", "\n"), F.split("lines", "\n\n"))
    part_digests = F.transform(F.array_remove(parts, F.col("lines")), _digest)
    digests = F.array_prepend(part_digests, F.col("canonical_sha256"))
    doc_digests = texts.select(
        "doc_id", "canonical_sha256", F.explode(digests).alias("digest")
    )

    is_full_text = F.col("digest") == F.col("canonical_sha256")
    return (
        doc_digests.join(materialize_for_join(templates).rows, "digest", "left")
        .filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
            F.sort_array(F.collect_set("license_id")).alias("license_ids"),
        )
    )
