"""Read directories of JSON and CSV files with a declared schema, accounting for every non-empty line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from nestflow.functions.columns import all_of, with_column_once
from nestflow.operators.binding import bind_arrays, bind_objects

# The validating readers add this column to the schema's columns. It is null for valid records
# and holds the raw text of rejected lines.
REJECTED_LINE_COLUMN = "_rejected_line"

# Only a line feed terminates a JSON line; JSON treats a carriage return as whitespace.
JSON_LINE_END = "\n"

BYTE_ORDER_MARK = "﻿"

# RFC 4180: quotes inside a quoted field are escaped by doubling; all other characters are literal.
QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'

# Maximum number of characters of a malformed record to include in the error message.
MAX_PREVIEW_CHARACTERS = 200


def read_documents(
    spark: SparkSession, path: str, schema: StructType, array_per_file: bool = False
) -> DataFrame:
    """Read JSON documents, exactly one per line or one array per file, failing on malformed input.

    Line-delimited files are splittable across tasks. An array file is read in full by one task, so
    split such input into many files.
    """
    text = F.col("value")
    parse_error = F.raise_error(
        F.concat(F.lit("MALFORMED_RECORD: "), text.substr(1, MAX_PREVIEW_CHARACTERS))
    )
    if array_per_file:
        files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        text_without_bom = F.ltrim(text, F.lit(BYTE_ORDER_MARK))
        arrays_df = bind_arrays(
            files_df.filter(text.rlike(r"\S")), text_without_bom, schema
        )
        return arrays_df.select(F.inline(F.coalesce("records", parse_error)))
    parsed_df = bind_objects(
        read_lines(spark, path).filter(text.rlike(r"\S")), text, schema
    )
    return parsed_df.filter(F.when(F.col("fits"), True).otherwise(parse_error)).select(
        "record.*"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of NDJSON files into a ``value`` column."""
    lines_df = spark.read.text(path, lineSep=JSON_LINE_END, recursiveFileLookup=True)
    return lines_df.filter(~F.col("value").isin("", "\r"))


def read_validated_ndjson(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read NDJSON files. A line is valid if it is a JSON object whose values match the schema."""
    parsed_df = bind_objects(read_lines(spark, path), F.col("value"), schema)
    return parsed_df.select(
        "record.*", F.when(~F.col("fits"), F.col("value")).alias(REJECTED_LINE_COLUMN)
    )


def _split_csv_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, with null for empty ones. Malformed quoting is kept as is."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    pattern = (
        rf"{escaped_sep}({QUOTED_FIELD_PATTERN}(?={escaped_sep}|\z)|[^{escaped_sep}]*+)"
    )

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z")
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, unescaped)
            .otherwise(field)
        )

    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), 1)
    return F.transform(fields, unquote)


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        field = F.when(field.rlike(r"\A[+-]?[0-9]++\z"), field)
    return field.try_cast(data_type)


def read_validated_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    separator: str = ",",
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with one record per line, in the schema's column order.

    A line is valid if its field count matches the schema and every field casts to its type. Empty
    fields are null. Types are never inferred, because that would turn the ID ``00301`` into 301.
    With ``header``, lines matching the schema's column names (case-insensitively) are skipped.

    Lines are read as text because Spark's CSV reader drops whitespace-only lines and fails on very
    wide ones. By default, all standard line endings are accepted.
    """
    line, fields = F.col("value"), F.col("fields")
    lines_df = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).filter(
        line != ""
    )
    df = with_column_once(lines_df, "fields", _split_csv_fields(line, separator))
    if header:
        expected_header = "\n".join(schema.names).lower()
        df = df.filter(F.lower(F.array_join(fields, "\n", "")) != expected_header)

    raw_values = [F.get(fields, index) for index in range(len(schema))]
    typed_values = [
        _cast_field(raw, field.dataType).alias(field.name)
        for raw, field in zip(raw_values, schema)
    ]
    df = with_column_once(df, "record", F.struct(*typed_values))
    is_valid = (F.size(fields) == len(schema)) & all_of(
        raw.isNull() | F.col("record")[name].isNotNull()
        for raw, name in zip(raw_values, schema.names)
    )
    return df.select("record.*", F.when(~is_valid, line).alias(REJECTED_LINE_COLUMN))
