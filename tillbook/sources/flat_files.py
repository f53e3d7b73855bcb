"""Read and write invoice CSV files.

Spark's CSV reader tolerates stray and unclosed quotes, so it would accept malformed lines with
shifted values. Files are therefore read as text, and each line is validated against the exact
format before its fields are cast to their declared types.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.formatting import date_text
from tillbook.functions.parsing import coerce
from tillbook.functions.rules import (
    INVALID_ENCODING,
    INVALID_VALUE,
    MALFORMED,
    PRIMARY_KEY,
)
from tillbook.schema import STAGED_COLUMNS, STAGED_FIELDS, Date, Field, Number, Text
from tillbook.sources.filesystem import FileSystem

HEADER = ",".join(STAGED_COLUMNS)

# A field is either fully quoted, with inner quotes doubled, or free of commas and quotes.
# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
_FIELD_PATTERN = r'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^,"\r\n]*+)'
_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(STAGED_COLUMNS) - 1}}}\z"
)
_FIELD_CONTENT_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^,]*+)),'

# Line feeds and a leading byte order mark don't survive a round trip through a text file.
_ROUND_TRIP_UNSAFE_PATTERN = r"\n|\A\x{FEFF}"
# Writer artifacts such as markers and checksums, and partition folders that Spark does read.
_IGNORED_HIDDEN_PATH_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(started|committed)_.*|_(common_|spark_)?metadata|\..*\.crc|_.*=.*"
)


@dataclass(frozen=True)
class FileFormat:
    """Source-specific CSV options: the header line and a date pattern such as ``d/M/yyyy``."""

    header: str = HEADER
    date_pattern: str | None = None

    @property
    def fields(self) -> list[Field]:
        return [
            Date(field.name, self.date_pattern) if isinstance(field, Date) else field
            for field in STAGED_FIELDS
        ]


STANDARD_FORMAT = FileFormat()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as ``(file_name, line_text, raw_bytes)``.

    Filtering on ``file_name`` prunes whole files. Lines end in LF or CRLF; a lone CR is part of
    its line. ``raw_bytes`` is non-null only for lines with invalid UTF-8, whose text then contains
    replacement characters.
    """
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    strip_cr_sql = "string(substring(binary(value), 1, octet_length(value) - 1))"
    return lines_df.selectExpr(
        "_metadata.file_path AS file_name",
        rf"if(endswith(value, '\r'), {strip_cr_sql}, value) AS line",
    ).selectExpr(
        "file_name",
        "make_valid_utf8(line) AS line_text",
        "if(is_valid_utf8(line), NULL, binary(line)) AS raw_bytes",
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files and folders that Spark skips because their names start with ``_`` or ``.``.

    Markers such as ``_SUCCESS`` and checksum files are excluded.
    """
    hidden_paths = FileSystem(spark, folder).find(folder, "[_.]*")
    return sorted(
        path
        for path in hidden_paths
        if not _IGNORED_HIDDEN_PATH_PATTERN.fullmatch(path.rpartition("/")[2])
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, n_bytes, modified_at)`` for each non-empty file without opening it."""
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "length AS n_bytes",
        "modificationTime AS modified_at",
    )


def restore_files(archive_df: DataFrame, folder: str) -> DataFrame:
    """Write archived lines to a new folder as text files, and read them back.

    The rare lines that can't round-trip through a text file bypass the write and are unioned into
    the result, so none is lost or changed.
    """
    is_unsafe = F.col("line_text").rlike(_ROUND_TRIP_UNSAFE_PATTERN)
    archive_df.filter(~is_unsafe).select("line_text").write.text(folder, lineSep="\r\n")
    passthrough_df = archive_df.filter(is_unsafe).selectExpr(
        "file_name", "line_text", "binary(NULL) raw_bytes"
    )
    return read_lines(archive_df.sparkSession, folder).unionByName(passthrough_df)


def unwritable_reason() -> Column:
    """Return the reason a typed, denormalized row can't be exported to CSV, or null if it can."""
    combined_text = F.concat_ws(
        "", *[field.name for field in STAGED_FIELDS if isinstance(field, Text)]
    )
    return F.coalesce(
        F.when(combined_text.contains("\r") | combined_text.contains("\n"), MALFORMED),
        *[F.when(_is_out_of_range(field), INVALID_VALUE) for field in STAGED_FIELDS],
        F.when(F.col("invoice_id") == "", PRIMARY_KEY),
    )


def _is_out_of_range(field: Field) -> Column:
    value = F.col(field.name)
    if isinstance(field, Text):
        return F.octet_length(value) > field.max_bytes
    if isinstance(field, Number):
        return value.isNotNull() & value.try_cast(field.decimal_type).isNull()
    return ~F.year(value).between(1, 9999)


def write_files(df: DataFrame, folder: str) -> None:
    """Write typed, denormalized rows to a new folder as CSV files, each with a header."""
    formatted_df = df.withColumn("invoice_date", date_text(F.col("invoice_date")))
    formatted_df.select(*STAGED_COLUMNS).write.csv(
        folder,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if it is malformed.

    Most lines have no quotes and only need a field count check. In the others, each field is
    unquoted and terminated with a line feed, a safe delimiter because no field can contain one.
    """
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    n_fields = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1
    unquoted = F.regexp_replace(
        F.concat(line, F.lit(",")), _FIELD_CONTENT_PATTERN, "$1$2\n"
    )
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    fast_path = F.when(is_plain & (n_fields == len(STAGED_COLUMNS)), F.split(line, ","))
    return fast_path.when(line.rlike(_LINE_PATTERN), F.split(unescaped, "\n"))


def parse_lines(
    lines_df: DataFrame, file_format: FileFormat = STANDARD_FORMAT
) -> DataFrame:
    """Parse ``line_text`` into ten typed columns and add each line's validation result.

    ``skipped`` is true for header and empty lines. Of the others, rejected lines have a
    ``reason``, and ``column_name`` is their first invalid field, if they can be split.
    """
    line = F.col("line_text")
    split_df = lines_df.withColumns(
        {"skipped": line.isin("", file_format.header), "_fields": _split_fields(line)}
    )
    field_exprs = [
        f"_fields[{index}] AS {name}" for index, name in enumerate(STAGED_COLUMNS)
    ]
    typed_df = coerce(split_df.selectExpr("*", *field_exprs), file_format.fields)
    is_malformed = F.col("_fields").isNull()
    has_bad_value = F.col("bad_columns").isNotNull()
    is_data_line = ~F.col("skipped")
    has_bad_encoding = (
        F.col("raw_bytes").isNotNull()
        if "raw_bytes" in lines_df.columns
        else F.lit(False)
    )
    reason = (
        F.when(has_bad_encoding, INVALID_ENCODING)
        .when(is_malformed, MALFORMED)
        .when(has_bad_value, INVALID_VALUE)
    )
    return typed_df.withColumns(
        {
            "reason": F.when(is_data_line, reason),
            "column_name": F.when(
                is_data_line & ~has_bad_encoding,
                F.substring_index("bad_columns", ",", 1),
            ),
        }
    ).drop("_fields", "bad_columns")
