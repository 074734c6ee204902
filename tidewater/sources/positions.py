"""Raw position report sources.

Every reader returns the seven typed raw fields, ``_source_file`` (the file a
row came from) and ``_row_id``, a deterministic unique row identity
``struct<file string, pos bigint>`` that duplicate detection joins on.  Being
deterministic, it is recomputed identically when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import parse_double, parse_long
from tidewater.schemas import RAW_FIELDS, RAW_SCHEMA, RAW_TEXT_SCHEMA, ROW_ID, SOURCE_FILE

DEFAULT_EXCLUDE_REGEX = "sample"

# Reading CSV text: keep every character of a field (no trimming), an empty
# field is NULL, a malformed field does not spoil the others.
CSV_TEXT_OPTIONS = {
    "mode": "PERMISSIVE",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',  # a quote inside quotes is doubled; a backslash is text
}


def row_identity(file: Column, position: Column) -> Column:
    return F.struct(file.alias("file"), position.cast("bigint").alias("pos"))


def type_raw_text(df: DataFrame) -> DataFrame:
    """Type the seven text fields: integers for the time, decimals for the rest."""
    typed = {}
    for field in RAW_SCHEMA.fields:
        text = F.col(field.name)
        if field.name == "timestamp":
            typed[field.name] = parse_long(text)
        elif field.name == "vessel_id":
            typed[field.name] = text
        else:
            typed[field.name] = parse_double(text)
    return df.withColumns(typed)


def read_position_table(
    spark: SparkSession, path: str, source_column: str = "source_file"
) -> DataFrame:
    """Raw reports stored as Parquet with a column naming each row's source file.

    The row identity is the Parquet file and row index, both exact and stable.
    """
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(c).cast(RAW_SCHEMA[c].dataType) for c in RAW_FIELDS],
        F.col(source_column).alias(SOURCE_FILE),
        row_identity(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(ROW_ID),
    )


def read_position_csv(
    spark: SparkSession, paths: str | list[str], exclude_file_regex: str | None = None
) -> DataFrame:
    """Raw CSV files with a header, bound by position to the fixed schema.

    Short rows are padded with NULL, extra fields ignored, empty lines skipped.
    Folders are searched recursively, without partition discovery.  The row
    identity is the file and the row's position in Spark's (stable) file split
    plan.  Files whose path has a match of ``exclude_file_regex`` are not opened.
    """
    df = (
        spark.read.schema(RAW_TEXT_SCHEMA)
        .options(header="true", recursiveFileLookup="true", **CSV_TEXT_OPTIONS)
        .csv(paths)
    )
    if exclude_file_regex:  # before the row position, which keeps later filters from the scan
        df = df.filter(~F.col("_metadata.file_path").rlike(exclude_file_regex))
    df = type_raw_text(df)
    return df.select(
        *RAW_FIELDS,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        row_identity(F.col("_metadata.file_path"), F.monotonically_increasing_id()).alias(ROW_ID),
    )


def csv_lines_to_reports(lines: DataFrame) -> DataFrame:
    """Parse a table of CSV lines ``(source_file, line_no, line)`` as CSV files.

    Each source file's lines in ``line_no`` order are its text: line 1 is the
    header, empty lines yield nothing, quoted fields lose their quotes, and the
    first seven fields bind by position.  The row identity is (file, line).
    """
    ddl = ", ".join(f"{f.name} string" for f in RAW_TEXT_SCHEMA.fields)
    body = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = body.select(
        F.from_csv(F.col("line"), ddl, CSV_TEXT_OPTIONS).alias("_f"),
        F.col("source_file").alias(SOURCE_FILE),
        row_identity(F.col("source_file"), F.col("line_no")).alias(ROW_ID),
    ).select("_f.*", SOURCE_FILE, ROW_ID)
    return type_raw_text(parsed).select(*RAW_FIELDS, SOURCE_FILE, ROW_ID)


def exclude_files(df: DataFrame, regex: str | None = DEFAULT_EXCLUDE_REGEX) -> DataFrame:
    """Drop rows whose source file path has a match of ``regex`` anywhere.

    The match is case-sensitive; an empty or missing regex keeps every row.
    """
    if not regex:
        return df
    return df.filter(~F.col(SOURCE_FILE).rlike(regex))
