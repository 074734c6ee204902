"""Fixed schemas of the inputs and outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven fields of a position report, in file order.
RAW_FIELDS = ["timestamp", "vessel_id", "lon", "lat", "heading", "speed", "course"]

RAW_SCHEMA = StructType(
    [
        StructField("timestamp", LongType(), True),
        StructField("vessel_id", StringType(), True),
        StructField("lon", DoubleType(), True),
        StructField("lat", DoubleType(), True),
        StructField("heading", DoubleType(), True),
        StructField("speed", DoubleType(), True),
        StructField("course", DoubleType(), True),
    ]
)

# CSV text is first read with every field as text, then typed by our own rules.
RAW_TEXT_SCHEMA = StructType([StructField(f.name, StringType(), True) for f in RAW_SCHEMA.fields])

SOURCE_FILE = "_source_file"
ROW_ID = "_row_id"

FLAG_COLUMNS = [
    "duplicate_row",
    "missing_required",
    "invalid_geo",
    "invalid_speed",
    "invalid_heading",
    "invalid_course",
]

ANNOTATED_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [StructField(SOURCE_FILE, StringType(), True)]
    + [StructField(c, BooleanType(), False) for c in FLAG_COLUMNS]
    + [
        StructField("quarantine_reason_codes", ArrayType(StringType(), True), False),
        StructField("quality_has_soft_issues", BooleanType(), False),
    ]
)

CALENDAR_FIELDS = [
    StructField("event_ts", TimestampType(), True),
    StructField("year", IntegerType(), True),
    StructField("month", IntegerType(), True),
    StructField("day", IntegerType(), True),
    StructField("hour", IntegerType(), True),
]

CLEAN_SCHEMA = StructType(ANNOTATED_SCHEMA.fields + CALENDAR_FIELDS)
QUARANTINE_SCHEMA = StructType(
    CLEAN_SCHEMA.fields + [StructField("quarantine_reason_primary", StringType(), True)]
)

CLEAN_PARTITIONS = ["year", "month"]
QUARANTINE_PARTITIONS = ["quarantine_reason_primary"]


def partitioned_read_schema(schema: StructType, partition_columns: list[str]) -> StructType:
    """Schema of a partitioned dataset as read back: partition columns last."""
    rest = [f for f in schema.fields if f.name not in partition_columns]
    tail = [schema[c] for c in partition_columns]
    return StructType(rest + tail)


CLEAN_READ_SCHEMA = partitioned_read_schema(CLEAN_SCHEMA, CLEAN_PARTITIONS)
QUARANTINE_READ_SCHEMA = partitioned_read_schema(QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)

SUMMARY_COLUMNS = [
    "total_records",
    "clean_records",
    "quarantine_records",
    "invalid_speed_records",
    "invalid_heading_records",
    "invalid_course_records",
    "missing_required_records",
    "invalid_geo_records",
    "duplicate_records",
]
SUMMARY_SCHEMA = StructType([StructField(c, LongType(), False) for c in SUMMARY_COLUMNS])

REASON_COUNTS_SCHEMA = StructType(
    [StructField("reason", StringType(), True), StructField("records", LongType(), False)]
)
