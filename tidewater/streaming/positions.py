"""The fleet's latest positions, kept current while position files land.

Every micro-batch takes the greatest clean report of each vessel, compared by
time first, from its files and from the fleet as the batch before left it.  The
greatest of a set doesn't depend on the order of files, on late or repeated
ones, nor on restarts: a batch that runs again starts from the same fleet.

After every micro-batch the whole fleet is written to one of two folders in
turn, so that one complete result stays readable while the next is written.
The fleet never shrinks, so the rows with the highest batch number are the
current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.functions.quality import DEFAULT_RULES, QualityRule, any_flag, hard_rules, soft_rules
from tidewater.schemas import RAW_FIELDS, RAW_SCHEMA
from tidewater.session import hadoop_path_exists
from tidewater.sources.positions import DEFAULT_EXCLUDE_REGEX, exclude_files
from tidewater.streaming.ingest import landed_reports

MEASURES = ["timestamp", "lon", "lat", "heading", "speed", "course"]
BATCH = "batch"
POSITION_SCHEMA = StructType([RAW_SCHEMA["vessel_id"], *[RAW_SCHEMA[c] for c in MEASURES]])
STORED_SCHEMA = StructType([*POSITION_SCHEMA.fields, StructField(BATCH, LongType())])


def valid_reports(reports: DataFrame, rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Reports that fail no hard rule, with values that fail a soft rule nulled.

    Exact copies stay, as they say nothing new about a vessel's position.
    """
    repairs = {r.repairs: F.when(~r.flag(), F.col(r.repairs)) for r in soft_rules(rules) if r.repairs}
    flagged = reports.withColumns({r.name: r.flag() for r in rules})
    return flagged.filter(~any_flag([r.name for r in hard_rules(rules)])).withColumns(repairs).select(*RAW_FIELDS)


def latest_by_vessel(reports: DataFrame) -> DataFrame:
    """Each vessel's report with the greatest timestamp; of equal ones the greatest in the other measures.

    Measures count in the order longitude, latitude, heading, speed, course; a
    null is below every number and NaN above.
    """
    latest = reports.groupBy("vessel_id").agg(F.max(F.struct(*MEASURES)).alias("latest"))
    return latest.select("vessel_id", "latest.*")


def _folders(output: str) -> list[str]:
    return [f"{output.rstrip('/')}/{turn}" for turn in ("even", "odd")]


def read_latest_positions(spark: SparkSession, output: str) -> DataFrame:
    """The fleet after the last finished batch; no rows before the first."""
    ready = [folder for folder in _folders(output) if hadoop_path_exists(spark, f"{folder}/_SUCCESS")]
    if not ready:
        return spark.createDataFrame([], POSITION_SCHEMA)
    stored = spark.read.schema(STORED_SCHEMA).parquet(*ready)
    newest = stored.agg(F.max(BATCH)).first()[0]
    return stored.filter(F.col(BATCH) == newest).select(*POSITION_SCHEMA.names)


def track_latest_positions(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    as_of: int | None = None,
    source_format: str = "parquet",
    source_column: str | None = "source_file",
    exclude_file_regex: str | None = DEFAULT_EXCLUDE_REGEX,
    rules: tuple[QualityRule, ...] = DEFAULT_RULES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the files landed since the last run; returns each vessel's latest position.

    Reports later than ``as_of`` (epoch milliseconds) are left out; keep it the
    same for one checkpoint.  Call again when files have landed or after a stop.
    """
    reports = exclude_files(
        landed_reports(spark, landing, source_format, source_column, max_files_per_trigger), exclude_file_regex
    )
    if as_of is not None:
        reports = reports.filter(F.col("timestamp") <= as_of)

    def store(batch: DataFrame, batch_id: int) -> None:
        before, folder = _folders(output)[(batch_id - 1) % 2], _folders(output)[batch_id % 2]
        known = latest_by_vessel(batch)
        if batch_id:
            fleet = spark.read.schema(STORED_SCHEMA).parquet(before).filter(F.col(BATCH) == batch_id - 1)
            known = latest_by_vessel(known.union(fleet.select(*known.columns)))
        known.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)

    (
        valid_reports(reports, rules)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_latest_positions(spark, output)
