"""Laws of the cleaning split, including a heavily repeated record."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators.quality import (
    annotate_quality,
    clean_split,
    flag_duplicates,
    flag_duplicates_by_join,
    quality_summary,
    quarantine_split,
    repeated_records,
    split_repeated,
    with_copy_count,
)
from tidewater.plans import catalog
from tidewater.plans import preprocess as preprocess_plan
from tidewater.schemas import FLAG_COLUMNS, RAW_FIELDS, ROW_ID, SOURCE_FILE
from tidewater.sources.positions import row_identity


def _hot_input(spark, copies: int = 20000, unique: int = 3000):
    """Made-up reports: one junk record repeated across many files, plus unique reports."""
    hot = spark.range(copies).select(
        F.lit(None).cast("bigint").alias("timestamp"),
        F.lit(None).cast("string").alias("vessel_id"),
        *[F.lit(None).cast("double").alias(c) for c in ["lon", "lat", "heading", "speed", "course"]],
        F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias(SOURCE_FILE),
        row_identity(F.lit("hot"), F.col("id")).alias(ROW_ID),
    )
    rest = spark.range(unique).select(
        (F.lit(1530403200000) + F.col("id") * 1000).alias("timestamp"),
        F.concat(F.lit("v"), (F.col("id") % 13).cast("string")).alias("vessel_id"),
        F.lit(23.6).alias("lon"),
        F.lit(37.9).alias("lat"),
        F.lit(90.0).alias("heading"),
        (F.col("id") % 30).cast("double").alias("speed"),
        F.lit(90.0).alias("course"),
        F.lit("g").alias(SOURCE_FILE),
        row_identity(F.lit("rest"), F.col("id")).alias(ROW_ID),
    )
    return hot.unionByName(rest).repartition(16)


def _flags(df):
    return sorted((r[ROW_ID]["pos"], r[ROW_ID]["file"], r["duplicate_row"]) for r in df.select(ROW_ID, "duplicate_row").collect())


def test_flags_do_not_depend_on_how_copies_are_dealt(spark):
    raw = _hot_input(spark)
    expected = _flags(flag_duplicates_by_join(raw))
    for groups in (1, 7, 10_000):
        assert _flags(flag_duplicates(raw, groups)) == expected


def test_flagging_duplicates_starts_no_job_before_it_is_used(spark):
    raw = _hot_input(spark)
    spark.sparkContext.setJobGroup("flagging", "jobs started while the plan is built")
    try:
        flagged = flag_duplicates(raw)
        started = spark.sparkContext.statusTracker().getJobIdsForGroup("flagging")
        assert not started and flagged.filter("NOT duplicate_row").count() == 3001
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_one_copy_kept_per_group(spark):
    annotated = annotate_quality(_hot_input(spark))
    groups = annotated.groupBy(*RAW_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("duplicate_row")).alias("kept")
    )
    assert groups.filter(F.col("kept") != 1).count() == 0
    hot = annotated.filter(F.col("timestamp").isNull())
    kept = hot.filter(~F.col("duplicate_row")).select(SOURCE_FILE).collect()
    assert [r[SOURCE_FILE] for r in kept] == ["f0"]


def test_split_partitions_input(spark):
    annotated = annotate_quality(_hot_input(spark))
    clean, quarantine = clean_split(annotated), quarantine_split(annotated)
    summary = quality_summary(annotated).first()
    assert clean.count() + quarantine.count() == summary["total_records"] == 23000
    assert summary["duplicate_records"] == 19999
    nulls = annotated.select([F.count_if(F.col(c).isNull()).alias(c) for c in FLAG_COLUMNS]).first()
    assert all(v == 0 for v in nulls)
    assert clean.filter(F.size("quarantine_reason_codes") > 0).count() == 0
    assert quarantine.filter(F.size("quarantine_reason_codes") == 0).count() == 0


def test_independent_of_input_partitioning(spark, sf0001):
    raw = catalog.kept_reports(spark, sf0001)
    one = quality_summary(annotate_quality(raw.coalesce(1))).first()
    many = quality_summary(annotate_quality(raw.repartition(13))).first()
    assert one == many


def test_duplicate_law(spark, sf001):
    summary = catalog.quality_summary(spark, sf001).first()
    distinct = catalog.kept_reports(spark, sf001).select(*RAW_FIELDS).distinct().count()
    assert summary["duplicate_records"] == summary["total_records"] - distinct
    copies = catalog.duplicate_groups(spark, sf001).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert copies == summary["duplicate_records"]


def test_copy_counts_match_the_distinct_records(spark):
    counted = with_copy_count(_hot_input(spark)).select(ROW_ID, "copies").collect()
    assert len({r[ROW_ID] for r in counted}) == len(counted) == 23000
    assert {(r[ROW_ID]["file"], r["copies"]) for r in counted} == {("hot", 20000), ("rest", 1)}


def test_hot_record_with_nan_and_null_fields(spark):
    # Made-up input: a record with a NaN longitude and NULL movement fields repeated 5000 times.
    hot = spark.range(5000).select(
        F.lit(1530403200000).alias("timestamp"),
        F.lit("v1").alias("vessel_id"),
        F.lit(float("nan")).alias("lon"),
        F.lit(37.9).alias("lat"),
        *[F.lit(None).cast("double").alias(c) for c in ["heading", "speed", "course"]],
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias(SOURCE_FILE),
        row_identity(F.lit("nan"), F.col("id")).alias(ROW_ID),
    )
    raw = hot.unionByName(_hot_input(spark, copies=10, unique=500)).repartition(8)
    split = flag_duplicates(raw, groups=5)
    assert {r["copies"] for r in with_copy_count(raw).filter(F.isnan("lon")).collect()} == {5000}
    kept = split.filter(F.isnan("lon") & ~F.col("duplicate_row")).collect()
    assert len(kept) == 1 and kept[0][SOURCE_FILE] == "f0"


def test_single_records_are_not_shuffled(spark):
    raw = _hot_input(spark)
    single, repeated = split_repeated(raw)
    assert single.unionAll(repeated).count() == raw.count()
    assert single.count() > 2900 and single.groupBy(*RAW_FIELDS).count().filter("count > 1").isEmpty()
    annotated = annotate_quality(raw, keep_row_id=True)
    assert _flags(annotated) == _flags(flag_duplicates_by_join(raw))


def test_records_sent_again_are_shuffled_once(spark):
    # Made-up input: every record stands in three files.
    raw = _hot_input(spark, copies=1, unique=500)
    files = F.explode(F.array(*[F.lit(f) for f in "abc"]))
    again = raw.withColumn(SOURCE_FILE, files).withColumn(
        ROW_ID, row_identity(F.concat(f"{ROW_ID}.file", SOURCE_FILE), F.col(f"{ROW_ID}.pos"))
    )
    annotated = annotate_quality(again, keep_row_id=True)
    assert _flags(annotated) == _flags(flag_duplicates_by_join(again))
    for result in (annotated, with_copy_count(again)):
        result.collect()
        final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        rows_shuffled = [line for line in final.splitlines() if "Exchange hashpartitioning(timestamp" in line]
        assert len(rows_shuffled) == 1
    assert {row["copies"] for row in with_copy_count(again).collect()} == {3}


def test_lookup_of_repeated_records_needs_no_hash_table(spark):
    raw = _hot_input(spark)
    repeated = repeated_records(raw, many=10)
    # One slot for the junk record, and it has many copies.
    assert repeated.selectExpr("sum(aggregate(_bits, 0L, (n, word) -> n + bit_count(word)))").first()[0] == 1
    assert repeated.filter("_bits = _many").count() == 1
    assert "HashAggregate" not in repeated._jdf.queryExecution().executedPlan().toString()


def test_cleaning_keeps_only_rows_that_may_be_copies(spark, scratch, monkeypatch):
    frames = type(spark.range(1))
    kept, persist = [], frames.persist

    def noted(frame, *level):
        kept.append(persist(frame, *level))
        return kept[-1]

    counts = []
    write = preprocess_plan.write_clean

    def counted(*args):
        counts.extend(frame.count() for frame in kept)
        write(*args)

    monkeypatch.setattr(frames, "persist", noted)
    monkeypatch.setattr(preprocess_plan, "write_clean", counted)
    result = preprocess_plan.preprocess(spark, _hot_input(spark, copies=100), scratch)
    assert (result.total, result.clean) == (3100, 3000)
    assert 100 <= sum(counts) < 200
