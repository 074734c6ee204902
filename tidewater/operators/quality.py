"""Validation, duplicate detection, clean/quarantine split and quality counters.

Duplicate detection
-------------------
Rows equal on the seven raw fields (NULL equal to NULL, NaN equal to NaN) are
copies; all copies but one are flagged ``duplicate_row``.  The copy kept is the
one with the smallest ``(_source_file, _row_id)``.

Most records arrive once, and their rows need no comparison.  Only the hash of
every record is shuffled and sorted; hashes found twice or more are noted in a
bitmap of fixed size, and rows that it rules out are never shuffled.  The others,
copies and a few single ones, are compared in full.

Whole files may be sent again, so most rows may be copies.  They are shuffled
once, and one window finds the first copy of each record.

One junk record may repeat across a third of the input, so copies of a record
with more than ``MANY_COPIES`` are ranked in two steps.  First they are dealt out
at random into up to ``DEALT_GROUPS`` groups, and each group finds its first copy.
Then the first copies of a record are compared with each other.  Neither step
sees more than a small part of the copies at once, and all is one lazy plan.

``flag_duplicates_by_join`` is another exact method, with no window: a grouped
``min`` for every record, joined back on the unique row identity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import calendar_columns
from tidewater.functions.quality import (
    DEFAULT_RULES,
    DUPLICATE_FLAG,
    QualityRule,
    any_flag,
    hard_rules,
    reason_codes,
    soft_rules,
)
from tidewater.functions.text import signature
from tidewater.schemas import RAW_FIELDS, ROW_ID, SOURCE_FILE

REASON_CODES = "quarantine_reason_codes"
SOFT_ISSUES = "quality_has_soft_issues"
PRIMARY_REASON = "quarantine_reason_primary"


def hard_reason_names(rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> list[str]:
    return [r.name for r in hard_rules(rules)] + [DUPLICATE_FLAG]


# Groups into which the copies of one record are dealt.
DEALT_GROUPS = 10_000
# Copies of a record that one task may hold.
MANY_COPIES = 10_000
# Bits of the bitmap of repeated records, and how many of them stand in one row.
RECORD_SLOTS = 1 << 27
BLOCK_SLOTS = 1 << 14
# Hashes that a task counts at a time before they are shuffled.
COUNTED_AT_ONCE = 1 << 20


def add_up(records: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different hash, in order, with the sum of its counts."""
    order = np.argsort(records)
    records, counts = records[order], counts[order]
    first = np.flatnonzero(np.append(True, records[1:] != records[:-1])[: len(records)])
    return records[first], np.add.reduceat(counts, first) if len(first) else counts


def counted(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and their counts, added up whenever ``at_once`` more have come."""
    held, size = [], 0
    for batch in batches:
        records = batch.column("_record").to_numpy()
        counts = batch.column("_n").to_numpy() if "_n" in batch.schema.names else np.ones(len(records), np.int64)
        held.append((records, counts))
        size += len(records)
        if size >= at_once:
            yield add_up(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield add_up(*map(np.concatenate, zip(*held)))


def count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer rows for records with many copies, before the hashes are shuffled."""
    for records, counts in counted(batches, COUNTED_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(records), pa.array(counts)], ["_record", "_n"])


def slot_of(record: Column) -> tuple[Column, Column]:
    """The block of a record's hash in the bitmap, and its place in there."""
    slot = F.pmod(record, F.lit(RECORD_SLOTS))
    return F.floor(slot / BLOCK_SLOTS).cast("int"), F.pmod(slot, F.lit(BLOCK_SLOTS)).cast("int")


def bits_of(slots: np.ndarray, blocks: np.ndarray) -> pa.ListArray:
    """For each block, its bits as an array of longs; those of ``slots`` are set."""
    words = BLOCK_SLOTS // 64
    bits = np.zeros(len(blocks) * words, np.uint64)
    word = np.searchsorted(blocks, slots // BLOCK_SLOTS) * words + slots % BLOCK_SLOTS // 64
    np.bitwise_or.at(bits, word, np.uint64(1) << (slots % 64).astype(np.uint64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(blocks) + 1, dtype=np.int32) * words), pa.array(bits.view(np.int64)))


def repeated_records(rows: DataFrame, many: int = MANY_COPIES) -> DataFrame:
    """A bitmap of the records that stand in two or more rows, and of those in more than ``many``.

    Each row holds the bits of one block that has any.  A task sorts plain arrays
    of hashes, which take a tenth of the memory of a hash table.  The bitmap does
    not grow with the input.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, counts in counted(batches, np.iinfo(np.int64).max):
            slots = records[counts > 1] % RECORD_SLOTS
            blocks = np.unique(slots // BLOCK_SLOTS)
            columns = [pa.array(blocks.astype(np.int32)), bits_of(slots, blocks)]
            columns.append(bits_of(records[counts > many] % RECORD_SLOTS, blocks))
            yield pa.RecordBatch.from_arrays(columns, ["_block", "_bits", "_many"])

    hashes = rows.select(F.xxhash64(*RAW_FIELDS).alias("_record"))
    dealt = hashes.mapInArrow(count_records, "_record bigint, _n bigint").repartition(slot_of(F.col("_record"))[0])
    return dealt.mapInArrow(find, "_block int, _bits array<bigint>, _many array<bigint>")


def split_by_copies(rows: DataFrame, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows without copies, rows that may have up to ``MANY_COPIES`` copies, and rows that may have more.

    Copies agree in the seven raw fields, and all copies of a record are in the
    same part.  Single rows that share a slot of the bitmap with a repeated
    record are in its part.  ``repeated`` is the bitmap, if it was made before.
    """
    repeated = repeated_records(rows) if repeated is None else repeated
    block, slot = slot_of(F.xxhash64(*RAW_FIELDS))

    def found(bits: str) -> Column:
        word = F.get(F.col(bits), F.floor(F.col("_slot") / 64).cast("int"))
        return F.coalesce(F.getbit(word, F.pmod(F.col("_slot"), F.lit(64)).cast("int")) == 1, F.lit(False))

    placed = rows.withColumns({"_block": block, "_slot": slot})
    # Without records of many copies nothing is broadcast for them, and adaptive execution skips their scan.
    hot = repeated.filter(F.exists("_many", lambda word: word != 0))
    parts = (
        placed.join(F.broadcast(repeated), "_block", "left").filter(~found("_bits")),
        placed.join(F.broadcast(repeated), "_block").filter(found("_bits") & ~found("_many")),
        placed.join(F.broadcast(hot), "_block").filter(found("_many")),
    )
    return tuple(part.select(*rows.columns) for part in parts)


def split_repeated(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose seven raw fields stand in no other row, and the rest."""
    single, few, many = split_by_copies(rows)
    return single, few.union(many)


def kept_copy_ids(raw: DataFrame, *earliest_by: str) -> DataFrame:
    """Per distinct seven-field record, the row identity of the copy to keep.

    Columns in ``earliest_by`` decide before the source file does.
    """
    return raw.groupBy(*RAW_FIELDS).agg(F.min(F.struct(*earliest_by, SOURCE_FILE, ROW_ID)).alias("_kept"))


def mark_kept_copies(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Add ``duplicate_row``: false exactly on the rows whose identity is in ``kept``."""
    ids = kept.select(F.col(f"_kept.{ROW_ID}").alias(ROW_ID), F.lit(True).alias("_kept_copy"))
    return (
        raw.join(ids, on=ROW_ID, how="left")
        .withColumn(DUPLICATE_FLAG, F.col("_kept_copy").isNull())
        .drop("_kept_copy")
    )


def flag_duplicates_by_join(raw: DataFrame) -> DataFrame:
    """``duplicate_row`` via the grouped minimum joined back on the row identity."""
    return mark_kept_copies(raw, kept_copy_ids(raw))


def copy_order() -> list[Column]:
    return [F.col(SOURCE_FILE).asc_nulls_first(), F.col(ROW_ID)]


def flag_few_copies(raw: DataFrame) -> DataFrame:
    """``duplicate_row`` with one shuffle; one task sees all copies of a record."""
    return raw.withColumn(DUPLICATE_FLAG, F.row_number().over(Window.partitionBy(*RAW_FIELDS).orderBy(*copy_order())) > 1)


def flag_duplicates(raw: DataFrame, groups: int = DEALT_GROUPS) -> DataFrame:
    """Add ``duplicate_row``: true on every copy of a record but one, however many there are."""
    dealt = raw.withColumn("_group", F.pmod(F.xxhash64(ROW_ID), F.lit(groups)))
    within = Window.partitionBy(*RAW_FIELDS, "_group").orderBy(*copy_order())
    found = dealt.withColumn("_first", F.row_number().over(within) == 1)
    # First copies meet in the group without a number; the others stay where they were.
    found = found.withColumn("_group", F.when(~F.col("_first"), F.col("_group")))
    return found.withColumn(DUPLICATE_FLAG, ~F.col("_first") | (F.row_number().over(within) > 1)).drop("_group", "_first")


def compare_copies(raw: DataFrame, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The parts of ``split_by_copies`` with ``duplicate_row``; rows of the first need no comparison."""
    single, few, many = split_by_copies(raw, repeated)
    return single.withColumn(DUPLICATE_FLAG, F.lit(False)), flag_few_copies(few), flag_duplicates(many)


def apply_rules(
    flagged: DataFrame,
    rules: tuple[QualityRule, ...] = DEFAULT_RULES,
    keep_row_id: bool = False,
) -> DataFrame:
    """Add one flag per rule, the reason codes and the soft-issue flag.

    ``flagged`` already carries ``duplicate_row``.
    """
    annotated = flagged.withColumns({r.name: r.flag() for r in rules}).withColumns(
        {
            REASON_CODES: reason_codes(hard_reason_names(rules)),
            SOFT_ISSUES: any_flag([r.name for r in soft_rules(rules)]),
        }
    )
    columns = [*RAW_FIELDS, SOURCE_FILE, DUPLICATE_FLAG, *[r.name for r in rules], REASON_CODES, SOFT_ISSUES]
    if keep_row_id:
        columns.append(ROW_ID)
    return annotated.select(*columns)


def annotate_quality(
    raw: DataFrame,
    rules: tuple[QualityRule, ...] = DEFAULT_RULES,
    keep_row_id: bool = False,
) -> DataFrame:
    """Flag every row with each rule, duplicates, reason codes and soft issues.

    Output: the seven raw fields unchanged, ``_source_file``, ``duplicate_row``,
    one never-NULL flag per rule, ``quarantine_reason_codes`` (failed hard rules
    in rule order, duplicate last) and ``quality_has_soft_issues``.
    """
    single, few, many = compare_copies(raw)
    return apply_rules(single.union(few).union(many), rules, keep_row_id)


def hard_failure(rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> Column:
    return any_flag(hard_reason_names(rules))


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_columns("timestamp"))


def clean_split(annotated: DataFrame, rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rows with no hard failure; soft-invalid values nulled, flags kept, calendar added."""
    repairs = {r.repairs: F.when(~F.col(r.name), F.col(r.repairs)) for r in soft_rules(rules) if r.repairs}
    clean = annotated.filter(~hard_failure(rules)).withColumns(repairs)
    return with_calendar(clean)


def quarantine_split(annotated: DataFrame, rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rows failing a hard rule, values as read, with calendar and primary reason."""
    quarantine = with_calendar(annotated.filter(hard_failure(rules)))
    return quarantine.withColumn(PRIMARY_REASON, F.try_element_at(F.col(REASON_CODES), F.lit(1)))


def summary_counter_names(rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> list[str]:
    soft = [r.name for r in soft_rules(rules)]
    return ["total_records", "clean_records", "quarantine_records"] + [
        f"{name}_records" for name in soft + [r.name for r in hard_rules(rules)]
    ] + ["duplicate_records"]


def quality_counters(rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> list[Column]:
    """Aggregates of the quality report: totals, then one count per flag."""
    hard = hard_failure(rules)
    flags = [r.name for r in soft_rules(rules)] + [r.name for r in hard_rules(rules)] + [DUPLICATE_FLAG]
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~hard).alias("clean_records"),
        F.count_if(hard).alias("quarantine_records"),
    ] + [F.count_if(F.col(name)).alias(out) for name, out in zip(flags, summary_counter_names(rules)[3:])]


def quality_summary(annotated: DataFrame, rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row of counters over all annotated rows (0, never NULL, when empty).

    Flag counters include quarantined rows, so a soft counter also counts rows
    that went to quarantine.
    """
    return annotated.agg(*quality_counters(rules))


def reason_counts(summary: DataFrame, rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Quarantined rows per reason; a row counts once for each reason it lists.

    Every row that fails a hard rule is quarantined, so the counters of
    ``quality_summary`` hold these numbers already.
    """
    reasons = hard_reason_names(rules)
    counters = summary_counter_names(rules)[-len(reasons) :]
    pairs = [F.struct(F.lit(r).alias("reason"), F.col(c).alias("records")) for r, c in zip(reasons, counters)]
    counts = summary.select(F.inline(F.array(*pairs)))
    return counts.filter("records > 0").orderBy(F.desc("records"), F.asc("reason"))


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Each distinct seven-field record held by two or more rows, with its copies."""
    return (
        raw.groupBy(*RAW_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def with_copy_count(raw: DataFrame) -> DataFrame:
    """Add ``copies``: how many rows hold exactly this row's seven raw fields.

    Only records that may have copies are shuffled, once.  Copies of a record
    that has very many are counted before that, and adaptive execution splits
    their join.
    """
    single, few, many = split_by_copies(raw)
    copies = F.count(F.lit(1))
    counts = many.groupBy(*[F.col(c).alias(f"_of_{c}") for c in RAW_FIELDS]).agg(copies.alias("copies"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in RAW_FIELDS]
    counted = many.join(counts, same).drop(*[f"_of_{c}" for c in RAW_FIELDS])
    windowed = few.withColumn("copies", copies.over(Window.partitionBy(*RAW_FIELDS)))
    return single.withColumn("copies", F.lit(1).cast("bigint")).union(windowed).union(counted)


def quality_by_source_file(annotated: DataFrame, rules: tuple[QualityRule, ...] = DEFAULT_RULES) -> DataFrame:
    """The quality counters per source file, to find files that need attention."""
    return annotated.groupBy(SOURCE_FILE).agg(*quality_counters(rules))


def record_signatures(raw: DataFrame) -> DataFrame:
    """The raw fields, source file and SHA-256 content signature of each row."""
    return raw.select(*RAW_FIELDS, SOURCE_FILE, signature(RAW_FIELDS).alias("signature"))
