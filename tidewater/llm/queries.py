"""The text operators applied to a folder of Parquet tables.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import round_trip, vocabulary_path
from tidewater.llm.exact_dedup import exact_duplicates
from tidewater.llm.license_scan import scan_licenses
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.quality_rules import quality_rules
from tidewater.llm.suffix_dedup import remove_repeated_strings
from tidewater.llm.token_alignment import link_scores, token_groups
from tidewater.llm.toxicity import fit_toxicity, toxicity_score
from tidewater.llm.warc import field, read_captures, write_captures
from tidewater.llm.window_dedup import remove_repeated_windows
from tidewater.session import new_scratch_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mix_sources(table(spark, tables_dir, "documents"), temperature=0.5, seed=1)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    path = vocabulary_path("word_bpe_49k.json")
    docs = table(spark, tables_dir, "documents").select("doc_id", round_trip(F.col("text"), path).alias("trip"))
    return docs.select(
        "doc_id",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("trip.decoded_text", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates over 4-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), words_each=4, percent=80)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, table(spark, tables_dir, "labels").filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with a digest of its text without boilerplate lines."""
    found = quality_rules(table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that start more than once in the corpus."""
    found = remove_repeated_strings(table(spark, tables_dir, "documents"), width=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 20-word windows that stand earlier in the corpus."""
    found = remove_repeated_windows(table(spark, tables_dir, "documents"), width=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its capture stands in a web archive written from the table ``pages``."""
    folder = new_scratch_folder(spark, "warc")
    write_captures(table(spark, tables_dir, "pages"), folder)
    return read_captures(spark, folder).select(
        field("metadata", "key").cast("long").alias("page_id"),
        "payload_bytes",
        F.coalesce("payload_sha1", F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        field("metadata", "original-key").cast("long").alias("refers_to"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the aligned tokens of two tokenizers, counted and digested."""
    paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    groups = token_groups(table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return link_scores(groups.withColumn("groups_sha256", digest).drop("groups"))
