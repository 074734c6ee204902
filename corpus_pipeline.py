"""Corpus preparation: from raw documents to token-checked training text.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  Between
stages the result is written as Parquet and read again, so a lost executor or
a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import round_trip, vocabulary_path
from tidewater.llm.exact_dedup import drop_exact_duplicates
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_dedup import drop_near_duplicates
from tidewater.llm.queries import table
from tidewater.llm.toxicity import fit_toxicity, toxicity_score
from tidewater.session import new_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(F.col("text"), model) < 0.5)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mix_sources(docs, temperature=0.5, seed=1, copy_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    path = vocabulary_path("word_bpe_49k.json")
    return docs.withColumn("_trip", round_trip(F.col("text"), path)).select("*", "_trip.*").drop("_trip")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the last result is read from its written files."""
    folder = new_scratch_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
