"""Preparing a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
documents table, and returns the documents to go on with; the last returns packed
training sequences. ``run`` writes each result as Parquet before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm.decontamination import with_benchmark_items
from presspanel.llm.language import learn_languages, with_language
from presspanel.llm.packing import pack_documents
from presspanel.llm.quality import with_verdict
from presspanel.llm.simhash import without_near_duplicates
from presspanel.session import job_dir
from presspanel.sources.tables import read_table

#: A document whose words fit all languages about equally well has a lower score than this.
#: With many languages the limit is TIMES_CHANCE times the score of a text that fits all equally.
LEAST_LANGUAGE_SCORE, TIMES_CHANCE = 0.35, 1.4
#: The score counts only where the model knows at least this share of the words.
LEAST_KNOWN_WORDS = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return with_verdict(docs, "__quality").where("__quality.kept").select(docs.columns)


def language_identification(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words fit no language better than the others.

    Documents in a language that no label names stay, and so do all with letters
    if there are no labels to learn from.
    """
    model, language = learn_languages(docs), F.col("__language")
    found = with_language(docs, model, "__language")
    least = min(LEAST_LANGUAGE_SCORE, TIMES_CHANCE / max(1, len(model.languages)))
    fits = (language.known < LEAST_KNOWN_WORDS) | (language.score >= least)
    return found.where(language.known.isNotNull() & fits).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = with_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"), name="__leaks")
    return found.where(F.size("__leaks") == 0).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences as read back."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
