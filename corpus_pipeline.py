"""The training corpus from raw documents: filter, deduplicate, pack.

Each stage takes the documents its predecessor kept.  Stages write Parquet to
the shared work folder, so a failed run can be taken up at the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import exact_dedup, language, near_dedup, packing
from plantflow.llm.membership import AT, located, passing_tables, stored, unlocated, without_rows
from plantflow.sources.sinks import fresh_location

#: A language stands out if it scores this many times as much as the others on average.
LEAD = 1.25


def least_score(languages: int) -> float:
    """The score from which the best of so many languages stands out; all scores add up to 1."""
    return LEAD / (LEAD + languages - 1)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts that no language fits.

    Without any labelled text there is nothing to judge by, and all stay.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs
    rows = located(docs)
    found = language.identify(rows.select(*AT, "text"), model)
    gone = stored(found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < least_score(len(model.languages))))
                  .select(*AT), "rejected_languages")
    return unlocated(without_rows(rows, gone, AT), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of all documents with equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by similar five-word shingles."""
    location = fresh_location(spark, "near_copies")
    with passing_tables(spark):
        groups = near_dedup.similar_groups(docs, size=5, percent=80)
        groups.where("doc_id <> component_id").select("doc_id").write.parquet(location)
    gone = spark.read.schema("doc_id long").parquet(location)
    return without_rows(docs, gone, ["doc_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
