"""Pipeline that filters, deduplicates, decontaminates and packs documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns. See
the underlying operators for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.llm.corpus import read_table
from plumeworks.llm.decontamination import drop_contaminated
from plumeworks.llm.jobs import (
    MIN_QUALITY,
    train_quality_model,
    load_training_vocabulary,
)
from plumeworks.llm.line_dedup import drop_repeated_runs
from plumeworks.llm.minhash import drop_near_duplicates
from plumeworks.llm.packing import write_buckets
from plumeworks.llm.quality import drop_low_quality
from plumeworks.storage.scratch import new_scratch_path
from plumeworks.storage.workspace import open_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_runs(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4096 token ids, in Parquet buckets by length."""
    return write_buckets(
        docs, new_scratch_path(spark, "sequences"), load_training_vocabulary()
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the `documents` table in `sf_dir`.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor never
    recomputes an earlier stage. Only the final bucketed output is retained.
    """
    *filter_stages, (_, pack_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with open_workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return pack_stage(spark, docs, sf_dir)
