"""Jobs that run each operator on a full table of a corpus directory with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plumeworks.llm.corpus import read_table
from plumeworks.llm.decontamination import flag_contaminated
from plumeworks.llm.embedding_dedup import group_similar_embeddings
from plumeworks.llm.extraction import extract_main_text
from plumeworks.llm.line_dedup import cut_repeated_runs
from plumeworks.llm.minhash import SimilarityConfig, group_near_duplicates
from plumeworks.llm.packing import write_buckets
from plumeworks.llm.quality import QualityModel, fit_quality_model, score_quality
from plumeworks.llm.sharding import write_shards
from plumeworks.llm.tokens import Vocabulary
from plumeworks.llm.warc.pages import archive_pages, restore_pages
from plumeworks.storage.scratch import new_scratch_path

N_SHARDS = 24
MIN_QUALITY = 0.3
# Selects the 20% of documents whose labels are held out for evaluating the classifier.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for sequence packing. The directory defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=2, by_word=True)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(f"NOT ({HELD_OUT})"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shard files and return a manifest with one row per shard slot."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), N_SHARDS).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those in the held-out evaluation set."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and return each document's text with the removed spans."""
    deduplicated = cut_repeated_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_spans")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_words",
        "reparameterised",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into buckets of equal-length sequences and return each one's source chunk."""
    docs = read_table(spark, data_dir, "documents")
    sequences = write_buckets(
        docs, new_scratch_path(spark, "sequences"), load_training_vocabulary()
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return metadata for each payload."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    restored = restore_pages(
        spark,
        archive_dir,
        payload_bytes="bigint(octet_length(payload))",
        payload_digest="sha1(payload)",
    )
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop(
        "text_hash"
    )
