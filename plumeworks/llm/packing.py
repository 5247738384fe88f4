"""Pack documents into training sequences of power-of-two lengths (Pouransari et al., 2024).

Each document is split according to the binary decomposition of its length, and the chunks are
bucketed by length. Every chunk is a complete sequence, so none crosses a document boundary or needs
padding. A trainer samples each batch from a single bucket.
"""

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumeworks.llm.batches import use_small_batches
from plumeworks.llm.numbering import number_stored_rows
from plumeworks.llm.tokens import TOKEN_ID, Encoder, Vocabulary
from plumeworks.storage.parquet import write_parquet

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_DOCUMENTS_PER_BATCH = 256


def split_into_powers_of_two(n_tokens: int, max_length: int) -> list[int]:
    """Return powers of two up to `max_length`, in descending order, that sum to `n_tokens`."""
    n_full, remainder = divmod(n_tokens, max_length)
    powers = (1 << bit for bit in reversed(range(remainder.bit_length())))
    return [max_length] * n_full + [power for power in powers if remainder & power]


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 4096
) -> DataFrame:
    """Tokenize and split documents, returning one row per chunk.

    The columns are `doc_id`, `start`, `length`, `doc_tokens` (the document's token count) and `ids`
    (little-endian unsigned 32-bit integers). A null or empty text yields one chunk containing the
    end-of-document token. Rows with a null or duplicate id are packed like any other. Empty input
    gives empty output, and other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            encoded = encoder.documents(batch["text"])
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                doc_ids = batch["doc_id"].slice(offset, _DOCUMENTS_PER_BATCH)
                yield _pieces(doc_ids, list(islice(encoded, len(doc_ids))), max_length)

    use_small_batches(docs.sparkSession)
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def write_buckets(
    docs: DataFrame, output_dir: str, vocabulary: Vocabulary, max_length: int = 4096
) -> DataFrame:
    """Write the chunks to a new directory, partitioned as `length=N/part-*`, and read them back.

    Each task writes one file per bucket, so no tokens are shuffled and the largest bucket keeps the
    input's parallelism. Adds a contiguous, zero-based `sequence_id`, assigned bucket by bucket.
    """
    chunks = chunk_documents(docs, vocabulary, max_length)
    write_parquet(chunks, output_dir, partition_by="length", short_lived=True)
    stored_chunks = docs.sparkSession.read.schema(chunks.schema).parquet(output_dir)
    return number_stored_rows(stored_chunks, "sequence_id")[0]


def _pieces(
    doc_ids: pa.Array, documents: list[np.ndarray], max_length: int
) -> pa.RecordBatch:
    splits = [split_into_powers_of_two(len(ids), max_length) for ids in documents]
    doc_indices = np.repeat(
        np.arange(len(splits)), [len(lengths) for lengths in splits]
    )
    lengths = np.concatenate(splits)
    offsets = (np.cumsum([0, *lengths]) * TOKEN_ID.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(documents))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": [
                start for split in splits for start in accumulate(split[:-1], initial=0)
            ],
            "length": lengths,
            "doc_tokens": np.array([len(ids) for ids in documents])[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
