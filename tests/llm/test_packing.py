import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeworks.llm import tokens
from plumeworks.llm.corpus import read_table
from plumeworks.llm.jobs import packed_sequences, load_training_vocabulary
from plumeworks.llm.packing import (
    split_into_powers_of_two,
    chunk_documents,
    write_buckets,
)
from plumeworks.llm.tokens import Encoder, Vocabulary
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import data_dir, get_physical_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 \0~'.é́Σİ中😀7",
    "'s",
    "<|endoftext|>",
    "Word",
    "!,",
    "\u0338=",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(load_training_vocabulary().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_training_vocabulary())


def test_splits_length_into_powers_of_two():
    assert split_into_powers_of_two(1, 8) == [1]
    assert split_into_powers_of_two(8, 8) == [8]
    assert split_into_powers_of_two(29, 8) == [8, 8, 8, 4, 1]


@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.documents(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == [plain_ids(text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 50)
    small_cache_encoder = Encoder(load_training_vocabulary())
    for seed in (1, 2, 1, 3, 2):
        [ids] = small_cache_encoder.documents(pa.array([generate_text(seed, 400)]))
        assert ids.tolist() == plain_ids(generate_text(seed, 400))


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  words\n"
    [ids] = Encoder(Vocabulary(path, end_id=50256)).documents(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50256]


def test_buckets_round_trip_all_token_ids(spark, plain_ids, tmp_path):
    texts = {None: "no id", 1: None, 2: "", 3: generate_text(3, 30_000)}
    texts |= {n: generate_text(n, n % 50) for n in range(4, 900)}
    docs_df = with_conflicting_columns(documents(spark, texts.items()))
    packed = write_buckets(
        docs_df, str(tmp_path / "out"), load_training_vocabulary(), 64
    ).toArrow()
    restored = defaultdict(list)
    for doc_id, start, length, doc_tokens, ids in collect_sorted_rows(
        packed, "doc_id", "start", "length", "doc_tokens", "ids"
    ):
        assert (start, 4 * length) == (len(restored[doc_id]), len(ids))
        assert start + length <= doc_tokens
        restored[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert restored == {doc_id: plain_ids(text) for doc_id, text in texts.items()}
    assert sorted(packed["sequence_id"].to_pylist()) == list(range(len(packed)))
    buckets = {
        partition_dir.name for partition_dir in (tmp_path / "out").glob("length=*")
    }
    assert buckets == {f"length={2**power}" for power in range(7)}


def test_handles_duplicate_rows_empty_input_and_invalid_max_length(spark, tmp_path):
    assert (
        chunk_documents(
            documents(spark, [(1, "")] * 2), load_training_vocabulary()
        ).count()
        == 2
    )
    empty_df = write_buckets(
        documents(spark, []), str(tmp_path / "out"), load_training_vocabulary()
    )
    assert collect_sorted_rows(empty_df) == []
    with pytest.raises(ValueError, match="power of two"):
        chunk_documents(
            documents(spark, []), load_training_vocabulary(), max_length=100
        )


def test_job_returns_chunk_metadata_without_shuffling_tokens(spark, plain_ids):
    input_dir = data_dir("sf0.001")
    docs_df = read_table(spark, input_dir, "documents")
    expected = []
    for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text"):
        ids, start = np.array(plain_ids(text), "<u4"), 0
        while start < len(ids):
            length = min(4096, 2 ** int(np.log2(len(ids) - start)))
            checksum = zlib.crc32(ids[start : start + length])
            expected.append((doc_id, start, length, checksum, len(ids), 0))
            start += length
    assert (
        collect_sorted_rows(packed_sequences(spark, input_dir).drop("sequence_id"))
        == expected
    )
    assert "Exchange" not in get_physical_plan(
        chunk_documents(docs_df, load_training_vocabulary())
    )
