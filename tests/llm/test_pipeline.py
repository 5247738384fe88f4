"""End-to-end tests of the five pipeline stages on a synthetic corpus with one case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plumeworks.llm.corpus import read_table
from plumeworks.llm.jobs import load_training_vocabulary
from plumeworks.storage.scratch import materialize_parquet
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import table, collect_sorted_rows

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 25)
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(60)} | {
    60: f"{PASSAGE}\n{generate_text(60, 30)}"
}
LOW_QUALITY_TEXTS = {
    n: generate_text(n, 60).upper().replace(" ", "!! ") for n in range(100, 130)
}
EXACT_COPY = 200
BORROWER = 201
NEAR_COPY = 202
LEAK = 203
TEXTS = {
    **CLEAN_TEXTS,
    **LOW_QUALITY_TEXTS,
    EXACT_COPY: CLEAN_TEXTS[1],
    BORROWER: f"{generate_text('own', 40)}\n{PASSAGE}",
    NEAR_COPY: f"{CLEAN_TEXTS[2]} {generate_text('more', 3)}",
    LEAK: f"{generate_text('before', 50)} {ITEM} {generate_text('after', 50)}",
    None: generate_text("no id", 80),
}


def write_corpus(spark, output_dir, texts):
    rows = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in (*CLEAN_TEXTS, *LOW_QUALITY_TEXTS)
    ]
    tables = {
        "documents": with_conflicting_columns(table(spark, schema, rows)),
        "labels": table(spark, "doc_id long, quality int", labels),
        "benchmark": table(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, [*TEXTS.items(), (5, CLEAN_TEXTS[5])])
    docs_df, remaining_ids = read_table(spark, input_dir, "documents"), set(TEXTS)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [LOW_QUALITY_TEXTS, [EXACT_COPY], [NEAR_COPY], [LEAK]], strict=True
    ):
        filtered_df = materialize_parquet(stage(spark, docs_df, input_dir))
        remaining_ids -= set(dropped_ids)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
        } == remaining_ids
        docs_df = filtered_df

    tokenizer = Tokenizer.from_file(load_training_vocabulary().path)
    expected_texts = TEXTS | {BORROWER: generate_text("own", 40)}
    packed = {doc_id: [] for doc_id in remaining_ids}
    for doc_id, _, ids in collect_sorted_rows(
        pack(spark, docs_df, input_dir), "doc_id", "start", "ids"
    ):
        packed[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert packed == {
        doc_id: [*tokenizer.encode(expected_texts[doc_id]).ids, 2]
        for doc_id in remaining_ids
    }


@pytest.mark.parametrize(
    "texts", [[], [(1, None), (2, ""), (None, None)]], ids=["empty", "blank"]
)
def test_pipeline_handles_empty_or_blank_corpus(spark, tmp_path, texts):
    sequences_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert set(collect_sorted_rows(sequences_df, "doc_id", "length")) == {
        (doc_id, 1) for doc_id, _ in texts
    }
