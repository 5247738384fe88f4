"""Tests for the quality classifier. Low-quality samples are deliberately corrupted."""

import numpy as np
import pytest

from plumeworks.llm.corpus import read_table
from plumeworks.llm.jobs import HELD_OUT, document_quality_scores, train_quality_model
from plumeworks.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan, table, collect_sorted_rows


def make_low_quality_text(seed, n_words):
    return generate_text(seed, n_words).upper().replace(" ", "!! ")


TEXTS = [
    (n, make_low_quality_text(n, 40) if n % 4 == 0 else generate_text(n, 40))
    for n in range(120)
]
LABELS = [(n, int(n % 4 != 0)) for n in range(120)]


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(documents(spark, TEXTS), labels(spark, LABELS))


def test_log_count_ratios_favor_class_containing_feature():
    features = [np.array([0, 2]), np.array([1, 2])] * 5
    ratios = log_count_ratios(features, np.array([True, False] * 5))
    assert ratios[:4] == pytest.approx([np.log(6), -np.log(6), 0, 0])


def test_coordinate_descent_matches_grid_search_hinge_loss():
    rng = np.random.default_rng(1)
    signs = np.repeat([1.0, -1.0], 30)
    points = (0.6 * signs + rng.normal(0.3, 0.6, 60)).astype(np.float32)

    def objective(weight, bias):
        return (weight**2 + bias**2) / 2 + np.maximum(
            0, 1 - signs * (weight * points + bias)
        ).sum()

    weights, bias = dual_coordinate_descent(
        [np.array([0])] * 60, points[:, None], signs, cost=1
    )
    grid = np.linspace(-3, 3, 151)
    assert objective(weights[0], bias) < 1.02 * min(
        objective(w, b) for w in grid for b in grid
    )


def test_classifies_unseen_texts_without_truncation(model):
    clean_text = generate_text("new", 20_000)
    texts = [
        generate_text("a", 40),
        make_low_quality_text("b", 40),
        clean_text,
        f"{clean_text} {make_low_quality_text('c', 20_000)}",
    ]
    good_score, bad_score, clean_score, corrupted_score = model.scores(
        [text.encode() for text in texts]
    )
    assert good_score > 0.9 > 0.1 > bad_score
    assert corrupted_score < clean_score


def test_scores_edge_case_rows_in_single_pass(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, generate_text(3, 40)),
        (3, generate_text(3, 40)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, make_low_quality_text(4, 40))])
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(docs_df, model), "doc_id", "score"
        )
    ]
    assert 0 <= scores[0] == scores[1] == scores[2] <= 1
    assert scores[3] == scores[4] > 0.9
    filtered_df = drop_low_quality(docs_df.filter("doc_id > 2"), model, 0.3)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert (filtered_df.columns, collect_sorted_rows(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(3,), (3,)],
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_training_ignores_invalid_and_duplicate_labels_and_rows(spark, model):
    extra_texts = [*TEXTS[:9], (None, "x"), (200, "x"), (201, "x"), (202, "x")]
    extra_labels = [
        *LABELS[:5],
        (None, 0),
        (200, None),
        (201, 0),
        (201, 1),
        (202, 7),
        (999, 1),
    ]
    retrained_model = fit_quality_model(
        with_conflicting_columns(documents(spark, TEXTS[::-1] + extra_texts)),
        with_conflicting_columns(labels(spark, LABELS + extra_labels)),
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize(
    ("rows", "bounds", "score"),
    [
        ([], {}, 1 / 2),
        ([(n, 1) for n in range(8)], {}, 9 / 10),
        ([(n, 0) for n in range(8)], {"max_examples": 2}, 1 / 4),
        (LABELS, {"max_features": 1}, 1 / 2),
    ],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, bounds, score
):
    fitted_model = fit_quality_model(
        documents(spark, TEXTS), labels(spark, rows), **bounds
    )
    assert fitted_model.scores([b"", b"any text"]) == pytest.approx([score, score])


def test_job_is_accurate_on_held_out_documents(spark):
    input_dir = data_dir("sf0.1")
    scored_df = document_quality_scores(spark, input_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, input_dir, "labels"), "doc_id")
    predictions = collect_sorted_rows(labelled_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in predictions
                    if actual == label
                ]
            )
            > 0.97
        )


def test_training_excludes_held_out_labels(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    flip_expr = f"if({HELD_OUT}, 1 - quality, quality) AS quality"
    flipped_df = read_table(spark, input_dir, "labels").selectExpr("doc_id", flip_expr)
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, input_dir, "documents")
    baseline_model, flipped_model = (
        train_quality_model(docs_df, path) for path in (input_dir, str(tmp_path))
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)
