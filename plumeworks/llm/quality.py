"""Document quality scoring with a naive Bayes SVM, or NBSVM (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Word shapes let the model
recognise tables, all-caps text and repetition even in unseen words. Each binary feature is scaled
by the n-gram's log-count ratio between the classes. A linear model is trained on these vectors with
hinge loss using dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts its
margins to probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named
from plumeworks.llm.batches import use_small_batches
from plumeworks.llm.words import (
    GOLDEN_GAMMA,
    Bags,
    Words,
    mix_hash64,
    iter_text_batches,
)
from plumeworks.storage.workspace import open_workspace

_FEATURE_BITS = 20
_N_FEATURES = 2**_FEATURE_BITS
_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 4)
# Minimum document frequency. Rarer n-grams overfit to individual training texts.
_MIN_TEXTS = 5
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.1

# Word-shape lookup table: punctuation maps to itself, other bytes to their character class.
_BYTE_KINDS = np.arange(256, dtype=np.uint64)
_BYTE_KINDS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is 8 MB regardless of the corpus."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: Bags) -> np.ndarray:
        """Return the decision value for each text's scaled, L2-normalised feature vector."""
        text_indices = features.owners()
        n_texts = len(features.sizes)
        scaled = self.ratios[features.values]
        dot_products = np.bincount(
            text_indices, scaled * self.weights[features.values], n_texts
        )
        norms = np.sqrt(np.bincount(text_indices, scaled * scaled, n_texts))
        return dot_products / np.maximum(norms, 1e-12) + self.bias

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return _sigmoid(
            self.slope * self.margins(extract_ngram_features(texts)) + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from the full `text`, joined on `doc_id`.

    The training set is sampled by id hash and capped at `max_examples` documents and `max_features`
    n-grams in total. Sampling shuffles only ids, and only the sample's n-grams are collected to the
    driver. `cost` is the SVM's C parameter, which weights hinge loss against L2 regularisation.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored. Duplicate ids
    count once. If either class has no examples, every text scores the smoothed positive rate.
    """

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = [
            indices
            for batch in iter_text_batches(texts)
            for indices in extract_ngram_features(batch).each()
        ]
        return pa.array(features, pa.list_(pa.int32()))

    use_small_batches(docs.sparkSession)
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(good="avg(quality)"))
    )
    valid_labels = mean_labels.filter("good IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = (
        with_columns(valid_labels, lot="xxhash64(doc_id)")
        .orderBy("lot", "doc_id")
        .limit(max_examples)
    )
    with open_workspace(docs.sparkSession) as workspace:
        texts = docs.select("doc_id", "text").join(
            F.broadcast(workspace.store(sample)), "doc_id"
        )
        deduped = texts.groupBy("lot").agg(
            *named(good="max(good) = 1", text="max(text)")
        )
        examples = workspace.store(
            with_columns(deduped, features=featurize("text")).drop("text")
        )
        sizes = (
            examples.selectExpr("lot", "size(features) AS n").toArrow().sort_by("lot")
        )
        cutoff = np.searchsorted(
            np.cumsum(sizes["n"].to_numpy()), max_features, side="right"
        )
        if cutoff < len(sizes):
            examples = examples.filter(F.col("lot") < sizes["lot"][cutoff].as_py())
        model = _fit_sample(examples.toArrow(), cost)
    pa.default_memory_pool().release_unused()
    return model


def _fit_sample(sample: pa.Table, cost: float) -> QualityModel:
    order = np.argsort(sample["lot"].to_numpy())
    features = [sample["features"][row].values.to_numpy() for row in order]
    return fit_examples(features, sample["good"].to_numpy().astype(bool)[order], cost)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column from 0 to 1, computed from the full `text` alone, without a shuffle.

    Null, empty and blank texts have no n-grams and all get the same score. Duplicate rows are each
    scored, and empty input gives empty output. An existing `score` column is overwritten; other
    columns pass through.
    """
    return docs.withColumn("score", _build_score_column(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with all their columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) >= min_score)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    use_small_batches(spark)
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = map(
            QualityModel(**broadcast_params.value).scores, iter_text_batches(texts)
        )
        return pa.array(np.concatenate([np.empty(0), *scores]))

    # Mark the UDF as nondeterministic so that filtering on the score does not evaluate it twice.
    return score_texts.asNondeterministic()("text")


def extract_ngram_features(texts: Sequence[bytes]) -> Bags:
    """Return the distinct hashed n-gram feature indices of each text."""
    words = Words.of(texts)
    hashes = words.hashes()
    keys = []
    for codes, orders in (
        (hashes, _WORD_ORDERS),
        (_encode_word_shapes(words, hashes), _SHAPE_ORDERS),
    ):
        for n in orders:
            ngrams = words.ngrams(codes, n)
            indices = (ngrams.values >> (64 - _FEATURE_BITS)).view(np.int64)
            keys.append(ngrams.owners() << _FEATURE_BITS | indices)
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    sizes = np.bincount(keys >> _FEATURE_BITS, minlength=len(texts))
    return Bags((keys & (_N_FEATURES - 1)).astype(np.int32), sizes)


def _encode_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape.

    The shape consists of the character classes of the first and last bytes, whether the word is
    long, and whether it repeats the previous word.
    """
    data = np.frombuffer(words.joined, np.uint8)
    first = _BYTE_KINDS[data[words.starts]]
    last = _BYTE_KINDS[data[words.starts + words.lengths - 1]]
    repeats = np.zeros(len(hashes) + 1, np.uint64)
    repeats[1:-1] = hashes[1:] == hashes[:-1]
    repeats[words.bounds] = 0
    return mix_hash64(
        (first << 10 | last << 2 | repeats[:-1] << 1 | (words.lengths > 4))
        + GOLDEN_GAMMA
    )


def fit_examples(
    features: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit the model on all examples and calibrate it on out-of-fold margins."""
    if min(labels.sum(), (~labels).sum()) == 0:
        zeros = np.zeros(_N_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        )
    model = _fit_linear_svm(features, labels, cost)
    if min(labels.sum(), (~labels).sum()) < _CALIBRATION_FOLDS:
        return model
    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _CALIBRATION_FOLDS
    margins = np.empty(len(labels))
    for fold in range(_CALIBRATION_FOLDS):
        train_rows = np.flatnonzero(folds != fold)
        fold_model = _fit_linear_svm(
            [features[row] for row in train_rows], labels[train_rows], cost
        )
        for row in np.flatnonzero(folds == fold):
            [margins[row]] = fold_model.margins(
                Bags(features[row], np.array([len(features[row])]))
            )
    slope, intercept = _fit_platt_scaling(margins, labels)
    return replace(model, slope=slope, intercept=intercept)


def _fit_linear_svm(
    features: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(features, labels)
    scaled = (ratios[indices] for indices in features)
    vectors = [values / max(np.linalg.norm(values), 1e-12) for values in scaled]
    signs = np.where(labels, 1.0, -1.0)
    return QualityModel(
        ratios, *dual_coordinate_descent(features, vectors, signs, cost)
    )


def log_count_ratios(features: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive versus negative examples.

    Smoothing is proportional to class size, so a feature that is absent from the minority class
    only for lack of data does not count as evidence for that class.
    """
    counts = np.zeros((2, _N_FEATURES), np.float32)
    for indices, label in zip(features, labels, strict=True):
        counts[int(label), indices] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    rates = counts / totals + 2 / totals.sum()
    is_frequent = counts.sum(axis=0) >= min(_MIN_TEXTS, labels.sum(), (~labels).sum())
    return np.log(rates[1] / rates[0]) * is_frequent


def dual_coordinate_descent(
    features: Sequence[np.ndarray],
    vectors: Sequence[np.ndarray],
    signs: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimise half their squared norm plus `cost` times hinge loss.

    Each step solves the dual problem exactly for one example's multiplier. Stops early once the
    largest projected gradient falls below the tolerance.
    """
    weights = np.zeros(_N_FEATURES, np.float32)
    bias = 0.0
    multipliers = [0.0] * len(signs)
    hessian_diag = [float(values @ values) + 1 for values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(signs)).tolist():
            indices, values, sign = features[row], vectors[row], float(signs[row])
            gradient = sign * (float(weights.take(indices) @ values) + bias) - 1
            new_multiplier = min(
                max(multipliers[row] - gradient / hessian_diag[row], 0.0), cost
            )
            if step := sign * (new_multiplier - multipliers[row]):
                max_gradient = max(max_gradient, abs(gradient))
                multipliers[row] = new_multiplier
                weights[indices] += step * values
                bias += step
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve's slope and intercept to smoothed labels using Newton's method."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
