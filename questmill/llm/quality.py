"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between the two classes, and a linear model with hinge loss is fitted
to the resulting vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from questmill.llm.batches import add_arrow_columns, to_list_array
from questmill.llm.hashing import combine_hashes, is_run_start, window_hashes
from questmill.llm.training import (
    collect_examples,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from questmill.llm.words import split_words

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_ENTRIES = 16_000_000

_FEATURE_BITS = 21
_WORD_GRAMS = (1, 2)
_SHAPE_GRAMS = (1, 2, 4, 8)
_CALIBRATION_FOLDS = 3
_TOLERANCE = 0.1


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from byte value to character class.

    Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class. Every
    other byte is its own class.
    """
    classes = np.minimum(np.arange(256, dtype=np.uint64), 128)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    return classes


_CHARACTER_CLASSES = _build_character_classes()


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and SVM weights, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """Return the signed SVM margin for one text. Positive values indicate good quality."""
        return (
            float(_scale_features(self.ratios, features) @ self.weights.take(features))
            + self.bias
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_entries: int = MAX_TRAINING_ENTRIES,
) -> QualityModel:
    """Train a quality model from ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    The training sample is limited to ``max_rows`` whole texts and ``max_entries`` n-grams; see
    ``sample_labelled_documents``. ``cost`` is the SVM penalty C, which trades training errors
    against margin width. Scores are calibrated on cross-validated margins. With no labels, every
    text scores 0.5; with only one class, every text scores the smoothed fraction of good examples.
    """
    sample = sample_labelled_documents(docs, labels, max_rows)
    sample = add_arrow_columns(
        sample, ["text"], lambda: _extract_feature_lists, "features array<int>"
    )
    examples = collect_examples(sample, max_entries)
    rows = [examples.features[start:end] for start, end in pairwise(examples.bounds)]
    signs = 2 * examples.labels - 1
    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _CALIBRATION_FOLDS
    if len(set(signs)) == 2:
        for fold in range(_CALIBRATION_FOLDS):
            train_indices = np.flatnonzero(folds != fold)
            fold_model = _fit_svm(
                [rows[index] for index in train_indices], signs[train_indices], cost
            )
            margins[folds == fold] = [
                fold_model.margin(row) for row in rows[fold::_CALIBRATION_FOLDS]
            ]
    model = _fit_svm(rows, signs, cost)
    return QualityModel(
        model.ratios, model.weights, model.bias, *_fit_platt_scaling(margins, signs > 0)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the whole text is of good quality.

    Null and empty texts have no n-grams, so they are scored on the model's bias alone. A very long
    text is scored whole by one task, which needs about 35 times its size in memory.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def build_scorer() -> Callable:
        local_model = QualityModel(**broadcast_params.value)

        def score_batch(texts: pa.Array) -> tuple[np.ndarray]:
            features, offsets = _extract_features(texts)
            margins = np.array(
                [local_model.margin(row) for row in np.split(features, offsets[1:-1])]
            )
            return (sigmoid(local_model.slope * margins + local_model.intercept),)

        return score_batch

    return add_arrow_columns(docs, ["text"], build_scorer, "score double")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids as one flat array, along with per-text offsets.

    A word's shape encodes the character classes of its first, middle and last bytes, whether it is
    short and whether it repeats the previous word. Shape features generalize to low-quality text
    made of out-of-vocabulary words.
    """
    words = split_words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _FEATURE_BITS, words.counts
    )
    shapes = (~(is_run_start(hashes) | is_run_start(row_keys))).astype(
        np.uint64
    ) << 1 | (lengths < 4)
    for positions in (words.starts, words.starts + lengths // 2, words.ends - 1):
        shapes = shapes << 8 | _CHARACTER_CLASSES.take(words.data.take(positions))
    pair_chunks = []
    for tokens, sizes in (
        (hashes, _WORD_GRAMS),
        (combine_hashes(shapes, 1), _SHAPE_GRAMS),
    ):
        for size in sizes:
            feature_ids = window_hashes(tokens, size) >> (64 - _FEATURE_BITS)
            start_row_keys = row_keys[: len(feature_ids)]
            pair_chunks.append(
                (feature_ids | start_row_keys)[start_row_keys == row_keys[size - 1 :]]
            )
    pairs = np.sort(np.concatenate(pair_chunks))
    pairs = pairs[is_run_start(pairs)].view(np.int64)
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return pairs & ((1 << _FEATURE_BITS) - 1), offsets


def _extract_feature_lists(texts: pa.Array) -> tuple[pa.Array]:
    return (to_list_array(*_extract_features(texts)),)


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scale a text's features by their log-count ratios, normalized so long texts do not dominate."""
    values = ratios.take(features)
    return values / np.sqrt(1 + values @ values)


def _log_count_ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio between the positive and negative classes.

    Smoothing is proportional to class size, so unseen features have a log-count ratio of 0.
    """
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for row, sign in zip(rows, signs):
        counts[int(sign > 0), row] += 1
    class_sizes = np.bincount(signs > 0, minlength=2) + 1
    log_neg, log_pos = np.log1p(
        counts * (class_sizes.mean() / class_sizes).astype(np.float32)[:, None]
    )
    return log_pos - log_neg


def _fit_svm(rows: list[np.ndarray], signs: np.ndarray, cost: float) -> QualityModel:
    """Fit a linear SVM with hinge loss, running dual coordinate descent until convergence.

    Uses shrinking: rows whose dual variable stays at a bound leave the active set and are
    rechecked once the others have converged.
    """
    ratios = _log_count_ratios(rows, signs)
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active = range(len(rows))
    while True:
        max_violation, updated = 0.0, []
        for index in rng.permutation(active).tolist():
            features = rows[index].astype(np.int64)
            sign = int(signs[index])
            values = _scale_features(ratios, features)
            gradient = sign * (float(values @ weights.take(features)) + bias) - 1
            curvature = float(values @ values) + 1
            dual = min(max(duals[index] - gradient / curvature, 0.0), cost)
            if dual != duals[index]:
                step, duals[index] = sign * (dual - duals[index]), dual
                weights[features] += step * values
                bias = bias + step
                max_violation = max(max_violation, abs(gradient))
                updated.append(index)
        if max_violation <= _TOLERANCE and len(active) == len(rows):
            break
        active = updated if max_violation > _TOLERANCE else range(len(rows))
    return QualityModel(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> list[float]:
    """Fit Platt scaling and return the slope and intercept that map margins to log odds."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    return fit_logistic(inputs.dot, inputs.T.dot, targets, np.full(2, 1e-3)).tolist()
