"""Bounded sampling of labelled documents and logistic regression for training the classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import lengths_to_offsets
from questmill.llm.steps import store, workspace


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``text``, ``label`` and the hash ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and 1 takes
    precedence if a document has both. Texts are deduplicated per label. The sample depends only
    on the ids, not on how the rows are partitioned.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    # Prefilter to twice the expected fraction, keeping the lowest keys, so the limit sees fewer rows.
    candidates = valid_labels.filter(
        sample_key <= 2.0**63 * (2 * max_rows + 100) / max(valid_labels.count(), 1)
    )
    deduped_labels = candidates.groupBy("doc_id").agg(
        F.max("label").alias("label"), sample_key.alias("draw")
    )
    sampled_labels = F.broadcast(deduped_labels.orderBy("draw").limit(max_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )


@dataclass(frozen=True)
class SparseExamples:
    """Examples in CSR layout: row i has the features ``features[bounds[i]:bounds[i + 1]]``."""

    labels: np.ndarray
    features: np.ndarray
    bounds: np.ndarray
    extras: pa.Table


def collect_examples(sample: DataFrame, max_entries: int) -> SparseExamples:
    """Collect rows in ``draw`` order, up to a total of ``max_entries`` ``features`` entries."""
    with workspace(sample.sparkSession) as scratch_dir:
        sample = store(sample.drop("text"), scratch_dir)
        sizes = (
            sample.select("draw", F.size("features").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        keys_over_limit = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_entries
        ]
        if len(keys_over_limit):
            sample = sample.filter(F.col("draw") < int(keys_over_limit[0]))
        table = sample.orderBy("draw").toArrow()
    return SparseExamples(
        table["label"].to_numpy(),
        pc.list_flatten(table["features"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
        table.drop_columns(["label", "features"]),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    forward: Callable, backward: Callable, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with per-parameter L2 penalties using Newton's method.

    ``forward`` is the linear map from parameters to the log odds of all rows, and ``backward`` is
    its transpose. The ``targets`` are between 0 and 1.
    """

    def loss(params: np.ndarray) -> float:
        logits = forward(params)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ params**2 / 2

    def newton_step(params: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(forward(params))
        variances = probabilities * (1 - probabilities)
        neg_gradient = backward(targets - probabilities) - penalties * params
        return _solve_conjugate_gradient(
            lambda v: backward(variances * forward(v)) + penalties * v, neg_gradient
        )

    fitted_params = np.zeros(len(penalties))
    while True:
        prev_loss = loss(fitted_params)
        step = newton_step(fitted_params)
        while (new_loss := loss(fitted_params + step)) > prev_loss:
            step /= 2
        fitted_params += step
        if prev_loss - new_loss < 1e-6:
            return fitted_params


def _solve_conjugate_gradient(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve a positive definite linear system by the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-6 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
