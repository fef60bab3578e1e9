"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positives, and unlabelled texts are a mixture of positives and negatives.
Given an estimate of the positive fraction (the class prior), the loss on negatives is the loss on
unlabelled texts minus the prior times the loss on trusted texts. Training minimises this unbiased
risk while keeping that difference non-negative, following Kiryo et al. (2017).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from sparkmart.llm.corpus import keyed_texts, sample_documents, settle
from sparkmart.llm.fitting import logistic_loss, compute_margins, sigmoid
from sparkmart.llm.text_arrays import (
    strings_to_bytes,
    count_bytes,
    split_nonblank_lines,
    make_text_udf,
    split_words,
)

_PROSE_PUNCTUATION = ".,'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)
_DEVIATION_THRESHOLD = 2
_STEPS = 300
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 1e-3
_STEPS_PER_PASS = 10
_MAX_NEWTON_PASSES = 50
_ROWS_PER_TASK = 50_000
# Failure probability of the confidence bound on the class prior.
_PRIOR_DELTA = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear model over a text's feature deviations above and below those of trusted texts."""

    prior: float
    """Estimated fraction of high-quality texts in the unlabelled data."""
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1. Higher means more likely to be high quality."""
        features = _feature_deviations(
            _extract_features(texts), self.centre, self.spread
        )
        return pa.array(sigmoid(compute_margins(features, self.weights)))


@dataclass(frozen=True)
class _UnlabelledFeatures:
    """Materialised raw features (`traits`) and fold assignment (`half`) for every document."""

    stored: DataFrame
    count: int
    centre: np.ndarray
    spread: np.ndarray

    def total(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum `batch_fn(features, folds)` over all batches in one pass and flatten the result."""
        centre, spread = self.centre, self.spread

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = 0.0
            for batch in batches:
                raw_features = (
                    batch["traits"].flatten().to_numpy().reshape(-1, len(centre))
                )
                sums += batch_fn(
                    _feature_deviations(raw_features, centre, spread),
                    batch["half"].to_numpy(),
                )
            yield pa.record_batch({"sums": [np.ravel(sums)]})

        partial_sums = self.stored.mapInArrow(
            sum_partition, "sums array<double>"
        ).collect()
        return sum(np.array(row.sums) for row in partial_sums)

    def mean(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Average `total` over documents, rounding off low-order digits that depend on row order."""
        return (self.total(batch_fn) / self.count).astype(np.float32).astype(float)


def train_quality(
    docs: DataFrame, trusted: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit a model with the `doc_id`s in `trusted` as positives and all `docs` as unlabelled data.

    At most `max_rows` trusted documents are sampled. All unlabelled documents are used, including
    duplicate texts: their features are materialised once and only aggregates are collected to the
    driver. If there are no trusted documents, the returned model scores every text 0.5.
    """
    n_features = _extract_features(pa.array([""])).shape[1]
    sample = sorted(_with_features(sample_documents(docs, trusted, max_rows)).collect())
    if not sample:
        return QualityModel(
            0.5, np.zeros(n_features), np.ones(n_features), np.zeros(2 * n_features + 1)
        )
    positives, positive_folds = map(np.array, zip(*sample))
    centre = np.median(positives, axis=0)
    spread = positives.std(axis=0) + 0.01
    positives = _feature_deviations(positives, centre, spread)
    doc_features = settle(_with_features(keyed_texts(docs)).distinct().drop("doc"))
    n_docs = doc_features.count()
    n_partitions = min(
        1 + n_docs // _ROWS_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    unlabelled = _UnlabelledFeatures(
        doc_features.coalesce(n_partitions), n_docs, centre, spread
    )

    # Use out-of-fold scores, since a model overestimates the positives it was trained on.
    fold_weights = _fit_ranking_models(positives, positive_folds, unlabelled)

    def score_out_of_fold(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        return np.choose(
            1 - folds, [compute_margins(features, weights) for weights in fold_weights]
        )

    # Prior estimation only thresholds at trusted scores, so using them as bin edges is lossless.
    trusted_scores = score_out_of_fold(positives, positive_folds)
    edges = np.append(-np.inf, np.unique(trusted_scores))

    def compute_histogram(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        bins = np.searchsorted(edges, score_out_of_fold(features, folds), "right") - 1
        return np.bincount(bins, minlength=len(edges))

    prior = estimate_prior(trusted_scores, edges, unlabelled.total(compute_histogram))
    weights = _minimise_risk(positives, unlabelled, prior, sum(fold_weights) / 2)
    return QualityModel(prior, centre, spread, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column that depends only on each row's text. Null text is treated as empty."""
    return docs.withColumn("score", make_text_udf(model.scores, "double")("text"))


def estimate_prior(
    trusted_scores: np.ndarray,
    unlabelled_scores: np.ndarray,
    counts: np.ndarray | None = None,
) -> float:
    """Estimate the positive fraction of unlabelled texts by best-bin estimation (Garg et al., 2021).

    The fraction of unlabelled texts above any threshold is at least the prior times the fraction of
    trusted texts above it, with equality if no negative scores that high. The estimate is the ratio
    of these fractions at the threshold that minimises its upper confidence bound. `counts` gives
    the number of texts with each unlabelled score.
    """
    thresholds, n_trusted = np.unique(trusted_scores, return_counts=True)
    n_unlabelled = np.bincount(
        np.searchsorted(thresholds, unlabelled_scores, "right"),
        counts,
        len(thresholds) + 1,
    )
    histograms = np.append(0, n_trusted), n_unlabelled
    trusted_tail, unlabelled_tail = (
        1 - np.cumsum(bins)[:-1] / bins.sum() for bins in histograms
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _PRIOR_DELTA) / (2 * bins.sum())) for bins in histograms
    )
    best_idx = np.argmin((unlabelled_tail + error_bound) / trusted_tail)
    return float(
        np.clip(unlabelled_tail[best_idx] / trusted_tail[best_idx], 0.01, 0.99)
    )


def _fit_ranking_models(
    positives: np.ndarray, positive_folds: np.ndarray, unlabelled: _UnlabelledFeatures
) -> list[np.ndarray]:
    """Fit a trusted-vs-unlabelled classifier per fold, which also ranks positives above negatives.

    Both models are logistic regressions, fitted by Newton's method in shared passes over the data.
    """
    penalty = np.append(np.ones(positives.shape[1]), 1e-3)
    weights, steps = np.zeros((2, 2, len(penalty)))
    best_objective, decrement = np.full((2, 2), np.inf)

    def compute_loss_terms(
        features: np.ndarray, folds: np.ndarray, sign: int = -1
    ) -> np.ndarray:
        sums = []
        for fold, candidate in enumerate(weights - steps):
            loss, slope, curvature = logistic_loss(
                sign * compute_margins(features[folds == fold], candidate)
            )
            sums.append(
                _taylor_expansion(
                    features[folds == fold], loss, sign * slope, curvature
                )
            )
        return np.concatenate(sums)

    for _ in range(_MAX_NEWTON_PASSES):
        totals = compute_loss_terms(positives, positive_folds, 1) + len(
            positives
        ) * unlabelled.mean(compute_loss_terms)
        for fold, (candidate, sums) in enumerate(
            zip(weights - steps, totals.reshape(2, -1))
        ):
            loss, loss_grad, hessian = _unpack_expansion(sums, len(penalty))
            objective = loss + penalty @ candidate**2 / 2
            gradient = loss_grad + penalty * candidate
            if objective > best_objective[fold]:
                steps[fold], decrement[fold] = steps[fold] / 2, decrement[fold] / 2
            else:
                steps[fold] = np.linalg.solve(np.diag(penalty) + hessian, gradient)
                weights[fold], best_objective[fold], decrement[fold] = (
                    candidate,
                    objective,
                    gradient @ steps[fold],
                )
        if np.all(decrement <= 1e-6 * best_objective):
            break
    return [_project_weights(fold_weights) for fold_weights in weights]


def _taylor_expansion(
    features: np.ndarray, values: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray
) -> np.ndarray:
    """Concatenate the sum of a function of the margins with its gradient and Hessian w.r.t. weights."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    hessian = np.einsum("ni,nj->ij", design_matrix * curvatures[:, None], design_matrix)
    return np.concatenate(
        [[values.sum()], np.einsum("n,ni->i", slopes, design_matrix), hessian.ravel()]
    )


def _unpack_expansion(
    expansion: np.ndarray, size: int
) -> tuple[float, np.ndarray, np.ndarray]:
    return (
        expansion[0],
        expansion[1 : 1 + size],
        expansion[1 + size :].reshape(size, size),
    )


def _project_weights(weights: np.ndarray) -> np.ndarray:
    """Cap non-bias weights at zero so that deviating from trusted texts never raises a score."""
    return np.append(np.minimum(weights[:-1], 0), weights[-1])


def _minimise_risk(
    positives: np.ndarray,
    unlabelled: _UnlabelledFeatures,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss using Adam, starting from `weights`.

    Every `_STEPS_PER_PASS` steps, a full pass aggregates the unlabelled term, its gradient and its
    Hessian. The steps in between use that Taylor expansion instead of rescanning the data.
    """

    def compute_score_terms(features: np.ndarray, _: np.ndarray) -> np.ndarray:
        scores = sigmoid(compute_margins(features, weights))
        slopes = scores * (1 - scores)
        return _taylor_expansion(features, scores, slopes, slopes * (1 - 2 * scores))

    def compute_mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(compute_margins(features, weights))
        slopes = scores * (1 - scores) / len(scores)
        return scores.mean(), np.append(slopes @ features, slopes.sum())

    first_moment, second_moment = 0.0, 0.0
    for step in range(1, _STEPS + 1):
        if (step - 1) % _STEPS_PER_PASS == 0:
            base_score, base_grad, hessian = _unpack_expansion(
                unlabelled.mean(compute_score_terms), len(weights)
            )
            base_weights = weights
        unlabelled_grad = base_grad + hessian @ (weights - base_weights)
        unlabelled_score = (
            base_score + (base_grad + unlabelled_grad) @ (weights - base_weights) / 2
        )
        positive_score, positive_grad = compute_mean_score_and_grad(positives)
        gradient = _WEIGHT_DECAY * np.append(weights[:-1], 0) - prior * positive_grad
        negative_class_risk = unlabelled_score - prior * positive_score
        if negative_class_risk > 0:
            gradient += unlabelled_grad - prior * positive_grad
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = _project_weights(weights - _STEP_SIZE * direction)
    return weights


def _with_features(texts: DataFrame) -> DataFrame:
    """Replace `text` with raw features (`traits`) and a fold (`half`). Duplicates share a fold."""

    def extract_feature_lists(block: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(block)), pa.list_(pa.float64()))

    features = make_text_udf(extract_feature_lists, "array<double>")("text")
    fold = pmod(xxhash64("text"), lit(2))
    return texts.withColumns({"traits": features, "half": fold}).drop("text")


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute per-text character, word and line features for any whitespace-delimited language."""
    words = split_words(texts)
    lines = split_nonblank_lines(texts)
    sizes = pc.binary_length(texts).to_numpy(), words.total(), lines.total()
    n_bytes, n_words, n_lines = (np.maximum(size, 1) for size in sizes)
    word_lengths = pc.utf8_length(words.strings).to_numpy()
    repeats_previous = np.zeros(len(word_lengths), bool)
    repeats_previous[1:] = pc.equal(words.strings[1:], words.strings[:-1]).to_numpy(
        zero_copy_only=False
    )
    repeats_previous[1:] &= np.diff(words.owner) == 0
    line_bytes, line_offsets = strings_to_bytes(
        pc.ascii_rtrim_whitespace(lines.strings)
    )
    return np.column_stack(
        [
            *[
                count_bytes(texts, char_class.encode()) / n_bytes
                for char_class in _CHARACTER_CLASSES
            ],
            np.log(n_words),
            np.log1p(words.total(word_lengths) / n_words),
            words.total((word_lengths > 1) & (word_lengths < 4)) / n_words,
            words.total(repeats_previous) / n_words,
            np.log1p(words.different()) / np.log1p(n_words),
            np.log(n_words / n_lines),
            lines.total(np.isin(line_bytes[line_offsets[1:] - 1], list(b".?!")))
            / n_lines,
            lines.different() / n_lines,
        ]
    )


def _feature_deviations(
    raw_features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return each feature's log-scaled deviation above and below the typical range for trusted texts."""
    z_scores = (raw_features - centre) / spread
    return np.log1p(
        np.maximum(np.hstack([z_scores, -z_scores]) - _DEVIATION_THRESHOLD, 0)
    )
