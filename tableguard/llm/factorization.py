"""A factorization machine (Rendle, 2010) for binary classification on sparse binary features.

Every feature has a weight and latent factors, with sparsity penalties that keep most of them at
exactly zero. Training therefore uses an active-set method: it optimize the active features, checks
the gradients of all features for any that should become nonzero, and repeats until none remain.
The size of the active set is unbounded.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 256
_TRAINING_STEPS = 1200
_LEARNING_RATE = 0.05
# G statistic above which a feature counts as correlated with label 1 (p is about 0.001).
_MIN_EVIDENCE = 11.0
# Any other feature becomes active once its gradient is this many standard errors from zero.
_MIN_Z_SCORE = 5.5
# Two features that are each present in, and absent from, this fraction of rows can cancel out.
_MIN_SUPPORT = 0.05
_BLOCK_SIZE = 2048


class SparseRows(NamedTuple):
    """A binary CSR matrix: row ``i`` has the distinct ``features[borders[i]:borders[i + 1]]``."""

    features: np.ndarray
    borders: np.ndarray

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return len(self.borders) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.borders))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.borders[row_indices + 1] - self.borders[row_indices]
        offsets = np.append(0, np.cumsum(sizes))
        entries = np.repeat(
            self.borders[row_indices] - offsets[:-1], sizes
        ) + np.arange(offsets[-1])
        return SparseRows(self.features[entries], offsets)

    def among(self, features: np.ndarray) -> "SparseRows":
        """Restrict the rows to the sorted ``features``, reindexed by position in that array."""
        masks = [np.isin(chunk, features, kind="table") for chunk in self._parts()]
        entries = np.flatnonzero(np.concatenate(masks))
        feature_indices = np.searchsorted(features, self.features[entries])
        return SparseRows(feature_indices, np.searchsorted(entries, self.borders))

    def counts(self) -> np.ndarray:
        """Count the rows in which each feature occurs."""
        counts = np.zeros(self.features.max(initial=-1) + 1, np.int32)
        for chunk in self._parts():
            np.add.at(counts, chunk, np.int32(1))
        return counts

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """For each row, sum the per-feature ``values`` of its features (``X @ values``)."""
        return _sum_by_group(self.owners, values, self.features, self.n_rows)

    def feature_sums(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """For each feature, sum the per-row ``values`` of its rows (``X.T @ values``)."""
        return _sum_by_group(self.features, values, self.owners, n_features)

    def _parts(self) -> list[np.ndarray]:
        """Split the entries into chunks to bound memory, as NumPy copies indices to 64 bits."""
        return np.array_split(self.features, len(self.features) // 2**20 + 1)


class FactorizationMachine(NamedTuple):
    """A model with one weight per feature and pairwise terms given by inner products of factors.

    ``features`` is sorted and lists only the active features, whose parameters may be nonzero.
    """

    features: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return _forward(self, rows.among(self.features))[0]

    def probability(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.log_odds(rows))


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, n_factors: int, penalty: float, seed: int = 0
) -> FactorizationMachine:
    """Fit a model by minimizing the logistic loss summed over all rows.

    Within the active set, ``penalty`` scales an L1 penalty on the weights and a group lasso penalty
    on each feature's factors. The set starts with the features positively correlated with label 1.
    Others are added when the gradient of their weight or factors is statistically significant.
    Pairs that explain the residuals only jointly are added too, since at zero neither feature has
    a gradient on its own.
    """
    rng = np.random.default_rng(seed)
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 9)])
    model = FactorizationMachine(
        np.zeros(0, int), bias, np.zeros(0), np.zeros((0, n_factors))
    )
    if labels.sum() in (0, len(labels)):
        return model

    counts = rows.counts()
    new_features = _select_label_correlated_features(rows, labels, counts)
    # A gradient's z-score is bounded by the square root of the feature's row count.
    eligible = np.flatnonzero(counts >= _MIN_Z_SCORE**2)
    is_balanced = np.minimum(counts, len(labels) - counts)[
        eligible
    ] >= _MIN_SUPPORT * len(labels)
    while True:
        if len(new_features):
            model = _optimize_with_adam(
                _extended(model, new_features, rng), rows, labels, penalty, rng
            )
        log_odds, factor_sums = _forward(model, rows.among(model.features))
        residuals = _sigmoid(log_odds) - labels
        row_gradients = residuals[:, None] * np.column_stack(
            [np.ones(len(residuals)), factor_sums]
        )
        new_features = np.setdiff1d(
            _select_high_gradient_features(rows, row_gradients, eligible),
            model.features,
        )
        if n_factors and not len(new_features):
            new_features = np.setdiff1d(
                _select_interacting_features(rows, residuals, eligible[is_balanced]),
                model.features,
            )
        if not len(new_features):
            return model


def _forward(
    model: FactorizationMachine, active_rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log odds and factor sums, computing pairwise terms in linear time."""
    unary_terms = model.weights - np.square(model.factors).sum(axis=1) / 2
    sums = active_rows.row_sums(np.column_stack([unary_terms, model.factors]))
    return model.bias + sums[:, 0] + np.square(sums[:, 1:]).sum(axis=1) / 2, sums[:, 1:]


def _optimize_with_adam(
    model: FactorizationMachine,
    rows: SparseRows,
    labels: np.ndarray,
    penalty: float,
    rng: np.random.Generator,
) -> FactorizationMachine:
    """Run a fixed number of Adam steps on the active features, regardless of the row count."""
    active_rows, (_, *parameters) = rows.among(model.features), model
    means, variances = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.choice(len(labels), min(_BATCH_SIZE, len(labels)), replace=False)
        gradients = _compute_gradients(model, active_rows.take(batch), labels[batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS) + 0.01)
        for param, gradient, mean, variance in zip(
            parameters, gradients, means, variances
        ):
            if param is not model.bias:
                norm = np.abs(param) if param.ndim == 1 else _row_norms(param)
                gradient += penalty / len(labels) * param / (norm + 1e-2)
            mean += 0.1 * (gradient - mean)
            variance += 0.01 * (np.square(gradient) - variance)
            rms = np.sqrt(variance / (1 - 0.99**step)) + 1e-8
            param -= learning_rate * mean / (1 - 0.9**step) / rms
    return model


def _compute_gradients(
    model: FactorizationMachine, active_rows: SparseRows, labels: np.ndarray
) -> tuple:
    log_odds, factor_sums = _forward(model, active_rows)
    residuals = (_sigmoid(log_odds) - labels)[:, None] / len(labels)
    sums = active_rows.feature_sums(
        np.hstack([residuals, residuals * factor_sums]), len(model.features)
    )
    return (
        residuals.sum(axis=0),
        sums[:, 0].copy(),
        sums[:, 1:] - sums[:, :1] * model.factors,
    )


def _extended(
    model: FactorizationMachine, new_features: np.ndarray, rng: np.random.Generator
) -> FactorizationMachine:
    features = np.append(model.features, new_features)
    weights = np.append(model.weights, np.zeros(len(new_features)))
    new_factors = rng.normal(0, 0.02, (len(new_features), model.factors.shape[1]))
    order = np.argsort(features)
    return FactorizationMachine(
        features[order],
        model.bias,
        weights[order],
        np.vstack([model.factors, new_factors])[order],
    )


def _select_label_correlated_features(
    rows: SparseRows, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    def log_likelihood(positives, n):
        return sum(
            k * np.log(np.maximum(k, 1) / np.maximum(n, 1))
            for k in (positives, n - positives)
        )

    features, positives = np.unique(
        rows.take(np.flatnonzero(labels)).features, return_counts=True
    )
    n = counts[features].astype(np.int64)
    total_positives = labels.sum()
    total_rows = len(labels)
    split_log_likelihood = log_likelihood(positives, n) + log_likelihood(
        total_positives - positives, total_rows - n
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(total_positives, total_rows)
    )
    return features[
        (n > 1)
        & (positives * total_rows > n * total_positives)
        & (g_statistic > _MIN_EVIDENCE)
    ]


def _select_high_gradient_features(
    rows: SparseRows, row_gradients: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Select features for which any column of ``row_gradients`` has a significant sum."""
    moments = np.hstack([row_gradients, np.square(row_gradients)])
    blocks = _iter_blocks(np.arange(rows.n_rows))
    sums = sum(
        rows.take(b).among(features).feature_sums(moments[b], len(features))
        for b in blocks
    )
    return features[_is_significant(*np.hsplit(sums, 2)).any(axis=1)]


def _select_interacting_features(
    rows: SparseRows, residuals: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Select both features of each pair whose centered product correlates with the residuals."""
    frequencies = np.divide(rows.counts(), rows.n_rows, dtype=np.float32)
    error_rows = np.flatnonzero(np.abs(residuals) > 0.01)
    selected = [np.zeros(0, int)]

    def build_centered_matrix(block: np.ndarray, columns: np.ndarray) -> np.ndarray:
        sparse = rows.take(block).among(columns)
        dense = np.tile(-frequencies[columns], (len(block), 1))
        dense[sparse.owners, sparse.features] += 1
        return dense

    for left, right in itertools.combinations_with_replacement(
        _iter_blocks(features), 2
    ):
        sums, sum_squares = np.zeros((2, len(left), len(right)), np.float32)
        for block in _iter_blocks(error_rows):
            weighted_left = build_centered_matrix(block, left).T * residuals[
                block
            ].astype(np.float32)
            centered_right = build_centered_matrix(block, right)
            sums += weighted_left @ centered_right
            sum_squares += np.square(weighted_left) @ np.square(centered_right)
        left_indices, right_indices = np.nonzero(_is_significant(sums, sum_squares))
        selected += left[left_indices], right[right_indices]
    return np.concatenate(selected)


def _is_significant(sums: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
    return np.square(sums) > _MIN_Z_SCORE**2 * (sum_squares + 1)


def _iter_blocks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + _BLOCK_SIZE]
        for start in range(0, len(indices), _BLOCK_SIZE)
    )


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, indices: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = [np.bincount(groups, column[indices], n_groups) for column in values.T]
    return np.column_stack(sums).astype(np.float64, copy=False)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _row_norms(factors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(factors, axis=1, keepdims=True)
