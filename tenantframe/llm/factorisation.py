"""A second-order factorisation machine (Rendle, 2010) for binary classification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenantframe.llm.training import sigmoid
from tenantframe.llm.words import SparseRows

_BATCH_SIZE = 32
_MIN_STEPS = 300
_WEIGHT_RATE = 0.5
_FACTOR_RATE = 0.05
_DECAY = 1e-3


@dataclass
class FactorisationMachine:
    """A linear model plus pairwise feature interactions, each weighted by the dot product of their factor vectors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: pa.StructArray,
        targets: np.ndarray,
        width: int,
        rank: int,
        epochs: int,
        bias: float = 0.0,
    ) -> "FactorisationMachine":
        """Minimise log loss on sparse rows with AdaGrad, updating only the features present in each batch."""
        rng = np.random.default_rng(0)
        model = cls(
            bias, np.zeros(width, np.float32), np.zeros((width, rank), np.float32)
        )
        if not len(targets):
            return model
        # Features absent from the training data keep zero factors, so they never affect a score.
        seen_features = np.flatnonzero(
            np.bincount(SparseRows.from_arrow(examples).columns)
        )
        model.factors[seen_features] = rng.normal(0, 0.01, (len(seen_features), rank))
        grad_sq_sums = np.ones((width, 1 + rank), np.float32)
        bias_grad_sq_sum = 1.0
        num_epochs = max(epochs, -(-_MIN_STEPS * _BATCH_SIZE // len(targets)))
        shuffled_indices = np.concatenate(
            [rng.permutation(len(targets)) for _ in range(num_epochs)]
        )
        for batch in np.array_split(
            shuffled_indices, len(shuffled_indices) // _BATCH_SIZE
        ):
            feature_ids, grads, bias_grad = model.gradients(
                SparseRows.from_arrow(examples.take(batch)), targets[batch]
            )
            grads += (
                _DECAY * np.c_[model.weights[feature_ids], model.factors[feature_ids]]
            )
            grad_sq_sums[feature_ids] += grads**2
            bias_grad_sq_sum += bias_grad**2
            updates = grads / np.sqrt(grad_sq_sums[feature_ids])
            model.weights[feature_ids] -= _WEIGHT_RATE * updates[:, 0]
            model.factors[feature_ids] -= _FACTOR_RATE * updates[:, 1:]
            model.bias -= _WEIGHT_RATE * bias_grad / bias_grad_sq_sum**0.5
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the feature ids in ``rows``, their loss gradients (weight, then factors) and the bias gradient."""
        logits, factor_terms, factor_sums = self._forward(rows)
        errors = sigmoid(logits) - targets
        row_indices = rows.rows
        weight_grads = errors[row_indices] * rows.values
        feature_ids, inverse = np.unique(rows.columns, return_inverse=True)
        grads = [
            np.bincount(inverse, grad)
            for grad in (
                weight_grads,
                *(weight_grads * (factor_sums[row_indices] - factor_terms).T),
            )
        ]
        return feature_ids, np.column_stack(grads), errors.sum()

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Compute the pairwise interactions in linear time as (square of the sum - sum of the squares) / 2.
        factor_terms = self.factors.take(rows.columns, axis=0) * rows.values[:, None]
        factor_sums = rows.reduce(factor_terms)
        unary_sums = rows.reduce(
            self.weights[rows.columns] * rows.values
            - np.einsum("ij,ij->i", factor_terms, factor_terms) / 2
        )
        return (
            self.bias
            + unary_sums.astype(np.float64)
            + (factor_sums**2).sum(axis=1) / 2,
            factor_terms,
            factor_sums,
        )
