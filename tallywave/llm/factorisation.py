"""A second-order factorisation machine for binary labels (Rendle, "Factorization Machines", 2010)."""

from dataclasses import dataclass

import numpy as np

from tallywave.llm.arrays import SparseRows, offsets_to_row_indices, row_sums, sigmoid

_BATCH_SIZE = 128
_LEARNING_RATE = 0.03
_INIT_SCALE = 0.02


@dataclass(frozen=True)
class FactorisationMachine:
    """Row 0 of ``parameters`` holds each feature's linear weight; the other rows hold its latent factors.

    The interaction weight of two features is the inner product of their factors. A constant feature supplies the bias.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        steps: int,
    ) -> "FactorisationMachine":
        """Minimise the log loss with per-feature L2 penalties, using ``steps`` seeded mini-batch Adam updates."""
        rng = np.random.default_rng(0)
        model = cls(np.zeros((1 + rank, len(penalties))))
        if not len(labels):
            return model
        parameters = model.parameters
        parameters[1:] = rng.normal(0, _INIT_SCALE, (rank, len(penalties)))
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            gradient = (
                model.gradient(examples.take(batch_indices), labels[batch_indices])
                + penalties * parameters
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss."""
        margins, terms, sums = self._forward(rows)
        row_indices = offsets_to_row_indices(rows.bounds)
        errors = ((sigmoid(margins) - labels) / len(labels))[row_indices] * rows.values
        entry_grads = [
            errors,
            *(errors * (total[row_indices] - term) for total, term in zip(sums, terms)),
        ]
        return np.stack(
            [
                np.bincount(rows.columns, grad, self.parameters.shape[1])
                for grad in entry_grads
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Pairwise interactions sum to (square of the sum - sum of the squares) / 2, which takes linear time.
        terms = self.parameters.take(rows.columns, axis=1)
        terms *= rows.values
        sums = np.stack([row_sums(term, rows.bounds) for term in terms])
        sum_of_squares = row_sums(
            np.einsum("fe,fe->e", terms[1:], terms[1:]), rows.bounds
        )
        return (
            sums[0] + 0.5 * ((sums[1:] ** 2).sum(axis=0) - sum_of_squares),
            terms[1:],
            sums[1:],
        )
