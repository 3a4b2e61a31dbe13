"""A factorization machine (Rendle, 2010) that classifies a text by its highest-scoring passage.

Each term has a weight and a short vector of latent factors. A passage's logit sums its term weights and the pairwise
inner products of their factors, which captures interactions between terms that have no effect on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from larder.llm.batches import run_offsets, run_indices

# Adam's beta1, beta2 and epsilon. Gradients below epsilon move a parameter by less than a full step.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_SMALL_GRADIENT = 1e-4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: factor rank, optimizer schedule and L2 penalties (relative to the summed loss)."""

    rank: int = 4
    epochs: int = 12
    min_steps: int = 600
    batch_texts: int = 128
    rate: float = 0.1
    weight_penalty: float = 0.05
    factor_penalty: float = 30.0
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack([np.bincount(group_ids, row, n_groups) for row in values])


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary text classifier. Each text is a non-empty list of passages, and each passage is a list of term ids.

    A term listed twice counts twice and interacts with itself.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.ListArray,
        labels: np.ndarray,
        weight_prior_var: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
        factor_prior_var: np.ndarray | float = 1.0,
    ) -> FactorizationMachine:
        """Minimise the logistic loss with Adam, dividing each term's L2 penalties by its relative prior variances."""
        rng = np.random.default_rng(training.seed)
        n_samples = len(labels)
        odds = (labels.sum() + 0.5) / (n_samples - labels.sum() + 1)
        model = cls(
            np.log([odds]),
            np.zeros(len(weight_prior_var)),
            rng.normal(0, 0.01, (training.rank, len(weight_prior_var))),
        )
        # Terms absent from the training data are never learned, so zero their random initialization.
        model.factors[
            :,
            ~np.isin(
                np.arange(len(weight_prior_var)), texts.flatten().flatten().unique()
            ),
        ] = 0
        parameters = (model.bias, model.weights, model.factors)
        penalties = (
            0,
            training.weight_penalty / weight_prior_var,
            training.factor_penalty / factor_prior_var,
        )
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        n_steps = (
            max(training.epochs * n_samples // training.batch_texts, training.min_steps)
            if n_samples
            else 0
        )
        for step in range(1, n_steps + 1):
            batch = rng.integers(n_samples, size=training.batch_texts)
            gradients = model._gradients(texts.take(batch), labels[batch])
            learning_rate = training.rate * min(1, 2 - 2 * step / n_steps)
            for param, loss_grad, penalty, (first_moment, second_moment) in zip(
                parameters, gradients, penalties, moments
            ):
                gradient = loss_grad + penalty * param / n_samples
                first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
                scale = (
                    np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _SMALL_GRADIENT
                )
                param -= learning_rate * first_moment / (1 - _MEAN_DECAY**step) / scale
        return model

    def _logits(self, passages: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's logit and factor sum. The sums give the pairwise interactions in linear time."""
        terms = passages.flatten().to_numpy()
        passage_ids = run_indices(passages.value_lengths().to_numpy())
        adjusted_weights = self.weights - np.square(self.factors).sum(axis=0) / 2
        factor_sums = _sum_by_group(
            passage_ids, self.factors.take(terms, axis=1), len(passages)
        )
        return (
            self.bias
            + np.bincount(passage_ids, adjusted_weights[terms], len(passages))
            + np.square(factor_sums).sum(axis=0) / 2,
            factor_sums,
        )

    def _worst_passages(
        self, texts: pa.ListArray
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        passages = texts.flatten()
        counts = texts.value_lengths().to_numpy()
        logits, factor_sums = self._logits(passages)
        top_indices = np.lexsort((-logits, run_indices(counts)))[
            run_offsets(counts)[:-1]
        ]
        return (
            passages.take(top_indices),
            logits[top_indices],
            factor_sums[:, top_indices],
        )

    def probabilities(self, texts: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _sigmoid(self._worst_passages(texts)[1])

    def _gradients(self, texts: pa.ListArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        passages, logits, factor_sums = self._worst_passages(texts)
        errors = (_sigmoid(logits) - labels) / len(labels)
        terms = passages.flatten().to_numpy()
        passage_ids = run_indices(passages.value_lengths().to_numpy())
        weight_grad = np.bincount(terms, errors[passage_ids], len(self.weights))
        factor_grad = (
            _sum_by_group(
                terms,
                (factor_sums * errors).take(passage_ids, axis=1),
                len(self.weights),
            )
            - self.factors * weight_grad
        )
        return [errors.sum(keepdims=True), weight_grad, factor_grad]
