"""RBF-kernel support vector regression and classification for tables too large for a full kernel matrix.

Uses the Nystroem approximation (Williams and Seeger 2001): kernels are centred on a subset of the training rows, the
landmarks, but the model is fitted to all rows. Landmarks are added until the kernel approximation error is within a
given tolerance. Both losses are sums of absolute values, so they are minimised by iteratively reweighted least squares:
each pass over the rows builds a quadratic upper bound and solves that smaller problem exactly.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.functions.sql import double_literal, quoted
from forecourt.models.learner import PREDICTION_COL, Learner
from forecourt.operators.batches import map_matrix, sum_batches
from forecourt.operators.moments import add_intercept_column
from forecourt.operators.splits import SEED
from forecourt.steps import Step
from forecourt.workspace import cached, repartition_if_small

log = logging.getLogger(__name__)

# Lower bound on absolute residuals when they are inverted to give row weights.
SMOOTHING = 1e-3
# While the objective decreases, extrapolate by this fraction of the previous step. This halves the number of passes.
MOMENTUM = 0.7
# Drop eigenvectors of the landmark kernel matrix whose eigenvalue is below this fraction of the largest.
KERNEL_RANK_TOLERANCE = 1e-8

# Maps targets and outputs to each row's loss, plus the weight and weighted target of its quadratic upper bound.
LossFunction = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def _epsilon_insensitive_loss(
    epsilon: float, target: np.ndarray, output: np.ndarray
) -> tuple[np.ndarray, ...]:
    low, high = target - epsilon, target + epsilon
    low_weight, high_weight = (
        0.5 / np.abs(bound - output).clip(SMOOTHING) for bound in (low, high)
    )
    return (
        (np.abs(target - output) - epsilon).clip(0),
        low_weight + high_weight,
        low_weight * low + high_weight * high,
    )


def _hinge_loss(sign: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, ...]:
    weight = 0.5 / np.abs(sign - output).clip(SMOOTHING)
    return (1 - sign * output).clip(0), weight, sign * (weight + 0.5)


def _rbf_kernel(rows: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    squared_distances = (
        (rows**2).sum(axis=1)[:, None]
        + (landmarks**2).sum(axis=1)
        - 2 * rows @ landmarks.T
    )
    return np.exp(-(gamma * squared_distances).clip(0, 100))


def _compute_whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix mapping whitened coordinates, where the penalty is plain L2, to weights (intercept first)."""
    eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks, gamma))
    is_significant = eigenvalues > KERNEL_RANK_TOLERANCE * eigenvalues[-1]
    whiten = np.pad(
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]), (1, 0)
    )
    whiten[0, 0] = 1.0
    return whiten


def _unexplained(
    landmarks: np.ndarray, gamma: float, whiten: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    """Return each row's squared distance to the span of the landmarks in the kernel feature space."""
    return (
        1
        - ((_rbf_kernel(batch, landmarks, gamma) @ whiten) ** 2).sum(
            axis=1, keepdims=True
        )
    ).clip(0)


def _decision_function(
    landmarks: np.ndarray, gamma: float, weights: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    """Compute decision values one landmark at a time.

    Avoids a matrix product, whose floating-point rounding depends on a row's position in the batch.
    """
    total = np.full(len(batch), weights[0])
    for landmark, weight in zip(landmarks, weights[1:]):
        total += weight * np.exp(-gamma * ((batch - landmark) ** 2).sum(axis=1))
    return total[:, None]


def _build_majorization_system(
    loss: LossFunction,
    landmarks: np.ndarray,
    gamma: float,
    weights: np.ndarray,
    batch: np.ndarray,
):
    """Return the weighted Gram matrix's upper triangle, with the right-hand side and total loss as a last column."""
    basis = add_intercept_column(_rbf_kernel(batch[:, :-1], landmarks, gamma))
    losses, row_weights, weighted_targets = loss(batch[:, -1], basis @ weights)
    weighted_basis = basis * np.sqrt(row_weights)[:, None]
    system = np.pad(np.triu(weighted_basis.T @ weighted_basis), (0, 1))
    system[:, -1] = [*(weighted_targets @ basis), losses.sum()]
    return system


@dataclass
class KernelModel(Step):
    """Adds ``predicted``: an intercept (the first weight) plus a weighted sum of kernels centred on the landmarks."""

    features: Sequence[str]
    landmarks: Sequence[Sequence[float]]
    gamma: float
    weights: Sequence[float]

    def _transform(self, rows: DataFrame) -> DataFrame:
        predict = partial(
            _decision_function,
            np.array(self.landmarks),
            self.gamma,
            np.array(self.weights),
        )
        return rows.withColumn(PREDICTION_COL, map_matrix(predict, self.features)[0])


@dataclass
class KernelClassifierModel(KernelModel):
    """Adds the decision value ``margin``, and ``predicted``: 1 if it is positive, else 0."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        scored_df = super()._transform(rows).withColumnRenamed(PREDICTION_COL, "margin")
        return scored_df.withColumn(PREDICTION_COL, F.expr("int(margin > 0)"))


@dataclass
class _KernelLearner(Learner):
    """Base class for kernel learners. ``gamma`` defaults to ``1 / len(features)``, which suits standardised features.

    ``kernel_error`` bounds the per-row trace of the difference between the exact and approximate kernel matrices. The
    difference is positive semidefinite, so this also bounds the root mean square of its entries. ``landmarks`` is the
    maximum number of landmarks.
    """

    cost: float = 1.0
    gamma: float | None = None
    landmarks: int = 1_024
    max_passes: int = 30
    tolerance: float = 2e-3
    seed: int = SEED
    kernel_error: float = 0.05
    landmarks_per_pass: int = 96

    def choose_landmarks(
        self, rows: DataFrame, gamma: float
    ) -> tuple[np.ndarray, float]:
        """Select landmarks and return them with the remaining kernel approximation error.

        Each pass measures the error over all rows and samples new landmarks in proportion to each row's residual
        (Chen, Epperly, Tropp and Webber 2022). This covers sparse regions without oversampling dense ones.
        """
        landmarks = np.empty((0, len(self.features)))
        residual = F.lit(1.0)
        while True:
            uniform_sql = f"(pmod(xxhash64({quoted(self.key)}, {self.seed}, {len(landmarks)}), {2**52}) + 1) / {2**52}"
            residuals_df = rows.withColumn("_unexplained", residual)
            error = Observation()
            residuals_df = residuals_df.observe(
                error, F.avg("_unexplained").alias("mean")
            )
            candidates = residuals_df.orderBy(
                F.expr(f"-ln({uniform_sql}) / greatest(_unexplained, 1e-300)"), self.key
            )
            candidates = (
                candidates.limit(self.landmarks_per_pass)
                .select(*self.features)
                .collect()
            )
            if not candidates:
                raise ValueError("there are no training rows")
            error = error.get["mean"]
            remaining_slots = self.landmarks - len(landmarks)
            if len(landmarks) and error <= self.kernel_error:
                return landmarks, error
            updated_landmarks = np.unique(
                np.vstack(
                    [landmarks, np.array(candidates, dtype=float)[:remaining_slots]]
                ),
                axis=0,
            )
            if len(updated_landmarks) == len(landmarks):
                log.warning(
                    "%d landmarks leave a kernel error of %.3g; allow more",
                    len(landmarks),
                    error,
                )
                return landmarks, error
            landmarks = updated_landmarks
            whiten = _compute_whitening_matrix(updated_landmarks, gamma)[1:, 1:]
            residual = map_matrix(
                partial(_unexplained, landmarks, gamma, whiten), self.features
            )[0]

    def _solve(
        self, train: DataFrame, target: str, loss: LossFunction
    ) -> tuple[list, float, np.ndarray]:
        """Fit to the SQL expression ``target`` and return the landmarks, gamma and weights."""
        gamma = self.gamma or 1 / len(self.features)
        columns = map(quoted, [self.key, *self.features])
        with cached(
            repartition_if_small(train).selectExpr(*columns, f"{target} AS _target")
        ) as rows:
            landmarks, _ = self.choose_landmarks(rows, gamma)
            return (
                landmarks.tolist(),
                gamma,
                self._minimise(rows.drop(self.key), loss, landmarks, gamma),
            )

    def _minimise(
        self, rows: DataFrame, loss: LossFunction, landmarks: np.ndarray, gamma: float
    ) -> np.ndarray:
        whiten = _compute_whitening_matrix(landmarks, gamma)
        penalty = np.diag([0.0] + [1 / self.cost] * (whiten.shape[1] - 1))
        lookahead = solution = np.zeros(len(penalty))
        objective = np.inf
        for _ in range(self.max_passes):
            build_system = partial(
                _build_majorization_system, loss, landmarks, gamma, whiten @ lookahead
            )
            system = sum_batches(
                rows, rows.columns, build_system, (len(whiten) + 1, len(whiten) + 1)
            )
            gram = system[:-1, :-1] + np.triu(system[:-1, :-1], 1).T
            previous_solution = solution
            previous_objective = objective
            solution = np.linalg.solve(
                whiten.T @ gram @ whiten + penalty, whiten.T @ system[:-1, -1]
            )
            objective = system[-1, -1] + lookahead @ penalty @ lookahead / 2
            if abs(previous_objective - objective) <= self.tolerance * objective:
                break
            is_improving = objective < previous_objective < np.inf
            lookahead = (
                solution + MOMENTUM * (solution - previous_solution)
                if is_improving
                else solution
            )
        else:
            log.warning(
                "the kernel fit has not converged in %d passes; raise max_passes",
                self.max_passes,
            )
        return whiten @ solution


@dataclass
class KernelRegressor(_KernelLearner):
    """Support vector regressor. Errors within ``epsilon`` are ignored, and any excess is penalised at ``cost`` per unit.

    Both are relative to the label's standard deviation. With ``standardise_label`` disabled they use the label's
    original units, where a cost of 1 regularises a price model to an almost constant prediction.
    """

    epsilon: float = 0.1
    standardise_label: bool = True

    def _fit(self, train: DataFrame) -> KernelModel:
        mean, scale = train.agg(F.avg(self.label), F.stddev_pop(self.label)).first()
        scale = scale if scale and self.standardise_label else 1.0
        target = (
            f"({quoted(self.label)} - {double_literal(mean)}) / {double_literal(scale)}"
        )
        landmarks, gamma, weights = self._solve(
            train, target, partial(_epsilon_insensitive_loss, self.epsilon)
        )
        weights = weights * scale
        weights[0] += mean
        return KernelModel(self.features, landmarks, gamma, weights.tolist())


@dataclass
class KernelClassifier(_KernelLearner):
    """Binary support vector classifier for 0/1 labels, trained with the hinge loss."""

    def _fit(self, train: DataFrame) -> KernelClassifierModel:
        landmarks, gamma, weights = self._solve(
            train, f"2 * {quoted(self.label)} - 1", _hinge_loss
        )
        return KernelClassifierModel(self.features, landmarks, gamma, weights.tolist())
