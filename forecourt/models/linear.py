"""Least squares and ridge regression, solved in closed form from the co-moments of the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import double_literal, quoted
from forecourt.models.learner import PREDICTION_COL, Learner
from forecourt.operators.batches import map_matrix, sum_batches
from forecourt.operators.moments import (
    Moments,
    compute_grouped_moments,
    compute_moments,
    pseudo_inverse,
)
from forecourt.steps import Step

_SUFFICIENT_STAT_FIELDS = ("_columns", "_origin", "_gram")


@dataclass
class LinearModel(Step):
    features: Sequence[str]
    slopes: Sequence[float]
    intercept: float | None

    def sql(self) -> str:
        terms = (
            f"{double_literal(coef)} * {quoted(name)}"
            for name, coef in zip(self.features, self.slopes)
        )
        return " + ".join([double_literal(self.intercept), *terms])

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION_COL, F.expr(self.sql()))


@dataclass
class LeastSquares(Learner):
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared coefficients.

    If the solution is not unique, it returns the minimum-norm one, which MLlib's solvers do not
    guarantee. A model fitted on an empty training set predicts null.
    """

    penalty: float = 0.0

    def _fit(self, train_df: DataFrame) -> LinearModel:
        columns = [*self.features, self.label]
        if train_df.columns != list(_SUFFICIENT_STAT_FIELDS):
            return self._solve(compute_moments(train_df, columns))
        names, origin, gram = train_df.first()
        column_idx = np.array([names.index(name) for name in columns])
        gram = np.reshape(gram, (len(names) + 1, -1))
        gram_idx = np.append(0, column_idx + 1)
        return self._solve(
            Moments(np.array(origin)[column_idx], gram[np.ix_(gram_idx, gram_idx)])
        )

    def prepare(self, train_df: DataFrame) -> DataFrame:
        """Reduce ``train_df`` to one row of co-moments, from which any penalty can be fitted without another scan."""
        if train_df.columns == list(_SUFFICIENT_STAT_FIELDS):
            return train_df
        moments = compute_moments(train_df, columns := [*self.features, self.label])
        row = dict(
            zip(
                _SUFFICIENT_STAT_FIELDS,
                [columns, moments.origin.tolist(), moments.gram.ravel().tolist()],
            )
        )
        return train_df.sparkSession.createDataFrame(pa.Table.from_pylist([row]))

    def _solve(self, moments: Moments) -> LinearModel:
        if not moments.count:
            return LinearModel(self.features, [0.0] * len(self.features), None)
        scatter, mean = moments.scatter, moments.mean
        penalised = scatter[:-1, :-1] + self.penalty * np.eye(len(self.features))
        coefs = pseudo_inverse(penalised) @ scatter[:-1, -1]
        return LinearModel(
            self.features, coefs.tolist(), float(mean[-1] - coefs @ mean[:-1])
        )

    def predict_out_of_fold(self, df: DataFrame, num_folds: int) -> DataFrame:
        """Predict each ``fold`` from the other folds. Co-moments are additive, so all fits share the same scans."""
        per_fold = compute_grouped_moments(
            df, [*self.features, self.label], "fold", num_folds
        )
        models = (
            self._solve(reduce(add, per_fold[:fold] + per_fold[fold + 1 :]))
            for fold in range(num_folds)
        )
        cases = " ".join(
            f"WHEN {fold} THEN {model.sql()}" for fold, model in enumerate(models)
        )
        return df.withColumn(PREDICTION_COL, F.expr(f"CASE fold {cases} END"))


def _quadratic_form(matrix: np.ndarray, batch: np.ndarray) -> np.ndarray:
    return ((batch @ matrix) * batch).sum(axis=1, keepdims=True)


def with_leverage(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each row's ``leverage`` in the design matrix of ``features``, without forming the n-by-n hat matrix."""
    gram = sum_batches(
        df, features, lambda batch: batch.T @ batch, (len(features), len(features))
    )
    leverage_fn = partial(_quadratic_form, pseudo_inverse(gram))
    return df.withColumn("leverage", map_matrix(leverage_fn, features)[0])
