"""Base class for all learners."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.sql import DataFrame

from forecourt.functions.sql import quoted
from forecourt.progress import digest, table_digest
from forecourt.steps import Fitter, Step, load_or_fit
from forecourt.validation import require_choice, require_distinct

PREDICTION_COL = "predicted"

Hyperparameters = Mapping[str, float | int | str]


@dataclass
class Learner(Fitter):
    """Fits ``label`` on ``features``, which must have no missing values. The fitted step adds a ``predicted`` column.

    ``key`` uniquely identifies a row. It breaks ties and determines row order, so that fits are reproducible.
    """

    features: Sequence[str]
    label: str
    key: str

    def __post_init__(self) -> None:
        super().__post_init__()
        require_distinct("features", self.features)

    def with_setting(self, params: Hyperparameters) -> Self:
        """Return a copy with the given hyperparameters. Unknown names raise an error instead of being ignored."""
        for name in params:
            require_choice(
                f"{type(self).__name__} parameter",
                name,
                [field.name for field in fields(self)],
            )
        return replace(self, **params)

    def fit_resumably(self, train_df: DataFrame, checkpoint_dir: str) -> Step:
        """Like ``fit``, but save progress under ``checkpoint_dir`` for later calls with the same data and settings."""
        data_hash = table_digest(
            train_df.select(*dict.fromkeys([self.key, self.label, *self.features]))
        )
        return load_or_fit(
            train_df.sparkSession,
            f"{checkpoint_dir}/{digest(self, data_hash)}",
            lambda: self.fit(train_df),
        )

    def family(self) -> Self:
        """Return the key that groups learners differing only in model size, which can share one fit of the largest."""
        return self

    def prepare(self, train_df: DataFrame) -> DataFrame:
        """Preprocess ``train_df`` so that repeated fits with different hyperparameters are cheaper."""
        return train_df

    def predict_each(
        self,
        param_sets: Sequence[Hyperparameters],
        train_df: DataFrame,
        test_df: DataFrame,
    ) -> DataFrame:
        """Return the label of ``test_df`` and a ``predictions`` array with one element per parameter set.

        All parameter sets must belong to the same ``family``.
        """
        (params,) = param_sets
        scored_df = self.with_setting(params).fit(train_df).transform(test_df)
        return scored_df.selectExpr(
            quoted(self.label), f"array({PREDICTION_COL}) AS predictions"
        )
