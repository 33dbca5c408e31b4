"""Registry of price models, with their default hyperparameters and tuning grids."""

from collections.abc import Sequence
from dataclasses import dataclass

from forecourt.models.boosting import BoostedTrees
from forecourt.models.forests import RandomForest, RegressionTree
from forecourt.models.kernel import KernelRegressor
from forecourt.models.learner import Learner, Hyperparameters
from forecourt.models.linear import LeastSquares
from forecourt.models.nearest import NearestNeighbours
from forecourt.models.tuning import Grid
from forecourt.sources.tables import KEY, LABEL
from forecourt.validation import require_choice

MODELS: dict[str, tuple[type[Learner], Hyperparameters]] = {
    "linear": (LeastSquares, {}),
    "ridge": (LeastSquares, {"penalty": 1.0}),
    "neighbours": (NearestNeighbours, {}),
    "kernel": (KernelRegressor, {}),
    "tree": (RegressionTree, {}),
    "forest": (RandomForest, {}),
    "boosting": (BoostedTrees, {"n_trees": 100, "max_depth": 6, "learning_rate": 0.3}),
    "shallow_boosting": (
        BoostedTrees,
        {"n_trees": 100, "max_depth": 3, "learning_rate": 0.1},
    ),
    "subsampled_boosting": (
        BoostedTrees,
        {"n_trees": 200, "max_depth": 4, "learning_rate": 0.05, "row_fraction": 0.6},
    ),
    "leaf_limited_boosting": (
        BoostedTrees,
        {
            "n_trees": 300,
            "max_depth": 5,
            "learning_rate": 0.1,
            "column_fraction": 0.6,
            "min_leaf_rows": 20,
        },
    ),
    "slow_boosting": (
        BoostedTrees,
        {"n_trees": 500, "max_depth": 3, "learning_rate": 0.02},
    ),
    # Fallback when no tuned model has been saved: quick to fit and explain. MLlib is fast enough for so few trees.
    "compact_boosting": (
        BoostedTrees,
        {
            "n_trees": 12,
            "max_depth": 6,
            "learning_rate": 0.3,
            "min_leaf_rows": 5,
            "max_mllib_rows": None,
        },
    ),
    # The model used for the final price predictions.
    "final_boosting": (
        BoostedTrees,
        {"n_trees": 500, "max_depth": 5, "learning_rate": 0.1, "row_fraction": 0.6},
    ),
}


def build_price_learner(
    model_name: str, features: Sequence[str], overrides: Hyperparameters | None = None
) -> Learner:
    """Build the learner registered as ``model_name``, applying ``overrides`` to its default hyperparameters."""
    require_choice("model", model_name, MODELS)
    learner_cls, defaults = MODELS[model_name]
    return learner_cls(features, LABEL, KEY).with_setting(
        {**defaults, **(overrides or {})}
    )


TREE_GRID = {
    "max_depth": (3, 5, 7, 10),
    "min_split_rows": (2, 5, 10),
    "min_leaf_rows": (1, 2, 5),
    "split_features": ("all", "sqrt", "log2"),
}

STANDARD_GRID = {
    "learning_rate": (0.05, 0.1, 0.2),
    "max_depth": (3, 5, 7),
    "n_trees": (250, 500, 750),
    "row_fraction": (0.6, 0.8, 1.0),
    "column_fraction": (0.6, 0.8, 1.0),
}
BASE_BOOSTING_GRID = {
    "learning_rate": (0.02, 0.05, 0.1),
    "max_depth": (3, 5, 7, 10),
    "n_trees": (500, 1000, 1500),
    "row_fraction": (0.6, 0.8, 1.0),
    "column_fraction": (0.6, 0.8, 1.0),
}
# Hyperparameter grid for each learner type, used when tuning without an explicit grid.
DEFAULT_GRIDS: dict[type[Learner], Grid] = {
    LeastSquares: {"penalty": (1.0, 30.0, 1000.0)},
    NearestNeighbours: {"neighbours": (3, 5, 10)},
    KernelRegressor: {"cost": (0.1, 1.0, 10.0)},
    RegressionTree: TREE_GRID,
    RandomForest: {"min_leaf_rows": (1, 5)},
    BoostedTrees: {
        name: STANDARD_GRID[name] for name in ("learning_rate", "max_depth")
    },
}


@dataclass(frozen=True)
class SearchSpace:
    grid: Grid
    folds: int


SEARCH_SPACES = {
    "standard": SearchSpace(STANDARD_GRID, folds=5),
    "leaf_limited": SearchSpace(
        {**BASE_BOOSTING_GRID, "min_leaf_rows": (5, 10, 15, 20)}, folds=3
    ),
    "plain": SearchSpace(BASE_BOOSTING_GRID, folds=3),
}
