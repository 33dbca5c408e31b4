"""Squared-loss gradient boosting, initialized with the label mean and trained in resumable, checkpointed stages.

A stage is one MLlib boosting run on the materialized residuals of the previous stages. MLlib gives the first tree of
a run full weight, which would ignore the learning rate. To work around this, each stage adds synthetic rows: copies
of a few training rows with near-zero weights and very large labels, identified by padding columns. Each level of the
first tree splits off one synthetic group, leaving all real rows in one leaf that predicts their mean residual. That
tree fits the synthetic rows exactly, so they do not affect later trees, and every tree that splits the real rows is
scaled by the learning rate.

On large tables, stages train on binned blocks instead (see ``forecourt.models.histograms``) and need no synthetic rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql import (
    as_double,
    double_literal,
    named,
    quoted,
    with_sql_columns,
)
from forecourt.models.cohorts import RequestBatcher
from forecourt.models.histograms import (
    BinningPlan,
    BoostingRun,
    HistogramTreeParams,
    boost_together,
)
from forecourt.models.leaf_masks import LeafMasks
from forecourt.models.learner import PREDICTION_COL, Hyperparameters
from forecourt.models.trees import (
    MAX_MLLIB_ROWS,
    Tree,
    TreeLearner,
    iter_trees,
    feature_array_sql,
    nodes_of,
)
from forecourt.operators.batches import map_arrays, map_matrix, to_matrix
from forecourt.progress import digest, table_digest
from forecourt.steps import Chain, Step, keep, load_step_if_saved
from forecourt.validation import InvalidArgument, require_columns
from forecourt.workspace import checkpoint, run_in_parallel

TREES_PER_CHECKPOINT = 10
# Each synthetic group's label is four times the previous one, so double precision limits the number of groups.
MAX_DEPTH = 20
# Maximum number of training rows that are copied to create the synthetic rows.
DUPLICATED_ROWS = 1_000
# Splits that reduce the variance by less than this fraction are treated as floating-point noise.
MIN_SPLIT_GAIN = 1e-9
# Up to this many nodes, evaluating every split on all rows is faster than looking up each row's current node.
MAX_FULL_SCAN_NODES = 127
# Concurrent stages share their Spark jobs, unless the histograms of one tree level exceed this size.
SHARED_LEVEL_BYTES = 4 << 20

_stage_batcher = RequestBatcher(boost_together)


def _pad_features(num_padding_cols: int, group_expr: str = "0") -> Column:
    return array_to_vector(
        F.expr(
            f"concat(_features, array_repeat(double({group_expr}), {num_padding_cols}))"
        )
    )


def _remove_padding_splits(tree: Tree, num_features: int) -> Tree:
    """Replace each split on a padding column with the child that the real rows (group 0) reach."""
    node_map = np.arange(len(tree.left))
    for node in np.flatnonzero(tree.feature >= num_features)[::-1]:
        node_map[node] = node_map[
            tree.right[node] if tree.threshold[node] else tree.left[node]
        ]
    return Tree(*(field[node_map] for field in tree))


@dataclass
class BoostingStage(Step):
    """Scores the ``_features`` array with ``n_trees`` trees in the JVM and adds the result to ``predicted``."""

    model: GBTRegressionModel
    extra_columns: int
    n_trees: int

    @property
    def name(self) -> str:
        """Unique stage identifier that is stable across saving and loading."""
        return self.model.uid

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn("_vector", _pad_features(self.extra_columns))
        )
        return with_sql_columns(
            scored_df, {PREDICTION_COL: f"{PREDICTION_COL} + _output"}
        ).drop("_vector", "_output")

    def trees(self, spark: SparkSession, width: int) -> list[Tree]:
        """Return the trees with their values scaled by the learning rate."""
        offset_tree, *stage_trees = (
            _remove_padding_splits(tree, width)
            for _, tree in iter_trees(self._nodes(spark), ["tree"])
        )
        step_size = self.model.getStepSize()
        offsets = [offset_tree.value[0], *[0.0] * len(stage_trees)]
        return [
            tree._replace(value=step_size * tree.value + offset)
            for tree, offset in zip(stage_trees, offsets)
        ]

    def gains(self, spark: SparkSession, width: int) -> np.ndarray:
        """Return the total reduction in squared error from the splits on each feature."""
        nodes = self._nodes(spark)
        feature_splits = nodes[(nodes.tree > 0) & nodes.feature.between(0, width - 1)]
        return np.bincount(feature_splits.feature, feature_splits.gain, width)

    def _nodes(self, spark: SparkSession) -> pd.DataFrame:
        return nodes_of(spark, self.model).toArrow().to_pandas()


@dataclass
class BinnedBoostingStage(Step):
    """Like ``BoostingStage``, for trees trained on binned blocks. ``nodes`` holds each ``Tree``'s fields as lists."""

    nodes: Sequence[Sequence[Sequence[float]]]
    feature_gains: Sequence[float]

    @property
    def n_trees(self) -> int:
        return len(self.nodes)

    @property
    def name(self) -> str:
        return digest(self.nodes)

    def _transform(self, df: DataFrame) -> DataFrame:
        width = len(self.feature_gains)
        trees = self.trees(df.sparkSession, width)
        masks = LeafMasks.of(trees, width)
        predict_fn = (
            masks.outputs
            if masks
            else partial(_predict_staged, trees, [len(trees) - 1])
        )
        outputs = map_arrays(
            lambda batch: predict_fn(batch).reshape(-1, 1), F.col("_features"), width
        )
        return df.withColumn(PREDICTION_COL, F.col(PREDICTION_COL) + outputs[0])

    def trees(self, spark: SparkSession, width: int) -> list[Tree]:
        return [Tree(*map(np.array, fields)) for fields in self.nodes]

    def gains(self, spark: SparkSession, width: int) -> np.ndarray:
        return np.array(self.feature_gains)


@dataclass
class BoostedModel(Step):
    """Predicts ``start``, the mean training label, plus the outputs of the trees in all ``stages``."""

    features: Sequence[str]
    start: float
    stages: Sequence[BoostingStage | BinnedBoostingStage] = ()

    @property
    def n_trees(self) -> int:
        return sum(stage.n_trees for stage in self.stages)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        return self.on_arrays(
            with_sql_columns(df, {"_features": feature_array_sql(self.features)})
        ).drop("_features")

    def on_arrays(self, df: DataFrame) -> DataFrame:
        return Chain(self.stages).transform(
            with_sql_columns(df, {PREDICTION_COL: double_literal(self.start)})
        )

    def trees(self, spark: SparkSession) -> list[Tree]:
        """Return a single-leaf tree for the mean, followed by all trees scaled by their learning rate."""
        mean_tree = Tree(
            *(np.array([field]) for field in (-1, 0.0, -1, -1, self.start, 1))
        )
        trees_by_stage = run_in_parallel(
            spark,
            [partial(stage.trees, spark, len(self.features)) for stage in self.stages],
        )
        return [mean_tree, *(tree for trees in trees_by_stage for tree in trees)]

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total reduction in squared error."""
        spark = SparkSession.active()
        width = len(self.features)
        gains = sum(
            run_in_parallel(
                spark, [partial(stage.gains, spark, width) for stage in self.stages]
            ),
            np.zeros(width),
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def error_curve(self, df: DataFrame, label_col: str, group_col: str) -> DataFrame:
        """Compute error metrics per ``group_col`` value for every tree count from 0 to ``n_trees``, in one pass."""
        input_df = df.selectExpr(
            quoted(group_col),
            f"{feature_array_sql(self.features)} AS _features",
            as_double(label_col),
        )
        schema = f"{input_df.select(group_col).schema.toDDL()}, n_trees int, n long, squares double, errors double, total double"
        sums_df = input_df.mapInArrow(
            partial(
                _sum_staged_by_group, self.trees(df.sparkSession), len(self.features)
            ),
            schema,
        )
        metrics = named(
            n="sum(n)", rmse="sqrt(sum(squares) / sum(n))", mae="sum(errors) / sum(n)"
        )
        return sums_df.groupBy(group_col, "n_trees").agg(
            *metrics, *named(mean_prediction="sum(total) / sum(n)")
        )

    def swapped_outputs(
        self, spark: SparkSession, original: Column, replacement: Column
    ) -> Column | None:
        """For each feature, predict on the ``original`` array with only that feature taken from ``replacement``.

        All swaps share one tree lookup per row. Returns ``None`` if a tree has too many leaves to support this.
        """
        if not (masks := LeafMasks.of(self.trees(spark), len(self.features))):
            return None
        return map_arrays(
            masks.swapped_outputs,
            F.concat(original, replacement),
            2 * len(self.features),
        )


def _find_leaves_by_scan(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Like ``Tree.descend``, but evaluates every split on all rows. Assumes that parents precede their children."""
    node_ids = np.zeros(columns.shape[1], np.int8)
    for node in np.flatnonzero(tree.left >= 0).tolist():
        goes_left = (columns[tree.feature[node]] <= tree.threshold[node]).view(np.int8)
        left = int(tree.left[node])
        right = int(tree.right[node])
        node_ids += (node_ids == node).view(np.int8) * (
            goes_left * (left - right) + (right - node)
        )
    return node_ids


def _iter_cumulative_predictions(
    trees: Sequence[Tree], batch: np.ndarray
) -> Iterator[np.ndarray]:
    total = np.zeros(len(batch))
    columns = np.ascontiguousarray(batch.T)
    for tree in trees:
        leaves = (
            _find_leaves_by_scan(tree, columns)
            if len(tree.left) <= MAX_FULL_SCAN_NODES
            else tree.descend(batch)
        )
        yield (total := total + tree.value.take(leaves))


def _predict_staged(
    trees: Sequence[Tree], sizes: Sequence[int], batch: np.ndarray
) -> np.ndarray:
    preds_by_size = {
        size: preds
        for size, preds in enumerate(_iter_cumulative_predictions(trees, batch))
        if size in sizes
    }
    return np.column_stack([preds_by_size[size] for size in sizes])


def _sum_staged_by_group(
    trees: Sequence[Tree], width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch[0].dictionary_encode("encode")
        order, group_sizes = np.argsort(
            groups.indices.to_numpy(), kind="stable"
        ), np.bincount(groups.indices.to_numpy())
        labels, num_groups = batch[2].to_numpy()[order], len(groups.dictionary)
        sum_by_group = partial(
            np.add.reduceat, indices=group_sizes.cumsum() - group_sizes
        )
        sums = [
            (
                group_sizes,
                sum_by_group((preds - labels) ** 2),
                sum_by_group(abs(preds - labels)),
                sum_by_group(preds),
            )
            for preds in _iter_cumulative_predictions(
                trees, to_matrix(batch[1], width)[order]
            )
        ]
        sizes, group_indices = np.divmod(
            np.arange(len(trees) * num_groups, dtype=np.int32), num_groups
        )
        column_names = [
            batch.schema.names[0],
            "n_trees",
            "n",
            "squares",
            "errors",
            "total",
        ]
        yield pa.record_batch(
            [
                groups.dictionary.take(group_indices),
                sizes,
                *map(np.concatenate, zip(*sums)),
            ],
            column_names,
        )


@dataclass
class BoostedTrees(TreeLearner):
    """Gradient-boosted trees. Each adds ``learning_rate`` times its leaves' mean residuals, without leaf penalties.

    Rows are subsampled per tree, and each column is a split candidate with probability ``column_fraction``. MLlib
    trains the trees on tables of up to ``max_mllib_rows`` rows, or of any size if that is ``None``.
    """

    MIN_ROWS_PER_TASK = 5_000

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_fraction: float = 1.0
    column_fraction: float = 1.0
    max_bins: int = 128
    trees_per_stage: int = 125
    max_mllib_rows: int | None = MAX_MLLIB_ROWS

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise InvalidArgument(f"boosted trees have a max_depth of 1 to {MAX_DEPTH}")

    def family(self) -> Self:
        return replace(self, n_trees=0)

    def _fit(self, train_df: DataFrame) -> BoostedModel:
        return self.continue_from(None, train_df)

    def fit_resumably(self, train_df: DataFrame, checkpoint_dir: str) -> BoostedModel:
        return self.continue_from(None, train_df, checkpoint_dir)

    def continue_from(
        self,
        model: BoostedModel | None,
        train_df: DataFrame,
        checkpoint_dir: str | None = None,
    ) -> BoostedModel:
        """Add trees to ``model``, or to the label mean, until there are ``n_trees``. Existing trees are not refitted.

        If ``checkpoint_dir`` is set, each stage is saved there and reused for the same data and hyperparameters.
        """
        if model and list(model.features) != list(self.features):
            raise InvalidArgument(
                f"the model has other features: {', '.join(model.features)}"
            )
        with _stage_batcher.member():
            return self._add_stages(model, self.prepare(train_df), checkpoint_dir)

    def _add_stages(
        self, model: BoostedModel | None, df: DataFrame, checkpoint_dir: str | None
    ) -> BoostedModel:
        spark = df.sparkSession
        model = model or BoostedModel(
            self.features, df.selectExpr("avg(_label)").first()[0]
        )
        data_digest = checkpoint_dir and table_digest(df)
        df = model.on_arrays(df)
        while (num_fitted := model.n_trees) < self.n_trees:
            stage_size = min(
                self.trees_per_stage - num_fitted % self.trees_per_stage,
                self.n_trees - num_fitted,
            )
            stage_names = [stage.name for stage in model.stages]
            path = (
                checkpoint_dir
                and f"{checkpoint_dir}/trees-{num_fitted}-to-{num_fitted + stage_size}-{digest(self.family(), data_digest, stage_names)}"
            )
            if not (stage := path and load_step_if_saved(spark, path)):
                df = checkpoint(df) if num_fitted else df
                stage = self._stage(df, num_fitted, stage_size)
                if path:
                    keep(stage, path)
            model, df = replace(model, stages=[*model.stages, stage]), stage.transform(
                df
            )
        return model

    def _stage(
        self, df: DataFrame, num_fitted: int, stage_size: int
    ) -> BoostingStage | BinnedBoostingStage:
        num_rows, sse = df.selectExpr(
            "count(*)", f"sum(pow(_label - {PREDICTION_COL}, 2))"
        ).first()
        if self._grows_on_blocks(num_rows, self.max_mllib_rows):
            return self._binned_stage(df, num_fitted, stage_size)
        # Each split considers one more column than there are features, so it always includes a padding column.
        subset_size = len(self.features) + 1
        num_padding_cols = round(subset_size / self.column_fraction) - len(
            self.features
        )
        estimator = GBTRegressor(
            **self._mllib_settings(),
            weightCol="_weight",
            maxIter=stage_size + 1,
            # MLlib fits each tree to the gradient, which is twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=str(subset_size),
            minInfoGain=MIN_SPLIT_GAIN * sse / num_rows,
            checkpointInterval=TREES_PER_CHECKPOINT,
            seed=self.seed + num_fitted,
        )
        with _stage_batcher.apart():
            return BoostingStage(
                estimator.fit(self._with_ballast(df, num_rows, sse, num_padding_cols)),
                num_padding_cols,
                stage_size,
            )

    def _binned_stage(
        self, df: DataFrame, num_fitted: int, stage_size: int
    ) -> BinnedBoostingStage:
        if not all(
            0 < fraction <= 1
            for fraction in (
                self.learning_rate / 2,
                self.row_fraction,
                self.column_fraction,
            )
        ):
            raise InvalidArgument(
                "the fractions must lie in (0, 1] and the learning_rate in (0, 2]"
            )
        width = len(self.features)
        subset_size = max(round(width * self.column_fraction), 1)
        tree_params = HistogramTreeParams(
            self.max_depth,
            self.min_leaf_rows,
            subset_size,
            self.seed,
            self.row_fraction,
        )

        def prepare_run() -> BoostingRun:
            binning = BinningPlan.of(
                df, f"_label - {PREDICTION_COL}", self.max_bins, self.seed + num_fitted
            )
            return BoostingRun(
                binning,
                tree_params,
                range(num_fitted, num_fitted + stage_size),
                self.learning_rate,
            )

        if self._level_bytes() <= SHARED_LEVEL_BYTES:
            trees_with_gains = _stage_batcher.answer(prepare_run)
        else:
            with _stage_batcher.apart():
                (trees_with_gains,) = boost_together([prepare_run()])
        gains = sum(
            np.bincount(tree.feature.clip(0), gain, width)
            for tree, gain in trees_with_gains
        )
        return BinnedBoostingStage(
            [[field.tolist() for field in tree] for tree, _ in trees_with_gains],
            gains.tolist(),
        )

    def _with_ballast(
        self, df: DataFrame, num_rows: int, sse: float, num_padding_cols: int
    ) -> DataFrame:
        # Powers of two keep the sums exact. Each synthetic row has more squared error than all real rows combined.
        synthetic_weight = 2.0 ** (num_rows.bit_length() - 52)
        label_scale = 2.0 ** math.ceil(math.log2((sse or 1.0) / synthetic_weight) / 2)
        # Each group needs enough synthetic rows to fill a leaf, even after row subsampling.
        oversampled_size = math.ceil((2 * self.min_leaf_rows + 20) / self.row_fraction)
        num_synthetic = self.max_depth * (
            self.min_leaf_rows if self.row_fraction == 1 else oversampled_size
        )
        num_source_rows = min(num_rows, num_synthetic, DUPLICATED_ROWS)
        groups_expr = f"transform(sequence(_row, {num_synthetic - 1}, {num_source_rows}), twin -> 1 + twin % {self.max_depth})"
        df = df.selectExpr("*", "monotonically_increasing_id() AS _row")
        df = df.selectExpr(
            "*",
            f"explode(concat(array(0L), IF(_row < {num_source_rows}, {groups_expr}, array()))) AS _group",
        )

        # Categorical padding columns let the groups be split even if the binning sample contains no synthetic rows.
        width = len(self.features) + num_padding_cols
        nominal_attrs = [
            {"idx": idx, "num_vals": self.max_depth + 1}
            for idx in range(len(self.features), width)
        ]
        metadata = {
            "ml_attr": {"attrs": {"nominal": nominal_attrs}, "num_attrs": width}
        }
        return df.select(
            _pad_features(num_padding_cols, "_group").alias(
                "_vector", metadata=metadata
            ),
            *named(
                _label=f"IF(_group = 0, _label - {PREDICTION_COL}, {double_literal(label_scale)} * pow(4, _group))",
                _weight=f"IF(_group = 0, 1D, {double_literal(synthetic_weight)})",
            ),
        )

    def predict_each(
        self, param_maps: Sequence[Hyperparameters], train_df: DataFrame, df: DataFrame
    ) -> DataFrame:
        if len(param_maps) == 1:
            return super().predict_each(param_maps, train_df, df)
        learners = [self.with_setting(params) for params in param_maps]
        trees = (
            max(learners, key=lambda learner: learner.n_trees)
            .fit(train_df)
            .trees(train_df.sparkSession)
        )
        sizes = [learner.n_trees for learner in learners]
        predictions = map_matrix(partial(_predict_staged, trees, sizes), self.features)
        return df.select(self.label, predictions.alias("predictions"))
