"""Regression and classification metrics, computed as aggregates over a DataFrame of labels and predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import double_literal, named, quoted
from forecourt.models.learner import PREDICTION_COL
from forecourt.operators.ranks import with_running_sums
from forecourt.operators.reshape import stack
from forecourt.workspace import materialize

# Leverage within this tolerance of 1 is treated as 1: the row alone determines one direction of the fit.
FULL_LEVERAGE_TOLERANCE = 1e-9

# SQL aggregates over ``_label`` and ``residual``. Relative errors exclude rows whose label is 0.
REGRESSION_METRICS = {
    "n": "count(residual)",
    "rmse": "sqrt(avg(residual * residual))",
    "mse": "avg(residual * residual)",
    "mae": "avg(abs(residual))",
    "max_error": "max(abs(residual))",
    "bias": "avg(residual)",
    "mape": "avg(abs(try_divide(residual, _label)))",
    "pmae": "100 * avg(try_divide(abs(residual), _label))",
    "pme": "-100 * avg(try_divide(residual, _label))",
    "label_variance": "var_pop(_label)",
    "r2": "IF(min(_label) < max(_label), 1 - try_divide(avg(residual * residual), var_pop(_label)), NULL)",
    "accuracy": "avg(int(residual = 0))",
}


def with_residual(predictions: DataFrame, label: str) -> DataFrame:
    """Add ``residual``, the prediction minus the label."""
    return predictions.withColumn(
        "residual", F.expr(f"double({PREDICTION_COL} - {quoted(label)})")
    )


def compute_regression_metrics(
    predictions: DataFrame,
    label: str,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Compute the selected ``REGRESSION_METRICS`` and any SQL aggregates in ``extra_aggs`` for each group."""
    aggregates = {**{name: REGRESSION_METRICS[name] for name in metrics}, **extra_aggs}
    residuals_df = with_residual(predictions, label).withColumn(
        "_label", F.expr(f"double({quoted(label)})")
    )
    return residuals_df.groupBy(*group_cols).agg(*named(**aggregates))


def compute_adjusted_metrics(
    predictions: DataFrame, label: str, group_cols: Sequence[str], num_features: int
) -> DataFrame:
    """Compute absolute and relative errors, adjusted R-squared, and predicted R-squared based on ``leverage``."""
    unexplained = f"(1 - {REGRESSION_METRICS['r2']})"
    loo_residual = f"try_divide(residual, IF(abs(1 - leverage) > {double_literal(FULL_LEVERAGE_TOLERANCE)}, 1 - leverage, 0))"
    is_defined = (
        f"count({loo_residual}) = count(residual) AND min(_label) < max(_label)"
    )
    return compute_regression_metrics(
        predictions,
        label,
        group_cols,
        ["n", "rmse", "mae", "max_error", "mape", "pmae", "pme", "r2"],
        adjusted_r2=f"1 - {unexplained} * try_divide(count(*) - 1, count(*) - {num_features + 1})",
        predicted_r2=f"IF({is_defined}, 1 - try_divide(avg(pow({loo_residual}, 2)), var_pop(_label)), NULL)",
    )


def compute_classification_metrics(
    predictions: DataFrame, label: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix for positive class 1, and binary, macro and micro precision, recall and F1."""
    confusion_cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    count_exprs = (
        F.expr(
            f"count_if({quoted(label)} = {actual} AND {PREDICTION_COL} = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in confusion_cells.items()
    )

    def build_score_exprs(true_pos: str, false_pos: str, false_neg: str) -> list[str]:
        denominators = (
            f"{true_pos} + {false_pos}",
            f"{true_pos} + {false_neg}",
            f"{true_pos} + (fp + fn) / 2",
        )
        return [
            f"coalesce(try_divide({true_pos}, {denominator}), 0)"
            for denominator in denominators
        ]

    pos_scores = build_score_exprs("tp", "fp", "fn")
    neg_scores = build_score_exprs("tn", "fn", "fp")
    num_classes = "(int(tp + fp + fn > 0) + int(tn + fp + fn > 0))"
    scores_by_averaging = {
        "binary": pos_scores,
        "macro": [
            f"({pos} + {neg}) / {num_classes}"
            for pos, neg in zip(pos_scores, neg_scores)
        ],
        "micro": ["(tp + tn) / (tp + fp + fn + tn)"] * 3,
    }
    score_cols = ["precision_score", "recall_score", "f1_score"]
    confusion_df = predictions.groupBy(*group_cols).agg(*count_exprs)
    scores_df = stack(
        confusion_df,
        [*group_cols, *confusion_cells],
        scores_by_averaging,
        ["averaging", *score_cols],
    )
    return scores_df.select(*group_cols, "averaging", *confusion_cells, *score_cols)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Return one ROC point per distinct score, with the trapezoidal area under the whole curve as ``auc``."""
    class_counts = named(
        ones=f"count_if({quoted(label)} = 1)", zeros=f"count_if({quoted(label)} = 0)"
    )
    counts_df = df.groupBy(F.col(score).alias("threshold")).agg(*class_counts)
    points_df = with_running_sums(
        counts_df, [F.desc("threshold")], ["ones", "zeros"]
    ).selectExpr(
        "threshold",
        "ones_before + ones AS tp",
        "zeros_before + zeros AS fp",
        "try_divide(ones_before + ones, ones_total) AS tpr",
        "try_divide(zeros_before + zeros, zeros_total) AS fpr",
        "try_divide(zeros, zeros_total) * try_divide(ones_before + ones / 2, ones_total) AS strip",
    )
    points_df = materialize(points_df, "roc-points")
    (auc,) = points_df.agg(F.sum("strip")).first()
    return points_df.drop("strip").withColumn("auc", F.lit(auc).cast("double"))
