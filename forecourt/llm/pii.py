"""PII detection and redaction using gradient-boosted trees to classify candidate spans.

The trees are trained with MLlib and compiled into a single SQL expression. Candidate generation, scoring, filtering
and redaction all run per row, in the JVM and without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.sql import double_literal, named
from forecourt.llm.pii_candidates import (
    PII_KINDS,
    IS_VALID_SQL,
    candidates,
    feature_array_sql,
)
from forecourt.llm.pii_examples import build_seed_examples
from forecourt.llm.spans import bind_variables, reach, replace_spans
from forecourt.llm.tables import write_to_staging
from forecourt.models.trees import nodes_of
from forecourt.validation import InvalidArgument


@dataclass(frozen=True)
class PiiModel:
    """A trained PII span classifier.

    ``probability`` is a SQL expression over the ``features`` array. A candidate is accepted if its probability meets
    the threshold for its kind. ``quality`` holds precision and recall per kind, measured on a test set that was used
    for neither training nor threshold tuning.
    """

    probability: str
    thresholds: Mapping[str, float]
    quality: Mapping[str, tuple[float | None, float | None]]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a sorted ``spans`` column (``start``, ``end``, ``kind``, ``base``, ``probability``).

        Offsets are in code points. Valid email addresses, IPv4 addresses, card numbers and international phone numbers
        are ``base`` spans and are always included. Other spans accepted by the classifier are included unless another
        included span covers them. Rows are processed independently and without truncation. Null or empty text yields
        no spans, and empty input yields no rows.
        """
        return docs.withColumn("spans", F.expr(self._spans()))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Null or PII-free text is unchanged."""
        marker = "concat('[', upper(span.kind), ']')"
        return docs.withColumn(
            "text", F.expr(replace_spans("text", self._spans(), marker))
        )

    def _spans(self) -> str:
        # Field order sets the sort order: by start offset, then longest first, then base spans first.
        scored_sql = (
            f"named_struct('start', c.start, 'back', -c.end, 'added', NOT (c.base AND {IS_VALID_SQL}), 'kind', c.kind, "
            f"'probability', {bind_variables(self.probability, features=feature_array_sql())})"
        )
        is_accepted_sql = f"NOT c.added OR c.probability >= {_thresholds_to_sql_map(self.thresholds)}[c.kind]"
        accepted_sql = f"filter(transform({candidates()}, c -> {scored_sql}), c -> {is_accepted_sql})"
        span_sql = (
            "named_struct('start', c.start, 'end', -c.back, 'kind', c.kind, 'base', NOT c.added, "
            "'probability', c.probability)"
        )
        return bind_variables(
            "filter(chosen, (span, i) -> span.base OR span.end > covered[i])",
            chosen=f"transform(sort_array({accepted_sql}), c -> {span_sql})",
            covered=reach("chosen"),
        )


def _thresholds_to_sql_map(thresholds: Mapping[str, float]) -> str:
    return f"map({', '.join(f'{kind!r}, {double_literal(threshold)}' for kind, threshold in thresholds.items())})"


def build_margin_sql(spark: SparkSession, model: GBTClassificationModel) -> str:
    """Return SQL for the weighted sum of the tree predictions over the ``features`` array."""
    nodes = {(node.tree, node.node): node for node in nodes_of(spark, model).collect()}

    def build_subtree_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.left < 0:
            return double_literal(node.value)
        branches = f"{build_subtree_sql(tree_id, node.left)}, {build_subtree_sql(tree_id, node.right)}"
        return f"IF(features[{node.feature}] <= {double_literal(node.threshold)}, {branches})"

    return " + ".join(
        f"{double_literal(weight)} * {build_subtree_sql(tree_id, 0)}"
        for tree_id, weight in enumerate(model.treeWeights)
    )


def _tune_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return, per kind, the midpoint between adjacent probabilities that minimizes the validation error cost."""
    gains_df = scored_df.groupBy("kind", "probability").agg(
        F.sum(F.expr(f"IF(label = 1, {false_negative_cost}, -1)")).alias("gain")
    )
    window = Window.partitionBy("kind").orderBy(F.desc("probability"))
    cutoffs_df = gains_df.select(
        "kind",
        ((F.col("probability") + F.lead("probability", 1, 0.0).over(window)) / 2).alias(
            "cut"
        ),
        F.sum("gain").over(window).alias("gain"),
    )
    best_df = (
        cutoffs_df.filter("gain > 0")
        .groupBy("kind")
        .agg(F.max_by("cut", F.struct("gain", "cut")))
    )
    return dict.fromkeys(PII_KINDS, 1 / (1 + false_negative_cost)) | dict(
        best_df.collect()
    )


def fit_pii_model(
    annotated_df: DataFrame,
    num_trees: int = 16,
    max_depth: int = 5,
    false_negative_cost: float = 3.0,
    max_candidates: int = 200_000,
) -> PiiModel:
    """Train a PII classifier on ``text`` and its ground-truth ``spans`` (``start``, ``end``, ``kind``).

    At most ``max_candidates`` candidates are sampled by hash and split 60/20/20 by text into training, validation and
    test sets. The validation set is used to calibrate probabilities and tune thresholds, weighting a false negative as
    ``false_negative_cost`` false positives. The test set is used to measure precision and recall. If there is a
    ``template`` column, texts with the same template are assigned to the same split.
    """
    is_match_sql = (
        "exists(spans, s -> s.start = c.start AND s.end = c.end AND s.kind = c.kind)"
    )
    split_hash_sql = f"xxhash64({'template' if 'template' in annotated_df.columns else 'text'}) AS draw"
    candidates_df = annotated_df.selectExpr(
        split_hash_sql, "spans", f"explode({candidates()}) AS c"
    ).selectExpr(
        "draw",
        "c.start",
        "c.kind",
        f"{feature_array_sql()} AS features",
        f"double({is_match_sql} <=> true) AS label",
    )
    sample_df = write_to_staging(
        candidates_df.orderBy(*candidates_df.columns).limit(max_candidates),
        "candidates",
    ).coalesce(1)
    split_col = F.expr("least(pmod(draw, 5), 2)")
    validation_df, test_df, train_df = (
        sample_df.filter(split_col == split_id) for split_id in range(3)
    )
    if sample_df.select(split_col, "label").distinct().count() < 6:
        raise InvalidArgument(
            "there are too few annotated texts with true and with false candidates"
        )

    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.5, seed=42
    )
    margin_sql = build_margin_sql(
        sample_df.sparkSession,
        classifier.fit(train_df.withColumn("features", array_to_vector("features"))),
    )
    margins_df = validation_df.withColumn(
        "features", array_to_vector(F.array(F.expr(margin_sql)))
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=15).fit(
        write_to_staging(margins_df, "margins")
    )
    slope = double_literal(calibrator.coefficients[0])
    intercept = double_literal(calibrator.intercept)
    probability_sql = f"1 / (1 + exp(-{slope} * ({margin_sql}) - {intercept}))"
    thresholds = _tune_thresholds(
        validation_df.withColumn("probability", F.expr(probability_sql)),
        false_negative_cost,
    )

    predictions_df = test_df.selectExpr(
        "kind",
        "label",
        f"double({probability_sql} >= {_thresholds_to_sql_map(thresholds)}[kind]) AS chosen",
    )
    metric_exprs = named(
        precision="avg(IF(chosen = 1, label, NULL))",
        recall="avg(IF(label = 1, chosen, NULL))",
    )
    quality = {
        row.kind: row[1:]
        for row in predictions_df.groupBy("kind").agg(*metric_exprs).collect()
    }
    return PiiModel(probability_sql, thresholds, quality)


@lru_cache(maxsize=1)
def seed_model(spark: SparkSession) -> PiiModel:
    """Return the model trained on the built-in examples. It is independent of the input, so it is cached per session."""
    return fit_pii_model(build_seed_examples(spark))
