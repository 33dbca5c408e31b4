"""A toxicity classifier trained with weak supervision (following Ratner et al., 2017).

Lexicon- and pattern-based labeling functions vote on every document. A label model estimates their accuracies and
correlations from the votes, and a logistic regression is trained on its probabilistic labels. Ground-truth labels
are optional: they adapt the lexicons to the corpus's languages and anchor the label model. Scores depend only on
the text, and the text is never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.label_model import LabelModel, fit_label_model
from forecourt.llm.tables import join_salted, row_key, write_to_staging, sanitize_text
from forecourt.llm.toxicity_voters import (
    LEXICONS,
    LABELING_FUNCTION_NAMES,
    WORD_LISTS,
    HashedTerms,
    LabelingFunctions,
    hash_words,
)
from forecourt.llm.words import (
    KeySet,
    TokenizedTexts,
    iter_text_slices,
    mix,
    counts_to_offsets,
    ranges,
    hash_ngrams,
    split_batches_by_size,
    partial_sum_by_key,
)

# Thresholds for a discriminative term: toxic texts containing it, occurrences in them, and their share of all occurrences.
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_USES = 8
MIN_PRECISION = 0.6
# Its toxic occurrences must also exceed the count expected by chance by this many standard deviations.
MIN_DEVIATIONS = 5.4
# Cap on how many occurrences of a term are counted in a single text.
MAX_TERM_COUNT_PER_TEXT = 4
# During lexicon mining, a toxic text counts as covered once it matches this many entries.
MIN_LEXICON_MATCHES = 3
PENALTY, STEPS = 0.1, 400

_TERM_COUNTS_SCHEMA = "key long, toxic_texts double, toxic double, uses double"


def _apply_text_udf(
    func: Callable[[HashedTerms], np.ndarray | pa.Array], return_type: str
) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(HashedTerms(texts[chunk])))
                for chunk in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(process_batch, return_type)(sanitize_text())


def _to_list_array(
    num_rows: int, row_indices: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    order = np.argsort(row_indices, kind="stable")
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=num_rows)),
        values[order].astype(np.int32),
    )


def _features(
    terms: HashedTerms, votes: np.ndarray, vocabulary: KeySet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and feature indices of the active features. Labeling functions are indexed before terms."""
    (vote_rows, vote_cols), (term_rows, term_cols) = np.nonzero(votes), terms.among(
        vocabulary
    )
    return np.concatenate([vote_rows, term_rows]), np.concatenate(
        [vote_cols, len(LABELING_FUNCTION_NAMES) + term_cols]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``weights`` covers the labeling functions, then the ``vocabulary`` terms, then the intercept."""

    voters: LabelingFunctions
    label_model: LabelModel
    vocabulary: KeySet
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that ``text`` as a whole is toxic. Null and empty texts get the intercept-only score."""
        return _apply_text_udf(self._scores, "double")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. Each row is scored independently."""
        return docs.filter(self.score() < threshold)

    def _scores(self, terms: HashedTerms) -> np.ndarray:
        text_indices, feature_indices = _features(
            terms, self.voters.vote(terms), self.vocabulary
        )
        return _sigmoid(
            np.bincount(text_indices, self.weights[feature_indices], len(terms.texts))
            + self.weights[-1]
        )


def _minhash_signatures(texts: pa.Array) -> pa.ListArray:
    """Compute two MinHash values over each text's five-word shingles. Near-duplicates are very likely to share one."""
    words = TokenizedTexts.between_spaces(texts)
    shingle_counts = np.maximum(words.counts() - 4, 0)
    shingle_hashes = hash_ngrams(words.hashes(), 5)[
        ranges(words.firsts[:-1], shingle_counts)
    ]
    minhashes = [
        np.minimum.reduceat(
            mix(shingle_hashes + seed),
            counts_to_offsets(shingle_counts[shingle_counts > 0])[:-1],
        )
        for seed in range(2)
    ]
    return pa.ListArray.from_arrays(
        counts_to_offsets(2 * (shingle_counts > 0)),
        np.column_stack(minhashes).ravel().view(np.int64),
    )


def _sample_deduplicated(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, collapsing large near-duplicate clusters, whose terms would look discriminative."""

    def minhash_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_minhash_signatures(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    cluster_key = F.explode_outer(
        F.arrow_udf(minhash_batch, "array<long>")(sanitize_text())
    )
    members_df = write_to_staging(
        df.select(row_key().alias("row"), cluster_key.alias("family")), "families"
    )
    clusters_df = members_df.groupBy("family").agg(
        F.min("row").alias("first"), F.count("*").alias("demand")
    )
    members_df = join_salted(
        members_df,
        clusters_df.filter(f"demand >= {MIN_TOXIC_TEXTS}"),
        "family",
        "row",
        "left",
    )
    keys_df = (
        members_df.groupBy("row")
        .agg(F.expr("every(row = coalesce(first, row)) AS kept"))
        .filter("kept")
    )
    keys_df = write_to_staging(
        keys_df.select("row").orderBy("row").limit(max_rows), "examples"
    )
    return df.join(F.broadcast(keys_df), row_key() == keys_df.row, "left_semi")


def _select_discriminative_terms(
    df: DataFrame,
    get_labels: Callable[[pa.RecordBatch, HashedTerms], np.ndarray],
    base_rate: float = 0.0,
) -> np.ndarray:
    """Return the hashes of terms associated with toxic labels from ``get_labels``, most discriminative first."""

    def count_terms(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        terms = HashedTerms(batch["text"])
        hashes, text_indices, term_indices, counts = terms.uses()
        labels = get_labels(batch, terms)[text_indices]
        counts = np.minimum(counts, MAX_TERM_COUNT_PER_TEXT)
        sums = {"toxic_texts": labels, "toxic": labels * counts, "uses": counts}
        sums = {
            name: np.bincount(term_indices, weights).astype(float)
            for name, weights in sums.items()
        }
        return {"key": hashes.view(np.int64), **sums}

    ranked_terms_df = (
        df.mapInArrow(
            lambda batches: partial_sum_by_key(
                map(count_terms, split_batches_by_size(batches))
            ),
            _TERM_COUNTS_SCHEMA,
        )
        .groupBy("key")
        .agg(
            *(
                F.round(F.sum(name), 6).alias(name)
                for name in ("toxic_texts", "toxic", "uses")
            )
        )
        .filter(
            f"toxic_texts >= {MIN_TOXIC_TEXTS} AND toxic >= greatest({MIN_TOXIC_USES}, {MIN_PRECISION} * uses)"
        )
        .filter(
            f"toxic >= {base_rate}D * uses + {MIN_DEVIATIONS} * sqrt({base_rate * (1 - base_rate)}D * uses)"
        )
        .orderBy(F.expr("toxic * pow(toxic / uses, 4)").desc(), "key")
    )
    return ranked_terms_df.toArrow()["key"].to_numpy().view(np.uint64)


def _fit_labeling_functions(
    labeled_df: DataFrame, toxic_rate: float
) -> LabelingFunctions:
    """Mine discriminative words and stems, and exclude built-in lexicon words that occur mostly in non-toxic texts.

    Selection is greedy: a term is kept only if it matches toxic texts that higher-ranked terms do not yet cover.
    """
    ranked_terms = _select_discriminative_terms(
        labeled_df, lambda batch, _: batch["toxic"].to_numpy(), toxic_rate
    )
    builtin_words = hash_words(" ".join(WORD_LISTS.values()))
    candidates = KeySet(np.concatenate([ranked_terms, builtin_words]))
    matches = _apply_text_udf(
        lambda terms: _to_list_array(len(terms.texts), *terms.among(candidates)),
        "array<int>",
    )
    groups = labeled_df.groupBy(matches.alias("held"), "toxic").count().toArrow()
    matches = groups["held"].combine_chunks()
    is_toxic = groups["toxic"].to_numpy() == 1
    term_indices = matches.flatten().to_numpy()
    text_counts = groups["count"].to_numpy()
    split_points = counts_to_offsets(
        np.bincount(term_indices, minlength=len(candidates.keys))
    )[1:-1]
    groups_by_term = dict(
        zip(
            candidates.keys,
            np.split(
                matches.value_parent_indices().to_numpy()[np.argsort(term_indices)],
                split_points,
            ),
        )
    )

    coverage_by_lexicon = np.zeros((2, len(groups)), int)
    mined_terms = []
    for term in ranked_terms:
        matched = groups_by_term[term]
        coverage = coverage_by_lexicon[term & 1]
        uncovered = matched[
            is_toxic[matched] & (coverage[matched] < MIN_LEXICON_MATCHES)
        ]
        non_toxic = matched[~is_toxic[matched]]
        if text_counts[uncovered].sum() >= max(
            MIN_TOXIC_TEXTS, text_counts[non_toxic].sum() / 3
        ):
            coverage[matched] += 1
            mined_terms.append(term)
    net_non_toxic = np.where(is_toxic, -text_counts, text_counts)
    return LabelingFunctions(
        mined_terms,
        [
            word
            for word in builtin_words
            if net_non_toxic[groups_by_term[word]].sum() >= MIN_TOXIC_TEXTS
        ],
    )


def _fit_logistic(examples: pa.Table, num_features: int) -> np.ndarray:
    """Fit an L2-regularized logistic regression to sparse binary features and soft labels using AdaGrad."""
    feature_lists = examples["features"].combine_chunks()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    label_sums = examples["toxic"].to_numpy()
    text_counts = examples["texts"].to_numpy()
    weights = np.zeros(num_features + 1)
    squared_gradients = np.full(num_features + 1, 1.0)
    weights[-1] = prior_log_odds = np.log(
        (label_sums.sum() + 0.1) / ((text_counts - label_sums).sum() + 0.9)
    )
    for _ in range(STEPS):
        errors = (
            text_counts
            * _sigmoid(
                np.bincount(row_indices, weights[feature_indices], len(text_counts))
                + weights[-1]
            )
            - label_sums
        )
        gradient = np.append(
            np.bincount(feature_indices, errors[row_indices], num_features),
            errors.sum() - PENALTY * prior_log_odds,
        )
        gradient += PENALTY * weights
        squared_gradients += gradient**2
        weights -= gradient / np.sqrt(squared_gradients)
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame | None = None,
    max_labeled: int = 100_000,
    max_training: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and, optionally, ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

    Votes are aggregated over all documents. At most ``max_labeled`` labels are sampled by id hash, and the
    regression is trained on at most ``max_training`` texts. Label rows with nulls are ignored, and conflicting
    labels resolve to toxic. If ``docs`` is empty, the model gives every text a low score.
    """
    df, labeling_functions = docs.select("doc_id", sanitize_text()), LabelingFunctions()
    if labels_df is None:
        df = df.withColumn("toxic", F.lit(None).cast("int"))
    else:
        labels_df = (
            labels_df.selectExpr("doc_id", "int(toxic) AS toxic")
            .dropna()
            .groupBy("doc_id")
        )
        labels_df = (
            labels_df.agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_labeled)
        )
        labels_df = write_to_staging(labels_df, "labels")
        df = df.join(F.broadcast(labels_df), "doc_id", "left")
        toxic_rate = labels_df.agg(F.avg("toxic")).first()[0]
        labeling_functions = _fit_labeling_functions(
            _sample_deduplicated(df.filter("toxic IS NOT NULL"), max_labeled),
            toxic_rate or 0.0,
        )

    bit_masks = 1 << np.arange(len(LABELING_FUNCTION_NAMES))
    packed_votes = _apply_text_udf(
        lambda terms: labeling_functions.vote(terms) @ bit_masks, "long"
    )
    vote_patterns = (
        df.groupBy(packed_votes.alias("ballot"), F.coalesce("toxic", F.lit(-1)))
        .count()
        .collect()
    )
    vote_patterns, known_labels, counts = (
        np.array(sorted(vote_patterns), np.int64).reshape(-1, 3).T
    )
    votes = (vote_patterns[:, None] & bit_masks > 0).astype(int)
    label_model = fit_label_model(
        votes, counts, known_labels, votes[:, : len(LEXICONS)].any(axis=1)
    )

    sample_fraction = min(max_training / max(counts.sum(), 1), 1)
    sample_df = _sample_deduplicated(
        df.filter(F.pmod(row_key(), 1 << 40) < sample_fraction * (1 << 40)),
        max_training,
    ).select("text")
    vocabulary = KeySet(
        _select_discriminative_terms(
            sample_df,
            lambda _, terms: label_model.posterior(labeling_functions.vote(terms)),
        )
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            terms = HashedTerms(batch["text"])
            batch_votes = labeling_functions.vote(terms)
            features = _to_list_array(
                len(batch), *_features(terms, batch_votes, vocabulary)
            )
            yield pa.record_batch(
                {"features": features, "toxic": label_model.posterior(batch_votes)}
            )

    examples_df = (
        sample_df.mapInArrow(featurize, "features array<int>, toxic double")
        .groupBy("features")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    weights = _fit_logistic(
        examples_df.toArrow(), len(LABELING_FUNCTION_NAMES) + len(vocabulary.keys)
    )
    return ToxicityModel(labeling_functions, label_model, vocabulary, weights)
