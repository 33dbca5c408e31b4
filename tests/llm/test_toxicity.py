"""Test the weakly supervised toxicity model, evaluating it on held-out labels."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import jobs
from forecourt.llm.label_model import fit_label_model
from forecourt.llm.toxicity import (
    PENALTY,
    ToxicityModel,
    _fit_logistic,
    _select_discriminative_terms,
    fit_toxicity,
)
from forecourt.llm.toxicity_voters import (
    SECOND_PERSON_PRONOUNS,
    LABELING_FUNCTION_NAMES,
    WORD_LISTS,
    HashedTerms,
    LabelingFunctions,
    hash_words,
)
from forecourt.llm.words import KeySet
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, in_fold, generate_words, text
from tests.support import to_pandas_df, load, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def corpus(toxic_words: list[str]) -> list[tuple[int, str]]:
    """Generate synthetic documents, appending three words sampled from ``toxic_words`` to every seventh."""
    rng = random.Random(1)
    return [
        (
            n,
            " ".join(
                generate_words(n, 80) + rng.choices(toxic_words, k=3 * (n % 7 == 0))
            ),
        )
        for n in range(1400)
    ]


def test_label_model_recovers_accuracies_and_dependency():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    vote_rates = np.array([[0.05, 0.1, 0.3, 0.2], [0.9, 0.7, 0.3, 0.8]])
    votes = rng.random((len(y_true), 4)) < vote_rates[y_true * 1]
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)]) * 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), -1), patterns[:, :2].mean(axis=1)
    )
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.mean(axis=1) > 0.5) == y_true
    ).mean() + 0.04
    assert model.accuracies().argmax() == 0 and model.accuracies().argmin() == 2
    assert model.correlations()[3, 4] > 0.9 and abs(model.correlations()[0, 2]) < 0.05
    assert model.parents[4] == 3 or model.parents[3] == 4


def test_job_is_accurate_on_held_out_labels_without_leakage(spark, samples, tmp_path):
    labels = load(samples, "labels")
    scored = to_pandas_df(jobs.score_toxicity(spark, samples), "doc_id")
    assert scored.held_out.tolist() == [in_fold(doc_id, 4) for doc_id in scored.doc_id]
    holdout = scored[scored.held_out].merge(labels)
    assert (
        holdout.predicted == holdout.toxic
    ).mean() > 0.98 and holdout.toxic.sum() > 5

    labels.loc[[in_fold(doc_id, 4) for doc_id in labels.doc_id], "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    load(samples, "documents").assign(lang="x", source="y").to_parquet(
        tmp_path / "documents.parquet"
    )
    np.testing.assert_allclose(
        to_pandas_df(jobs.score_toxicity(spark, str(tmp_path)), "doc_id").score,
        scored.score,
    )


def test_learns_unlisted_words_from_labels_despite_near_duplicates(documents, table):
    rows = corpus(["zorgul", "zorgat", "hwifft", "jjunko"])
    near_duplicates = [(n, f"{rows[0][1]} harmless {n}") for n in range(2000, 2700)]
    labels = (
        [(n, int(n % 7 == 0)) for n in range(900)]
        + [(n, 1) for n, _ in near_duplicates]
        + [(None, 1), (5, None), (0, 0)]
    )
    model = fit_toxicity(
        documents(*rows, *near_duplicates, *EDGE_CASE_DOCUMENTS),
        table(LABEL_SCHEMA, *labels),
    )

    long_text = text(1, 30_000)
    clean_rows = [
        *EDGE_CASE_DOCUMENTS,
        *(row for row in rows[900:] if row[0] % 7),
        (1, long_text),
        (2, "harmless, harmless"),
    ]
    docs = documents(
        *clean_rows,
        *(row for row in rows[900:] if row[0] % 7 == 0),
        (3, f"{long_text} zorgul hwifft jjunko"),
    )
    assert collect_sorted_tuples(model.drop_toxic(docs)) == collect_sorted_tuples(
        documents(*clean_rows)
    )


def test_labels_override_word_list_false_positive(documents, table):
    rows = [
        (n, f"{content} garbage garbage" if n % 5 == 0 else content)
        for n, content in corpus(["idiot", "scum"])
    ]
    model = fit_toxicity(
        documents(*rows),
        table(LABEL_SCHEMA, *((n, int(n % 7 == 0)) for n in range(300))),
    )
    assert [
        row[0] for row in collect_sorted_tuples(model.drop_toxic(documents(*rows)))
    ] == [n for n in range(1400) if n % 7]


def test_trains_without_labels_on_small_sample(documents):
    docs = documents(*corpus(["idiot", "moron", "scum", "vile"]))
    filtered_df = fit_toxicity(docs, max_training=700).drop_toxic(docs)
    assert [row[0] for row in collect_sorted_tuples(filtered_df)] == [
        n for n in range(1400) if n % 7
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_non_toxic_corpus_produces_low_scores(documents, table, rows):
    model = fit_toxicity(documents(*rows), table(LABEL_SCHEMA))
    assert all(
        0 <= score < 0.3
        for (score,) in documents(*EDGE_CASE_DOCUMENTS).select(model.score()).collect()
    )


def test_selects_all_discriminative_terms_without_limit(documents):
    # Use synthetic words as placeholders for toxic terms.
    toxic_text = " ".join(f"bad{i}" for i in range(9000))
    texts_df = documents(*((n, toxic_text) for n in range(8))).select("text")
    terms = _select_discriminative_terms(texts_df, lambda batch, _: np.ones(len(batch)))
    assert len(terms) >= 9000 and np.isin(hash_words(toxic_text), terms).all()


def reference_votes(content: str, mined_word: str) -> list[int]:
    words = re.findall(r"[^\W_]+", content.lower())
    word_lists = {name: terms.split() for name, terms in WORD_LISTS.items()}
    hits = [
        pos
        for pos, word in enumerate(words)
        if word in [mined_word, *itertools.chain(*word_lists.values())]
    ]
    is_frequent = len(hits) > 1 + len(words) / 300
    votes = {
        **{
            name: not set(words).isdisjoint(terms) for name, terms in word_lists.items()
        },
        "mined_word": is_frequent and mined_word in words,
        "mined_stem": False,
        "repeated": len(hits) > 1,
        "varied": is_frequent and len({words[pos] for pos in hits}) > 1,
        "dense": len(hits) > max(len(words) / 100, 1),
        "addressed": any(
            set(words[max(pos - 3, 0) : pos]) & set(SECOND_PERSON_PRONOUNS.split())
            for pos in hits
        ),
        "masked": bool(re.search(r"[a-z]\*[a-z]", content.lower())),
        "shouting": len(re.findall("[A-Z]", content))
        > (len(content.encode()) + 1) / 3 + 4,
        "exclaiming": content.count("!") > len(words) / 10 + 2,
    }
    return [int(votes[name]) for name in LABELING_FUNCTION_NAMES]


def test_votes_and_scores_match_reference(documents):
    rng = random.Random(4)
    trigger_tokens = (
        "idiot SCUM scum crap kill zorgul you tú f*ck * !!! STOP! LOUDLY".split()
    )
    texts = [
        " ".join(generate_words(n, n % 4 * n) + rng.choices(trigger_tokens, k=n % 9))
        for n in range(300)
    ]
    votes = np.array([reference_votes(content, "zorgul") for content in texts])
    labeling_functions = LabelingFunctions(hash_words("zorgul"))
    assert (
        labeling_functions.vote(HashedTerms(pa.array(texts))).tolist() == votes.tolist()
        and votes.any(axis=0).sum() == len(LABELING_FUNCTION_NAMES) - 1
    )

    weights = np.random.default_rng(0).normal(size=len(LABELING_FUNCTION_NAMES) + 2)
    model = ToxicityModel(labeling_functions, None, KeySet(hash_words("stop")), weights)
    margins = (
        np.column_stack([votes, ["STOP" in content for content in texts], np.ones(300)])
        @ weights
    )
    scored = to_pandas_df(
        documents(*enumerate(texts)).select("doc_id", model.score().alias("chance")),
        "doc_id",
    )
    np.testing.assert_allclose(scored.chance, 1 / (1 + np.exp(-margins)))


def test_posteriors_match_empirical_frequencies_of_labelled_votes():
    rng = np.random.default_rng(1)
    y_true = (rng.random(200_000) < 0.4) * 1
    votes = rng.random((len(y_true), 2)) < np.array([[0.2, 0.3], [0.8, 0.6]])[y_true]
    votes = np.column_stack([votes, votes[:, 1] ^ (rng.random(len(y_true)) < 0.1)]) * 1
    patterns, counts = np.unique(
        np.column_stack([votes, y_true]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns[:, :3], counts, patterns[:, 3], patterns[:, 3])

    def joint_probability(pattern: np.ndarray, label: int) -> float:
        first_matches, second_matches, third_matches = (
            votes[y_true == label] == pattern
        ).T
        return math.prod(
            mask.mean()
            for mask in (
                y_true == label,
                first_matches,
                second_matches,
                third_matches[second_matches],
            )
        )

    expected = [
        joint_probability(pattern, 1)
        / (joint_probability(pattern, 0) + joint_probability(pattern, 1))
        for pattern in patterns[:, :3]
    ]
    np.testing.assert_allclose(model.posterior(patterns[:, :3]), expected, rtol=1e-3)


def test_logistic_regression_matches_newtons_method():
    design_matrix = np.array([[*row, 1] for row in itertools.product((0, 1), repeat=3)])
    toxic_counts = np.array([1, 8, 3, 15, 9.5, 18, 12, 19.5])
    text_counts = np.full(8, 20)
    examples = pa.table(
        {
            "features": [np.flatnonzero(row[:3]) for row in design_matrix],
            "toxic": toxic_counts,
            "texts": text_counts,
        }
    )
    weights = prior_mean = np.array(
        [
            0,
            0,
            0,
            np.log(
                (toxic_counts.sum() + 0.1) / ((text_counts - toxic_counts).sum() + 0.9)
            ),
        ]
    )
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (
            text_counts * probabilities * (1 - probabilities)
        ) @ design_matrix + PENALTY * np.eye(4)
        gradient = (
            text_counts * probabilities - toxic_counts
        ) @ design_matrix + PENALTY * (weights - prior_mean)
        weights = weights - np.linalg.solve(hessian, gradient)
    np.testing.assert_allclose(_fit_logistic(examples, 3), weights, atol=0.02)
