"""Tests for the class-based language model's counts, probabilities and word clustering."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import jobs
from forecourt.llm.class_model import (
    END,
    aggregate_class_bigrams,
    exchange,
    fit_class_model,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, in_fold, split_words, text
from tests.support import to_pandas_df, load


def reference_base_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for content in train_texts for token in [*split_words(content), None]
    )
    total = counts.total() + len(counts) + 1
    counts_per_doc = (
        [counts[token] for token in [*split_words(content), None]] for content in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / total) for n in freqs),
        )
        for freqs in counts_per_doc
    ]


def test_job_counts_exactly_and_beats_unigrams_on_held_out_texts(spark, samples):
    docs = load(samples, "documents").sort_values("doc_id", ignore_index=True)
    result = to_pandas_df(jobs.score_with_class_model(spark, samples), "doc_id")
    assert result.held_out.tolist() == [in_fold(doc_id, 7) for doc_id in docs.doc_id]
    expected = reference_base_scores(docs.text[~result.held_out], docs.text)
    np.testing.assert_allclose(
        result[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (
        0.95 * result.base_score[result.held_out].sum()
        < result.score[result.held_out].sum()
        < 0
    )


def test_exchange_converges_to_local_optimum():
    symbols = np.random.default_rng(1).zipf(1.3, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (symbols, np.roll(symbols, 1)), 1)

    def log_likelihood(class_of: np.ndarray) -> float:
        class_bigrams = aggregate_class_bigrams(bigrams, class_of, 4)
        return sum(n * math.log(n) for n in class_bigrams.flat if n) - 2 * sum(
            n * math.log(n) for n in class_bigrams.sum(1) if n
        )

    assignment = exchange(bigrams, 4, 50, alone=0)
    neighbours = (
        np.where(np.arange(14) == symbol, new_class, assignment)
        for symbol in range(1, 14)
        for new_class in (1, 2, 3)
    )
    assert max(map(log_likelihood, neighbours)) <= log_likelihood(assignment) + 1e-6


def test_classes_match_parts_of_speech_and_probabilities_sum_to_one(documents):
    rng = random.Random(2)
    parts_of_speech = [["the", "a"], ["cat", "dog", "fox"], ["runs", "sits", "naps"]]
    model = fit_class_model(
        documents(
            *((n, " ".join(map(rng.choice, parts_of_speech))) for n in range(3000))
        ),
        classes=8,
    )
    classes = [set(model.classes_of(words)) for words in parts_of_speech]
    assert sum(map(len, classes)) == len(set().union(*classes))

    scores = to_pandas_df(
        model.score(documents((1, "THE cat runs"), (2, "runs cat the"))), "doc_id"
    )
    assert scores.score[0] == pytest.approx(math.log10(1 / 18), abs=0.15)
    assert scores.score[1] < scores.score[0] - 5 and scores.base_score[
        0
    ] == pytest.approx(scores.base_score[1])

    local_model = model.local
    weights = np.concatenate([model.unseen, [1], local_model.common_counts])
    assert local_model.class_of[END] == 0
    symbols = np.append(np.arange(END + 1), local_model.lexicon.symbols)
    np.testing.assert_allclose(
        10 ** local_model.steps[:, local_model.class_of[symbols]] @ weights, 1
    )


def test_edge_case_scores_match_for_joined_and_broadcast_counts(documents):
    train_rows = [*EDGE_CASE_DOCUMENTS, (1, text(1, 30_000))]
    rows = [*train_rows, (2, text(2, 500) + " never seen")]
    results = [
        to_pandas_df(
            fit_class_model(documents(*train_rows), 8, 10, common_words).score(
                documents(*rows)
            ),
            "base_score",
        )
        for common_words in (100, 10**6)
    ]
    expected = sorted(
        reference_base_scores([row[1] for row in train_rows], [row[1] for row in rows]),
        key=lambda row: row[2],
    )
    for result in results:
        np.testing.assert_allclose(
            result[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
        )
    np.testing.assert_allclose(*(sorted(result.score) for result in results))


@pytest.mark.parametrize("common_words", [100, 10**6])
def test_all_frequent_words_are_clustered_by_context(documents, common_words):
    # All 3,000 synthetic words share a suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = (
        [f"{prefix}{n}xx" for n in range(1500)] for prefix in ("noun", "verb")
    )
    rows = [
        (n, f"the {nouns[n % 1500]} will {verbs[(n + n // 1500) % 1500]}")
        for n in range(8 * 1500)
    ]
    model = fit_class_model(documents(*rows), classes=8, common_words=common_words)
    assert set(model.classes_of(nouns)).isdisjoint(model.classes_of(verbs))
    scores = to_pandas_df(model.score(documents(*rows[:1500])), "doc_id")
    np.testing.assert_allclose(scores.score, math.log10(1 / 1500**2), atol=0.2)


def test_distributed_sweeps_converge_to_local_optimum(documents):
    words = [f"w{word_id}" for word_id in np.random.default_rng(1).zipf(1.3, 3000) % 14]
    model = fit_class_model(
        documents((1, " ".join(words))), classes=4, seed_words=2, sweeps=50
    )
    assignment = dict(zip(sorted(set(words)), model.classes_of(sorted(set(words)))))

    def log_likelihood(class_of: dict) -> float:
        sequence = [0, *map(class_of.get, words), 0]
        bigrams = Counter(zip(sequence, sequence[1:]))
        unigrams = Counter(sequence[1:])
        return sum(n * math.log(n) for n in bigrams.values()) - 2 * sum(
            n * math.log(n) for n in unigrams.values()
        )

    assert (
        max(
            log_likelihood(assignment | {word: new_class})
            for word in assignment
            for new_class in (1, 2, 3)
        )
        <= log_likelihood(assignment) + 1e-6
    )


def test_scores_match_reference_regardless_of_block_layout(documents, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"w{word_id}" for word_id in range(60)]
    # Skewed input: one word accounts for a third of all tokens and often follows itself.
    tokenized_docs = [
        rng.choices(vocabulary, [30] + [1] * 59, k=rng.randint(0, 40))
        for _ in range(200)
    ]
    docs = documents(*enumerate(map(" ".join, tokenized_docs)))
    baseline_model = fit_class_model(docs, classes=5, seed_words=3, sweeps=1)
    for name, value in {"BLOCK_SYMBOLS": 16, "PAGE_BLOCKS": 5, "FAN_OUT": 3}.items():
        monkeypatch.setattr(f"forecourt.llm.word_bigrams.{name}", value)
    paged_model = fit_class_model(
        docs, classes=5, seed_words=3, common_words=0, sweeps=1
    )
    class_of = dict(zip(vocabulary, paged_model.classes_of(vocabulary)))
    assert list(class_of.values()) == baseline_model.classes_of(vocabulary)

    word_counts = Counter(word for words in tokenized_docs for word in words)
    class_bigrams = np.zeros((5, 5))
    class_sequences = [[0, *map(class_of.get, words), 0] for words in tokenized_docs]
    for sequence in class_sequences:
        np.add.at(class_bigrams, (sequence[:-1], sequence[1:]), 1)
    emission_totals = class_bigrams.sum(axis=1) + np.bincount(
        paged_model.local.class_of[: END + 1], minlength=5
    )
    transitions = (class_bigrams + 32 * emission_totals / emission_totals.sum()) / (
        class_bigrams.sum(axis=1, keepdims=True) + 32
    )
    expected = [
        np.log10(transitions[sequence[:-1], sequence[1:]]).sum()
        + sum(
            math.log10(word_counts[word] / emission_totals[class_of[word]])
            for word in words
        )
        for words, sequence in zip(tokenized_docs, class_sequences)
    ]
    np.testing.assert_allclose(
        to_pandas_df(paged_model.score(docs), "doc_id").score, expected
    )


def test_empty_tables(documents):
    model = fit_class_model(documents())
    scores = to_pandas_df(model.score(documents((1, "two words"), (2, None))), "doc_id")
    assert scores.n_tokens.tolist() == [3, 1] and scores.n_known.tolist() == [0, 0]
    assert np.isfinite(scores.score).all() and model.score(documents()).count() == 0
