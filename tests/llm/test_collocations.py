"""Test count transducers, n-gram counts and collocations against Counter-based references. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jobs, transducers
from forecourt.llm.collocations import mine_collocations, score_phrases
from forecourt.llm.ngram_counts import NgramCounts, count_ngrams
from forecourt.llm.transducers import Paths, Transducer, union
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import load, collect_sorted_tuples

SEQUENCES = st.lists(
    st.sampled_from(["a", "b", "ab", "é", "😀", "￿"]), min_size=1, max_size=3
).map(tuple)
COUNTS = st.dictionaries(
    SEQUENCES, st.integers(1, 3) | st.just(2**40), min_size=1, max_size=60
)
TEXT_SCHEMA = "lang string, text string"


def build_paths(counts: dict[tuple, int], depth: int = 3) -> Paths:
    paths = Paths.of_lists(pa.array(map(list, counts)), depth)
    return Paths(paths.symbols, paths.labels, np.array(list(counts.values()))).summed()


def listed(paths: Paths) -> list[tuple[tuple, int]]:
    decoded_paths = (
        tuple(paths.symbols[label].as_py() for label in path if label)
        for path in paths.labels.T.tolist()
    )
    return list(zip(decoded_paths, paths.weights.tolist()))


def reference_counts(rows, max_words: int = 3) -> Counter:
    counts = Counter()
    for lang, content in rows:
        root = " und" if lang is None else f" {lang}"
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (content or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update((root, *words[start:stop]) for stop in stops)
    return counts


def reference_ranking(
    rows, max_words: int = 3, min_count: int = 10, top: int | None = None
) -> list[tuple]:
    counts = reference_counts(rows, max_words)
    ranking = []
    for root in sorted({path[0] for path in counts}):
        candidates = {
            path[1:]: freq
            for path, freq in counts.items()
            if path[0] == root and len(path) > 2 and freq >= min_count
        }
        subsumed = {
            phrase[start:stop]
            for phrase, freq in candidates.items()
            for start in range(len(phrase))
            for stop in range(start + 2, len(phrase) + (start > 0))
            if 100 * freq >= 50 * candidates[phrase[start:stop]]
        }
        scored = []
        for words in candidates.keys() - subsumed:
            freq, splits = candidates[words], range(1, len(words))
            split_counts = [
                (counts[root, *words[:split]], counts[root, *words[split:]])
                for split in splits
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    " ".join(words),
                    freq,
                    left,
                    right,
                    counts[(root,)],
                    10**6 * freq * freq // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranking += [(root[1:], rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return ranking


@pytest.fixture(scope="module")
def chatter() -> list[tuple]:
    """Return rows with a small vocabulary, edge-case language codes and texts, and one phrase in a third of the rows."""
    rng = random.Random(3)
    words = [
        "Of",
        "the",
        "the",
        "É",
        "é",
        "new york",
        "new york city",
        "a\xa0b",
        "\x00",
        "😀",
        "￿",
        ",",
        "\t",
        "\r",
    ]
    languages = ["en", "en", "", None, "und", "the"]
    rows = [
        (rng.choice(languages), " ".join(rng.choices(words, k=rng.randint(0, 60))))
        for _ in range(200)
    ]
    return [
        *rows,
        *[("en", "la la la la. la")] * 100,
        *(("odd", content) for _, content in EDGE_CASE_DOCUMENTS * 3),
    ]


@settings(deadline=None)
@given(COUNTS, st.integers(1, 70))
def test_transducer_is_minimal_for_any_run_size(counts, run_size):
    transducer = Transducer.from_bytes(
        Transducer.build(build_paths(counts), run_size).to_bytes()
    )
    assert listed(transducer.paths()) == sorted(counts.items())
    padded = {(*path, "", "")[:3]: count for path, count in counts.items()}
    for depth, layer in enumerate(transducer.layers):
        suffix_sets = {
            frozenset(
                (path[depth:], count)
                for path, count in padded.items()
                if path[:depth] == base_path[:depth]
            )
            for base_path in padded
        }
        assert len(layer.degrees) == len(suffix_sets)


@settings(deadline=None)
@given(COUNTS, COUNTS)
def test_union_sums_counts_and_composition_looks_them_up(left, right):
    fsts = [Transducer.build(build_paths(counts)) for counts in (left, right)]
    assert listed(union([fst.paths() for fst in fsts])) == sorted(
        (Counter(left) + Counter(right)).items()
    )
    doubling_fst = Transducer.build(build_paths(dict.fromkeys(left, 2)))
    assert doubling_fst.compose(fsts[1]).tolist() == [
        2 * right.get(path, 0) for path in sorted(left)
    ]


def test_hash_collisions_do_not_merge_distinct_states(monkeypatch):
    monkeypatch.setattr(transducers, "mix", np.zeros_like)
    counts = {("a", "x"): 1, ("b", "y"): 1, ("c", "x"): 2, ("d", "x"): 1, ("d", "y"): 1}
    assert listed(Transducer.build(build_paths(counts)).paths()) == sorted(
        counts.items()
    )


def test_paths_sort_when_labels_overflow_a_single_integer_key():
    labels = np.random.default_rng(0).integers(1, 5_000, (8, 4_000)).astype(np.int32)
    paths = Paths(
        pa.array([]), np.hstack([labels, labels]), np.ones(8_000, int)
    ).summed()
    assert paths.labels.T.tolist() == sorted(labels.T.tolist()) and set(
        paths.weights
    ) == {2}


def test_job_matches_reference_ranking(spark, samples):
    rows = load(samples, "documents")[["lang", "text"]].values
    result = jobs.rank_collocations(spark, samples)
    assert result.schema.simpleString().count("bigint") == 6
    assert collect_sorted_tuples(result) == reference_ranking(rows, top=2_000)


@pytest.mark.parametrize("shard_bytes, fan_out", [(1 << 20, 256), (1_500, 3)])
def test_counts_and_lookups_are_independent_of_range_partitioning(
    table, chatter, shard_bytes, fan_out
):
    rows = [row for row in chatter if len(row[1] or "") < 1_000]
    counts = count_ngrams(table(TEXT_SCHEMA, *rows), 3, 1, shard_bytes, fan_out)
    expected = reference_counts(rows)
    assert collect_sorted_tuples(counts.entries()) == sorted(
        (list(path), count) for path, count in expected.items()
    )
    assert (counts.table.count() > fan_out**2) == (fan_out == 3)

    lookup_paths = [
        *list(expected)[::7],
        *[(" en", "la")] * 300,
        ("\x01",),
        (" en", "unseen"),
        (" zz", "of", "the"),
    ]
    requests = table("id int, path array<string>", *enumerate(map(list, lookup_paths)))
    actual = counts.look_up(requests, ["id"], batch=50).select("id", "count")
    assert collect_sorted_tuples(actual) == [
        (request_id, expected[path]) for request_id, path in enumerate(lookup_paths)
    ]


@pytest.mark.parametrize("max_words, min_count, top", [(3, 3, None), (5, 2, 40)])
def test_edge_case_texts_ties_and_longer_phrases(
    table, chatter, max_words, min_count, top
):
    docs = table(TEXT_SCHEMA, *chatter).selectExpr(
        "*", "1 AS path", "2 AS count", "3 AS root", "4 AS rank", "5 AS bytes"
    )
    actual = collect_sorted_tuples(
        mine_collocations(docs, max_words, min_count, top=top)
    )
    assert actual == reference_ranking(chatter, max_words, min_count, top)
    assert {row[0] for row in actual} == {"", "en", "und", "the", "odd"}


def test_scores_are_exact_beyond_64_bits(table):
    freq = 3 * 10**15 - 1
    left = 3 * 10**15
    right = 6 * 10**15 - 1
    counts = {
        (" en",): 10**16,
        (" en", "x"): left,
        (" en", "y"): right,
        (" en", "x", "y"): freq,
    }
    shards_df = table(
        "first array<string>, transducer binary",
        ([" en"], Transducer.build(build_paths(counts)).to_bytes()),
    )
    assert (
        score_phrases(NgramCounts(shards_df, 2)).first().score
        == 10**6 * freq * freq // (left * right)
        == 499_999
    )


def test_tables_without_words_or_languages(documents):
    assert (
        collect_sorted_tuples(mine_collocations(documents()))
        == collect_sorted_tuples(mine_collocations(documents((1, None), (2, "?"))))
        == []
    )
    actual = collect_sorted_tuples(
        mine_collocations(documents((1, "Ad hoc, ad hoc"), (None, "ad")), min_count=2)
    )
    assert actual == [("und", 1, "ad hoc", 2, 3, 2, 5, 666_666)]
