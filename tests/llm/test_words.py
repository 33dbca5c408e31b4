"""Test the vectorised word helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import words as helpers
from forecourt.llm.words import KeySet, TokenizedTexts, iter_text_slices, hash_ngrams

TEXTS = st.lists(st.text("ab \n\t\x00é😀", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_offsets_and_hashes_match_regex_tokenization(texts):
    words = TokenizedTexts.between_spaces(pa.array(["skipped", *texts])[1:])
    matches = [match for text in texts for match in re.finditer(r"[^ \n\t]+", text)]
    assert words.strings().to_pylist() == [match[0] for match in matches]
    assert words.code_points(words.starts, words.owners()).tolist() == [
        match.start() for match in matches
    ]
    hash_word_pairs = set(zip(words.hashes(), (match[0] for match in matches)))
    assert (
        len(hash_word_pairs)
        == len(set(words.hashes()))
        == len({match[0] for match in matches})
    )


def test_normalisation_lowercases_and_strips_punctuation():
    words = TokenizedTexts.normalised(pa.array(["«ÉTÉ» don’t😀stop_2X", ""]))
    assert words.strings().to_pylist() == ["été", "don", "t", "stop", "2x"]
    assert words.counts().tolist() == [5, 0]


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 9))
def test_ngram_hashes_match_only_for_equal_ngrams(values, length):
    ngrams = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    hashes = hash_ngrams(helpers.mix(np.array(values, np.uint64) + 1), length)
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_key_set_finds_exactly_its_keys(keys, other_keys):
    lookup_keys = [*keys, *other_keys]
    sorted_keys = sorted(keys)
    indices = KeySet(np.array(sorted_keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert indices.tolist() == [
        sorted_keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


def test_slices_do_not_split_texts():
    texts = pa.array(["aaaa", "", "b" * 30, "cc", "d"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 10)
    ] == [["aaaa", "", "b" * 30], ["cc", "d"]]


def test_partial_sums_are_correct_across_flushes(monkeypatch):
    monkeypatch.setattr(helpers, "BYTES_PER_FLUSH", 48)
    batches = [{"key": np.array([1, 2]), "n": np.array([1, 10])}] * 5
    partial_sums = pa.Table.from_batches(
        helpers.partial_sum_by_key(batches)
    ).to_pandas()
    assert len(partial_sums) == 6
    assert partial_sums.groupby("key").n.sum().to_dict() == {1: 5, 2: 50}
