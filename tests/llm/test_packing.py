"""Test that packed sequences round-trip token ids, and compare the cutting-stock plan with exhaustive search."""

import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import jobs
from forecourt.llm.cutting_stock import find_best_pattern, plan_bins, solve_relaxation
from forecourt.llm.packing import assemble_sequences, tokenize_and_chunk, place
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, text
from tests.support import to_pandas_df, load


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = jobs.TOKENIZER_FILE) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = (
        tokenizer.encode(content or "", add_special_tokens=False) for content in texts
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def test_column_generation_beats_first_fit():
    # First-fit decreasing needs 11 bins for every 9 in the optimal packing.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert solve_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(900)
    assert sum(num_bins for _, num_bins in plan_bins(sizes, demand, 100)) == 900


@settings(deadline=None)
@given(st.dictionaries(st.integers(2, 20), st.floats(-1, 1), min_size=1, max_size=4))
def test_knapsack_finds_highest_value_pattern(price_by_size):
    sizes = np.array(list(price_by_size))
    prices = np.array(list(price_by_size.values()))
    patterns = np.array(
        list(itertools.product(*(range(20 // size + 1) for size in sizes)))
    )
    best_pattern = find_best_pattern(sizes, prices, 20)
    assert best_pattern @ sizes <= 20
    assert best_pattern @ prices == pytest.approx(
        (patterns[patterns @ sizes <= 20] @ prices).max(), abs=1e-6
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**10), min_size=1))
def test_plans_satisfy_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = list(plan_bins(sizes, demand, 64))
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()
    assert sum(num_bins for _, num_bins in plan) <= solve_relaxation(sizes, demand, 64)[
        1
    ].sum() + len(sizes)


def test_job_packs_every_token_once_with_little_padding(spark, samples):
    docs = load(samples, "documents")
    chunks = to_pandas_df(jobs.pack_documents(spark, samples), "doc_id", "start")
    ids_by_doc = dict(zip(docs.doc_id, reference_token_ids(docs.text)))
    assert (4 * chunks.groupby("doc_id").length.sum()).to_dict() == {
        doc_id: len(token_bytes) for doc_id, token_bytes in ids_by_doc.items()
    }
    assert (chunks.groupby("doc_id").length.cumsum() - chunks.length).equals(
        chunks.start
    )
    for chunk in chunks.itertuples():
        token_bytes = ids_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            token_bytes[4 * chunk.start :][: 4 * chunk.length]
        )
        assert 4 * chunk.doc_tokens == len(token_bytes)

    chunks = chunks.sort_values(["sequence_id", "offset"])
    assert (chunks.groupby("sequence_id").length.cumsum() - chunks.length).equals(
        chunks.offset
    )
    seq_lengths = chunks.groupby("sequence_id").length.sum()
    assert (
        list(seq_lengths.index) == list(range(len(seq_lengths)))
        and 0.99 * 4096 < seq_lengths.mean()
        and seq_lengths.max() <= 4096
    )


@pytest.mark.parametrize(
    "name, by_words", [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_round_trip_edge_case_rows(documents, name, by_words):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, text(1, 20_000)),
        (2, "it's a|b || 'll ́e ΟΔΟΣ"),
        *((n, "copy") for n in range(3, 900)),
    ]
    placements = place(
        tokenize_and_chunk(documents(*rows), tokenizer_file(name), 2, 64, by_words),
        64,
        step=1,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placements, 7, 64).collect()
    }
    assert all(
        row.ids[4 * row.tokens :] == b"\7\0\0\0" * (64 - row.tokens)
        for row in sequences.values()
    )
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start,
            bytes(
                sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
            ),
        )
        for chunk in placements.collect()
    )
    assert actual == Counter(
        (doc_id, byte_offset // 4, ids[byte_offset : byte_offset + 256])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids((row[1] for row in rows), name)
        )
        for byte_offset in range(0, len(ids), 256)
    )


def test_empty_table_and_only_empty_texts(documents):
    assert jobs.build_packing_plan(documents()).count() == 0
    assert [
        chunk.length
        for chunk in jobs.build_packing_plan(documents((1, None))).collect()
    ] == [1]


@pytest.mark.parametrize("length", ["11 + pmod(hash(id), 21)", "3"])
def test_short_documents_pack_into_minimum_number_of_sequences(spark, length):
    placements = to_pandas_df(
        place(
            spark.range(20_000).selectExpr(
                "id AS doc_id", "0 AS start", f"{length} AS length"
            )
        )
    )
    seq_lengths = placements.groupby("sequence_id").length.sum()
    assert (
        len(placements) == 20_000
        and seq_lengths.max() <= 4096
        and len(seq_lengths) == -(-seq_lengths.sum() // 4096)
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_plans_are_within_one_bin_of_exhaustive_search(lengths):
    def find_min_bins(remaining: list[int], bins: tuple[int, ...]) -> int:
        if not remaining:
            return len(bins)
        feasible_bins = {
            used: index
            for index, used in enumerate((*bins, 0))
            if used + remaining[0] <= 20
        }
        choices = (
            (*bins[:index], used + remaining[0], *bins[index + 1 :])
            for used, index in feasible_bins.items()
        )
        return min(find_min_bins(remaining[1:], choice) for choice in choices)

    plan = plan_bins(*np.unique(lengths, return_counts=True), 20)
    assert 0 <= sum(num_bins for _, num_bins in plan) - find_min_bins(lengths, ()) <= 1
