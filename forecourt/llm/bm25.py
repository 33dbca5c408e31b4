"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np

from forecourt.llm.words import KeySet, counts_to_offsets, ranges

K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 32


class Bm25Index:
    """An inverted index over ``entries``, each an array of term hashes.

    Scores are normalized by each entry's score against itself, so one threshold works for entries of any length.
    """

    def __init__(
        self, entries: Sequence[np.ndarray], block_size: int = POSTINGS_PER_BLOCK
    ) -> None:
        hashes = np.concatenate(entries)
        lengths = np.array(list(map(len, entries)))
        self.terms = KeySet(hashes)
        pairs = self.terms.find(hashes) * np.int64(len(entries)) + np.repeat(
            np.arange(len(entries)), lengths
        )
        pairs, term_freq = np.unique_counts(pairs)
        term_ids, self.entry = np.divmod(pairs, len(entries))

        doc_freq = np.bincount(term_ids)
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths[self.entry] / lengths.mean())
        weight = idf[term_ids] * term_freq * (K1 + 1) / (term_freq + length_norm)
        self.weight = weight / np.bincount(self.entry, weight)[self.entry]

        self.first_posting = counts_to_offsets(doc_freq)
        self.term_max = np.maximum.reduceat(self.weight, self.first_posting[:-1])
        n_blocks = -(-doc_freq // block_size)
        self.first_block = counts_to_offsets(n_blocks)
        block_starts = np.repeat(
            self.first_posting[:-1], n_blocks
        ) + block_size * ranges(n_blocks * 0, n_blocks)
        self.block_max = np.maximum.reduceat(self.weight, block_starts)
        self.block_last = np.maximum.reduceat(self.entry, block_starts)

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (entry, score) for each entry scoring at least ``threshold``.

        ``term_ids`` must be distinct indices into ``self.terms``.
        """
        cursors = self._seek(term_ids, 0)
        while True:
            cursors.sort()
            pivot = bisect_left(
                list(accumulate(self.term_max[term] for _, term, _ in cursors)),
                threshold,
            )
            if pivot == len(cursors):
                return
            candidate = cursors[pivot][0]
            lead_terms = [term for entry, term, _ in cursors if entry <= candidate]
            tail_cursors = cursors[len(lead_terms) :]
            blocks = [
                block
                for _, block in self._locate(
                    self.block_last, self.first_block, lead_terms, candidate
                )
            ]
            if self.block_max[blocks].sum() >= threshold:
                score = sum(
                    weight
                    for entry, _, weight in self._seek(lead_terms, candidate)
                    if entry == candidate
                )
                if score >= threshold:
                    yield int(candidate), float(score)
                next_entry = candidate + 1
            else:
                next_entry = min(
                    [
                        self.block_last[blocks].min() + 1,
                        *(entry for entry, _, _ in tail_cursors[:1]),
                    ]
                )
            cursors = self._seek(lead_terms, next_entry) + tail_cursors

    @staticmethod
    def _locate(
        values: np.ndarray, offsets: np.ndarray, term_ids: Iterable[int], entry: int
    ) -> Iterator[tuple]:
        """Yield (term, index) for each term's first value at or after ``entry``, skipping exhausted lists."""
        for term in term_ids:
            index = bisect_left(values, entry, offsets[term], offsets[term + 1])
            if index < offsets[term + 1]:
                yield term, index

    def _seek(
        self, term_ids: Iterable[int], entry: int
    ) -> list[tuple[int, int, float]]:
        postings = self._locate(self.entry, self.first_posting, term_ids, entry)
        return [
            (self.entry[posting], term, self.weight[posting])
            for term, posting in postings
        ]
