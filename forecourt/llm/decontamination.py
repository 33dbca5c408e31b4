"""Detect benchmark items in training documents using BM25 retrieval per passage, followed by an overlap check.

Terms are word n-grams, ignoring case and punctuation; in scripts without spaces each character counts as a word. Items
are indexed in segments. Passages are two segments long with 50% overlap, so a copied segment always falls within a
single passage.

Documents are scanned once and never shuffled. The index of a small benchmark is shipped with the tasks. A larger
benchmark is partitioned, indexed on the executors and written to shared storage; each scan task hashes its words once
and searches the stored indexes in turn, keeping only one in memory at a time.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.bm25 import Bm25Index
from forecourt.llm.tables import eager_shuffle_cleanup, sanitize_text
from forecourt.llm.words import (
    KeySet,
    TokenizedTexts,
    chunk_by_size,
    iter_text_slices,
    counts_to_offsets,
    hash_ngrams,
)
from forecourt.operators.ranks import with_running_sums
from forecourt.workspace import materialize_partitioned

log = logging.getLogger(__name__)

# Words a task buffers per pass over the stored indexes. Each text adds a fixed overhead of WORDS_PER_TEXT.
WAITING_WORDS = 1 << 24
WORDS_PER_TEXT = 16
STORED_ROW_BYTES = 1 << 18
MAX_LOGGED_IDS = 10

_STORED_INDEX_SCHEMA = "part long, start long, data binary, too_short array<long>"
_LEAK_METRICS = ("bm25", "question_overlap", "answer_overlap")
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), *((name, pa.float64()) for name in _LEAK_METRICS)]
    )
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item has leaked if a window of the document contains ``min_overlap`` of the combined question and answer terms,
    or ``min_question_overlap`` of the question terms. A match requires ``min_terms`` shared terms, or every term of a
    shorter item. If the question and answer are both shorter than one n-gram, each is treated as a single term. Items
    with fewer than ``min_item_words`` words are indistinguishable from ordinary text, so they are skipped and logged.

    A partial match also counts as a leak, regardless of item length: a segment that scores at least ``sure_bm25``, or
    any ``sure_words`` consecutive words.

    Each index covers ``index_bytes`` of items, plus at most one more item. Larger benchmarks use multiple indexes and
    require shared storage that Arrow can read: a mounted file system, HDFS, S3, GCS or Azure.
    """

    term_words: int = 3
    segment_terms: int = 64
    min_bm25: float = 0.25
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_terms: int = 6
    index_bytes: int = 8 << 20
    sure_bm25: float = 0.8
    sure_words: int = 25
    min_item_words: int = 3


class _HashedTexts(NamedTuple):
    """Concatenated word ``hashes`` for a batch of texts. Text ``t`` starts at word offset ``firsts[t]``."""

    hashes: np.ndarray
    firsts: np.ndarray

    def load(self) -> int:
        return len(self.hashes) + WORDS_PER_TEXT * len(self.firsts)


def _hash_texts(texts: pa.Array) -> _HashedTexts:
    tokenized = TokenizedTexts.normalised(texts).with_unspaced_letters_apart()
    return _HashedTexts(tokenized.hashes(), tokenized.firsts)


class _ItemIndex:
    def __init__(self, rules: LeakRules, items: pa.Table) -> None:
        self.rules = rules
        self.ids = items["item_id"].to_pylist()
        self.fields = [
            _hash_texts(items[name].combine_chunks()) for name in ("question", "answer")
        ]
        segments = []
        self.item_of = []
        self.term_lengths = {rules.term_words}
        self.too_short = []
        for item_idx in range(len(items)):
            fields = [words for words in self._words_of(item_idx) if len(words)]
            if sum(map(len, fields)) < max(rules.min_item_words, 1):
                self.too_short.append(self.ids[item_idx])
                continue
            if not len(
                terms := np.concatenate(
                    [hash_ngrams(words, rules.term_words) for words in fields]
                )
            ):
                terms = np.concatenate(
                    [hash_ngrams(words, len(words)) for words in fields]
                )
                self.term_lengths.update(map(len, fields))
            num_segments = math.ceil(len(terms) / rules.segment_terms)
            segments += np.array_split(terms, num_segments)
            self.item_of += [item_idx] * num_segments
        self.bm25 = Bm25Index(segments) if segments else None
        if segments:
            ngrams = [
                hash_ngrams(np.concatenate(self._words_of(i)), rules.sure_words)
                for i in range(len(items))
            ]
            hashes = np.concatenate(ngrams)
            postings = np.repeat(np.arange(len(ngrams)), list(map(len, ngrams)))
            self.runs = KeySet(hashes)
            self.holders = postings[np.argsort(hashes)].astype(np.int32)
            self.first_holder = counts_to_offsets(
                np.unique(hashes, return_counts=True)[1]
            ).astype(np.int32)

    def _words_of(self, item_idx: int) -> list[np.ndarray]:
        return [
            hashes[offsets[item_idx] : offsets[item_idx + 1]]
            for hashes, offsets in self.fields
        ]

    def leaks(self, batch: _HashedTexts) -> Iterator[tuple[int, tuple]]:
        """Yield the text index, with the item id and best-match metrics, for each item found in a text."""
        if not self.bm25:
            return
        hashes, best = batch.hashes, {}

        def check_candidate(
            text_idx: int,
            start: int,
            item_idx: int,
            score: float,
            high_confidence: bool,
        ) -> None:
            margin = sum(map(len, self._words_of(item_idx)))
            end = min(
                start + 2 * self.rules.segment_terms + margin,
                batch.firsts[text_idx + 1],
            )
            if overlaps := self._verify(
                item_idx,
                hashes[max(start - margin, batch.firsts[text_idx]) : end],
                high_confidence,
            ):
                best[text_idx, item_idx] = max(
                    best.get((text_idx, item_idx), ()),
                    (sum(overlaps), score, *overlaps),
                )

        for text_idx, start, terms in self._passages(batch):
            for segment, score in self.bm25.search(terms, self.rules.min_bm25):
                check_candidate(
                    text_idx,
                    start,
                    self.item_of[segment],
                    score,
                    score >= self.rules.sure_bm25,
                )
        for text_idx, start, item_idx in self._long_runs(batch):
            if (text_idx, item_idx) not in best:
                passage = hashes[
                    start : min(
                        start + 2 * self.rules.segment_terms, batch.firsts[text_idx + 1]
                    )
                ]
                check_candidate(
                    text_idx, start, item_idx, self._best_score(item_idx, passage), True
                )
        yield from (
            (text_idx, (self.ids[item_idx], *metrics[1:]))
            for (text_idx, item_idx), metrics in best.items()
        )

    def _passages(self, batch: _HashedTexts) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, start offset and indexed terms of each passage that has a WAND pivot.

        The pivot check is vectorised across all passages.
        """
        stride = self.rules.segment_terms
        vocab_size = len(self.bm25.term_max)
        matches = (self._indexed_terms(batch, length) for length in self.term_lengths)
        terms, positions, text_starts = map(np.concatenate, zip(*matches))

        aligned_starts = positions - (positions - text_starts) % stride
        starts = np.concatenate(
            [np.maximum(aligned_starts - stride, text_starts), aligned_starts]
        )
        starts, terms = np.divmod(
            np.unique(starts * vocab_size + np.tile(terms, 2)), vocab_size
        )
        starts, offsets, sizes = np.unique(
            starts, return_index=True, return_counts=True
        )
        has_pivot = (
            np.add.reduceat(self.bm25.term_max[terms], offsets) >= self.rules.min_bm25
        )
        for start, offset, size in zip(
            starts[has_pivot], offsets[has_pivot], sizes[has_pivot]
        ):
            yield np.searchsorted(batch.firsts, start, "right") - 1, start, terms[
                offset : offset + size
            ].tolist()

    def _indexed_terms(
        self, batch: _HashedTexts, length: int
    ) -> tuple[np.ndarray, ...]:
        """Return the term ids, word offsets and text start offsets of all indexed n-grams of ``length`` words."""
        terms = self.bm25.terms.find(hash_ngrams(batch.hashes, length))
        positions = np.flatnonzero(terms >= 0)
        text_indices = np.searchsorted(batch.firsts, positions, "right") - 1
        in_bounds = positions + length <= batch.firsts[text_indices + 1]
        return (
            terms[positions[in_bounds]],
            positions[in_bounds],
            batch.firsts[text_indices[in_bounds]],
        )

    def _long_runs(self, batch: _HashedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, start offset and item index of each shared n-gram of ``sure_words`` words.

        BM25 can miss such a match when it spans two segments.
        """
        ngram_ids = self.runs.find(hash_ngrams(batch.hashes, self.rules.sure_words))
        starts = np.flatnonzero(ngram_ids >= 0)
        text_indices = np.searchsorted(batch.firsts, starts, "right") - 1
        in_bounds = starts + self.rules.sure_words <= batch.firsts[text_indices + 1]
        for text_idx, start, ngram_id in zip(
            text_indices[in_bounds], starts[in_bounds], ngram_ids[starts[in_bounds]]
        ):
            for item_idx in self.holders[
                self.first_holder[ngram_id] : self.first_holder[ngram_id + 1]
            ].tolist():
                yield text_idx, start, item_idx

    def _best_score(self, item_idx: int, passage: np.ndarray) -> float:
        terms = np.unique(
            self.bm25.terms.find(hash_ngrams(passage, self.rules.term_words))
        )
        scores = self.bm25.search(terms[terms >= 0].tolist(), math.ulp(0))
        return max(
            (score for segment, score in scores if self.item_of[segment] == item_idx),
            default=0.0,
        )

    def _verify(
        self, item_idx: int, window: np.ndarray, high_confidence: bool
    ) -> list[float] | None:
        """Return the fractions of question and answer terms found in ``window``, or None if it is not a leak."""
        shared, sizes = [], []
        for words in self._words_of(item_idx):
            length = min(self.rules.term_words, len(words))
            terms = set(hash_ngrams(words, length).tolist())
            shared.append(len(terms.intersection(hash_ngrams(window, length).tolist())))
            sizes.append(len(terms))
        overlaps = [count / max(size, 1) for count, size in zip(shared, sizes)]
        high_overlap = (
            sum(shared) >= self.rules.min_overlap * sum(sizes)
            or overlaps[0] >= self.rules.min_question_overlap
        )
        return (
            overlaps
            if (high_confidence or high_overlap)
            and sum(shared) >= min(self.rules.min_terms, sum(sizes))
            else None
        )


def flag_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a sorted ``leaks`` column listing the ``items`` (``item_id``, ``question``, ``answer``) found in each row.

    Each row is checked independently, using its full text. Null texts, questions and answers are treated as empty, and
    identical items are deduplicated. If ``items`` is empty no row is flagged; if ``docs`` is empty so is the result.
    """
    items = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question"),
        sanitize_text("answer"),
    )
    items = items.selectExpr(
        "*", "bigint(octet_length(question)) + octet_length(answer) + 64 AS size"
    )
    fits_one_index = (items.agg(F.sum("size")).first()[0] or 0) <= rules.index_bytes
    leaks = (
        _search_broadcast_index(items, rules)
        if fits_one_index
        else _search_stored_indexes(_write_index_partitions(items, rules))
    )
    return docs.withColumn("leaks", F.sort_array(leaks))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows of ``docs`` that contain none of ``items``, unchanged."""
    flagged = flag_leaks(docs.select(F.struct("*").alias("row"), "text"), items, rules)
    return flagged.where(F.size("leaks") == 0).select("row.*")


def _warn_short_items(count: int, ids: list[int]) -> None:
    if count:
        log.warning(
            "%d items are too short to be looked for, such as %s",
            count,
            ids[:MAX_LOGGED_IDS],
        )


def _search_broadcast_index(items: DataFrame, rules: LeakRules) -> Column:
    index = _ItemIndex(
        rules, items.toArrow().group_by(items.columns, use_threads=False).aggregate([])
    )
    _warn_short_items(len(index.too_short), index.too_short)

    def search_batch(texts: pa.Array) -> pa.Array:
        found = [[] for _ in range(len(texts))]
        for rows in iter_text_slices(texts):
            for text_idx, leak in index.leaks(_hash_texts(texts[rows])):
                found[rows.start + text_idx].append(leak)
        return pa.array(found, _LEAKS_TYPE)

    return_type = from_arrow_type(_LEAKS_TYPE)
    return (
        F.arrow_udf(search_batch, return_type)(sanitize_text())
        if index.bm25
        else F.array().cast(return_type)
    )


def _write_index_partitions(items: DataFrame, rules: LeakRules) -> list[str]:
    """Build and write one index per partition of ``items`` on the executors, and return the index directories."""

    def build_index(group: pa.Table) -> pa.Table:
        index = _ItemIndex(rules, group.sort_by("size_before"))
        part = group["part"][0].as_py()
        data = cloudpickle.dumps(index)
        starts = range(0, len(data), STORED_ROW_BYTES)
        too_short = pa.array(
            [[] if start else index.too_short for start in starts], pa.list_(pa.int64())
        )
        chunks = [data[start : start + STORED_ROW_BYTES] for start in starts]
        return pa.table(
            {
                "part": [part] * len(starts),
                "start": starts,
                "data": chunks,
                "too_short": too_short,
            }
        )

    with eager_shuffle_cleanup(items.sparkSession):
        items = with_running_sums(
            items.distinct(), ["item_id", "question", "answer"], ["size"]
        )
        grouped = items.withColumn(
            "part", F.expr(f"size_before DIV {rules.index_bytes}")
        ).groupBy("part")
        indexes = materialize_partitioned(
            grouped.applyInArrow(build_index, _STORED_INDEX_SCHEMA),
            "part",
            "item-indexes",
        )
    too_short = indexes.select(F.explode("too_short").alias("item_id"))
    _warn_short_items(
        too_short.count(),
        [row.item_id for row in too_short.orderBy("item_id").head(MAX_LOGGED_IDS)],
    )
    return sorted({file.rpartition("/")[0] for file in indexes.inputFiles()})


def _load_index(index_dir: str) -> _ItemIndex:
    # Arrow and Hadoop use different URI schemes for S3.
    uri = index_dir.replace("s3a://", "s3://", 1)
    chunks = pq.read_table(
        uri, columns=["start", "data"], partitioning=None, use_threads=False
    )
    order = np.argsort(chunks["start"].to_numpy()).tolist()
    return cloudpickle.loads(b"".join(chunks["data"][i].as_buffer() for i in order))


def _search_stored_indexes(index_dirs: list[str]) -> Column:
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashed = (
            _hash_texts(texts[rows])
            for texts in batches
            for rows in iter_text_slices(texts)
        )
        for buffered in chunk_by_size(hashed, _HashedTexts.load, WAITING_WORDS):
            found = [[[] for _ in batch.firsts[1:]] for batch in buffered]
            for index_dir in index_dirs:
                _append_leaks(_load_index(index_dir), buffered, found)
            yield from (pa.array(batch_leaks, _LEAKS_TYPE) for batch_leaks in found)

    return F.arrow_udf(search_batches, from_arrow_type(_LEAKS_TYPE))(sanitize_text())


def _append_leaks(
    index: _ItemIndex, batches: list[_HashedTexts], found: list[list[list[tuple]]]
) -> None:
    for batch, batch_leaks in zip(batches, found):
        for text_idx, leak in index.leaks(batch):
            batch_leaks[text_idx].append(leak)
