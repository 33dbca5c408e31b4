"""Vectorised tokenisation and word hashing for Arrow batches of text, without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

MAX_BATCH_BYTES = 1 << 20
BYTES_PER_FLUSH = 16 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Start and end bounds, as two-byte UTF-8 prefixes, for Thai/Lao, Burmese, Khmer and kana/Chinese characters.
_UNSPACED_SCRIPT_BOUNDS = (
    0xE0B8,
    0xE0BC,
    0xE180,
    0xE183,
    0xE19E,
    0xE1A0,
    0xE381,
    0xEA80,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``max_bytes`` each, to bound memory use when processing a batch."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    yield from map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])
    # Arrow's pool retains freed memory. Release it, since this worker may soon be idle alongside other workers.
    pa.default_memory_pool().release_unused()


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that the ``text`` column of each holds about ``max_bytes``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], max_bytes)
    )


def chunk_by_size(
    items: Iterable[T], size: Callable[[T], int], limit: float
) -> Iterator[list[T]]:
    """Group consecutive ``items`` into chunks, ending each chunk as soon as its total size reaches ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        if (total := total + size(item)) >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive ``hashes`` by combining the hashes of two shorter n-grams."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_length += step
    return hashes


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset. A space precedes each text, and spaces pad the end."""
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    offsets = counts_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
    data[: offsets[-1]] = np.frombuffer(
        prefixed.buffers()[2] or b"", np.uint8, offsets[-1]
    )
    return data, offsets + 1


@dataclass
class TokenizedTexts:
    """Word boundaries over a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``origins[t]`` and word ``firsts[t]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of_runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Self:
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Tokenise on ASCII whitespace."""
        data, text_offsets = concat_text_bytes(texts)
        return cls.of_runs(
            data, text_offsets, (data != ord(" ")) & (data - ord("\t") > 4)
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Tokenise into lowercase runs of letters and digits, treating punctuation, symbols and emoji as separators."""
        data, text_offsets = concat_text_bytes(pc.utf8_lower(texts))
        word_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        lead_offsets = np.flatnonzero(data >= 0xC2)
        prefixes = data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1]
        # Two-byte UTF-8 prefix ranges and byte widths for U+0080 to U+00BF, U+2000 to U+303F and U+1F000 to U+1FFFF.
        for low, high, width in (
            (0xC280, 0xC2BF, 2),
            (0xE280, 0xE380, 3),
            (0xF09F, 0xF09F, 4),
        ):
            word_mask[
                lead_offsets[(prefixes >= low) & (prefixes <= high), None]
                + np.arange(width)
            ] = False
        return cls.of_runs(data, text_offsets, word_mask)

    def with_unspaced_letters_apart(self) -> Self:
        """Split scripts that are written without spaces into one word per character."""
        lead_offsets = np.flatnonzero(self.data >= 0xE0)
        prefixes = (
            self.data[lead_offsets].astype(np.uint16) << 8 | self.data[lead_offsets + 1]
        )
        if not len(
            lead_offsets := lead_offsets[
                np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, prefixes, "right") % 2 == 1
            ]
        ):
            return self
        split_points = np.setdiff1d(
            np.append(lead_offsets, lead_offsets + 3), np.append(self.starts, self.ends)
        )
        starts = np.union1d(self.starts, split_points)
        ends = np.union1d(self.ends, split_points)
        return TokenizedTexts(
            self.data, self.origins, starts, ends, np.searchsorted(starts, self.origins)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each offset in ``starts`` into a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix(
            self.packed(self.starts, lengths)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * ranges(np.ones_like(long_words), extra_chunk_counts)
        chunks = self.packed(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        chunks = mix(chunks + mix(chunk_offsets.view(np.uint64)))
        hashes[long_words] += np.add.reduceat(
            chunks, counts_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substrings for the given byte ranges, which must be sorted and non-overlapping."""
        offsets = np.append(
            np.column_stack([starts, ends]).ravel(), len(self.data)
        ).astype(np.int32)
        with_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def strings(self) -> pa.Array:
        return self.slices(self.starts, self.ends)

    def code_points(self, byte_offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` to code point offsets within their texts, whose indices are given by ``texts``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_offsets = self.origins[texts]
        return (
            byte_offsets
            - text_offsets
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_offsets)
            )
        )


class KeySet:
    """A set of hashes, stored sorted in ``keys`` and indexed by their leading bits for fast lookups."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.keys = np.unique(np.asarray(hashes, np.uint64))
        prefix_bits = min(max(len(self.keys).bit_length() + 5, 12), 22)
        self._shift = 64 - prefix_bits
        buckets, bucket_starts = np.unique(self.keys >> self._shift, return_index=True)
        self._directory = np.full(1 << prefix_bits, -1, np.int32)
        self._directory[buckets] = bucket_starts

    def __reduce__(self) -> tuple:
        return type(self), (self.keys,)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or -1 if it is absent."""
        indices = self._directory[(hashes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(indices >= 0)
        while len(pending):
            candidates = self.keys[indices[pending]]
            targets = hashes[pending]
            should_advance = (candidates < targets) & (
                indices[pending] < len(self.keys) - 1
            )
            indices[pending[(candidates != targets) & ~should_advance]] = -1
            pending = pending[should_advance]
            indices[pending] += 1
        return indices


def partial_sum_by_key(
    parts: Iterable[dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum the value columns of ``parts`` by ``key`` in bounded memory. A key may be emitted more than once."""

    def aggregate(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        names = tables[0].column_names
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return (
            grouped.aggregate([(name, "sum") for name in names[1:]])
            .rename_columns(names)
            .to_batches(1 << 16)
        )

    buffer = []
    for part in parts:
        buffer.append(pa.table(part))
        if sum(table.nbytes for table in buffer) > BYTES_PER_FLUSH:
            yield from aggregate(buffer)
            buffer = []
    if buffer:
        yield from aggregate(buffer)
    pa.default_memory_pool().release_unused()
