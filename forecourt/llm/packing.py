"""Pack tokenized documents into training sequences: ``assemble_sequences(place(tokenize_and_chunk(docs, ...)))``.

Only documents longer than a sequence are split. Packing is solved as a cutting-stock problem over the histogram of
chunk lengths. Chunks of each length are then ranked and assigned to the matching slots in the resulting patterns.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.cutting_stock import plan_bins
from forecourt.llm.tables import write_to_staging, sanitize_text
from forecourt.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    ranges,
    split_batches_by_size,
)
from forecourt.operators.ranks import positions
from forecourt.operators.reshape import create_small_dataframe
from forecourt.validation import InvalidArgument

SEQUENCE_TOKENS = 4096
EXACT_TOKENS = 128
MAX_CACHED_WORDS = 1_500_000
WORDS_PER_CALL = 256
TEXT_BYTES_PER_BATCH = 4 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class _CachingWordEncoder:
    """Encoder that caches token ids per distinct word. Exact for tokenizers that split on and discard whitespace.

    The token ids of the word with hash ``keys[i]`` are stored at ``ids[places[i]]``.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.bar = tokenizer.encode("|", add_special_tokens=False).ids
        self.keys = np.array([], np.uint64)
        self.places = np.array([], int)
        self.ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.between_spaces(texts)
        dict_encoded = pa.array(words.hashes()).dictionary_encode()
        unique_hashes = dict_encoded.dictionary.to_numpy()
        codes = dict_encoded.indices.to_numpy()
        order = np.argsort(unique_hashes)
        slots = np.full(len(unique_hashes), -1)
        low, high = (
            np.searchsorted(self.keys, unique_hashes[order], side)
            for side in ("left", "right")
        )
        slots[order[low < high]] = self.places[low[low < high]]

        # Dictionary codes are assigned in order of first occurrence.
        misses = np.searchsorted(
            np.maximum.accumulate(codes), np.flatnonzero(slots < 0)
        )
        slots[slots < 0] = len(self.ids) + np.arange(len(misses))
        misses = words.slices(words.starts[misses], words.ends[misses])
        word_batches = pa.ListArray.from_arrays(
            [*range(0, len(misses), WORDS_PER_CALL), len(misses)], misses
        )
        ids = pa.concat_arrays(
            [
                self.ids,
                *map(
                    self._encode_together,
                    word_batches,
                    pc.binary_join(word_batches, " | "),
                ),
            ]
        )
        if len(self.ids) < MAX_CACHED_WORDS:
            self.keys = np.insert(
                self.keys, low[low == high], unique_hashes[order[low == high]]
            )
            self.places, self.ids = (
                np.insert(self.places, low[low == high], slots[order[low == high]]),
                ids,
            )

        offsets = ids.offsets.to_numpy()
        starts = offsets[slots][codes]
        counts = (offsets[slots + 1] - offsets[slots])[codes]
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts)[words.firsts],
            ids.values.take(ranges(starts, counts)),
        )

    def _encode_together(
        self, words: pa.ListScalar, joined: pa.StringScalar
    ) -> pa.ListArray:
        """Encode ``words`` as one ``|``-delimited string, or individually if the word boundaries are ambiguous."""
        (encoded,) = self.tokenizer.encode_batch_fast(
            [f"{joined} |"], add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.uint32)
        sep_indices = np.flatnonzero(ids == self.bar) if len(self.bar) == 1 else []
        if len(sep_indices) != len(words):
            return _encode(self.tokenizer, words.as_py())
        return pa.ListArray.from_arrays(
            np.append(0, sep_indices - np.arange(len(sep_indices))),
            np.delete(ids, sep_indices),
        )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        _TOKEN_IDS_TYPE,
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed as little-endian uint32). A null or
    blank text yields only ``end_id``, and rows with a null or duplicate ``doc_id`` are processed like any other.
    ``by_words`` is several times faster, but correct only for tokenizers that discard whitespace.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its word cache.
    state = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark allocates a single core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in state.value:
            worker_tokenizer = Tokenizer.from_str(state.value["definition"])
            state.value["encoder"] = (
                _CachingWordEncoder(worker_tokenizer)
                if by_words
                else lambda texts: _encode(worker_tokenizer, texts.to_pylist())
            )
        encode = state.value["encoder"]
        for batch in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
            yield _build_chunk_batch(
                batch["doc_id"], encode(batch["text"]), end_id, capacity
            )

    return docs.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_partition, _CHUNK_SCHEMA
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_tokens = np.diff(offsets) + 1
    num_chunks = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), num_chunks)
    starts = capacity * ranges(np.zeros_like(num_chunks), num_chunks)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(4 * lengths).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        packed,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def place(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, step: int = 8
) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between chunks.

    Lengths up to ``EXACT_TOKENS`` are planned exactly. Longer ones are rounded up to a multiple of 2, then of 4 beyond
    twice that length, and so on up to ``step``, which caps the histogram at 704 rows by default. Rounding adds less
    than 1/64 of a chunk's length, and a ``step`` of 1 disables it. Chunks with the same planned length are assigned
    in order of a hash of their ``doc_id`` and ``start``. Empty input yields no rows.

    The plan uses only lengths, so the remaining columns are shuffled just once.
    """
    if capacity % step:
        raise InvalidArgument("step must divide capacity")
    indexed = chunks.drop("sequence_id", "offset").select(
        F.struct("*"), F.monotonically_increasing_id()
    )
    indexed = write_to_staging(indexed.toDF("piece", "number"), "pieces")
    granularity = f"least(bigint(pow(2, length(bin((length - 1) DIV {EXACT_TOKENS // 2})) - 1)), {step})"
    rounded = f"least(ceil(length / {granularity}) * {granularity}, IF(length > {capacity}, {capacity + 1}, {capacity}))"
    # Rank by hash so that adjacent documents are not packed into the same sequence.
    chunk_sizes = indexed.selectExpr(
        "number", "piece.length", "xxhash64(piece.doc_id, piece.start) AS draw"
    )
    chunk_sizes = chunk_sizes.selectExpr("*", f"IF(length > 0, {rounded}, 0) AS size")
    sizes, demand = (
        np.array(sorted(chunk_sizes.groupBy("size").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    if len(sizes) and not 0 < sizes[0] <= sizes[-1] <= capacity:
        raise InvalidArgument(f"pieces must have from 1 to {capacity} ids")

    allocations, assigned, num_sequences = [], np.zeros_like(demand), 0
    for pattern, num_bins in plan_bins(sizes, demand, capacity):
        allocations += [
            (sizes[i], assigned[i], pattern[i], num_sequences, num_bins)
            for i in np.flatnonzero(pattern)
        ]
        assigned, num_sequences = (
            assigned + num_bins * pattern,
            num_sequences + num_bins,
        )
    allocations = create_small_dataframe(
        chunk_sizes.sparkSession,
        allocations,
        "size long, dealt long, each long, earlier long, bins long",
    )

    window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "position")
    plan = (
        positions(chunk_sizes, ["draw", "number"], ["size"])
        .join(F.broadcast(allocations), "size")
        .filter("position >= dealt AND position < dealt + each * bins")
        .withColumn("sequence_id", F.expr("earlier + (position - dealt) DIV each"))
        .select(
            "number",
            "sequence_id",
            (F.sum("length").over(window) - F.col("length")).alias("offset"),
        )
    )
    return indexed.join(plan.hint("shuffle_hash"), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    placed_chunks: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, unpadded length ``tokens`` and chunk ``offsets``."""
    pad_hex = pad_id.to_bytes(4, "little").hex()
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    return (
        placed_chunks.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("tokens"))
        .selectExpr(
            "sequence_id",
            "concat(aggregate(parts.ids, X'', (head, part) -> concat(head, part)), "
            f"unhex(repeat('{pad_hex}', int({capacity} - tokens)))) AS ids",
            "tokens",
            "parts.offset AS offsets",
        )
    )
