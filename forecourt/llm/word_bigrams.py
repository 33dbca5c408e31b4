"""Distributed bigram counts and exchange clustering for vocabularies of any size (Uszkoreit and Brants, 2008).

Symbols are assigned round-robin to blocks, and blocks are grouped into pages. An *assignment* is a DataFrame with the
``classes`` of each ``block``. Each bigram is counted under both of its symbols, and each row of counts encodes cells
whose neighbours are in the same page. A pass joins that page's classes to the row, then aggregates by block how often
each symbol is adjacent to each class. Only the fixed-size class-bigram matrix is collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import write_to_staging
from forecourt.llm.words import split_batches_by_size
from forecourt.workspace import new_scratch_path, scratch, store, cpu_bound_task_count

MAX_BUFFERED_CELLS = 1 << 21
CELLS_PER_ROW = 1 << 19
# Chunk size for long chains of array operations, so that the cells stay in the CPU cache.
CELLS_PER_CACHE_BLOCK = 1 << 13
BLOCK_SYMBOLS = 2048
PAGE_BLOCKS = 512
# A page of classes is at most 2 MB. Broadcast up to this many pages, and use a shuffle join beyond that.
MAX_BROADCAST_PAGES = 4
# Maximum number of lane groups a task partitions its counts into. More lanes require additional shuffles.
FAN_OUT = 256
# Maximum number of high-frequency symbols whose cells are spread across all lanes to reduce skew.
NUM_FREQUENT_SYMBOLS = 4096

_SAMPLING_HASH_RANGE = 1 << 62
_CellCounts = tuple[np.ndarray, np.ndarray]


def entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _log_likelihood(pairs: np.ndarray) -> float:
    return entropy_terms(pairs).sum() - 2 * entropy_terms(pairs.sum(axis=1)).sum()


def _entropy_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return entropy_terms(counts + added) - entropy_terms(counts)


def _encode_cell_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted cells and compress them with their counts as byte planes, omitting all-zero high bytes."""
    deltas = cells.astype("<i8")
    deltas[1:] -= cells[:-1]
    arrays = deltas, np.ascontiguousarray(counts, "<i8")
    widths = [(int(array.max()).bit_length() + 7) // 8 for array in arrays]
    planes = [
        array.view(np.uint8)[byte::8]
        for array, width in zip(arrays, widths)
        for byte in range(width)
    ]
    return (
        len(cells).to_bytes(6)
        + bytes(widths)
        + pa.compress(np.concatenate(planes), "zstd", asbytes=True)
    )


def _decode_cell_counts(encoded: bytes) -> _CellCounts:
    size = int.from_bytes(encoded[:6])
    widths = encoded[6:8]
    planes = iter(
        np.frombuffer(
            pa.decompress(encoded[8:], size * sum(widths), "zstd"), np.uint8
        ).reshape(-1, size)
    )
    deltas = np.zeros(size, "<i8")
    counts = np.zeros(size, "<i8")
    for array, width in zip((deltas, counts), widths):
        for byte in range(width):
            array.view(np.uint8)[byte::8] = next(planes)
    return np.cumsum(deltas, out=deltas), counts


def _iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    run_starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])).tolist()
    return map(slice, run_starts, [*run_starts[1:], len(values)])


def _split(values: np.ndarray, divisor: int) -> _CellCounts:
    """Return quotients and remainders, avoiding ``divmod`` because NumPy does not vectorise it."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _total(parts: Iterable[_CellCounts]) -> _CellCounts:
    cells, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(cells, kind="stable")
    cells, counts = cells[order], counts[order]
    run_starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    return cells[run_starts], np.add.reduceat(counts, run_starts)


def _merge_cell_counts(
    parts: Iterable[_CellCounts], whole: bool = True
) -> Iterator[_CellCounts]:
    """Sum counts by cell, yielding nothing for empty input. Unless ``whole``, flush partial sums as the buffer fills."""
    buffer, num_added = [], 0
    for part in parts:
        buffer.append(part)
        num_added += len(part[0])
        if num_added > max(MAX_BUFFERED_CELLS, len(buffer[0][0])):
            buffer, num_added = [_total(buffer)], 0
            if not whole:
                yield buffer.pop()
    if buffer:
        yield _total(buffer) if len(buffer) > 1 else buffer[0]


@dataclass(frozen=True)
class _BlockLayout:
    """Partitioning scheme for symbols and their counts. A symbol's position (``place``) is its index in block order.

    A cell is a composite key of the neighbour's page, the symbol's position, the side (0 if the neighbour follows the
    symbol) and the neighbour's offset in its page. All counts for a cell are summed in one lane (shuffle bucket).
    """

    blocks: int
    block_size: int
    page_blocks: int
    lanes_per_page: int
    busy: np.ndarray

    @property
    def page_size(self) -> int:
        return self.page_blocks * self.block_size

    @property
    def places(self) -> int:
        return self.blocks * self.block_size

    def place(self, symbols: np.ndarray) -> np.ndarray:
        offset, block = _split(symbols, self.blocks)
        return block * self.block_size + offset

    def cells(
        self, positions: np.ndarray, side: int, neighbours: np.ndarray
    ) -> np.ndarray:
        pages, offsets = _split(neighbours, self.page_size)
        return ((pages * self.places + positions) * 2 + side) * self.page_size + offsets

    def lanes(self, cells: np.ndarray) -> np.ndarray:
        """Map cells to lanes. Each block uses as few lanes per page as possible, but frequent symbols use them all."""
        chunks = (
            cells[start : start + CELLS_PER_CACHE_BLOCK]
            for start in range(0, len(cells), CELLS_PER_CACHE_BLOCK)
        )
        return np.concatenate([self._lanes_of(chunk) for chunk in chunks])

    def _lanes_of(self, cells: np.ndarray) -> np.ndarray:
        side_keys, neighbours = _split(cells, self.page_size)
        pages, positions = _split(side_keys >> 1, self.places)
        lanes_per_block = math.ceil(self.lanes_per_page / self.blocks)
        salt = np.where(
            np.isin(positions, self.place(self.busy)),
            neighbours,
            _split(neighbours, lanes_per_block)[1],
        )
        lane_offsets = _split(
            positions // self.block_size * lanes_per_block + salt, self.lanes_per_page
        )[1]
        return (pages * self.lanes_per_page + lane_offsets).astype(np.int32)

    def dealt(
        self, cells: np.ndarray, counts: np.ndarray, lanes_per_group: int
    ) -> pa.RecordBatch:
        """Partition cell counts into one encoded row per group of ``lanes_per_group`` lanes."""
        groups = self.lanes(cells) // lanes_per_group
        order = np.argsort(
            groups.astype(np.min_scalar_type(groups.max())), kind="stable"
        )
        parts = [order[run] for run in _iter_run_slices(groups[order])]
        encoded = [_encode_cell_counts(cells[part], counts[part]) for part in parts]
        return pa.record_batch(
            {
                "lanes": pa.array([groups[part[0]] for part in parts], pa.int32()),
                "cells": encoded,
            }
        )

    def count(
        self,
        extract_bigrams: Callable[[pa.RecordBatch], _CellCounts],
        lanes_per_group: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(buffer), return_counts=True)
            buffer.clear()
            return self.dealt(cells, counts, lanes_per_group)

        buffer = []
        for bigrams in map(extract_bigrams, split_batches_by_size(batches)):
            previous, following = map(self.place, bigrams)
            buffer += [
                self.cells(previous, 0, following),
                self.cells(following, 1, previous),
            ]
            if sum(map(len, buffer)) >= MAX_BUFFERED_CELLS // 2:
                yield flush()
        if buffer:
            yield flush()

    def deal_on(
        self, lanes_per_group: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in _group_by_first_column(batches):
            for cells, counts in _merge_cell_counts(
                (_decode_cell_counts(encoded.as_py()) for _, encoded in rows),
                whole=False,
            ):
                yield self.dealt(cells, counts, lanes_per_group)

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, rows in _group_by_first_column(batches):
            cells, counts = next(
                _merge_cell_counts(
                    _decode_cell_counts(encoded.as_py()) for _, encoded in rows
                )
            )
            page = lane // self.lanes_per_page
            cells -= page * self.places * 2 * self.page_size
            for chunk in (
                slice(start, start + CELLS_PER_ROW)
                for start in range(0, len(cells), CELLS_PER_ROW)
            ):
                yield pa.record_batch(
                    {
                        "page": [page],
                        "lane": [lane],
                        "cells": [_encode_cell_counts(cells[chunk], counts[chunk])],
                    }
                )

    def by_class(
        self, classes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate each row's counts per block, keyed by (offset in the block, side, neighbour's class).

        Self-loops, where a symbol is its own neighbour, use the sentinel class ``classes``.
        """
        cells_per_block = 2 * self.block_size * self.page_size
        for page, encoded, class_lookup in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            (cells, counts), block_counts = _decode_cell_counts(encoded.as_py()), {}
            class_lookup = np.frombuffer(class_lookup.as_buffer(), ">i2").astype(
                np.int16
            )
            while len(cells):
                block = int(cells[0]) // cells_per_block
                end = np.searchsorted(cells, (block + 1) * cells_per_block)
                keys, neighbours = _split(
                    cells[:end] - block * cells_per_block, self.page_size
                )
                neighbour_classes = class_lookup.take(neighbours)
                neighbours -= keys >> 1
                neighbour_classes[
                    neighbours
                    == block * self.block_size - page.as_py() * self.page_size
                ] = classes
                keys *= classes + 1
                keys += neighbour_classes
                block_counts[block], cells, counts = (
                    _encode_cell_counts(*_sum_by_cell(keys, counts[:end])),
                    cells[end:],
                    counts[end:],
                )
            yield pa.record_batch(
                {"block": list(block_counts), "cells": list(block_counts.values())}
            )


def _sum_by_cell(cells: np.ndarray, counts: np.ndarray) -> _CellCounts:
    """Sum counts by cell, using ``bincount`` instead of a sort when the cells are dense."""
    if (min_cell := cells.min()) + 16 * len(cells) < cells.max():
        return _total([(cells, counts)])
    sums = np.bincount(cells - min_cell, counts)
    return (nonzero := np.flatnonzero(sums > 0)) + min_cell, sums[nonzero].astype(
        np.int64
    )


def _group_by_first_column(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Group consecutive rows by the value of their first column."""
    return groupby(
        (row for batch in batches for row in zip(*batch.columns)),
        lambda row: row[0].as_py(),
    )


def _assemble_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each block's rows into one. The first row must hold its classes, and the rest its partial counts."""
    for block, rows in _group_by_first_column(batches):
        classes = pa.array([next(rows)[1]])
        merged = next(
            _merge_cell_counts(
                _decode_cell_counts(encoded.as_py()) for *_, encoded in rows
            ),
            None,
        )
        cells = pa.array([merged and _encode_cell_counts(*merged)], pa.binary())
        yield pa.record_batch({"block": [block], "classes": classes, "cells": cells})


def _compute_move_gains(
    pairs: np.ndarray,
    current: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of moving each symbol, in isolation, from its ``current`` class to each target.

    ``outgoing`` and ``incoming`` count its neighbours by class, excluding the ``self_loops`` where it follows itself.
    """
    current_idx = (np.arange(len(current)), current)
    class_counts = pairs.sum(axis=1)
    symbol_counts = outgoing.sum(axis=1) + self_loops
    intra_class = outgoing + incoming + self_loops[:, None]
    gains = _entropy_delta(pairs.diagonal(), intra_class) - 2 * _entropy_delta(
        class_counts, symbol_counts[:, None]
    )
    baseline = _entropy_delta(
        pairs[current, current] - intra_class[current_idx], intra_class[current_idx]
    ) - 2 * _entropy_delta(class_counts[current] - symbol_counts, symbol_counts)
    for matrix, added, removed in (
        (pairs.T, outgoing, incoming),
        (pairs, incoming, outgoing),
    ):
        for neighbour_class in range(len(pairs)):
            rows = np.flatnonzero(
                (added[:, neighbour_class] > 0) & (current != neighbour_class)
            )
            unique_counts, inverse = np.unique(
                added[rows, neighbour_class], return_inverse=True
            )
            deltas = _entropy_delta(matrix[neighbour_class], unique_counts[:, None])
            deltas[:, neighbour_class] = 0
            gains[rows] += deltas[inverse]
        remaining = matrix[current] - removed
        gains += _entropy_delta(remaining, added[current_idx][:, None])
        reinsert_deltas = _entropy_delta(remaining, removed)
        baseline += reinsert_deltas.sum(axis=1) - reinsert_deltas[current_idx]
    gains -= baseline[:, None]
    gains[current_idx] = 0
    return gains


def _count_partition_class_pairs(
    classes: int, profiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(classes * classes, np.int64)
    for block_classes, encoded in (
        row
        for batch in profiles
        for row in zip(batch["classes"], batch["cells"])
        if row[1].is_valid
    ):
        cells, counts = _decode_cell_counts(encoded.as_py())
        side_keys, neighbour_classes = _split(cells, classes + 1)
        symbol_classes = block_classes.values.to_numpy().astype(np.int64)[
            side_keys >> 1
        ]
        np.add.at(
            sums,
            symbol_classes * classes
            + np.where(neighbour_classes < classes, neighbour_classes, symbol_classes),
            counts * (~side_keys & 1),
        )
    cells = np.flatnonzero(sums)
    yield from pa.table({"cell": cells.astype(np.int32), "n": sums[cells]}).to_batches(
        1 << 16
    )


def _count_class_pairs(profiles: DataFrame, classes: int) -> np.ndarray:
    partial_counts = profiles.mapInArrow(
        partial(_count_partition_class_pairs, classes), "cell int, n long"
    )
    pairs = np.zeros((classes, classes))
    for batch in partial_counts.groupBy("cell").sum("n").toArrow().to_batches():
        pairs.flat[batch[0].to_numpy()] = batch[1].to_numpy()
    return pairs


def _find_best_moves(
    pairs: np.ndarray, profiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``targets`` column with the best class for each symbol. Symbols never move into or out of class 0."""
    classes = len(pairs)
    tolerance = 1e-14 * entropy_terms(pairs.sum())

    def find_targets(current: np.ndarray, encoded: bytes | None) -> np.ndarray:
        if encoded is None:
            return current
        counts = np.bincount(
            *_decode_cell_counts(encoded), 2 * len(current) * (classes + 1)
        ).reshape(len(current), 2, -1)
        gains = _compute_move_gains(
            pairs, current, counts[:, 0, :-1], counts[:, 1, :-1], counts[:, 0, -1]
        )[:, 1:]
        return np.where(
            (gains.max(axis=1) > tolerance) & (current > 0),
            1 + gains.argmax(axis=1),
            current,
        ).astype(current.dtype)

    for batch in profiles:
        targets = [
            find_targets(current.values.to_numpy(), encoded.as_py())
            for current, encoded in zip(batch["classes"], batch["cells"])
        ]
        yield batch.select(["block", "classes"]).append_column(
            "targets", pa.array(targets, pa.list_(pa.int16()))
        )


def _iter_candidate_assignments(
    moves: DataFrame, sweep: int, fraction: float
) -> Iterator[tuple[float, DataFrame]]:
    """Yield (fraction, assignment) pairs that apply about ``fraction`` of ``moves``, halving it down to one move."""
    sample_hash = f"pmod(xxhash64(block, place, {sweep}), {_SAMPLING_HASH_RANGE})"
    move_flags = moves.selectExpr(
        "block",
        "posexplode(zip_with(classes, targets, (a, b) -> a != b)) AS (place, moves)",
    )
    num_moves, min_hash = (
        move_flags.filter("moves").selectExpr("count(*)", f"min({sample_hash})").first()
    )
    threshold = num_moves
    while threshold:
        threshold = (
            int(fraction * _SAMPLING_HASH_RANGE) if fraction * num_moves > 1 else 0
        )
        new_classes = f"transform(classes, (own, place) -> IF({sample_hash} - {min_hash} <= {threshold}, targets[place], own))"
        yield fraction, moves.selectExpr("block", f"{new_classes} AS classes")
        fraction /= 2


@dataclass(frozen=True)
class BigramTable:
    """Bigram counts for symbol IDs in ``range(width)``."""

    rows: DataFrame
    width: int
    layout: _BlockLayout
    tasks: int

    def assignment(self, classes: DataFrame) -> DataFrame:
        """Build a per-block assignment from (``symbol``, ``class``) rows."""
        padding = self.rows.sparkSession.range(
            self.width, self.layout.places
        ).selectExpr("id", "0S")
        padded = classes.selectExpr("symbol", "smallint(class) AS class").union(padding)
        ordered_classes = F.sort_array(F.collect_list(F.struct("symbol", "class")))[
            "class"
        ].alias("classes")
        return write_to_staging(
            padded.groupBy((F.col("symbol") % self.layout.blocks).alias("block")).agg(
                ordered_classes
            ),
            "classes",
        )

    def listed(self, assignment: DataFrame) -> DataFrame:
        """Explode an assignment into (``symbol``, ``class``) rows."""
        exploded = assignment.selectExpr(
            "block", "posexplode(classes) AS (place, class)"
        )
        symbols = exploded.selectExpr(
            f"bigint(place) * {self.layout.blocks} + block AS symbol", "class"
        )
        return symbols.filter(F.col("symbol") < self.width)

    def between(self, assignment: DataFrame, classes: int) -> np.ndarray:
        """Return the class-bigram count matrix for ``assignment``."""
        with scratch(self.rows.sparkSession):
            return _count_class_pairs(self._profiles(assignment, classes), classes)

    def exchange(
        self, assignment: DataFrame, classes: int, sweeps: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Refine ``assignment`` by exchange clustering and return it with its class-bigram counts. Class 0 is fixed.

        Each sweep applies its moves simultaneously. If they fail to improve the likelihood, the fraction of moves
        applied is halved for this and later sweeps.
        """
        spark = self.rows.sparkSession
        schema = "block long, classes array<short>, targets array<short>"
        candidates, pairs = [(1.0, assignment)], None
        for sweep in range(sweeps + 1):
            path = new_scratch_path(spark, "moves")
            for fraction, candidate in candidates:
                with scratch(spark):
                    profiles = self._profiles(candidate, classes)
                    candidate_pairs = _count_class_pairs(profiles, classes)
                    if pairs is None or _log_likelihood(
                        candidate_pairs
                    ) > _log_likelihood(pairs):
                        assignment, pairs = candidate, candidate_pairs
                        moves = profiles.mapInArrow(
                            partial(_find_best_moves, pairs), schema
                        )
                        candidates = (
                            _iter_candidate_assignments(
                                store(moves, path), sweep, fraction
                            )
                            if sweep < sweeps
                            else []
                        )
                        break
            else:
                break
        return assignment, pairs

    def _profiles(self, assignment: DataFrame, classes: int) -> DataFrame:
        """Return each block's ``classes``, with its symbols' neighbour counts by side and class in ``cells``."""
        # A page is joined to every row. Binary is copied in bulk, whereas an array is converted element by element.
        hex_classes = "array_join(transform(classes, own -> lpad(hex(own), 4, '0')), '') AS digits"
        ordered_classes = F.expr(
            "unhex(array_join(sort_array(collect_list(struct(block, digits))).digits, '')) AS classes"
        )
        pages = assignment.selectExpr(
            f"block DIV {self.layout.page_blocks} AS page", "block", hex_classes
        )
        pages = pages.groupBy("page").agg(ordered_classes)
        if self.layout.blocks <= MAX_BROADCAST_PAGES * self.layout.page_blocks:
            joined = self.rows.join(F.broadcast(pages), "page")
        else:
            lanes = f"sequence(page * {self.layout.lanes_per_page}, (page + 1) * {self.layout.lanes_per_page} - 1)"
            pages = pages.selectExpr(f"explode({lanes}) AS lane", "classes")
            joined = self.rows.repartition(self.tasks, "lane").join(
                pages.hint("merge"), "lane"
            )
        partials = joined.select("page", "cells", "classes").mapInArrow(
            partial(self.layout.by_class, classes), "block long, cells binary"
        )
        partials = assignment.unionByName(partials, allowMissingColumns=True)
        partials = partials.repartitionById(
            min(self.tasks, self.layout.blocks), F.col("block").cast("int")
        )
        partials = partials.sortWithinPartitions("block", F.isnull("classes"))
        return write_to_staging(
            partials.mapInArrow(
                _assemble_profiles, "block long, classes array<short>, cells binary"
            ),
            "profiles",
        )


def count_bigrams(
    texts: DataFrame,
    extract_bigrams: Callable[[pa.RecordBatch], _CellCounts],
    vocab_size: int,
    symbol_counts: DataFrame,
) -> BigramTable:
    """Count the symbol pairs that ``extract_bigrams`` finds in ``texts``.

    ``symbol_counts`` holds the approximate count ``n`` of each ``symbol``. It is only used to size and balance tasks.
    """
    num_blocks = math.ceil(vocab_size / BLOCK_SYMBOLS)
    num_tokens = symbol_counts.agg(F.sum("n")).first()[0] or 0
    num_pages = math.ceil(num_blocks / PAGE_BLOCKS)
    lanes_per_page = math.ceil(
        max(
            4 * cpu_bound_task_count(texts.sparkSession),
            2 * num_tokens // MAX_BUFFERED_CELLS,
        )
        / num_pages
    )
    num_lanes = num_pages * lanes_per_page
    frequent_symbols = (
        symbol_counts.filter(F.col("n") > num_tokens / num_lanes / 4)
        .orderBy(F.desc("n"), "symbol")
        .limit(NUM_FREQUENT_SYMBOLS)
    )
    frequent_symbols = frequent_symbols.toArrow()["symbol"].to_numpy()
    layout = _BlockLayout(
        num_blocks,
        math.ceil(vocab_size / num_blocks),
        math.ceil(num_blocks / num_pages),
        lanes_per_page,
        frequent_symbols,
    )

    def repartition_by_lane_group(
        partials: DataFrame, lanes_per_group: int
    ) -> DataFrame:
        num_partitions = math.ceil(num_lanes / max(lanes_per_group, 4))
        return partials.repartitionById(num_partitions, "lanes").sortWithinPartitions(
            "lanes"
        )

    schema, lanes_per_group = "lanes int, cells binary", 1
    while lanes_per_group * FAN_OUT < num_lanes:
        lanes_per_group *= FAN_OUT
    partials = repartition_by_lane_group(
        texts.mapInArrow(
            partial(layout.count, extract_bigrams, lanes_per_group), schema
        ),
        lanes_per_group,
    )
    while lanes_per_group := lanes_per_group // FAN_OUT:
        partials = repartition_by_lane_group(
            partials.mapInArrow(partial(layout.deal_on, lanes_per_group), schema),
            lanes_per_group,
        )
    rows = write_to_staging(
        partials.mapInArrow(layout.merge, "page long, lane long, cells binary"),
        "bigrams",
    )
    return BigramTable(rows, vocab_size, layout, math.ceil(num_lanes / 4))
