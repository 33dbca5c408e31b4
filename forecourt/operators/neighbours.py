"""Exact nearest-neighbour search between two large tables with missing values, without a cross join.

1. Both sides are deduplicated. Among identical donors only the lowest ids can ever be selected, and identical
   rows produce the same query, so heavily reposted listings cost no more than a few rows.
2. The space is partitioned into cells with similar donor counts, and each cell's bounding boxes are computed.
   If many queries lack a high-spread coordinate, they get a separate partitioning that does not split on it.
3. Every query searches its home cell, which gives it a search radius for each of its missing targets.
4. Other cells with a box within that radius are its *candidate cells* (``stops``). They are searched in rounds,
   nearest first and once for all targets. Each round shrinks the radii and prunes the candidates now out of range.

Donors are shuffled as compressed binary batches (*packs*), built once and reused in every round. A task holds one
shard of a cell's donors and streams the queries in slices, so its memory use does not grow with either table.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions.sql import (
    any_null,
    array_sql,
    as_double,
    double_literal,
    finite_or_default,
    named,
    quoted,
)
from forecourt.operators.batches import (
    coalesce_batches,
    pack_matrix,
    to_matrix,
    unpack_matrix,
)
from forecourt.operators.boxes import (
    SINGLE_LEAF_TREE,
    Boxes,
    KDTree,
    DonorIndex,
    Extents,
    group_by_leaf,
    cut,
)
from forecourt.operators.impute import fill
from forecourt.operators.lookups import (
    KEY_COUNT_COL,
    demand,
    fits_broadcast,
    join_lookup,
)
from forecourt.operators.reshape import create_small_dataframe, union_all
from forecourt.operators.statistics import overall_statistics
from forecourt.steps import Fitter, Step
from forecourt.workspace import (
    limit_codegen_method_size,
    run_in_parallel,
    materialize,
    materialize_with_aggregate,
    cpu_bound_task_count,
)

ROWS_PER_CELL = 100_000
# Splits are chosen from a donor sample. These two limits cap its size and the number of boxes sent to tasks.
MAX_CELLS = 16_384
SAMPLE_PER_CELL = 32
QUERY_SAMPLE_SIZE = 1_000
# Queries missing one of the top N coordinates by spread are routed separately if they reach this share of all queries.
MAX_ROUTING_COORDINATES = 3
MIN_ROUTE_SHARE = 0.1
# A cell is sharded once it exceeds its target size by this factor.
SHARD_FACTOR = 2
MIN_CHUNK_ROWS = 1_000
MAX_CHUNK_ROWS = 200_000
# Number of values a task buffers before packing donors or slicing queries.
VALUES_HELD = 1 << 21
# Minimum number of packs in a full cell, so that they can be distributed across its shards.
PACKS_PER_CELL = 8
# Approximate limit on (missing target, candidate box) pairs per slice of queries.
PAIRS_AT_ONCE = 1 << 22

# Identical points are matched by a 128-bit fingerprint, which is far cheaper to sort and join on than the point.
_FINGERPRINT_COLUMNS = ["_hash_0", "_hash_1"]
_QUERY_KEY_COLUMNS = [*_FINGERPRINT_COLUMNS, KEY_COUNT_COL]
_REQUESTS_TYPE = "array<struct<target: int, radius: double>>"
_QUERY_SCHEMA = f"_hash_0 long, _hash_1 long, {KEY_COUNT_COL} long, point array<double>, asks {_REQUESTS_TYPE}"
_NEIGHBOURS_TYPE = (
    "array<struct<target: int, distance: double, donor_id: bigint, value: double>>"
)
# For each remaining candidate cell, the targets it may have donors for and a lower bound on the distance for each.
_CANDIDATE_CELLS_TYPE = (
    "array<struct<cell: int, bounds: array<struct<target: int, least: double>>>>"
)
_SEARCH_RESULT_SCHEMA = f"_hash_0 long, _hash_1 long, {KEY_COUNT_COL} long, point array<double>, stops {_CANDIDATE_CELLS_TYPE}, finds {_NEIGHBOURS_TYPE}"
_PACK_COLUMNS = ["cell", "first_id", "pack"]
_PACK_SCHEMA = "cell int, first_id long, pack binary, size long, " + ", ".join(
    f"{name} array<double>" for name in Extents._fields
)

ArrowRows = pa.RecordBatch | pa.Table


def _point_sql(entries: Sequence[str]) -> str:
    """Return SQL for an array of ``entries``, with NaN for nulls and infinities, whose distance is undefined."""
    # A single check in a lambda, rather than one per entry, keeps the generated code small enough for the JVM to compile.
    return f"transform({array_sql(map(as_double, entries))}, entry -> {finite_or_default('entry', math.nan)})"


def _fingerprint_exprs(*exprs: str) -> list[str]:
    return [
        f"xxhash64({salt}, {', '.join(exprs)}) AS {name}"
        for salt, name in enumerate(_FINGERPRINT_COLUMNS)
    ]


def _with_cell(rows: ArrowRows, cells: np.ndarray) -> ArrowRows:
    return rows.append_column("cell", pa.array(cells, pa.int32()))


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))


def _build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an array of struct lists from ``fields``, starting a new list at each of ``offsets``."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(np.append(offsets, len(structs)), structs)


def _pack_points(ids: np.ndarray, points: np.ndarray) -> bytes:
    return pack_matrix(np.column_stack([ids, points.view(np.int64)]))


def _unpacked(packs: Sequence[bytes], entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise ``packs`` into donor ids and points."""
    matrix = unpack_matrix(packs, 1 + entries, np.int64)
    return matrix[:, 0].copy(), matrix.view(np.float64)[:, 1:]


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split the batches wherever ``block`` changes, yielding each slice with its block id."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        starts = _find_run_starts(block_ids).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield block_ids[start], batch[start:end]


def _iter_block_queries(
    block_batches: Iterator[tuple[int, pa.RecordBatch]], packs: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield a block's query rows, appending the donor packs that precede them to ``packs``."""
    for _, batch in block_batches:
        packs += batch["pack"].drop_null().to_pylist()
        yield batch[len(batch) - batch["pack"].null_count :]


class _Asks(NamedTuple):
    """Flattened search requests: one per missing target of each ``query``, with its search radius."""

    query: np.ndarray
    points: np.ndarray
    targets: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, queries: ArrowRows, entries: int, width: int) -> "_Asks":
        requests = pc.list_flatten(queries["asks"])
        counts = pc.list_value_length(queries["asks"]).to_numpy()
        query_idx = np.repeat(np.arange(len(queries)), counts)
        targets, radii = (
            pc.struct_field(requests, name).to_numpy() for name in ("target", "radius")
        )
        return cls(
            query_idx,
            to_matrix(queries["point"], entries)[query_idx, :width],
            targets,
            radii,
        )


class _Placed(NamedTuple):
    """A DataFrame with a ``cell`` column, and its row count per cell."""

    rows: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def counted(cls, rows: DataFrame) -> "_Placed":
        return cls(rows, dict(rows.groupBy("cell").count().collect()))

    @classmethod
    def in_one_cell(cls, rows: DataFrame, size: int) -> "_Placed":
        return cls(rows.selectExpr("*", "0 AS cell"), {0: size})

    def sample(self, sample_size: int, width: int) -> np.ndarray:
        """Collect the coordinates of about ``sample_size`` random rows, capped at twice that number."""
        sampled_df = self.rows.sample(
            fraction=min(sample_size / sum(self.sizes.values()), 1.0), seed=0
        )
        return to_matrix(
            sampled_df.select(F.slice("point", 1, width))
            .limit(2 * sample_size)
            .toArrow()
            .column(0),
            width,
        )


@dataclass(frozen=True)
class _PartitionSearch:
    """Executor-side search logic. If ``boxes`` is set, it also routes queries via the leaf-to-cell map ``cell_of``."""

    entries: int
    width: int
    count: int
    reach: float
    boxes: Boxes | None = None
    cell_of: np.ndarray | None = None

    def pack(
        self, cuts: KDTree, rows_per_pack: int, donors: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Group donors by leaf of ``cuts`` and yield packs of up to ``rows_per_pack`` donors with their extents."""
        names = [*_PACK_COLUMNS, "size", *Extents._fields]
        dtypes = [
            pa.int32(),
            pa.int64(),
            pa.binary(),
            pa.int64(),
            *[pa.list_(pa.float64())] * len(Extents._fields),
        ]
        for batch in coalesce_batches(donors, VALUES_HELD // self.entries):
            ids, points, packs = (
                batch["donor_id"].to_numpy(),
                to_matrix(batch["point"], self.entries),
                [],
            )
            for leaf, indices in group_by_leaf(cuts.leaf_of(points), rows_per_pack):
                leaf_points = points[indices]
                packs.append(
                    (
                        leaf,
                        ids[indices[0]],
                        _pack_points(ids[indices], leaf_points),
                        len(indices),
                        *Extents.of(leaf_points),
                    )
                )
            yield pa.record_batch(
                [pa.array(column, dtype) for column, dtype in zip(zip(*packs), dtypes)],
                names,
            )

    def send_home(self, queries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in queries:
            yield _with_cell(batch, self.cell_of[self._homes(batch, self.boxes)])

    def _homes(self, queries: ArrowRows, boxes: Boxes) -> np.ndarray:
        """Return each query's home leaf, where it is likely to find donors for its first missing target."""
        targets = pc.struct_field(
            pc.list_element(queries["asks"], 0), "target"
        ).to_numpy()
        return boxes.home(
            to_matrix(queries["point"], self.entries)[:, : self.width],
            targets,
            self.count,
        )

    def search_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Search the blocks sequentially. Within each block, donor packs must precede the queries."""
        for _, block_batches in groupby(_split_by_block(batches), itemgetter(0)):
            yield from self._search_block(block_batches)
            # Python workers are reused across tasks, and Arrow would otherwise retain each worker's peak allocation.
            pa.default_memory_pool().release_unused()

    def _search_block(
        self, block_batches: Iterator[tuple[int, pa.RecordBatch]]
    ) -> Iterator[pa.Table]:
        """Search one block. Its donors are freed on return, before the next block's donors are unpacked."""
        packs, donor_index = [], None
        for queries in coalesce_batches(
            _iter_block_queries(block_batches, packs), VALUES_HELD // self.entries
        ):
            if packs and not donor_index:
                ids, donor_points = _unpacked(packs, self.entries)
                donor_index = DonorIndex(
                    donor_points,
                    ids,
                    _Asks.of(
                        queries[:QUERY_SAMPLE_SIZE], self.entries, self.width
                    ).points,
                )
                packs.clear()
            for query_slice in self._slices(queries, donor_index):
                yield self._search(query_slice, donor_index)

    def _slices(
        self, queries: pa.Table, block: DonorIndex | None
    ) -> Iterator[pa.Table]:
        """Split queries into bounded slices, ordered by home leaf since queries that share one visit the same leaves."""
        box_trees = filter(None, [self.boxes, block and block.boxes])
        queries = queries.combine_chunks()
        max_leaves = max(
            (np.count_nonzero(boxes.cuts.child == 0) for boxes in box_trees), default=1
        )
        order = (
            np.argsort(self._homes(queries, block.boxes))
            if block
            else np.arange(len(queries))
        )
        cumulative_requests = np.cumsum(
            pc.list_value_length(queries["asks"]).to_numpy()[order]
        )
        return map(
            queries.take,
            np.split(
                order,
                _find_run_starts(cumulative_requests * max_leaves // PAIRS_AT_ONCE)[1:],
            ),
        )

    def _search(self, queries: pa.Table, block: DonorIndex | None) -> pa.Table:
        """Return a ``finds`` row for each query with neighbours and a ``stops`` row for each with candidate cells."""
        donor_points, ids = (
            (block.points, block.ids)
            if block
            else (np.empty((0, self.entries)), np.empty(0, dtype=int))
        )
        query_idx, points, targets, radii = requests = _Asks.of(
            queries, self.entries, self.width
        )
        distances = np.full((len(points), 1), np.inf)
        indices = np.zeros((len(points), 1), dtype=int)
        if block:
            distances, indices = block.nearest(
                points, targets, radii, self.count, self.reach
            )

        request_idx, rank = np.nonzero(np.isfinite(distances))
        matched_idx, offsets = np.unique(query_idx[request_idx], return_index=True)
        target = targets[request_idx]
        donor_idx = indices[request_idx, rank]
        neighbours = _build_struct_lists(
            offsets,
            target=target,
            distance=distances[request_idx, rank],
            donor_id=ids[donor_idx],
            value=donor_points[donor_idx, target],
        )
        matched = (
            queries.select(_QUERY_KEY_COLUMNS)
            .take(matched_idx)
            .append_column("finds", neighbours)
        )
        pending = self._list_stops(queries, requests._replace(radii=distances[:, -1]))
        return pa.concat_tables([pending, matched], promote_options="default")

    def _list_stops(self, queries: pa.Table, asks: _Asks) -> pa.Table:
        """Return the queries that have other cells within their search radius, with those cells sorted nearest first."""
        request_idx = np.empty(0, dtype=int)
        cells = np.empty(0, dtype=int)
        lower_bounds = np.empty(0)
        if self.boxes:
            # A query replicated across several shards of its home cell gets its candidate cells from the first only.
            radii = np.where(
                queries["copy"].to_numpy()[asks.query] == 0,
                asks.radii * self.reach,
                -1.0,
            )
            request_idx, leaves, lower_bounds = self.boxes.reachable(
                asks.points, asks.targets, radii
            )
            cells = self.cell_of[leaves]
        non_home = np.flatnonzero(
            cells != queries["cell"].to_numpy()[asks.query[request_idx]]
        )
        non_home = non_home[
            np.lexsort(
                (
                    lower_bounds[non_home],
                    request_idx[non_home],
                    cells[non_home],
                    asks.query[request_idx[non_home]],
                )
            )
        ]
        nearest_leaves = non_home[
            _find_run_starts(cells[non_home], request_idx[non_home])
        ]
        request_idx = request_idx[nearest_leaves]
        cells = cells[nearest_leaves]
        lower_bounds = lower_bounds[nearest_leaves]

        offsets = _find_run_starts(asks.query[request_idx], cells)
        bounds = _build_struct_lists(
            offsets, target=asks.targets[request_idx], least=lower_bounds
        )
        query_idx = asks.query[request_idx[offsets]]
        cells = cells[offsets]
        order = np.lexsort((np.minimum.reduceat(lower_bounds, offsets), query_idx))
        candidates = _build_struct_lists(
            _find_run_starts(query_idx),
            cell=cells[order].astype(np.int32),
            bounds=bounds.take(order),
        )
        return (
            queries.select([*_QUERY_KEY_COLUMNS, "point"])
            .take(np.unique(query_idx))
            .append_column("stops", candidates)
        )


def _iter_query_routes(
    donor_sample: np.ndarray, query_sample: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield SQL predicates that split queries by missing high-spread coordinate, each with its subset of the sample."""
    spreads = (
        np.abs(np.ma.masked_invalid(donor_sample).anom(axis=0)).sum(axis=0).filled(0)
    )
    min_route_size = max(MIN_ROUTE_SHARE * len(query_sample), 1)
    remainder_sql = "true"
    for axis in np.argsort(-spreads)[:MAX_ROUTING_COORDINATES]:
        if (is_missing := np.isnan(query_sample[:, axis])).sum() >= min_route_size:
            yield f"{remainder_sql} AND isnan(point[{axis}])", query_sample[is_missing]
            remainder_sql = f"{remainder_sql} AND NOT isnan(point[{axis}])"
            query_sample = query_sample[~is_missing]
    yield remainder_sql, query_sample


def _assign_leaves_to_cells(
    cuts: KDTree, leaf_sizes: Mapping[int, int], cell_rows: int
) -> np.ndarray:
    """Map leaves to cells. Small leaves, mostly of incomplete donors, share a cell since the same queries visit them."""
    leaf_to_cell = np.arange(len(cuts.child))
    stack = [0]
    capacity = 0
    while stack:
        if child := cuts.child[node := stack.pop()]:
            stack += [child, child + 1]
        elif 0 < leaf_sizes.get(node, 0) < cell_rows / 2:
            if leaf_sizes[node] > capacity:
                shared_cell, capacity = node, cell_rows
            leaf_to_cell[node], capacity = shared_cell, capacity - leaf_sizes[node]
    return leaf_to_cell


@dataclass
class DonorPool:
    """Donor rows whose ``targets`` can be used to impute rows that are close to them in ``coordinates``.

    ``table`` has one column per entry, which Parquet writes, reads and compresses far better than a single array.
    """

    table: DataFrame
    size: int
    coordinates: Sequence[str]
    targets: Sequence[str]
    count: int
    cell_rows: int = ROWS_PER_CELL

    @classmethod
    def gather(
        cls,
        train: DataFrame,
        key: str,
        coordinates: Sequence[str],
        targets: Sequence[str],
        count: int,
        cell_rows: int = ROWS_PER_CELL,
    ) -> "DonorPool":
        """Build a pool from ``train``, keeping at most ``count`` duplicates of a donor. ``key`` must be an integer column."""
        entries = list(dict.fromkeys([*coordinates, *targets]))
        columns = [f"entry_{i}" for i in range(len(entries))]
        value_exprs = (
            f"{finite_or_default(name, math.nan)} AS {column}"
            for name, column in zip(entries, columns)
        )
        has_target_exprs = [
            f"NOT isnan({column})" for column in columns[len(coordinates) :]
        ]
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(_FINGERPRINT_COLUMNS)} ORDER BY donor_id)"
        # Spark pushes the final filter down as a map-side per-group limit, before the shuffle.
        donors_df = (
            train.dropna("all", subset=list(targets))
            .selectExpr(f"bigint({quoted(key)}) AS donor_id", *value_exprs)
            .selectExpr(
                "*",
                *_fingerprint_exprs(*columns[: len(coordinates)], *has_target_exprs),
            )
            .selectExpr("donor_id", *columns, f"{row_number_sql} AS copy")
            .where(f"copy <= {count}")
        )
        with limit_codegen_method_size(train.sparkSession):
            return cls(
                *materialize_with_aggregate(donors_df.drop("copy"), "donors"),
                coordinates,
                targets,
                count,
                cell_rows,
            )

    @property
    def entries(self) -> list[str]:
        return list(dict.fromkeys([*self.coordinates, *self.targets]))

    def mean_for(self, target: str) -> str:
        """Return SQL for the mean value of the donors that ``attach`` found for ``target``."""
        return f"neighbours.means[{self.targets.index(target)}]"

    def finds_for(self, target: str) -> str:
        """Return SQL for the donors of ``target`` as an array of (``distance``, ``donor_id``, ``value``), nearest first."""
        return f"neighbours.finds[{self.entries.index(target)}]"

    def attach(
        self, rows: DataFrame, slack: float = 1.0, with_finds: bool = True
    ) -> DataFrame:
        """Add a ``neighbours`` column describing the nearest donors for each target that is null in the row.

        Distance is the mean squared difference over the coordinates present in both rows; ties go to the lower id.
        A ``slack`` above 1 makes the search approximate: fewer donors are examined, and the square root of the
        largest distance returned is at most ``slack`` times that of an exact search.
        """
        has_null_target = any_null(self.targets)
        keyed_df = rows.selectExpr(
            "*", f"IF({has_null_target}, {_point_sql(self.entries)}, NULL) AS point"
        )
        keyed_df = keyed_df.selectExpr("*", *_fingerprint_exprs("point"))
        queries = self._distinct_queries(keyed_df.where(has_null_target))
        donors = _Placed.in_one_cell(self._points(), self.size)
        if not queries.sizes[0] or not donors.sizes[0]:
            null_struct_sql = f"CAST(NULL AS struct<means: array<double>, finds: map<int, {_NEIGHBOURS_TYPE}>>)"
            return rows.selectExpr("*", f"{null_struct_sql} AS neighbours")

        search = _PartitionSearch(
            len(self.entries), len(self.coordinates), self.count, reach=1 / slack**2
        )
        if donors.sizes[0] <= self.cell_rows:
            packed_donors = donors._replace(rows=self._packs(SINGLE_LEAF_TREE, search))
            nearest_df = self._nearest_finds(self._ask(queries, packed_donors, search))
        else:
            nearest_df = self._ask_across_cells(queries, donors, search)
        lookup_df = materialize(self._answers(nearest_df, with_finds), "neighbours")
        if fits_broadcast(lookup_df):
            joined_df = join_lookup(keyed_df, lookup_df, _FINGERPRINT_COLUMNS)
        else:
            incomplete_df = join_lookup(
                keyed_df.where(has_null_target), lookup_df, _FINGERPRINT_COLUMNS
            )
            joined_df = union_all([incomplete_df, rows.where(f"NOT {has_null_target}")])
        return joined_df.selectExpr(*map(quoted, rows.columns), "neighbours")

    def _points(self) -> DataFrame:
        """Return the donors with their entries in a ``point`` array. Older saved pools already have this schema."""
        if "point" in self.table.columns:
            return self.table
        return self.table.selectExpr(
            "donor_id", f"{array_sql(self.table.columns[1:])} AS point"
        )

    def _target_entries(self) -> str:
        return array_sql(str(self.entries.index(name)) for name in self.targets)

    def _distinct_queries(self, incomplete_df: DataFrame) -> _Placed:
        missing_targets_sql = (
            f"filter({self._target_entries()}, target -> isnan(point[target]))"
        )
        requests_sql = f"transform({missing_targets_sql}, target -> named_struct('target', target, 'radius', double('inf'))) AS asks"
        queries_df = incomplete_df.groupBy(*_FINGERPRINT_COLUMNS).agg(
            demand(), *named(point="first(point)")
        )
        return _Placed.in_one_cell(
            *materialize_with_aggregate(
                queries_df.selectExpr("*", requests_sql), "neighbour-queries"
            )
        )

    def _ask_across_cells(
        self, queries: _Placed, donors: _Placed, search: _PartitionSearch
    ) -> DataFrame:
        """Partition the donors into cells and search them. Sampling affects only the splits, never the results."""
        sample_size = (
            min(math.ceil(donors.sizes[0] / self.cell_rows), MAX_CELLS)
            * SAMPLE_PER_CELL
        )
        donor_sample = donors.sample(sample_size, search.width)
        query_sample = queries.sample(QUERY_SAMPLE_SIZE, search.width)
        route_jobs = [
            partial(
                self._route,
                queries.rows.where(predicate),
                cut(donor_sample, route_sample, SAMPLE_PER_CELL, sampled=True),
                search,
            )
            for predicate, route_sample in _iter_query_routes(
                donor_sample, query_sample
            )
        ]
        return union_all(run_in_parallel(self.table.sparkSession, route_jobs))

    def _route(
        self, queries_df: DataFrame, cuts: KDTree, search: _PartitionSearch
    ) -> DataFrame:
        donors, routing_search = self._in_cells(cuts, search)
        routed_queries = queries_df.drop("cell").mapInArrow(
            routing_search.send_home, f"{_QUERY_SCHEMA}, cell int"
        )
        routed_queries = _Placed.counted(materialize(routed_queries, "home-queries"))
        return self._in_waves(
            self._ask(routed_queries, donors, routing_search),
            sum(routed_queries.sizes.values()),
            donors,
            search,
        )

    def _in_waves(
        self,
        found: DataFrame,
        query_count: int,
        donors: _Placed,
        search: _PartitionSearch,
    ) -> DataFrame:
        """Search the candidate cells in ``found`` in rounds until none remain, and return each query's nearest donors.

        The number of cells per query at least doubles each round, so few rounds are needed. It grows faster once
        most queries have finished, provided the round sends no more than ``query_count`` query replicas.
        """
        finished_dfs, cells_per_query = [], 0
        while True:
            pruned_df = self._tightened(found, search.reach)
            pruned_df, pending_count = materialize_with_aggregate(
                pruned_df, "wave", "count_if(size(stops) > 0)"
            )
            finished_dfs.append(
                pruned_df.where("size(stops) = 0").select(*_QUERY_KEY_COLUMNS, "finds")
            )
            if not pending_count:
                return union_all(finished_dfs)
            cells_per_query, pending_df = max(
                2 * cells_per_query, query_count // pending_count
            ), pruned_df.where("size(stops) > 0")
            requests_sql = f"transform(bounds, bound -> named_struct('target', bound.target, 'radius', {self._to_beat()}))"
            current_cells_sql, deferred_cells_sql = (
                f"filter(stops, (stop, place) -> place {op} {cells_per_query})"
                for op in ("<", ">=")
            )
            round_queries = pending_df.selectExpr(
                *_QUERY_KEY_COLUMNS, "point", "finds", f"inline({current_cells_sql})"
            )
            round_queries = _Placed.counted(
                round_queries.selectExpr(
                    *_QUERY_KEY_COLUMNS, "point", f"{requests_sql} AS asks", "cell"
                )
            )
            state_df = pending_df.selectExpr(
                *_QUERY_KEY_COLUMNS,
                "point",
                f"{deferred_cells_sql} AS stops",
                "flatten(map_values(finds)) AS finds",
            )
            found = state_df.union(self._ask(round_queries, donors, search))

    def _to_beat(self) -> str:
        """Return SQL for the search radius of ``bound.target``: its k-th nearest distance so far, or infinity."""
        return f"coalesce(get(finds[bound.target], {self.count - 1}).distance, double('inf'))"

    def _tightened(self, found: DataFrame, reach: float) -> DataFrame:
        """Merge results into one row per query and prune candidate cells that cannot improve on its nearest donors."""
        bounds_sql = f"filter(stop.bounds, bound -> bound.least <= {self._to_beat()} * {double_literal(reach)})"
        candidates_sql = f"transform(coalesce(stops, array()), stop -> named_struct('cell', stop.cell, 'bounds', {bounds_sql}))"
        return self._nearest_finds(found, "point", "stops").withColumn(
            "stops", F.expr(f"filter({candidates_sql}, stop -> size(stop.bounds) > 0)")
        )

    def _packs(self, cuts: KDTree, search: _PartitionSearch) -> DataFrame:
        rows_per_pack = math.ceil(self.cell_rows / PACKS_PER_CELL)
        return self._points().mapInArrow(
            partial(search.pack, cuts, rows_per_pack), _PACK_SCHEMA
        )

    def _in_cells(
        self, cuts: KDTree, search: _PartitionSearch
    ) -> tuple[_Placed, _PartitionSearch]:
        """Return the packed donors assigned to cells, and a copy of ``search`` with the cells' exact bounding boxes."""
        packs_df = materialize(self._packs(cuts, search), "donor-cells")

        # Spark orders NaN above all other doubles, so the maximum of an entry with missing values is NaN.
        aggregates = named(
            low="min(low)",
            high="max(high)",
            total="sum(total)",
            known="sum(known)",
            size="sum(size)",
        )
        explode_sql = (
            f"posexplode(arrays_zip({', '.join(Extents._fields)})) AS (entry, extent)"
        )
        leaf_stats = (
            packs_df.selectExpr("cell", "size", explode_sql)
            .select("cell", "size", "entry", "extent.*")
            .groupBy("cell", "entry")
            .agg(*aggregates)
            .toArrow()
            .to_pandas()
            .pivot(index="cell", columns="entry")
        )
        extents = Extents(*(leaf_stats[name].to_numpy() for name in Extents._fields))
        boxes = Boxes.from_leaves(
            cuts, search.width, leaf_stats.index.to_numpy(), extents
        )
        sizes = leaf_stats["size", 0]
        leaf_to_cell = _assign_leaves_to_cells(cuts, sizes.to_dict(), self.cell_rows)
        mapping_df = create_small_dataframe(
            packs_df.sparkSession,
            zip(sizes.index, leaf_to_cell[sizes.index]),
            "leaf int, cell int",
        )
        packs_df = (
            packs_df.withColumnRenamed("cell", "leaf")
            .join(F.broadcast(mapping_df), "leaf")
            .drop("leaf")
        )
        sizes = sizes.groupby(leaf_to_cell[sizes.index]).sum().to_dict()
        return _Placed(packs_df, sizes), replace(
            search, boxes=boxes, cell_of=leaf_to_cell
        )

    def _ask(
        self, queries: _Placed, donors: _Placed, search: _PartitionSearch
    ) -> DataFrame:
        """Search each query's assigned cell, using one block of work per (donor shard, query chunk) pair."""
        spark = queries.rows.sparkSession
        queries_per_core = math.ceil(
            sum(queries.sizes.values()) / spark.sparkContext.defaultParallelism
        )
        chunk_rows = min(max(queries_per_core, MIN_CHUNK_ROWS), MAX_CHUNK_ROWS)
        cell_layouts, num_blocks = [], 0
        for cell in sorted(queries.sizes, key=queries.sizes.get, reverse=True):
            num_shards = math.ceil(donors.sizes[cell] / (SHARD_FACTOR * self.cell_rows))
            num_chunks = math.ceil(queries.sizes[cell] / chunk_rows)
            cell_layouts.append((cell, num_blocks, num_shards, num_chunks))
            num_blocks += num_shards * num_chunks
        layout_df = F.broadcast(
            create_small_dataframe(
                spark, cell_layouts, "cell int, first_block int, shards int, chunks int"
            )
        )
        num_partitions = max(min(num_blocks, 4 * cpu_bound_task_count(spark)), 1)

        def with_layout(rows: DataFrame) -> DataFrame:
            if len(cell_layouts) == len(donors.sizes) == 1:
                return rows.withColumns(
                    dict(zip(layout_df.columns, map(F.lit, cell_layouts[0])))
                )
            return rows.join(layout_df, "cell")

        def replicate_to_blocks(
            rows: DataFrame, replica_count_col: str, shard: str, chunk: str
        ) -> DataFrame:
            return (
                with_layout(rows)
                .selectExpr(
                    "*", f"explode(sequence(0, {replica_count_col} - 1)) AS copy"
                )
                .selectExpr(
                    *rows.columns,
                    "copy",
                    f"int(first_block + {shard} * chunks + {chunk}) AS block",
                )
            )

        schema = to_arrow_schema(StructType.fromDDL(_SEARCH_RESULT_SCHEMA))

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for result in search.search_blocks(batches):
                yield from result.cast(schema).to_batches()

        query_blocks_df = replicate_to_blocks(
            queries.rows,
            "shards",
            shard="copy",
            chunk=f"pmod({_FINGERPRINT_COLUMNS[0]}, chunks)",
        )
        donor_blocks_df = replicate_to_blocks(
            donors.rows.select(_PACK_COLUMNS),
            "chunks",
            shard="pmod(xxhash64(first_id), shards)",
            chunk="copy",
        )
        blocks_df = union_all([query_blocks_df, donor_blocks_df]).repartitionById(
            num_partitions, "block"
        )
        return blocks_df.sortWithinPartitions("block", F.isnull("pack")).mapInArrow(
            search_blocks, _SEARCH_RESULT_SCHEMA
        )

    def _nearest_finds(self, found: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Keep the ``count`` nearest donors per query and target. Each block searched contributes at most ``count``."""
        top_k_sql = (
            f"slice(filter(pooled, find -> find.target = target), 1, {self.count})"
        )
        neighbours_sql = f"map_from_entries(transform(array_distinct(pooled.target), target -> (target, {top_k_sql})))"
        passthrough_aggs = {name: f"first({name}, true)" for name in passthrough_cols}
        return (
            found.groupBy(*_QUERY_KEY_COLUMNS)
            .agg(
                *named(
                    pooled="sort_array(flatten(collect_list(finds)))",
                    **passthrough_aggs,
                )
            )
            .selectExpr(
                *_QUERY_KEY_COLUMNS, *passthrough_cols, f"{neighbours_sql} AS finds"
            )
        )

    def _answers(self, nearest_df: DataFrame, with_finds: bool) -> DataFrame:
        mean_sql = "aggregate(finds[target].value, 0D, (total, value) -> total + value) / size(finds[target])"
        means_sql = (
            f"transform({self._target_entries()}, target -> {mean_sql}) AS means"
        )
        return nearest_df.selectExpr(
            *_QUERY_KEY_COLUMNS,
            f"struct({means_sql}{', finds' if with_finds else ''}) AS neighbours",
        )


@dataclass
class NeighbourFill(Step):
    """Imputes each missing value with the mean of its nearest donors, falling back to the training mean.

    With ``keep_finds``, the output retains the ``neighbours`` column that ``pool.finds_for`` reads.
    """

    pool: DonorPool
    means: dict[str, float | None]
    slack: float = 1.0
    source: str = "neighbours"
    keep_finds: bool = False

    def _transform(self, rows: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({self.pool.mean_for(name)}, {double_literal(mean)})"
            for name, mean in self.means.items()
        }
        imputed_df = fill(
            self.pool.attach(rows, self.slack, self.keep_finds), fill_exprs, self.source
        )
        return imputed_df if self.keep_finds else imputed_df.drop("neighbours")


@dataclass
class NeighbourImputer(Fitter):
    """Imputes ``columns`` from the training rows nearest in ``coordinates``, which defaults to ``columns``.

    Donors are selected per missing value from the rows that have it, and distances never use imputed values.
    """

    columns: Sequence[str]
    key: str
    coordinates: Sequence[str] | None = None
    neighbours: int = 5
    slack: float = 1.0
    source: str = "neighbours"
    cell_rows: int = ROWS_PER_CELL

    def _fit(self, train: DataFrame) -> NeighbourFill:
        def build_pool() -> DonorPool:
            coordinates = self.coordinates or self.columns
            return DonorPool.gather(
                train,
                self.key,
                coordinates,
                self.columns,
                self.neighbours,
                self.cell_rows,
            )

        compute_means = partial(overall_statistics, train, self.columns, "mean")
        pool, means = run_in_parallel(train.sparkSession, [build_pool, compute_means])
        return NeighbourFill(pool, means, self.slack, self.source)
