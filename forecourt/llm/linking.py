"""Compute connected components from candidate buckets without enumerating pairs or collecting large groups.

Nodes are compared in tiles of bounded size, and each tile emits only the edges needed to span its groups. An
oversized bucket is first compared chunk by chunk, which connects a cluster of near-duplicates in linear time. Only
the members still outside its largest component then need to be compared with all the others.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import join_salted, write_to_staging

EDGES_AT_ONCE = 1_000_000
_EDGE_SCHEMA = "node long, root long"

# Takes complete tiles in ascending order and returns, for each row, the index of the first row in its group.
GroupingFn = Callable[[pa.RecordBatch], np.ndarray]


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of ``left[i]`` and ``right[i]``. ``roots`` maps each member to its group's smallest member."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents


def _build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    edges = np.column_stack([nodes, nodes[roots]])
    edges = np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0)
    return pa.record_batch({"node": edges[:, 0], "root": edges[:, 1]})


def colliding(members: DataFrame) -> DataFrame:
    """Return the (``bucket``, ``node``) rows whose bucket has more than one member.

    Adds the bucket's size as ``demand`` and its smallest node as ``leader``.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("demand"), F.min("node").alias("leader")
    )
    buckets = write_to_staging(buckets.filter("demand > 1"), "buckets")
    return write_to_staging(
        join_salted(members, buckets, "bucket", "node"), "colliding"
    )


def build_chunk_tiles(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Hash-partition each bucket into chunks of about ``chunk_rows`` and return (``tile``, ``node``) rows.

    The bucket's leader is replicated to every chunk.
    """
    num_chunks = f"ceil(demand / {chunk_rows})"
    ids = f"IF(node = leader, sequence(0, {num_chunks} - 1), array(pmod(xxhash64(bucket, node), {num_chunks})))"
    return members.selectExpr("*", f"explode({ids}) AS chunk").selectExpr(
        "xxhash64(bucket, chunk) AS tile", "node"
    )


def build_cross_component_tiles(labeled: DataFrame, chunk_rows: int) -> DataFrame:
    """Build tiles so that any two nodes with the same ``bucket`` and a different ``root`` share a tile."""
    agg_exprs = [
        "max_by(root, struct(count, root)) AS main",
        "max(count) AS inside",
        "sum(count) AS demand",
    ]
    bucket_stats = (
        labeled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(*map(F.expr, agg_exprs))
    )
    n_main, n_rest = (
        f"ceil({num_rows} / {chunk_rows})"
        for num_rows in ("inside", "(demand - inside)")
    )
    return (
        join_salted(
            labeled,
            write_to_staging(bucket_stats.filter("inside < demand"), "divided"),
            "bucket",
            "node",
        )
        .selectExpr(
            *("bucket", "node"),
            f"IF(root = main, {n_rest} + pmod(xxhash64(node), {n_main}), pmod(xxhash64(node), {n_rest})) AS own",
            f"explode(sequence(0, {n_rest} + IF(root = main, 0, {n_main}) - 1)) AS other",
        )
        .filter("own != other")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile", "node"
        )
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Re-split ``batches``, which must be sorted by ``key``, at key boundaries once ``min_rows`` are buffered."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            batch = pa.concat_batches(buffered)
            keys = batch[key].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield batch[:last_key_start]
            buffered = [batch[last_key_start:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _link_tiles(
    tiles: DataFrame, group_fn: GroupingFn, features: DataFrame | None
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, "tile"):
            yield _build_star_edges(batch["node"].to_numpy(), group_fn(batch))

    tiles = tiles if features is None else tiles.join(features, "node")
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(link_partition, _EDGE_SCHEMA)
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that connect the same nodes."""
    for batch in _rebatch_by_key(batches, "node", EDGES_AT_ONCE):
        nodes, inverse = np.unique(
            np.concatenate([col.to_numpy() for col in batch.columns]),
            return_inverse=True,
        )
        yield _build_star_edges(
            nodes, union_groups(np.arange(len(nodes)), *inverse.reshape(2, -1))
        )


def components(input_edges: DataFrame) -> DataFrame:
    """Return connected components as (``node``, ``root``) rows.

    ``root`` is the smallest node of the component and has no row of its own.

    Each iteration contracts edges within partitions and then points every edge at its root's root (pointer
    jumping), until only stars remain. Edges are partitioned by their larger endpoint to avoid skew on hub nodes.
    """
    edges = input_edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        edges = (
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_local_edges, _EDGE_SCHEMA)
        )
        edges = write_to_staging(edges, "links")
        unconverged = (
            edges.selectExpr(
                "stack(2, node, root, root, bigint(NULL)) AS (root, above)"
            )
            .groupBy("root")
            .agg(
                *map(
                    F.expr,
                    [
                        "min(above) above",
                        "count(above) upward",
                        "count_if(above IS NULL) demand",
                    ],
                )
            )
            .filter("upward > 1 OR (upward = 1 AND demand > 0)")
        )
        unconverged = write_to_staging(unconverged, "unsettled")
        if unconverged.isEmpty():
            return edges
        edges = join_salted(edges, unconverged, "root", "node", "left")
        edges = edges.selectExpr("node", "coalesce(above, root) AS root")


def find_bucket_components(
    members: DataFrame,
    group_fn: GroupingFn,
    chunk_rows: int,
    features: DataFrame | None = None,
) -> DataFrame:
    """Return the ``components`` that would result from applying ``group_fn`` to each bucket in full.

    ``members`` is the output of ``colliding``. ``features`` holds any extra per-node columns ``group_fn`` needs.
    """
    edges = components(
        _link_tiles(build_chunk_tiles(members, chunk_rows), group_fn, features)
    )
    oversized = members.filter(F.col("demand") > chunk_rows)
    if oversized.isEmpty():
        return edges
    labeled = oversized.join(edges, "node", "left").selectExpr(
        "bucket", "node", "coalesce(root, node) AS root"
    )
    tiles = write_to_staging(build_cross_component_tiles(labeled, chunk_rows), "tiles")
    return (
        edges
        if tiles.isEmpty()
        else components(edges.union(_link_tiles(tiles, group_fn, features)))
    )
