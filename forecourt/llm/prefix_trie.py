"""Build a prefix trie over conversation turns and compute the savings from deduplicating each shared prefix.

1. Each turn is reduced to a 128-bit fingerprint and a size, so no text is shuffled.
2. Conversations are sorted by their fingerprints and partitioned into shards with equal numbers of turns. A common
   prefix or a large group of duplicates is therefore spread across many shards.
3. Each shard encodes its trie as balanced parentheses. A subtree ends at its closing bit, its leaves are counted with
   rank queries, and its member counts and savings are differences of prefix sums.
4. Only the nodes on a shard's first and last paths (its spines) can also appear in other shards. Each shard receives
   a copy of the preceding path, which makes its partial aggregates for these nodes additive, so they merge by summing.

Conversations are split into tiers of bounded length, so row size is bounded however long a conversation is. Each
tier after the first forms a separate small trie rooted at an anchor, the fingerprint of all preceding turns.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import named
from forecourt.llm.parentheses import BalancedParentheses
from forecourt.llm.tables import eager_shuffle_cleanup, write_to_staging
from forecourt.llm.words import counts_to_offsets, ranges
from forecourt.operators.lookups import KEY_COUNT_COL, join_lookup
from forecourt.operators.ranks import positions, with_running_sums
from forecourt.workspace import materialize_with_aggregate

TURNS_PER_SHARD = 1 << 16
TURNS_PER_TIER = 1 << 10
FINGERPRINT_BYTES = 16
DIGESTS_PER_BATCH = 10_000

_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", *_TOTAL_COLUMNS)
_PARTIAL_NODE_SCHEMA = f"{', '.join(f'{name} long' for name in _NODE_COLUMNS)}, is_anchor boolean, spine binary, parent_spine binary, "
_PARTIAL_NODE_SCHEMA += "ends array<long>"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, with nodes keyed by ``depth`` and ``conv_id``.

    A node's members are the conversations that start with its prefix, and ``conv_id`` is the smallest member id.

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (the member count), ``n_children`` and two subtree totals:
    ``n_leaves`` and ``saved``, the savings from storing each node once instead of once per member. In ``endings``,
    ``ends`` lists the conversations that end at a node, in ascending chunks of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ends_digest(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the sorted, comma-joined conversation ids ending at a node.

        SHA-256 cannot be parallelized, so each node's chunks are hashed sequentially, in constant memory.
        """
        chunks = self.endings.repartition("conv_id", "depth").sortWithinPartitions(
            "conv_id", "depth", F.col("ends")[0]
        )
        chunks = chunks.selectExpr(
            "conv_id", "depth", "binary(array_join(ends, ',')) AS ids"
        )
        digests = chunks.mapInArrow(
            _compute_digests, "conv_id long, depth long, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
            {"ends_sha256": empty_digest}
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    shard_turns: int = TURNS_PER_SHARD,
    tier_turns: int = TURNS_PER_TIER,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with the root at depth 0.

    ``conversations`` may supply additional ids that have no turns; these end at the root. ``size`` is the cost of a
    turn and defaults to the UTF-8 byte length of its text. Two turns are equal if their role and full text match,
    treating null as empty. Turns are ordered by ``turn``, nulls first, with ties broken by fingerprint. Duplicate rows
    count as separate turns. Rows with a null ``conv_id`` are dropped and extra columns are ignored. If there are no
    conversations, the trie has no nodes, not even a root.
    """
    if shard_turns <= tier_turns:
        raise ValueError("a shard must have room for more turns than a tier")
    with eager_shuffle_cleanup(turns.sparkSession):
        tiers, max_tier = materialize_with_aggregate(
            _split_into_tiers(turns, conversations, size, tier_turns),
            "tiers",
            "max(tier)",
        )
        build_nodes = partial(
            _build_partial_nodes, shard_turns=shard_turns, tier_turns=tier_turns
        )
        if max_tier:
            tiers = _add_subtree_totals(
                write_to_staging(_prepend_anchors(tiers), "anchored"),
                build_nodes,
                tier_turns,
            )
        partial_nodes = build_nodes(tiers)
        spines = write_to_staging(_merge_spine_nodes(partial_nodes), "spines")
    nodes = (
        partial_nodes.filter("spine IS NULL")
        .drop("ends")
        .unionByName(spines, allowMissingColumns=True)
    )
    parent_lookup = spines.selectExpr(
        "spine AS parent_spine",
        "conv_id AS shared_parent",
        f"n_children AS {KEY_COUNT_COL}",
    )
    nodes = join_lookup(
        nodes.filter("NOT is_anchor OR depth = 0"), parent_lookup, ["parent_spine"]
    )
    nodes = nodes.withColumn(
        "parent_conv_id", F.coalesce("shared_parent", "parent_conv_id")
    )

    conv_id_lookup = spines.selectExpr(
        "spine", "conv_id AS shared_id", f"n_convs AS {KEY_COUNT_COL}"
    )
    endings = join_lookup(
        partial_nodes.filter("size(ends) > 0").select(
            "spine", "conv_id", "depth", "ends"
        ),
        conv_id_lookup,
        ["spine"],
    )
    return PrefixTrie(
        nodes.select(*_NODE_COLUMNS),
        endings.selectExpr("nvl(shared_id, conv_id) AS conv_id", "depth", "ends"),
    )


def _fingerprint(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, FINGERPRINT_BYTES)


def _split_into_tiers(
    turns: DataFrame,
    conversations: DataFrame | None,
    size: Column | None,
    tier_turns: int,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``tier`` with its ``path`` (anchor, then turn fingerprints) and ``sizes``.

    A conversation's last tier has fewer than ``tier_turns`` turns and may be empty. All other tiers are full.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    fingerprinted = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        _fingerprint(F.concat_ws(":", F.octet_length(role), role, text)).alias(
            "symbol"
        ),
        F.coalesce(F.octet_length(text) if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
    )
    end_markers = fingerprinted.select("conv_id")
    end_markers = (
        end_markers
        if conversations is None
        else end_markers.union(conversations.select(F.col("conv_id").cast("long")))
    )
    steps = fingerprinted.unionByName(
        end_markers.distinct(), allowMissingColumns=True
    ).filter("conv_id IS NOT NULL")
    steps = steps.selectExpr(
        "*", "symbol IS NULL AS is_end", "monotonically_increasing_id() AS copy"
    )
    steps = positions(
        write_to_staging(steps, "steps"),
        ["is_end", "turn", "symbol", "copy"],
        ["conv_id"],
    )
    collect_turns_sql = "sort_array(collect_list(IF(is_end, NULL, struct(position, symbol, size)))) AS turns"
    tiers = steps.groupBy("conv_id", F.expr(f"position DIV {tier_turns} AS tier")).agg(
        F.expr(collect_turns_sql)
    )
    return tiers.selectExpr(
        "conv_id",
        "tier",
        f"concat(array(unhex(repeat('00', {FINGERPRINT_BYTES}))), turns.symbol) AS path",
        "concat(array(0L), turns.size) AS sizes",
        *(f"0L AS {name}" for name in _TOTAL_COLUMNS),
    )


def _prepend_anchors(tiers: DataFrame) -> DataFrame:
    """Set each path's first element to its tier's anchor, derived from running sums of the preceding tiers' hashes."""
    lanes = [f"lane_{lane}" for lane in range(FINGERPRINT_BYTES // 4)]
    hashed = tiers.selectExpr(
        "*",
        "sha2(concat(tier, ':', array_join(transform(path, s -> hex(s)), '')), 256) AS hash",
    )
    hashed = hashed.withColumns(
        {
            name: F.conv(F.substring("hash", 8 * lane + 1, 8), 16, 10).cast("long")
            for lane, name in enumerate(lanes)
        }
    )
    anchor = _fingerprint(
        F.concat_ws(":", "tier", *(f"{name}_before" for name in lanes))
    )
    path = F.concat(F.array(anchor), F.slice("path", 2, F.size("path")))
    return (
        with_running_sums(hashed, ["tier"], lanes, ["conv_id"])
        .withColumn("path", path)
        .select(*tiers.columns)
    )


def _add_subtree_totals(
    tiers: DataFrame, build_nodes: Callable[[DataFrame], DataFrame], tier_turns: int
) -> DataFrame:
    """Add to each tier the child count, leaf count and savings of the subtree below its last node.

    An anchor's totals are attributed to its member with the smallest id, so summing over members counts them once.
    """
    anchors = build_nodes(tiers.filter("tier > 0")).filter("is_anchor")
    anchors = anchors.filter("spine IS NULL").unionByName(
        _merge_spine_nodes(anchors), allowMissingColumns=True
    )
    anchor_totals = anchors.selectExpr(
        "conv_id", f"depth DIV {tier_turns} - 1 AS tier", *_TOTAL_COLUMNS
    )
    joined = (
        tiers.drop(*_TOTAL_COLUMNS)
        .join(anchor_totals, ["conv_id", "tier"], "left")
        .fillna(0, list(_TOTAL_COLUMNS))
    )
    summed = with_running_sums(
        joined, [F.desc("tier")], ["n_leaves", "saved"], ["conv_id"]
    )
    summed = summed.withColumns(
        {name: F.col(name) + F.col(f"{name}_before") for name in ("n_leaves", "saved")}
    )
    return write_to_staging(summed.select(*tiers.columns), "credited")


def _build_partial_nodes(
    tiers: DataFrame, shard_turns: int, tier_turns: int
) -> DataFrame:
    """Sort and shard ``tiers``, then build each shard's nodes. A shard's last path is replicated to the next shard."""
    sharded = with_running_sums(
        tiers.withColumn("load", F.size("path")), ["path", "conv_id"], ["load"]
    )
    shard_ids_sql = f"sequence(load_before DIV {shard_turns}, (load_before + load) DIV {shard_turns})"
    sharded = sharded.selectExpr(
        *tiers.columns, "load_before", f"posexplode({shard_ids_sql}) AS (shown, shard)"
    )
    nodes = sharded.groupBy("shard").applyInArrow(
        lambda shard: _build_shard_nodes(shard, tier_turns), _PARTIAL_NODE_SCHEMA
    )
    return write_to_staging(nodes, "shard-nodes")


def _merge_spine_nodes(partial_nodes: DataFrame) -> DataFrame:
    sums = {name: f"sum({name})" for name in ("n_convs", *_TOTAL_COLUMNS)}
    grouped = partial_nodes.filter("spine IS NOT NULL").groupBy(
        "spine", "parent_spine", "depth", "is_anchor"
    )
    return grouped.agg(*named(conv_id="min(conv_id)", **sums))


def _common_prefix_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each path and the previous path."""
    starts = counts_to_offsets(lengths)[:-1]
    prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
    depths = ranges(np.zeros_like(lengths), lengths)
    matches_prev = (depths < prev_lengths) & (
        symbols == symbols[np.arange(len(symbols)) - prev_lengths]
    )
    return np.minimum.reduceat(
        np.where(matches_prev, np.repeat(lengths, lengths), depths), starts
    )


def _build_shard_nodes(shard: pa.Table, tier_turns: int) -> pa.Table:
    """Compute partial aggregates for every node in a shard. A replicated (``shown``) path adds no members or nodes."""
    shard = shard.sort_by("load_before").combine_chunks()
    paths, (conv_ids, tiers) = shard["path"].chunk(0), (
        shard[name].to_numpy() for name in ("conv_id", "tier")
    )
    symbols = np.frombuffer(
        b"".join(paths.flatten().to_pylist()), f"V{FINGERPRINT_BYTES}"
    )
    lengths = paths.value_lengths().to_numpy().astype(np.int64)
    is_owned = shard["shown"].to_numpy() == 0
    lcp_lengths = _common_prefix_lengths(symbols, lengths)
    starts = counts_to_offsets(lengths)[:-1]

    # Each path opens the nodes it does not share with the previous path and closes those not shared with the next.
    run_lengths = np.column_stack(
        [lengths - lcp_lengths, lengths - np.append(lcp_lengths[1:], 0)]
    ).ravel()
    bits = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    tree = BalancedParentheses(bits)
    open_positions = np.flatnonzero(bits)
    path_ends = np.cumsum(run_lengths)[0::2]
    close_positions = tree.find_close(open_positions)
    levels = tree.excess(open_positions)
    parents = np.arange(len(open_positions))
    parents[levels > 0] = tree.opens.rank(tree.enclose(open_positions[levels > 0]))
    member_start = np.searchsorted(path_ends, open_positions, "right")
    member_stop = np.searchsorted(path_ends, close_positions, "right")

    def sum_over_members(values: np.ndarray) -> np.ndarray:
        cumulative = counts_to_offsets(values)
        return cumulative[member_stop] - cumulative[member_start]

    def sum_over_subtree(values: np.ndarray) -> np.ndarray:
        cumulative = counts_to_offsets(values)
        return cumulative[tree.opens.rank(close_positions)] - cumulative[:-1]

    member_counts = sum_over_members(is_owned)
    is_new = is_owned[member_start]
    sizes = shard["sizes"].chunk(0).flatten().to_numpy()[starts[member_start] + levels]
    # The last node of a full tier is not a true leaf, and that of a replicated path has already been counted.
    is_excluded_leaf = (levels == tier_turns) | ~is_new & (levels == lengths[0] - 1)
    deeper_tier_totals = {
        name: sum_over_members(shard[name].to_numpy() * is_owned)
        for name in _TOTAL_COLUMNS
    }
    child_counts = np.bincount(
        parents[is_new & (levels > 0)], minlength=len(open_positions)
    )
    leaf_counts = (
        tree.leaves.rank(close_positions)
        - tree.leaves.rank(open_positions)
        - sum_over_subtree(is_excluded_leaf)
    )
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([member_start, member_stop]).ravel()
    )[0::2]

    spine_keys = np.full(len(open_positions), None)
    for node in np.flatnonzero(~is_new | (member_stop == len(lengths))).tolist():
        parent_key = spine_keys[parents[node]] if levels[node] else b""
        symbol = symbols[starts[member_start[node]] + levels[node]].tobytes()
        spine_keys[node] = hashlib.sha256(parent_key + symbol).digest()[
            :FINGERPRINT_BYTES
        ]

    is_last_tier = is_owned & (lengths <= tier_turns)
    end_counts = np.bincount(
        tree.opens.rank(path_ends[is_last_tier]) - 1, minlength=len(open_positions)
    )
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": tiers[member_start] * tier_turns + levels,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=levels == 0),
            "n_convs": member_counts,
            "n_children": np.where(
                levels == tier_turns, deeper_tier_totals["n_children"], child_counts
            ),
            "n_leaves": leaf_counts + deeper_tier_totals["n_leaves"],
            "saved": sum_over_subtree((member_counts - is_new) * sizes)
            + deeper_tier_totals["saved"],
            "is_anchor": levels == 0,
            "spine": pa.array(spine_keys, pa.binary()),
            "parent_spine": pa.array(
                spine_keys[parents], pa.binary(), mask=levels == 0
            ),
            "ends": pa.ListArray.from_arrays(
                counts_to_offsets(end_counts), conv_ids[is_last_tier]
            ),
        }
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(node_key: tuple[int, int], chunks: Iterator[tuple]) -> dict:
        hasher = hashlib.sha256(next(chunks)[2])
        for chunk in chunks:
            hasher.update(b"," + chunk[2])
        return {
            "conv_id": node_key[0],
            "depth": node_key[1],
            "ends_sha256": hasher.hexdigest(),
        }

    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    digests = (
        hash_chunks(*group) for group in groupby(chunks, lambda chunk: chunk[:2])
    )
    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(digests, DIGESTS_PER_BATCH)
    )
