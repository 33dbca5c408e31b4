"""Count transducers: minimal acyclic automata that map a word sequence to its occurrence count.

Shorter sequences are padded with the empty symbol, so all paths have the same length and the states form layers. A
transducer is built incrementally from chunks of sorted paths: once a state can gain no more arcs, it is merged with
any equivalent state in a register (Daciuk, Mihov, Watson and Watson 2000).
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import mix, counts_to_offsets, ranges

PATHS_PER_CHUNK = 1 << 19


def encode_symbols(*arrays: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared symbol table in byte order, starting with the empty string, and each array as indices into it."""
    encoded = pa.concat_arrays(
        [pa.array([""]), *(array.cast(pa.string()) for array in arrays)]
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    labels = ranks[encoded.indices.to_numpy()[1:]]
    return encoded.dictionary.take(order), np.split(
        labels, np.cumsum([len(array) for array in arrays])[:-1]
    )


@dataclass(frozen=True)
class Paths:
    """Weighted sequences. Each column of ``labels`` encodes one sequence as zero-padded indices into ``symbols``."""

    symbols: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_lists(cls, sequences: pa.ListArray, depth: int) -> Self:
        """Create one path of weight 1 per sequence. Sequences must have at most ``depth`` symbols."""
        symbols, (flat_labels,) = encode_symbols(sequences.flatten())
        labels = np.zeros((depth, len(sequences)), np.int32)
        labels.T[np.arange(depth) < sequences.value_lengths().to_numpy()[:, None]] = (
            flat_labels
        )
        return cls(symbols, labels, np.ones(len(sequences), np.int64))

    def __len__(self) -> int:
        return len(self.weights)

    def __getitem__(self, chosen: slice | np.ndarray) -> Self:
        return Paths(self.symbols, self.labels[:, chosen], self.weights[chosen])

    def sort_keys(self) -> np.ndarray:
        """Return integer keys that preserve the sequences' lexicographic order and equality."""
        keys = np.zeros(len(self), np.int64)
        for labels in self.labels:
            radix = int(labels.max(initial=0)) + 1
            if (int(keys.max(initial=0)) + 1) * radix >> 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys *= radix
            keys += labels
        return keys

    def summed(self) -> Self:
        """Return the distinct sequences in ascending order, summing the weights of duplicates."""
        keys = self.sort_keys()
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return Paths(
            self.symbols,
            self.labels.take(order[group_starts], 1),
            np.add.reduceat(self.weights[order], group_starts),
        )

    def prefixes(self) -> Self:
        """Return every prefix of the sorted sequences in ascending order, with the total weight of those that share it."""
        is_new_prefix = np.logical_or.accumulate(
            np.diff(self.labels, prepend=np.int32(-1)) != 0
        )
        weights = np.zeros(self.labels.shape, np.int64)
        for layer_weights, group_starts in zip(
            weights, map(np.flatnonzero, is_new_prefix)
        ):
            layer_weights[group_starts] = np.add.reduceat(self.weights, group_starts)
        path_indices, depths = np.nonzero((is_new_prefix & (self.labels > 0)).T)
        labels = self.labels.take(path_indices, 1)
        labels *= np.arange(len(labels))[:, None] <= depths
        return Paths(self.symbols, labels, weights[depths, path_indices])

    def count_below(self, bound: list[str]) -> int:
        """Count the sequences that sort before ``bound``. The sequences must already be sorted."""

        def decode_path(index: int) -> list[str]:
            return [
                self.symbols[label].as_py() for label in self.labels[:, index].tolist()
            ]

        return bisect_left(range(len(self)), bound, key=decode_path)


class StateLayer(NamedTuple):
    """The states at one depth, with their out-degrees in ``degrees``. In the last layer, ``targets`` holds counts."""

    degrees: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    def arcs(self, states: np.ndarray) -> np.ndarray:
        return ranges(counts_to_offsets(self.degrees)[states], self.degrees[states])

    def first_equals(self) -> np.ndarray:
        """Map each state to the first state with identical arcs. Candidates are found by hash, then verified arc by arc."""
        arc_hashes = mix(
            mix(self.targets.astype(np.uint64) + 1) + self.labels.astype(np.uint64)
        )
        arc_offsets = counts_to_offsets(self.degrees)[:-1]
        hash_ids = (
            pa.array(np.add.reduceat(arc_hashes, arc_offsets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        states = np.arange(len(hash_ids))
        candidates = np.flatnonzero(
            np.diff(np.maximum.accumulate(hash_ids), prepend=-1)
        )[hash_ids]
        candidates = np.where(
            self.degrees[candidates] == self.degrees, candidates, states
        )
        candidate_arcs = self.arcs(candidates)
        is_mismatch = (self.labels[candidate_arcs] != self.labels) | (
            self.targets[candidate_arcs] != self.targets
        )
        return np.where(
            np.logical_or.reduceat(is_mismatch, arc_offsets), states, candidates
        )


class _StateRegister:
    """The deduplicated, finalized states of one layer, plus the buffered arcs of the state still being built."""

    def __init__(self, depth: int) -> None:
        self.layer = StateLayer(
            np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64)
        )
        self._open = np.empty((depth, 0), np.int32), np.empty(0, np.int64)

    def add(
        self, paths: np.ndarray, targets: np.ndarray, last: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add arcs, each given by the path ending in it, and return the paths and ids of the states they finalize."""
        paths = np.hstack([self._open[0], paths])
        targets = np.concatenate([self._open[1], targets])
        is_new_state = np.ones(len(targets), bool)
        is_new_state[1:] = (paths[:-1, 1:] != paths[:-1, :-1]).any(axis=0)
        bounds = np.flatnonzero(np.append(is_new_state, last or not len(targets)))
        self._open = paths[:, bounds[-1] :], targets[bounds[-1] :]

        num_registered = len(self.layer.degrees)
        finalized = (np.diff(bounds), paths[-1, : bounds[-1]], targets[: bounds[-1]])
        layer = StateLayer(*map(np.concatenate, zip(self.layer, finalized)))
        canonical_states = layer.first_equals()
        is_canonical = canonical_states == np.arange(len(canonical_states))
        arc_mask = np.repeat(is_canonical, layer.degrees)
        self.layer = StateLayer(
            layer.degrees[is_canonical], layer.labels[arc_mask], layer.targets[arc_mask]
        )
        return (
            paths[:-1].take(bounds[:-1], 1),
            np.cumsum(is_canonical)[canonical_states[num_registered:]] - 1,
        )


@dataclass(frozen=True)
class Transducer:
    """A deterministic automaton over ``symbols``. The first layer contains only the start state."""

    symbols: pa.Array
    layers: Sequence[StateLayer]

    @classmethod
    def build(cls, paths: Paths, run: int = PATHS_PER_CHUNK) -> Self:
        """Build the minimal transducer, ``run`` paths at a time. ``paths`` must be non-empty, distinct and ascending."""
        registers = [_StateRegister(depth + 1) for depth in range(len(paths.labels))]
        for start in range(0, len(paths), run):
            arcs = (
                paths.labels[:, start : start + run],
                paths.weights[start : start + run],
            )
            for register in reversed(registers):
                arcs = register.add(*arcs, last=start + run >= len(paths))
        used_symbols = np.zeros(len(paths.symbols), bool)
        label_map = np.empty(len(paths.symbols), np.int32)
        for labels in [0, *(register.layer.labels for register in registers)]:
            used_symbols[labels] = True
        used_symbols = np.flatnonzero(used_symbols)
        label_map[used_symbols] = np.arange(len(used_symbols))
        layers = [
            register.layer._replace(labels=label_map[register.layer.labels])
            for register in registers
        ]
        return cls(paths.symbols.take(used_symbols), layers)

    def paths(self) -> Paths:
        """Return all accepted paths in ascending order."""
        labels = np.empty((0, 1), np.int32)
        states = np.zeros(1, np.int64)
        for layer in self.layers:
            arcs = layer.arcs(states)
            labels = np.vstack(
                [np.repeat(labels, layer.degrees[states], axis=1), layer.labels[arcs]],
                dtype=np.int32,
            )
            states = layer.targets[arcs]
        return Paths(self.symbols, labels, states)

    def compose(self, other: Self) -> np.ndarray:
        """Return each path's weight times its weight in ``other`` (0 if absent), in ascending path order.

        The automata are traversed in lockstep, so the cost scales with the number of reachable state pairs.
        """
        label_map = (
            pc.index_in(self.symbols, other.symbols)
            .fill_null(len(other.symbols))
            .to_numpy()
        )
        radix = len(other.symbols) + 1
        states = np.zeros(1, np.int64)
        other_states = np.zeros(1, np.int64)
        for layer, other_layer in zip(self.layers, other.layers, strict=True):
            arcs = layer.arcs(states)
            lookup_keys = (
                np.repeat(other_states, layer.degrees[states]) * radix
                + label_map[layer.labels[arcs]]
            )
            other_keys = (
                np.repeat(np.arange(len(other_layer.degrees)), other_layer.degrees)
                * radix
                + other_layer.labels
            )
            other_arcs = np.searchsorted(other_keys, lookup_keys).clip(
                max=len(other_keys) - 1
            )
            states = layer.targets[arcs]
            other_states = np.where(
                other_keys[other_arcs] == lookup_keys,
                other_layer.targets[other_arcs],
                -1,
            )
        return states * other_states.clip(0)

    def to_bytes(self) -> bytes:
        layer_arrays = (
            array.astype(np.min_scalar_type(array.max()))
            for layer in self.layers
            for array in layer
        )
        columns = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in (self.symbols, *layer_arrays)
        ]
        batch = pa.record_batch(columns, names=[""] * len(columns))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        batch = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        symbols, *layer_arrays = (column.values for column in batch.columns)
        layer_arrays = [array.to_numpy().astype(np.int64) for array in layer_arrays]
        return cls(
            symbols,
            [
                StateLayer(*layer_arrays[start : start + 3])
                for start in range(0, len(layer_arrays), 3)
            ],
        )


def union(path_sets: Sequence[Paths]) -> Paths:
    """Merge ``path_sets`` over a shared symbol table, in ascending order, summing the weights of duplicate sequences."""
    symbols, label_maps = encode_symbols(*(paths.symbols for paths in path_sets))
    labels = np.hstack(
        [label_map[paths.labels] for label_map, paths in zip(label_maps, path_sets)]
    )
    return Paths(
        symbols, labels, np.concatenate([paths.weights for paths in path_sets])
    ).summed()
