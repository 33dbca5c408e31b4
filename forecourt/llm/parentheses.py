"""Balanced-parentheses encoding of a forest, navigated with a range min-max tree (Navarro and Sadakane 2014).

A node is encoded as an opening bit, its descendants and a closing bit. The excess at a position is the number of
unclosed nodes before it. All operations are vectorized over an array of positions.
"""

import numpy as np

BLOCK_BITS = 64


class RankBitVector:
    """Bit vector stored in 64-bit blocks, with a cumulative popcount per block for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(BLOCK_BITS - len(bits) % BLOCK_BITS, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return self._before[blocks] + np.bitwise_count(
            self._words[blocks] & prefix_mask
        )


class BalancedParentheses:
    """Succinct forest. ``opens`` ranks nodes in preorder, and ``leaves`` ranks the pairs that close immediately."""

    def __init__(self, bits: np.ndarray) -> None:
        self.opens = RankBitVector(bits)
        self.leaves = RankBitVector(bits & ~np.append(bits[1:], False))
        num_blocks = len(bits) // BLOCK_BITS + 1
        excess = self.excess(
            np.arange(num_blocks * BLOCK_BITS).clip(max=len(bits))
        ).reshape(num_blocks, BLOCK_BITS)
        # Heap-ordered tree: each leaf holds a block's min and max excess, and each parent combines its two children.
        self._first = width = 1 << (num_blocks - 1).bit_length()
        self._lows = np.full(2 * width, len(bits))
        self._highs = np.full(2 * width, -1)
        (
            self._lows[width : width + num_blocks],
            self._highs[width : width + num_blocks],
        ) = excess.min(1), excess.max(1)
        while (width := width // 2) > 0:
            self._lows[width : 2 * width] = (
                self._lows[2 * width : 4 * width].reshape(-1, 2).min(1)
            )
            self._highs[width : 2 * width] = (
                self._highs[2 * width : 4 * width].reshape(-1, 2).max(1)
            )

    def excess(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self.opens.rank(positions) - positions

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of the matching closing bit for each opening bit in ``nodes``."""
        return self._search(nodes + 1, self.excess(nodes), 1) - 1

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's parent. ``nodes`` must not contain roots."""
        return self._search(nodes, self.excess(nodes) - 1, -1)

    def _search(
        self, positions: np.ndarray, target: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the nearest position in ``direction`` (1 or -1) where the excess drops to ``target``."""
        result = self._scan(positions, target, direction)
        unresolved = np.flatnonzero(result // BLOCK_BITS != positions // BLOCK_BITS)
        blocks = self._next_block(
            positions[unresolved] // BLOCK_BITS, target[unresolved], direction
        )
        result[unresolved] = self._scan(
            blocks * BLOCK_BITS + (BLOCK_BITS - 1) * (direction < 0),
            target[unresolved],
            direction,
        )
        return result

    def _scan(
        self, positions: np.ndarray, target: np.ndarray, direction: int
    ) -> np.ndarray:
        """Like ``_search``, but limited to the current block. Returns a position outside the block if not found.

        The excess drops by at most 1 per bit, so the scan can safely skip ahead by the remaining difference.
        """
        result = positions.copy()
        active = np.arange(len(positions))
        while len(active):
            gaps = self.excess(result[active]) - target[active]
            result[active] += direction * gaps
            active = active[
                (gaps > 0)
                & (result[active] // BLOCK_BITS == positions[active] // BLOCK_BITS)
            ]
        return result

    def _next_block(
        self, blocks: np.ndarray, target: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the next block in ``direction`` whose excess range contains ``target``.

        Ascends the tree until a sibling's range contains it, then descends from that sibling.
        """

        def contains_target(nodes: np.ndarray) -> np.ndarray:
            return (self._lows[nodes] <= target) & (target <= self._highs[nodes])

        nodes, near_child = blocks + self._first, int(direction < 0)
        while (
            ascending := ((nodes & 1 != near_child) | ~contains_target(nodes ^ 1))
            & (nodes > 1)
        ).any():
            nodes[ascending] >>= 1
        if (nodes == 1).any():
            raise ValueError("the parentheses are not balanced")
        nodes ^= 1
        while (is_internal := nodes < self._first).any():
            nodes = np.where(is_internal, 2 * nodes + near_child, nodes)
            nodes ^= ~contains_target(nodes)
        return nodes - self._first
