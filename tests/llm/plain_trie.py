"""Naive reference implementation of a prefix trie."""

import hashlib
from collections import defaultdict


def reference_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one row per trie node, in sorted order.

    Each row holds the minimum conversation id, depth, parent, member count, child count, leaf count,
    bytes saved and a digest of the ids of the conversations that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(dict)
    terminal_ids = defaultdict(list)
    turn_bytes = {}
    for conv_id in sorted(conversations):
        node = (min(conversations), 0)
        members[node].append(conv_id)
        for depth, turn in enumerate(conversations[conv_id], 1):
            node = children[node].setdefault(turn, (conv_id, depth))
            members[node].append(conv_id)
            turn_bytes[node] = len(turn[1].encode())
        terminal_ids[node].append(conv_id)

    parents, leaf_counts, saved_bytes = {}, {}, {}
    for node in sorted(members, key=lambda node_key: -node_key[1]):
        child_nodes = children[node].values()
        parents.update(dict.fromkeys(child_nodes, node[0]))
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_bytes[node] = sum(saved_bytes[child] for child in child_nodes) + (
            len(members[node]) - 1
        ) * turn_bytes.get(node, 0)

    def digest(node: tuple) -> str:
        return hashlib.sha256(
            ",".join(map(str, terminal_ids[node])).encode()
        ).hexdigest()

    return [
        (
            *node,
            parents.get(node),
            len(members[node]),
            len(children[node]),
            leaf_counts[node],
            saved_bytes[node],
            digest(node),
        )
        for node in sorted(members)
    ]
