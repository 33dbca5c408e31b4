"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
import re
import zlib

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = (
    "ba",
    "ko",
    "mi",
    "né",
    "ru",
    "sta",
    "ße",
    "ti",
    "vo",
    "xen",
    "ly",
    "dor",
    "pa",
    "qui",
    "ñu",
)
_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Covers null and blank texts, a null id, a duplicate row, a duplicate id, a very long word and non-BMP characters.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "A text without an id of its own"),
    (9004, "Twice the same row"),
    (9004, "Twice the same row"),
    (9005, "One id, first text"),
    (9005, "and another text under it"),
    (9006, "w" * 200_000),
    (-9007, "﻿😀 İÉ a b \x00 <|endoftext|> | J̌"),
]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def split_words(content: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (content or "").translate(_ASCII_LOWERCASE_MAP)
    )


def in_fold(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find(left), find(right)])
        parent[high] = low
    return {node: find(node) for node in parent}
