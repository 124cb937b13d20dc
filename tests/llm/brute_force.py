"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from collections.abc import Iterable

import xxhash


def tokenize_ascii(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def simhash(text: str | None) -> int:
    words = tokenize_ascii(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
