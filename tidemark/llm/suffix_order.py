"""Order byte strings that share long beginnings: deep-shallow sorting.

A multikey quicksort orders the strings down to a shallow depth. Those that still agree
there usually agree for long, and a blind trie orders each such group: it branches only
where strings differ, so each new string is compared with a single other one.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32
STEP = 8


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their beginnings."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def _byte(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


def blind_order(texts: list[bytes], items: list[int]) -> list[int]:
    """The items in the order of their texts. A leaf is a list of equal texts, a branch (depth, children by byte)."""
    root: list[int] | tuple[int, dict] = [items[0]]
    for item in items[1:]:
        text, node = texts[item], root
        while isinstance(node, tuple):
            node = node[1].get(_byte(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        depth = _shared(text, other)
        if depth == len(text) == len(other):
            node.append(item)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][_byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][_byte(text, depth)] = [item]
            continue
        branch = (depth, {_byte(other, depth): node, _byte(text, depth): [item]})
        if above:
            above[1][_byte(text, above[0])] = branch
        else:
            root = branch
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [node[1][key] for key in sorted(node[1], reverse=True)]
        else:
            ordered += node
    return ordered


def deep_shallow_order(texts: list[bytes]) -> list[int]:
    """The positions of the texts in ascending order."""
    ordered, waiting = [], [(list(range(len(texts))), 0)]
    while waiting:
        items, depth = waiting.pop()
        if len(items) < 2:
            ordered += items
        elif depth >= SHALLOW:
            ordered += blind_order(texts, items)
        else:
            keys = [texts[i][depth:depth + STEP] for i in items]
            pivot = keys[len(keys) // 2]
            same = [i for i, k in zip(items, keys, strict=True) if k == pivot]
            waiting.append(([i for i, k in zip(items, keys, strict=True) if k > pivot], depth))
            waiting.append((same, depth + STEP if len(pivot) == STEP else SHALLOW))
            waiting.append(([i for i, k in zip(items, keys, strict=True) if k < pivot], depth))
    return ordered


def shared_lengths(texts: list[bytes], order: list[int]) -> np.ndarray:
    """How much each text has in common with the one before it in the order; 0 for the first."""
    return np.array([0, *(_shared(texts[a], texts[b]) for a, b in zip(order[:-1], order[1:], strict=True))][:len(order)], np.int64)
