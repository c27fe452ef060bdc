"""Sorting suffixes that share long prefixes: deep-shallow sorting.

Multikey quicksort orders byte strings character by character down to a shallow
depth.  Strings still equal there are likely to share much more, so comparing on
by characters would be slow; a blind trie takes over.  It keeps only the
depths at which strings part and compares each new string with a single other.
"""

from __future__ import annotations

# Multikey quicksort looks at so many bytes before a blind trie takes over.
SHALLOW_BYTES = 12


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _at(text: bytes, depth: int) -> int:
    """The byte at ``depth``; an ended string comes before all bytes."""
    return text[depth] if depth < len(text) else -1


class BlindTrie:
    """Strings by the depths at which they part.  An inner node is a depth and
    its children by the byte there; a leaf is the list of equal strings."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts, self.root = texts, None

    def add(self, i: int) -> None:
        if self.root is None:
            self.root = [i]
            return
        text, node = self.texts[i], self.root
        while isinstance(node, tuple):  # blindly: bytes between the nodes' depths are not looked at
            node = node[1].get(_at(text, node[0])) or next(iter(node[1].values()))
        other = self.texts[node[0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(i)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][_at(text, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][_at(text, shared)] = [i]
            return
        parted = (shared, {_at(other, shared): node, _at(text, shared): [i]})
        if above is None:
            self.root = parted
        else:
            above[1][_at(text, above[0])] = parted

    def in_order(self) -> list[tuple[int, int | None]]:
        """Each string in order with the prefix length it shares with the one before (None: the first)."""
        found: list[tuple[int, int | None]] = []
        stack = [(self.root, None)]
        while stack:
            node, shared = stack.pop()
            if isinstance(node, tuple):
                children = [node[1][c] for c in sorted(node[1])]
                stack += [(child, node[0]) for child in reversed(children[1:])] + [(children[0], shared)]
            else:
                found.append((node[0], shared))
                found += [(i, len(self.texts[i])) for i in node[1:]]
        return found


def sort_suffixes(texts: list[bytes], shallow: int = SHALLOW_BYTES) -> tuple[list[int], list[int]]:
    """Order of ``texts``, and for each place the prefix length shared with the place before (0 for the first)."""
    order: list[int] = []
    shared: list[int] = []
    # Groups still to order: members, their common depth, and what the first shares with its predecessor.
    stack = [(list(range(len(texts))), 0, 0)] if texts else []
    while stack:
        group, depth, before = stack.pop()
        if len(group) == 1:
            order.append(group[0])
            shared.append(before)
        elif depth >= shallow:
            trie = BlindTrie(texts)
            for i in group:
                trie.add(i)
            for i, common in trie.in_order():
                order.append(i)
                shared.append(before if common is None else common)
        else:
            pivot = _at(texts[group[len(group) // 2]], depth)
            less, equal, more = [], [], []
            for i in group:
                byte = _at(texts[i], depth)
                (less if byte < pivot else equal if byte == pivot else more).append(i)
            if pivot < 0:  # all of these ended here, so they are equal
                parts = [(equal[k : k + 1], depth, depth) for k in range(len(equal))] + [(more, depth, depth)]
            else:
                parts = [(less, depth, depth), (equal, depth + 1, depth), (more, depth, depth)]
            parts = [p for p in parts if p[0]]
            parts[0] = (*parts[0][:2], before)
            stack += reversed(parts)
    return order, shared
