"""A tree over sets of token hashes that finds pairs which may be similar.

A leaf is a set: a bitmap of its tokens, its size, and the tokens that share a bit with another
of its own. A node holds the OR of its children's bitmaps and the ranges of their figures. Two
sets below two nodes cannot share more tokens than the bits both nodes have, plus the tokens
that may hide behind a bit. Where that is too few for the sizes below, the pair of nodes is
pruned with all pairs below it. So are nodes whose sets are known to belong together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 4096
FANOUT = 4


def bitmap(hashes: np.ndarray) -> bytes:
    bits = np.zeros(BITS, bool)
    bits[hashes >> np.uint64(64 - BITS.bit_length() + 1)] = True
    return np.packbits(bits).tobytes()


class Nodes(NamedTuple):
    """The nodes of one level; ``low`` and ``high`` hold size, hidden tokens and group."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray


SIZE, HIDDEN, GROUP = range(3)


def _parents(nodes: Nodes) -> Nodes:
    starts = np.arange(0, len(nodes.bits), FANOUT)
    return Nodes(np.bitwise_or.reduceat(nodes.bits, starts), np.minimum.reduceat(nodes.low, starts),
                 np.maximum.reduceat(nodes.high, starts))


def _possible(nodes: Nodes, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the nodes a[i] and b[i] can have sets of that Jaccard similarity below them."""
    shared = np.bitwise_count(nodes.bits[a] & nodes.bits[b]).sum(axis=1, dtype=np.int64)
    small, large = nodes.low[:, SIZE], nodes.high[:, SIZE]
    most = np.minimum(np.minimum(large[a], large[b]), shared + np.minimum(nodes.high[a, HIDDEN], nodes.high[b, HIDDEN]))
    alike = (100 * large[a] >= percent * small[b]) & (100 * large[b] >= percent * small[a])
    enough = (100 + percent) * most >= percent * (small[a] + small[b])
    one_group = np.minimum(nodes.low[a, GROUP], nodes.low[b, GROUP]) == np.maximum(nodes.high[a, GROUP], nodes.high[b, GROUP])
    return alike & enough & ~one_group


def similar_candidates(bitmaps: list[bytes], sizes: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of sets, of different groups, that may reach the similarity."""
    order = np.lexsort((sizes, groups))
    bits = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(sizes), -1)[order]
    hidden = sizes[order] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    figures = np.stack([sizes[order], hidden, groups[order]], axis=1)
    levels = [Nodes(bits, figures, figures)]
    while len(levels[-1].bits) > 1:
        levels.append(_parents(levels[-1]))
    a = b = np.zeros(1, np.int64)
    for nodes, below in zip(levels[:0:-1], levels[-2::-1]):
        keep = _possible(nodes, a, b, percent)
        steps = np.arange(FANOUT)
        a, b = (np.broadcast_to(x, (keep.sum(), FANOUT, FANOUT)).ravel() for x in (
            a[keep, None, None] * FANOUT + steps[:, None], b[keep, None, None] * FANOUT + steps))
        inside = (a <= b) & (b < len(below.bits))
        a, b = a[inside], b[inside]
    keep = (a != b) & _possible(levels[0], a, b, percent)
    return order[a[keep]], order[b[keep]]
