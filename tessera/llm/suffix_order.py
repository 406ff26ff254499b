"""Sorting of fixed-length suffixes by the deep-shallow method, with numpy.

The shallow phase is a multikey quicksort with symbols of eight bytes: suffixes are sorted by their first
symbol, and only groups that are still tied go on to the next one.  Groups that agree on ``SHALLOW`` bytes have
long common prefixes, where comparing symbol by symbol is wasted.  They are ordered by blind tries: a trie node
knows only the first place where its suffixes differ, and splits them by their byte there, so everything they
share is skipped at once.  The nodes of one depth are handled together for all tries.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def _symbols(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes at ``starts + depth`` as big-endian numbers, so that they sort like the bytes."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    return words[starts + depth].byteswap()


def _first_difference(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """First place from ``SHALLOW`` on where the suffixes at a and b differ, ``length`` if there is none."""
    out = np.full(len(a), length, np.int64)
    left = np.arange(len(a))
    for depth in [*range(SHALLOW, length - 8, 8), length - 8]:
        change = _symbols(text, a[left], depth) ^ _symbols(text, b[left], depth)
        hit = np.flatnonzero(change)
        # The highest byte that is set in a big-endian difference is the first one in the text.
        high = change[hit] >> np.uint64(32)
        half = np.where(high > 0, high, change[hit]).astype(np.float64)
        lead = (np.where(high > 0, 32, 64) - np.frexp(half)[1]) // 8
        out[left[hit]] = depth + lead
        left = np.delete(left, hit)
        if not len(left):
            break
    return out


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``length`` bytes (24 at least) at ``starts``.

    Returns the sorted order and, for each place in it, whether the string differs from the one before.
    """
    if length < SHALLOW + 8:
        raise ValueError(f"suffixes must have at least {SHALLOW + 8} bytes")
    n = len(starts)
    order = np.arange(n)
    new = np.zeros(n, bool)
    new[:1] = True
    tied = np.arange(n)
    for depth in range(0, SHALLOW, 8):
        if not len(tied):
            return order, new
        group = np.cumsum(new)[tied]
        symbol = _symbols(text, starts[order[tied]], depth)
        ranks = np.lexsort((symbol, group)) if depth else np.argsort(symbol)
        order[tied], symbol = order[tied][ranks], symbol[ranks]
        new[tied[1:]] |= (symbol[1:] != symbol[:-1]) & (group[1:] == group[:-1])
        tied = _in_groups(new)
    while len(tied):
        group = np.cumsum(new[tied]) - 1
        heads = tied[new[tied]]
        apart = _first_difference(text, starts[order[tied]], starts[order[heads[group]]], length)
        branch = np.minimum.reduceat(apart, np.flatnonzero(new[tied]))
        open_ = (branch < length)[group]
        tied, group = tied[open_], group[open_]
        if not len(tied):
            break
        letter = text[starts[order[tied]] + branch[group]]
        ranks = np.argsort(group.astype(np.int64) << 8 | letter, kind="stable")
        order[tied], letter = order[tied][ranks], letter[ranks]
        new[tied[1:]] |= (letter[1:] != letter[:-1]) & (group[1:] == group[:-1])
        size = np.diff(np.append(np.flatnonzero(new[tied]), len(tied)))
        tied = tied[np.repeat(size > 1, size)]
    return order, new


def _in_groups(new: np.ndarray) -> np.ndarray:
    """Places in groups of more than one."""
    alone = new.copy()
    alone[:-1] &= new[1:]
    return np.flatnonzero(~alone)
