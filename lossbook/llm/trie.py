"""A byte-level double-array trie with vectorized prefix search from many start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """State ``s`` has a child for byte ``b`` at ``t = base[s] + b`` if ``check[t] == s``.

    ``value[t]`` is the value of the key ending at ``t``, or -1 if there is none. The root is 0.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find all keys in ``data`` that begin at a start offset and end at or before its limit.

        Yields one pair of arrays (end offsets, values) per key length, shortest first.
        """
        positions = starts
        states = np.zeros(len(starts), np.intp)
        while len(positions):
            children = self.base[states] + data[positions]
            active = np.flatnonzero(self.check[children] == states)
            positions = positions[active] + 1
            states = children[active]
            limits = limits[active]
            values = self.value[states]
            matched = np.flatnonzero(values >= 0)
            yield positions[matched], values[matched]
            active = np.flatnonzero(positions < limits)
            positions = positions[active]
            states = states[active]
            limits = limits[active]


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from a mapping of non-empty keys to non-negative values."""
    occupied = bytearray(sum(map(len, values)) + 512)
    occupied[0] = 1
    bases, parents, terminal_values = {}, {}, {}
    min_base = 1
    queue = deque([(0, 0, sorted(values))])
    while queue:
        state, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            terminal_values[state] = values[keys.pop(0)]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        base = bases[state] = _find_free_base(occupied, list(children), min_base)
        min_base = max(min_base, base - 256)
        for byte, group in children.items():
            occupied[base + byte] = 1
            parents[base + byte] = state
            queue.append((base + byte, depth + 1, group))
    size = max(bases.values(), default=0) + 256
    return DoubleArrayTrie(
        base=_to_dense_array(bases, size, 0),
        check=_to_dense_array(parents, size, -1),
        value=_to_dense_array(terminal_values, size, -1),
    )


def _find_free_base(occupied: bytearray, labels: list[int], min_base: int) -> int:
    """Return the first base at or above ``min_base`` with a free slot for every label."""
    base = min_base - 1
    while True:
        base = occupied.index(0, base + 1 + labels[0]) - labels[0]
        if base + 1024 > len(occupied):
            occupied.extend(bytes(1024))
        if not any(occupied[base + label] for label in labels):
            return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.intp)
    array[list(entries)] = list(entries.values())
    return array
