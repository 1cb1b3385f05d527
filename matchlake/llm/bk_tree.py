"""A BK-tree over 64-bit fingerprints (Burkhard and Keller, 1973)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

_UINT64_MASK = (1 << 64) - 1


def hamming_distance(a: int, b: int) -> int:
    """Count the bits that differ between two signed or unsigned 64-bit values."""
    return ((a ^ b) & _UINT64_MASK).bit_count()


class BKTree:
    """BK-tree rooted at node 0. Node `i` holds `values[i]`, with children keyed by Hamming distance from it."""

    def __init__(
        self, values: Sequence[int], parents: Sequence[int] | None = None
    ) -> None:
        """Build a tree from distinct `values`, or restore one from its saved `parents`."""
        self.values = values
        self.parents = [-1] * len(values)
        self.children: list[dict[int, int]] = [{} for _ in values]
        for node in range(1, len(values)):
            parent = parents[node] if parents else 0
            while (
                child := self.children[parent].setdefault(
                    hamming_distance(values[parent], values[node]), node
                )
            ) != node:
                parent = child
            self.parents[node] = parent

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the values within Hamming distance `radius` of `query`.

        By the triangle inequality, only edges within `radius` of the query's distance to a node need to be followed.
        """
        stack = [0] if self.values else []
        while stack:
            node = stack.pop()
            distance = hamming_distance(self.values[node], query)
            if distance <= radius:
                yield self.values[node]
            for edge_distance, child in self.children[node].items():
                if -radius <= edge_distance - distance <= radius:
                    stack.append(child)
