"""Consistent hashing with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

POSITION_BITS = 16


class BoundedLoadHashRing:
    """A hash ring of equal-capacity shards, each with several virtual nodes.

    Virtual node positions depend only on the shard id, so adding a shard does not move existing nodes.
    """

    def __init__(self, num_shards: int, virtual_nodes: int, capacity: float):
        node_names = (
            f"shard-{shard}-node-{node}"
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        node_hashes = np.fromiter(
            (xxhash.xxh64_intdigest(name.encode()) for name in node_names), np.uint64
        )
        order = np.argsort(node_hashes, kind="stable")
        positions = np.arange(2**POSITION_BITS, dtype=np.uint64) << np.uint64(
            64 - POSITION_BITS
        )
        self._next_point = np.searchsorted(node_hashes[order], positions).tolist()
        self._owners = (order // virtual_nodes).tolist()
        self._capacity = capacity
        self.loads = [0] * num_shards

    def clockwise(self, position: int) -> Iterator[int]:
        """Yield the shard of each virtual node, clockwise from ``position``."""
        start = self._next_point[position]
        return (self._owners[node] for node in range(start - len(self._owners), start))

    def has_room(self, weight: int) -> bool:
        """Return whether any shard has enough remaining capacity for ``weight``."""
        return any(load + weight <= self._capacity for load in self.loads)

    def place(self, position: int, weight: int) -> int:
        """Assign ``weight`` to the first shard clockwise with enough capacity, falling back to the least loaded."""
        available_shards = (
            shard
            for shard in self.clockwise(position)
            if self.loads[shard] + weight <= self._capacity
        )
        shard = next(available_shards, None)
        if shard is None:
            shard = self.loads.index(min(self.loads))
        self.loads[shard] += weight
        return shard
