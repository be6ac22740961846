"""Vantage-point trees over 64-bit fingerprints: the construction and search that run within a task (Yianilos, 1993).

A node partitions fingerprints by their Hamming distance to its vantage point. By the triangle inequality, the
distances of two close fingerprints differ by no more than the search radius, so only those near the boundary need
to be replicated to the other branch.

Distances over all 64 bits concentrate around 32, which puts most fingerprints near any boundary. A forest prunes
better: each tree measures distance on its own `BitSubspace` with a fraction of the radius. Because the subspaces
are disjoint, a close pair is within that reduced radius in at least one of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FINGERPRINT_BITS = 64
_MAX_LEAF_SIZE = 192
_NUM_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 256
_COMPARISONS_PER_BATCH = 1 << 20
_EDGES_PER_FINGERPRINT = 8


@dataclass(frozen=True)
class BitSubspace:
    """The bit mask on which a tree measures distance, and the search radius for those bits."""

    mask: int
    radius: int


def build_subspaces(max_distance: int, num_trees: int) -> list[BitSubspace]:
    """Build disjoint subspaces such that any pair within `max_distance` is within the radius of at least one."""
    return [
        BitSubspace(
            sum(1 << bit for bit in range(tree, _FINGERPRINT_BITS, num_trees)),
            max_distance // num_trees,
        )
        for tree in range(num_trees)
    ]


@dataclass(frozen=True)
class NodePoints:
    """The fingerprints at a node: `members` assigned to it, and `visitors` replicated to be compared with them."""

    members: np.ndarray
    visitors: np.ndarray


@dataclass(frozen=True)
class Split:
    """A node split: fingerprints within `boundary` of the `vantage` point are inside, and the rest are outside."""

    view: BitSubspace
    vantage: int
    boundary: int

    @classmethod
    def choose(
        cls, points: np.ndarray, subspace: BitSubspace, max_distance: int
    ) -> Split:
        """Choose the candidate split that leaves the fewest pairs to compare. Requires at least two distinct points.

        Falls back to all bits if the sampled points are identical within the subspace.
        """
        sample = points[:: -(-len(points) // _SPLIT_SAMPLE_SIZE)]
        if not np.any((sample ^ sample[0]) & np.uint64(subspace.mask)):
            subspace = BitSubspace(2**_FINGERPRINT_BITS - 1, max_distance)
        candidates = sample[:: -(-len(sample) // _NUM_VANTAGE_CANDIDATES)]
        distances = np.bitwise_count(
            (candidates[:, None] ^ sample) & np.uint64(subspace.mask)
        )
        bins = (
            distances + (_FINGERPRINT_BITS + 1) * np.arange(len(candidates))[:, None]
        ).reshape(-1)
        inside = (
            np.bincount(bins, minlength=(_FINGERPRINT_BITS + 1) * len(candidates))
            .reshape(len(candidates), -1)
            .cumsum(axis=1)
        )
        outside = len(sample) - inside
        replicated = inside.copy()
        replicated[:, subspace.radius :] -= inside[
            :, : _FINGERPRINT_BITS + 1 - subspace.radius
        ]
        remaining_pairs = np.where(
            inside * outside > 0,
            inside**2 + outside**2 + 2 * replicated * outside,
            np.inf,
        )
        # When nothing can be pruned, the second term breaks ties in favor of a balanced split.
        best, boundary = np.unravel_index(
            np.argmin(remaining_pairs + abs(inside - outside)), inside.shape
        )
        return cls(subspace, int(candidates[best]), int(boundary))

    def _past_boundary(self, fingerprints: np.ndarray) -> np.ndarray:
        differing_bits = (fingerprints ^ np.uint64(self.vantage)) & np.uint64(
            self.view.mask
        )
        return np.bitwise_count(differing_bits).view(np.int8) - self.boundary

    def divide(self, points: NodePoints) -> tuple[NodePoints, NodePoints]:
        """Partition points into inside and outside.

        Only inside members near the boundary are replicated as visitors, so each pair is compared in one branch.
        """
        members = points.members
        visitors = points.visitors
        radius = self.view.radius
        member_margins = self._past_boundary(members)
        visitor_margins = self._past_boundary(visitors)
        replicated = members[(member_margins <= 0) & (member_margins > -radius)]
        inside = NodePoints(
            members[member_margins <= 0], visitors[visitor_margins <= radius]
        )
        outside = NodePoints(
            members[member_margins > 0],
            np.concatenate((visitors[visitor_margins > -radius], replicated)),
        )
        return inside, outside


@dataclass(frozen=True)
class ShardRouter:
    """The top levels of a tree, whose leaves are shards. `branches` maps each inner node to its split and children."""

    branches: dict[int, tuple[Split, int, int]]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        samples_per_shard: int,
        subspace: BitSubspace,
        max_distance: int,
    ) -> ShardRouter:
        """Split a sample of distinct fingerprints until no leaf has more than `samples_per_shard` of them."""
        branches, node_ids = {}, itertools.count(1)
        stack = [(0, NodePoints(sample, sample[:0]))]
        while stack:
            node, points = stack.pop()
            if len(points.members) > samples_per_shard:
                split = Split.choose(points.members, subspace, max_distance)
                children = (next(node_ids), next(node_ids))
                branches[node] = (split, *children)
                stack += zip(
                    children, split.divide(NodePoints(points.members, sample[:0]))
                )
        return cls(branches)

    def route(self, fingerprints: np.ndarray) -> Iterator[tuple[int, NodePoints]]:
        """Route each fingerprint to one shard as a member, and to the shards its radius overlaps as a visitor."""
        stack = [(0, NodePoints(fingerprints, fingerprints[:0]))]
        while stack:
            node, points = stack.pop()
            if not len(points.members) + len(points.visitors):
                continue
            if node in self.branches:
                split, *children = self.branches[node]
                stack += zip(children, split.divide(points))
            else:
                yield node, points


def find_close_pairs(
    points: NodePoints, subspace: BitSubspace, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs within `max_distance`, including all that are also within the subspace radius."""
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points.members) > _MAX_LEAF_SIZE:
            stack += Split.choose(points.members, subspace, max_distance).divide(points)
        elif len(points.members):
            queries = np.concatenate((points.members, points.visitors))
            batch_size = _COMPARISONS_PER_BATCH // _MAX_LEAF_SIZE
            for start in range(0, len(queries), batch_size):
                distances = np.bitwise_count(
                    queries[start : start + batch_size, None] ^ points.members
                )
                matches = np.flatnonzero((distances <= max_distance) & (distances > 0))
                if len(matches):
                    yield queries[
                        start + matches // len(points.members)
                    ], points.members[matches % len(points.members)]


def find_spanning_edges(
    points: NodePoints, subspace: BitSubspace, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the pairs from `find_close_pairs`, with at most one parent edge per fingerprint.

    Each connected component is a shallow tree rather than a star, so that no fingerprint becomes a hot key.
    """
    fingerprints = np.sort(np.concatenate((points.members, points.visitors)))
    parents = np.arange(len(fingerprints))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parents[nodes]
        while not np.array_equal(ancestors := parents[roots], roots):
            roots = ancestors
        parents[nodes] = roots
        return roots

    for pairs in find_close_pairs(points, subspace, max_distance):
        left, right = (np.searchsorted(fingerprints, endpoints) for endpoints in pairs)
        while len(left):
            left, right = find_roots(left), find_roots(right)
            unmerged = left != right
            left, right = (
                np.minimum(left, right)[unmerged],
                np.maximum(left, right)[unmerged],
            )
            np.minimum.at(parents, right, left)
    components = find_roots(np.arange(len(parents)))
    order = np.argsort(components, kind="stable")
    component_starts = np.searchsorted(components[order], components[order])
    ranks = np.arange(len(order)) - component_starts
    parent_positions = component_starts + (ranks - 1) // _EDGES_PER_FINGERPRINT
    return (
        fingerprints[order[ranks > 0]],
        fingerprints[order[parent_positions[ranks > 0]]],
    )
