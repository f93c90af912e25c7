"""An R-tree over count vectors (Zhang et al., 2020) that generates candidates for set similarity search."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

_FANOUT = 8

# The overlap bound is nearly tight as long as there are more groups than shingles that differ between two similar sets.
_SHINGLES_PER_GROUP = 2
_MIN_GROUPS = 64


class CountTree:
    """Indexes each set as a point: its shingles are hashed into groups, and each coordinate is one group's count.

    Within a group, two sets share at most the smaller of their counts, so the sum of two points' element-wise minima is
    an upper bound on their overlap. The same sum against a bounding box's upper corner bounds every point in the box.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._threshold = threshold
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        n_groups = max(int(self._sizes.mean()) // _SHINGLES_PER_GROUP, _MIN_GROUPS)
        groups = (
            (shingle_set % np.uint64(n_groups)).astype(np.int64) for shingle_set in sets
        )
        self._points = np.array(
            [np.bincount(group_ids, minlength=n_groups) for group_ids in groups],
            np.int32,
        )
        self._order = self._packed(np.arange(len(sets)))

        # Each level, from the root down, stores the upper corner and minimum set size of each bounding box.
        self._levels = [(self._points[self._order], self._sizes[self._order])]
        while len(self._levels[0][1]) > _FANOUT:
            corners, sizes = self._levels[0]
            box_starts = np.arange(0, len(sizes), _FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, box_starts),
                    np.minimum.reduceat(sizes, box_starts),
                ),
            )

    def candidates(self, probe: int, target_mask: np.ndarray) -> np.ndarray:
        """Return indices of sets in ``target_mask`` whose similarity upper bound with ``probe`` meets the threshold."""
        leaves = np.flatnonzero(target_mask[self._order])
        for depth, (corners, sizes) in enumerate(self._levels, 1):
            box_ids = leaves // _FANOUT ** (len(self._levels) - depth)
            is_active = np.bincount(box_ids, minlength=len(sizes)) > 0
            max_overlap = np.minimum(corners[is_active], self._points[probe]).sum(
                axis=1
            )
            min_union = self._sizes[probe] + np.maximum(
                sizes[is_active] - max_overlap, 0
            )
            is_active[is_active] = (
                self._threshold.denominator * max_overlap
                >= self._threshold.numerator * min_union
            )
            leaves = leaves[is_active[box_ids]]
        return self._order[leaves]

    def _packed(self, indices: np.ndarray) -> np.ndarray:
        """Order point indices by recursively splitting on the highest-variance axis, to keep bounding boxes small."""
        if len(indices) <= _FANOUT:
            return indices
        points = self._points[indices]
        indices = indices[
            np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
        ]
        split = 1 << ((len(indices) - 1).bit_length() - 1)
        return np.concatenate(
            [self._packed(indices[:split]), self._packed(indices[split:])]
        )
