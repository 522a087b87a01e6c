"""Task-local union-find that reduces edges to at most one per node before the shuffle."""

import numpy as np


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each (left, right) pair in place. `roots` maps nodes to their component's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
