"""Task-local sorting and grouping of hashes."""

import numpy as np


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort uint64 values in ascending order and return them with their original indices.

    Each index is packed into the low bits of its value so that a plain sort can be used, which is several times
    faster than `argsort`. A second pass reorders the few values that differ only in the truncated bits.
    """
    index_bits = len(values).bit_length()
    packed = values >> max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    order = packed.view(np.int64)
    sorted_values = values.take(order)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        fixup_order = np.argsort(sorted_values, kind="stable")
        return sorted_values.take(fixup_order), order.take(fixup_order)
    return sorted_values, order


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique uint64 values and the index of each input value among them."""
    sorted_values, order = sort_with_indices(values)
    starts = find_run_starts(sorted_values)
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(values))
    )
    return sorted_values.take(starts), inverse
