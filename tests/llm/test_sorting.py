import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.core.sorting import unique_with_inverse, sort_with_indices
from starmart.llm.core.words import CACHE_BLOCK_ROWS, hash_rows

# Values clustered at each end of the uint64 range differ only in the low bits, which the sort uses to pack indices.
HASHES = st.lists(
    st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 10, 2**64 - 1),
    max_size=200,
)


@given(HASHES)
def test_sort_with_indices_matches_stable_argsort(values):
    sorted_values, indices = sort_with_indices(np.array(values, np.uint64))
    assert sorted_values.tolist() == sorted(values)
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


@given(HASHES)
def test_unique_with_inverse_reconstructs_input(values):
    unique_values, inverse = unique_with_inverse(np.array(values, np.uint64))
    assert unique_values.tolist() == sorted(set(values))
    assert unique_values[inverse].tolist() == values


def test_row_hash_is_independent_of_position():
    column = np.arange(3 * CACHE_BLOCK_ROWS + 5)
    hashes = hash_rows([column, column % 7])
    assert np.array_equal(hashes[11:], hash_rows([column[11:], column[11:] % 7]))
    assert len(set(hashes.tolist())) == len(column)
