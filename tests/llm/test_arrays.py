"""Property-based tests for the array helpers."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm import arrays

NUMBERS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9))


@given(NUMBERS)
def test_distinct_hashes_sorts_on_all_64_bits(numbers):
    distinct, inverse_indices = arrays.distinct_hashes(np.array(numbers, np.int64))
    assert list(distinct) == sorted(set(numbers))
    assert list(distinct[inverse_indices]) == numbers


@given(NUMBERS)
def test_integer_packing_round_trips(numbers):
    assert (
        list(arrays.unpack_integers(arrays.pack_integers(np.array(numbers, np.int64))))
        == numbers
    )
