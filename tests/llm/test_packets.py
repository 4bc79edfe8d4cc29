"""Round-trip tests for varint and fixed-width integer encoding."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm.blocks import sizes_to_offsets, sort_with_indices
from tillwise.llm.packets import pack_fixed, pack_varint, unpack_fixed, unpack_varint

numbers = st.integers(0, 300) | st.integers(0, 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.lists(numbers, max_size=6), max_size=6))
def test_packets_round_trip_individually_and_in_batch(lists):
    values = np.array([value for values in lists for value in values], np.int64)
    offsets = sizes_to_offsets(np.array(list(map(len, lists)), np.int64))
    varint = pack_varint(values, offsets)
    fixed = pack_fixed(values, offsets)
    assert (
        unpack_varint(varint).tolist()
        == unpack_fixed(fixed, np.int64).tolist()
        == values.tolist()
    )
    assert [
        unpack_varint(varint[i : i + 1]).tolist() for i in range(len(lists))
    ] == lists
    assert [
        unpack_fixed(fixed[i : i + 1], np.int64).tolist() for i in range(len(lists))
    ] == lists


def test_varint_encodes_small_values_in_one_byte():
    assert pack_varint(np.array([0, 127, 128]), [0, 2, 3]).to_pylist() == [
        b"\x00\x7f",
        b"\x80\x01",
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1), max_size=40))
def test_sorts_keys_differing_only_in_low_bits(values):
    keys = np.array(values, np.uint64)
    sorted_keys, indices = sort_with_indices(keys)
    assert sorted_keys.tolist() == sorted(values)
    assert indices.tolist() == np.argsort(keys, kind="stable").tolist()
