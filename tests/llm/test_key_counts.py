from collections import Counter

import numpy as np
import pytest

from kerbside.llm.key_counts import encode_key_counts, decode_key_counts


def round_trip_counts(arrays: list[np.ndarray], keys_per_sort: int) -> Counter:
    totals = Counter()
    for keys, counts in decode_key_counts(encode_key_counts(arrays, keys_per_sort)):
        totals.update(dict(zip(keys.tolist(), counts.tolist())))
    return totals


@pytest.mark.parametrize("keys_per_sort", [1, 7, 4096, 4097, 1 << 20])
def test_counts_all_keys_regardless_of_sort_batch_size(keys_per_sort):
    rng = np.random.default_rng(0)
    arrays = [
        rng.integers(0, 2**64, 8192, np.uint64),
        np.array([], np.uint64),
        rng.integers(0, 5, 3000, np.uint64),
        np.array([2**64 - 1, 0, 2**64 - 1, 2**63], np.uint64),
    ]
    expected = Counter(np.concatenate(arrays).tolist())
    assert round_trip_counts(arrays, keys_per_sort) == expected


def test_round_trip_handles_high_cardinality_and_hot_key():
    arrays = [np.arange(600_000, dtype=np.uint64), np.full(70_000, 9, np.uint64)]
    assert round_trip_counts(arrays, 1 << 20) == Counter(
        np.concatenate(arrays).tolist()
    )


def test_empty_input_yields_no_rows():
    assert list(encode_key_counts([np.array([], np.uint64)])) == []
