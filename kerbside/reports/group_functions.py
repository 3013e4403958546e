"""Group functions for ``apply_to_groups``, which also serve as templates for new ones.

Each aggregates its group incrementally in batches. State grows with the number of distinct
values rather than the number of rows, so large groups do not exhaust executor memory.
"""

from collections import Counter
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd

VEHICLE_COVERAGE_SCHEMA = (
    "id string, readings bigint, first_read timestamp, last_read timestamp,"
    " longest_gap_s bigint, median_speed double"
)

HOURLY_SPEED_SCHEMA = (
    "route_tag string, read_date date, hour int, readings bigint,"
    " mean_speed double, relative_speed double"
)


def vehicle_coverage(
    key: tuple[Any, ...], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Compute the reading count, time range, longest gap and median speed for one vehicle.

    Timestamps arrive as epoch seconds because extreme dates are out of bounds for pandas.
    """
    reading_count = 0
    timestamps = np.empty(0, np.int64)
    speed_counts = Counter()
    for batch in batches:
        reading_count += len(batch)
        timestamps = np.union1d(timestamps, batch["epoch_s"])
        speed_counts.update(batch["speed_kmhr"].dropna().tolist())
    yield pd.DataFrame(
        {
            "id": [key[0]],
            "readings": reading_count,
            "first_read": timestamps[:1].astype("datetime64[s]"),
            "last_read": timestamps[-1:].astype("datetime64[s]"),
            "longest_gap_s": (
                np.diff(timestamps).max(initial=0) if reading_count > 1 else None
            ),
            "median_speed": _median_from_counts(speed_counts),
        }
    )


def hourly_speed(
    key: tuple[Any, ...], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Compute the hourly mean speed and its ratio to the daily mean for one route and day."""
    reading_counts = np.zeros(24, np.int64)
    speed_sums = np.zeros(24)
    for batch in batches:
        reading_counts += np.bincount(batch["hour"], minlength=24)
        speed_sums += np.bincount(batch["hour"], batch["speed_kmhr"], minlength=24)
    hours = np.flatnonzero(reading_counts)
    hourly_means = speed_sums[hours] / reading_counts[hours]
    daily_mean = speed_sums.sum() / reading_counts.sum()
    yield pd.DataFrame(
        {
            "route_tag": key[0],
            "read_date": key[1],
            "hour": hours,
            "readings": reading_counts[hours],
            "mean_speed": hourly_means,
            "relative_speed": hourly_means / daily_mean if daily_mean else None,
        }
    )


def _median_from_counts(counts: Counter) -> float | None:
    if not counts:
        return None
    values, frequencies = np.array(sorted(counts.items())).T
    cumulative_counts = np.cumsum(frequencies)
    middle_indices = [(cumulative_counts[-1] - 1) // 2, cumulative_counts[-1] // 2]
    return float(
        values[np.searchsorted(cumulative_counts, middle_indices, side="right")].mean()
    )
