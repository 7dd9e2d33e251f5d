"""NumPy helpers shared by the corpus operators."""

from collections.abc import Iterator

import numpy as np


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash ``keys`` to well-distributed 64-bit values without collisions, using the SplitMix64 constants."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> 30
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(ends - starts, 0)
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost is within ``budget``. An oversized element gets its own slice."""
    cumulative_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(cumulative_costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs,
                    cumulative_costs[start] - costs[start] + budget,
                    "right",
                )
            ),
        )
        yield slice(start, end)
        start = end


class KeyIndex:
    """An inverted index on well-distributed 64-bit keys, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        prefix_bits = min(24, (64 * len(keys) + 1).bit_length())
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of all matches in ``query_keys`` (ascending) and in the indexed keys."""
        candidate_indices = np.flatnonzero(
            self._occupied[(query_keys >> self._shift).view(np.int64)]
        )
        keys = query_keys[candidate_indices]
        range_ids, positions = expand_ranges(
            np.searchsorted(self._keys, keys),
            np.searchsorted(self._keys, keys, "right"),
        )
        return candidate_indices[range_ids], self._order[positions]
