"""Locality-sensitive hashing for edit distance over word windows.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence: each step emits
the current symbol, and a random bit derived from the symbol and step decides whether to advance. Walks
misaligned by an edit eventually resynchronize, so a small edit distance maps to a small Hamming
distance. Each repetition runs one walk and hashes a few sampled output positions into a key.
"""

from functools import cache
from itertools import count

import numpy as np

from threadmart.llm.arrays import mix64

SAMPLED_POSITIONS = 4
REPETITION_BATCH_SIZE = 16
TRIALS = 500


def compute_window_keys(windows: np.ndarray, repetitions: range) -> np.ndarray:
    """Compute an LSH key for each row of 64-bit symbols and each repetition. Windows are zero-padded at the end."""
    num_rows, width = windows.shape
    symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
    seeds = mix64(np.array(repetitions, np.uint64))
    # A walk averages two steps per symbol. The first position is sampled before any walk can have ended.
    positions = [
        mix64(~seeds + i) % (2 * width if i else width)
        for i in range(SAMPLED_POSITIONS)
    ]
    multipliers = mix64(seeds + np.arange(2 * width, dtype=np.uint64)[:, None]) | 1
    sample_mask = np.zeros(multipliers.shape, bool)
    sample_mask[positions, np.arange(len(seeds))] = True
    pointers = np.tile(np.arange(num_rows) * (width + 1), (len(seeds), 1))
    keys = np.zeros(pointers.shape, np.uint64)
    for multiplier, is_sampled in zip(multipliers[:, :, None], sample_mask):
        output = symbols.take(pointers)
        output *= multiplier
        keys[is_sampled] += output[is_sampled]
        pointers += output.view(np.int64) < 0
    return mix64(keys.T ^ seeds)


@cache
def repetitions_for(width: int, num_edits: int, recall: float) -> int:
    """Estimate the repetitions needed to reach ``recall`` on windows with ``num_edits`` random edits.

    The embedding's theoretical bound is far too loose for sizing an index, so recall is simulated: repetitions are
    added until enough edited copies of random sequences match their originals. Only the aligned window counts
    here, whereas a real search can also match on adjacent windows.
    """
    rng = np.random.default_rng([width, num_edits])
    num_trials = max(TRIALS, round(5 / (1 - recall)))
    originals = rng.integers(1, 1 << 64, (num_trials, width), np.uint64)
    copies, positions = originals, np.arange(width)
    for _ in range(num_edits):
        edit_pos = rng.integers(0, width, (num_trials, 1))
        shift = rng.integers(-1, 2, (num_trials, 1))
        # A shift of -1 inserts, 0 substitutes and 1 deletes. The new symbol is stored in an extra trailing column.
        source_indices = np.where(
            (positions == edit_pos) & (shift < 1),
            width,
            positions + shift * (positions >= edit_pos),
        )
        new_symbols = rng.integers(1, 1 << 64, (num_trials, 1), np.uint64)
        copies = np.take_along_axis(
            np.hstack([copies, new_symbols]), source_indices, axis=1
        )
    for num_repetitions in count(REPETITION_BATCH_SIZE, REPETITION_BATCH_SIZE):
        batch = range(num_repetitions - REPETITION_BATCH_SIZE, num_repetitions)
        unmatched = (
            compute_window_keys(originals, batch) != compute_window_keys(copies, batch)
        ).all(axis=1)
        originals = originals[unmatched]
        copies = copies[unmatched]
        if len(copies) <= (1 - recall) * num_trials:
            return num_repetitions
