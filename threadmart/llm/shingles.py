"""Build word shingle sets as sorted 64-bit hashes and compute their exact pairwise Jaccard similarities."""

import numpy as np

from threadmart.llm.words import TokenizedTexts

SHINGLE_BLOCK_SIZE = 2048


def build_shingle_sets(texts: list[str], shingle_size: int) -> list[np.ndarray]:
    """Shingle each text on whitespace. A text that is empty or under ``shingle_size`` words yields a single shingle."""
    tokenized = TokenizedTexts(texts, punctuation=True)
    ngrams = tokenized.grams(shingle_size)
    empty_shingle = np.zeros(1, np.uint64)
    return [
        (
            _sorted_unique(ngrams[start : start + max(1, length - shingle_size + 1)])
            if length
            else empty_shingle
        )
        for start, length in zip(tokenized.bounds.tolist(), tokenized.counts.tolist())
    ]


def pairwise_jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the Jaccard similarity of every (left, right) pair of sets by multiplying their incidence matrices."""
    shared = np.intersect1d(
        *(_sorted_unique(np.concatenate(sets)) for sets in (left, right)),
        assume_unique=True
    )
    indices = [_incidence_indices(sets, shared) for sets in (left, right)]
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), SHINGLE_BLOCK_SIZE):
        block_size = min(SHINGLE_BLOCK_SIZE, len(shared) - start)
        matrices = []
        for sets, (rows, columns) in zip((left, right), indices):
            block = slice(*np.searchsorted(columns, [start, start + block_size]))
            matrices.append(np.zeros((len(sets), block_size), np.float32))
            matrices[-1][rows[block], columns[block] - start] = 1
        overlaps += matrices[0] @ matrices[1].T
    return overlaps / (np.add.outer(_set_sizes(left), _set_sizes(right)) - overlaps)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _set_sizes(sets: list[np.ndarray]) -> list[int]:
    return [len(shingles) for shingles in sets]


def _incidence_indices(
    sets: list[np.ndarray], shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (set, shingle) indices of the incidence matrix over the ``shared`` shingles, sorted by shingle."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    columns = np.searchsorted(shared, shingles[order])
    is_shared = columns < np.searchsorted(shared, shingles[order], "right")
    return (
        np.repeat(np.arange(len(sets)), _set_sizes(sets))[order[is_shared]],
        columns[is_shared],
    )
