"""Detect benchmark contamination in documents using exact and fuzzy word-level matching.

For each item length, a sliding window of that many words moves over the document. Windows are hashed
with ``cgk`` and looked up in an index of item hashes, and each hit is verified by its exact edit distance.

Two lossless optimizations reduce the cost. First, a window within k edits of an item shares all but 2k of its
bigrams with that item and contains all but k of the item's distinct words; other windows are pruned before
embedding. Second, items longer than one window are split into segments, at least one of which has no more
than its proportional share of the edits.

The index is broadcast in blocks of bounded size, so documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmart.llm.arrays import KeyIndex, expand_ranges
from threadmart.llm.cgk import repetitions_for, compute_window_keys
from threadmart.llm.tasks import apply_text_udf, text_bytes
from threadmart.llm.words import TokenizedTexts
from threadmart.storage.scratch import ScratchSpace

# Each window width uses one bit of a 64-bit mask.
MAX_WINDOW_WIDTH = 64
WINDOW_BATCH_SIZE = 256

_LEAKS_SCHEMA = "array<struct<start: long, end: long, item_id: long, edits: long>>"


@dataclass(frozen=True)
class LeakSearch:
    """Leak detection settings. A passage matches an item within ``edit_share`` times its length in word edits.

    Case and punctuation are ignored. Exact matches are always found, and matches at the edit limit with probability
    ``recall``. Items shorter than ``fewest_words`` are skipped because they match by chance. The benchmark is processed
    in blocks of about ``block_bytes``, each requiring one pass over the documents and roughly 15x its size in memory.
    """

    edit_share: float = 0.2
    recall: float = 0.98
    fewest_words: int = 5
    block_bytes: int = 4_000_000

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share <= 0.3
            and 0 < self.recall < 1
            and self.fewest_words >= 2
        ):
            raise ValueError(
                "The edit share must lie in [0, 0.3], the recall in (0, 1), and items need two words"
            )

    def edits(self, words: int) -> int:
        return int(self.edit_share * words + 1e-9)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearch = LeakSearch(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column of (start, end, item_id, edits), sorted by start. Offsets are code points, end exclusive.

    Null and empty texts have no leaks, and long texts and items are not truncated. Items with identical text are all
    reported, duplicate items are reported once, and a missing item id is reported as null. Rows are searched
    independently, so duplicate rows are preserved. Empty input returns no rows, and an empty benchmark yields no
    leaks. Other columns pass through, except that an existing ``leaks`` column is overwritten.
    """
    spark = documents.sparkSession
    scratch = ScratchSpace()
    items = benchmark.select(
        F.col(item_id_column).cast("long").alias("id"),
        text_bytes(item_text_column).alias("text"),
    )
    items, metrics = ScratchSpace().keep_measured(
        items.distinct(), size=F.sum(F.length("text") + 100)
    )
    num_blocks = math.ceil((metrics["size"] or 0) / config.block_bytes)
    result_df = documents.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks)) == block
        ).collect()
        index = ItemIndex(
            [item.id for item in block_items],
            [item.text.decode(errors="replace") for item in block_items],
            config,
        )
        block_leaks = apply_text_udf(
            spark,
            partial(_find_leaks_in_batch, spark.sparkContext.broadcast(index)),
            _LEAKS_SCHEMA,
            text_column,
        )
        # Materialize between passes so that no task holds two indexes at once.
        result_df = (
            scratch.advance(result_df, rows=F.count("*"))[0] if block else result_df
        )
        result_df = result_df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", block_leaks))
        )
    return result_df


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearch = LeakSearch(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_leaks`` detects no leaks, with all columns unchanged."""
    nested_df = documents.select(F.struct("*").alias("row"))
    return (
        find_leaks(nested_df, benchmark, config, f"row.{text_column}")
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _find_leaks_in_batch(index: Broadcast, texts: list[str]) -> list[list[dict]]:
    return index.value.find(texts)


class _HashedSegments:
    """Hash index of item segments of one width. ``starts`` are their word offsets in the concatenated items."""

    def __init__(
        self, words: TokenizedTexts, starts: np.ndarray, width: int, config: LeakSearch
    ) -> None:
        self.width = width
        self._starts = starts
        self._edits = config.edits(width)
        self._repetitions = range(repetitions_for(width, self._edits, config.recall))
        batches = [windows for _, windows in self._windows(words, starts)]
        self._index = KeyIndex(
            np.concatenate(
                [
                    compute_window_keys(batch, self._repetitions).ravel()
                    for batch in batches
                ]
            )
        )
        self._least_variety = (
            min(_count_distinct_words(batch).min() for batch in batches) - self._edits
        )

    def hits(
        self, words: TokenizedTexts, bigram_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, segment start) pairs that share a key, given where the segments' bigrams occur."""
        min_bigrams = self.width - 1 - 2 * self._edits
        first_offsets = bigram_offsets[: max(len(bigram_offsets) - min_bigrams + 1, 0)]
        last_offsets = bigram_offsets[min_bigrams - 1 :]
        fits_window = last_offsets - first_offsets <= self.width - 2
        if fits_window.any():
            starts = np.unique(
                expand_ranges(
                    np.maximum(last_offsets[fits_window] - self.width + 2, 0),
                    first_offsets[fits_window] + 1,
                )[1]
            )
            for batch_starts, windows in self._windows(words, starts):
                if (
                    has_enough_distinct := _count_distinct_words(windows)
                    >= self._least_variety
                ).any():
                    keys = compute_window_keys(
                        windows[has_enough_distinct], self._repetitions
                    ).ravel()
                    window_indices, segment_indices = (
                        indices // len(self._repetitions)
                        for indices in self._index.find(keys)
                    )
                    yield from set(
                        zip(
                            batch_starts[has_enough_distinct][window_indices].tolist(),
                            self._starts[segment_indices].tolist(),
                        )
                    )

    def _windows(
        self, words: TokenizedTexts, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + WINDOW_BATCH_SIZE]
            positions = batch_starts[:, None] + np.arange(self.width)
            in_text = positions < words.bounds[words.owners[batch_starts] + 1, None]
            yield batch_starts, words.hashes.take(positions, mode="clip") * in_text


def _count_distinct_words(windows: np.ndarray) -> np.ndarray:
    """Return the number of distinct words in each window."""
    return 1 + np.count_nonzero(np.diff(np.sort(windows, axis=1), axis=1), axis=1)


class ItemIndex:
    def __init__(
        self, ids: list[int | None], texts: list[str], config: LeakSearch
    ) -> None:
        words = TokenizedTexts(texts)
        starts_by_width = defaultdict(list)
        self._ids = ids
        self._search = config
        self._hashes = words.hashes
        self._bounds = words.bounds
        for start, length in zip(words.bounds.tolist(), words.counts.tolist()):
            if length >= config.fewest_words:
                for segment in np.array_split(
                    np.arange(start, start + length),
                    math.ceil(length / MAX_WINDOW_WIDTH),
                ):
                    starts_by_width[len(segment)].append(segment[0])
        self._pieces = [
            _HashedSegments(words, np.array(starts), width, config)
            for width, starts in starts_by_width.items()
        ]
        # Map each bigram hash to a bitmask of the widths of the segments that contain it.
        bigrams = words.grams(2)
        hash_bits = min(22, (16 * len(words) + 1).bit_length())
        self._pair_shift = 64 - hash_bits
        self._pair_widths = np.zeros(1 << hash_bits, np.uint64)
        for width, starts in starts_by_width.items():
            segment_bigrams = bigrams[np.add.outer(starts, np.arange(width - 1))]
            self._pair_widths[segment_bigrams >> self._pair_shift] |= np.uint64(
                1 << (width - 1)
            )

    def find(self, texts: list[str]) -> list[list[dict]]:
        words = TokenizedTexts(texts)
        leaks = [[] for _ in texts]
        for text_idx, item_idx, range_start, range_end in _merge_overlapping_ranges(
            self._candidates(words)
        ):
            pattern = self._hashes[self._bounds[item_idx] : self._bounds[item_idx + 1]]
            for start, end, edits in occurrences(
                pattern,
                words.hashes[range_start:range_end],
                self._search.edits(len(pattern)),
            ):
                span = words.span(range_start + start, range_start + end)
                leaks[text_idx].append(
                    span | {"item_id": self._ids[item_idx], "edits": edits}
                )
        return leaks

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """For each hit, yield the text index, the item index and the word range that must contain a full match."""
        width_masks = self._pair_widths.take(
            (words.grams(2) >> self._pair_shift).view(np.int64)
        )
        bigram_offsets = np.flatnonzero(width_masks)
        width_masks = width_masks[bigram_offsets]
        for segments in self._pieces:
            for window_start, segment_start in segments.hits(
                words,
                bigram_offsets[width_masks & np.uint64(1 << (segments.width - 1)) != 0],
            ):
                text_idx = words.owners[window_start]
                item_idx = np.searchsorted(self._bounds, segment_start, "right") - 1
                start = window_start - (segment_start - self._bounds[item_idx])
                length = self._bounds[item_idx + 1] - self._bounds[item_idx]
                margin = 2 * self._search.edits(length)
                text_start, text_end = words.bounds[text_idx : text_idx + 2]
                yield text_idx, item_idx, max(start - margin, text_start), min(
                    start + length + margin, text_end
                )


def _merge_overlapping_ranges(
    candidates: Iterator[tuple[int, int, int, int]],
) -> list[list[int]]:
    """Merge overlapping ranges for each (text, item) pair."""
    merged: list[list[int]] = []
    for text_idx, item_idx, start, end in sorted(set(candidates)):
        if merged and merged[-1][:2] == [text_idx, item_idx] and start < merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([text_idx, item_idx, start, end])
    return merged


def occurrences(
    pattern: np.ndarray, symbols: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, edits) for non-overlapping matches within ``max_edits`` of ``pattern``, closest first.

    Computes the edit-distance table row by row, allowing a match to start anywhere. Each cell stores
    ``edits * edit_cost + start``, so taking the minimum also propagates the alignment's start offset.
    """
    edit_cost = len(symbols) + 1
    row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for symbol in pattern:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + edit_cost * (symbols != symbol), out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
        if row.min() >= (max_edits + 1) * edit_cost:
            return
    (edits, starts), covered = np.divmod(row, edit_cost), np.zeros(edit_cost, bool)
    ends = np.flatnonzero(edits <= max_edits)
    for end in ends[np.argsort(edits[ends], kind="stable")].tolist():
        if not covered[starts[end] : end].any():
            covered[starts[end] : end] = True
            yield int(starts[end]), end, int(edits[end])
