"""Detect licence texts and notices in documents, including partly reworded or truncated ones.

Each template is fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which selects the
minimum hash in each sliding window of word trigrams. An inverted index of the fingerprints is probed
with every trigram in a document. When enough of a template's fingerprints fall on nearby diagonals,
a banded local alignment determines the coverage and position of the match.

The index is broadcast, so the job is a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from threadmart.llm.arrays import KeyIndex
from threadmart.llm.license_templates import STANDARD_TEMPLATES, Template
from threadmart.llm.tasks import apply_text_udf
from threadmart.llm.words import TokenizedTexts

NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4
MAX_BAND_PADDING = 32
# Limit the total template length to bound the broadcast size. All published licences combined are far smaller.
MAX_TEMPLATE_CHARACTERS = 16_000_000

# An alignment is packed into one integer, from high to low bits: score, matched word count, start offset.
# A match scores 2; a mismatch or gap scores -1.
_MATCHED, _POINT = 1 << 21, 1 << 42
_MATCHES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, coverage: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.75,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column of (license, start, end, coverage) matches, sorted by start.

    Offsets are in code points, and ``end`` is exclusive. ``coverage`` is the fraction of the template's words that
    appear in order in the passage, ignoring case and punctuation. Overlapping matches are resolved by highest
    alignment score, then highest coverage, then template order.

    Null and empty texts have no matches, and long texts are not truncated. Rows are scanned independently, so
    duplicates are preserved and empty input yields empty output. An existing ``licenses`` column is overwritten;
    other columns pass through.
    """
    spark = documents.sparkSession
    scan = partial(
        _scan, spark.sparkContext.broadcast(TemplateIndex(templates, min_coverage))
    )
    return documents.withColumn(
        "licenses", apply_text_udf(spark, scan, _MATCHES_SCHEMA, text_column)
    )


def _scan(index: Broadcast, texts: list[str]) -> list[list[dict]]:
    return index.value.scan(texts)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    reversed_windows = sliding_window_view(hashes, window_size)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows))
        + window_size
        - 1
        - reversed_windows.argmin(axis=1)
    )


def align(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> tuple[int, int, int, int]:
    """Return (score, matched words, start, end) for the best local alignment on diagonals ``low`` to ``high``.

    Diagonal d pairs word i of the template with word i + d of the text.
    """
    width = high - low + 1
    positions = np.arange(low, high + len(template))
    padded_text = text.take(positions, mode="clip") * (
        (positions >= 0) & (positions < len(text))
    )
    band = np.arange(width)
    row = np.zeros(width + 1, np.int64)
    best = 0
    end = 0
    gap_penalties = band * _POINT
    for i, word in enumerate(template):
        match_scores = np.where(
            padded_text[i : i + width] == word, 2 * _POINT + _MATCHED, -_POINT
        )
        candidate_scores = np.maximum(
            np.maximum(row[:-1], band + i) + match_scores, row[1:] - _POINT
        )
        row[:-1] = (
            np.maximum.accumulate(candidate_scores + gap_penalties) - gap_penalties
        )
        if row[best_index := row.argmax()] // _MATCHED > best // _MATCHED:
            best = int(row[best_index])
            end = int(best_index) + i + 1
    return best // _POINT, best % _POINT // _MATCHED, low + best % _MATCHED, low + end


class TemplateIndex:
    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"Templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters; scan for more in turns"
            )
        words = TokenizedTexts([t.text for t in templates])
        phrases = TokenizedTexts([t.phrase for t in templates])
        if words.counts.min() < NGRAM_SIZE:
            raise ValueError(f"A template needs {NGRAM_SIZE} words")
        self._licenses = [template.license for template in templates]
        self._least_coverage = min_coverage
        self._words = np.split(words.hashes, words.bounds[1:-1])
        self._phrases = [
            phrase.tobytes()
            for phrase in np.split(phrases.hashes, phrases.bounds[1:-1])
        ]
        self._slacks = np.clip(words.counts // 4, 2, MAX_BAND_PADDING)
        ngrams = [
            hashes[: 1 - NGRAM_SIZE]
            for hashes in np.split(words.grams(NGRAM_SIZE), words.bounds[1:-1])
        ]
        # Use a smaller window for short notices so that they retain enough fingerprints.
        selected_positions = [
            winnow(hashes, int(np.clip(len(hashes) // 8, 1, WINNOW_WINDOW_SIZE)))
            for hashes in ngrams
        ]
        counts = np.array([len(positions) for positions in selected_positions])
        self._index = KeyIndex(
            np.concatenate(
                [
                    hashes[positions]
                    for hashes, positions in zip(ngrams, selected_positions)
                ]
            )
        )
        self._templates = np.repeat(np.arange(len(templates)), counts)
        self._places = np.concatenate(selected_positions)
        # Each missing word breaks up to three trigrams. A candidate must match half of the remaining fingerprints.
        self._needed = counts * (1 - NGRAM_SIZE * (1 - min_coverage)) / 2

    def scan(self, texts: list[str]) -> list[list[dict]]:
        words, alignments = TokenizedTexts(texts), []
        for text_id, template_id, low, high in self._bands(words):
            offset = words.bounds[text_id]
            template_hashes = self._words[template_id]
            phrase = self._phrases[template_id]
            text_hashes = words.hashes[offset : words.bounds[text_id + 1]]
            if (
                phrase
                in text_hashes[max(low, 0) : high + len(template_hashes)].tobytes()
            ):
                score, n_matched, start, end = align(
                    template_hashes, text_hashes, low, high
                )
                if (
                    n_matched >= self._least_coverage * len(template_hashes)
                    and phrase in text_hashes[start:end].tobytes()
                ):
                    alignments.append(
                        (
                            -score,
                            -n_matched / len(template_hashes),
                            template_id,
                            offset + start,
                            offset + end,
                        )
                    )
        matches = [[] for _ in texts]
        covered = np.zeros(len(words), bool)
        for _, neg_coverage, template_id, start, end in sorted(alignments):
            if not covered[start:end].any():
                covered[start:end] = True
                match = words.span(start, end) | {
                    "license": self._licenses[template_id],
                    "coverage": -neg_coverage,
                }
                matches[words.owners[start]].append(match)
        return [
            sorted(text_matches, key=lambda match: match["start"])
            for text_matches in matches
        ]

    def _bands(self, words: TokenizedTexts) -> Iterator[list[int]]:
        """Return (text id, template id, lowest diagonal, highest diagonal) for each band with enough fingerprint hits."""
        positions, fingerprint_ids = self._index.find(words.grams(NGRAM_SIZE))
        text_ids = words.owners[positions]
        template_ids = self._templates[fingerprint_ids]
        diagonals = positions - words.bounds[text_ids] - self._places[fingerprint_ids]
        order = np.lexsort((diagonals, template_ids, text_ids))
        text_ids = text_ids[order]
        template_ids = template_ids[order]
        diagonals = diagonals[order]
        padding = self._slacks[template_ids]
        is_new_pair = (
            np.diff(text_ids * len(self._licenses) + template_ids, prepend=-1) != 0
        )
        starts = np.flatnonzero(is_new_pair | (np.diff(diagonals, prepend=0) > padding))
        hit_counts = np.diff(starts, append=len(positions))
        lows = diagonals[starts] - padding[starts]
        highs = diagonals[starts + hit_counts - 1] + padding[starts]
        bands = np.stack([text_ids[starts], template_ids[starts], lows, highs], axis=1)
        return map(
            np.ndarray.tolist, bands[hit_counts >= self._needed[template_ids[starts]]]
        )
