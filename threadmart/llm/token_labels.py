"""Derive token-level toxicity labels from a bounded sample of labelled documents.

With span annotations, tokens that overlap a span are toxic. With only document-level labels, token
labels are inferred by weak supervision: a *cue* is a word or stem that is significantly more frequent
in toxic documents than in clean ones, after correcting for multiple comparisons, and cues in toxic
documents are labelled toxic. Every toxic document is assumed to contain a toxic token, so weak cues
are also accepted when they cover a document that no other cue covers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from threadmart.llm.arrays import KeyIndex, expand_ranges, mix64
from threadmart.llm.crf import SequenceFeatures
from threadmart.llm.tasks import iter_text_chunks
from threadmart.llm.words import TokenizedTexts

STEM_LENGTHS = (4, 5, 6, 7, 8)
PHRASE_WORDS = 4
# Minimum fraction of a cue's occurrences that are in toxic documents, after balancing the classes.
MIN_CUE_PURITY = 0.9
# Minimum log-likelihood ratio for a weak cue.
WEAK_LLR_THRESHOLD = 8.0

_FEATURE_SALTS = mix64(np.array(STEM_LENGTHS, np.uint64))


def iter_word_chunks(texts: pa.ChunkedArray) -> Iterator[TokenizedTexts]:
    """Tokenize texts in chunks. The first chunk is empty, so empty input still yields arrays to concatenate."""
    return map(TokenizedTexts, chain([[]], iter_text_chunks(texts)))


def extract_word_features(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield an array of per-word keys for each feature type: the full word, then each stem length."""
    yield words.hashes
    for stem_length, salt in zip(STEM_LENGTHS, _FEATURE_SALTS):
        yield words.stems(stem_length) ^ salt


@dataclass(frozen=True)
class Examples:
    """Training examples, with ``toxic`` and ``weights`` per document and ``owners`` and ``entries`` per token.

    ``entries`` indexes the feature rows in ``vocabulary``. ``marked`` flags the tokens in annotated spans.
    """

    toxic: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    entries: np.ndarray
    vocabulary: np.ndarray
    marked: np.ndarray | None
    novelty: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table, toxic_rate: float, has_spans: bool) -> "Examples":
        """Build examples from (text, toxic, spans) rows. ``toxic_rate`` is the toxic fraction before sampling."""
        dedup_weights = _near_duplicate_weights(sample["text"])
        spans = iter(sample["spans"].to_pylist())
        counts = []
        vocab_ids = []
        vocabularies = []
        span_masks = []
        for words in iter_word_chunks(sample["text"]):
            _, first_idx, local_ids = np.unique(
                words.hashes, return_index=True, return_inverse=True
            )
            vocab_ids.append(
                (local_ids + sum(len(hashes) for hashes, *_ in vocabularies)).astype(
                    np.int32
                )
            )
            vocabularies.append(
                [keys[first_idx] for keys in extract_word_features(words)]
            )
            counts += words.counts.tolist()
            span_masks.append(
                words.touched_by([next(spans) or [] for _ in words.counts])
            )
        keys_by_type = list(zip(*vocabularies))
        _, first_idx, global_ids = np.unique(
            np.concatenate(keys_by_type[0]), return_index=True, return_inverse=True
        )
        toxic = np.array(sample["toxic"].to_pylist(), bool)
        observed_rate = toxic.sum() / max(len(toxic), 1)
        class_weights = np.where(toxic, toxic_rate, 1 - toxic_rate) / np.where(
            toxic, observed_rate, 1 - observed_rate
        )
        return cls(
            toxic=toxic,
            weights=dedup_weights * class_weights,
            owners=np.repeat(np.arange(len(counts), dtype=np.int32), counts),
            entries=global_ids.astype(np.int32)[np.concatenate(vocab_ids)],
            vocabulary=np.stack(
                [np.concatenate(parts)[first_idx] for parts in keys_by_type], axis=1
            ),
            marked=np.concatenate(span_masks) if has_spans else None,
            novelty=dedup_weights,
        )

    def tags(self) -> np.ndarray:
        """Return a boolean toxicity label for each token."""
        return self.toxic[self.owners] & (
            self._cues()[self.entries] if self.marked is None else self.marked
        )

    def training_set(
        self,
    ) -> tuple[np.ndarray, SequenceFeatures, np.ndarray, np.ndarray]:
        """Return the feature keys of toxic tokens, plus the sequences, tags and token weights for CRF training.

        Tokens with no such feature and no neighbour that has one are indistinguishable, so they collapse into one.
        """
        tags = self.tags()
        keys = np.unique(self.vocabulary[np.unique(self.entries[tags])])
        positions, feature_ids = KeyIndex(keys).find(self.vocabulary.ravel())
        bounds = np.searchsorted(
            positions // self.vocabulary.shape[1], np.arange(len(self.vocabulary) + 1)
        )
        has_feature = (np.diff(bounds) > 0)[self.entries]
        selected = np.flatnonzero(
            has_feature | np.roll(has_feature, 1) | np.roll(has_feature, -1)
        )
        token_idx, feature_idx = expand_ranges(
            bounds[self.entries[selected]], bounds[self.entries[selected] + 1]
        )
        is_start = np.diff(selected + self.owners[selected], prepend=-2) > 1
        token_weights = self.weights[self.owners[selected]]
        background_weight = (
            self.weights @ np.bincount(self.owners, minlength=len(self.weights))
            - token_weights.sum()
        )
        sequences = SequenceFeatures(
            np.append(is_start, True), token_idx, feature_ids[feature_idx]
        )
        return (
            keys,
            sequences,
            np.append(tags[selected], False),
            np.append(token_weights, background_weight + 1),
        )

    def _cues(self) -> np.ndarray:
        """Return a mask of the vocabulary entries with a cue feature. Each word counts once per document."""
        pairs = np.sort(self.owners.astype(np.int64) << 32 | self.entries)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        doc_ids, vocab_ids = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
        doc_freqs = [
            np.bincount(vocab_ids, (self.novelty * (self.toxic == label))[doc_ids])
            for label in (False, True)
        ]
        has_cue = np.zeros(len(self.vocabulary), bool)
        feature_scores = []
        for keys in self.vocabulary.T:
            feature_ids = np.unique(keys, return_inverse=True)[1]
            llr = _log_likelihood_ratios(
                np.stack([np.bincount(feature_ids, freq) for freq in doc_freqs])
            )[feature_ids]
            has_cue |= llr > math.log(self.vocabulary.size + 1)
            feature_scores.append((feature_ids, llr))
        uncovered_weights = self.novelty * self.toxic
        uncovered_weights[doc_ids[has_cue[vocab_ids]]] = 0
        is_uncovered = uncovered_weights[doc_ids] > 0
        doc_ids, vocab_ids = doc_ids[is_uncovered], vocab_ids[is_uncovered]
        for cue_mask in _rank_weak_cues(feature_scores, np.unique(vocab_ids)):
            matching_docs = np.unique(doc_ids[cue_mask[vocab_ids]])
            if round(uncovered_weights[matching_docs].sum()):
                has_cue |= cue_mask
                uncovered_weights[matching_docs] = 0
        return has_cue


def _log_likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-likelihood ratio from its clean and toxic counts, or 0 below ``MIN_CUE_PURITY``."""
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    rates = counts / class_totals
    expected = class_totals / class_totals.sum() * counts.sum(axis=0)
    ratios = (counts * np.log(np.maximum(counts, 1e-12) / expected)).sum(axis=0)
    return np.where(rates[1] >= MIN_CUE_PURITY * rates.sum(axis=0), ratios, 0.0)


def _rank_weak_cues(
    feature_scores: list[tuple[np.ndarray, np.ndarray]], vocab_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a vocabulary mask for each weak cue of ``vocab_ids``, highest log-likelihood ratio first."""
    cues = {
        (llr[vocab_id], feature_type, feature_ids[vocab_id])
        for feature_type, (feature_ids, llr) in enumerate(feature_scores)
        for vocab_id in vocab_ids[llr[vocab_ids] >= WEAK_LLR_THRESHOLD]
    }
    return (
        feature_scores[feature_type][0] == feature_id
        for _, feature_type, feature_id in sorted(cues, reverse=True)
    )


def _near_duplicate_weights(texts: pa.ChunkedArray) -> np.ndarray:
    """Weight each of n near-duplicate texts by about 1 / n, so that together they count as one observation."""
    ngrams = np.concatenate(
        [words.grams(PHRASE_WORDS) for words in iter_word_chunks(texts)]
    )
    ngrams.sort()
    duplicates, repeat_counts = np.unique(
        ngrams[1:][ngrams[1:] == ngrams[:-1]], return_counts=True
    )
    index, mean_log_freqs = KeyIndex(duplicates), []
    for words in iter_word_chunks(texts):
        positions, ngram_ids = index.find(words.grams(PHRASE_WORDS))
        totals = np.bincount(
            words.owners[positions],
            np.log1p(repeat_counts[ngram_ids]),
            len(words.counts),
        )
        mean_log_freqs.append(totals / np.maximum(words.counts, 1))
    return np.exp(-np.concatenate(mean_log_freqs))
