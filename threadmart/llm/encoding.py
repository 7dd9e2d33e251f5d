"""Encode texts as token ids with the ``tokenizers`` library."""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadmart.llm.arrays import slice_by_budget

# Per-task word cache limit. When exceeded, the newer half is evicted, since words first seen later are rarer.
REMEMBERED_WORDS = 1_500_000
# The tokenizer uses over 100 bytes of memory per byte of input text.
BATCH_BYTES = 1 << 12

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_NEVER_MATCH_PATTERN = "a^"
_PROBE_TEXT = " It's  12 o'clock,\tor\r\nLATER: \u0301e ( ... ) 'll \n"


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON definition and the EOS token id appended to each document. No other special tokens are added.

    ``by_word`` requires a tokenizer that discards whitespace and treats words independently. Each task then
    encodes every distinct word once and caches the result, producing the same ids several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Encoding":
        """Load a tokenizer definition. Its contents are sent to the executors, so they do not need the file."""
        encoding = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word:
            tokenizer = encoding.tokenizer()
            probe = pa.array([_PROBE_TEXT])
            if not _WordEncoder(tokenizer)(probe).equals(_encode(tokenizer, probe)):
                raise ValueError(
                    f"{path} gives white space a meaning, so it cannot encode word by word"
                )
        return encoding

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes non-null texts as token ids, for use within a single task."""
        encode = (
            _WordEncoder(self.tokenizer())
            if self.by_word
            else partial(_encode, self.tokenizer())
        )
        return lambda texts: _append_eos(encode(texts.cast(pa.string())), self.end_id)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = [pa.array([], _TOKEN_IDS_TYPE)]
    for batch in slice_by_budget(pc.binary_length(texts).to_numpy() + 1, BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[batch].to_pylist(), add_special_tokens=False
        )
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(chunks)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the same ids as ``_encode``, using pre-tokenized input to avoid the tokenizer's per-text overhead."""
    ids, lengths = [np.zeros(0, np.int32)], [[0]]
    for batch in slice_by_budget(pc.binary_length(words).to_numpy() + 1, BATCH_BYTES):
        encoded = tokenizer.encode(
            words[batch].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        lengths.append(
            np.bincount(
                np.array(encoded.word_ids, int), minlength=batch.stop - batch.start
            )
        )
    return pa.ListArray.from_arrays(
        np.concatenate(lengths).cumsum(dtype=np.int32), np.concatenate(ids)
    )


def _append_eos(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._spellings = {
            ord(letter): normalized
            for letter in _LATIN_LETTERS
            if (normalized := self._spelling(letter))
        }
        punctuation = [
            mark for mark in ".,;:!?" if self._pieces(f"a{mark}") == ["a", mark]
        ]
        self._endings = {
            mark: tokenizer.encode(mark, add_special_tokens=False).ids
            for mark in ["", *punctuation]
        }
        self._plain = f"^[{''.join(map(chr, self._spellings))}]+(?:{'|'.join(map(re.escape, self._endings))})$"
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not self._spellings or any(
            re.match(self._plain, f"a{token}") for token in added_tokens
        ):
            self._plain = _NEVER_MATCH_PATTERN

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Look up cached words in the batch rather than the reverse to keep the hash table small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        # The cache grows with each batch, so freed buffers are slightly too small to be reused.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Plain words skip normalization and pre-tokenization, which dominate tokenizer time.

        A plain word contains only letters with a known normalized form and at most one trailing punctuation mark.
        """
        is_plain = pc.match_substring_regex(words, self._plain).to_numpy(
            zero_copy_only=False
        )
        plain_ids = pa.array(
            map(self._encode_plain, words.filter(is_plain).to_pylist()), _TOKEN_IDS_TYPE
        )
        all_ids = pa.concat_arrays(
            [plain_ids, _encode_words(self._tokenizer, words.filter(~is_plain))]
        )
        return all_ids.take(
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )

    def _encode_plain(self, word: str) -> list[int]:
        letters, suffix = (
            (word[:-1], word[-1]) if word[-1] in self._endings else (word, "")
        )
        return [
            token.id
            for token in self._model.tokenize(letters.translate(self._spellings))
        ] + self._endings[suffix]

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the strings passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _spelling(self, letter: str) -> str | None:
        """Return a letter's normalized form if it is the same at the start, middle and end of a word, else None."""
        normalized = "".join(self._pieces(letter))
        return (
            normalized
            if self._pieces("a".join(letter * 3)) == ["a".join([normalized] * 3)]
            else None
        )
