"""Check the tokenization and array helpers against plain Python equivalents."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadmart.llm import tasks
from threadmart.llm.arrays import KeyIndex, expand_ranges, mix64, slice_by_budget
from threadmart.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("abAB1é \n.-𐐀", max_size=30), max_size=5)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_tokenization_matches_python_regex(texts, punctuation):
    words = TokenizedTexts(texts, punctuation)
    expected = [
        (n, m)
        for n, text in enumerate(texts)
        for m in re.finditer(r"\S+" if punctuation else r"\w+", text)
    ]
    actual = [
        (words.owners[i], *words.span(i, i + 1).values()) for i in range(len(words))
    ]
    assert actual == [(text_index, *match.span()) for text_index, match in expected]
    lowercased = [match[0].lower() for _, match in expected]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_splits_ideographs_and_keeps_combining_marks_attached():
    assert TokenizedTexts(["東京都 ok", "हिन्दी e\u0301t"]).counts.tolist() == [4, 2]


def test_ngrams_do_not_cross_text_boundaries():
    ngrams = TokenizedTexts(["a b", "c", "A, b", "d", "b a"]).grams(3)
    assert ngrams[0] == ngrams[3] != ngrams[6]


def test_word_hashes_are_position_independent_in_long_text():
    hashes = TokenizedTexts(["word " + "x" * 2_000_000 + " word"]).hashes
    assert hashes[0] == hashes[2] == TokenizedTexts(["WORD"]).hashes[0]


def test_expand_ranges_and_slice_by_budget():
    assert [
        array.tolist()
        for array in expand_ranges(np.array([5, 9, 0]), np.array([7, 8, 1]))
    ] == [[0, 0, 2], [5, 6, 0]]
    assert list(slice_by_budget(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 20)))
def test_key_index_finds_all_matching_pairs(keys, lookup_keys):
    matches = KeyIndex(mix64(np.array(keys, np.uint64))).find(
        mix64(np.array(lookup_keys, np.uint64))
    )
    assert list(zip(*matches)) == [
        (i, j) for i, a in enumerate(lookup_keys) for j, b in enumerate(keys) if a == b
    ]


def test_invalid_utf8_is_replaced_and_batch_size_is_bounded(spark):
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert (
        malformed_df.select(
            tasks.apply_text_udf(spark, list, "string", "text")
        ).first()[0]
        == "a\ufffdb"
    )
    large_text_df = spark.range(0, 40, 1, 1).select(
        F.repeat(F.col("id").cast("string"), 1 << 19).alias("text")
    )
    batch_sizes_df = tasks.map_batches(
        large_text_df, lambda batch: [[batch.nbytes]], "bytes long"
    )
    assert batch_sizes_df.agg(F.max("bytes")).first()[0] < 2 * tasks.BATCH_BYTES
