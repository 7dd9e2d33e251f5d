"""Tests for detecting verbatim and edited benchmark items in documents. Inline items and texts are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_column_by_id,
    documents,
    edited,
    generate_text,
    words,
)
from threadmart.llm import queries
from threadmart.llm.cgk import repetitions_for, compute_window_keys
from threadmart.llm.decontamination import (
    ItemIndex,
    LeakSearch,
    drop_contaminated,
    find_leaks,
    occurrences,
)
from threadmart.llm.tables import read_table

ITEM_SCHEMA = "item_id long, text string"


def distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_symbol != right_symbol),
                )
            )
    return row[-1]


def build_index(items: list[list[str]]) -> ItemIndex:
    return ItemIndex(
        list(range(len(items))), [" ".join(item) for item in items], LeakSearch()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=4, max_size=7),
    st.lists(st.integers(0, 3), max_size=14),
)
def test_occurrences_match_brute_force_edit_distance(pattern, text):
    matches = list(occurrences(np.array(pattern), np.array(text), 2))
    min_distance = min(
        distance(pattern, text[start:end])
        for end in range(len(text) + 1)
        for start in range(end + 1)
    )
    assert all(
        distance(pattern, text[start:end]) == edits for start, end, edits in matches
    )
    assert [edits for *_, edits in matches[:1]] == [min_distance] * (min_distance <= 2)


def test_key_collision_rate_decreases_with_edit_distance():
    original, unrelated = np.random.default_rng(0).integers(
        1, 1 << 64, (2, 40), np.uint64
    )
    shifted = [
        np.append(np.delete(original, indices), unrelated[: len(indices)])
        for indices in ([3], [3, 9, 15, 21, 27])
    ]
    keys = compute_window_keys(
        np.stack([original, original, *shifted, unrelated]), range(2000)
    )
    identical_rate, one_deletion_rate, five_deletion_rate, unrelated_rate = (
        keys[1:] == keys[0]
    ).mean(axis=1)
    assert (
        identical_rate
        == 1
        > one_deletion_rate
        > 0.3
        > five_deletion_rate
        > unrelated_rate
        == 0
    )
    assert repetitions_for(40, 0, 0.98) < repetitions_for(40, 8, 0.98)


@pytest.mark.parametrize("length", [5, 14, 40, 64, 65, 300])
def test_meets_target_recall_at_max_edit_distance(length):
    items = [words(1000 + item_id, length) for item_id in range(100)]
    texts = [
        f"{generate_text(n)} {' '.join(edited(item, length // 5, n))} {generate_text(n + 500)}"
        for n, item in enumerate(items)
    ]
    matched_ids_by_doc = [
        [leak["item_id"] for leak in leaks] for leaks in build_index(items).find(texts)
    ]
    assert (
        sum(
            matched_ids == [item_id]
            for item_id, matched_ids in enumerate(matched_ids_by_doc)
        )
        >= 97
    )


def test_reports_offsets_ignores_case_and_rejects_near_misses():
    item = words(1, 20)
    passage = " ".join(item)
    over_edit_limit = " ".join(
        "x" if i % 4 == 2 else word for i, word in enumerate(item)
    )
    texts = [
        f"🐞 {passage} {passage}",
        passage.upper().replace(" ", ",\n"),
        " ".join(item[2:]),
        " ".join(item[:-2]),
    ]
    texts += [over_edit_limit, " ".join(item[:10]), " ".join(item[10:])]
    repeated, uppercased, missing_prefix, missing_suffix, *near_misses = build_index(
        [item]
    ).find(texts)
    first_end = 2 + len(passage)
    assert [(leak["start"], leak["end"]) for leak in repeated] == [
        (2, first_end),
        (first_end + 1, len(texts[0])),
    ]
    assert [
        leaks[0]["edits"] for leaks in (uppercased, missing_prefix, missing_suffix)
    ] == [0, 2, 2] and near_misses == [[]] * 3


def test_finds_leaks_across_multiple_benchmark_blocks(spark):
    items_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, generate_text(item_id, 20)) for item_id in range(12)],
    )
    docs = documents(
        spark,
        [
            f"{generate_text(50 + n)} {generate_text(n, 20)} {generate_text(11, 20)}"
            for n in range(11)
        ],
    )
    leaks_by_doc = collect_column_by_id(
        find_leaks(docs, items_df, LeakSearch(block_bytes=900)), "leaks"
    )
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_by_doc] == [
        [item_id, 11] for item_id in range(11)
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    items_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "the")],
    )
    clean_rows = [
        (1, None, "a", 1),
        (2, "", None, 2),
        (3, "the end", "b", 3),
        (3, "the end", "b", 3),
    ]
    edge_case_df = create_df(
        spark,
        f"{DOCUMENT_SCHEMA}, leaks string, row int",
        [*clean_rows, (None, f"{generate_text(2, 300_000)} {item}", "c", 4)],
    )
    leaks_by_doc = collect_column_by_id(find_leaks(edge_case_df, items_df), "leaks")
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_by_doc] == [
        []
    ] * 4 + [[None, 1]]
    assert_same_rows(
        collect_tuples(drop_contaminated(edge_case_df, items_df)), clean_rows
    )
    assert [
        drop_contaminated(edge_case_df, subset_df).count()
        for subset_df in (items_df.limit(0), items_df.filter("item_id > 1"))
    ] == [5, 5]
    assert find_leaks(edge_case_df.limit(0), items_df).collect() == []


def test_finds_verbatim_leaks_in_sample_data_without_shuffle(spark, data_dir):
    def load_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = collect_tuples(read_table(spark, data_dir, table), id_column, "text")
        return {
            row_id: " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])
            for row_id, text in rows
        }

    items = load_normalized_texts("benchmark", "item_id")
    texts = load_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    ]
    result_df = queries.decontamination(spark, data_dir)
    assert_same_rows(collect_tuples(result_df.filter("edits = 0"), "doc_id"), expected)
    assert expected and "Exchange" not in get_physical_plan(result_df)
