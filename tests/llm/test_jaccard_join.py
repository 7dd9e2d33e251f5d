"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, edited, generate_text, words
from threadmart.llm import chosen_path, jaccard_join, queries
from threadmart.llm.chosen_path import ChosenPath
from threadmart.llm.jaccard_join import drop_near_duplicates, compute_jaccard_classes
from threadmart.llm.tables import read_table


def brute_force_jaccard_classes(texts: dict[int, str]) -> list[tuple]:
    shingle_sets, link_counts, classes = (
        {},
        Counter(),
        {doc_id: {doc_id} for doc_id in texts},
    )
    for doc_id, text in texts.items():
        tokens = (text or "").lower().split()
        shingle_sets[doc_id] = frozenset(
            tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))
        )
    inverted_index = defaultdict(list)
    set_counts = Counter(shingle_sets.values())
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    return [
        (
            doc_id,
            min(classes[doc_id]),
            link_counts[doc_id],
            set_counts[shingle_sets[doc_id]] - 1,
        )
        for doc_id in texts
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}_{i}" for i in range(start, stop))


def test_handles_clusters_chains_and_shared_passages_with_small_buckets_and_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 16)
    monkeypatch.setattr(jaccard_join, "ANCHOR_SETS", 2)
    monkeypatch.setattr(chosen_path, "PLANNED_DEPTH", 4)
    cluster_texts = [
        " ".join(edited(words(1, 150), 1 + seed % 3, seed)) for seed in range(90)
    ]
    chain_texts = [
        make_numbered_words("link", 8 * step, 8 * step + 104) for step in range(20)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, 40)}" for seed in range(100, 250)
    ]
    texts = (
        cluster_texts
        + chain_texts
        + shared_prefix_texts
        + [cluster_texts[0].upper()] * 30
    )
    search = ChosenPath(recall=0.9999, bucket_rows=8)
    expected = brute_force_jaccard_classes(dict(enumerate(texts)))
    assert_same_rows(
        collect_tuples(compute_jaccard_classes(documents(spark, texts), search)),
        expected,
    )
    deduplicated_df = drop_near_duplicates(documents(spark, texts), search)
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id"),
        {(class_id,) for _, class_id, *_ in expected},
    )


def test_deduplication_cost_is_linear_in_cluster_size(spark, monkeypatch):
    def count_and_verify(self, cells, pairs):
        pair_counts.append(pairs.count())
        return original_verify(self, cells, pairs)

    pair_counts = []
    original_verify = jaccard_join._SimilarityJoin._verified
    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_verified", count_and_verify)
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 16)
    cluster_df = documents(
        spark, [f"{generate_text(1, 200)} copy{i}" for i in range(1600)]
    )
    assert collect_tuples(drop_near_duplicates(cluster_df), "doc_id") == [
        (0,)
    ] and pair_counts == [100, 0]


def test_meets_target_recall_at_threshold_and_never_links_pairs_below_it(spark):
    at_threshold = [
        make_numbered_words(f"at{pair}", start, start + 94)
        for pair in range(500)
        for start in (0, 10)
    ]
    below_threshold = [
        make_numbered_words(f"below{pair}", start, start + 93)
        for pair in range(100)
        for start in (0, 10)
    ]
    linked_ids = collect_tuples(
        compute_jaccard_classes(
            documents(spark, at_threshold + below_threshold)
        ).filter("n_links > 0"),
        "doc_id",
    )
    assert len(linked_ids) >= 990 and max(linked_ids) < (1000,)


def test_run_count_increases_with_bucket_depth_and_recall():
    assert (
        ChosenPath().runs_for(4)
        < ChosenPath().runs_for(12)
        < ChosenPath(recall=0.999).runs_for(12)
    )
    assert ChosenPath(threshold=1).runs_for(12) == 1
    with pytest.raises(ValueError):
        ChosenPath(recall=1)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 250_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  words"),
        (6, "two other"),
        (6, "two other"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} end"),
        (9, long_text[: len(long_text) // 2]),
        (None, "Two words"),
    ]
    edge_case_df = create_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "'x' as id", "1 as class_id", "2 as _place"
    )
    expected_classes = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 0),
        (7, 7, 1),
        (8, 7, 1),
        (9, 9, 0),
    ]
    assert_same_rows(
        collect_tuples(
            compute_jaccard_classes(edge_case_df), "doc_id", "class_id", "n_links"
        ),
        expected_classes,
    )
    deduplicated_rows = collect_tuples(
        drop_near_duplicates(edge_case_df), "doc_id", "id", "class_id", "_place"
    )
    assert_same_rows(
        deduplicated_rows, [(doc_id, "x", 1, 2) for doc_id in (1, 4, 6, 7, 9, None)]
    )


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_handles_input_without_candidate_pairs(spark, texts):
    assert collect_tuples(compute_jaccard_classes(documents(spark, texts))) == [
        (0, 0, 0, 0)
    ] * len(texts)


def test_matches_brute_force_on_sample_data(spark, data_dir):
    texts_by_id = dict(
        collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert_same_rows(
        collect_tuples(queries.jaccard_join(spark, data_dir)),
        brute_force_jaccard_classes(texts_by_id),
    )
