"""Tests for source mixing: hand-computed targets, the sampling rate formula and how closely samples meet targets."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.builders import create_df
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tests.llm.statements import assert_matches_sql
from threadmart.llm import queries
from threadmart.llm.mixing import Mix, weights_by_name, round_robin_weights

CORPUS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return create_df(
        spark,
        CORPUS_SCHEMA,
        [(n, "w " * rng.randint(1, 100), "aaabbc"[n % 6]) for n in range(1200)],
    )


def group_by_source(df) -> dict[str | None, list[dict]]:
    rows_by_source = defaultdict(list)
    for row in collect_dicts(df):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_redistributes_shortfall_from_capped_sources(spark):
    sizes = {"Z": 10, "a": 30, "é": 100, None: 60}
    docs = create_df(
        spark,
        CORPUS_SCHEMA,
        [(n, "w\t" * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    copies_df = Mix(round_robin_weights([5, 2, 1]), volume=1.5).copies(docs)
    assert dict(collect_tuples(copies_df, "source", "target")) == {
        "Z": 20.0,
        "a": 60.0,
        "é": 100.0,
        None: 120.0,
    }


@pytest.mark.parametrize("length_power", [0.0, 1.0])
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(corpus, length_power):
    mix = Mix(
        weights_by_name({"a": 1, "b": 2}, others=1.5),
        most_copies=3,
        length_power=length_power,
    )
    for rows in group_by_source(mix.copies(corpus)).values():
        tilts = [
            math.log(row["rate"]) / row["size"] ** length_power
            for row in rows
            if row["rate"] < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts), abs=1e-8)
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], abs=0.51
        )
        assert sum(row["copies"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], abs=5
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
            for row in rows
        )


def test_apply_matches_copy_counts_regardless_of_partitioning(corpus):
    mix = Mix(weights_by_name({"a": 1, "b": 2}))
    expected_counts = {
        doc_id: count
        for doc_id, count in collect_tuples(mix.copies(corpus), "doc_id", "copies")
        if count
    }
    mixed_rows = collect_tuples(mix.apply(corpus.repartition(7)), "doc_id", "source")
    assert Counter(doc_id for doc_id, _ in mixed_rows) == expected_counts and {
        source for _, source in mixed_rows
    } == {"a", "b"}


def test_upsamples_identical_documents_in_exact_proportion(spark):
    docs = create_df(
        spark, CORPUS_SCHEMA, [(n, "same three words", "hot") for n in range(3000)]
    )
    assert Counter(
        collect_tuples(Mix(round_robin_weights([1]), 1.25).copies(docs), "copies")
    ) == {(1,): 2250, (2,): 750}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "x", 1),
        (2, " \n", "blank", None, 2),
        (None, "no\xa0break here", None, "x", 3),
        (3, "twice", "a", "x", 4),
        (3, "twice", "a", "x", 4),
        (4, "long " * 400_000, "a", "x", 5),
    ]
    edge_case_df = create_df(spark, f"{CORPUS_SCHEMA}, size string, row int", rows)
    mix = Mix(round_robin_weights([1]), volume=9)
    expected = [
        (1, 0, 1),
        (2, 0, 1),
        (None, 2, 2),
        (3, 1, 2),
        (3, 1, 2),
        (4, 400_000, 2),
    ]
    assert_same_rows(
        collect_tuples(mix.copies(edge_case_df), "doc_id", "size", "copies"), expected
    )
    assert_same_rows(collect_tuples(mix.apply(edge_case_df)), rows + rows[2:])
    assert mix.apply(edge_case_df.limit(0)).collect() == []


def test_approximates_targets_on_sample_data_without_python_udfs(spark, data_dir):
    mixed_df = queries.source_mix(spark, data_dir)
    assert_matches_sql(mixed_df, "source_targets", data_dir)
    for rows in group_by_source(mixed_df).values():
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=0.01
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    assert not re.search("Python|Arrow", get_physical_plan(mixed_df))
