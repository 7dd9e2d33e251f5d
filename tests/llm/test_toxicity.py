"""Check the CRF against brute-force enumeration and the tagger on held-out texts. The toxic words are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    TOXIC_WORDS,
    collect_column_by_id,
    documents,
    generate_toxic_text,
    generate_text,
)
from threadmart.llm import queries
from threadmart.llm.crf import ForwardBackward, Crf, SequenceFeatures
from threadmart.llm.tables import read_table
from threadmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed)
        for seed in range(300)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (300, None), (301, "")]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(302)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        create_df(spark, DOCUMENT_SCHEMA, rows), create_df(spark, LABEL_SCHEMA, labels)
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(coupling):
    lengths = [1, 7, 2, 5]
    marginals = []
    pair_marginals = []
    log_partitions = []
    sequences = np.split(
        np.random.default_rng(0).normal(size=sum(lengths)) * 2, np.cumsum(lengths)[:-1]
    )
    for scores in sequences:
        tags = np.array(list(product((0, 1), repeat=len(scores))))
        tagged_pairs = np.pad(tags[:, 1:] * tags[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(tags @ scores + coupling * tagged_pairs.sum(axis=1))
        marginals += list(weights @ tags / weights.sum())
        pair_marginals += list(weights @ tagged_pairs / weights.sum())
        log_partitions.append(np.log(weights.sum()))
    chains = ForwardBackward(
        np.concatenate(sequences),
        np.concatenate([np.arange(n) == 0 for n in lengths]),
        coupling,
    )
    assert chains.marginals() == pytest.approx(
        marginals
    ) and chains.pair_marginals() == pytest.approx(pair_marginals)
    assert chains.log_partitions().sum() == pytest.approx(sum(log_partitions))


def test_long_chain_with_large_scores_does_not_overflow():
    assert ForwardBackward(
        np.full(200_000, 90.0), np.arange(200_000) == 0, 9.0
    ).marginals() == pytest.approx(1)


def test_crf_learns_context_dependent_tags():
    features = np.array([0, 1, 2, 2, 1, 2] * 50)
    sequences = SequenceFeatures(np.arange(300) % 6 == 0, np.arange(300), features)
    tags = np.arange(300) % 6 < 2
    crf = Crf.fit(sequences, tags, np.ones(300), features=3, ridge=0.1)
    assert (
        crf.coupling > 2 and ((crf.chains(sequences).marginals() > 0.5) == tags).all()
    )


def test_classifies_unseen_texts_and_locates_toxic_spans(spark, model):
    texts = [
        f"🐞 {generate_toxic_text(seed)}" if seed % 2 else generate_text(seed)
        for seed in range(1000, 1040)
    ]
    results = collect_column_by_id(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert [result["score"] >= 0.5 for result in results] == [False, True] * 20
    for text, result in zip(texts, results):
        flagged_words = [
            word
            for span in result["spans"]
            for word in text[span["start"] : span["end"]].split()
        ]
        assert flagged_words == [word for word in text.split() if word in TOXIC_WORDS]


def test_span_annotations_determine_word_labels(spark):
    texts = [
        (
            f"utter nitwit {generate_text(n)} bystander"
            if n % 2
            else f"dear reader {generate_text(n)}"
        )
        for n in range(80)
    ]
    label_rows = [
        (seed, seed % 2, [{"start": 0, "end": 12}] if seed % 2 else None)
        for seed in range(80)
    ]
    labels_df = create_df(
        spark, f"{LABEL_SCHEMA}, marks array<struct<start: int, end: int>>", label_rows
    )
    (result,) = fit_toxicity(
        documents(spark, texts), labels_df, spans_column="marks"
    ).judge(["a bystander, utter nitwit"])
    assert [(span["start"], span["end"]) for span in result["spans"]] == [(13, 25)]


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    near_duplicates = [f"{generate_toxic_text(7, 200)} copy{i}" for i in range(200)]
    texts = (
        near_duplicates
        + [generate_toxic_text(seed) for seed in range(100, 140)]
        + [generate_text(seed) for seed in range(200, 400)]
    )
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < 240)) for doc_id in range(len(texts))],
    )
    assert (
        fit_toxicity(documents(spark, texts), labels_df).judge([generate_text(7, 200)])[
            0
        ]["score"]
        < 0.5
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(1, 300_000)} {TOXIC_WORDS[0]}"
    rows = [
        (1, None, "a", 1),
        (2, "", None, 2),
        (None, TOXIC_WORDS[1], "b", 3),
        (3, "fine", "c", 4),
        (3, "fine", "c", 4),
    ]
    input_df = create_df(spark, f"{DOCUMENT_SCHEMA}, toxicity string, row int", rows)
    assert_same_rows(collect_tuples(drop_toxic(input_df, model)), rows[:2] + rows[3:])
    assert (
        collect_column_by_id(score_toxicity(input_df, model), "toxicity")[:2]
        == [{"score": 0.0, "spans": []}] * 2
    )
    assert collect_column_by_id(
        score_toxicity(documents(spark, [long_text]), model), "toxicity"
    )[0]["spans"][-1]["end"] == len(long_text)
    assert score_toxicity(input_df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, labels):
    baseline_model = fit_toxicity(
        documents(spark, ["some words"]), create_df(spark, LABEL_SCHEMA, labels)
    )
    assert all(
        result["score"] < 0.5 and not result["spans"]
        for result in baseline_model.judge([generate_toxic_text(1), "x", ""])
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = queries.toxicity(spark, data_dir)
    score, toxic = np.array(
        collect_tuples(
            scored_df.filter("held_out").join(labels_df, "doc_id"), "score", "toxic"
        )
    ).T
    assert np.mean((score >= 0.5) == toxic) > max(0.95, np.mean(toxic == 0))
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels_df.join(scored_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(
        collect_tuples(queries.toxicity(spark, str(tmp_path))),
        collect_tuples(scored_df),
    )
