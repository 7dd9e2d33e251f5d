"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF tags words using their spelling, their stems and neighbouring tags. Forward-backward gives each
word's marginal probability of being toxic. Runs of high-probability words form the toxic spans, and
logistic regression turns a document's marginals into its score. The model is fitted on a bounded
sample and broadcast; inference reads each text in full and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmart.llm.arrays import KeyIndex
from threadmart.llm.crf import Crf, SequenceFeatures, minimize
from threadmart.llm.tasks import apply_text_udf, text_bytes
from threadmart.llm.token_labels import (
    Examples,
    iter_word_chunks,
    extract_word_features,
)
from threadmart.llm.words import TokenizedTexts
from threadmart.storage.scratch import scratch_space

RIDGE = 0.1
_RESULT_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model, bounded in size by its sample. ``curve`` holds the coefficients for ``_document_features``."""

    features: KeyIndex
    crf: Crf
    curve: np.ndarray

    def judge(self, texts: list[str]) -> list[dict]:
        words = TokenizedTexts(texts)
        marginals = _marginals(self.features, self.crf, words)
        scores = _sigmoid(_document_features(words, marginals) @ self.curve) * (
            words.counts > 0
        )
        results = [{"score": score, "spans": []} for score in scores.tolist()]
        toxic_idx = np.flatnonzero(marginals >= 0.5)
        split_points = (
            np.flatnonzero(np.diff(toxic_idx + words.owners[toxic_idx]) > 1) + 1
        )
        for run in filter(len, np.split(toxic_idx, split_points)):
            span = words.span(run[0], run[-1] + 1) | {
                "probability": float(marginals[run].max())
            }
            results[words.owners[run[0]]]["spans"].append(span)
        return results


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8_000_000,
    spans_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``: rows of an id and a label, 1 for toxic and 0 for clean.

    Token labels for toxic documents come from ``spans_column``, an array of (start, end) in code points, or are
    inferred by ``token_labels`` if it is unset. Each class contributes at most ``sample_rows`` documents and
    ``sample_bytes`` of untruncated text, sampled by id hash and reweighted to the original class proportions.

    Rows with a null id or label are ignored. An id with conflicting labels is toxic, duplicate rows count once, and
    null text is treated as empty. Without toxic examples, the model classifies nothing as toxic.
    """
    spans = F.col(spans_column) if spans_column else F.lit(None)
    targets = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).cast("boolean").alias("toxic"),
        spans.cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    targets = (
        targets.dropna(subset=["id", "toxic"])
        .groupBy("id")
        .agg(F.max(F.struct("toxic", "spans")).alias("label"))
    )
    with scratch_space() as scratch:
        targets, stats = scratch.keep_measured(
            targets.select("id", "label.*"), toxic=F.count_if("toxic"), all=F.count("*")
        )
        toxic, clean = (
            targets.filter(F.col("toxic") == label).orderBy(F.xxhash64("id"))
            for label in (True, False)
        )
        sampled_labels = toxic.limit(sample_rows).unionByName(clean.limit(sample_rows))
        texts = documents.select(
            F.col(id_column).alias("id"), text_bytes(text_column).alias("text")
        )
        sample = (
            texts.join(F.broadcast(sampled_labels), "id")
            .filter(F.length("text") <= sample_bytes)
            .distinct()
        )
        running_bytes = F.sum(F.length("text") + 1).over(
            Window.partitionBy("toxic").orderBy(F.xxhash64("id", "text"))
        )
        table = (
            sample.withColumn("so_far", running_bytes)
            .filter(F.col("so_far") <= sample_bytes)
            .toArrow()
        )
    table = table.sort_by([("toxic", "descending"), ("so_far", "ascending")])
    examples = Examples.of(
        table, stats["toxic"] / max(stats["all"], 1), bool(spans_column)
    )
    keys, sequences, tags, token_weights = examples.training_set()
    feature_index = KeyIndex(keys)
    crf = Crf.fit(sequences, tags, token_weights, len(keys), RIDGE)
    chunks = iter_word_chunks(table["text"])
    features = np.concatenate(
        [
            _document_features(words, _marginals(feature_index, crf, words))
            for words in chunks
        ]
    )
    return ToxicityModel(
        feature_index,
        crf,
        _fit_logistic_regression(features, examples.toxic, examples.weights),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with a ``score`` from 0 to 1 and ``spans`` of (start, end, probability).

    Offsets are in code points, with an exclusive end. Null texts and texts without words score 0. Long texts are
    not truncated. Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    An existing ``toxicity`` column is replaced; other columns pass through.
    """
    scorer = partial(_score_texts, documents.sparkSession.sparkContext.broadcast(model))
    return documents.withColumn(
        "toxicity",
        apply_text_udf(documents.sparkSession, scorer, _RESULT_SCHEMA, text_column),
    )


def drop_toxic(
    df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    nested_df = df.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return (
        score_toxicity(nested_df, model)
        .filter(F.col("toxicity.score") < threshold)
        .select("row.*")
    )


def _score_texts(model: Broadcast, texts: list[str]) -> list[dict]:
    return model.value.judge(texts)


def _marginals(index: KeyIndex, crf: Crf, words: TokenizedTexts) -> np.ndarray:
    token_idx, feature_ids = (
        np.concatenate(parts)
        for parts in zip(*map(index.find, extract_word_features(words)))
    )
    return crf.chains(
        SequenceFeatures(np.diff(words.owners, prepend=-1) > 0, token_idx, feature_ids)
    ).marginals()


def _document_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, maximum marginal, and the log expected count and density of toxic words."""
    max_probs = np.zeros(len(words.counts))
    np.maximum.at(max_probs, words.owners, marginals)
    # Square the marginals so that small probabilities across many clean words do not accumulate.
    expected_counts = np.bincount(words.owners, marginals**2, len(words.counts))
    density = 10 * np.sqrt(expected_counts / np.maximum(words.counts, 1))
    return np.stack(
        [np.ones(len(max_probs)), max_probs, np.log1p(expected_counts), density], axis=1
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, regularized towards a prior where one high-probability word makes a document toxic."""
    prior = np.array([-5.0, 10.0, 0.0, 0.0])

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        delta = coefficients - prior
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return (
            log_loss + RIDGE * delta @ delta / 2,
            (weights * (_sigmoid(logits) - labels)) @ features + RIDGE * delta,
        )

    return minimize(loss, prior)
