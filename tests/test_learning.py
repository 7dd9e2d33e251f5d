"""Test that the ML models beat simple baselines on held-out posts and handle edge cases and missing data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import frame, visit
from tests.comparison import collect_dicts, run_sql, collect_tuples
from threadmart.learning import classifier, final_score, recommendations, rhythms
from threadmart.learning.split import TRAINING_END
from threadmart.models.archive import get_latest_posts
from threadmart.statements import statement

CUTOFF = TRAINING_END.replace(tzinfo=None)
LATER = "2024-11-20"


@pytest.fixture(scope="module")
def posts(data_dir):
    return [
        post
        for post in run_sql(data_dir, statement("archived_posts"))
        if post["created_ts"]
    ]


@pytest.fixture(scope="module")
def given_topics(data_dir):
    rows = run_sql(
        data_dir,
        "select lower(community) as name, min(topic) as topic from watchlist group by all",
    )
    return {row["name"]: row["topic"] for row in rows if row["topic"]}


def test_topic_classifier_beats_majority_class_baseline(
    spark, data_dir, posts, given_topics
):
    rows = collect_dicts(classifier.post_topic_classifier(spark, data_dir))
    assert sorted(row["post_id"] for row in rows) == sorted(
        p["post_id"] for p in posts if p["created_ts"] >= CUTOFF
    )
    train_labels = [
        given_topics.get(post["community"])
        for post in posts
        if post["created_ts"] < CUTOFF
    ]
    ((majority_topic, _),) = Counter(filter(None, train_labels)).most_common(1)
    labeled_rows = [row for row in rows if row["topic"]]
    accuracy = np.mean([row["predicted_topic"] == row["topic"] for row in labeled_rows])
    assert (
        accuracy
        >= np.mean([row["topic"] == majority_topic for row in labeled_rows]) + 0.2
    )


def test_predicted_topic_depends_only_on_title_and_training_posts(spark):
    watchlist = [
        {"community": "NEWS", "topic": "world"},
        {"community": "art", "topic": "arts"},
    ]
    train_rows = [
        visit(1, "a", title="election vote"),
        visit(2, "b", title="canvas paint", community="Art"),
    ]
    titles = ["paint", "PAINT", "paint paint", None, ""]
    test_rows = [
        visit(10 + n, f"later{n}", created=LATER, title=title)
        for n, title in enumerate(titles)
    ]
    posts_df = get_latest_posts(frame(spark, "post_archive", train_rows + test_rows))
    predictions_df = classifier.classify_posts_from_cutoff(
        posts_df, frame(spark, "watchlist", watchlist), TRAINING_END
    )
    predicted = [
        topic
        for _, topic in sorted(
            collect_tuples(predictions_df, "post_id", "predicted_topic")
        )
    ]
    assert (
        predicted[:3] == ["arts"] * 3
        and predicted[3] == predicted[4]
        and predicted[3] in ("arts", "world")
    )


def test_score_model_beats_mean_and_first_score_baselines(spark, data_dir):
    rows = collect_tuples(
        final_score.final_score_model(spark, data_dir),
        "first_score",
        "final_score",
        "predicted_log_score",
    )
    first, final, predicted = np.array(rows).T
    first, final = np.log1p(first.clip(0)), np.log1p(final.clip(0))

    def rmse(prediction) -> float:
        return math.sqrt(np.mean((prediction - final) ** 2))

    assert rmse(predicted) <= 0.75 * min(rmse(first), rmse(final.mean()))


def test_later_scores_do_not_leak_into_predictions(spark):
    def make_snapshots(
        post_id: int, created: str, first: int, final: int
    ) -> list[dict]:
        return [
            visit(2 * post_id, str(post_id), f"{created}T01:00", created, score=first),
            visit(
                2 * post_id + 1, str(post_id), f"{created}T20:00", created, score=final
            ),
        ]

    train_rows = [
        row for n in range(1, 20) for row in make_snapshots(n, "2024-10-01", n, 5 * n)
    ]
    archive_dfs = [
        frame(spark, "post_archive", train_rows + make_snapshots(99, LATER, 10, final))
        for final in (0, 10**6)
    ]
    low, high = (
        final_score.predict_final_scores(df, TRAINING_END).first().predicted_log_score
        for df in archive_dfs
    )
    assert low == pytest.approx(high) == pytest.approx(math.log1p(50), abs=0.1)


def test_recommendations_exclude_seen_communities_and_beat_popularity_baseline(
    spark, data_dir, posts
):
    train_by_author = defaultdict(set)
    test_by_author = defaultdict(set)
    recommended = defaultdict(set)
    for post in posts:
        if post["author"] not in (None, "[deleted]"):
            (train_by_author if post["created_ts"] < CUTOFF else test_by_author)[
                post["author"]
            ].add(post["community"])
    author_counts = Counter(
        community for seen in train_by_author.values() for community in seen
    )
    by_popularity = sorted(
        author_counts, key=lambda community: (-author_counts[community], community)
    )
    for author, _, community in collect_tuples(
        recommendations.community_recommendations(spark, data_dir)
    ):
        recommended[author].add(community)
    hit_deltas = []
    for author, seen in train_by_author.items():
        candidates = [community for community in by_popularity if community not in seen]
        assert recommended[author] <= set(candidates) and len(
            recommended[author]
        ) == min(3, len(candidates))
        if new_communities := test_by_author[author] & set(candidates):
            hit_deltas.append(
                bool(new_communities & recommended[author])
                - bool(new_communities & set(candidates[:3]))
            )
    assert len(hit_deltas) >= 50 and np.mean(hit_deltas) >= 0.05


def test_recommends_all_unseen_communities_when_fewer_than_top_k(spark):
    memberships = [("bot", name) for name in "abcdef"] + [("loner", "g")]
    rows = [
        visit(n, str(n), author=author, community=name)
        for n, (author, name) in enumerate(memberships)
    ]
    recommended = collect_tuples(
        recommendations.recommend_communities(frame(spark, "post_archive", rows))
    )
    assert sorted(recommended) == [
        ("bot", 1, "g"),
        ("loner", 1, "a"),
        ("loner", 2, "b"),
        ("loner", 3, "c"),
    ]


def test_hourly_activity_clusters_converge_with_low_inertia(spark, data_dir, posts):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for post in posts:
        hourly_counts[post["community"]][post["created_ts"].hour] += 1
    rows = collect_tuples(rhythms.community_rhythm_clusters(spark, data_dir))
    expected = [
        (name, counts.sum(), counts.argmax())
        for name, counts in hourly_counts.items()
        if counts.sum() >= 20
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)

    profiles = np.array([hourly_counts[row[0]] / row[1] for row in rows])
    clusters = np.array([row[3] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
