"""Tests validating clusters, topics and ranked lists against brute-force reference vectors."""

from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from shelfcast.plans import catalog_sql, discovery, discovery_sql
from tests import brute_force
from tests.support import assert_same_rows, collect_dicts, parametrize_queries


class ReferenceClusters:
    """Cluster assignments under test, with centroids recomputed from the member titles."""

    def __init__(self, titles, assignments):
        by_id = {row["item_bibnum"]: row for row in assignments}
        assert len(assignments) == len(by_id) == len(titles)
        self.titles = [title | by_id[title["item_bibnum"]] for title in titles]
        self.encode = brute_force.tfidf_encoder(titles, ["item_type"], ["subjects"])
        self.names = sorted({name for title in titles for name in self.encode(title)})
        self.vectors = self.matrix(titles)
        self.labels = np.array([title["cluster"] for title in self.titles])
        n_clusters = self.labels.max() + 1
        self.means = np.array(
            [self.vectors[self.labels == c].mean(axis=0) for c in range(n_clusters)]
        )

    def matrix(self, items):
        return brute_force.to_dense([self.encode(item) for item in items], self.names)

    def distances(self, vectors):
        return np.column_stack(
            [np.linalg.norm(vectors - centroid, axis=1) for centroid in self.means]
        )


def pooled(item):
    return {"item_title": f"{item['item_title'] or ''} {item['item_subjects'] or ''}"}


@pytest.fixture(scope="module")
def clusters(spark, export):
    assignments = collect_dicts(discovery.title_clusters(spark, export.folder))
    return ReferenceClusters(export.sql(catalog_sql.CATALOG_BY_TITLE), assignments)


def test_clusters_are_compact_and_converged(clusters):
    distances = clusters.distances(clusters.vectors)
    assigned_distances = distances[np.arange(len(distances)), clusters.labels]
    assert len(clusters.means) <= 20
    assert [title["distance"] for title in clusters.titles] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    total_sum_of_squares = np.square(
        clusters.vectors - clusters.vectors.mean(axis=0)
    ).sum()
    assert np.square(assigned_distances).sum() <= 0.7 * total_sum_of_squares


@parametrize_queries(discovery.cluster_profiles)
def test_profiles_match_cluster_assignments(rows, clusters):
    def rank_features(members, prefix):
        totals = Counter()
        for member in members:
            totals.update(clusters.encode(member))
        names = sorted(totals, key=lambda name: (-round(totals[name], 6), name))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    expected = [
        {
            "cluster": cluster_id,
            "titles": len(members),
            "checkouts": sum(member["first_6mo_checkouts"] for member in members),
            "top_type": next(iter(rank_features(members, "item_type=")), None),
            "top_terms": " ".join(rank_features(members, "subjects=")[:5]),
        }
        for cluster_id, members in brute_force.group_by(
            clusters.titles, itemgetter("cluster")
        ).items()
    ]
    assert_same_rows(rows, expected)


@parametrize_queries(discovery.new_title_clusters)
def test_assigns_requests_to_nearest_centroid(rows, export, clusters):
    requests = export.sql("FROM new_titles")
    expected = [
        {
            "request_id": request["request_id"],
            "cluster": distances.argmin(),
            "distance": distances.min(),
        }
        for request, distances in zip(
            requests, clusters.distances(clusters.matrix(requests))
        )
    ]
    assert_same_rows(rows, expected, 1e-7)


@parametrize_queries(discovery.similar_titles_approx)
def test_approximate_matches_meet_recall_target(rows, export):
    get_match = itemgetter("item_bibnum", "similar_bibnum", "similarity")
    exact_matches = set(map(get_match, export.sql(discovery_sql.SIMILAR_TITLES)))
    approx_matches = set(map(get_match, rows))
    assert len(approx_matches & exact_matches) >= int(0.9 * len(exact_matches))


@parametrize_queries(discovery.subject_topics)
def test_topic_shares_cover_every_title_and_sum_to_one(rows, export):
    topic_shares = brute_force.group_by(rows, itemgetter("item_bibnum"))
    assert topic_shares.keys() == {
        row["item_bibnum"] for row in export.sql(catalog_sql.CATALOG_BY_TITLE)
    }
    for topic_rows in topic_shares.values():
        assert not topic_rows[0]["known_terms"] or sum(
            row["share"] for row in topic_rows
        ) == pytest.approx(1)
    assert len({row["topic_terms"] for row in rows}) == len(
        {row["topic"] for row in rows}
    )


@parametrize_queries(discovery.new_title_topics)
def test_requests_with_same_dominant_topic_are_similar(rows, export):
    titles = export.sql(catalog_sql.CATALOG_BY_TITLE)
    encode = brute_force.tfidf_encoder(list(map(pooled, titles)), [], ["title"])
    vectors = {
        row["request_id"]: encode(pooled(row)) for row in export.sql("FROM new_titles")
    }
    topic_shares = brute_force.group_by(
        sorted(rows, key=itemgetter("topic")), itemgetter("request_id")
    )
    assert topic_shares.keys() == vectors.keys()
    for key, topic_rows in topic_shares.items():
        assert [row["known_terms"] for row in topic_rows] == [len(vectors[key])] * 12
        assert all((row["share"] is None) == (not vectors[key]) for row in topic_rows)

    def compute_mean_similarity(groups):
        # For n unit vectors, the dot products of all ordered pairs total ||sum||^2 - n.
        vector_sums = [
            sum((Counter(vectors[key]) for key in group), Counter()) for group in groups
        ]
        total = sum(
            x * x for vector_sum in vector_sums for x in vector_sum.values()
        ) - len(ids_with_terms)
        return total / sum(len(group) * (len(group) - 1) for group in groups)

    ids_with_terms = [key for key in vectors if vectors[key]]
    by_topic = brute_force.group_by(
        ids_with_terms, lambda key: np.argmax([r["share"] for r in topic_shares[key]])
    )
    assert compute_mean_similarity(by_topic.values()) >= 3 * compute_mean_similarity(
        [ids_with_terms]
    )


@parametrize_queries(discovery.combined_recommender)
def test_every_upcoming_release_is_ranked_once(rows, export):
    rows.sort(key=itemgetter("list_rank"))
    upcoming_releases = export.sql(discovery_sql.COMING_RELEASES)
    get_request_id = itemgetter("request_id")
    assert sorted(map(get_request_id, rows)) == sorted(
        map(get_request_id, upcoming_releases)
    )
    assert [row["list_rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(
        rows, key=lambda row: (-row["expected_checkouts"], row["request_id"])
    )
