"""Brute-force DuckDB SQL reference implementations of the similarity queries, for small catalogs."""

from shelfcast.plans.catalog_sql import ATTRIBUTES, CATALOG_BY_TITLE, UPDATED_CATALOG
from shelfcast.plans.features_sql import tfidf_query

_POOLED = {"words": "concat_ws(' ', item_title, item_subjects)"}


def _top_five_matches(items: str, key: str, condition: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY probe ORDER BY similarity DESC, item_bibnum))::INT
              AS match_rank
    FROM (
        SELECT p.{key} AS probe, h.item_bibnum, round(sum(p.weight * h.weight), 6) AS similarity
        FROM ({tfidf_query(items, key, _POOLED)}) p
        JOIN ({tfidf_query("titles", "item_bibnum", _POOLED)}) h USING (term)
        WHERE {condition} GROUP BY ALL
    )
    WHERE similarity >= 0.5 QUALIFY match_rank <= 5"""


def _match_lists(catalog: str) -> str:
    return f"""
    WITH titles AS ({catalog})
    SELECT 'title' AS list_name, *
    FROM ({_top_five_matches("titles", "item_bibnum", "p.item_bibnum <> h.item_bibnum")})
    UNION ALL SELECT 'request', * FROM ({_top_five_matches("new_titles", "request_id", "true")})"""


COMING_RELEASES = f"""
SELECT {ATTRIBUTES}, min(request_id) AS request_id
FROM new_titles WHERE release_date >= DATE '2007-10-01' GROUP BY ALL"""

SIMILAR_TITLES = f"""
WITH titles AS ({CATALOG_BY_TITLE})
SELECT probe AS item_bibnum, match_rank, m.item_bibnum AS similar_bibnum, similarity
FROM ({_top_five_matches("titles", "item_bibnum", "p.item_bibnum <> h.item_bibnum")}) m"""

NEW_TITLE_RECOMMENDATIONS = f"""
WITH titles AS ({CATALOG_BY_TITLE})
SELECT probe AS request_id, match_rank, item_bibnum, similarity, item_title, first_6mo_checkouts
FROM ({_top_five_matches("new_titles", "request_id", "true")}) JOIN titles USING (item_bibnum)"""

NEIGHBOUR_DEMAND_ESTIMATE = f"""
WITH titles AS ({CATALOG_BY_TITLE}),
observed AS (
    SELECT item_bibnum FROM titles
    WHERE first_checkout + INTERVAL 6 MONTH <= (SELECT max(event_datetime) FROM mirror_events)
),
nearest AS (
    SELECT probe, similarity, first_6mo_checkouts AS demand
    FROM ({_top_five_matches("new_titles", "request_id", "h.item_bibnum IN (FROM observed)")})
    JOIN titles USING (item_bibnum)
)
SELECT request_id, count(probe)::INT AS neighbours,
       sum(similarity * demand) / sum(similarity) AS estimate,
       min(demand) AS lowest, max(demand) AS highest
FROM new_titles LEFT JOIN nearest ON probe = request_id GROUP BY request_id"""

RECOMMENDATIONS_REFRESH = f"""
WITH earlier AS MATERIALIZED ({_match_lists(CATALOG_BY_TITLE)}),
later AS MATERIALIZED ({_match_lists(UPDATED_CATALOG)})
SELECT list_name, probe AS owner_id, later.match_rank, item_bibnum AS match_bibnum,
       later.similarity, earlier.match_rank AS old_rank
FROM later LEFT JOIN earlier USING (list_name, probe, item_bibnum)"""
