"""DuckDB reference SQL for the feature queries."""

from shelfcast.plans.catalog_sql import CATALOG_BY_TITLE, COHORT_TITLES, catalog_query

SEPARATE_FIELDS = {"title": "item_title", "subjects": "item_subjects"}


def _codes(items: str, key: str) -> str:
    return f"""
    SELECT {key}, 'item_type' AS field, item_type AS category FROM {items}
    UNION ALL SELECT {key}, 'item_collection', item_collection FROM {items}"""


def _terms(text_expr: str) -> str:
    return rf"unnest(regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}_]{{2,}}'))"


def _term_counts(items: str, key: str, fields: dict[str, str]) -> str:
    terms_sql = " UNION ALL ".join(
        f"SELECT {key}, '{field}' AS field, {_terms(text_expr)} AS term FROM {items}"
        for field, text_expr in fields.items()
    )
    return f"SELECT {key}, field, term, count(*) AS term_count FROM ({terms_sql}) GROUP BY ALL"


def tfidf_query(items: str, key: str, fields: dict[str, str] = SEPARATE_FIELDS) -> str:
    """Build the TF-IDF query for ``items``, with document frequencies from the ``titles`` table."""
    return f"""
    SELECT {key}, field, term, term_count, title_count,
           raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key}, field)) AS weight
    FROM (
        SELECT *, term_count * (ln(((SELECT count(*) FROM titles) + 1) / (title_count + 1)) + 1)
                  AS raw
        FROM ({_term_counts(items, key, fields)})
        JOIN (
            SELECT field, term, count(*) AS title_count
            FROM ({_term_counts("titles", "item_bibnum", fields)}) GROUP BY ALL
        ) USING (field, term)
    )"""


def _features(items: str, key: str) -> str:
    return f"""
    SELECT {key}, field || '=' || category AS feature, 1::DOUBLE AS value
    FROM ({_codes(items, key)}) WHERE category IS NOT NULL
    UNION ALL SELECT {key}, field || '=' || term, weight FROM ({tfidf_query(items, key)})"""


# Defines the `cohort` and `categories` CTEs.
_CATEGORIES = f"""
cohort AS ({COHORT_TITLES}),
categories AS (
    SELECT field, category,
           (row_number() OVER (PARTITION BY field ORDER BY category) - 1)::INT AS category_index,
           (row_number() OVER (ORDER BY field DESC, category) - 1)::INT AS column_index,
           count(*) AS titles, sum(label)::BIGINT AS label_sum
    FROM ({_codes("cohort", "label")}) WHERE category IS NOT NULL GROUP BY field, category
)"""

CATEGORIZE = (
    f"WITH {_CATEGORIES} SELECT field, category, category_index, titles FROM categories"
)

ONE_HOT_ENCODE = f"""
WITH {_CATEGORIES}, everything AS ({CATALOG_BY_TITLE})
SELECT item_bibnum, field,
       (SELECT count(*) FROM categories c WHERE c.field = codes.field)::INT AS width,
       category_index AS hot_index
FROM ({_codes("everything", "item_bibnum")}) codes LEFT JOIN categories USING (field, category)"""

DUMMY_ENCODE = f"""
WITH {_CATEGORIES}
SELECT field || '_' || category AS column_name, column_index, titles AS ones,
       (SELECT count(*) FROM cohort) - titles AS zeros, label_sum
FROM categories"""

DESIGN_MATRIX = f"""
WITH {_CATEGORIES}
SELECT item_bibnum, label, (SELECT count(*) FROM categories)::INT AS width,
       t.column_index AS type_position, c.column_index AS collection_position
FROM cohort
LEFT JOIN categories t ON t.field = 'item_type' AND t.category = item_type
LEFT JOIN categories c ON c.field = 'item_collection' AND c.category = item_collection"""

TEXT_TFIDF = (
    f"WITH titles AS ({CATALOG_BY_TITLE}) {tfidf_query('titles', 'item_bibnum')}"
)

_EARLIER_EVENTS = "FROM mirror_events WHERE event_datetime < TIMESTAMP '2006-10-01'"

# Defines the `titles`, `entries` and `names` CTEs.
_MATRIX = f"""
titles AS ({catalog_query(_EARLIER_EVENTS)}),
entries AS ({_features("titles", "item_bibnum")}),
names AS (
    SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS feature_index
    FROM entries GROUP BY feature
)"""

FEATURE_MATRIX_AS_OF = f"""
WITH {_MATRIX}
SELECT item_bibnum, feature, feature_index, value, first_6mo_checkouts::DOUBLE AS label
FROM entries JOIN names USING (feature) JOIN titles USING (item_bibnum)"""

FEATURIZE_NEW_ITEMS = f"""
WITH {_MATRIX}
SELECT request_id, feature, feature_index, value
FROM ({_features("new_titles", "request_id")}) JOIN names USING (feature)"""

# Exact counts for the estimates from feature_width_approx.
FEATURE_WIDTH_EXACT = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, count(v) AS occurrences, count(DISTINCT v) AS distinct_values
        FROM (SELECT {value_expr} AS v FROM mirror_events)"""
    for field, value_expr in (
        ("item_type", "item_type"),
        ("item_collection", "item_collection"),
        ("item_title", _terms("item_title")),
        ("item_subjects", _terms("item_subjects")),
    )
)
