"""DuckDB SQL reference implementations of the checkouts and catalog queries."""

from shelfcast.plans.events_sql import (
    ACCEPTED_UPDATES,
    AS_EVENT,
    EVENT_COLUMNS,
    UPDATED_EVENTS,
    winners,
)
from shelfcast.plans.mirror_sql import DAYS, TYPED_FEED

ATTRIBUTES = "item_type, item_collection, item_title, item_subjects"


def _early_checkouts(events: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT DISTINCT item_bibnum, event_datetime, {ATTRIBUTES} FROM ({events})
        WHERE item_bibnum IS NOT NULL AND event_datetime IS NOT NULL
    )
    QUALIFY event_datetime < min(event_datetime) OVER (PARTITION BY item_bibnum) + INTERVAL 6 MONTH
    """


def catalog_query(events: str) -> str:
    """Build SQL that aggregates the ``events`` query into one catalog row per title."""
    return f"""
    SELECT item_bibnum, count(*) OVER (PARTITION BY item_bibnum) AS first_6mo_checkouts,
           event_datetime AS first_checkout, {ATTRIBUTES}
    FROM ({_early_checkouts(events)})
    QUALIFY row_number() OVER (PARTITION BY item_bibnum ORDER BY event_datetime, {ATTRIBUTES}) = 1
    """


def _catalog_with_counts(events: str, rows_sql: str, count_col: str) -> str:
    return f"""
    SELECT c.*, (SELECT count(*) FROM ({rows_sql}) r WHERE r.item_bibnum = c.item_bibnum) AS {count_col}
    FROM ({catalog_query(events)}) c"""


DISTINCT_CHECKOUTS = f"""
SELECT item_bibnum, event_datetime, {ATTRIBUTES}, count(*) AS events
FROM mirror_events WHERE event_datetime IS NOT NULL GROUP BY ALL"""

CATALOG_BY_TITLE = catalog_query("FROM mirror_events")

CATALOG_FIRST_6MO = f"""
SELECT item_bibnum, count(*) AS first_6mo_checkouts, min(event_datetime) AS first_checkout,
       {ATTRIBUTES}
FROM ({_early_checkouts("FROM mirror_events")}) GROUP BY ALL"""

CATALOG_LIFETIME = f"""
SELECT item_bibnum, count(item_bibnum) AS lifetime_checkouts,
       min(event_datetime) AS first_checkout, {ATTRIBUTES}
FROM ({DISTINCT_CHECKOUTS}) GROUP BY ALL"""

CATALOG_KEY_CONFLICTS = f"""
SELECT item_bibnum, count(*) AS variants, count(DISTINCT [item_type]) AS type_values,
       count(DISTINCT [item_collection]) AS collection_values,
       count(DISTINCT [item_title]) AS title_values,
       count(DISTINCT [item_subjects]) AS subject_values
FROM ({CATALOG_LIFETIME}) GROUP BY item_bibnum HAVING count(*) > 1 OR item_bibnum IS NULL"""

TARGET_DEFINITION_GAP = f"""
WITH lifetimes AS (
    SELECT item_bibnum, sum(lifetime_checkouts) AS lifetime FROM ({CATALOG_LIFETIME}) GROUP BY ALL
)
SELECT date_trunc('month', first_checkout)::DATE AS first_month, item_type, count(*) AS titles,
       sum(first_6mo_checkouts)::BIGINT AS six_month_total, sum(lifetime)::BIGINT AS lifetime_total,
       count(*) FILTER (lifetime > first_6mo_checkouts) AS overstated_titles,
       sum(lifetime) / sum(first_6mo_checkouts) AS ratio
FROM ({CATALOG_BY_TITLE}) JOIN lifetimes USING (item_bibnum) GROUP BY ALL"""

CHECKOUTS_TABLE = (
    "SELECT event_id, event_datetime, item_bibnum, item_callnum FROM mirror_events"
)

CHECKOUTS_UPDATE = f"""
SELECT *, NULL::INT AS batch_no FROM ({CHECKOUTS_TABLE})
UNION ALL
SELECT event_id, event_datetime, item_bibnum, item_callnum, batch_no FROM ({ACCEPTED_UPDATES})"""

UPDATED_CATALOG = catalog_query(UPDATED_EVENTS)

CATALOG_UPDATE = f"""
WITH earlier AS ({CATALOG_BY_TITLE}), changed AS (({UPDATED_CATALOG}) EXCEPT FROM earlier)
SELECT changed.*, CASE WHEN earlier.item_bibnum IS NULL THEN 'insert' ELSE 'update' END AS change,
       earlier.first_6mo_checkouts AS old_checkouts, earlier.first_checkout AS old_first_checkout
FROM changed LEFT JOIN earlier ON earlier.item_bibnum = changed.item_bibnum"""

FEATURE_TABLES_INIT = _catalog_with_counts(
    "FROM mirror_events", CHECKOUTS_TABLE, "checkout_rows"
)

FEATURE_TABLES_UPDATE = _catalog_with_counts(
    UPDATED_EVENTS, CHECKOUTS_UPDATE, "checkout_rows"
)

_REFILLED_STORE = f"""
    SELECT {AS_EVENT} FROM day_store WHERE folder_day IN (FROM calendar EXCEPT FROM gaps)
    UNION ALL SELECT {AS_EVENT} FROM good WHERE checkout_day IN (FROM gaps)"""

NIGHTLY_REFRESH = f"""
WITH {TYPED_FEED}, {DAYS},
added AS ({winners(_REFILLED_STORE)}),
refreshed AS (SELECT {EVENT_COLUMNS} FROM mirror_events UNION ALL FROM added)
{_catalog_with_counts("FROM refreshed", "FROM added", "new_events")}"""


def cohort_query(catalog: str) -> str:
    """Build SQL that selects the labelled catalog rows of the default cohort."""
    return f"""
    SELECT *, first_6mo_checkouts::DOUBLE AS label FROM ({catalog})
    WHERE first_checkout > TIMESTAMP '2005-04-12' AND first_checkout < TIMESTAMP '2005-06-02'"""


COHORT_TITLES = cohort_query(CATALOG_BY_TITLE)

MODEL_COHORT = f"""
SELECT item_bibnum, first_checkout, item_type, item_collection, label FROM ({COHORT_TITLES})"""

LABELLED_TITLES = f"""
SELECT item_bibnum, first_checkout, first_checkout + INTERVAL 6 MONTH AS horizon, item_type,
       item_collection, first_6mo_checkouts::DOUBLE AS label
FROM ({CATALOG_BY_TITLE})"""

MATURE_COHORT = f"""
SELECT * FROM ({LABELLED_TITLES})
WHERE first_checkout >= (SELECT min(event_datetime) + INTERVAL 6 MONTH FROM mirror_events)
  AND horizon <= (SELECT max(event_datetime) FROM mirror_events)"""

TRAIN_TEST_SPLIT = f"""
SELECT item_bibnum, ('0x' || left(md5('42:' || item_bibnum), 8))::BIGINT AS draw,
       CASE WHEN draw < 0.1 * 2 ** 32 THEN 'test' ELSE 'train' END AS side
FROM ({COHORT_TITLES})"""

COPIES_VS_STOCK = f"""
SELECT item_bibnum, label::BIGINT AS first_6mo_checkouts,
       greatest(1, ceil(label * 21 / 182))::BIGINT AS copies_due,
       count(DISTINCT itembarcode) AS copies_seen, copies_seen - copies_due AS spare_copies
FROM ({MATURE_COHORT})
LEFT JOIN day_store ON bibnumber = item_bibnum
                   AND checkoutdatetime >= first_checkout AND checkoutdatetime < horizon
GROUP BY item_bibnum, label"""

COPY_TURNAROUND = """
WITH lent AS (
    SELECT itembarcode, epoch_us(checkoutdatetime) AS micros, min(itemtype) AS itemtype
    FROM day_store WHERE itembarcode IS NOT NULL AND checkoutdatetime IS NOT NULL GROUP BY ALL
),
spaced AS (
    SELECT *, (lead(micros) OVER (PARTITION BY itembarcode ORDER BY micros) - micros) / 864e8 AS gap
    FROM lent
)
SELECT itemtype, count(*) AS loans, count(DISTINCT itembarcode) AS copies, count(gap) AS gaps,
       count(*) FILTER (gap < 21) AS short_gaps,
       list(gap ORDER BY gap)[(count(gap) + 9) // 10] AS p10_days,
       list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS p50_days, avg(gap) AS mean_days
FROM spaced GROUP BY itemtype"""
