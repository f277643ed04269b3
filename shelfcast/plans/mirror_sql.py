"""DuckDB reference SQL for the feed, store and index queries."""

FEED_COLUMNS = """id, checkoutyear, bibnumber, itembarcode, itemtype, collection, callnumber,
    itemtitle, subjects, checkoutdatetime"""


def _parse_integer(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')
                      OR regexp_full_match(doc ->> '$.{key}', '[0-9]+')
                    THEN TRY_CAST(doc ->> '$.{key}' AS BIGINT) END"""


# Defines the `judged` (all records, with a rejection reason if invalid) and `good` CTEs.
TYPED_FEED = rf"""
bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_records
),
typed AS (
    SELECT record_no, fetched_at, body, doc,
           doc ->> '$.id' AS id,
           {_parse_integer("checkoutyear")} AS checkoutyear,
           {_parse_integer("bibnumber")} AS bibnumber,
           doc ->> '$.itembarcode' AS itembarcode,
           doc ->> '$.itemtype' AS itemtype,
           doc ->> '$.collection' AS collection,
           doc ->> '$.callnumber' AS callnumber,
           doc ->> '$.itemtitle' AS itemtitle,
           doc ->> '$.subjects' AS subjects,
           CASE WHEN regexp_full_match(doc ->> '$.checkoutdatetime',
                                       '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
                THEN TRY_CAST(doc ->> '$.checkoutdatetime' AS TIMESTAMP) END AS checkoutdatetime
    FROM bodies
),
judged AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN checkoutdatetime IS NULL THEN 'bad_time'
        WHEN ((doc ->> '$.bibnumber') IS NOT NULL AND bibnumber IS NULL)
          OR ((doc ->> '$.checkoutyear') IS NOT NULL AND checkoutyear IS NULL) THEN 'bad_number'
    END AS reason
    FROM typed
),
good AS (SELECT *, checkoutdatetime::DATE AS checkout_day FROM judged WHERE reason IS NULL)"""

# Defines the `calendar` (every day to mirror) and `gaps` CTEs.
DAYS = """
calendar AS (
    SELECT range::DATE AS index_day FROM range(DATE '2005-04-13', DATE '2007-10-01', INTERVAL 1 DAY)
),
gaps AS (
    SELECT index_day FROM calendar EXCEPT SELECT index_day FROM mirror_index WHERE mirrored
)"""

FEED_TYPED_FRAME = f"WITH {TYPED_FEED} SELECT record_no, {FEED_COLUMNS} FROM good"

FEED_REJECTS = f"""
WITH {TYPED_FEED} SELECT record_no, reason, body FROM judged WHERE reason IS NOT NULL"""

FEED_DAY_EXTRACT = f"{FEED_TYPED_FRAME} WHERE checkout_day = DATE '2007-06-12'"

DAILY_ROW_CAP = f"""
WITH {TYPED_FEED}
SELECT record_no, id, checkout_day,
       row_number() OVER (PARTITION BY checkout_day ORDER BY checkoutdatetime, record_no)
           AS day_position,
       count(*) OVER (PARTITION BY checkout_day) AS day_records,
       day_records > 100000 AS cut_short
FROM good
QUALIFY day_position <= 100000"""

MANIFEST_EXTEND = f"""
WITH {DAYS}
SELECT index_day, coalesce(i.mirrored, false) AS mirrored, i.mirrored IS NULL AS added,
       (SELECT coalesce(max(last_update), DATE '2005-04-12') FROM mirror_index) AS last_update
FROM calendar FULL JOIN mirror_index i USING (index_day)"""

MANIFEST_GAPS = f"""
WITH {DAYS}
SELECT index_day, (row_number() OVER (ORDER BY index_day))::INT AS gap_position,
       strftime(index_day, '%Y-%m-%dT00:00:00.000') AS lower_bound,
       strftime(index_day, '%Y-%m-%dT23:59:59.999') AS upper_bound,
       strftime(index_day, '%Y/%-m/%-d') AS folder
FROM gaps"""

MIRROR_CHECK = """
SELECT count(*) AS index_days,
       count(*) FILTER (mirrored) AS mirrored_days,
       count(*) FILTER (NOT mirrored) AS gap_days,
       100 * avg(mirrored::INT) AS percent_complete,
       max(last_update) AS last_update,
       CASE WHEN max(last_update) = DATE '2007-09-30' THEN 'up to date' ELSE 'out of date' END
           AS status
FROM mirror_index"""

MIRROR_INITIAL_LOAD = f"""
WITH {TYPED_FEED}, {DAYS}
SELECT strftime(checkout_day, '%Y/%-m/%-d') AS folder, {FEED_COLUMNS}
FROM good WHERE checkout_day IN (FROM calendar)"""

MIRROR_UPDATE = f"""
WITH {TYPED_FEED}, {DAYS},
chosen AS (SELECT index_day FROM gaps ORDER BY index_day LIMIT 60),
stored AS (
    SELECT folder_day, id FROM day_store WHERE folder_day NOT IN (FROM chosen)
    UNION ALL SELECT checkout_day, id FROM good WHERE checkout_day IN (FROM chosen)
)
SELECT index_day, index_day IN (FROM chosen) AS loaded,
       index_day IN (FROM chosen) OR index_day NOT IN (FROM gaps) AS mirrored,
       count(folder_day) AS stored_rows, count(DISTINCT id) AS stored_ids,
       DATE '2007-09-30' AS last_update
FROM calendar LEFT JOIN stored ON folder_day = index_day
GROUP BY index_day"""

MIRROR_UPDATE_RESUME = f"""
WITH {TYPED_FEED}, {DAYS}
SELECT checkout_day AS folder_day, {FEED_COLUMNS} FROM good WHERE checkout_day IN (FROM gaps)"""

MIRROR_DAY_RELOAD = f"""
WITH {TYPED_FEED},
stored AS (
    SELECT folder_day, id, checkoutdatetime FROM day_store WHERE folder_day <> DATE '2007-06-12'
    UNION ALL
    SELECT checkout_day, id, checkoutdatetime FROM good WHERE checkout_day = DATE '2007-06-12'
)
SELECT folder_day, folder_day = DATE '2007-06-12' AS reloaded, count(*) AS stored_rows,
       count(DISTINCT id) AS stored_ids, min(checkoutdatetime) AS first_time,
       max(checkoutdatetime) AS last_time
FROM stored GROUP BY folder_day"""

MIRROR_TOP_UP = f"""
WITH {TYPED_FEED}
SELECT record_no, checkout_day AS folder_day, {FEED_COLUMNS} FROM good
WHERE checkout_day IN (SELECT index_day FROM mirror_index WHERE mirrored)
  AND json_array(checkout_day, {FEED_COLUMNS})
      NOT IN (SELECT json_array(folder_day, {FEED_COLUMNS}) FROM day_store)"""

STORE_COMPACT = f"SELECT folder_day, {FEED_COLUMNS} FROM day_store"

MIRROR_REPAIR = f"""
WITH {DAYS}
SELECT index_day, strftime(index_day, '%Y/%-m/%-d') AS folder, i.mirrored AS was_mirrored,
       count(folder_day) > 0 AS mirrored, count(folder_day) AS stored_rows,
       count(DISTINCT file_no) AS stored_files
FROM calendar
LEFT JOIN mirror_index i USING (index_day)
LEFT JOIN day_store ON folder_day = index_day
GROUP BY index_day, i.mirrored"""

FEED_STORE_RECONCILE = f"""
WITH {TYPED_FEED},
held AS (SELECT DISTINCT folder_day, id FROM day_store WHERE id IS NOT NULL),
days AS (
    SELECT checkout_day,
           checkout_day IN (SELECT index_day FROM mirror_index WHERE mirrored) AS mirrored,
           count(DISTINCT good.id) AS feed_ids,
           (SELECT count(*) FROM held WHERE folder_day = checkout_day) AS stored_ids,
           count(DISTINCT good.id) FILTER (held.id IS NULL) AS missing_ids
    FROM good LEFT JOIN held ON folder_day = checkout_day AND held.id = good.id
    GROUP BY checkout_day
)
SELECT *, mirrored AND missing_ids > 0 AS needs_reload FROM days"""

STORE_DAY_AUDIT = """
SELECT folder_day, count(*) AS stored_rows,
       count(*) FILTER (checkoutdatetime IS NULL) AS undated_rows,
       count(*) FILTER (checkoutdatetime < folder_day OR checkoutdatetime >= folder_day + 1)
           AS misfiled_rows,
       count(*) FILTER (year(checkoutdatetime) <> checkoutyear) AS wrong_year_rows,
       count(*) FILTER (id IS NULL) AS null_id_rows,
       count(id) - count(DISTINCT id) AS surplus_rows
FROM day_store GROUP BY folder_day"""

# Exact counts for the estimates from active_titles_approx.
ACTIVE_TITLES_EXACT = """
SELECT date_trunc('month', checkoutdatetime)::DATE AS checkout_month, itemtype,
       count(*) AS stored_rows, count(DISTINCT bibnumber) AS titles,
       count(DISTINCT itembarcode) AS copies
FROM day_store WHERE checkoutdatetime IS NOT NULL
GROUP BY GROUPING SETS ((checkout_month, itemtype), (itemtype))"""
