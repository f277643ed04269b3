"""DuckDB SQL reference implementations of the event table queries."""

EVENT_COLUMNS = """event_id, event_datetime, item_bibnum, item_title, item_callnum, item_type,
    item_collection, item_subjects"""

AS_EVENT = """id AS event_id, checkoutdatetime AS event_datetime, bibnumber AS item_bibnum,
    itemtitle AS item_title, callnumber AS item_callnum, itemtype AS item_type,
    collection AS item_collection, subjects AS item_subjects"""

IS_VALID = """length(event_id) <= 32 AND coalesce(length(item_callnum), 0) <= 64
    AND coalesce(length(item_type), 0) <= 16 AND coalesce(length(item_collection), 0) <= 16"""

IS_NEW = "event_id NOT IN (SELECT event_id FROM mirror_events)"

IS_MIRRORED = "folder_day IN (SELECT index_day FROM mirror_index WHERE mirrored)"


def winners(
    source_sql: str, order_by: str = EVENT_COLUMNS, condition: str = IS_NEW
) -> str:
    """Build SQL to deduplicate by event ID, keeping the first valid row. DuckDB sorts nulls last."""
    return f"""
    SELECT * FROM ({source_sql}) WHERE {IS_VALID} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order_by}) = 1"""


ACCEPTED_UPDATES = winners("FROM event_updates", "batch_no, update_no")

UPDATED_EVENTS = f"""
    SELECT {EVENT_COLUMNS} FROM mirror_events
    UNION ALL SELECT {EVENT_COLUMNS} FROM ({ACCEPTED_UPDATES})"""

DAY_SCAN_SHAPED = (
    f"SELECT {AS_EVENT} FROM day_store WHERE folder_day = DATE '2007-06-12'"
)

_MIRRORED_ROWS = f"SELECT {AS_EVENT} FROM day_store WHERE {IS_MIRRORED}"

EVENT_TABLE_REBUILD = winners(_MIRRORED_ROWS, condition="true")

_RECENT_ROWS = f"{_MIRRORED_ROWS} AND folder_day >= DATE '2007-03-01'"

EVENT_TABLE_BACKFILL = f"""
SELECT {EVENT_COLUMNS} FROM mirror_events UNION ALL ({winners(_RECENT_ROWS)})"""

TSV_EXPORT = f"SELECT {EVENT_COLUMNS} FROM mirror_events"

_WELL_FORMED_LINES = r"""
    SELECT f[1] AS event_id, TRY_CAST(f[8] AS TIMESTAMP) AS event_datetime,
           TRY_CAST(f[2] AS BIGINT) AS item_bibnum, f[6] AS item_title, f[5] AS item_callnum,
           f[3] AS item_type, f[4] AS item_collection, f[7] AS item_subjects, line_no
    FROM (
        SELECT line_no, [nullif(part, 'None') FOR part IN string_split(line_text, chr(9))] AS f
        FROM tsv_lines
    )
    WHERE len(f) = 8
      AND (f[2] IS NULL OR (regexp_full_match(f[2], '[0-9]+') AND item_bibnum IS NOT NULL))
      AND (f[8] IS NULL OR (event_datetime IS NOT NULL AND regexp_full_match(
              f[8], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')))"""

TSV_BULK_LOAD = winners(_WELL_FORMED_LINES, "line_no")

KEY_VIOLATIONS = f"""
SELECT * FROM (
    SELECT event_id,
           CASE WHEN event_id IS NULL THEN 'null_key'
                WHEN NOT {IS_NEW} THEN 'already_loaded'
                WHEN count(*) > 1 THEN 'repeated' END AS reason,
           count(*) AS update_rows, count(DISTINCT struct_pack({EVENT_COLUMNS})) AS versions
    FROM event_updates GROUP BY event_id
) WHERE reason IS NOT NULL"""

UPDATE_REFUSALS = f"""
SELECT update_no, batch_no, event_id,
       CASE WHEN event_id IS NULL THEN 'null_event_id'
            WHEN length(event_id) > 32 THEN 'long_event_id'
            WHEN length(item_callnum) > 64 THEN 'long_item_callnum'
            WHEN length(item_type) > 16 THEN 'long_item_type'
            WHEN length(item_collection) > 16 THEN 'long_item_collection'
            WHEN {IS_NEW} THEN 'repeated_event_id' END AS reason
FROM event_updates
WHERE update_no NOT IN (SELECT update_no FROM ({ACCEPTED_UPDATES}))
  AND (({IS_VALID}) IS NOT TRUE OR {IS_NEW})"""

LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT folder_day, id, '{name}' AS column_name, length({name})::INT AS value_length,
               {max_length} AS max_length
        FROM day_store WHERE length({name}) > {max_length}"""
    for name, max_length in (
        ("id", 32),
        ("callnumber", 64),
        ("itemtype", 16),
        ("collection", 16),
    )
)

STORE_EVENT_RECONCILE = f"""
WITH stored AS (
    SELECT id AS event_id, count(*) AS store_rows, min(folder_day) AS first_folder
    FROM day_store WHERE id IS NOT NULL GROUP BY id
),
agreed AS (SELECT {AS_EVENT} FROM day_store INTERSECT SELECT {EVENT_COLUMNS} FROM mirror_events)
SELECT event_id,
       CASE WHEN e.event_id IS NULL THEN 'not_loaded'
            WHEN s.event_id IS NULL THEN 'not_in_store' ELSE 'changed' END AS status,
       coalesce(store_rows, 0) AS store_rows, first_folder
FROM stored s FULL JOIN mirror_events e USING (event_id)
WHERE event_id NOT IN (SELECT event_id FROM agreed)"""
