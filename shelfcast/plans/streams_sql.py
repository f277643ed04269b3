"""DuckDB reference SQL for the streaming queries' output after all input is processed."""

from shelfcast.plans.catalog_sql import UPDATED_CATALOG
from shelfcast.plans.events_sql import AS_EVENT, winners
from shelfcast.plans.mirror_sql import FEED_COLUMNS, TYPED_FEED

STREAM_MIRROR = f"""
WITH {TYPED_FEED} SELECT record_no, checkout_day AS folder_day, {FEED_COLUMNS} FROM good"""

STREAM_DAY_COVERAGE = f"""
WITH {TYPED_FEED}
SELECT checkout_day, count(*) AS records,
       count(*) FILTER (fetched_at::DATE > checkout_day + 1) AS late_records,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM good GROUP BY checkout_day"""

_LANDED_EVENTS = f"SELECT {AS_EVENT}, record_no, fetched_at FROM good"

STREAM_EVENT_LOAD = f"""
WITH {TYPED_FEED}
SELECT * EXCLUDE (fetched_at) FROM ({winners(_LANDED_EVENTS, "fetched_at, record_no")})"""

STREAM_FEATURE_REFRESH = UPDATED_CATALOG
