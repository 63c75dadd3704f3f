"""DuckDB SQL equivalents of the jobs in `plans.metering`."""

from hitmeter.plans.common_sql import (
    BODY_EXPR,
    COUNTS_CTE,
    MESSAGES_CTE,
    OP_EXPR,
    REQUESTS_CTE,
    TRACKING_KEY_EXPR,
    form_encode_sql,
    tick_after,
    utc_date,
)

BATCHED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, message_offset, tracking_key, arrival_ms, batch_ms FROM parsed
"""

ACCEPTED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, message_offset, tracking_key, arrival_ms, batch_ms, hits FROM accepted
"""

ACCEPTED_HITS_SQL = (
    f"WITH {MESSAGES_CTE} SELECT tracking_key, arrival_ms, batch_ms, hits FROM accepted"
)

SLIDING_SUMS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM sums"

ZERO_MARKERS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM markers"

HITS_AND_MARKERS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM marked"

USAGE_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM counts"

SITE_KEYS_SQL = (
    f"WITH {COUNTS_CTE} SELECT *, tracking_key || ':hq' AS doc_id FROM counts"
)

COUNTER_DOCUMENTS_SQL = f"""
WITH {COUNTS_CTE}
SELECT tracking_key || ':hq' AS doc_id, tick_ms, '{{"count":' || hit_count || '}}' AS body,
       10 AS ttl_s
FROM counts
"""

COUNTER_CHANGES_SQL = f"""
WITH {COUNTS_CTE}
SELECT tracking_key || ':hq' AS doc_id, tick_ms, {OP_EXPR} AS op, hit_count, {BODY_EXPR} AS body,
       CASE WHEN hit_count <> 0 THEN 10 END AS ttl_s
FROM counts
"""

COUNTER_UPSERTS_SQL = f"SELECT * FROM ({COUNTER_CHANGES_SQL}) WHERE op = 'upsert'"

COUNTER_DELETES_SQL = (
    f"SELECT doc_id, tick_ms, op FROM ({COUNTER_CHANGES_SQL}) WHERE op = 'delete'"
)

NECESSARY_WRITES_SQL = f"""
WITH {COUNTS_CTE},
compared AS (
    SELECT *, hit_count <> lag(hit_count, 1, 0) OVER (PARTITION BY tracking_key ORDER BY tick_ms)
               AS changed
    FROM counts
),
aged AS (
    SELECT *, tick_ms - max(CASE WHEN changed THEN tick_ms END)
               OVER (PARTITION BY tracking_key ORDER BY tick_ms) AS unchanged_ms
    FROM compared
)
SELECT tracking_key || ':hq' AS doc_id, tick_ms, hit_count,
       CASE WHEN NOT changed THEN 'renewed' WHEN hit_count = 0 THEN 'cleared' ELSE 'changed' END
           AS reason
FROM aged
WHERE changed OR (hit_count <> 0 AND unchanged_ms % 8000 = 0)
"""

SITE_CHANGES_SQL = f"""
WITH {REQUESTS_CTE},
filled AS (
    SELECT site, coalesce(window_ms, 10000) AS w, coalesce(slide_ms, 2000) AS s,
           coalesce(batch_interval_ms, 2000) AS b
    FROM site_settings
),
running AS MATERIALIZED (
    SELECT * FROM filled WHERE CASE WHEN s > 0 THEN s = b AND w >= 1000 AND w % s = 0 END
),
batched AS (
    SELECT {TRACKING_KEY_EXPR} || ':' || {form_encode_sql("site")} AS doc_id, w, s, event_ms, hits,
           {tick_after("arrival_ms", "s")} AS batch_ms
    FROM complete JOIN running USING (site)
),
due AS (
    SELECT *, unnest(generate_series(batch_ms, batch_ms + 3 * w - 2 * s, s)) AS tick_ms
    FROM batched
    WHERE event_ms > batch_ms - w
),
counts AS (
    SELECT doc_id, w, tick_ms, sum(if(batch_ms > tick_ms - w, hits, 0))::BIGINT AS hit_count
    FROM due
    GROUP BY doc_id, w, tick_ms
)
SELECT doc_id, tick_ms, {OP_EXPR} AS op, hit_count,
       CASE WHEN hit_count <> 0 THEN (w // 1000)::INT END AS ttl_s
FROM counts
"""

BACKFILLED_CHANGES_SQL = f"""
WITH {REQUESTS_CTE},
due AS (
    SELECT {TRACKING_KEY_EXPR} || ':' || {form_encode_sql("site")} AS doc_id, event_ms, hits,
           unnest(generate_series({tick_after("event_ms")}, event_ms + 28000, 2000)) AS tick_ms
    FROM requests
),
counts AS (
    SELECT doc_id, tick_ms, sum(if(event_ms >= tick_ms - 10000, hits, 0))::BIGINT AS hit_count
    FROM due
    GROUP BY doc_id, tick_ms
)
SELECT doc_id, tick_ms, {utc_date("tick_ms")} AS tick_date, {OP_EXPR} AS op, hit_count, {BODY_EXPR} AS body
FROM counts
"""
