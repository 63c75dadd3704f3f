"""DuckDB SQL equivalents of the jobs in `plans.messages`."""

from hitmeter.plans.common_sql import (
    ASKS_CTE,
    MESSAGES_CTE,
    REQUESTS_CTE,
    TRACKING_KEY_EXPR,
)

ENCODED_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, site, {TRACKING_KEY_EXPR} AS tracking_key, event_ms || ',' || hits AS payload
FROM complete
"""

CALL_MESSAGES_SQL = f"""
WITH {ASKS_CTE}
SELECT check_id, ask_position, {TRACKING_KEY_EXPR} AS tracking_key, check_ms || ',' || hits AS payload
FROM asks
WHERE client IS NOT NULL AND request_group IS NOT NULL AND hits IS NOT NULL
"""

PARSED_REQUESTS_SQL = f"""
WITH {MESSAGES_CTE},
classified AS (
    SELECT *, CASE WHEN tracking_key IS NULL THEN 'null_key'
                   WHEN payload IS NULL THEN 'null_payload'
                   WHEN NOT contains(payload, ',') THEN 'missing_field'
                   WHEN event_ms IS NULL THEN 'bad_time'
                   WHEN hits IS NULL THEN 'bad_hits' END AS error
    FROM parsed
)
SELECT topic_partition, message_offset, tracking_key, arrival_ms,
       CASE WHEN error IS NULL THEN event_ms END AS event_ms,
       CASE WHEN error IS NULL THEN hits END AS hits, error
FROM classified
"""
