"""DuckDB reference queries for `plans.delivery`."""

from hitmeter.plans.common_sql import COUNTS_CTE, MESSAGES_CTE, floor_to, tick_after

LATENESS_PROFILE_SQL = f"""
WITH {MESSAGES_CTE},
minutes AS (
    SELECT receiver, {floor_to("arrival_ms", 60000)} AS minute_ms, count(*) AS messages,
           count(*) FILTER (is_stale) AS stale,
           count(*) FILTER (event_ms > arrival_ms) AS future_dated,
           list_sort(list(arrival_ms - event_ms)) AS lags
    FROM valid
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(50 * messages + 99) // 100] AS p50_lag_ms,
       lags[(99 * messages + 99) // 100] AS p99_lag_ms, lags[messages] AS max_lag_ms
FROM minutes
"""

STALE_LOSS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT tracking_key, count(*) AS messages, count(*) FILTER (is_stale) AS stale_messages,
       (sum(hits) FILTER (is_stale))::BIGINT AS stale_hits,
       stale_messages / messages AS stale_share,
       list_sort(list(arrival_ms - event_ms))[(messages + 1) // 2] AS median_lag_ms
FROM valid
GROUP BY tracking_key
HAVING stale_messages > 0
"""

METERING_DRIFT_SQL = f"""
WITH {COUNTS_CTE},
by_event AS (
    SELECT tracking_key, tick_ms, sum(hits)::BIGINT AS own_count
    FROM (
        SELECT *,
               unnest(generate_series({tick_after("event_ms")}, event_ms + 10000, 2000)) AS tick_ms
        FROM valid
    )
    GROUP BY ALL
)
SELECT tracking_key, tick_ms, coalesce(hit_count, 0) AS metered_count,
       coalesce(own_count, 0) AS event_count, metered_count - event_count AS drift
FROM sums FULL JOIN by_event USING (tracking_key, tick_ms)
WHERE drift <> 0
"""

OVERCOUNT_SQL = f"""
WITH {MESSAGES_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY tracking_key, payload) AS n FROM accepted)
SELECT tracking_key, count(*) AS messages, count(DISTINCT payload) AS requests,
       count(DISTINCT (payload, topic_partition, message_offset)) - requests AS retries,
       messages - requests - retries AS redeliveries,
       (sum(hits) FILTER (n > 1))::BIGINT AS extra_hits
FROM numbered
GROUP BY tracking_key
HAVING messages > requests
"""

OFFSET_GAPS_SQL = """
WITH neighbours AS (
    SELECT topic_partition, message_offset + 1 AS first_missing,
           lead(message_offset) OVER in_order - 1 AS last_missing,
           min(arrival_ms) AS before_arrival_ms,
           lead(min(arrival_ms)) OVER in_order AS after_arrival_ms
    FROM request_messages
    GROUP BY topic_partition, message_offset
    WINDOW in_order AS (PARTITION BY topic_partition ORDER BY message_offset)
)
SELECT topic_partition, first_missing, last_missing,
       last_missing - first_missing + 1 AS missing_messages, before_arrival_ms, after_arrival_ms
FROM neighbours
WHERE last_missing >= first_missing
"""

RECEIVER_STALLS_SQL = f"""
WITH {MESSAGES_CTE},
stalls AS (
    SELECT receiver, arrival_ms AS silent_from_ms,
           lead(arrival_ms) OVER (PARTITION BY receiver ORDER BY arrival_ms) AS resumed_ms
    FROM request_messages
    QUALIFY resumed_ms - silent_from_ms > 10000
),
backlogs AS (
    SELECT *, tracking_key IS NOT NULL AND hits IS NOT NULL AND event_ms <= batch_ms - 10000
               AS is_stale
    FROM stalls JOIN parsed USING (receiver)
    WHERE arrival_ms >= resumed_ms AND arrival_ms < resumed_ms + 10000
)
SELECT receiver, silent_from_ms, resumed_ms, count(*) AS backlog,
       count(*) FILTER (is_stale) AS stale_messages,
       sum(if(is_stale, hits, 0))::BIGINT AS stale_hits
FROM backlogs
GROUP BY ALL
"""
