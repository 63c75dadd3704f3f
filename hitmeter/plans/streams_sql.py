"""DuckDB SQL equivalents of the final results of the jobs in `plans.streams`.

Streaming jobs that must match a batch job reuse its query from `metering_sql`.
"""

from hitmeter.plans.common_sql import (
    ASKS_CTE,
    BODY_EXPR,
    COUNTS_CTE,
    MESSAGES_CTE,
    TRACKING_KEY_EXPR,
    WRITES_CTE,
    floor_to,
)

# The latest count for each key, as of the last message's batch.
LAST_COUNTS_SQL = f"""
WITH {COUNTS_CTE}
SELECT tracking_key || ':hq' AS doc_id, tick_ms, hit_count
FROM counts
WHERE tick_ms <= (SELECT max(batch_ms) FROM parsed)
QUALIFY tick_ms = max(tick_ms) OVER (PARTITION BY tracking_key)
"""

FINAL_STORE_SQL = f"""
WITH last_counts AS ({LAST_COUNTS_SQL})
SELECT doc_id, {BODY_EXPR} AS body, tick_ms AS written_ms, 10 AS ttl_s
FROM last_counts
WHERE hit_count <> 0
UNION ALL
SELECT doc_id, body, written_ms, ttl_s FROM counter_store ANTI JOIN last_counts USING (doc_id)
"""

COUNTS_ACROSS_WINDOW_CHANGE_SQL = f"""
WITH {MESSAGES_CTE},
due AS (
    SELECT *, unnest(generate_series(batch_ms, batch_ms + 3 * window_ms - 4000, 2000)) AS tick_ms
    FROM (SELECT *, unnest([10000, 30000])::BIGINT AS window_ms FROM valid)
    WHERE event_ms > batch_ms - window_ms
)
SELECT tracking_key, tick_ms,
       sum(if(batch_ms > tick_ms - window_ms, hits, 0))::BIGINT AS hit_count, window_ms
FROM due
WHERE window_ms = if(tick_ms <= 1741737600000, 10000, 30000)
GROUP BY tracking_key, tick_ms, window_ms
"""

MERGED_BATCHES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT tracking_key, batch_ms, count(*) AS messages, sum(hits)::BIGINT AS hits,
       count(DISTINCT receiver) AS receivers
FROM accepted
GROUP BY ALL
"""

BATCH_HEALTH_SQL = f"""
WITH {MESSAGES_CTE},
outcomes AS (
    SELECT batch_ms, hits AS asked,
           CASE WHEN tracking_key IS NULL OR event_ms IS NULL OR hits IS NULL THEN 'invalid'
                WHEN event_ms <= batch_ms - 10000 THEN 'stale'
                ELSE 'accepted' END AS outcome
    FROM parsed
),
batches AS (
    SELECT batch_ms, count(*) AS received, count(*) FILTER (outcome = 'invalid') AS invalid,
           count(*) FILTER (outcome = 'stale') AS stale,
           count(*) FILTER (outcome = 'accepted') AS accepted,
           sum(if(outcome = 'accepted', asked, 0))::BIGINT AS hits
    FROM outcomes
    GROUP BY batch_ms
)
SELECT *, (sum(hits) OVER (ORDER BY batch_ms))::BIGINT AS total_hits FROM batches
"""

LIMIT_ALERTS_SQL = f"""
WITH {COUNTS_CTE},
key_limits AS (
    SELECT {TRACKING_KEY_EXPR} AS tracking_key, window_hits
    FROM api_accounts JOIN rate_limits USING (tier)
)
SELECT tracking_key, tick_ms, if(hit_count > window_hits, 'raised', 'cleared') AS alert,
       hit_count, window_hits
FROM counts JOIN key_limits USING (tracking_key)
QUALIFY (hit_count > window_hits)
     <> (lag(hit_count, 1, 0) OVER (PARTITION BY tracking_key ORDER BY tick_ms) > window_hits)
"""

USAGE_SESSIONS_SQL = f"""
WITH {MESSAGES_CTE},
gaps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY tracking_key ORDER BY arrival_ms)
               AS gap_ms
    FROM accepted
),
numbered AS (
    SELECT *, sum(if(gap_ms > 10000, 1, 0)) OVER (PARTITION BY tracking_key ORDER BY arrival_ms)
               AS session
    FROM gaps
)
SELECT tracking_key, min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
       count(*) AS messages, sum(hits)::BIGINT AS hits
FROM numbered
GROUP BY tracking_key, session
"""

UNREPORTED_CALLS_SQL = f"""
WITH {ASKS_CTE}
SELECT check_id, l.tracking_key, check_ms
FROM lookups l
ASOF LEFT JOIN request_messages m ON m.tracking_key = l.tracking_key AND check_ms <= arrival_ms
WHERE arrival_ms IS NULL OR arrival_ms > check_ms + 10000
"""

DEDUPLICATED_SUMS_SQL = f"""
WITH {MESSAGES_CTE},
first_copies AS (
    SELECT tracking_key, event_ms, hits, min(batch_ms) AS batch_ms
    FROM valid
    GROUP BY topic_partition, message_offset, tracking_key, payload, event_ms, hits
),
entries AS (
    SELECT *, unnest(range(batch_ms, batch_ms + 10000, 2000)) AS tick_ms
    FROM first_copies
    WHERE event_ms > batch_ms - 10000
)
SELECT tracking_key, tick_ms, sum(hits)::BIGINT AS hit_count FROM entries GROUP BY ALL
"""

MINUTE_USAGE_SQL = f"""
WITH {MESSAGES_CTE},
kept AS (
    SELECT *, {floor_to("event_ms", 60000)} AS minute_ms
    FROM valid
    WHERE event_ms BETWEEN arrival_ms - 60000 AND arrival_ms + 10000
)
SELECT tracking_key, minute_ms, count(*) AS messages, sum(hits)::BIGINT AS hits,
       count(*) FILTER (arrival_ms >= minute_ms + 60000) AS late_messages
FROM kept
GROUP BY tracking_key, minute_ms
"""

CROSS_SITE_VIEW_SQL = f"""
WITH {WRITES_CTE},
documents AS (
    SELECT *, expires_ms > (SELECT max(tick_ms) FROM writes) AS alive
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY tick_ms DESC, write_id DESC) = 1
)
SELECT tracking_key, count(*) AS sites_seen, count(*) FILTER (alive) AS sites_alive,
       coalesce(sum(body_count) FILTER (alive), 0)::BIGINT AS total_count,
       max(tick_ms) AS last_tick_ms
FROM documents
WHERE site IS NOT NULL
GROUP BY tracking_key
"""
