"""DuckDB reference queries for `plans.capacity`."""

from hitmeter.plans.common_sql import COUNTS_CTE, MESSAGES_CTE

PEAK_USAGE_SQL = f"""
WITH {COUNTS_CTE},
peaks AS (
    SELECT tracking_key, max(hit_count) AS peak_count,
           first(tick_ms ORDER BY hit_count DESC, tick_ms) AS peak_tick_ms, count(*) AS busy_ticks
    FROM sums
    GROUP BY tracking_key
),
totals AS (SELECT tracking_key, sum(hits)::BIGINT AS total_hits FROM accepted GROUP BY ALL)
SELECT * FROM peaks JOIN totals USING (tracking_key)
"""

TOP_KEYS_SQL = f"""
WITH {COUNTS_CTE}
SELECT tick_ms,
       (row_number() OVER (PARTITION BY tick_ms ORDER BY hit_count DESC, tracking_key))::INT
           AS place,
       tracking_key, hit_count,
       hit_count / sum(hit_count) OVER (PARTITION BY tick_ms) AS load_share
FROM sums
WHERE hit_count > 0
QUALIFY place <= 10
"""

GROUP_USAGE_SQL = f"""
WITH {COUNTS_CTE}
SELECT split_part(tracking_key, ':', 1) AS encoded_group, tick_ms,
       sum(sums.hit_count)::BIGINT AS hit_count, count(*) AS busy_keys,
       max(sums.hit_count) AS top_count
FROM sums
WHERE contains(tracking_key, ':')
GROUP BY ALL
"""

STORE_WRITE_LOAD_SQL = f"""
WITH {COUNTS_CTE},
compared AS (
    SELECT c.tick_ms, c.hit_count AS new, coalesce(p.hit_count, 0) AS old
    FROM counts c
    LEFT JOIN counts p ON p.tracking_key = c.tracking_key AND p.tick_ms = c.tick_ms - 2000
)
SELECT tick_ms,
       count(*) FILTER (old = 0 AND new <> 0) AS inserts,
       count(*) FILTER (old <> 0 AND new <> 0 AND new <> old) AS updates,
       count(*) FILTER (new <> 0 AND new = old) AS renewals,
       count(*) FILTER (old <> 0 AND new = 0) AS removals,
       count(*) FILTER (old = 0 AND new = 0) AS idle_deletes
FROM compared
GROUP BY tick_ms
"""

WINDOW_COMPARISON_SQL = f"""
WITH {MESSAGES_CTE},
trials AS (SELECT unnest([2000, 10000, 30000, 60000, 600000])::BIGINT AS window_ms),
tried AS (SELECT *, unnest((SELECT list(window_ms) FROM trials)) AS window_ms FROM valid),
admissions AS (
    SELECT window_ms, count(*) FILTER (event_ms > batch_ms - window_ms) AS accepted,
           count(*) FILTER (event_ms <= batch_ms - window_ms) AS stale
    FROM tried
    GROUP BY window_ms
),
batches AS (
    SELECT window_ms, tracking_key, batch_ms, sum(sum(hits)) OVER key_order AS hits_so_far,
           lead(batch_ms) OVER key_order AS next_ms
    FROM tried
    WHERE event_ms > batch_ms - window_ms
    GROUP BY window_ms, tracking_key, batch_ms
    WINDOW key_order AS (PARTITION BY window_ms, tracking_key ORDER BY batch_ms)
),
due AS (
    SELECT *, unnest(range(batch_ms, least(next_ms, batch_ms + 3 * window_ms - 2000), 2000))
               AS tick_ms
    FROM batches
),
counts AS (
    SELECT d.window_ms, d.hits_so_far - coalesce(gone.hits_so_far, 0) AS hit_count
    FROM due d
    ASOF LEFT JOIN batches gone
        ON gone.window_ms = d.window_ms AND gone.tracking_key = d.tracking_key
        AND d.tick_ms - d.window_ms >= gone.batch_ms
),
writes AS (
    SELECT window_ms, count(*) FILTER (hit_count <> 0) AS upserts,
           count(*) FILTER (hit_count = 0) AS deletes, max(hit_count)::BIGINT AS peak_count
    FROM counts
    GROUP BY window_ms
)
SELECT window_ms, coalesce(accepted, 0) AS accepted, coalesce(stale, 0) AS stale,
       coalesce(upserts, 0) AS upserts, coalesce(deletes, 0) AS deletes, peak_count
FROM trials LEFT JOIN admissions USING (window_ms) LEFT JOIN writes USING (window_ms)
"""
