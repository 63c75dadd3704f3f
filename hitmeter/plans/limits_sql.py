"""DuckDB SQL equivalents of the jobs in `plans.limits`."""

from hitmeter.plans.common_sql import REQUESTS_CTE, floor_to, tick_after, utc_date

# entries: one row per request and tick whose window includes it. counts: total hits per
# (request_group, client) and tick. limited: the counts that have a configured window limit.
PAIR_COUNTS_CTE = f"""{REQUESTS_CTE},
entries AS (
    SELECT *, unnest(generate_series({tick_after("event_ms")}, event_ms + 10000, 2000)) AS tick_ms
    FROM requests
),
counts AS (
    SELECT request_group, client, tick_ms, sum(hits)::BIGINT AS hit_count FROM entries GROUP BY ALL
),
limited AS (
    SELECT counts.*, tier, window_hits
    FROM counts JOIN api_accounts USING (client) JOIN rate_limits USING (request_group, tier)
    WHERE window_hits IS NOT NULL
)"""

UNCOVERED_USAGE_SQL = """
SELECT client, request_group,
       CASE WHEN r.client IS NULL THEN 'anonymous'
            WHEN a.client IS NULL THEN 'no_account'
            WHEN a.tier IS NULL THEN 'no_tier'
            WHEN r.request_group IS NULL THEN 'no_group'
            ELSE 'no_limit' END AS reason,
       count(*) AS requests, coalesce(sum(hits), 0)::BIGINT AS hits,
       max(arrival_ms) AS last_arrival_ms
FROM (SELECT DISTINCT * FROM request_log) r
LEFT JOIN api_accounts a USING (client)
LEFT JOIN rate_limits USING (request_group, tier)
WHERE limit_id IS NULL
GROUP BY ALL
"""

BREACH_EPISODES_SQL = f"""
WITH {PAIR_COUNTS_CTE},
breaches AS (
    SELECT *, tick_ms - 2000 * row_number() OVER (PARTITION BY request_group, client
                                                  ORDER BY tick_ms) AS episode
    FROM limited
    WHERE hit_count > window_hits
)
SELECT request_group, client, min(tick_ms) AS first_tick_ms, max(tick_ms) AS last_tick_ms,
       max(hit_count) AS peak_count,
       first(tick_ms ORDER BY hit_count DESC, tick_ms) AS peak_tick_ms, window_hits
FROM breaches
GROUP BY request_group, client, window_hits, episode
"""

RETRY_AFTER_SQL = f"""
WITH {PAIR_COUNTS_CTE}
SELECT request_group, client, tick_ms, hit_count - window_hits AS excess_hits,
       CASE WHEN sum(if(event_ms >= tick_ms - 8000, hits, 0)) <= window_hits THEN 2000
            WHEN sum(if(event_ms >= tick_ms - 6000, hits, 0)) <= window_hits THEN 4000
            WHEN sum(if(event_ms >= tick_ms - 4000, hits, 0)) <= window_hits THEN 6000
            WHEN sum(if(event_ms >= tick_ms - 2000, hits, 0)) <= window_hits THEN 8000
            ELSE 10000 END::BIGINT AS retry_after_ms
FROM limited JOIN entries USING (request_group, client, tick_ms)
WHERE hit_count > window_hits
GROUP BY request_group, client, tick_ms, hit_count, window_hits
"""

CROSS_SITE_BREACHES_SQL = f"""
WITH {PAIR_COUNTS_CTE},
by_site AS (
    SELECT request_group, client, tick_ms, site, sum(hits)::BIGINT AS site_count
    FROM entries
    GROUP BY ALL
)
SELECT request_group, client, tick_ms, hit_count AS total_count, count(*) AS sites,
       max(site_count) AS top_site_count, window_hits
FROM limited JOIN by_site USING (request_group, client, tick_ms)
WHERE hit_count > window_hits
GROUP BY request_group, client, tick_ms, hit_count, window_hits
HAVING top_site_count <= window_hits
"""

TRIAL_LIMITS_SQL = f"""
WITH {PAIR_COUNTS_CTE},
tried AS (
    SELECT *, {floor_to("window_hits * limit_percent", 100)} // 100 AS trial_limit
    FROM (SELECT *, unnest([50, 75, 100, 150, 200]) AS limit_percent FROM limited)
)
SELECT request_group, tier, limit_percent, trial_limit, count(DISTINCT client) AS active_clients,
       count(DISTINCT client) FILTER (hit_count > trial_limit) AS clients_over,
       count(*) FILTER (hit_count > trial_limit) AS ticks_over
FROM tried
GROUP BY request_group, tier, limit_percent, trial_limit
"""

RECOMMENDED_LIMITS_SQL = f"""
WITH {PAIR_COUNTS_CTE},
ranked AS (
    SELECT request_group, tier, count(*) AS active_clients, list_sort(list(peak)) AS peaks,
           peaks[(50 * active_clients + 99) // 100] AS median_peak,
           peaks[(95 * active_clients + 99) // 100] AS suggested_limit
    FROM (SELECT request_group, client, max(hit_count) AS peak FROM counts GROUP BY ALL)
    JOIN api_accounts USING (client)
    WHERE tier IS NOT NULL
    GROUP BY request_group, tier
)
SELECT request_group, tier, active_clients, median_peak, suggested_limit,
       len([peak FOR peak IN peaks IF peak > suggested_limit]) AS clients_over,
       window_hits AS current_limit
FROM ranked LEFT JOIN rate_limits USING (request_group, tier)
"""

QUOTA_EXHAUSTION_SQL = f"""
WITH {REQUESTS_CTE},
dated AS (
    SELECT *, {utc_date("event_ms")} AS usage_date
    FROM requests JOIN api_accounts USING (client) JOIN rate_limits USING (request_group, tier)
),
running AS (
    SELECT *, sum(hits) OVER so_far AS used, (sum(hits) OVER whole_day)::BIGINT AS day_hits,
           count(*) OVER whole_day - count(*) OVER so_far AS requests_after
    FROM dated
    WINDOW whole_day AS (PARTITION BY request_group, client, usage_date),
           so_far AS (PARTITION BY request_group, client, usage_date ORDER BY event_ms, request_id)
)
SELECT request_group, client, usage_date, request_id, event_ms AS exhausted_ms, requests_after,
       day_hits, daily_hits
FROM running
WHERE used > daily_hits
QUALIFY requests_after = max(requests_after) OVER (PARTITION BY request_group, client, usage_date)
"""

FAIR_SHARES_SQL = f"""
WITH {REQUESTS_CTE},
demands AS (
    SELECT request_group, {floor_to("event_ms", 3600000)} AS hour_ms, client,
           sum(hits)::BIGINT AS demand
    FROM requests
    WHERE hits > 0
    GROUP BY ALL
),
splits AS (
    SELECT *, (0.8::DOUBLE * sum(demand) OVER everyone - coalesce(sum(demand) OVER lighter, 0))
               / (count(*) OVER everyone - count(*) OVER lighter) AS level
    FROM demands
    WINDOW everyone AS (PARTITION BY request_group, hour_ms),
           lighter AS (PARTITION BY request_group, hour_ms ORDER BY demand
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
levels AS (
    SELECT request_group, hour_ms, arg_min(level, demand) AS fair_level
    FROM splits
    WHERE level <= demand
    GROUP BY ALL
)
SELECT *, least(demand, fair_level) AS granted
FROM demands JOIN levels USING (request_group, hour_ms)
"""
