"""DuckDB SQL equivalents of the jobs in `plans.usage`."""

from hitmeter.plans.common_sql import REQUESTS_CTE, floor_to, tick_after, utc_date

ROLLING_DAY_COUNTS_SQL = f"""
WITH {REQUESTS_CTE},
moves AS (
    SELECT request_group, client, {tick_after("event_ms")} AS tick_ms, hits FROM requests
    UNION ALL
    SELECT request_group, client, {tick_after("event_ms + 86400000")}, -hits FROM requests
)
SELECT request_group, client, tick_ms,
       (sum(sum(hits)) OVER (PARTITION BY request_group, client ORDER BY tick_ms))::BIGINT
           AS hit_count
FROM moves
GROUP BY request_group, client, tick_ms
HAVING sum(hits) <> 0
"""

TRAILING_USAGE_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id,
       (sum(hits) OVER (pair RANGE 999 PRECEDING))::BIGINT AS hits_1s,
       (sum(hits) OVER (pair RANGE 9999 PRECEDING))::BIGINT AS hits_10s,
       (sum(hits) OVER (pair RANGE 59999 PRECEDING))::BIGINT AS hits_1m,
       (sum(hits) OVER (pair RANGE 3599999 PRECEDING))::BIGINT AS hits_1h
FROM requests
WINDOW pair AS (PARTITION BY request_group, client ORDER BY event_ms)
"""

USAGE_ROLLUP_SQL = f"""
WITH {REQUESTS_CTE},
dated AS (SELECT *, {utc_date("event_ms")} AS usage_date FROM requests)
SELECT usage_date, site, request_group, count(*) AS requests, sum(hits)::BIGINT AS hits,
       count(DISTINCT client) AS distinct_clients
FROM dated
GROUP BY CUBE (usage_date, site, request_group)
HAVING count(*) > 0
"""

USAGE_SPIKES_SQL = f"""
WITH {REQUESTS_CTE},
hours AS (
    SELECT client, {floor_to("event_ms", 3600000)} AS hour_ms, sum(hits) AS hits
    FROM requests
    GROUP BY ALL
),
baselines AS (
    SELECT h.client, h.hour_ms, h.hits, count(*) AS n, avg(b.hits) AS mean,
           stddev_pop(b.hits) AS sd, sum(h.hits - b.hits) AS rise,
           count(*) * sum(b.hits * b.hits) - sum(b.hits) * sum(b.hits) AS spread
    FROM hours h
    JOIN hours b ON b.client = h.client AND h.hour_ms - b.hour_ms BETWEEN 1 AND 168 * 3600000
    GROUP BY h.client, h.hour_ms, h.hits
)
SELECT client, hour_ms, hits::BIGINT AS hits, n AS baseline_hours, mean AS baseline_mean,
       sd AS baseline_sd, (hits - mean) / sd AS z_score
FROM baselines
WHERE n >= 5 AND spread > 0 AND rise > 0 AND rise * rise > 9 * spread
"""

ACCOUNT_TREE_USAGE_SQL = """
WITH RECURSIVE above(member, owner) AS (
    SELECT client, parent_client FROM api_accounts
    UNION
    SELECT member, parent_client FROM above JOIN api_accounts ON client = owner
),
membership AS (SELECT * FROM above UNION SELECT client, client FROM api_accounts),
own AS (
    SELECT client, coalesce(sum(hits), 0)::BIGINT AS own_hits
    FROM api_accounts LEFT JOIN (SELECT DISTINCT * FROM request_log) USING (client)
    GROUP BY client
)
SELECT o.client, count(*) AS members, o.own_hits, sum(m.own_hits)::BIGINT AS tree_hits,
       o.client IN (SELECT member FROM above WHERE member = owner) AS in_loop
FROM own o JOIN membership ON owner = o.client JOIN own m ON m.client = member
GROUP BY o.client, o.own_hits
"""
