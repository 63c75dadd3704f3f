"""DuckDB SQL equivalents of the jobs in `plans.store`."""

from hitmeter.plans.common_sql import ASKS_CTE, BODY_COUNT_EXPR, WRITES_CTE, tick_after


def _is_live_at(as_of: str, received_by: str | None = None) -> str:
    """Build a predicate checking that write `w` is its document's latest at `as_of` and a live upsert."""
    write_filter, later_filter = (
        f"AND {alias}.received_ms <= {received_by}" if received_by else ""
        for alias in ("w", "later")
    )
    return f"""w.tick_ms <= {as_of} AND w.expires_ms > {as_of} {write_filter} AND NOT EXISTS (
        SELECT 1 FROM writes later
        WHERE later.doc_id = w.doc_id AND later.tick_ms BETWEEN w.tick_ms AND {as_of} {later_filter}
          AND (later.tick_ms > w.tick_ms OR later.write_id > w.write_id)
    )"""


def _build_snapshots_cte(interval_ms: int) -> str:
    first_snapshot = tick_after("tick_ms - 1", interval_ms)
    return f"""{WRITES_CTE},
snapshots AS (
    SELECT *
    FROM (SELECT *, unnest(range({first_snapshot}, expires_ms, {interval_ms})) AS as_of_ms FROM writes) w
    WHERE {_is_live_at("w.as_of_ms")}
)"""


def _build_lookup_sql(received_by: str | None = None) -> str:
    return f"""
    SELECT check_id, request_group, count(*) AS sites,
           sum(coalesce(body_count, 0))::BIGINT AS used_hits,
           max(check_ms - tick_ms) AS oldest_age_ms
    FROM lookups l JOIN writes w USING (tracking_key)
    WHERE {_is_live_at("l.check_ms", received_by)}
    GROUP BY ALL"""


def _build_islands_cte(group_expr: str = "true") -> str:
    """Build gaps-and-islands CTEs: adjacent validity intervals with equal `group_expr` share a `chain`."""
    return f"""{DEDUPLICATED_WRITES_CTE},
periods AS (
    SELECT *, least(expires_ms, lead(tick_ms) OVER (PARTITION BY doc_id ORDER BY tick_ms)) AS to_ms
    FROM kept
    QUALIFY op = 'upsert' AND ttl_s > 0
),
marked AS (
    SELECT *, lag(to_ms) OVER in_order IS DISTINCT FROM tick_ms
               OR lag({group_expr}) OVER in_order IS DISTINCT FROM {group_expr} AS opens
    FROM periods
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY tick_ms)
),
chains AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY doc_id ORDER BY tick_ms) AS chain FROM marked
)"""


DEDUPLICATED_WRITES_CTE = f"""{WRITES_CTE},
kept AS (
    SELECT * FROM writes QUALIFY write_id = max(write_id) OVER (PARTITION BY doc_id, tick_ms)
)"""

SNAPSHOTS_SQL = f"""
WITH {_build_snapshots_cte(10000)}
SELECT as_of_ms, doc_id, body, tick_ms AS written_ms, expires_ms FROM snapshots
"""

CROSS_SITE_TOTALS_SQL = f"""
WITH {_build_snapshots_cte(2000)}
SELECT tracking_key, as_of_ms, count(*) AS sites,
       sum(coalesce(body_count, 0))::BIGINT AS total_count,
       first(site ORDER BY coalesce(body_count, 0) DESC, site) AS top_site
FROM snapshots
WHERE site IS NOT NULL
GROUP BY tracking_key, as_of_ms
"""

LIFETIMES_SQL = f"""
WITH {_build_islands_cte()},
lives AS (
    SELECT doc_id, min(tick_ms) AS born_ms, max(to_ms) AS ended_ms, count(*) AS upserts,
           max(body_count) AS peak_count
    FROM chains
    GROUP BY doc_id, chain
)
SELECT lives.*, CASE WHEN op = 'delete' THEN 'delete' ELSE 'expiry' END AS ended_by
FROM lives LEFT JOIN kept ON kept.doc_id = lives.doc_id AND tick_ms = ended_ms
"""

OUTAGES_SQL = f"""
WITH {DEDUPLICATED_WRITES_CTE},
neighbours AS (
    SELECT site, tick_ms, lead(tick_ms) OVER (PARTITION BY site ORDER BY tick_ms) AS resumed_ms
    FROM kept
    GROUP BY site, tick_ms
)
SELECT site, tick_ms AS last_tick_ms, resumed_ms, count(*) AS lapsed_documents,
       sum(coalesce(body_count, 0))::BIGINT AS lapsed_hits
FROM kept JOIN neighbours USING (site, tick_ms)
WHERE ttl_s > 0 AND expires_ms < resumed_ms
GROUP BY ALL
"""

COMPACTED_HISTORY_SQL = f"""
WITH {_build_islands_cte("body")}
SELECT doc_id, min(tick_ms) AS valid_from_ms, max(to_ms) AS valid_to_ms, body, count(*) AS writes
FROM chains
GROUP BY doc_id, chain, body
"""

MERGED_STORE_SQL = """
WITH latest AS (
    SELECT * FROM counter_writes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY tick_ms DESC, write_id DESC) = 1
),
applied AS (
    SELECT * FROM latest w ANTI JOIN counter_store s ON s.doc_id = w.doc_id AND written_ms > tick_ms
)
SELECT doc_id, body, tick_ms AS written_ms, ttl_s FROM applied WHERE op = 'upsert'
UNION ALL
SELECT doc_id, body, written_ms, ttl_s FROM counter_store ANTI JOIN applied USING (doc_id)
"""

STORE_AUDIT_SQL = f"""
WITH decoded AS (
    SELECT *, {BODY_COUNT_EXPR} AS hit_count,
           CASE WHEN ttl_s > 0 THEN written_ms + 1000 * ttl_s::BIGINT END AS expires_ms
    FROM counter_store
)
SELECT doc_id,
       CASE WHEN NOT contains(doc_id, ':') THEN 'foreign'
            WHEN expires_ms <= 1741735800000 THEN 'expired'
            WHEN hit_count IS NULL THEN 'bad_body'
            WHEN hit_count = 0 THEN 'zero'
            WHEN expires_ms IS NULL THEN 'no_expiry'
            WHEN written_ms > 1741735800000 THEN 'future'
            ELSE 'live' END AS status,
       hit_count, expires_ms, status IN ('expired', 'zero') AS purged
FROM decoded
"""

COUNTER_LOOKUPS_SQL = f"""
WITH {WRITES_CTE}, {ASKS_CTE}, answers AS ({_build_lookup_sql()})
SELECT check_id, request_group, coalesce(sites, 0) AS sites, coalesce(used_hits, 0) AS used_hits,
       oldest_age_ms
FROM lookups LEFT JOIN answers USING (check_id, request_group)
"""

STALE_READS_SQL = f"""
WITH {WRITES_CTE}, {ASKS_CTE}, truth AS ({_build_lookup_sql()}), seen AS ({_build_lookup_sql("l.check_ms")})
SELECT check_id, request_group, coalesce(truth.used_hits, 0) AS true_hits,
       coalesce(seen.used_hits, 0) AS seen_hits
FROM truth FULL JOIN seen USING (check_id, request_group)
WHERE true_hits <> seen_hits
"""

LIMIT_DECISIONS_SQL = f"""
WITH {WRITES_CTE}, {ASKS_CTE}, answers AS ({_build_lookup_sql()}),
demands AS (SELECT check_id, client, request_group, sum(hits) AS asked FROM asks GROUP BY ALL),
overs AS (
    SELECT check_id, request_group, (asked + coalesce(used_hits, 0) - window_hits)::BIGINT AS excess
    FROM demands
    JOIN api_accounts USING (client)
    JOIN rate_limits USING (request_group, tier)
    LEFT JOIN answers USING (check_id, request_group)
    WHERE excess > 0
)
SELECT check_id, count(excess) = 0 AS allowed, count(excess) AS groups_over,
       first(request_group ORDER BY excess DESC, request_group) AS worst_group,
       max(excess) AS excess_hits
FROM (SELECT DISTINCT check_id FROM limit_checks) LEFT JOIN overs USING (check_id)
GROUP BY check_id
"""
