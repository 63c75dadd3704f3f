"""DuckDB reference queries for the deterministic jobs in `plans.connections`."""

from hitmeter.plans.common_sql import (
    ASKS_CTE,
    OP_EXPR,
    TRACKING_KEY_EXPR,
    parse_integer_field,
    tick_after,
)

CONSUMED_BY_RUN_SQL = f"""
WITH records AS (
    SELECT *, value_bytes::VARCHAR AS payload,
           floor(epoch_us(broker_time) / 1000)::BIGINT AS arrival_ms
    FROM broker_records
    WHERE topic = 'usage.requests'
),
numbered AS (
    SELECT *, {parse_integer_field(1)} AS event_ms, {parse_integer_field(2)} AS hits,
           max(1 + (arrival_ms >= 1741716000000)::INT)
               OVER (PARTITION BY topic_partition ORDER BY record_offset) AS run_number
    FROM records
)
SELECT run_number, topic_partition, min(record_offset) AS first_offset,
       max(record_offset) + 1 AS next_offset, count(*) AS records,
       coalesce(sum(hits) FILTER (
           key_bytes IS NOT NULL
           AND event_ms > {tick_after("arrival_ms")} - [10000, 30000][run_number]
       ), 0)::BIGINT AS accepted_hits
FROM numbered
GROUP BY run_number, topic_partition
"""

WRITES_FOR_CALLS_SQL = f"""
WITH {ASKS_CTE},
due AS (
    SELECT {TRACKING_KEY_EXPR} || ':hq' AS doc_id, check_ms, hits,
           unnest(generate_series({tick_after("check_ms")}, check_ms + 28000, 2000)) AS tick_ms
    FROM asks
    WHERE client IS NOT NULL AND request_group IS NOT NULL AND hits IS NOT NULL
),
counts AS (
    SELECT doc_id, tick_ms, sum(if(check_ms >= tick_ms - 10000, hits, 0))::BIGINT AS hit_count
    FROM due
    GROUP BY doc_id, tick_ms
)
SELECT doc_id, tick_ms, {OP_EXPR} AS op, hit_count FROM counts
"""
