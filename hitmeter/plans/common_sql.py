"""DuckDB expressions and CTEs shared by the `*_sql` modules.

They assume the default settings: a window of 10 seconds, a slide of 2 seconds and site `hq`.
"""


def floor_to(value: str, step: int | str) -> str:
    """Return SQL that rounds `value` down to a multiple of `step`."""
    return f"(({value}) - ((({value}) % {step}) + {step}) % {step})"


def tick_after(timestamp_ms: str, slide_ms: int | str = 2000) -> str:
    """Return SQL for the first multiple of `slide_ms` strictly after `timestamp_ms`."""
    return f"({floor_to(timestamp_ms, slide_ms)} + {slide_ms})"


def utc_date(timestamp_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"CAST(epoch_ms({timestamp_ms}) AS DATE)"


def form_encode_sql(text: str) -> str:
    """Return SQL for form encoding, which differs from DuckDB's URL encoding in three characters."""
    return f"replace(replace(replace(url_encode({text}), '%20', '+'), '%2A', '*'), '~', '%7E')"


def parse_integer_field(position: int) -> str:
    """Return SQL that parses a comma-separated `payload` field as BIGINT, or null if invalid."""
    field = f"split_part(payload, ',', {position})"
    is_integer = f"regexp_full_match({field}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({field} AS BIGINT) END"


TRACKING_KEY_EXPR = (
    f"{form_encode_sql('request_group')} || ':' || {form_encode_sql('client')}"
)

BODY_COUNT_EXPR = r"""try_cast(regexp_extract(body, '^\{"count":(0|-?[1-9][0-9]*)\}$', 1) AS BIGINT)"""

# The operation and body of a change record, derived from `hit_count`.
OP_EXPR = "CASE WHEN hit_count = 0 THEN 'delete' ELSE 'upsert' END"
BODY_EXPR = """CASE WHEN hit_count <> 0 THEN '{"count":' || hit_count || '}' END"""

# parsed, valid and accepted: the messages at each stage of admission.
MESSAGES_CTE = f"""
parsed AS (
    SELECT *, {parse_integer_field(1)} AS event_ms, {parse_integer_field(2)} AS hits,
           {tick_after("arrival_ms")} AS batch_ms
    FROM request_messages
),
valid AS (
    SELECT *, event_ms <= batch_ms - 10000 AS is_stale
    FROM parsed
    WHERE tracking_key IS NOT NULL AND event_ms IS NOT NULL AND hits IS NOT NULL
),
accepted AS (SELECT * FROM valid WHERE NOT is_stale)"""

# Adds sums (without trailing zeros), markers, marked, and counts (with trailing zeros).
COUNTS_CTE = f"""{MESSAGES_CTE},
sums AS (
    SELECT tracking_key, tick_ms, sum(hits)::BIGINT AS hit_count
    FROM (SELECT *, unnest(range(batch_ms, batch_ms + 10000, 2000)) AS tick_ms FROM accepted)
    GROUP BY ALL
),
markers AS (
    SELECT DISTINCT tracking_key, unnest(range(batch_ms, batch_ms + 20000, 2000)) AS tick_ms,
           0::BIGINT AS hits
    FROM accepted
),
marked AS (SELECT tracking_key, batch_ms, hits FROM accepted UNION ALL SELECT * FROM markers),
counts AS (
    SELECT tracking_key, tick_ms, sum(hits)::BIGINT AS hit_count
    FROM (SELECT *, unnest(range(batch_ms, batch_ms + 10000, 2000)) AS tick_ms FROM marked)
    GROUP BY ALL
)"""

# complete: log rows with all fields required for metering. requests: those rows, deduplicated.
REQUESTS_CTE = """
complete AS (
    SELECT * FROM request_log
    WHERE request_group IS NOT NULL AND client IS NOT NULL
      AND event_ms IS NOT NULL AND hits IS NOT NULL
),
requests AS (SELECT DISTINCT * FROM complete)"""

# writes: deduplicated writes with the parsed document ID, count and expiry time.
WRITES_CTE = f"""
writes AS (
    SELECT DISTINCT *,
           CASE WHEN contains(doc_id, ':') THEN regexp_replace(doc_id, ':[^:]*$', '') END
               AS tracking_key,
           CASE WHEN contains(doc_id, ':') THEN regexp_extract(doc_id, '[^:]*$') END AS site,
           {BODY_COUNT_EXPR} AS body_count,
           CASE WHEN op = 'upsert' THEN tick_ms + 1000 * ttl_s::BIGINT END AS expires_ms
    FROM counter_writes
)"""

# asks: each limit check's `asks` array, exploded. lookups: the distinct keys per limit check.
ASKS_CTE = f"""
asks AS (
    SELECT check_id, client, check_ms, ask_position, ask.request_group, ask.hits
    FROM (
        SELECT *, unnest(asks) AS ask, generate_subscripts(asks, 1)::INT - 1 AS ask_position
        FROM (SELECT DISTINCT * FROM limit_checks)
    )
),
lookups AS (
    SELECT DISTINCT check_id, check_ms, request_group, {TRACKING_KEY_EXPR} AS tracking_key
    FROM asks
    WHERE client IS NOT NULL AND request_group IS NOT NULL
)"""
