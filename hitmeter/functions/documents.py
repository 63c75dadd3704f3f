"""Counter documents: id `<tracking key>:<encoded site>`, body `{"count":n}`, and an expiry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmeter.functions.ticks import SECOND_MS

UPSERT = "upsert"
DELETE = "delete"

# A valid body holds one decimal integer with no plus sign, leading zeros or whitespace.
COUNTER_BODY_PATTERN = r'\A\{"count":(0|-?[1-9][0-9]*)\}\z'


def document_id(key: Column, site: Column) -> Column:
    """Build the counter document id for a tracking key and site. The key is not re-encoded."""
    return F.concat(key, F.lit(":"), F.url_encode(site))


def extract_tracking_key(doc_id: Column) -> Column:
    """Extract the tracking key before the id's last colon, or null if there is no colon."""
    return F.left(doc_id, F.length(doc_id) - F.length(extract_site(doc_id)) - 1)


def extract_site(doc_id: Column) -> Column:
    """Extract the encoded site after the id's last colon, or null if there is no colon."""
    return F.when(doc_id.contains(":"), F.substring_index(doc_id, ":", -1))


def counter_body(count: Column) -> Column:
    """Serialise `count` as a JSON document body."""
    return F.concat(F.lit('{"count":'), count.cast("string"), F.lit("}"))


def parse_count(body: Column) -> Column:
    """Parse the count from a document body; return null if the body is missing or malformed."""
    return F.nullif(
        F.regexp_extract(body, COUNTER_BODY_PATTERN, 1), F.lit("")
    ).try_cast("bigint")


def expiry_time_ms(written_ms: Column, ttl_s: Column) -> Column:
    """Return the first epoch millisecond at which a document is considered expired."""
    return written_ms + ttl_s.cast("bigint") * SECOND_MS
