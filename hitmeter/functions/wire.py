"""The wire format of usage messages.

The key is `<request group>:<client>` with both parts form-encoded, and the payload is
`<event_ms>,<hits>`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate with a regex because a cast alone would accept surrounding whitespace.
LEADING_INTEGER_PATTERN = r"\A[+-]?[0-9]++,"
TWO_LEADING_INTEGERS_PATTERN = LEADING_INTEGER_PATTERN + r"[+-]?[0-9]++(?:,|\z)"
INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
EXPLICIT_REPLACEMENT_PATTERN = f"(?i)%EF%BF%BD|{REPLACEMENT_CHARACTER}"


def tracking_key(request_group: Column | str, client: Column | str) -> Column:
    """Build the message key for a request group and client; return null if either is null."""
    return F.concat(F.url_encode(request_group), F.lit(":"), F.url_encode(client))


def payload(event_ms: Column, hits: Column) -> Column:
    """Serialise `event_ms` and `hits` as a message payload."""
    return F.concat(event_ms.cast("string"), F.lit(","), hits.cast("string"))


def parse_payload(text: Column) -> Column:
    """Parse a payload into a struct of `event_ms` and `hits`, ignoring any extra fields.

    The struct is null unless both fields are integers. A field that overflows 64 bits is null.
    """
    hits = F.substring_index(F.substring_index(text, ",", 2), ",", -1).try_cast(
        "bigint"
    )
    fields = F.struct(_parse_first_field(text).alias("event_ms"), hits.alias("hits"))
    return F.when(text.rlike(TWO_LEADING_INTEGERS_PATTERN), fields)


def classify_payload_error(text: Column) -> Column:
    """Return the error code for a payload that `parse_payload` could not parse."""
    return (
        F.when(text.isNull(), "null_payload")
        .when(~text.contains(","), "missing_field")
        .when(
            ~text.rlike(LEADING_INTEGER_PATTERN) | _parse_first_field(text).isNull(),
            "bad_time",
        )
        .otherwise("bad_hits")
    )


def extract_encoded_group(key: Column) -> Column:
    """Extract the encoded group before the key's first colon, or null if there is no colon."""
    return F.when(key.contains(":"), F.substring_index(key, ":", 1))


def decode_key(key: Column) -> Column:
    """Decode a key into a struct of `request_group` and `client`, or null if it is malformed.

    A well-formed key has one colon, no invalid percent escapes, and decodes to valid UTF-8.
    """
    # The decoder substitutes U+FFFD for invalid UTF-8 instead of failing. Mask any literal or
    # percent-encoded U+FFFD first, so that any found after decoding indicates invalid input.
    masked = F.try_url_decode(F.regexp_replace(key, EXPLICIT_REPLACEMENT_PATTERN, "_"))
    is_well_formed = (
        (F.regexp_count(key, F.lit(":")) == 1)
        & ~key.rlike(INVALID_ESCAPE_PATTERN)
        & F.is_valid_utf8(key)
        & ~masked.contains(REPLACEMENT_CHARACTER)
    )
    fields = F.struct(
        F.try_url_decode(F.substring_index(key, ":", 1)).alias("request_group"),
        F.try_url_decode(F.substring_index(key, ":", -1)).alias("client"),
    )
    return F.when(is_well_formed, fields)


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def partition_for_key(key: Column | str, num_partitions: int) -> Column:
    """Return a key's topic partition. Hashing only the key preserves per-key ordering."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")


def site_label(site: Column | str) -> Column:
    """Convert any site name to a slug that is safe as a topic or directory name.

    The hash suffix disambiguates sites whose names differ only in case or punctuation.
    """
    prefix = F.substring(F.regexp_replace(site, "[^A-Za-z0-9]+", "-"), 1, 40)
    return F.concat(prefix, F.lit("."), F.hex(F.xxhash64(site)))


def _parse_first_field(text: Column) -> Column:
    return F.substring_index(text, ",", 1).try_cast("bigint")
