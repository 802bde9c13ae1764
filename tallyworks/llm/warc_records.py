"""WARC records (ISO 28500) as DataFrame rows.

A record consists of `head`, `payload` and `RECORD_END`. `head` holds everything before the payload: the WARC
header and, if the record contains an HTTP message, the HTTP header.
"""

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import materialize

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# The base32 alphabets of Spark's `conv` and of RFC 4648.
_BASE32_DIGITS = ((digits + ascii_uppercase)[:32], ascii_uppercase + "234567")


def pages_to_records(
    pages: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime = UNKNOWN_TIME
) -> DataFrame:
    """Convert each `page_id, url, html` row to a `head, payload` record, with the UTF-8 HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated. The page with the greatest id, then the
    greatest URL, becomes the response record. The others become revisit records that refer to it and have no payload.

    Null ids sort lowest, null HTML is treated as empty, null URLs become `UNKNOWN_URL`, and whitespace in URLs is
    percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored. Pages can be up to 2 GB.
    """
    payload = F.col("payload")
    size = F.octet_length("payload")
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        _target_uri(F.col("url")).alias("url"),
    )
    captures = pages.select(
        page.alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    captures = captures.withColumn("address", address_of(payload))
    by_payload = captures.filter(size >= min_revisit_bytes).groupBy("address")
    originals = by_payload.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = lookup_join(
        captures, materialize(originals.drop("copies")), ["address"], "left"
    )

    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    revisit_fields = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original"), date),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": date,
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page"), date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.url"),
        PAGE_ID_FIELD: F.col("page.id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(payload)),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size).cast("long"),
    }
    head = F.concat(_build_header("WARC/1.1", fields), http_header).cast("binary")
    return joined.select(
        head.alias("head"),
        F.when(is_revisit, F.lit(b"")).otherwise(payload).alias("payload"),
    )


def serialize_record() -> Column:
    """Serialize a row to WARC bytes. A row with an empty head is malformed, so only its payload is emitted."""
    return F.concat(
        "head",
        "payload",
        F.when(F.octet_length("head") > 0, F.lit(RECORD_END)).otherwise(F.lit(b"")),
    )


def address_of(content: Column) -> Column:
    """Return the SHA-256 of the content. Unlike the SHA-1 that records declare, it has no known collisions."""
    return F.unhex(F.sha2(content, 256))


def field(head_col: str, name: str) -> Column:
    """Extract the first WARC header field matching `name` case-insensitively, or null if it is missing or empty."""
    warc_header = F.substring_index(
        F.make_valid_utf8(F.col(head_col).cast("string")), 2 * LINE_END, 1
    )
    return F.nullif(
        F.rtrim(
            F.regexp_extract(warc_header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1)
        ),
        F.lit(""),
    )


def extract_page_id(head_col: str) -> Column:
    return field(head_col, PAGE_ID_FIELD).try_cast("long")


def sha1_base32(content: Column) -> Column:
    """Return the base32-encoded SHA-1 used in WARC headers. Every ten hex digits map to eight base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    base32_groups = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_groups, ""), *_BASE32_DIGITS)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by an empty line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END))


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(UNKNOWN_URL))


def _record_id(page: Column, date: Column) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so that retried tasks write the same ids."""
    digest = F.sha2(F.concat_ws(" ", F.hex("address"), date, F.to_json(page)), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )
