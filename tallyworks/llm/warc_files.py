"""Read and write WARC files.

All I/O goes through Spark's text data source, so any file system that Spark supports works, and failed or retried
tasks leave no partial or duplicate output.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.warc_records import RECORD_END, serialize_record
from tallyworks.sources import files
from tallyworks.sources.workspace import materialize

COMPRESSION_LEVEL = 3
# Maximum size of a single value in a Spark row.
MAX_RECORD_BYTES = 2**31 - 1

_SPLIT_KEYS = ["source", "split"]
_RECORD_SCHEMA = (
    "source string, split long, offset long, head binary, payload binary, fault string"
)
_RECORD_START = b"WARC/1."
_WARC_HEADER = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]++\r\n)*+(?P<end>\r\n)?")
_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r]*)")
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_DIGEST = re.compile(rb"(md5|sha-?(?:1|256|512)):(\w+)", re.I)
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def write(
    records: DataFrame, output_dir: str, compression_level: int = COMPRESSION_LEVEL
) -> None:
    """Write `head, payload` rows to a new directory, one `.warc.gz` file per partition and gzip member per record."""

    def compress_record(record: bytes) -> bytes:
        # Spark appends a NUL separator to each row, which supplies the member's last byte (the high byte of its size).
        # From 16 MB on that byte is nonzero, so an empty member is appended to end the row in NUL.
        member = zlib.compress(record, compression_level, _GZIP_FORMAT)
        return (
            member + zlib.compress(b"", compression_level, _GZIP_FORMAT)
            if member[-1]
            else member
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for batch in batches:
            yield {"value": list(map(compress_record, batch["record"].to_pylist()))}

    members = corpus.map_batches(
        records.select(serialize_record().alias("record")),
        compress_batches,
        "value binary",
    )
    members.select(F.col("value").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    fs, output_path = files.get_fs_and_path(records.sparkSession, output_dir)
    for status in fs.listStatus(output_path):
        if status.getLen() and (name := status.getPath().getName()).endswith(".txt"):
            _, target = files.get_fs_and_path(
                records.sparkSession,
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )
            if not fs.rename(status.getPath(), target):
                raise OSError(f"cannot give {output_dir}/{name} its final name")


def read(
    spark: SparkSession, input_dir: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Recursively read `.warc.gz` and `.warc` files into `source, offset, head, payload, fault` rows.

    `offset` is in uncompressed bytes. `fault` is null for a valid record, `wrong_digest` if a declared digest does
    not match, or `malformed` for bytes that do not form a complete record. Malformed bytes are returned as payload,
    and parsing resumes at the next record. A header that declares more than `max_record_bytes` is treated as
    malformed, which limits how far a task reads ahead.

    Files are streamed one record at a time, with one task per compressed file or per split of an uncompressed file.
    Spark drops a byte order mark at the start of a file and a bare `WARC/1.` at the very end.
    """

    def read_chunks(pattern: str) -> DataFrame:
        options = {
            "pathGlobFilter": pattern,
            "recursiveFileLookup": True,
            "lineSep": _RECORD_START.decode(),
        }
        text_df = spark.read.text(files.literal_path(input_dir), **options)
        chunks_df = text_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.col("value").cast("binary"),
        )
        return chunks_df.toDF(*_SPLIT_KEYS, "value")

    records = _parse_splits(read_chunks("*.warc.gz"), max_record_bytes)
    uncompressed_chunks = read_chunks("*.warc")
    if uncompressed_chunks.inputFiles():
        records = records.unionByName(
            _parse_across_splits(uncompressed_chunks, max_record_bytes)
        )
    return records.drop("split")


def parse_records(
    chunks: Iterable[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, bytes, bytes, str | None]]:
    """Yield `offset, head, payload, fault` per record of one file. Chunks may only break before a version line."""
    chunks, buffer, offset = iter(chunks), bytearray(), 0

    def try_fill_buffer(size: int) -> bool:
        while (
            len(buffer) < size <= max_record_bytes
            and (chunk := next(chunks, None)) is not None
        ):
            buffer.extend(chunk)
        return size <= min(len(buffer), max_record_bytes)

    def parse_next_record() -> tuple[int, bytes, bytes, str | None]:
        header = _WARC_HEADER.match(buffer)
        while _is_header_truncated(header) and try_fill_buffer(len(buffer) + 1):
            header = _WARC_HEADER.match(buffer)
        size, fields = _parse_header(header)
        if size and try_fill_buffer(size) and buffer.endswith(RECORD_END, 0, size):
            return size, *_split_record(
                bytes(buffer[: size - len(RECORD_END)]), header.end(), fields
            )
        size = (
            next_start
            if (next_start := buffer.find(_RECORD_START, 1)) > 0
            else len(buffer)
        )
        return size, b"", bytes(buffer[:size]), "malformed"

    while try_fill_buffer(1):
        size, *record = parse_next_record()
        yield offset, *record
        del buffer[:size]
        offset += size


def _parse_splits(chunks_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Parse each split independently, with record offsets relative to the split's first chunk."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        buffered_rows, buffered_bytes = [], 0
        for split_key, chunks in _group_by_split(batches):
            for record in parse_records(chunks, max_record_bytes):
                buffered_rows.append((*split_key, *record))
                buffered_bytes += len(record[1]) + len(record[2])
                if buffered_bytes >= corpus.SLICE_BYTES:
                    yield _records_to_columns(buffered_rows)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield _records_to_columns(buffered_rows)

    return corpus.map_batches(chunks_df, parse_batches, _RECORD_SCHEMA)


def _parse_across_splits(chunks_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Parse records that may cross split boundaries, with the same result as reading each file sequentially.

    Spark splits a file before a version line, but one can also occur inside a payload. The few splits that may
    share a record are merged before parsing. All others are parsed in the task that reads them.
    """
    splits = materialize(_stretches(chunks_df, max_record_bytes))
    records = _parse_splits(chunks_df, max_record_bytes)
    splits_to_merge = splits.filter("NOT is_alone").select(*_SPLIT_KEYS, "stretch")
    if not splits_to_merge.isEmpty():
        merged_chunks = chunks_df.withColumn(
            "place", F.monotonically_increasing_id()
        ).join(splits_to_merge, _SPLIT_KEYS)
        merged_chunks = merged_chunks.repartition(
            "source", "stretch"
        ).sortWithinPartitions(*_SPLIT_KEYS, "place")
        merged_records = _parse_splits(
            merged_chunks.select("source", F.col("stretch").alias("split"), "value"),
            max_record_bytes,
        )
        records = records.join(splits_to_merge, _SPLIT_KEYS, "anti").unionByName(
            merged_records
        )
    with_file_offsets = records.join(splits, _SPLIT_KEYS).withColumn(
        "offset", F.col("start") + F.col("offset")
    )
    return with_file_offsets.select(*records.columns)


def _stretches(chunks_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Group consecutive splits that must be parsed together.

    Each split gets `start` (the file offset of its first chunk), `stretch` (the first split in its group) and
    `is_alone` (whether it is the only one in the group). A split starts a new group if no earlier header, whether
    real or embedded in another record, declares a length that extends into it.
    """

    def measure_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for (source, split), chunks in _group_by_split(batches):
            size = max_record_end = 0
            for chunk in chunks:
                header = _WARC_HEADER.match(chunk)
                declared_size = (
                    max_record_bytes
                    if _is_header_truncated(header)
                    else _parse_header(header)[0]
                )
                if declared_size <= max_record_bytes:
                    max_record_end = max(max_record_end, size + declared_size)
                size += len(chunk)
            yield {
                "source": [source],
                "split": [split],
                "size": [size],
                "reach": [max_record_end],
            }

    file_window = Window.partitionBy("source").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_group_start = F.zeroifnull(
        F.max(F.col("start") + F.col("reach")).over(preceding_window)
    ) <= F.col("start")
    return (
        corpus.map_batches(
            chunks_df,
            measure_splits,
            "source string, split long, size long, reach long",
        )
        .withColumn("start", F.zeroifnull(F.sum("size").over(preceding_window)))
        .withColumn("stretch", F.when(is_group_start, F.col("split")))
        .withColumn("stretch", F.max("stretch").over(file_window))
        .withColumn(
            "is_alone", F.count("*").over(Window.partitionBy("source", "stretch")) == 1
        )
        .drop("size", "reach")
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """Yield each split's key and chunks, restoring the separator that Spark stripped.

    The rows of each split must be contiguous and in order.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in (*_SPLIT_KEYS, "value")))
    )
    for (source, split), split_rows in groupby(rows, itemgetter(0, 1)):
        yield (source, split), (
            _RECORD_START * bool(split or index) + row[-1]
            for index, row in enumerate(split_rows)
        )


def _is_header_truncated(header: re.Match | None) -> bool:
    """Check whether the input ends inside a header line, as happens when a field value contains a version line."""
    return (
        bool(header)
        and not header["end"]
        and header.string.find(b"\n", header.end()) < 0
    )


def _parse_header(header: re.Match | None) -> tuple[int, dict[bytes, bytes]]:
    """Return the total record size implied by the header (0 if missing or invalid) and the header fields."""
    if not header or not header["end"]:
        return 0, {}
    fields = {
        name.lower(): value.strip()
        for name, value in reversed(_FIELD.findall(bytes(header[0])))
    }
    length = fields.get(b"content-length", b"")
    return (
        header.end() + int(length) + len(RECORD_END)
        if length.isdigit() and len(length) <= 18
        else 0
    ), fields


def _split_record(
    record: bytes, block_start: int, fields: dict[bytes, bytes]
) -> tuple[bytes, bytes, str | None]:
    payload_start = block_start
    if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
        empty_line = _HTTP_HEADER_END.search(record, block_start)
        payload_start = empty_line.end() if empty_line else len(record)
    digest_offsets = {b"warc-block-digest": block_start}
    # The payload digest of a revisit or segmented record covers bytes stored in other records.
    if fields.get(b"warc-type") != b"revisit" and b"warc-segment-number" not in fields:
        digest_offsets[b"warc-payload-digest"] = payload_start
    digests_match = all(
        _matches_digest(fields.get(name, b""), memoryview(record)[start:])
        for name, start in digest_offsets.items()
    )
    return (
        record[:payload_start],
        record[payload_start:],
        None if digests_match else "wrong_digest",
    )


def _matches_digest(declared_digest: bytes, content: memoryview) -> bool:
    """Check the content against a base32 or base16 digest. A missing or unsupported digest counts as a match."""
    if not (parts := _DIGEST.match(declared_digest)):
        return True
    digest = hashlib.new(parts[1].decode().lower().replace("-", ""), content).digest()
    return parts[2].upper() in (
        base64.b32encode(digest).rstrip(b"="),
        base64.b16encode(digest),
    )


def _records_to_columns(records: list[tuple]) -> corpus.Columns:
    return dict(
        zip((*_SPLIT_KEYS, "offset", "head", "payload", "fault"), zip(*records))
    )
