"""All pages and records in these tests, including the deliberately corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries, warc_files, warc_records, web_archive
from tallyworks.llm.web_archive import ArchiveError, WebArchive
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.samples import sort_rows

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nServer:  caf\xe9 \r\nWARC-Type: revisit\r\n\r\n"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name, payload, kind="response", http=HTTP_HEADER, **fields):
    fields = {
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "content-length": len(http + payload),
    } | fields
    fields |= {
        "Content-Type": "application/http;msgtype=response" if http else "text/plain"
    }
    lines = [
        "WARC/1.0",
        f"warc-type:\t{kind}",
        f"WARC-Record-ID: <{name}>",
        *(f"{k}: {v}" for k, v in fields.items()),
    ]
    return "\r\n".join([*lines, "", ""]).encode() + http + payload + b"\r\n\r\n"


def build_revisit_record(name, target):
    return record(
        name,
        b"",
        "revisit",
        **{"WARC-Refers-To": f"<{target}>", "WARC-Payload-Digest": "sha1:ELSEWHERE"},
    )


def crawl(spark, directory, **records_by_file):
    directory.mkdir()
    for name, records in records_by_file.items():
        if name == "plain":
            (directory / "plain.warc").write_bytes(b"".join(records))
        else:
            (directory / f"{name}.warc.gz").write_bytes(
                b"".join(map(gzip.compress, records))
            )
    return warc_files.read(spark, str(directory))


def rebuild_files(records_df):
    records_by_file = {}
    for row in sorted(
        records_df.select("source", "offset", warc_records.serialize_record()).collect()
    ):
        records_by_file.setdefault(Path(row.source).name.split(".")[0], []).append(
            bytes(row[2])
        )
    return records_by_file


def reference_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    latest_ids = {payload: page_id for page_id, payload in sort_rows(payloads)}
    rows = []
    for page_id, payload in payloads:
        type_and_target = (
            ("response", None)
            if latest_ids[payload] == page_id
            else ("revisit", latest_ids[payload])
        )
        rows.append((page_id, len(payload), sha1(payload), *type_and_target))
    return sort_rows(rows)


def create_pages_df(spark, pages):
    extra_cols = dict.fromkeys(("head", "payload", "address", "original"), F.lit("own"))
    return (
        spark.createDataFrame(pages, "page_id long, url string, html string")
        .coalesce(2)
        .withColumns(extra_cols)
    )


def test_archive_round_trips_records_and_deduplicates_payloads(
    spark, tmp_path, as_if_large
):
    noise = random.Random(0).randbytes(200_000)
    nested = record("inner", b"a record within a payload")
    first_batch = {
        "a": [
            record("info", b"made by hand", "warcinfo", b"", Format="WARC/1.0"),
            record("1", noise),
        ],
        "plain": [
            record("2", noise),
            record("3", nested + nested),
            record("4", b""),
            build_revisit_record("5", "1"),
        ],
    }
    second_batch = {
        "b": [
            record("6", nested + nested),
            build_revisit_record("7", "absent"),
            *[record("8", b"\xef\xbb\xbfhot")] * 300,
        ]
    }
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.add(crawl(spark, tmp_path / "first", **first_batch))
    for records_df in [crawl(spark, tmp_path / "second", **second_batch)] * 2:
        archive.add(records_df)

    records_df = WebArchive(spark, str(tmp_path / "archive")).records()
    assert rebuild_files(records_df) == first_batch | second_batch
    assert set(collect_sorted_rows(records_df, "fault")) == {(None,)}
    stored_payloads = [
        bytes(payload)
        for (payload,) in archive.payloads.read().select("payload").collect()
    ]
    assert sorted(stored_payloads) == sorted(
        [b"made by hand", noise, nested + nested, b"", b"\xef\xbb\xbfhot"]
    )
    content_by_id = dict(
        records_df.select(
            warc_records.field("head", "WARC-Record-ID"), "content"
        ).collect()
    )
    assert (content_by_id["<5>"], content_by_id["<7>"], content_by_id["<4>"]) == (
        noise,
        None,
        b"",
    )


def test_flags_corrupt_records_and_continues_parsing(spark, tmp_path):
    valid_record = record("good", b"fine")
    cases = [
        (b"stray bytes", "malformed"),
        (valid_record, None),
        (valid_record.replace(b"fine", b"fake"), "wrong_digest"),
        (record("long", b"body", **{"content-length": 10**9}), "malformed"),
        (
            record(
                "hex",
                b"body",
                **{
                    "WARC-Payload-Digest": f"SHA-256:{hashlib.sha256(b'body').hexdigest()}"
                },
            ),
            None,
        ),
        (
            record("block", b"body", **{"WARC-Block-Digest": f"sha1:{sha1(b'body')}"}),
            "wrong_digest",
        ),
        (valid_record[:-9], "malformed"),
    ]
    raw_records = [raw_record for raw_record, _ in cases]
    records_df = crawl(spark, tmp_path / "crawl", packed=raw_records, plain=raw_records)
    expected = [
        (sum(map(len, raw_records[:i])), fault) for i, (_, fault) in enumerate(cases)
    ]
    assert collect_sorted_rows(records_df, "offset", "fault") == sort_rows(expected * 2)


@pytest.mark.parametrize(
    "split_bytes, max_record_bytes", [(701, 3000), (4096, warc_files.MAX_RECORD_BYTES)]
)
def test_uncompressed_file_yields_same_records_for_any_split_size(
    spark, tmp_path, configure, split_bytes, max_record_bytes
):
    rng = random.Random(split_bytes)
    nested = record("inner", b"a record within a payload")
    case_factories = [
        lambda: (record("plain", rng.randbytes(rng.randrange(1500))), None),
        lambda: (record("quoting", nested * rng.randrange(1, 9)), None),
        lambda: (record("quoting a part", nested * 3 + nested[:-20]), None),
        lambda: (record("false", b"body", **{"content-length": 10**12}), "malformed"),
    ]
    cases = [factory() for factory in rng.choices(case_factories, [6, 1, 1, 1], k=40)]
    cases += [
        (
            record("info", b"made by hand", "warcinfo", b"", Format="WARC/1.0 " * 200),
            None,
        ),
        case_factories[0](),
    ]
    raw_records = [raw_record for raw_record, _ in cases]
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    (tmp_path / "plain.warc").write_bytes(b"".join(raw_records))
    records_df = warc_files.read(spark, str(tmp_path), max_record_bytes)
    expected = [(sum(map(len, raw_records[:i])), *case) for i, case in enumerate(cases)]
    assert (
        sorted(
            map(
                tuple,
                records_df.select(
                    "offset", warc_records.serialize_record(), "fault"
                ).collect(),
            )
        )
        == expected
    )


def test_uncompressed_file_is_parsed_in_parallel_without_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    records_df = crawl(
        spark, tmp_path / "crawl", plain=[record(i, b"body " * 100) for i in range(200)]
    )
    partition_ids_df = records_df.select(F.spark_partition_id())
    partition_ids = partition_ids_df.collect()
    assert len(partition_ids) == 200 and len(set(partition_ids)) >= 7
    assert (
        "ShuffleQueryStage"
        not in partition_ids_df._jdf.queryExecution().executedPlan().toString()
    )


def test_oversized_content_length_does_not_trigger_read_ahead():
    chunks = iter(
        [
            record("long", b"body", **{"content-length": 10**6}),
            *[record("good", b"fine")] * 100,
        ]
    )
    assert (
        next(warc_files.parse_records(chunks, max_record_bytes=10**5))[-1]
        == "malformed"
    )
    assert len(list(chunks)) == 100


def test_revisits_without_a_record_id_are_resolved_by_capture_or_digest(
    spark, tmp_path, as_if_large
):
    def build_capture(name, payload, date):
        return record(
            name, payload, **{"WARC-Target-URI": "http://a.example/", "WARC-Date": date}
        )

    def build_revisit(name, payload, date=None):
        refers_to = (
            {
                "WARC-Refers-To-Target-URI": "http://a.example/",
                "WARC-Refers-To-Date": date,
            }
            if date
            else {}
        )
        return record(
            name,
            b"",
            "revisit",
            **refers_to,
            **{"WARC-Payload-Digest": f"sha1:{sha1(payload)}"},
        )

    captures = [
        build_capture("rotten", b"early", "2019").replace(b"early", b"curly"),
        build_capture("1", b"early", "2020"),
    ]
    captures += [
        build_capture("2", b"early", "2021"),
        build_capture("3", b"late", "2022"),
    ]
    revisits = [
        build_revisit("a", b"early", "2021"),
        build_revisit("b", b"early"),
        build_revisit("c", b"late"),
        build_revisit("d", b"lost"),
    ]
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.add(crawl(spark, tmp_path / "crawl", captures=captures, revisits=revisits))
    id_cols = (
        warc_records.field(head, "WARC-Record-ID")
        for head in ("head", "revisited_head")
    )
    actual = (
        archive.records()
        .filter(F.col("source").contains("revisits.warc"))
        .select(*id_cols, "content")
        .collect()
    )
    expected = [
        ("<a>", "<2>", b"early"),
        ("<b>", "<1>", b"early"),
        ("<c>", "<3>", b"late"),
        ("<d>", None, None),
    ]
    assert sorted(map(tuple, actual)) == expected


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", "ü"),
        (2, None, "ü"),
        (3, "u", "s"),
        (4, "u", "s"),
    ]
    warc_files.write(
        warc_records.pages_to_records(
            create_pages_df(spark, pages), min_revisit_bytes=2
        ),
        str(tmp_path / "crawl"),
    )
    records_by_page = {}
    for remaining in (
        path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields, remaining = (
                dict(line.split(": ", 1) for line in lines),
                decompressor.unused_data,
            )
            assert (
                decompressor.eof
                and version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            records_by_page[int(fields["Page-ID"])] = fields | {
                "payload": block[:-4].split(b"\r\n\r\n", 1)[1].decode()
            }
    actual = [
        (records_by_page[page_id]["WARC-Type"], records_by_page[page_id]["payload"])
        for page_id in (1, 2, 3, 4)
    ]
    assert actual == [
        ("revisit", ""),
        ("response", "ü"),
        ("response", "s"),
        ("response", "s"),
    ]
    assert records_by_page[1]["WARC-Refers-To"] == records_by_page[2]["WARC-Record-ID"]
    assert records_by_page[1]["WARC-Payload-Digest"] == f"sha1:{sha1('ü'.encode())}"
    assert (
        records_by_page[1]["WARC-Target-URI"]
        == "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
    )
    assert len({fields["WARC-Record-ID"] for fields in records_by_page.values()}) == 4


@pytest.mark.parametrize(
    "table, column",
    [("payloads", "payload"), ("heads", "head"), ("payloads", "address")],
)
def test_reading_corrupt_archive_fails_until_repaired(spark, tmp_path, table, column):
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.add(
        records_df := crawl(spark, tmp_path / "crawl", a=[record("1", b"body")])
    )
    archive_table = getattr(archive, table)
    archive_table.replace(archive_table.read().withColumn(column, F.lit(b"rot!")))
    with pytest.raises(Exception, match="is damaged"):
        archive.records().select("offset").collect()
    assert collect_sorted_rows(archive.damaged(), "offset", "damage") == [
        (0, table.removesuffix("s"))
    ]
    archive.repair(records_df)
    assert archive.damaged().isEmpty() and rebuild_files(archive.records()) == {
        "a": [record("1", b"body")]
    }


def test_deduplicates_repeated_and_null_rows(spark, tmp_path):
    rows = [
        ("a", 0, b"head", b"body", None),
        ("a", 9, b"other", b"body", None),
        (None,) * 5,
    ] * 2
    records_df = spark.createDataFrame(
        rows, "source string, offset long, head binary, payload binary, fault string"
    )
    archive = WebArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        archive.add(records_df.coalesce(2).withColumn("count", F.lit("own")))
    assert collect_sorted_rows(archive.payloads.read(), "payload") == [
        (b"",),
        (b"body",),
    ]
    assert collect_sorted_rows(archive.records(), *records_df.columns) == [
        ("", 0, b"", b"", None),
        *rows[:2],
    ]


def test_filtered_read_shuffles_only_matching_payloads(spark, tmp_path, configure):
    payloads = [random.Random(seed).randbytes(20_000) for seed in range(20)]
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.add(
        crawl(
            spark,
            tmp_path / "crawl",
            a=[*map(record, range(20), payloads), build_revisit_record("again", 7)],
        )
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100000")
    filtered_df = archive.records(
        warc_records.field("head", "WARC-Record-ID").isin("<3>", "<again>")
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df, "payload", "content") == [
        (b"", payloads[7]),
        (payloads[3], payloads[3]),
    ]


def test_rejects_content_address_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        web_archive, "address_of", lambda content: F.substring(content, 1, 2)
    )
    archive = WebArchive(spark, str(tmp_path / "archive"))
    with pytest.raises(ArchiveError):
        archive.add(
            crawl(
                spark,
                tmp_path / "crawl",
                a=[record("1", b"body"), record("2", b"bold")],
            )
        )
    assert archive.records().isEmpty() and not archive.payloads.version


def test_archived_pages_handles_edge_cases(spark, tmp_path, as_if_large):
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "Ünï 😀 \x00"),
        (3, "u", "Ünï 😀 \x00"),
        (None, "u", "same"),
    ]
    pages += [
        (-4, "u", "same"),
        (5, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (6, "u", "huge " * 3_600_000),
        (7, "u", "same"),
    ]
    create_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == reference_report(pages)


def test_archived_pages_handles_empty_input(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_archived_pages_matches_reference_on_sample_data(spark, medium_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        queries.archived_pages(spark, medium_dir)
    ) == reference_report(pages)
