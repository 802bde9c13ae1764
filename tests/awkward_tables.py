"""Generate a small edge-case dataset. All names, texts and malformed documents are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import TimestampType

from tallyworks.sources import schemas
from tallyworks.sources.schemas import DOUBLE, LONG, STRING

LINE_FIELDS = {"line_id": LONG, "file_name": STRING, "raw_line": STRING}
LOOKUP_FIELDS = {
    "lookup_id": LONG,
    "city": STRING,
    "fetched_at": TimestampType(),
    "payload": STRING,
}
LOCATION_FIELDS = {"latitude": DOUBLE, "longitude": DOUBLE}
RESPONSE_FIELDS = {
    "response_id": LONG,
    **LOCATION_FIELDS,
    "fetched_at": TimestampType(),
    "payload": STRING,
}

# Boundaries of months, the study days and a daylight saving time transition. April has no comments.
BOUNDARY_TIMESTAMPS = (
    "2014-12-31 23:59:59",
    "2015-01-01 00:00:00",
    "2015-02-02 00:00:00",
    "2015-02-02 23:59:59",
    "2015-02-03 00:00:00",
    "2015-02-11 23:50:00",
    "2015-02-14 12:00:00",
    "2015-02-27 23:30:00",
    "2015-03-01 00:00:00",
    "2015-03-08 06:59:59",
    "2015-03-31 22:59:59",
    "2015-05-01 00:00:00",
    "2015-05-02 09:14:59",
    "2015-06-01 08:00:00",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "-1423915200",
    " 1423915200",
    "1423915200\n",
    "1423915200000",
    "2015-02-14",
    "١٤٢٣",
)
TEXT_FRAGMENTS = (
    "roses",
    "Roses,",
    "violets",
    "well-known",
    "isn't",
    "they’re",
    "b4by",
    "$100+tax",
    "café",
    "cafe\u0301",
    "ÉCOLE",
    "🙂🙂🙂",
    "🙂🙂🙂🙂",
    "ﬁnal",
    "zero\u200bwidth",
    "about",
    "the",
    "—",
    "2015",
    '"quoted"',
    "back\\slash",
    "мороз",
)
SEPARATORS = (
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u2028",
    "\x0b",
    "\x85",
    "—",
)
COMMUNITIES = (
    None,
    "",
    " pad",
    "Pics",
    "pics",
    "PICS",
    "ﬁn",
    "🙂",
    *(f"small{n}" for n in range(40)),
)
AUTHORS = (None, "", "[deleted]", "Ann", "ann", *(f"user{n}" for n in range(25)))
INVALID_LINES = (
    None,
    "",
    "   ",
    "\t",
    "[]",
    "{}",
    "null",
    "12",
    "timed out",
    '{"id": "cut',
    '{"id": null, "created_utc": 5}',
    '{"id":"a"} {"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '[{"id":"a","created_utc":1423915200}]',
    "{'id': 'a'}",
    '{"id":"a","created_utc":1423915200} x',
    '{"id":"a","created_utc":1423.5,"retrieved_on":"7"}',
    '{"id":"a","created_utc":{"at":1},"retrieved_on":1.5}',
    '{"id":"raw\nbreak","created_utc":1423915200}',
)
DUMP_NAMES = (
    "comments_2015-02.json",
    "comments_2015-03.json",
    "comments_2015-05.json",
    "a/b [c]*%.txt",
    "",
)
BASE_FETCH_TIME = datetime(2015, 12, 7, 12, tzinfo=UTC)
LOCATIONS = ((48.25, 11.5), (0.0, 0.0), (90.0, -180.0), (-33.5, 151.0))


def write(data_dir: Path) -> None:
    rng = random.Random(7)
    comments = _generate_comments(rng)
    shapes, sparse_entries, dense_rows = _generate_matrices(rng)
    tables = {
        "comment_log": (comments, schemas.COMMENT_FIELDS),
        "comment_lines": (_generate_lines(rng, comments), LINE_FIELDS),
        "stop_words": (
            [("about", "base"), ("about", "extra"), ("isn't", "base")],
            {"word": STRING, "origin": STRING},
        ),
        "matrix_shapes": (shapes, schemas.MATRIX_SHAPE_FIELDS),
        "sparse_entries": (
            rng.sample(sparse_entries, len(sparse_entries)),
            schemas.SPARSE_ENTRY_FIELDS,
        ),
        "dense_rows": (
            rng.sample(dense_rows, len(dense_rows)),
            schemas.DENSE_ROW_FIELDS,
        ),
        "matrix_requests": (
            _generate_requests(rng, shapes),
            schemas.MATRIX_REQUEST_FIELDS,
        ),
        "geocode_responses": (_generate_lookups(rng), LOOKUP_FIELDS),
        "forecast_responses": (_generate_responses(rng), RESPONSE_FIELDS),
    }
    for name, (rows, fields) in tables.items():
        write_rows(data_dir / f"{name}.parquet", rows, fields)


def write_rows(path: Path, rows: list[dict | tuple], fields: schemas.Fields) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schemas.to_struct_type(fields))),
        path,
    )


def epoch(timestamp: str) -> int:
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


def _generate_comments(rng: random.Random) -> list[dict]:
    def choose_skewed(hot_value: object, other_values: tuple) -> object:
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def make_comment(index: int, retrieved_on: int) -> dict:
        created_utc = epoch(rng.choice(BOUNDARY_TIMESTAMPS)) + rng.choice(
            (0, 0, 1, 900, 1800, 1801, 3600)
        )
        text = "".join(
            rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
            for _ in range(rng.randrange(12))
        )
        parent_ids = (
            None,
            "t3_thread",
            "t1_absent",
            "t2_c1",
            f"t1_c{index}",
            *[f"t1_c{index - 1}"] * 9,
        )
        return {
            "id": f"c{index}",
            "retrieved_on": retrieved_on,
            "link_id": rng.choice((None, "t3_thread", "t3_other")),
            "parent_id": (
                "t3_thread" if index == 0 else choose_skewed("t1_c0", parent_ids)
            ),
            "subreddit": choose_skewed("busy", COMMUNITIES),
            "author": choose_skewed("bot", AUTHORS),
            "body": choose_skewed(
                "This notice is posted automatically", (None, "", *[text] * 12)
            ),
            "created_utc": (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.08
                else str(created_utc)
            ),
            "gilded": rng.choice((None, 0, 0, 0, 1, 1, 2)),
            "score": rng.choice((None, -3, 0, 1, 40)),
        }

    comments = [make_comment(index, 1000 + index % 50) for index in range(900)]
    refetched = [make_comment(index, 2000) for index in range(0, 900, 9)]
    holiday_epoch = str(epoch("2015-02-14 12:00:00"))
    holiday_spike = [
        {
            **make_comment(index, 3000),
            "created_utc": holiday_epoch,
            "body": f"cupid {index}",
        }
        for index in range(900, 912)
    ]
    return comments + refetched + holiday_spike + comments[:40]


def _generate_lines(rng: random.Random, comments: list[dict]) -> list[tuple]:
    lines = [("comments_2015-02.json", line) for line in INVALID_LINES * 2] + [
        ("only nulls.json", None)
    ]
    for comment in comments[::2]:
        fields = {
            name: value
            for name, value in comment.items()
            if value is not None or rng.random() < 0.5
        }
        fields["id"] += rng.choice(("", "x"))
        fields["retrieved_on"] += rng.randint(-1, 1)
        fields |= rng.choice(
            (
                {},
                {"edited": 1423915200},
                {"edited": True},
                {"awards": [1], "Meta": {"id": "inner"}},
            )
        )
        if comment["score"] == 40:
            media = {"kind": "image", "width": len(lines)}
            fields |= {
                "heat": 0.5,
                "media": media,
                "reports": ["spam"] * (len(lines) % 3),
            }
        if rng.random() < 0.3 and comment["created_utc"] not in INVALID_TIMESTAMPS:
            fields["created_utc"] = int(comment["created_utc"])
        shuffled = dict(rng.sample(sorted(fields.items()), len(fields)))
        line = json.dumps(
            shuffled,
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice((None, None, 1)),
        )
        line = line.replace('"1423', '"1\\u003423') if rng.random() < 0.3 else line
        name = rng.choice(DUMP_NAMES)
        lines += [(name, line)] * rng.choice((1, 1, 1, 2))
    return [(10**12 + 3 * index, *line) for index, line in enumerate(lines)]


def _generate_matrices(rng: random.Random) -> tuple[list, list, list]:
    shapes, sparse_entries, dense_rows = [], [], []

    def add_matrix(
        layout: str, nrow: int | None, ncol: int | None, data: list[tuple]
    ) -> None:
        matrix_id = 10**10 + len(shapes)
        shapes.append((matrix_id, layout, nrow, ncol))
        if layout == "dense":
            dense_rows.extend((matrix_id, *row) for row in data)
        else:
            stride = rng.choice((1, 5000, 2**37))
            sparse_entries.extend(
                (matrix_id, (pos - 2) * stride, *entry)
                for pos, entry in enumerate(data)
            )

    for nrow, ncol in [
        (1, 1),
        (1, 3),
        (3, 1),
        (3, 3),
        (3, 3),
        (3, 4),
        (4, 3),
        (4, 4),
        (3, 300),
        (300, 3),
    ]:
        for layout in ("sparse", "dense"):
            cells = [
                [rng.choice((0.0, -0.0, 1.0, -1.0, 0.5)) for _ in range(ncol)]
                for _ in range(nrow)
            ]
            nonzero_entries = [
                (i, j, val)
                for i, row in enumerate(cells, 1)
                for j, val in enumerate(row, 1)
                if val
            ]
            add_matrix(
                layout,
                nrow,
                ncol,
                nonzero_entries if layout == "sparse" else list(enumerate(cells, 1)),
            )
    add_matrix("sparse", 3, 3, [])
    add_matrix("sparse", 300, 300, [(1, 300, 2.0), (257, 257, -1.0), (300, 1, 0.5)])
    add_matrix("dense", 3, 3, [(row, [0.0] * 3) for row in (1, 2, 3)])
    add_matrix("banded", 3, 3, [(1, 1, 1.0)])

    for nrow, ncol in ((0, 3), (3, None), (-1, -1)):
        for data in ([], [(1, 1, 1.0)]):
            add_matrix("sparse", nrow, ncol, data)
        add_matrix("dense", nrow, ncol, [(1, [1.0] * 3)])
    invalid_cells = [
        (0, 1),
        (4, 1),
        (2, 4),
        (None, 1),
        (2, None),
        (1, 2),
        (1, 1),
        (3, 3),
    ]
    invalid_values = (0.0, None, math.nan, math.inf, -math.inf)
    for invalid_record in [(*cell, 2.0) for cell in invalid_cells] + [
        (row, 2, val) for val in invalid_values for row in (1, 2)
    ]:
        add_matrix(
            "sparse", 3, 3, [(1, 2, 1.0), invalid_record, (3, 1, 1.0), (3, 3, 4.0)]
        )
    add_matrix("sparse", 3, 3, [(2, 2, 1.0), (None, 1, 1.0), (1, 1, 1.0)])
    add_matrix("sparse", 3, 3, [(1, 1, 1.0)])
    sparse_entries.extend([sparse_entries[-1]] * 400)
    invalid_rows = [
        (1, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, None),
        (2, []),
        (2, [1.0] * 3),
    ]
    for invalid_record in invalid_rows + [(2, [1.0, val]) for val in invalid_values]:
        add_matrix("dense", 2, 2, [(1, [1.0, 1.0]), invalid_record])
    add_matrix("dense", 2, 2, [])

    # Orphan records with no matching shape, and records stored in the wrong table for their layout.
    sparse_entries.extend([(1, 1, 1, 1, 1.0), (shapes[7][0], 1, 1, 1, 9.0)])
    dense_rows.extend([(2, 1, [1.0]), (shapes[6][0], 1, [9.0] * 3)])
    return shapes, sparse_entries, dense_rows


def _generate_requests(rng: random.Random, shapes: list[tuple]) -> list[tuple]:
    ids = [shape[0] for shape in shapes]
    requests = [
        ("multiply", left, right)
        for left in ids[:25]
        for right in ids[:25]
        if rng.random() < 0.8
    ]
    requests += [
        ("multiply", rng.choice([1, *ids]), rng.choice([None, 2, *ids]))
        for _ in range(150)
    ]
    requests += [("to_dense", left, rng.choice((None, left))) for left in [1, *ids]] + [
        ("invert", ids[6], ids[6])
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(requests + rng.sample(requests, 100))
    ]


def _generate_fetch_time(rng: random.Random) -> datetime:
    return BASE_FETCH_TIME + timedelta(
        hours=rng.choice((0, 11.99, 30)),
        seconds=rng.choice((0, 0, 0.5, 59.5, 60, 60.25)),
    )


def _generate_lookups(rng: random.Random) -> list[tuple]:
    invalid_payloads = (
        None,
        "",
        "[]",
        '{"coord": {"lat": 1',
        '{"status": 404}',
        '{"coord": {"lon": 1}}',
        '{"coord": 7}',
    )
    invalid_coords = (
        {"lat": 90.5, "lon": 0},
        {"lat": "48.25", "lon": 11.5},
        {"lat": "NaN", "lon": 11.5},
    )
    valid_coords = [{"lat": lat, "lon": lon} for lat, lon in LOCATIONS] + [
        {"lon": 0, "lat": 0},
        {"lon": 7, "lat": 7},
    ]
    payloads = [
        *invalid_payloads,
        *(
            json.dumps({"coord": coord}, indent=1)
            for coord in (*invalid_coords, *valid_coords * 3)
        ),
    ]
    cities = (
        None,
        "",
        "Town,XX",
        "town,XX",
        "Town,XX\t",
        "Über,,YY",
        "Cape,ZZ",
        "Isle,ZZ",
    )
    return [
        (lookup_id, rng.choice(cities), _generate_fetch_time(rng), rng.choice(payloads))
        for lookup_id in range(120)
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    def make_record(hour: int) -> dict | None:
        fields = {
            "time": int(BASE_FETCH_TIME.timestamp())
            + 3600 * hour
            + rng.choice((0,) * 12 + (1800,)),
            "summary": "Grey",
            "icon": "cloud",
            "precipProbability": rng.choice((0, 0.49, 0.5, 0.75, 1)),
            "temperature": rng.choice((36.5, 27.5, 54.5, 31.5, -40, 98.6)),
            "apparentTemperature": rng.uniform(0, 90),
            "humidity": rng.random(),
            "windSpeed": rng.uniform(0, 30),
            "pressure": rng.uniform(990, 1030),
        }
        sampled_fields = {
            name: fields[name] if rng.random() < 0.95 else None
            for name in fields
            if rng.random() < 0.95
        }
        return sampled_fields if rng.random() < 0.99 else None

    def make_payload() -> str | None:
        hours = [*range(rng.randrange(5), rng.randrange(20, 60)), 6, 3]
        valid_payload = json.dumps(
            {"hourly": {"data": list(map(make_record, hours))}},
            indent=rng.choice((None, 1)),
        )
        invalid_blocks = (
            None,
            3,
            {},
            *(
                {"data": data}
                for data in ([], {"time": 1}, "none", [{"summary": "untimed"}])
            ),
        )
        mixed_type_block = {"data": [7, make_record(1), "text", [], make_record(2)]}
        edge_case_payloads = [
            None,
            "",
            "[]",
            valid_payload[:-9],
            valid_payload + "}",
            *(
                json.dumps({"hourly": block})
                for block in (*invalid_blocks, mixed_type_block)
            ),
        ]
        return valid_payload if rng.random() < 0.5 else rng.choice(edge_case_payloads)

    locations = (*LOCATIONS, (None, 11.5), (5.0, 5.0), (-0.0, 0.0))
    return [
        (response_id, *rng.choice(locations), _generate_fetch_time(rng), make_payload())
        for response_id in range(130)
    ]
