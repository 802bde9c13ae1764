"""Tests for JSON schema inference. All input lines, including the malformed ones, are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyworks.jobs import exploration
from tallyworks.plans import ingest
from tallyworks.plans.steps.comments import json_scan
from tallyworks.sources import inference
from tallyworks.sources.dumps import DumpFiles
from tallyworks.sources.inference import FieldCensus, parse_with_inferred_schema
from tallyworks.sources.schemas import SchemaError
from tallyworks.sources.tables import read_table
from tests.awkward_tables import INVALID_LINES
from tests.compare import collect_sorted_rows

SPARK_TYPE_NAMES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    dict: "struct",
    list: "array",
}


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [(line,) for line in lines], "raw_line string"
    ).coalesce(3)


def create_dump_files(spark, dump_dir, lines):
    (dump_dir / "dump.json").write_text("\n".join(lines))
    return DumpFiles(spark, f"{dump_dir}/*.json")


def infer_merged_type(values):
    type_names = {
        SPARK_TYPE_NAMES[type(value)] for value in values if value is not None
    }
    type_names -= {"bigint"} if "double" in type_names else set()
    return (
        type_names.pop()
        if len(type_names) == 1
        else "mixed" if type_names else "string"
    )


def reference_infer_fields(values, path=""):
    type_name = infer_merged_type(values)
    non_null = [value for value in values if value is not None]
    if path:
        yield path, type_name.replace("mixed", "string"), len(
            non_null
        ), type_name == "mixed"
    if type_name == "array" and any(non_null):
        yield from reference_infer_fields(
            [element for value in non_null for element in value], f"{path}/*"
        )
    for key in (
        {key for value in non_null for key in value} if type_name == "struct" else ()
    ):
        escaped_key = key.replace("~", "~0").replace("/", "~1")
        yield from reference_infer_fields(
            [value.get(key) for value in non_null], f"{path}/{escaped_key}"
        )


def reference_cast_values(values):
    """Cast the values to their inferred column type."""
    type_name = infer_merged_type(values)
    non_null = [value for value in values if value is not None]
    if type_name == "struct":
        keys = sorted({key for value in non_null for key in value})
        columns = {
            key: reference_cast_values([value.get(key) for value in non_null])
            for key in keys
        }
        cast_values = (
            {key: column[index] for key, column in columns.items()}
            for index in range(len(non_null))
        )
    elif type_name == "array":
        elements = iter(
            reference_cast_values([element for value in non_null for element in value])
        )
        cast_values = ([next(elements) for _ in value] for value in non_null)
    elif type_name == "mixed":
        encoder = json.JSONEncoder(separators=",:", ensure_ascii=False)
        cast_values = (
            value if isinstance(value, str) else encoder.encode(value)
            for value in non_null
        )
    else:
        cast_values = map(float, non_null) if type_name == "double" else iter(non_null)
    return [None if value is None else next(cast_values) for value in values]


def assert_matches_documents(df, documents):
    actual = [row.asDict(recursive=True) for row in df.collect()]
    assert sorted(map(json.dumps, actual)) == sorted(
        map(json.dumps, reference_cast_values(documents))
    )


def generate_random_documents(seed):
    rng = random.Random(seed)
    scalar_pools = [
        [True, False],
        [0, -7, 2**62],
        [1, 2.5],
        ["", "12", 'é"\\', "s{"],
        [1, "1", True],
        [None],
    ]

    def make_generator(depth):
        kind = rng.choice(
            ["plain", "struct", "array", "either"] if depth else ["plain"]
        )
        if kind == "plain":
            return lambda choices=rng.choice(scalar_pools): rng.choice(choices)
        child_generators = {
            key: make_generator(depth - 1)
            for key in rng.sample(["a", "b/c", "~1", "*", "s", "ü.x", "n n", ""], 3)
        }
        generate_first, generate_second, _ = child_generators.values()
        return {
            "struct": lambda: {
                key: generate()
                for key, generate in child_generators.items()
                if rng.random() < 0.7
            },
            "array": lambda: [generate_first() for _ in range(rng.randrange(3))],
            "either": lambda: rng.choice(
                [generate_first, generate_second, lambda: None]
            )(),
        }[kind]

    field_generators = {f"field{index}": make_generator(4) for index in range(25)}
    return [
        {
            key: generate()
            for key, generate in field_generators.items()
            if rng.random() < 0.8
        }
        for _ in range(120)
    ]


@pytest.mark.parametrize("seed", range(2))
def test_inference_matches_reference_on_random_nested_json(spark, as_if_large, seed):
    documents = generate_random_documents(seed)
    lines_df = create_lines_df(
        spark,
        [
            json.dumps(document, ensure_ascii=index % 2)
            for index, document in enumerate(documents)
        ],
    )
    field_stats = FieldCensus.of(lines_df)
    assert collect_sorted_rows(field_stats.fields()) == sorted(
        reference_infer_fields(documents)
    )
    assert_matches_documents(
        parse_with_inferred_schema(lines_df, field_stats), documents
    )


def test_inference_matches_reference_on_sample_dumps(spark, medium_dir):
    def try_parse_json(line):
        try:
            return json.loads(line or "")
        except ValueError:
            return None

    lines = pq.read_table(f"{medium_dir}/comment_lines.parquet")["raw_line"].to_pylist()
    assert_matches_documents(
        json_scan(spark, medium_dir),
        [
            document
            for document in map(try_parse_json, lines)
            if isinstance(document, dict)
        ],
    )


def test_infers_rare_fields_and_handles_schema_drift_across_tasks(spark):
    common_line = '{"edited": false, "ups": 1, "media": {"width": 2}}'
    rare_line = (
        '{"edited": 1423915200, "ups": 1e2, "media": {"tags": [{"n": 9007199254740993}]}, "big": %d}'
        % 10**20
    )
    parsed_df = parse_with_inferred_schema(
        create_lines_df(spark, [common_line] * 3000 + [rare_line])
    )
    assert parsed_df.schema.simpleString() == (
        "struct<big:double,edited:string,media:struct<tags:array<struct<n:bigint>>,width:bigint>,ups:double>"
    )
    assert collect_sorted_rows(parsed_df.distinct()) == [
        (None, "false", (None, 2), 1.0),
        (1e20, "1423915200", ([(9007199254740993,)], None), 100.0),
    ]


def test_mixed_type_fields_preserve_numeric_literals(spark):
    numbers = [
        "1423915200.0",
        "1e999",
        "-1E-999",
        "0.1234567890123456789012345",
        "1.50",
        "2e+3",
        str(10**30),
    ]
    values = [
        *numbers,
        "true",
        '[1.10,"1.10",{"1.0":-0.0}]',
        r'{"say \"2.50\" \\":2.50}',
    ]
    lines = [
        f'{{"n": {n}, "v": {value}, "deep": [{{"v": {value} }}], "x": {n}.5}}'
        for n, value in enumerate(values)
    ]
    parsed_df = parse_with_inferred_schema(create_lines_df(spark, lines)).selectExpr(
        "n", "v", "deep[0].v AS deep", "x"
    )
    assert collect_sorted_rows(parsed_df) == [
        (n, value, value, n + 0.5) for n, value in enumerate(values)
    ]


def test_parses_long_line_with_many_numbers_and_escapes(spark):
    document = {
        "counts": list(range(50_000)),
        "quotes": '"1.5\\' * 50_000,
        "shares": [n + 0.5 for n in range(50_000)],
    }
    assert_matches_documents(
        parse_with_inferred_schema(create_lines_df(spark, [json.dumps(document)])),
        [document],
    )


def test_drops_lines_with_malformed_numbers(spark):
    malformed_lines = [
        f'{{"a": {literal}}}'
        for literal in (
            "01.5",
            "1.",
            ".5",
            "1e",
            "1.5.2",
            "--1.5",
            "+1.5",
            "1.5 2.5",
            "1.5x",
        )
    ]
    parsed_df = parse_with_inferred_schema(
        create_lines_df(
            spark,
            [
                *malformed_lines,
                "{1.5: 2}",
                '{"a": 1.5, 2.25 : 3}',
                '{"a": 2.5}',
                '{"a": 3}',
            ],
        )
    )
    assert collect_sorted_rows(parsed_df) == [(2.5,), (3.0,)]


def test_invalid_lines_add_no_rows_or_fields(spark):
    parsed_df = parse_with_inferred_schema(
        create_lines_df(
            spark,
            [*INVALID_LINES[:10], '{"ghost": 1} x', '{"a": "x", "a": 1, "\\u0062": 2}'],
        )
    )
    assert (parsed_df.dtypes, collect_sorted_rows(parsed_df)) == (
        [("a", "bigint"), ("b", "bigint")],
        [(None, None), (1, 2)],
    )


def test_load_preserves_special_keys_and_renames_case_collisions(spark, tmp_path):
    document = {
        "ID": 1,
        "id": 2,
        "Id": 3,
        "id_2": 4,
        "a.b": {"K": 5, "k": 6},
        "`": 7,
        "": 8,
        "none": {},
        "row": [],
    }
    load_result = exploration.load_typed(
        create_dump_files(spark, tmp_path, [json.dumps(document)]), f"{tmp_path}/out"
    )
    stored_row = (
        read_table(spark, f"{tmp_path}/out", "typed_comments")
        .first()
        .asDict(recursive=True)
    )
    renamed_fields = {"ID_4": 1, "id": 2, "Id_3": 3, "id_2": 4}
    assert stored_row == renamed_fields | {
        "a.b": {"K_2": 5, "k": 6},
        "`": 7,
        "": 8,
        "none": {},
        "row": [],
    }
    assert collect_sorted_rows(load_result.fields) == sorted(
        reference_infer_fields([document])
    )


def test_high_cardinality_keys_and_deep_nesting_fall_back_to_maps_losslessly(
    spark, monkeypatch
):
    monkeypatch.setattr(inference, "MAX_KEYS", 5)
    monkeypatch.setattr(inference, "MAX_DEPTH", 2)
    documents = [
        {"votes": {f"user{n}": {"up": n}}, "a": {"b": {"c": {"d": [n]}}}}
        for n in range(6)
    ]
    lines_df = create_lines_df(spark, map(json.dumps, documents))
    field_stats = FieldCensus.of(lines_df)
    assert collect_sorted_rows(field_stats.fields()) == sorted(
        reference_infer_fields(documents)
    )
    row = (
        parse_with_inferred_schema(lines_df, field_stats)
        .filter("map_contains_key(votes, 'user4')")
        .first()
    )
    assert row.asDict(recursive=True) == {
        "a": {"b": {"c": '{"d":[4]}'}},
        "votes": {"user4": '{"up":4}'},
    }
    monkeypatch.setattr(inference, "MAX_FIELDS", 2)
    with pytest.raises(SchemaError):
        field_stats.schema()


def test_run_sql_reads_nested_fields_and_allows_only_declared_fields_to_be_missing(
    spark, tmp_path
):
    dumps = create_dump_files(
        spark,
        tmp_path,
        ['{"media": {"width": 640}, "tags": ["a", "b"]}', "cut {", '{"tags": []}'],
    )
    sql = "SELECT count(*), max(media.width) + 1 AS wide, sum(size(tags)) AS n_tags, max(heat) AS heat FROM posts"
    assert collect_sorted_rows(
        exploration.run_sql(dumps, "posts", sql, f"{tmp_path}/out", ["heat", "tags"])
    ) == [(2, 641, 2, None)]
    with pytest.raises(AnalysisException, match="heat"):
        exploration.run_sql(dumps, "posts", sql, f"{tmp_path}/out")
    assert read_table(
        spark, f"{tmp_path}/out", "answer"
    ).count() == 1 and not spark.catalog.tableExists("posts")


@pytest.mark.parametrize(
    ("lines", "report"),
    [
        ([], []),
        (["{}", "[]"], [(None, None, 1, 0, 0, None, None, None)]),
        (
            [
                '{"subreddit": "A", "edited": "no", "ups": "NaN", "media": 7}',
                '{"subreddit": "a", "media": {"width": 3}}',
                '{"subreddit": "a", "edited": 0.5, "ups": 4, "heat": [1], "score_hidden": true, "UPS": 9}',
            ],
            [("a", None, 3, 1, 1, 4.0, None, 3.0)],
        ),
    ],
    ids=["no_lines", "no_fields", "drifting_fields"],
)
def test_load_and_editing_report_handle_empty_dumps_and_schema_drift(
    spark, tmp_path, lines, report
):
    dumps = create_dump_files(spark, tmp_path, lines)
    output_dir = f"{tmp_path}/out"
    documents = [
        document for document in map(json.loads, lines) if isinstance(document, dict)
    ]
    assert collect_sorted_rows(
        exploration.load_typed(dumps, output_dir).fields
    ) == sorted(reference_infer_fields(documents))
    result_df = exploration.run_sql(
        dumps,
        "dumped_comments",
        ingest.EDITING_REPORT,
        output_dir,
        ingest.EDITING_REPORT_FIELDS,
    )
    assert collect_sorted_rows(result_df) == report
