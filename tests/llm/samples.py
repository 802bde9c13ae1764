"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su ra ti vo pe da".split()
# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "score",
    "fingerprint",
    "spans",
    "keep",
    "ids",
    "word",
    "toxic",
    "pos",
    "_key",
    "count",
)


def generate_text(
    seed: int, num_words: int = 80, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


# Null, empty and blank texts, a duplicate row, an id with two texts, null ids, a long text and a long word.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(4)),
    (4, generate_text(4)),
    (5, generate_text(5)),
    (5, generate_text(55)),
    (None, generate_text(6)),
    (None, generate_text(66)),
    (7, generate_text(7, 70_000)),
    (8, "x" * 20_000),
    (9, "Ünï 😀 日本語 á \x00 İ"),
    (-10, "42"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    return spark.createDataFrame(table).coalesce(2)


def create_edge_case_documents_df(
    spark: SparkSession, extra_rows: Iterable[tuple[int | None, str | None]] = ()
) -> DataFrame:
    """Create documents from `EDGE_CASE_ROWS` and `extra_rows`, with null metadata and conflicting column names."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    extra_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in metadata_types.items()
    }
    extra_columns |= dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    return create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows]).withColumns(
        extra_columns
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(
    edges: Iterable[tuple[int, int]], nodes: Iterable[int]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using brute-force label propagation."""
    edges, labels = list(edges), {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
