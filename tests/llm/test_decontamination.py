import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import bloom, decontamination, queries, queries_sql
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
    generate_text,
)


def reference_tokenize(text):
    return re.findall(r"[\u3041-\u9fff]|[^\W_\u3041-\u9fff]+", (text or "").lower())


def reference_find_leaks(docs, items):
    """Search every document for each item's word 5-grams, or for the whole item if it has fewer than five words."""
    docs, overlaps = [
        (doc_id, f" {' '.join(reference_tokenize(text))} ")
        for doc_id, text in set(docs)
    ], []
    for item_id, words in (
        (item_id, reference_tokenize(text))
        for item_id, text in set(items)
        if reference_tokenize(text)
    ):
        ngrams = {
            f" {' '.join(words[start : start + 5])} "
            for start in range(max(len(words) - 4, 1))
        }
        overlaps += [
            (doc_id, item_id, sum(ngram in doc for ngram in ngrams), len(ngrams))
            for doc_id, doc in docs
        ]
    return sort_rows(
        (*row, row[2] / row[3]) for row in overlaps if row[2] / row[3] >= 0.8
    )


def create_benchmark_df(spark, items):
    return (
        create_documents_df(spark, items)
        .withColumnRenamed("doc_id", "item_id")
        .withColumn("hash", F.lit("own"))
    )


def test_sketch_tolerates_max_missing_ngrams():
    sizes = np.arange(1, 5000)
    for threshold in (0.01, 0.5, 0.8, 0.9, 1.0):
        lengths, min_hits = decontamination.plan_sketches(sizes, threshold)
        max_missing = [
            np.count_nonzero(np.arange(size) / size >= threshold) for size in sizes
        ]
        assert (
            (1 <= min_hits) & (min_hits <= lengths - max_missing) & (lengths <= sizes)
        ).all()


@pytest.mark.parametrize(
    "filter_words", [bloom.MAX_WORDS, 1], ids=["roomy_filter", "full_filter"]
)
def test_partial_leaks_match_brute_force_across_item_sizes(
    spark, monkeypatch, as_if_large, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng, docs = random.Random(0), []
    items = [
        (item_id, generate_text(1000 + item_id, size))
        for item_id, size in enumerate([5, 6, 9, 14, 20, 37, 70, 300])
    ]
    for doc_id in range(160):
        words = items[doc_id % len(items)][1].split()
        excerpt = "\n".join(words[: round(len(words) * rng.uniform(0.7, 1.05))]).upper()
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 30, 900]))} “{excerpt}” {generate_text(500 + doc_id, 9)}",
            )
        )
    expected = reference_find_leaks(docs, items)
    assert 30 < len(expected) < 130 and 0.8 in {row[-1] for row in expected}
    assert (
        collect_sorted_rows(
            decontamination.find_leaks(
                create_documents_df(spark, docs), create_benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_finds_short_and_cjk_items_in_long_documents(spark, tmp_path):
    # The questions are synthetic test data.
    items = [
        "Jupiter",
        "largest planet",
        "Name the moon!",
        "name the largest planet",
        "太阳系中最大的行星叫什么名字？",
        "木星",
    ]
    excerpts = [
        "NAME the\nlargest planet?",
        "请问：太阳系中最大的行星叫什么名字呢",
        "是木星Jupiter吧",
        "name the moons, largest of planets",
    ]
    docs = [
        (doc_id, f"{generate_text(doc_id, 3000)} {text} {generate_text(9, 50)}")
        for doc_id, text in enumerate(excerpts)
    ]
    docs += [(4, "name the moon"), (5, "largest"), (6, "planet")]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    create_benchmark_df(spark, enumerate(items)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    leaks_df = queries.benchmark_leaks(spark, str(tmp_path))
    assert collect_sorted_rows(leaks_df) == reference_find_leaks(docs, enumerate(items))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (0, 1),
        (0, 3),
        (1, 4),
        (2, 0),
        (2, 5),
        (4, 2),
    ]
    assert_matches_sql(leaks_df, str(tmp_path), queries_sql.BENCHMARK_LEAKS)


def test_shared_instructions_do_not_generate_candidates(spark):
    instructions = generate_text(2000, 40)
    items = [
        (item_id, f"{instructions} {generate_text(1000 + item_id, 25)}")
        for item_id in range(60)
    ]
    _, sketches_df = decontamination.index_items(create_benchmark_df(spark, items))
    assert (
        sketches_df.groupBy("hash").count().agg(F.max("count")).first()[0]
        < decontamination.MIN_SHARING_ITEMS
    )

    # An item that is almost entirely instructions still matches every document that contains them.
    items.append((60, f"{instructions} ka"))
    docs = [
        (doc_id, f"{generate_text(doc_id)} {instructions}") for doc_id in range(30)
    ] + [(30, items[7][1])]
    expected = reference_find_leaks(docs, items)
    assert len(expected) == 32
    assert (
        collect_sorted_rows(
            decontamination.find_leaks(
                create_documents_df(spark, docs), create_benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_sample_data_matches_brute_force(spark, medium_dir):
    def read_rows(table, id_column):
        return [
            (row[id_column], row["text"])
            for row in pq.read_table(f"{medium_dir}/{table}.parquet").to_pylist()
        ]

    expected = reference_find_leaks(
        read_rows("documents", "doc_id"), read_rows("benchmark", "item_id")
    )
    assert (
        expected
        and collect_sorted_rows(queries.benchmark_leaks(spark, medium_dir)) == expected
    )


def test_edge_case_rows(spark):
    long_doc_suffix = " ".join(generate_text(7, 70_000).split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "ka"),
        (4, "42"),
        (5, generate_text(4, 20)),
        (5, generate_text(4, 20)),
        (None, generate_text(6, 20)),
    ]
    items += [(6, generate_text(55, 20)), (7, long_doc_suffix)]
    docs_df = create_edge_case_documents_df(spark)
    assert collect_sorted_rows(
        decontamination.find_leaks(docs_df, create_benchmark_df(spark, items))
    ) == reference_find_leaks(EDGE_CASE_ROWS, items)
    clean_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, items)
    )
    contaminated_texts = {
        "42",
        generate_text(4),
        generate_text(6),
        generate_text(55),
        generate_text(7, 70_000),
    }
    contaminated_texts |= {
        text for _, text in EDGE_CASE_ROWS if "ka" in reference_tokenize(text)
    }
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1))]
    assert decontamination.find_leaks(
        create_documents_df(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()
    assert (
        collect_sorted_rows(
            decontamination.drop_contaminated(
                create_documents_df(spark, rows), create_benchmark_df(spark, [])
            )
        )
        == rows
    )
