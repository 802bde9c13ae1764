"""Test that skew-aware operators, which spread hot keys across tasks, match their naive equivalents."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworks.operators import audiences, components, pairs, phrases, sizing
from tallyworks.operators.joins import (
    Salting,
    lookup_join,
    product_join,
    repeated_lookup,
)
from tallyworks.operators.ordering import (
    forward_fill,
    number_rows,
    top_k,
    with_exclusive_prefix_sum,
    with_sort_key,
)
from tallyworks.operators.threads import compute_thread_depth
from tallyworks.plans import charts_sql, ingest, ingest_sql, inputs, words, words_sql
from tests.compare import assert_matches_sql, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and some have a null key."""
    row_id = F.col("id")
    return spark.range(4000).select(
        "id", F.when(row_id % 2 == 0, 0).when(row_id % 97 > 0, row_id % 97).alias("key")
    )


def compute_max_partition_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, facts, how):
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert collect_sorted_rows(
        lookup_join(facts, lookup_df, ["key"], how, piece=50)
    ) == collect_sorted_rows(facts.join(lookup_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(spark, facts):
    assert (
        compute_max_partition_share(
            lookup_join(facts, spark.range(97).toDF("key"), ["key"], piece=50)
        )
        < 0.25
    )


def test_tiled_product_join_matches_plain_join_and_balances_partitions(facts):
    left_df = facts.filter("id < 300")
    right_df = facts.filter("id < 200").toDF("other", "key")
    joined_df = product_join(left_df, right_df, ["key"], piece=200)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert compute_max_partition_share(joined_df) < 0.25


def test_salting_rejects_join_key_types_that_hash_differently(spark, facts):
    int_keys_df = spark.range(3).select(F.col("id").cast("int").alias("key"))
    with pytest.raises(TypeError):
        Salting.for_lookups(facts, ["key"], piece=50).join(facts, int_keys_df)


def test_repeated_lookup_shuffles_only_the_lookup_table(spark, facts):
    lookup_df = spark.range(50).select((F.col("id") + 1).alias("key"))
    with repeated_lookup(facts, ["key"]) as join:
        assert collect_sorted_rows(join(lookup_df)) == collect_sorted_rows(
            facts.join(lookup_df, "key")
        )
        plan = join(lookup_df)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_number_rows_and_top_k_match_window_function(facts, groups):
    order_by = [(F.col("id") % 7).desc(), "id"]
    expected_df = facts.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    assert collect_sorted_rows(
        number_rows(facts, groups, order_by)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        top_k(facts, groups, order_by, 1500)
    ) == collect_sorted_rows(expected_df.filter("pos <= 1500"))


def test_sort_keys_are_strictly_increasing(facts):
    keys = [
        key
        for _, key in collect_sorted_rows(
            with_sort_key(facts, ["id"], "sort_key"), "id", "sort_key"
        )
    ]
    assert keys == sorted(set(keys))


def test_forward_fill_matches_window_function(facts):
    sparse_df = facts.withColumn(
        "value", F.when(F.col("id").isin(10, 11, 3000), F.col("id"))
    )
    expected_df = sparse_df.withColumn(
        "value",
        F.last("value", ignorenulls=True).over(Window.partitionBy("key").orderBy("id")),
    )
    assert collect_sorted_rows(
        forward_fill(sparse_df, ["key"], ["id"], "value")
    ) == collect_sorted_rows(expected_df)


def test_explode_range_spreads_large_range_across_partitions(spark):
    numbers_df = sizing.explode_range(
        spark.range(40_000, 40_001), F.col("id"), "number"
    )
    assert collect_sorted_rows(numbers_df, "number") == [
        (number,) for number in range(1, 40_001)
    ]
    assert compute_max_partition_share(numbers_df) < 0.25


def test_exclusive_prefix_sum_matches_window_function(facts):
    order_by = [F.col("id") % 7, "id"]
    expected_df = facts.withColumn(
        "before", F.sum("id").over(Window.orderBy(*order_by)) - F.col("id")
    )
    assert collect_sorted_rows(
        with_exclusive_prefix_sum(facts, order_by, "id", "before")
    ) == collect_sorted_rows(expected_df)


def test_connected_components_merges_chains_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BATCH", 7)
    edges_df = spark.range(90).selectExpr("id % 2 AS graph", "id AS a", "id + 6 AS b")
    actual = collect_sorted_rows(components.connected_components(edges_df, ["graph"]))
    assert [(graph, node) for graph, node, _ in actual] == sorted(
        (node % 2, node) for node in range(96)
    )
    assert all(node % 6 == component % 6 for _, node, component in actual)
    assert len({component for *_, component in actual}) == 6


def test_pairs_from_large_groups_are_generated_once_in_balanced_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "MEMBERS_PER_BLOCK", 8)
    group_size = F.when(F.col("author") == 0, 300).otherwise(40)
    members_df = (
        spark.range(30)
        .toDF("author")
        .withColumn("item", F.explode(F.sequence(F.lit(1), group_size)))
    )
    pairs_df = pairs.generate_pairs(members_df, "author", F.col("item"), group_size)
    expected = [(a, b, 30 if b <= 40 else 1) for a, b in combinations(range(1, 301), 2)]
    assert collect_sorted_rows(pairs_df.groupBy("a", "b").count()) == expected
    assert compute_max_partition_share(pairs_df) < 0.25


def test_frequent_phrases_with_too_many_stop_words_to_inline(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(phrases, "INLINE_STOP_WORDS", 1)
    assert_matches_sql(
        words.frequent_phrases(spark, awkward_dir),
        awkward_dir,
        words_sql.FREQUENT_PHRASES,
    )


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(pairs, "MEMBERS_PER_BLOCK", 5)


@pytest.mark.usefixtures("tiny_blocks")
class TestOverlapsInManyPieces:
    def test_word_cooccurrence(self, spark, awkward_dir):
        assert_matches_sql(
            words.word_cooccurrence(spark, awkward_dir),
            awkward_dir,
            words_sql.WORD_COOCCURRENCE,
        )

    def test_day_vocabulary_similarity(self, spark, awkward_dir):
        result_df = words.day_vocabulary_similarity(spark, awkward_dir)
        assert_matches_sql(result_df, awkward_dir, words_sql.DAY_VOCABULARY_SIMILARITY)

    @pytest.mark.parametrize("wide", [2, 12])
    def test_audience_overlap_with_many_high_fanout_authors(
        self, spark, small_dir, wide
    ):
        result_df = audiences.compute_audience_overlap(
            inputs.comments(spark, small_dir), wide=wide
        )
        assert_matches_sql(result_df, small_dir, charts_sql.COMMUNITY_AUDIENCE_OVERLAP)


def test_audience_overlap_for_communities_sharing_only_bots(spark):
    rng = random.Random(3)
    members = [(f"c{index:03}", "bot") for index in range(300)]
    members += [
        (f"c{rng.randrange(300):03}", rng.choice(["bot2", f"user{rng.randrange(40)}"]))
        for _ in range(200)
    ]
    members += [
        (f"c{index:03}", f"wide{bot}")
        for bot in range(30)
        for index in rng.sample(range(120), 60)
    ]
    audience = defaultdict(set)
    for community, author in members:
        audience[community].add(author)
    expected = []
    for community in sorted(audience):
        ranked = sorted(
            (-len(audience[community] & audience[other]), other)
            for other in audience.keys() - {community}
        )
        expected += [
            (community, pos, other, -neg_overlap)
            for pos, (neg_overlap, other) in enumerate(ranked[:5], 1)
        ]

    result_df = audiences.compute_audience_overlap(
        spark.createDataFrame(members, "subreddit string, author string"), wide=50
    )
    assert (
        collect_sorted_rows(
            result_df, "community", "pos", "other_community", "n_shared"
        )
        == expected
    )


def test_thread_depth_resolves_reply_chains_across_batches(spark, awkward_dir):
    assert_matches_sql(
        ingest.thread_depth(spark, awkward_dir), awkward_dir, ingest_sql.THREAD_DEPTH
    )


def test_thread_depth_handles_deep_chain_and_cycle_across_threads(spark):
    chain = [
        (f"c{depth}", f"t1_c{depth - 1}" if depth else "t3_top") for depth in range(40)
    ]
    cycle = [("x", "t1_y"), ("y", "t1_x"), ("z", "t1_x")]
    comments_df = spark.createDataFrame(chain + cycle, "id string, parent_id string")
    result_df = compute_thread_depth(
        comments_df.withColumns({"retrieved_on": F.lit(1), "link_id": F.md5("id")})
    )
    expected = [(f"c{depth}", "c0", depth, False) for depth in range(40)] + [
        (name, None, None, True) for name in "xyz"
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)
