"""Author overlap between communities.

An author active in a million communities, such as a bot, generates 10^12 community pairs. The result is exact
without enumerating them. Communities with the same set of these high-degree ("wide") authors form a group
(the `circle` column), and shared wide authors are counted per pair of groups. Candidates sharing only wide
authors tie within a group, so only the first few of each group by name can appear in any top-k result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.comments import with_community, known_author
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import top_k, with_sort_key
from tallyworks.operators.pairs import symmetrise_pairs, generate_pairs
from tallyworks.sources.workspace import materialize

WIDE_AUTHOR_COMMUNITIES = 2000


def compute_audience_overlap(
    comments: DataFrame, size: int = 5, wide: int = WIDE_AUTHOR_COMMUNITIES
) -> DataFrame:
    """Return each community's top `size` neighbours by shared author count, with the Jaccard index.

    Authors active in at least `wide` communities are treated as wide; the threshold only affects performance.
    """
    comment_authors = (
        with_community(comments)
        .select("community", known_author().alias("author"))
        .dropna()
    )
    members = materialize(comment_authors.distinct())
    authors = materialize(
        members.groupBy("author")
        .agg(F.count("*").alias("breadth"))
        .filter(F.col("breadth") > 1)
    )
    is_wide = F.col("breadth") >= wide
    members = materialize(
        lookup_join(members, authors, ["author"], "left").withColumn("is_wide", is_wide)
    )
    communities = _build_community_index(members)
    edges = lookup_join(
        members.filter(F.col("breadth") > 1), communities, ["community"]
    )

    shared_counts = symmetrise_pairs(
        _count_shared_authors(edges.filter(~F.col("is_wide")), "item"), "item", "other"
    )
    if not authors.filter(is_wide).isEmpty():
        shared_counts = _with_wide_authors(
            materialize(shared_counts), edges.filter("is_wide"), communities, size
        )
    top_pairs = materialize(
        top_k(shared_counts, ["item"], [F.desc("n_shared"), "other"], size)
    )

    names = communities.select("item", "community", "audience")
    top_pairs = lookup_join(
        top_pairs.join(names, "item"),
        names.toDF("other", "other_community", "other_audience"),
        ["other"],
    )
    jaccard = F.col("n_shared") / (
        F.col("audience") + F.col("other_audience") - F.col("n_shared")
    )
    return top_pairs.select(
        "community", "pos", "other_community", "n_shared", jaccard.alias("jaccard")
    )


def _build_community_index(members: DataFrame) -> DataFrame:
    """Return each community's `audience` size, a name-ordered sort key `item`, and a 128-bit digest of its wide authors."""
    hash_parts = (
        F.bit_xor(F.when(F.col("is_wide"), F.xxhash64(F.lit(salt), "author"))).alias(
            f"half_{salt}"
        )
        for salt in (0, 1)
    )
    digest = F.when(F.bool_or("is_wide"), F.struct(*hash_parts))
    totals = members.groupBy("community").agg(
        F.count("*").alias("audience"), digest.alias("digest")
    )
    return with_sort_key(totals, ["community"], "item")


def _count_shared_authors(edges: DataFrame, key: str) -> DataFrame:
    pairs = generate_pairs(edges, "author", F.col(key), F.col("breadth"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_shared"))


def _with_wide_authors(
    non_wide_counts: DataFrame, wide_edges: DataFrame, communities: DataFrame, size: int
) -> DataFrame:
    """Add wide authors to the pair counts, and include the top candidate pairs that share only wide authors."""
    with_digest = communities.filter("digest IS NOT NULL")
    first_members = top_k(with_digest, ["digest"], ["item"], size + 1).groupBy("digest")
    groups = materialize(
        first_members.agg(
            F.min("item").alias("circle"), F.collect_list("item").alias("firsts")
        )
    )
    group_lookup = materialize(
        lookup_join(with_digest, groups.drop("firsts"), ["digest"]).select(
            "item", "circle"
        )
    )

    # A group's first community serves as its ID and representative, as all members have the same wide authors.
    edges = wide_edges.selectExpr("item AS circle", "author")
    edges = materialize(lookup_join(edges, groups.select("circle"), ["circle"]))
    author_degrees = materialize(
        edges.groupBy("author").agg(F.count("*").alias("breadth"))
    )
    within_group = edges.groupBy("circle").count().select("circle", "circle", "count")
    between_groups = _count_shared_authors(
        lookup_join(edges, author_degrees, ["author"]), "circle"
    )
    overlaps = symmetrise_pairs(between_groups, "circle", "other_circle").union(
        within_group
    )
    overlaps = materialize(overlaps.withColumnRenamed("n_shared", "n_wide"))

    nearest_groups = materialize(
        top_k(overlaps, ["circle"], [F.desc("n_wide"), "other_circle"], size + 1)
    )
    candidates = lookup_join(
        nearest_groups,
        groups.selectExpr("circle AS other_circle", "firsts"),
        ["other_circle"],
    )
    candidates = candidates.select(
        "circle", "n_wide", F.explode("firsts").alias("other")
    )
    top_candidates = top_k(
        candidates, ["circle"], [F.desc("n_wide"), "other"], size + 1
    )
    neighbours = materialize(
        top_candidates.groupBy("circle").agg(F.collect_list("other").alias("others"))
    )
    candidate_pairs = lookup_join(group_lookup, neighbours, ["circle"]).select(
        "item", F.explode("others").alias("other"), F.lit(0)
    )

    pairs = non_wide_counts.union(
        candidate_pairs.filter(F.col("item") != F.col("other"))
    ).groupBy("item", "other")
    pairs = materialize(pairs.agg(F.sum("n_shared").alias("n_shared")))
    for lookup in (group_lookup, group_lookup.toDF("other", "other_circle")):
        pairs = lookup_join(pairs, lookup, lookup.columns[:1], "left")
    pairs = lookup_join(
        materialize(pairs), overlaps, ["circle", "other_circle"], "left"
    )
    return pairs.select(
        "item", "other", (F.col("n_shared") + F.zeroifnull("n_wide")).alias("n_shared")
    )
