"""Pair generation for co-occurrence analysis, such as words in the same comment or communities with shared authors.

This is equivalent to multiplying a sparse item-by-context matrix by its transpose. Each context's members are grouped
into blocks of bounded size, and pairs are generated within and across blocks. This spreads a large context over many
tasks, produces only the upper triangle, and lets a downstream `groupBy` partially aggregate pairs before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import product_join
from tallyworks.operators.sizing import get_task_count
from tallyworks.sources.workspace import materialize

MEMBERS_PER_BLOCK = 256
BLOCK_PAIRS_PER_CHUNK = 16


def generate_pairs(
    rows: DataFrame, context_col: str, member: Column, context_size: Column
) -> DataFrame:
    """Return one row `a, b` with a < b for each pair of members in a context.

    Members must be unique within a context and may be structs. `context_size` is an upper bound on their count.
    """
    members = rows.select(
        F.col(context_col).alias("context"),
        member.alias("member"),
        context_size.alias("breadth"),
    )
    block_count = F.ceil(F.col("breadth") / MEMBERS_PER_BLOCK)
    block = F.pmod(F.xxhash64("member"), block_count).alias("block")
    is_split = (block_count > 1).alias("is_cut")
    blocks = members.groupBy("context", block, is_split).agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    blocks = materialize(blocks.filter(F.col("is_cut") | (F.size("members") > 1)))

    intra_block_pairs = (
        blocks.repartition(get_task_count(rows.sparkSession), "context", "block")
        .select("members", F.posexplode("members").alias("place", "b"))
        .select(F.explode(F.slice("members", 1, "place")).alias("a"), "b")
    )
    split_blocks = blocks.filter("is_cut").drop("is_cut")
    cross_block_pairs = (
        product_join(
            split_blocks,
            split_blocks.toDF("context", "other_block", "others"),
            ["context"],
            BLOCK_PAIRS_PER_CHUNK,
        )
        .filter(F.col("block") < F.col("other_block"))
        .select("others", F.explode("members").alias("one"))
        .select("one", F.explode("others").alias("other"))
    )
    return intra_block_pairs.union(
        cross_block_pairs.select(F.least("one", "other"), F.greatest("one", "other"))
    )


def symmetrise_pairs(
    pair_totals: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Emit each pair `a, b` and its totals in both directions, naming the pair columns `first_col` and `second_col`."""
    directions = [
        F.struct(F.col(src).alias(first_col), F.col(dst).alias(second_col))
        for src, dst in ("ab", "ba")
    ]
    return pair_totals.select(
        F.inline(F.array(*directions)), *pair_totals.drop("a", "b").columns
    )
