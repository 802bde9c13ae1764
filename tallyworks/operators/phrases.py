"""Bigram frequencies and word co-occurrence within comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import text
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import with_sort_key
from tallyworks.operators.pairs import generate_pairs
from tallyworks.operators.sizing import materialize_for_join
from tallyworks.operators.words import count_bodies, drop_stop_words
from tallyworks.sources.workspace import materialize

# Stop word lists up to this size are inlined in an expression. Longer lists use a join, with the same result.
INLINE_STOP_WORDS = 10_000


def find_frequent_bigrams(
    comments: DataFrame, stop_words: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return bigrams occurring at least `min_count` times across distinct texts. `lift` is 1 for independent words."""
    bigram_count = F.greatest(F.size("words") - 1, F.lit(0))
    first_words = F.slice("words", 1, bigram_count)
    second_words = F.slice("words", 2, bigram_count)
    bigrams = F.arrays_zip(
        first_words.alias("first_word"), second_words.alias("second_word")
    )
    counts = materialize(
        _kept_words(comments, stop_words)
        .select(F.inline(bigrams))
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("n"))
    )
    frequent = counts.filter(F.col("n") >= min_count)
    for word_col in ("first_word", "second_word"):
        totals = materialize_for_join(
            counts.groupBy(word_col).agg(
                F.sum("n").cast("double").alias(f"n_{word_col}")
            )
        )
        frequent = lookup_join(frequent, totals, [word_col])
    expected_count = (
        F.col("n_first_word") * F.col("n_second_word") / counts.agg(F.sum("n")).scalar()
    )
    return frequent.select(
        "first_word", "second_word", "n", (F.col("n") / expected_count).alias("lift")
    )


def count_word_cooccurrences(
    comments: DataFrame, stop_words: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return word pairs that co-occur in at least `min_count` distinct texts, with each word's document frequency.

    Words that appear in fewer than `min_count` texts cannot form such a pair, so they are pruned first.
    """
    texts = _assign_text_ids(comments, F.array_distinct(text.words(F.col("body"))))
    tokens = texts.withColumn("breadth", F.size("words")).select(
        "text_no", "breadth", F.explode("words").alias("word")
    )
    vocabulary = (
        tokens.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    vocabulary = with_sort_key(
        drop_stop_words(vocabulary, stop_words), ["word"], "item"
    )

    pairs = generate_pairs(
        lookup_join(tokens, vocabulary, ["word"]),
        "text_no",
        F.col("item"),
        F.col("breadth"),
    )
    pairs = materialize(
        pairs.groupBy("a", "b")
        .agg(F.count("*").alias("n_both"))
        .filter(F.col("n_both") >= min_count)
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            vocabulary.select("item", "word", "n").toDF(
                side, f"word_{side}", f"n_{side}"
            ),
            [side],
        )
    return pairs.select("word_a", "word_b", "n_both", "n_a", "n_b")


def _assign_text_ids(comments: DataFrame, words: Column) -> DataFrame:
    """Give each distinct text a unique ID, even if its tokens match another's. Materialize to keep the IDs stable."""
    text_id = F.monotonically_increasing_id().alias("text_no")
    return materialize(count_bodies(comments, []).select(text_id, words.alias("words")))


def _kept_words(comments: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize each distinct text into a `words` array, removing stop words and preserving order."""
    stop_list = [
        word
        for (word,) in stop_words.select("word").dropna().take(INLINE_STOP_WORDS + 1)
    ]
    if len(stop_list) <= INLINE_STOP_WORDS:
        return count_bodies(comments, []).select(
            text.tokenize_without_stop_words(F.col("body"), stop_list).alias("words")
        )
    texts = _assign_text_ids(comments, text.words(F.col("body")))
    tokens = drop_stop_words(
        texts.select("text_no", F.posexplode("words").alias("place", "word")),
        stop_words,
    )
    return tokens.groupBy("text_no").agg(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words")
    )
