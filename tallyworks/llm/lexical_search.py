"""Exact top-k document retrieval with BM25 ranking.

The corpus is scanned once to build a sharded inverted index with a few thousand documents per shard. Spark
aggregates the shard statistics and weights the query terms. Queries then run against the shards in bounded blocks,
and `presence_masks` scores only the documents that can still reach the top k. Postings are never shuffled, so neither
very common terms nor heavily duplicated documents cause a hot key; each task emits at most `k` rows per query.

`search` indexes only the terms in its queries. `SearchIndex` stores all terms, for queries not known in advance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    offsets_to_segment_ids,
    concat_ranges,
    segment_value_counts,
)
from tallyworks.llm.bloom import BloomFilter
from tallyworks.llm.presence_masks import TermBitmaps
from tallyworks.llm.words import Words, hash_strings
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import top_k, with_exclusive_prefix_sum
from tallyworks.operators.sizing import fits_broadcast
from tallyworks.sources.versioned import VersionedTable
from tallyworks.sources.workspace import materialize, new_temp_path

RESULTS_PER_QUERY = 10
# A shard is flushed once it reaches this many documents or postings.
SHARD_DOCUMENTS = 4096
SHARD_POSTINGS = 500_000
# Limit on the total terms in the query block sent to each task. A block may exceed it by at most one query.
TERMS_PER_BLOCK = 100_000

_ITEM_TYPE = "struct<item_id: long, digest: long>"
_RESULT_SCHEMA = f"item {_ITEM_TYPE}, doc_id long, score long"
_SHARD_SCHEMA = """doc_ids array<long>, lengths array<long>, terms array<string>, holders array<long>,
    places binary, counts binary"""
_POSTING_TYPE = "<i4"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores do not depend on summation order. k1 is given in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 is at least 0, and b lies between 0 and 100 percent")

    def weight(self, holders: Column, num_docs: int) -> Column:
        """Return the IDF, in thousandths, of a term with document frequency `holders`."""
        return F.floor(1000 * F.log(F.lit(2.0 * num_docs + 2) / (2 * holders + 1)))

    def length_norms(self, lengths: list[int], num_docs: int, words: int) -> np.ndarray:
        """Return 1 - b + b * length / mean length, in percent. Uses Python ints, as the product can overflow int64."""
        return np.array(
            [
                100 - self.b_percent + self.b_percent * length * num_docs // words
                for length in lengths
            ]
        )

    def impacts(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, count / (count + k1 * norm), in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_norms)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = RESULTS_PER_QUERY,
    scorer: Bm25 = Bm25(),
) -> DataFrame:
    """Return `item_id, rank, doc_id, score` for the top `k` positive-scoring documents per query (`item_id, text`).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Terms are deduplicated
    within each query. Ties are broken by ascending id, nulls last. `docs` is not deduplicated, so duplicate rows are
    ranked separately. Duplicate queries are answered once, and an id with two different texts gets two rankings.
    Texts that are null or have no terms match nothing and are excluded from the statistics. Texts are never
    truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    query_terms = materialize(_query_terms(queries))
    return _rank_documents(
        query_terms,
        materialize(_build_shards(docs, BloomFilter.of(query_terms))),
        k,
        scorer,
    )


class SearchIndex:
    """A sharded inverted index stored in a folder shared by all executors. Concurrent writers are not supported.

    The corpus consists of named segments, such as crawls. Shards store counts rather than scores, so a segment can
    be replaced without rewriting the others, and every search uses corpus-wide statistics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def put(self, segment: str, docs: DataFrame) -> None:
        """Index `docs`, overwriting the segment's previous contents. Safe to interrupt and retry."""
        VersionedTable(self._spark, self._folder, label=segment).replace(
            _build_shards(docs, BloomFilter.full()), [segment]
        )

    def search(
        self, queries: DataFrame, k: int = RESULTS_PER_QUERY, scorer: Bm25 = Bm25()
    ) -> DataFrame:
        """Search all segments without rescanning the texts. Matches the module-level `search`, edge cases included."""
        shards = VersionedTable(self._spark, self._folder, schema=_SHARD_SCHEMA).read()
        return _rank_documents(materialize(_query_terms(queries)), shards, k, scorer)


def _rank_documents(
    query_terms: DataFrame, shards: DataFrame, k: int, scorer: Bm25
) -> DataFrame:
    if k < 1:
        raise ValueError("a search returns at least one document per query")
    spark = shards.sparkSession
    length = F.col("length")
    doc_lengths = shards.select(F.explode("lengths").alias("length"))
    num_docs, num_words = doc_lengths.agg(F.count_if(length > 0), F.sum(length)).first()

    results = VersionedTable(
        spark, new_temp_path(spark, "found"), schema=_RESULT_SCHEMA
    )
    for block in _iter_query_blocks(
        _weight_query_terms(
            query_terms, shards, scorer.weight(F.sum("holders"), num_docs)
        )
    ):
        results.append(
            _top_k_per_query(
                _search_shards(shards, block, k, scorer, num_docs, num_words), k
            )
        )
    if not results.version:
        return spark.createDataFrame(
            [], "item_id long, rank int, doc_id long, score long"
        )
    return results.read().select(
        "item.item_id", F.col("rank").cast("int"), "doc_id", "score"
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    """Return an `item, term, hash` row for each distinct term of each distinct query."""

    def extract_terms(batch: pa.RecordBatch) -> corpus.Columns:
        words = Words.ascii_folded(batch["text"])
        rows, codes, _ = segment_value_counts(
            words.codes, offsets_to_segment_ids(words.bounds)
        )
        hashes = hash_strings(words.vocabulary).view(np.int64)
        return {
            "item": batch["item"].take(rows),
            "term": words.vocabulary.take(codes),
            "hash": hashes[codes],
        }

    query_key = F.struct(
        F.col("item_id").cast("long").alias("item_id"),
        F.xxhash64("text").alias("digest"),
    )
    distinct_queries = queries.select(query_key.alias("item"), corpus.text()).distinct()
    return corpus.map_texts(
        distinct_queries, extract_terms, f"item {_ITEM_TYPE}, term string, hash long"
    )


def _build_shards(docs: DataFrame, term_filter: BloomFilter) -> DataFrame:
    """Build one row per shard, indexing the terms that pass `term_filter`. Term i has `holders[i]` postings."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        documents, postings = [], []
        for batch in corpus.text_slices(batches):
            words = Words.ascii_folded(batch["text"])
            postings.append(
                _build_postings(
                    words, term_filter, first_place=sum(map(len, documents))
                )
            )
            documents.append(
                pa.table({"doc_id": batch["doc_id"].to_pylist(), "length": words.sizes})
            )
            if (
                sum(map(len, documents)) >= SHARD_DOCUMENTS
                or sum(map(len, postings)) >= SHARD_POSTINGS
            ):
                yield _build_shard(documents, postings)
                documents, postings = [], []
        if documents:
            yield _build_shard(documents, postings)

    return corpus.map_batches(
        docs.select(corpus.doc_id(), corpus.text()), index_partition, _SHARD_SCHEMA
    )


def _build_postings(
    words: Words, term_filter: BloomFilter, first_place: int
) -> pa.Table:
    is_indexed = term_filter.may_hold(hash_strings(words.vocabulary))
    mask = is_indexed[words.codes]
    codes, doc_indices, counts = segment_value_counts(
        offsets_to_segment_ids(words.bounds)[mask],
        sizes_to_offsets(is_indexed)[words.codes[mask]],
    )
    terms = pa.DictionaryArray.from_arrays(codes, words.vocabulary.filter(is_indexed))
    return pa.table(
        {"term": terms, "place": doc_indices + first_place, "count": counts}
    )


def _build_shard(documents: list[pa.Table], postings: list[pa.Table]) -> corpus.Columns:
    all_docs = pa.concat_tables(documents, promote_options="default")
    all_postings = pa.concat_tables(postings)
    terms = all_postings["term"].unify_dictionaries().combine_chunks()
    codes = terms.indices.to_numpy()
    term_order = np.argsort(codes, kind="stable")
    return {
        "doc_ids": [all_docs["doc_id"].to_pylist()],
        "lengths": [all_docs["length"].to_numpy()],
        "terms": [terms.dictionary.to_pylist()],
        "holders": [np.bincount(codes)],
        "places": [
            all_postings["place"].to_numpy()[term_order].astype(_POSTING_TYPE).tobytes()
        ],
        "counts": [
            all_postings["count"].to_numpy()[term_order].astype(_POSTING_TYPE).tobytes()
        ],
    }


def _weight_query_terms(
    query_terms: DataFrame, shards: DataFrame, weight: Column
) -> DataFrame:
    """Return `item, terms, weights` for queries with at least one indexed term of positive weight."""
    doc_freqs = shards.select(
        F.inline(F.arrays_zip(F.col("terms").alias("term"), "holders"))
    )
    if fits_broadcast(query_terms):
        doc_freqs = doc_freqs.join(
            F.broadcast(query_terms.select("term")), "term", "semi"
        )
    weights = materialize(
        doc_freqs.groupBy("term").agg(weight.alias("weight")).filter("weight > 0")
    )
    by_query = lookup_join(query_terms, weights, ["term"]).groupBy("item")
    weighted_queries = by_query.agg(
        F.collect_list(F.struct("term", "weight")).alias("pairs")
    )
    return weighted_queries.select(
        "item",
        F.col("pairs.term").alias("terms"),
        F.col("pairs.weight").alias("weights"),
    )


def _iter_query_blocks(queries: DataFrame) -> Iterator[pa.Table]:
    with_offsets = with_exclusive_prefix_sum(
        queries.withColumn("size", F.size("terms")), ["item"], "size", "before"
    )
    with_block_ids = materialize(
        with_offsets.withColumn("block", F.floor(F.col("before") / TERMS_PER_BLOCK))
    )
    for (block_id,) in with_block_ids.select("block").distinct().collect():
        yield with_block_ids.filter(F.col("block") == block_id).select(
            *queries.columns
        ).toArrow()


def _search_shards(
    shards: DataFrame, block: pa.Table, k: int, scorer: Bm25, num_docs: int, words: int
) -> DataFrame:
    """Return each task's top `k` rows per query. The running top k sets the pruning threshold for the next shard."""
    query_terms = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
    codes, (weights, offsets) = query_terms.indices.to_numpy(), from_lists(
        block["weights"]
    )
    query_keys = block["item"].combine_chunks()

    def load_shard(shard: pa.StructScalar) -> tuple[TermBitmaps, np.ndarray]:
        """Return bitmaps for the block's terms, and the bitmap index of each query term (-1 if not in the shard)."""
        term_ids = (
            pc.index_in(query_terms.dictionary, shard["terms"].values)
            .fill_null(-1)
            .to_numpy()
        )
        matched_ids = term_ids[term_ids >= 0]
        doc_freqs = shard["holders"].values.to_numpy()
        posting_indices = concat_ranges(
            sizes_to_offsets(doc_freqs)[matched_ids], doc_freqs[matched_ids]
        )
        doc_indices, term_freqs = (
            np.frombuffer(shard[name].as_buffer(), _POSTING_TYPE)[
                posting_indices
            ].astype(np.int64)
            for name in ("places", "counts")
        )
        norms = scorer.length_norms(shard["lengths"].as_py(), num_docs, words)
        impacts = scorer.impacts(term_freqs, norms[doc_indices])
        bitmaps = TermBitmaps.of(
            doc_indices, impacts, sizes_to_offsets(doc_freqs[matched_ids]), len(norms)
        )
        return bitmaps, np.where(term_ids >= 0, np.cumsum(term_ids >= 0) - 1, -1)[codes]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        # Running top k per query, stored as (-score, id is null, id) so that ascending order is rank order.
        top_hits = [np.zeros((0, 3), np.int64)] * len(query_keys)
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            (bitmaps, terms), doc_ids = load_shard(shard), shard["doc_ids"].values
            tiebreakers = np.column_stack(
                [np.asarray(doc_ids.is_null()), doc_ids.fill_null(0).to_numpy()]
            )
            for query, (start, stop) in enumerate(pairwise(offsets)):
                matched = start + np.flatnonzero(terms[start:stop] >= 0)
                if len(matched):
                    candidates, scores = bitmaps.contenders(
                        terms[matched], weights[matched], k, -top_hits[query][:, 0]
                    )
                    hits = np.concatenate(
                        [
                            top_hits[query],
                            np.column_stack([-scores, tiebreakers[candidates]]),
                        ]
                    )
                    top_hits[query] = hits[np.lexsort(hits.T[::-1])[:k]]
        scores, id_is_null, doc_ids = np.concatenate(top_hits).T
        query = np.repeat(np.arange(len(query_keys)), list(map(len, top_hits)))
        yield {
            "item": query_keys.take(query),
            "doc_id": pa.array(doc_ids, mask=id_is_null == 1),
            "score": -scores,
        }

    return corpus.map_batches(shards, search_partition, _RESULT_SCHEMA)


def _top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    return top_k(
        results, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
    )
