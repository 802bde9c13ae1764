"""TF-IDF features for the toxicity scorer.

Terms are words and their stems, with one dimension per term. Under plain TF-IDF, nearest neighbours would match on
topic rather than tone, so terms that are not associated with toxicity in the labelled texts are down-weighted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_value_counts,
)
from tallyworks.llm.block_max import Vectors
from tallyworks.llm.words import Words

STEM_LENGTH = 5
STEM_MARKER = "*"
# A discriminative term must be more than this many times as common in toxic texts as in clean ones.
MIN_LIFT = 2
BASE_TERM_WEIGHT = 0.05


@dataclass(frozen=True)
class TermCounts:
    """Sparse term counts for a batch, sorted by text.

    The term `spellings[terms[i]]` occurs `counts[i]` times in text `texts[i]`.
    """

    spellings: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        words = Words.normalised(texts)
        has_stem = pc.utf8_length(words.vocabulary).to_numpy() >= STEM_LENGTH
        stems = pc.utf8_replace_slice(
            words.vocabulary.filter(has_stem), STEM_LENGTH, 2**31 - 1, STEM_MARKER
        )
        stems = stems.dictionary_encode()
        token_has_stem = has_stem[words.codes]
        text_ids = offsets_to_segment_ids(words.bounds)
        stem_codes = (
            len(words.vocabulary)
            + stems.indices.to_numpy()[
                sizes_to_offsets(has_stem)[words.codes[token_has_stem]]
            ]
        )
        value_counts = segment_value_counts(
            np.append(words.codes, stem_codes),
            np.append(text_ids, text_ids[token_has_stem]),
        )
        return cls(
            pa.concat_arrays([words.vocabulary, stems.dictionary]), *value_counts
        )

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each entry's term in `vocabulary`, or `len(vocabulary)` if it is missing."""
        return (
            pc.index_in(self.spellings, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()[self.terms]
        )


@dataclass(frozen=True)
class TermSpace:
    """The vocabulary of the examples (`terms`) and each term's idf times emphasis (`factors`).

    The idf is 1 + ln((1 + document count) / (1 + document frequency)), over the whole corpus. `factors` ends with
    an extra entry for out-of-vocabulary terms. These match nothing but still contribute to the vector norm,
    weighted as non-discriminative terms that occur in no other text.
    """

    terms: pa.Array
    is_telling: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, examples: DataFrame) -> "TermSpace":
        """Fit on the corpus and `examples`, a materialized `toxic, text` table of bounded size."""
        term_weights = _compute_term_weights(examples).toArrow().sort_by("term")
        terms = term_weights["term"].combine_chunks().cast(pa.large_string())
        emphases = np.append(term_weights["emphasis"].to_numpy(), 0)
        idf = 1 + np.log(
            (1 + docs.count())
            / (1 + np.append(_count_document_frequencies(docs, terms), 0))
        )
        return cls(terms, emphases > 0, idf * emphases.clip(min=BASE_TERM_WEIGHT))

    def vectors(self, texts: pa.Array) -> Vectors:
        """Return sparse vectors weighted by (1 + ln count) * idf * emphasis.

        Vectors are L2-normalised before out-of-vocabulary terms are dropped.
        """
        term_counts = TermCounts.of(texts)
        term_ids = term_counts.places_in(self.terms)
        weights = (1 + np.log(term_counts.counts)) * self.factors[term_ids]
        in_vocabulary = term_ids < len(self.terms)
        weights /= np.sqrt(np.bincount(term_counts.texts, weights**2))[
            term_counts.texts
        ]
        return Vectors(
            term_ids[in_vocabulary],
            weights[in_vocabulary],
            sizes_to_offsets(
                np.bincount(term_counts.texts[in_vocabulary], minlength=len(texts))
            ),
        )


def _compute_term_weights(examples: DataFrame) -> DataFrame:
    """Return `term, emphasis` for every term in the examples. Emphasis is positive for terms that indicate toxicity.

    Association is measured by the log-likelihood ratio statistic G of term presence against the label. With more
    toxic texts, more terms could pass by chance, so the threshold is 2 ln(1 + n) for n toxic texts. The emphasis is
    sqrt((G - threshold) / G) * toxic / (toxic + clean + 1), where `toxic` and `clean` are the term's document
    frequencies in each class.
    """

    def count_terms_by_class(batch: pa.RecordBatch) -> corpus.Columns:
        term_counts = TermCounts.of(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        toxic = np.bincount(
            term_counts.terms[is_toxic[term_counts.texts]],
            minlength=len(term_counts.spellings),
        )
        return {
            "term": term_counts.spellings,
            "toxic": toxic,
            "clean": np.bincount(term_counts.terms) - toxic,
        }

    class_counts = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    total_toxic, total_clean = (F.lit(float(count)) for count in class_counts)
    partial_counts = corpus.map_texts(
        examples.select("toxic", "text"),
        count_terms_by_class,
        "term string, toxic long, clean long",
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    totals = partial_counts.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(total_toxic - toxic, total_clean - clean)
        - _log_likelihood(total_toxic, total_clean)
    )
    excess = g_statistic - 2 * F.log1p(total_toxic)
    is_discriminative = (toxic * total_clean > MIN_LIFT * clean * total_toxic) & (
        excess > 0
    )
    emphasis = F.when(
        is_discriminative, F.sqrt(excess / g_statistic) * toxic / (toxic + clean + 1)
    ).otherwise(0.0)
    return totals.select("term", emphasis.alias("emphasis"))


def _count_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in corpus.text_slices(batches):
            doc_freqs += np.bincount(
                TermCounts.of(batch["text"]).places_in(terms), minlength=len(doc_freqs)
            )
        term_ids = np.flatnonzero(doc_freqs[:-1])
        yield {"term": term_ids, "n": doc_freqs[term_ids]}

    partial_counts = corpus.map_batches(
        docs.select(corpus.text()), count_partition, "term long, n long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["term"].to_numpy(), totals["n"].to_numpy(), len(terms))


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of the label counts under their empirical class proportions."""

    def n_log_n(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n)).otherwise(0.0)

    return n_log_n(toxic) + n_log_n(clean) - n_log_n(toxic + clean)
