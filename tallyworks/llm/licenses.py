"""Licence detection. Each template compiles to a word-level automaton that requires its exact mandatory text."""

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.license_templates import CONFIDENCE_BY_KIND, TEMPLATES, Template
from tallyworks.llm.markup import Automaton, split_words


def detect_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return `doc_id, n_words, matches, labels, score` for every input row, including duplicates and null ids.

    Each match has its template's `label` and `kind`, zero-based word offsets `start` and `end` (exclusive), and the
    `values` captured by its replaceable regions. Matches from different templates may overlap; they are sorted by
    start, then by template order. `labels` are distinct and sorted, and `score` is the highest match confidence.
    A null or empty text has no words or matches and scores 0. No shuffle is required.
    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    automata = [
        (template, Automaton.compile(template.markup)) for template in templates
    ]
    keywords = frozenset().union(*(automaton.mandatory for _, automaton in automata))

    def find_matches(words: list[bytes]) -> list[dict]:
        doc_keywords = keywords.intersection(words)
        matches = [
            {"label": template.label, "kind": template.kind, **asdict(match)}
            for template, automaton in automata
            if automaton.mandatory <= doc_keywords
            for match in automaton.matches(words)
        ]
        return sorted(matches, key=lambda match: match["start"])

    def scan_batch(batch: pa.RecordBatch) -> corpus.Columns:
        words_per_doc = map(
            split_words, batch["text"].cast(pa.large_binary()).to_pylist()
        )
        word_counts, matches_per_doc = zip(
            *((len(words), find_matches(words)) for words in words_per_doc)
        )
        scores = [
            max((CONFIDENCE_BY_KIND[m["kind"]] for m in matches), default=0.0)
            for matches in matches_per_doc
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_words": word_counts,
            "matches": matches_per_doc,
            "score": scores,
        }

    schema = """doc_id long, n_words long, score double,
        matches array<struct<label: string, kind: string, start: long, end: long, values: map<string, string>>>"""
    results = corpus.map_texts(
        docs.select(corpus.doc_id(), corpus.text()), scan_batch, schema
    )
    return results.select(
        "doc_id",
        "n_words",
        "matches",
        distinct_labels(F.col("matches")).alias("labels"),
        "score",
    )


def distinct_labels(matches: Column) -> Column:
    return F.sort_array(F.array_distinct(matches["label"]))
