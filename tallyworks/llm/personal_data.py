"""Detect and redact personal data (PII) by bootstrapping context patterns from well-formed examples.

Seeds are email addresses, IP addresses, card numbers, phone numbers and access keys that pass strict validation,
plus any caller-supplied entities, such as a customer list. All other mentions of each seed are then matched too.

The words around each identifier-like token form patterns, giving a bipartite graph of patterns and distinct instances.
Spark scores the two sides alternately. A pattern's confidence for a kind is the fraction of its instances of that kind,
and an instance's confidence comes from the trusted patterns it occurs in. For example, `call me on _` finds phone
numbers in formats that no recognizer supports, and those reveal further patterns.

Three rules limit semantic drift. An instance must match the shape of a seed of its kind, so a date is never
labeled as a phone number. A short pattern such as `on _` is trusted only if the words before it vary. Among nested
patterns only the most confident one counts, since they represent the same evidence.
"""

import math
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus, identifiers, literals
from tallyworks.llm.arrays import sizes_to_offsets, to_lists
from tallyworks.llm.identifiers import Span
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import materialize

FORMAT_KINDS = ("email", "ip", "card", "phone")
SEED_KINDS = (*FORMAT_KINDS, "secret")
DISCOVERED_SUFFIX = "_like"

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. A trusted pattern needs `min_support` distinct instances of one kind and `min_confidence`.

    `doubt` is a pseudo-count of negative examples that penalizes patterns with low support. `decay` discounts
    confidence at each hop from the seeds to limit semantic drift.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    doubt: float = 2.0
    decay: float = 0.95


def find(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id, spans` for every row, including duplicates and rows with a null id.

    Each span has `kind`, `start` and an exclusive `end`, in code points. The kind is one of `SEED_KINDS`, suffixed with
    `_like` if the span was discovered, or repeats a `FORMAT_KINDS` seed in a position where validation fails. Spans are
    sorted by start, then in `SEED_KINDS` order, and may overlap. Null or empty text has no spans. Duplicate texts
    add no evidence. Texts are never truncated, other columns are ignored, and empty input returns no rows.

    `entities` is a `kind, text` table of additional seeds, of any size and shape and with custom kinds. Matching is
    case-insensitive and respects word boundaries. Rows with a null are ignored. An entity listed under several kinds
    gets the one that sorts first.
    """
    extracted = _extract_candidates(docs)
    all_spans = F.concat("seeds", F.coalesce("discovered", F.array().cast(_SPANS_TYPE)))
    joined = extracted.join(
        _find_discovered_spans(docs, extracted, config, entities), "key", "left"
    )
    return joined.select("key.doc_id", _sort_spans(all_spans).alias("spans"))


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Replace each span reported by `find` with a tag such as [EMAIL]. All rows are kept and null texts stay null."""

    def mask_texts(texts: pa.Array, discovered: pa.Array) -> list[str]:
        return [
            (
                identifiers.mask_spans(
                    text,
                    [
                        *identifiers.find_recognised_spans(text),
                        *(Span(**span) for span in extra_spans or ()),
                    ],
                )
                if extra_spans or identifiers.may_contain_identifier(text)
                else text
            )
            for text, extra_spans in zip(texts.to_pylist(), discovered.to_pylist())
        ]

    # Seed spans are recomputed during masking, so only the few discovered spans are joined, often by broadcast.
    key_col = corpus.unique_column_name()
    spans_col = corpus.unique_column_name()
    discovered = _find_discovered_spans(
        docs, _extract_candidates(docs), config, entities
    ).toDF(key_col, spans_col)
    redacted_text = F.when(
        F.col("text").isNotNull(),
        corpus.text_column(mask_texts, "string", F.col(spans_col)),
    )
    return (
        docs.join(discovered, corpus.row_key() == F.col(key_col), "left")
        .withColumn("text", redacted_text)
        .drop(key_col, spans_col)
    )


def learn_patterns(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Return `pattern, kind, confidence, support` for the final trusted patterns, so they can be reviewed."""
    return _bootstrap(_extract_candidates(docs), config, _prepare_entities(entities))[0]


def learn_instances(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Return `instance, kind, confidence` for the discovered instances. `instance` is a hash of the matched text."""
    return _bootstrap(_extract_candidates(docs), config, _prepare_entities(entities))[1]


def _hash_instance(spelling: str) -> bytes:
    return xxhash.xxh3_128_digest(spelling.lower().encode())


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """First pass: extract seeds and candidate instances. Both are hashed, so no table stores them in plaintext."""

    def build_mention(text: str, span: Span) -> tuple:
        span_text = text[span.start : span.end]
        return (
            *span,
            _hash_instance(span_text),
            identifiers.shape_of(span_text),
            identifiers.extract_contexts(text, span),
        )

    def extract_batch(batch: pa.RecordBatch) -> corpus.Columns:
        seeds, seed_texts, mentions = [], [], []
        for text in batch["text"].to_pylist():
            text = text if identifiers.may_contain_identifier(text) else ""
            seeds.append(seed_spans := identifiers.find_recognised_spans(text))
            seed_texts += [text[span.start : span.end] for span in seed_spans]
            spans = (*seed_spans, *identifiers.find_candidate_spans(text, seed_spans))
            mentions.append([build_mention(text, span) for span in spans])
        prefix_hashes = to_lists(
            literals.compute_prefix_hashes(pa.array(seed_texts, pa.string())),
            sizes_to_offsets(list(map(len, seeds))),
        )
        return {
            "key": batch["key"],
            "seeds": seeds,
            "stages": prefix_hashes,
            "mentions": mentions,
        }

    schema = f"""key {corpus.ROW_KEY_TYPE}, seeds {_SPANS_TYPE}, stages array<array<long>>,
        mentions array<struct<kind: string, start: long, end: long, instance: binary, shape: string,
            contexts: array<struct<pattern: string, anchor: string, beyond: string>>>>"""
    return materialize(
        corpus.map_texts(
            docs.select(corpus.row_key(), corpus.text()), extract_batch, schema
        )
    )


def _prepare_entities(entities: DataFrame | None) -> DataFrame | None:
    def encode_entities(batch: pa.RecordBatch) -> corpus.Columns:
        texts = batch["text"].to_pylist()
        shapes = list(map(identifiers.shape_of, texts))
        prefix_hashes = literals.compute_prefix_hashes(batch["text"])
        return {
            "kind": batch["kind"],
            "instance": list(map(_hash_instance, texts)),
            "shape": shapes,
            "stages": prefix_hashes,
        }

    if entities is None:
        return None
    valid_entities = entities.dropna(subset=["kind", "text"]).select(
        F.col("kind").cast("string"), corpus.text()
    )
    schema = "kind string, instance binary, shape string, stages array<long>"
    return materialize(corpus.map_texts(valid_entities, encode_entities, schema))


def _bootstrap(
    extracted: DataFrame, config: BootstrapConfig, entity_seeds: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the final trusted patterns and the non-seed instances they support."""
    if config.passes < 1:
        raise ValueError("bootstrapping takes at least one pass")
    mentions = extracted.select(F.inline("mentions"))
    by_edge = mentions.select("instance", "shape", F.inline("contexts")).groupBy(
        "instance", "shape", "pattern", "anchor"
    )
    edges = materialize(
        by_edge.agg(
            F.min("beyond").alias("first_beyond"), F.max("beyond").alias("last_beyond")
        )
    )
    seeds = mentions.filter("kind IS NOT NULL").select("kind", "instance", "shape")
    seeds = (
        seeds if entity_seeds is None else seeds.union(entity_seeds.drop("stages"))
    ).groupBy("instance")
    seeds = materialize(
        seeds.agg(F.min("kind").alias("kind"), F.min("shape").alias("shape"))
    )
    shapes = materialize(seeds.select("kind", "shape").distinct())
    seed_instances = seeds.select("instance", "kind", F.lit(1.0).alias("confidence"))

    labeled_instances = seed_instances
    total_confidence = 0.0
    for _ in range(config.passes):
        patterns = materialize(_trusted_patterns(edges, labeled_instances, config))
        supported = _supported_instances(edges, patterns, shapes, config.decay)
        discovered = materialize(supported.join(seeds, "instance", "anti"))
        labeled_instances = seed_instances.unionByName(discovered)
        previous_total = total_confidence
        total_confidence = discovered.agg(F.sum("confidence")).first()[0] or 0.0
        if math.isclose(total_confidence, previous_total):
            break
    return patterns, discovered


def _trusted_patterns(
    edges: DataFrame, labeled_instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    by_kind = lookup_join(edges, labeled_instances, ["instance"], "left").groupBy(
        "pattern", "kind"
    )
    is_standalone = (F.min("first_beyond") == "") | (
        F.min("first_beyond") != F.max("last_beyond")
    )
    kind_stats = by_kind.agg(
        F.sum("confidence").alias("weight"),
        F.count("*").alias("support"),
        is_standalone.alias("own"),
    )
    best = F.max(F.struct("weight", "kind", "support", "own"))
    scored = kind_stats.groupBy("pattern").agg(
        best["kind"].alias("kind"),
        F.when(best["own"], best["weight"] / (F.sum("support") + config.doubt)).alias(
            "confidence"
        ),
        best["support"].alias("support"),
    )
    return scored.filter(
        (F.col("confidence") >= config.min_confidence)
        & (F.col("support") >= config.min_support)
    )


def _supported_instances(
    edges: DataFrame, patterns: DataFrame, shapes: DataFrame, decay: float
) -> DataFrame:
    """Assign each instance its most likely kind, using a decayed noisy-OR over the best pattern at each anchor."""
    matched_edges = lookup_join(
        lookup_join(edges, patterns, ["pattern"]), shapes, ["kind", "shape"], "semi"
    )
    anchor_scores = matched_edges.groupBy("instance", "kind", "anchor").agg(
        F.max("confidence").alias("confidence")
    )
    confidence = decay * (1 - F.product(1 - F.col("confidence")))
    kind_scores = anchor_scores.groupBy("instance", "kind").agg(
        confidence.alias("confidence")
    )
    best = F.max(F.struct("confidence", "kind"))
    return kind_scores.groupBy("instance").agg(
        best["kind"].alias("kind"), best["confidence"].alias("confidence")
    )


def _find_discovered_spans(
    docs: DataFrame,
    extracted: DataFrame,
    config: BootstrapConfig,
    entities: DataFrame | None,
) -> DataFrame:
    """Return `key, discovered`: mentions of discovered instances, seeds and entities, regardless of context."""
    entity_seeds = _prepare_entities(entities)
    discovered = _bootstrap(extracted, config, entity_seeds)[1].select(
        "instance", _add_discovered_suffix(F.col("kind")).alias("kind")
    )
    candidates = extracted.select("key", F.inline("mentions")).filter("kind IS NULL")
    spans = lookup_join(
        candidates.select("key", "start", "end", "instance"), discovered, ["instance"]
    ).drop("instance")
    spans = spans.unionByName(_find_seed_mentions(docs, extracted, entity_seeds))
    return materialize(
        spans.groupBy("key").agg(
            F.collect_set(F.struct("kind", "start", "end")).alias("discovered")
        )
    )


def _find_seed_mentions(
    docs: DataFrame, extracted: DataFrame, entity_seeds: DataFrame | None
) -> DataFrame:
    """Second pass: return `key, kind, start, end` for each seed or entity mention outside the recognized spans."""
    kind = F.col("kind")
    seeds = extracted.select(
        F.inline(F.arrays_zip(F.col("seeds.kind").alias("kind"), "stages"))
    )
    seeds = seeds.withColumn(
        "kind",
        F.when(kind.isin(*FORMAT_KINDS), _add_discovered_suffix(kind)).otherwise(kind),
    )
    seeds = (
        seeds
        if entity_seeds is None
        else seeds.union(entity_seeds.select("kind", "stages"))
    ).groupBy("stages")
    seeds = materialize(
        seeds.agg(F.min(kind).alias("kind")).withColumn(
            "hash", F.element_at("stages", -1)
        )
    )
    prefix_filter = literals.build_prefix_filter(seeds)
    max_tokens = seeds.agg(F.max(F.size("stages") - 1)).first()[0] or 0

    def search_batch(batch: pa.RecordBatch) -> corpus.Columns:
        candidates = literals.find_candidate_mentions(
            batch["text"], prefix_filter, max_tokens
        )
        is_uncovered = []
        for text_index, mentions in groupby(candidates.tolist(), itemgetter(0)):
            max_end_before = identifiers.build_max_end_lookup(
                identifiers.find_recognised_spans(batch["text"][text_index].as_py())
            )
            is_uncovered += [
                max_end_before(start + 1) < end for _, start, end, _ in mentions
            ]
        text_indices, starts, ends, hashes = candidates[np.array(is_uncovered, bool)].T
        return {
            "key": batch["key"].take(text_indices),
            "start": starts,
            "end": ends,
            "hash": hashes,
        }

    texts = docs.select(corpus.row_key(), corpus.text())
    if entity_seeds is None:
        texts = texts.filter(
            F.col("text").rlike(identifiers.IDENTIFIER_PREFILTER_PATTERN)
        )
    mentions = corpus.map_texts(
        texts,
        search_batch,
        f"key {corpus.ROW_KEY_TYPE}, start long, end long, hash long",
    )
    return lookup_join(materialize(mentions), seeds.drop("stages"), ["hash"]).drop(
        "hash"
    )


def _add_discovered_suffix(kind: Column) -> Column:
    return F.concat(kind, F.lit(DISCOVERED_SUFFIX))


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(SEED_KINDS)), span["kind"])
        return F.struct(span["start"], rank.alias("rank"), span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]
