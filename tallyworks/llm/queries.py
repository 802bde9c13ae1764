"""Queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    decontamination,
    embeddings,
    languages,
    lexical_search,
    licenses,
    likelihood,
    packing,
    personal_data,
    quality,
    simhash,
    toxicity,
    warc_files,
    warc_records,
)
from tallyworks.llm.lattice import Vocabulary
from tallyworks.llm.tokens import vocabulary_path
from tallyworks.llm.web_archive import WebArchive
from tallyworks.operators.sizing import repartition_if_small
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_temp_path, scratch_scope

PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = languages.identify_languages(
        docs, languages.fit(docs.filter(~held_out))
    )
    spans = _format_structs(F.col("spans"), "lang", "start", "end")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", spans.alias("spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by name, notice or full text."""
    name_matches = F.filter("matches", lambda match: match["kind"] == "name")
    return licenses.detect_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence, from a model trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("evidence_terms"),
        F.to_json("examples").alias("evidence_examples"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a checksum for the format-based kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return personal_data.find(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.FORMAT_KINDS
        ),
        F.sha2(
            _format_structs(
                filter_spans(*personal_data.FORMAT_KINDS), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 likelihood under a subword model trained on six sevenths of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = likelihood.fit(
        docs.filter(~held_out), Vocabulary.load(vocabulary_path(SCORING_VOCABULARY))
    )
    scores = likelihood.score(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        _read_documents(spark, data_dir), vocabulary_path(PACKING_TOKENIZER)
    )
    return packing.with_checksums(pieces).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from an unsupervised model."""
    docs = _read_documents(spark, data_dir)
    return quality.score(docs, quality.fit(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its containment score."""
    return decontamination.find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return lexical_search.search(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, ingest them into an archive, and return each page's reconstructed record."""
    archive = WebArchive(spark, new_temp_path(spark, "archive"))
    with scratch_scope(spark):
        crawl_path = new_temp_path(spark, "crawl")
        warc_files.write(
            warc_records.pages_to_records(
                repartition_if_small(read_table(spark, data_dir, "pages"))
            ),
            crawl_path,
        )
        archive.add(warc_files.read(spark, crawl_path))
    return archive.records().select(
        warc_records.extract_page_id("head").alias("page_id"),
        F.octet_length("content").cast("long").alias("payload_bytes"),
        warc_records.sha1_base32(F.col("content")).alias("payload_digest"),
        warc_records.field("head", "WARC-Type").alias("record_type"),
        warc_records.extract_page_id("revisited_head").alias("refers_to"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Flag the documents in the held-out fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return F.array_join(
        F.transform(
            structs, lambda item: F.concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
