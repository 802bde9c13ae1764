"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed token counts are projected to a few dimensions. Documents are range-sorted by the Hilbert
key of that projection and concatenated, and the resulting token stream is split into sequences. Only the last
sequence needs padding. Token ids are excluded from the sort and shuffled once, in the join to their stream position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    chunk_by_weight,
    sizes_to_offsets,
    from_binary,
    offsets_to_segment_ids,
    concat_ranges,
    scramble,
    to_binary,
    to_lists,
)
from tallyworks.llm.hilbert import hilbert_keys
from tallyworks.llm.tokens import Encoder, TokenizerFile
from tallyworks.operators.ordering import with_exclusive_prefix_sum
from tallyworks.sources.workspace import materialize

SEQUENCE_LENGTH = 1024
END_ID = 0

HASH_BUCKETS = 1024
DIMENSIONS = 6
BITS_PER_DIMENSION = 10
# A unit vector projects to a standard normal value, so this range covers all but 1 in 15,000 values.
COORDINATE_LIMIT = 4.0
PROJECTION_SEED = 7


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Return one row per document piece: `doc_id, start, length, ids, doc_tokens, sequence_id, offset`.

    Each document is encoded as its token ids followed by `end_id`, so null or empty text yields only that id. `ids`
    holds a piece's token ids as little-endian uint32. `start` is the piece's token offset within the document, and
    `offset` is its offset within the sequence. Sequence ids start at 0. Every row is packed, including duplicates and
    rows with a null id. Documents with the same Hilbert key are ordered by id, then by text hash.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer = TokenizerFile.read(tokenizer_file)
    token_dtype = tokenizer.dtype
    tokenized = materialize(
        _tokenize_documents(docs, tokenizer, end_id).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    positions = with_exclusive_prefix_sum(
        tokenized.drop("ids"), ["curve_key", "key"], "doc_tokens", "position"
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for batch in batches:
            for chunk in chunk_by_weight(
                batch["doc_tokens"].to_numpy(), corpus.SLICE_BYTES
            ):
                yield _split_at_sequence_boundaries(batch[chunk], token_dtype, length)

    positioned_docs = tokenized.join(
        materialize(positions.select("row", "position")), "row"
    )
    return corpus.map_batches(
        positioned_docs.select("key.doc_id", "doc_tokens", "position", "ids"),
        split_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of each piece's token ids, so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = END_ID
) -> DataFrame:
    """Assemble the output of `pack_documents` into training rows: `sequence_id, input_ids, doc_ids, piece_lengths`.

    A short sequence is padded to `length`, unless its own length is a power of two.
    """

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for batch in batches:
            data, offsets = from_binary(batch["ids"])
            ids = data.view("<u4")
            sizes = np.diff(offsets) // 4
            padded_offsets = sizes_to_offsets(
                np.where(np.bitwise_count(sizes) == 1, sizes, length)
            )
            input_ids = np.full(padded_offsets[-1], pad_id, np.int32)
            input_ids[concat_ranges(padded_offsets[:-1], sizes)] = ids
            passthrough_columns = {
                name: batch[name]
                for name in ("sequence_id", "doc_ids", "piece_lengths")
            }
            yield passthrough_columns | {
                "input_ids": to_lists(input_ids, padded_offsets)
            }

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )
    schema = "sequence_id long, input_ids array<int>, doc_ids array<long>, piece_lengths array<long>"
    return corpus.map_batches(sequences, pad_batches, schema)


def document_hilbert_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Hilbert key of each document in a batch. A key depends only on that document's tokens."""
    token_to_bucket = (scramble(np.arange(int(ids.max()) + 1)) % HASH_BUCKETS).astype(
        np.int16
    )
    flat_indices = offsets_to_segment_ids(offsets) * HASH_BUCKETS + token_to_bucket[ids]
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * HASH_BUCKETS
    ).reshape(-1, HASH_BUCKETS)
    # Square roots of relative frequencies form a unit vector and keep frequent tokens from dominating.
    vectors = np.sqrt(counts / np.diff(offsets)[:, None])
    points = vectors @ np.random.default_rng(PROJECTION_SEED).standard_normal(
        (HASH_BUCKETS, DIMENSIONS)
    )
    grid_size = 2**BITS_PER_DIMENSION
    return hilbert_keys(
        ((points / COORDINATE_LIMIT + 1) * grid_size / 2).clip(0, grid_size - 1),
        BITS_PER_DIMENSION,
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        encoder = None
        for batch in corpus.text_slices(batches, 2 * corpus.SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "key": batch["key"],
                "curve_key": document_hilbert_keys(ids, offsets),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary(ids, offsets),
            }

    schema = f"key {corpus.ROW_KEY_TYPE}, curve_key long, doc_tokens long, ids binary"
    return corpus.map_batches(
        docs.select(corpus.row_key(), corpus.text()), encode_batches, schema
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, token_dtype: np.dtype, length: int
) -> corpus.Columns:
    """Split documents wherever the token stream crosses a multiple of `length`."""
    doc_starts = batch["position"].to_numpy()
    doc_tokens = batch["doc_tokens"].to_numpy()
    doc_ends = doc_starts + doc_tokens
    piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
    doc_indices = offsets_to_segment_ids(sizes_to_offsets(piece_counts))
    sequence_ids = concat_ranges(doc_starts // length, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    sizes = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length) - piece_starts
    )
    ids = from_binary(batch["ids"])[0].view(token_dtype).astype("<u4")
    return {
        "doc_id": pc.take(batch["doc_id"], doc_indices),
        "start": piece_starts - doc_starts[doc_indices],
        "length": sizes,
        "ids": to_binary(ids, sizes_to_offsets(sizes)),
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": sequence_ids,
        "offset": piece_starts % length,
    }
