import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyworks.llm import packing, queries, tokens
from tallyworks.llm.arrays import scramble
from tallyworks.llm.hilbert import hilbert_keys
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokens.vocabulary_path(queries.PACKING_TOKENIZER)


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    path = tokens.vocabulary_path(name)
    parts = [
        *"  \n\t\r.,!?'sZ7é#_Яßω日😀\x00\x1c\x85\xa0  　",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = tokens.Encoder(tokens.TokenizerFile.read(path))
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(800)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == reference_token_ids(path, texts)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file):
    pieces_df = packing.pack_documents(
        create_edge_case_documents_df(spark), tokenizer_file, length=100
    )
    sequences = sorted(packing.build_sequences(pieces_df, length=100).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(
        sum(sequence.piece_lengths) == len(sequence.input_ids) == 100
        for sequence in sequences[:-1]
    )
    token_stream = [token for sequence in sequences for token in sequence.input_ids]
    doc_spans = (
        pieces_df.filter("start = 0")
        .selectExpr("doc_id", "sequence_id * 100 + offset", "doc_tokens")
        .collect()
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = [
        (doc_id, [*ids, 0])
        for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer_file, texts))
    ]
    assert sort_rows(
        (doc_id, token_stream[start : start + size])
        for doc_id, start, size in doc_spans
    ) == sort_rows(expected)


def test_pads_sequence_unless_length_is_power_of_two(spark):
    pieces = [(size, 0, 1, size, np.full(size, 7, "<u4").tobytes()) for size in (3, 4)]
    pieces = spark.createDataFrame(
        pieces, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    assert collect_sorted_rows(
        packing.build_sequences(pieces, length=6), "input_ids"
    ) == [([7, 7, 7, 0, 0, 0],), ([7, 7, 7, 7],)]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_similar_documents_regardless_of_partitioning(spark, tokenizer_file):
    syllable_sets = [SYLLABLES, "sch ung ach ber".split(), "да не то ка".split()]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 300, syllable_sets[doc_id % 3]))
            for doc_id in range(90)
        ],
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            packing.pack_documents(docs_df.repartition(num_partitions), tokenizer_file)
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    cluster_order = [
        doc_id % 3
        for doc_id, *_ in sorted(single_partition_rows, key=lambda piece: piece[-2:])
    ]
    assert sum(a != b for a, b in pairwise(cluster_order)) <= 12


def test_orders_documents_by_hilbert_key_of_projected_vectors(spark, tokenizer_file):
    texts = [generate_text(i, 5 + i) for i in range(60)] + [generate_text(0, 5)]
    keys = []
    projection = np.random.default_rng(packing.PROJECTION_SEED).standard_normal(
        (1024, 6)
    )
    for ids in reference_token_ids(tokenizer_file, texts):
        counts = Counter((scramble(np.array([*ids, 0])) % 1024).tolist())
        point = sum(
            projection[bucket] * (count / counts.total()) ** 0.5
            for bucket, count in counts.items()
        )
        keys += hilbert_keys(
            np.array([[min(max(int((value + 4) * 128), 0), 1023) for value in point]]),
            10,
        ).tolist()
    first_pieces_df = packing.pack_documents(
        create_documents_df(spark, enumerate(texts)), tokenizer_file
    ).filter("start = 0")
    doc_order = [
        doc_id
        for *_, doc_id in collect_sorted_rows(
            first_pieces_df, "sequence_id", "offset", "doc_id"
        )
    ]
    assert doc_order == sorted(range(len(texts)), key=keys.__getitem__)


def test_sample_data_pieces_cover_documents_and_sequences_contiguously(
    spark, small_dir, tokenizer_file
):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    ids_by_doc = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            table["doc_id"], reference_token_ids(tokenizer_file, table["text"])
        )
    }
    doc_offsets, global_offset = defaultdict(int), 0
    for piece in (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, 1024
        ) and piece.offset + piece.length <= 1024
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        doc_offsets[piece.doc_id] += piece.length
        global_offset += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_empty_table(spark, tokenizer_file):
    assert packing.build_sequences(
        packing.pack_documents(create_documents_df(spark, []), tokenizer_file)
    ).isEmpty()
