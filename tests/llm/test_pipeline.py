import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyworks.llm.queries import PACKING_TOKENIZER
from tallyworks.llm.tokens import vocabulary_path
from tallyworks.sources.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

# The email address and the corrupted text are synthetic test data.
INJECTED_ROWS = [
    (20, "!! ".join(generate_text(20).upper().split())),
    (21, generate_text(100)),
    (22, f"{generate_text(22)} {generate_text(1000, 30)} {generate_text(23)}"),
    (23, f"{generate_text(24)} kim@example.org"),
]


def write_benchmark(spark, data_dir, items):
    create_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    write_benchmark(spark, tmp_path, [(1, generate_text(1000, 30))])
    docs_df = create_edge_case_documents_df(
        spark, INJECTED_ROWS + [(i, generate_text(i)) for i in range(100, 140)]
    )
    columns = docs_df.columns
    dropped_ids = []
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in set(collect_sorted_rows(input_df, "doc_id"))
                - set(collect_sorted_rows(docs_df, "doc_id"))
            }
        )
        stage_outputs[name] = docs_df

    assert dropped_ids[0] - {8, 9, -10} == {1, 2, 3, 20}
    assert dropped_ids[1:] == [{100}, {22}, set(), set()]
    assert all(
        output_df.columns == columns for output_df in list(stage_outputs.values())[:-1]
    )
    redacted_text = f"{generate_text(24)} [EMAIL]"
    assert collect_sorted_rows(
        stage_outputs["pii"].filter("doc_id = 23"), "text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]
    token_bytes = b"".join(
        chunk
        for _, chunk in collect_sorted_rows(
            docs_df.filter("doc_id = 23"), "start", "ids"
        )
    )
    assert (
        Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER)).decode(
            np.frombuffer(token_bytes, "<u4")[:-1]
        )
        == redacted_text
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_benchmark(spark, tmp_path, [])
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
