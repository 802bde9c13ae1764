from tallyworks.llm import cli
from tallyworks.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.samples import create_documents_df


def test_writes_result_to_table_named_after_query(spark, tmp_path):
    create_documents_df(
        spark, [(1, "Released under the MIT License."), (2, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    cli.main(
        ["document_licenses", "--data", str(tmp_path), "--output", f"{tmp_path}/out"],
        spark,
    )
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/out", "document_licenses")
    ) == [
        (1, 5, 1, 3, 3, "mit", "mit", 0.8),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
