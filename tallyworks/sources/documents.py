"""JSON document I/O, and strict parsing that returns null for malformed documents instead of failing the job."""

import math
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tallyworks.functions.evaluation import evaluate_once
from tallyworks.sources import files
from tallyworks.sources.schemas import LONG, STRING, Fields, to_struct_type

BUNDLE_BYTES = 4 * 2**20
BYTES_PER_ENTRY = 200
_BUNDLE_PREFIX = '{"saved_documents": ['

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The key is random so that no input can spoof or close the envelope it is wrapped in for parsing.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def read_documents(
    spark: SparkSession,
    folder: str,
    fields: Fields,
    single_file_exprs: Mapping[str, Column],
) -> DataFrame:
    """Read a folder of documents into `fields`, `fetched_at` and `payload`. Files are read whole, not by line.

    Each file is either a bundle from `save_documents`, which stores its documents' fields, or a single document.
    For a single document, `fetched_at` is the file modification time, and `single_file_exprs` derives the fields
    from `path`, `name` and `payload`.
    """
    whole_files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        files.source_file_name().alias("name"),
        F.unix_micros("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("payload"),
    )
    bundle_schema = to_struct_type(
        {
            "saved_documents": ArrayType(
                to_struct_type({**fields, "fetched_at": LONG, "payload": STRING})
            )
        }
    )
    bundled_documents = F.when(
        F.col("payload").startswith(_BUNDLE_PREFIX),
        F.from_json("payload", bundle_schema)["saved_documents"],
    )
    single_document = F.struct(
        *(single_file_exprs[name].alias(name) for name in fields),
        "fetched_at",
        "payload",
    )
    documents = whole_files.select(
        F.inline_outer(F.coalesce(bundled_documents, F.array(single_document)))
    )
    return documents.withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def save_documents(documents: DataFrame, folder: str) -> None:
    """Write a DataFrame with `fetched_at` and `payload` to a new folder, in bundles of a few megabytes each."""
    estimated_bytes = documents.agg(
        F.sum(F.zeroifnull(F.octet_length("payload")) + BYTES_PER_ENTRY)
    ).first()[0]
    if not estimated_bytes:
        files.create_folder(documents.sparkSession, folder)
        return
    num_bundles = max(
        math.ceil(estimated_bytes / BUNDLE_BYTES),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    with_epoch_micros = documents.withColumn("fetched_at", F.unix_micros("fetched_at"))
    entries = with_epoch_micros.select(F.to_json(F.struct("*")).alias("entry"))
    bundle_json = F.concat_ws(
        "\n", F.lit(_BUNDLE_PREFIX), F.listagg("entry", ",\n"), F.lit("]}")
    )
    bundles = entries.groupBy(F.pmod(F.xxhash64("entry"), F.lit(num_bundles))).agg(
        bundle_json.alias("value")
    )
    bundles.select("value").write.option("maxRecordsPerFile", 1).text(folder)


def parse_objects(
    df: DataFrame, text: Column, schema: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless the text is exactly one well-formed JSON object.

    A field with an unexpected type becomes null without affecting the other fields.
    """
    df = df.withColumn(output_col, _parse_with_sentinel(text, schema))
    parsed = F.col(output_col)
    # A corrupt record has either a type mismatch or a syntax error. Only these rare rows are reparsed,
    # with an empty schema, to tell the two apart.
    has_valid_syntax = F.exists(
        F.array(_parse_with_sentinel(text, StructType())), _is_well_formed
    )
    is_single_object = F.when(
        parsed["fault"].isNull(), _is_well_formed(parsed)
    ).otherwise(has_valid_syntax)
    return df.withColumn(
        output_col,
        evaluate_once(F.when(is_single_object, F.get(parsed[_SENTINEL_FIELD], 0))),
    )


def _parse_with_sentinel(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` with a sentinel appended to detect trailing content, which `from_json` otherwise ignores."""
    element_schema = (
        StructType([*schema, StructField(_SENTINEL_FIELD, STRING)])
        if isinstance(schema, StructType)
        else schema
    )
    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}'),
    )
    return F.from_json(
        envelope_json,
        to_struct_type({_SENTINEL_FIELD: ArrayType(element_schema), "fault": STRING}),
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(envelope: Column) -> Column:
    return (
        envelope["fault"].isNull()
        & F.get(envelope[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD].isNotNull()
    )
