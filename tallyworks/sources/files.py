"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_FOOTER_CLASSES = (
    "org.apache.parquet.hadoop.ParquetFileReader",
    "org.apache.parquet.hadoop.util.HadoopInputFile",
    "org.apache.parquet.HadoopReadOptions",
    "org.apache.hadoop.fs.Path",
    "java.net.URI",
)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file, which Spark reports in encoded form."""
    return url_decode_path(F.col("_metadata.file_name"))


def url_decode_path(path_segment: Column) -> Column:
    return F.url_decode(F.replace(path_segment, F.lit("+"), F.lit("%2B")))


def count_parquet_rows(spark: SparkSession, uris: Iterable[str]) -> int:
    """Sum the row counts in the Parquet file footers, without running a Spark job."""
    reader_cls, input_file_cls, options_cls, path_cls, uri_cls = (
        getattr(spark._jvm, name) for name in _FOOTER_CLASSES
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    total_rows = 0
    for uri in uris:
        input_file = input_file_cls.fromPath(path_cls(uri_cls(uri)), hadoop_conf)
        with closing(
            reader_cls.open(input_file, options_cls.builder(hadoop_conf).build())
        ) as reader:
            total_rows += reader.getRecordCount()
    return total_rows


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content) -> None:
    """Atomically create a new JSON file by writing to a temporary file and renaming it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
