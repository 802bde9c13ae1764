"""Find text files by glob pattern and read their lines in parallel, regardless of compression codec.

Spark assigns a gzip file, and all processing of its lines, to a single task. Decompression cannot be parallelized, but
it is much cheaper than parsing, so the lines of a file too large for one task are repartitioned before any other step.
"""

import math
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.sizing import estimate_size_bytes, split_bytes, get_task_count
from tallyworks.sources import files
from tallyworks.sources.workspace import materialize

# The suffixes by which Spark recognises compressed files. Of these formats, only bzip2 is splittable.
UNSPLITTABLE_SUFFIXES = (".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")
CODEC_SUFFIXES = (".bz2", *UNSPLITTABLE_SUFFIXES)
# Approximate bytes of JSON per compressed byte. Used only for task sizing.
ESTIMATED_COMPRESSION_RATIO = 5


def glob_files(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """Return the sorted, deduplicated files that match any pattern, searching matched folders recursively.

    `*`, `?`, `[ab]` and `{a,b}` work in both folder and file names, and an existing path is treated literally.
    Names that start with a dot or an underscore are hidden. A pattern that matches nothing is an error.
    """
    paths = [
        files.literal_path(pattern) if files.exists(spark, pattern) else pattern
        for pattern in patterns
    ]
    return sorted(
        set(map(unquote, spark.read.text(paths, recursiveFileLookup=True).inputFiles()))
    )


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    source_col: Column,
    materialize_oversized: bool = False,
) -> DataFrame:
    """Read each line as `value`, along with `source_col`, an expression over its file's `_metadata`.

    Set `materialize_oversized` if several jobs will use the lines, so that oversized files are decompressed only once.
    """

    def read_files(file_paths: Iterable[str]) -> DataFrame:
        return spark.read.text(
            list(map(files.literal_path, file_paths)), lineSep="\n"
        ).select(source_col, "value")

    if not (oversized_files := find_oversized_files(spark, paths)):
        return read_files(paths)
    num_partitions = max(
        get_task_count(spark),
        math.ceil(sum(oversized_files.values()) / split_bytes(spark)),
    )
    repartitioned_df = read_files(oversized_files).repartition(num_partitions)
    repartitioned_df = (
        materialize(repartitioned_df) if materialize_oversized else repartitioned_df
    )
    other_paths = [path for path in paths if path not in oversized_files]
    return (
        repartitioned_df.union(read_files(other_paths))
        if other_paths
        else repartitioned_df
    )


def find_oversized_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Map each unsplittable file that exceeds the average input per task to its estimated uncompressed size.

    With many more files than tasks, none is oversized and no shuffle is needed.
    """
    unsplittable_paths = [
        files.literal_path(path)
        for path in paths
        if path.endswith(UNSPLITTABLE_SUFFIXES)
    ]
    if not unsplittable_paths:
        return {}
    listing = (
        spark.read.format("binaryFile")
        .load(unsplittable_paths)
        .select("_metadata.file_path", "length")
        .collect()
    )
    sizes = {
        unquote(path): length * ESTIMATED_COMPRESSION_RATIO for path, length in listing
    }
    splittable_paths = [
        files.literal_path(path)
        for path in paths
        if not path.endswith(UNSPLITTABLE_SUFFIXES)
    ]
    bytes_per_task = (
        sum(sizes.values()) + estimate_size_bytes(spark.read.text(splittable_paths))
    ) / get_task_count(spark)
    # Spark formats a URI without a host as either scheme:///path or scheme:/path.
    return {
        path: size
        for path in paths
        if (size := sizes.get(path.replace(":///", ":/", 1), 0)) > bytes_per_task
    }


def strip_codec_suffix(name: str) -> str:
    return name.rpartition(".")[0] if name.endswith(CODEC_SUFFIXES) else name


def source_name_without_codec() -> Column:
    """Return each row's source file name without its codec suffix, as in `strip_codec_suffix`."""
    suffixes = "|".join(suffix.removeprefix(".") for suffix in CODEC_SUFFIXES)
    return F.regexp_replace(files.source_file_name(), rf"\.({suffixes})\z", "")
