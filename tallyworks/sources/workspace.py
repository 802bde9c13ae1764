"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_own_folder = ContextVar("own_folder", default=f"tallyworks-{uuid4().hex}")
_INTERMEDIATE_FILE_PATTERN = re.compile(
    r".*/tallyworks-[0-9a-f]{32}/(step|pass)-[0-9a-f]{32}/[^/]+"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="tallyworks-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/{_own_folder.get()}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Run the block with its own scratch folder, deleting it and all its intermediate tables on exit."""
    name = f"tallyworks-{uuid4().hex}"
    token = _own_folder.set(name)
    try:
        yield
    finally:
        _own_folder.reset(token)
        _delete_folder(spark, f"{get_shared_folder(spark)}/{name}")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write rows once and read them back, which truncates their lineage and gives Spark accurate size statistics."""
    spark = spark or rows.sparkSession
    return _store(rows, spark, new_temp_path(spark, "step"))


def is_intermediate(path: str) -> bool:
    """Return whether `materialize` or an `IterationState` wrote the file.

    Such files have no dictionary encoding and are only lightly compressed.
    """
    return bool(_INTERMEDIATE_FILE_PATTERN.fullmatch(path))


class IterationState:
    """The checkpointed state of an iterative algorithm. Only the latest state is kept on disk."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. The DataFrame returned by the previous call becomes unreadable."""
        spark = rows.sparkSession
        folder = new_temp_path(spark, "pass")
        state_df = _store(rows, spark, folder)
        if self._own_folder:
            _delete_folder(spark, self._own_folder)
        self._own_folder = folder
        return state_df


def _store(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    # Without dictionary encoding, Snappy compresses about 20x at most, so the file size bounds the broadcast size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        folder, compression="snappy"
    )
    return spark.read.schema(rows.schema).parquet(files.literal_path(folder))


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)
