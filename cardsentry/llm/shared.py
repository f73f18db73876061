"""Files and tables that one step of a job writes and a later one reads.

They live under the folder the cluster names in ``spark.checkpoint.dir``, which
the driver and all executors reach; a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.streaming.paths import new_run_folder
from cardsentry.streaming.shipping import ship_package

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back, so that
    later steps neither compute it again nor depend on executors' disks."""
    spark = df.sparkSession
    folder = new_run_folder(spark, what)
    with shuffles_dropped(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes each query's shuffle files as soon as it ends, not when
    the driver next collects garbage, which may be after the whole job."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


#: Rows that a function sees at once, which bounds what it holds in memory.
PIECE_ROWS = 256


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``DataFrame.mapInArrow`` with this package importable in the workers, and
    with batches cut into pieces, as some texts are very long."""
    ship_package(df.sparkSession)

    def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fn(batch.slice(at, PIECE_ROWS) for batch in batches for at in range(0, batch.num_rows, PIECE_ROWS))

    return df.mapInArrow(in_pieces, schema)


def text_column(spark: SparkSession, fn: Callable[[pa.Array], pa.Array], schema: str) -> Callable[[Column], Column]:
    """A column function that computes a struct for each text of a column; ``fn``
    sees a few rows at once, as some texts are very long.

    It is computed once for each row.  Were it marked as deterministic, a filter on
    the struct would compute it again, in Python workers of its own."""
    ship_package(spark)

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            pieces = [fn(texts.slice(at, PIECE_ROWS)) for at in range(0, len(texts), PIECE_ROWS)]
            yield pa.concat_arrays(pieces or [fn(texts)])

    return F.arrow_udf(batches, schema).asNondeterministic()


def run_folder(spark: SparkSession, what: str) -> str:
    """A new folder in the shared storage, as a URI or an absolute path."""
    return new_run_folder(spark, what)


def create(folder: str, name: str) -> tuple[str, pa.NativeFile]:
    """A new file in a shared folder and its address.  Each attempt of a task
    writes a file of its own, so retries never meet."""
    where, root = fs.FileSystem.from_uri(folder)
    where.create_dir(root, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}"
    return f"{folder.rstrip('/')}/{name}", where.open_output_stream(f"{root.rstrip('/')}/{name}")


def open_stream(address: str) -> pa.NativeFile:
    """A shared file for sequential reading."""
    where, path = fs.FileSystem.from_uri(address)
    return where.open_input_stream(path, buffer_size=1 << 20)


def local_path(address: str) -> str:
    """A path under which a shared file can be memory-mapped: its own where the
    shared storage is mounted, else that of a copy in the executor's work folder."""
    where, path = fs.FileSystem.from_uri(address)
    if isinstance(where, fs.LocalFileSystem):
        return path
    copy = os.path.abspath(os.path.basename(path))
    if not os.path.exists(copy):
        part = f"{copy}.{uuid.uuid4().hex}"
        fs.copy_files(path, part, source_filesystem=where, destination_filesystem=fs.LocalFileSystem())
        os.replace(part, copy)
    return copy
