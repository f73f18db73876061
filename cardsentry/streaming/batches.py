"""Tables that a stream writes together, one micro-batch at a time.

A micro-batch may write several tables: sinks, and the state that the next batch
starts from.  Each try of a batch writes to folders of its own, and one small file
then commits them all.  Readers only see what is committed.  So a batch counts
wholly or not at all, wherever a run stops, and a batch that is run again after its
commit changes nothing.

    <folder>/commits/*.json             one line for each batch
    <folder>/<table>/attempt=.../...    the rows that a batch wrote
    <folder>/checkpoint                 what the stream has read

The checkpoint belongs to the tables and lies beside them.  Nothing is removed:
what an interrupted try leaves behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsentry.streaming.paths import join

# Tables hold much text and are written more often than read.
CODEC = "zstd"
COMMIT = "batch long, attempt string, low long, high long"


class BatchTables:
    """The tables in one folder, and the batch that is being written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        try:
            self.commits = sorted(map(tuple, spark.read.schema(COMMIT).json(join(folder, "commits")).collect()))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.commits = []
        self.attempt = None

    def write(self, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Writes a table's rows of the open batch and reads them back."""
        writer = rows.write.partitionBy(by) if by else rows.write
        writer.option("compression", CODEC).parquet(self._path(name, self.attempt))
        return self._read(name, rows.schema, [self.attempt])

    def publish(self, rows: DataFrame, sink: str, by: str | None = None) -> DataFrame:
        """Adds the open batch's rows to a plain parquet folder that anyone may read, and
        reads them back.  They appear there all at once: files are written to a hidden
        folder, which then takes its place as ``batch=...``.  A batch that is run again
        finds its rows in place."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        done = join(sink, f"batch={len(self.commits)}")
        store = path(done).getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(path(done)):
            attempt = join(sink, "_attempts", self.attempt)
            (rows.write.partitionBy(by) if by else rows.write).parquet(attempt)
            if not store.rename(path(attempt), path(done)):
                raise RuntimeError(f"could not move {attempt} to {done}")
        return self.spark.read.schema(rows.schema).parquet(done)

    def rows(self, name: str, schema, since: int | None = None) -> DataFrame:
        """All committed rows of a table; with ``since``, of the batches whose
        range reaches that far."""
        wanted = [a for _, a, _, high in self.commits if since is None or (high is not None and high >= since)]
        return self._read(name, schema, wanted)

    def current(self, name: str, schema) -> DataFrame:
        """The last version of a table that each batch writes whole."""
        return self._read(name, schema, [a for _, a, *_ in self.commits[-1:]])

    def _read(self, name: str, schema, attempts: list[str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", join(self.folder, name))
        return reader.parquet(*(self._path(name, a) for a in attempts)).drop("attempt")

    def _path(self, name: str, attempt: str) -> str:
        return join(self.folder, name, f"attempt={attempt}")

    def run(self, batch_id: int, write: Callable[[BatchTables], tuple[int | None, int | None]]) -> None:
        """Lets ``write`` write the tables of a batch, unless they are committed
        already.  It returns the range that ``rows`` compares."""
        if any(batch == batch_id for batch, *_ in self.commits[-2:]):
            return
        self.attempt = uuid.uuid4().hex
        commit = (batch_id, self.attempt, *write(self))
        self.spark.createDataFrame([commit], COMMIT).coalesce(1).write.mode("append").json(join(self.folder, "commits"))
        self.commits.append(commit)


def start(stream: DataFrame, folder: str, write: Callable[[BatchTables, DataFrame], tuple[int | None, int | None]],
          available_now: bool, interval: str) -> StreamingQuery:
    """Starts a query whose micro-batches ``write`` turns into the tables of ``folder``."""
    tables = BatchTables(stream.sparkSession, folder)
    writer = stream.writeStream.foreachBatch(
        lambda rows, batch_id: tables.run(batch_id, lambda open_tables: write(open_tables, rows)))
    writer = writer.option("checkpointLocation", join(folder, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
